"""What each query should return, stated a second time in DuckDB SQL.

The statements lie in the ``sql`` folder beside the code they describe and read the input tables by
name. ``$name`` in one of them stands for the result of another. Tests compare both versions.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def expected_sql(name: str) -> str:
    """The self-contained statement for the result called ``name``."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_sql(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL statement is named {name!r}")


def expand_sql(statement: str) -> str:
    """Replace each ``$name`` in ``statement`` by that result's statement, as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{expected_sql(name)})" for name in template.get_identifiers()}
    )
