"""Small synthetic test corpora and pure Python reference implementations of shared logic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name requires quoting."""
    return df.withColumns(
        {name: lit("mine") for name in [*column_names.split(), "a.b c"]}
    )


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random words that are almost always unique. Deterministic for a given seed."""
    rng = random.Random(str(seed))
    alphabet = "abcdéfghijklmnop"
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def text(seed: object, count: int) -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(seed, count))


def split_words(value: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its component by propagating the minimum ID until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
