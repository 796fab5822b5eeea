"""Extract raw fields from a staging table whose columns were already typed by an import tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def staged_fields_as_text(staging_df: DataFrame, fields: Sequence[str]) -> list[Column]:
    """Cast ``fields`` to strings, with booleans as 1 and 0. Raise if a column is missing."""
    dtypes = {name.lower(): dtype for name, dtype in staging_df.dtypes}
    missing = [name for name in fields if name not in dtypes]
    if missing:
        raise ValueError(f"the staging table lacks the columns {', '.join(missing)}")

    def cast_to_string(name: str) -> Column:
        column = col(name).cast("int") if dtypes[name] == "boolean" else col(name)
        return column.cast("string").alias(name)

    return [cast_to_string(name) for name in fields]
