"""Row hashes and fixed-size sketches for approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnull, lit, xxhash64

# 2**14 registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns and their null indicators.

    Spark's hashes skip nulls, so (null, 'a') and ('a', null) would otherwise collide.
    """
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def distinct_sketch(hash_col: str) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null hashes. String input would skip ''."""
    return hll_sketch_agg(hash_col, _REGISTER_BITS)
