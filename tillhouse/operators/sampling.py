"""Draw samples of an exact size without sorting the population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    log1p,
    row_number,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

from tillhouse.functions.windows import group_total
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) rows per stratum of n rows, adding a ``weight`` column.

    Rows with the lowest id hashes are selected, so the sample is independent of input order.
    Hashes are counted in bands that narrow towards the expected cutoff. Bands below the actual
    cutoff are included in full. Only the band containing the cutoff is sorted, and its size is on
    the order of the square root of the stratum's sample size. Strata must not be null.
    """
    strata = list(strata)
    hash_delta = (
        shiftrightunsigned(xxhash64(id_column, lit(seed)), 1) - (2**63 - 1) // one_in
    )
    band = (signum(hash_delta) * ceil(log1p(F.abs(hash_delta)))).cast("int")
    banded = df.withColumn("_band", band)

    running_count = F.sum("count").over(Window.partitionBy(*strata).orderBy("_band"))
    sample_size = ceil(col("population") / one_in)
    cutoffs = (
        banded.groupBy(*strata, "_band")
        .count()
        .withColumns(
            {"through_band": running_count, "population": group_total("count", *strata)}
        )
        .withColumn("_still_needed", sample_size - col("through_band") + col("count"))
        .filter(col("_still_needed").between(1, col("count")))
        .select(
            *strata,
            col("_band").alias("_last_band"),
            "_still_needed",
            (col("population") / sample_size).alias("weight"),
        )
    )

    # Each row below the cutoff band gets its own window partition, so it always ranks first.
    row_key = when(col("_band") < col("_last_band"), col(id_column))
    rank = row_number().over(
        Window.partitionBy(*strata, row_key).orderBy(hash_delta, id_column)
    )
    return (
        join_lookup(banded, materialize(cutoffs), strata, "inner")
        .filter(col("_band") <= col("_last_band"))
        .withColumn("_place", rank)
        .filter(col("_place") <= col("_still_needed"))
        .select(*df.columns, "weight")
    )
