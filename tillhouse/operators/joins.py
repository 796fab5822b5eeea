"""Skew-resistant joins between a large fact table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialize

BROADCAST_LIMIT_KEY = "spark.tillhouse.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 16 * 2**20

ROWS_PER_TASK = 4_000_000

# Caps the broadcast list of hot keys. Any excluded key holds under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

# A stream cannot be counted in advance, so every key gets this fixed number of salt buckets.
_STREAM_SALT_BUCKETS = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast size limit for this session, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size is within ``max_bytes`` (default: ``get_broadcast_limit``).

    Returns False if the size is unknown. Use ``materialize`` to get an aggregate's actual size.
    """
    if max_bytes is None:
        max_bytes = get_broadcast_limit(df.sparkSession)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max_bytes
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join without sending a hot key to a single task.

    Broadcasts the lookup if it fits, which avoids shuffling the facts. Otherwise uses a salted join.
    """
    if fits_broadcast(lookup, max_broadcast_bytes):
        return facts.join(broadcast(lookup), list(join_keys), how)
    return salted_join(facts, lookup, join_keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key into buckets of about ``rows_per_task`` rows.

    Only the lookup rows of hot keys are replicated, once per bucket. The salt is derived from the
    input partition id rather than a random value, so it is deterministic across task retries.
    """
    join_keys = list(join_keys)
    if facts.isStreaming:
        num_buckets = lit(_STREAM_SALT_BUCKETS)
    else:
        bucket_counts = facts.groupBy(*join_keys).agg(
            ceil(count("*") / rows_per_task).alias("_slices")
        )
        hot_keys = materialize(
            bucket_counts.filter("_slices > 1")
            .orderBy(desc("_slices"))
            .limit(_MAX_HOT_KEYS)
        )
        facts, lookup = (
            df.join(broadcast(hot_keys), join_keys, "left") for df in (facts, lookup)
        )
        num_buckets = coalesce("_slices", lit(1))
    salted_facts = facts.withColumn("_slice", spark_partition_id() % num_buckets)
    if facts.isStreaming:
        # Repartition explicitly: streaming shuffles otherwise use the smaller state partition count.
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_facts = salted_facts.repartition(num_partitions, *join_keys, "_slice")
    salted_lookup = lookup.withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    joined = salted_facts.drop("_slices").join(
        salted_lookup.drop("_slices"), [*join_keys, "_slice"], how
    )
    return joined.drop("_slice")
