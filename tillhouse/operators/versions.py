"""Versioning for late-arriving and corrected sales.

A sale's current version is the one with the highest ``update_id``. The initially loaded row has a
null ``update_id`` and is older than any update.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from tillhouse.operators.ranking import first_per_group
from tillhouse.sources.schemas import SALES_FIELDS

VERSION_COLUMNS = ("_row_id", *SALES_FIELDS, "_loaded_at", "_source_file", "update_id")

# A batch's ids are summarised in at most about 2**12 buckets.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class IdBlocks:
    """Partitions sales into ``count`` blocks by ranges of 2**``bits`` consecutive ids.

    Ids follow load order and most updates affect recent sales, so a batch touches few blocks.
    Ranges are assigned modulo ``count``, which bounds the number of blocks even for sparse ids.
    """

    bits: int
    count: int

    @classmethod
    def for_rows(cls, row_count: int) -> IdBlocks:
        """Size blocks for ``row_count`` rows: at most about 1,000 in use, with room to double."""
        bits = max(22, row_count.bit_length() - 10)
        return cls(bits, 2 * (row_count >> bits) + 8)

    def block(self) -> Column:
        """Return the row's block number."""
        return pmod(shiftright("_row_id", self.bits), lit(self.count)).cast("int")

    def page(self) -> Column:
        """Return the row's page: an id range within its block that is small enough for one task."""
        return shiftright("_row_id", min(self.bits - 6, 22))


def build_id_range_filter(sales: DataFrame, max_ranges: int = 32) -> Column:
    """Build a ``_row_id`` predicate that matches these sales and as few others as possible.

    The ids are split at the widest gaps into at most ``max_ranges`` ranges. This enables data
    skipping on files sorted by id, so correcting one old sale does not scan every later sale.
    """
    min_id, max_id = sales.agg(F.min("_row_id"), F.max("_row_id")).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(
        "_row_id", max(0, (max_id - min_id).bit_length() - _BUCKET_BITS)
    )
    buckets = sales.groupBy(bucket).agg(F.min("_row_id"), F.max("_row_id")).collect()
    gaps = [(prev[2], curr[1]) for prev, curr in pairwise(sorted(buckets))]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [min_id, *chain.from_iterable(sorted(widest_gaps)), max_id]
    ranges = (
        f"_row_id BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(ranges))


def to_initial_versions(raw: DataFrame) -> DataFrame:
    """Convert raw sales to initial versions with a null ``update_id``."""
    return raw.withColumn("update_id", lit(None).cast("long")).select(*VERSION_COLUMNS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each sale, deduplicating redelivered records."""
    return first_per_group(
        versions.select(*VERSION_COLUMNS), ["_row_id"], [desc("update_id")]
    )


def merge_versions(
    target: DataFrame,
    latest: DataFrame,
    blocks: IdBlocks,
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert a batch's ``latest`` versions into the ``target`` sales and return the result.

    Rows are repartitioned by page rather than by id, so each task writes a few files of adjacent
    ids, whereas a join would have every task write a small file to every block. If
    ``num_partitions`` is not given, the session's shuffle settings apply.
    """
    source = latest.select(*VERSION_COLUMNS, blocks.block().alias("id_block"))
    change = col("change")
    version_window = Window.partitionBy("page", "_row_id").orderBy(
        "update_id", change.isNotNull()
    )
    was_loaded = lag(change).over(version_window) != "inserted"
    combined = target.unionByName(source, allowMissingColumns=True).withColumn(
        "page", blocks.page()
    )
    repartitioned = (
        combined.repartition(num_partitions, "page")
        if num_partitions
        else combined.repartition("page")
    )
    return (
        repartitioned.withColumns(
            {
                "superseded": lead("_row_id").over(version_window).isNotNull(),
                "change": coalesce(
                    change, when(was_loaded, "updated").otherwise("inserted")
                ),
            }
        )
        .filter(~col("superseded"))
        .select(*target.columns)
    )


def merge_versions_broadcast(
    target: DataFrame, latest: DataFrame, blocks: IdBlocks
) -> DataFrame:
    """Upsert like ``merge_versions``, without shuffling unaffected sales.

    The batch's ids must fit in a broadcast.
    """
    ids = broadcast(latest.select("_row_id"))
    merged = merge_versions(target.join(ids, "_row_id", "left_semi"), latest, blocks)
    return merged.unionByName(target.join(ids, "_row_id", "left_anti"))


def compute_sale_changes(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Compute the changelog of a batch's ``latest`` versions against all ``existing`` versions.

    Each applied version has ``sign`` 1, and the version it replaces, if any, has ``sign`` -1.
    """

    def to_signed_struct(versions: DataFrame, sign: int, alias: str) -> DataFrame:
        version = struct(*VERSION_COLUMNS, lit(sign).alias("sign"))
        return versions.select("_row_id", version.alias(alias))

    current = get_latest_versions(existing.join(latest, "_row_id", "left_semi"))
    pairs = to_signed_struct(latest, 1, "new").join(
        to_signed_struct(current, -1, "old"), "_row_id", "left"
    )
    is_newer = isnull("old.update_id") | (col("new.update_id") > col("old.update_id"))
    changes = pairs.filter(is_newer).select(inline(array("old", "new")))
    return changes.filter(col("sign").isNotNull())
