"""Partition a corpus into byte-balanced shards of similar documents using a k-d tree.

Each tree node covers a range of shard ids. It is split along the dimension with the widest spread,
at the byte-weighted median (or the corresponding quantile for an odd number of shards). The medians
of all nodes in a level are found together by iteratively refining histograms aggregated in Spark,
which avoids sorting or shuffling the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.measures import or_zero
from tillhouse.sources.scratch import materialize

# Limits the data collected and broadcast, which is a few rows per node in one tree level.
MAX_SHARDS = 2**18

_BINS_PER_LEVEL, _MIN_BINS = 2**14, 8
_SLOT_CELLS = 2**14

# Upper bound for integer coordinates and hashes, so multiplying by the bin count cannot overflow.
_RESOLUTION = 2**48


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 2**30,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32`` and assigned ``shard`` and ``slot``.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the id. Unless ``shards`` is given, the
    shard count is derived from ``target_bytes``. A split may be off by ``tolerance`` times the
    shard size or by half a document. ``slot`` is the zero-based position within the shard, in a
    deterministic pseudorandom order.

    ``dimensions`` are numeric or categorical string columns. Ties are broken by text checksum, then
    by id, so identical texts with identical metadata are only separated to balance the shards. Rows
    that also share an id get different slots in the same shard. Null and non-finite numbers are
    treated as the minimum, null text as empty, and a null id like any other id. A text larger than
    a shard is never split and may leave other shards empty. Other columns are ignored. Empty input
    returns no rows.
    """
    points = materialize(
        _project_to_points(docs, dimensions).withColumn("shard", lit(0))
    )
    axes = [col("point")[axis] for axis in range(len(dimensions))]
    total_bytes, lows, highs = points.agg(
        or_zero(F.sum("size")), *_bounding_box(axes)
    ).first()
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")
    scaled = [
        floor(or_zero(try_divide(axis - low, lit(high) - low)) * _RESOLUTION)
        for axis, low, high in zip(axes, lows, highs)
    ]
    assigned = points.withColumn("point", array(*scaled))
    nodes = {0: shards}
    while nodes := {
        first_shard: count
        for first_shard, count in nodes.items()
        if count > 1 and total_bytes
    }:
        assigned, nodes = _split_level(
            assigned, axes, nodes, tolerance * total_bytes / shards
        )
    return _with_slots(assigned, shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``docs`` to a new Parquet directory, partitioned by shard and sorted by slot.

    Existing ``shard`` and ``slot`` columns in ``docs`` are overwritten. Rows with the same id and
    text are written together, at the lowest (shard, slot) assigned to any of them.
    """
    positions = assignment.groupBy("doc_id", "text_crc32").agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    packed = docs.drop("shard", "slot").select(struct("*").alias("doc"))
    join_condition = expr("doc.doc_id <=> doc_id") & (
        _text_crc32("doc.text") == col("text_crc32")
    )
    assigned = packed.join(positions, join_condition).select("doc.*", "place.*")
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _text_crc32(text_col: str) -> Column:
    return crc32(coalesce(text_col, lit("")).cast("binary"))


def _project_to_points(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    if not dimensions:
        raise ValueError("name at least one dimension to split along")

    def to_coordinate(dimension: Column | str) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if docs.select(value).dtypes[0][1] == "string":
            value = xxhash64(value)
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))

    return docs.select(
        "doc_id",
        (or_zero(octet_length("text")).cast("long") + 8).alias("size"),
        _text_crc32("text").alias("text_crc32"),
        array(*map(to_coordinate, dimensions)).alias("point"),
    ).withColumn("luck", pmod(xxhash64("doc_id", "text_crc32"), lit(_RESOLUTION)))


def _bounding_box(axes: Sequence[Column]) -> list[Column]:
    return [
        array(*map(F.min, axes)).alias("low"),
        array(*map(F.max, axes)).alias("high"),
    ]


@dataclass
class _MedianSearch:
    """Search state for a node's split point over (coordinate, checksum, tie-breaker hash) keys.

    The split point lies between the keys ``low`` and ``high``, ``wanted`` bytes after ``low``.
    """

    shard: int
    upper_shard: int
    axis: int
    wanted: float
    low: list[int]
    high: list[int]
    found: bool = False

    def narrow(self, bins: Sequence[Row], tolerance_bytes: float) -> None:
        """Narrow the search to the bin containing the split point.

        Once ``found`` is set, keys at or above ``low`` belong to ``upper_shard``.
        """
        for bin_row in bins:
            if self.wanted <= bin_row.bytes:
                break
            self.wanted -= bin_row.bytes
        self.low, self.high = bin_row.low, bin_row.high
        self.found = (
            bin_row.low == bin_row.high
            or min(self.wanted, bin_row.bytes - self.wanted) <= tolerance_bytes
        )
        if self.found and self.wanted > bin_row.bytes / 2:
            self.low = [*bin_row.high[:-1], bin_row.high[-1] + 1]


def _split_level(
    assigned: DataFrame,
    axes: Sequence[Column],
    nodes: dict[int, int],
    tolerance_bytes: float,
) -> tuple[DataFrame, dict[int, int]]:
    """Split each node in two. ``nodes`` maps a node's first shard id to its shard count."""
    boxes = assigned.groupBy("shard").agg(F.sum("size"), *_bounding_box(axes)).collect()
    searches, child_nodes = {}, {}
    for shard, size, low, high in (box for box in boxes if box.shard in nodes):
        axis = max(range(len(axes)), key=lambda axis: high[axis] - low[axis])
        lower_count = nodes[shard] // 2
        child_nodes |= {
            shard: lower_count,
            shard + lower_count: nodes[shard] - lower_count,
        }
        key_bounds = [low[axis], 0, 0], [high[axis], 2**32, _RESOLUTION]
        searches[shard] = _MedianSearch(
            shard,
            shard + lower_count,
            axis,
            size * lower_count / nodes[shard],
            *key_bounds,
        )
    if not searches:
        return assigned, child_nodes
    while pending := [search for search in searches.values() if not search.found]:
        for shard, bins in groupby(
            _collect_histograms(assigned, pending), lambda row: row.shard
        ):
            searches[shard].narrow(list(bins), tolerance_bytes)
    shard = when(col("key") >= col("low"), col("upper_shard")).otherwise(col("shard"))
    reassigned = _with_split_keys(assigned, list(searches.values())).withColumn(
        "shard", shard.cast("int")
    )
    return materialize(reassigned.select(*assigned.columns)), child_nodes


def _with_split_keys(
    assigned: DataFrame, searches: Sequence[_MedianSearch]
) -> DataFrame:
    searches_df = assigned.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(vars, searches)))
    )
    key = array(get("point", col("axis").cast("int")), "text_crc32", "luck")
    return assigned.join(broadcast(searches_df), "shard", "left").withColumn("key", key)


def _collect_histograms(
    assigned: DataFrame, searches: Sequence[_MedianSearch]
) -> list[Row]:
    """Collect a sorted byte histogram per search, binned on the first key component that varies."""
    key = col("key")
    low = col("low")
    high = col("high")
    key_idx = when(low[0] < high[0], 0).when(low[1] < high[1], 1).otherwise(2)
    num_bins = max(_MIN_BINS, _BINS_PER_LEVEL // len(searches))
    bin_idx = floor(
        (key[key_idx] - low[key_idx]) * num_bins / (high[key_idx] - low[key_idx] + 1)
    )
    binned = (
        _with_split_keys(assigned, searches)
        .filter(key.between(low, high))
        .groupBy("shard", bin_idx)
    )
    box = _bounding_box([key[0], key[1], key[2]])
    return sorted(binned.agg(F.sum("size").alias("bytes"), *box).collect())


def _with_slots(assigned: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows by hash bucket, so that no task has to sort a whole shard."""
    bucketed = assigned.withColumn(
        "cell", col("luck") % math.ceil(_SLOT_CELLS / shards)
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    counts = bucketed.groupBy("shard", "cell").count()
    bucket_offsets = counts.select(
        "shard", "cell", (running_total - col("count")).alias("start")
    )
    bucket_window = Window.partitionBy("shard", "cell").orderBy(
        "luck", "doc_id", "text_crc32"
    )
    slot = col("start") + row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["shard", "cell"]).withColumn("slot", slot)
