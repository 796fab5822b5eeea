"""Resample sources to target weights using pivotal dependent rounding.

Upsampling a source by 1.3x takes one copy of each document, plus a second with probability 0.3.
Independent sampling would miss the word target because long documents add variance. The pivotal
method (Deville and Tillé, 1998) pairs two documents with fractional copy counts and transfers
expected words between them, in a random direction, until one count is an integer. This preserves
the pair's total words and each document's expected copies. Each group leaves at most one
fractional count for the next level of a reduction tree, so a source of any size can be distributed
across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.labels import first_match
from tillhouse.functions.measures import or_zero
from tillhouse.llm.words import split_words
from tillhouse.sources.scratch import materialize
from tillhouse.sources.workers import map_batches

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mix.

    ``compute_source_targets`` allocates ``budget`` times the total word count across sources. Each
    output row also has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and the sampled word count ``taken``. Each source is within half a document of its
    target. The plan depends only on the rows and ``seed``, not on partitioning or retries.

    A null source is treated as its own source. Null or blank texts have size 0 and no copies, and
    long texts are never truncated. Rows with the same source and id, including nulls, are all
    counted and get the same number of copies. Other columns are ignored. Empty input produces an
    empty plan.
    """
    if fan_in < 2:
        raise ValueError("a reduction tree needs a fan-in of at least 2")
    word_count = size(split_words(col("text"))).cast("long")
    row_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    targets = materialize(
        compute_source_targets(row_sizes, weights, budget, max_repeats)
    )
    doc_sizes = (
        row_sizes.filter("size > 0")
        .groupBy("source", "doc_id")
        .agg(F.sum("size").alias("size"))
    )
    leaves = _join_null_safe(doc_sizes, targets, ["source"]).select(
        *doc_sizes.columns,
        (col("target") / col("source_size")).alias("copies"),
        pmod(xxhash64("doc_id", lit(seed)), ceil(col("n_docs") / fan_in)).alias("node"),
    )
    max_source_docs = targets.agg(or_zero(F.max("n_docs"))).first()[0]
    copy_counts = _round_copies_hierarchically(leaves, max_source_docs, fan_in, seed)
    planned = _join_null_safe(row_sizes, copy_counts, ["source", "doc_id"])
    copies = when(col("size") > 0, col("copies")).otherwise(0)
    return _join_null_safe(planned, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to ``plan``, adding a 1-based ``copy_number``.

    An existing ``copy_number`` is replaced. ``doc_id`` and all other columns are preserved.
    """
    sampled_by_doc = plan.filter("copies > 0").groupBy("source", "doc_id")
    copy_counts = sampled_by_doc.agg(F.max("copies").alias("copy_number"))
    non_blank_docs = docs.drop("copy_number").filter(col("text").rlike(r"\S"))
    return _join_null_safe(
        non_blank_docs, copy_counts, ["source", "doc_id"]
    ).withColumn("copy_number", explode(sequence(lit(1), "copy_number")))


def compute_source_targets(
    row_sizes: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Compute ``n_docs``, ``source_size`` and the ``target`` word count for each source.

    If ``weights`` is a mapping, unlisted sources get weight 0. If it is a sequence, its values are
    assigned cyclically to the sources in code point order, nulls last. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight.
    """
    sources = row_sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    weight = col("weight")
    cap = max_repeats * col("source_size")
    # Water-filling: sources reach their caps in this order. Each row computes the words per unit
    # of weight assuming only the preceding sources are capped. A wrong assumption can only
    # underestimate the level, so the maximum is correct.
    asc_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = F.sum(cap).over(
        asc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    desc_window = Window.orderBy(
        try_divide(cap, weight).desc_nulls_first(), desc("source")
    )
    word_budget = budget * F.sum("source_size").over(Window.partitionBy())
    level = try_divide(
        word_budget - or_zero(capped_words), F.sum(weight).over(desc_window)
    )
    allocation = weight * or_zero(F.max("level").over(Window.partitionBy()))
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn("level", level)
        .select(*sources.columns, least(cap.cast("double"), allocation).alias("target"))
    )


def _source_weight(weights: Weights) -> Column:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        conditions = [col("source").eqNullSafe(name) for name in weights]
        return first_match(list(zip(conditions, values)), 0.0)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(values)[source_index % len(values)]


def _join_null_safe(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with null-safe key equality. Adaptive query execution handles skewed keys."""
    lookup = lookup.select(*(col(name).alias(name) for name in lookup.columns))
    joined = df.join(lookup, [df[key].eqNullSafe(lookup[key]) for key in keys], "left")
    return joined.drop(*(lookup[key] for key in keys))


def _round_copies_hierarchically(
    pending: DataFrame, width: int, fan_in: int, seed: int
) -> DataFrame:
    """Round all ``copies`` to integers, assuming at most ``width`` documents per source."""
    rounded, level = pending.limit(0), 0
    while width > 1:
        doc_hash = xxhash64("doc_id", "source", lit(seed), lit(level))
        # Process long documents first so the one left with a fractional count tends to be short.
        sorted_docs = (
            pending.repartition("source", "node")
            .sortWithinPartitions("source", "node", desc("size"), doc_hash, "doc_id")
            .withColumn("chance", shiftrightunsigned(xxhash64(doc_hash), 11) / 2**53)
        )
        result = materialize(
            map_batches(sorted_docs, _pivot_within_nodes, pending.schema)
        )
        rounded = rounded.union(result.filter("copies = floor(copies)"))
        pending = result.filter("copies > floor(copies)").withColumn(
            "node", floor(col("node") / fan_in)
        )
        width, level = -(-width // fan_in), level + 1
    # The last pending document in each source cannot be paired, so round to the nearest integer.
    copies = F.round("copies").cast("int").alias("copies")
    return rounded.union(pending).select("source", "doc_id", copies)


def _pivot_within_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a pivotal step to each document and the pending document in the same tree node."""
    pending = None
    for batch in batches:
        schema = batch.drop_columns("chance").schema
        output_rows = []
        for row in batch.to_pylist():
            if pending and (pending["source"], pending["node"]) == (
                row["source"],
                row["node"],
            ):
                apply_pivotal_step(pending, row, row["chance"])
                if pending["copies"] % 1:
                    pending, row = row, pending
            if pending:
                output_rows.append(pending)
            pending = row
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    if pending:
        yield pa.RecordBatch.from_pylist([pending], schema)


def apply_pivotal_step(first: dict, second: dict, random_draw: float) -> None:
    """Transfer expected words between two documents, in place, until one has integer ``copies``.

    Preserves the sum of ``copies * size``. Each document's expected ``copies`` is also preserved
    if ``random_draw`` is uniform between 0 and 1.
    """

    def surplus(doc: dict) -> float:
        return doc["copies"] % 1 * doc["size"]

    def deficit(doc: dict) -> float:
        return -doc["copies"] % 1 * doc["size"]

    gain = min(deficit(first), surplus(second))
    loss = min(surplus(first), deficit(second))
    recipient, donor = (
        (first, second) if random_draw * (gain + loss) < loss else (second, first)
    )
    transfer, rounded_index = min((deficit(recipient), 0), (surplus(donor), 1))
    for index, (doc, delta) in enumerate([(recipient, transfer), (donor, -transfer)]):
        copies = doc["copies"] + delta / doc["size"]
        is_integer = index == rounded_index or abs(copies - round(copies)) < 1e-12
        doc["copies"] = float(round(copies)) if is_integer else copies
