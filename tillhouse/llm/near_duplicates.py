"""Cluster near-duplicate documents using MinHash LSH candidates and exact Jaccard verification.

A cluster only needs a spanning tree of verified edges, so no step enumerates all pairs in a bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the most frequent leader of its buckets. This connects a cluster of
   near duplicates of any size in linear time.
3. Only buckets that still span multiple components can contain further edges. Merge those that
   overlap, then compare each document outside the largest component with all other members, in
   tiles of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    mode,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import derive_columns, offsets, to_utf8_bytes
from tillhouse.llm.components import connected_components, merge_labels, with_components
from tillhouse.llm.minhash import MinHash
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize, materialized

_BLOCK_BYTES = 2 * 2**20
_MATRIX_CELLS = 2**22

# Shuffling a text's exploded shingles costs about as much as replicating it to this many tiles.
_LARGE_GROUP_BLOCKS = 10


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Each
    task compares two blocks of about ``block_docs`` texts at a time, or fewer for long texts.

    Texts are compared in full. Rows with a null id or a null or blank text match nothing and are
    kept. Other rows that share an id are treated as one document: any of its texts can match, and
    all get the same result. Other columns are ignored. Empty input produces no rows.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    valid_sketches = sketches.filter("digest IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("digest")
        .agg(F.min(struct("doc_id", "n_bytes", "buckets")).alias("first"))
        .select("digest", "first.*")
    )
    with materialized(_get_bucket_members(representatives)) as members:
        ids = materialize(members.select("doc_id").distinct())
        candidates = join_lookup(
            docs.select("doc_id", "text"), ids, ["doc_id"], "left_semi"
        )
        with materialized(candidates.distinct()) as texts:
            verifier = _CandidateVerifier(texts, minhash, block_docs)
            components = verifier.components(
                members, _links_by_id(valid_sketches, representatives)
            )
    labels = with_components(representatives, components, "doc_id").select(
        "digest", "component"
    )
    component = coalesce("component", "doc_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Remove near duplicates from ``docs``, preserving all columns.

    Rows are also deduplicated on id and text. That step shuffles only the rows with a duplicate or
    null id.
    """
    results_by_id = find_near_duplicates(docs, minhash).groupBy("doc_id")
    id_stats = results_by_id.agg(
        every("kept").alias("kept"), count("*").alias("copies")
    )
    flagged_ids = materialize(id_stats.filter("NOT kept OR copies > 1").drop("copies"))
    has_id = col("doc_id").isNotNull()
    unique_id_docs = join_lookup(
        docs.filter(has_id), flagged_ids, ["doc_id"], "left_anti"
    )
    dup_id_docs = join_lookup(
        docs, materialize(flagged_ids.filter("kept")), ["doc_id"], "left_semi"
    )
    docs_to_dedupe = docs.filter(~has_id).unionByName(dup_id_docs)
    return docs_to_dedupe.dropDuplicates(["doc_id", "text"]).unionByName(unique_id_docs)


def jaccard_links(sets: Sequence[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Return the adjacency matrix of pairs whose exact Jaccard similarity meets the threshold."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[inverse]
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[inverse[is_shared]]
    intersections = np.zeros((len(sets), len(sets)))
    n_shared = np.count_nonzero(doc_freq > 1)
    chunk_size = max(1, min(n_shared, _MATRIX_CELLS // len(sets)))
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's sizes, LSH ``buckets`` and ``digest`` (null without an id or shingles)."""

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        sets = minhash.shingle_sets(encoded := to_utf8_bytes(texts))
        bucket_offsets = offsets([minhash.bands] * len(sets))
        return [
            pa.array(map(len, encoded), pa.int64()),
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ),
            pa.ListArray.from_arrays(bucket_offsets, minhash.buckets(sets).ravel()),
        ]

    schema = "n_bytes long, n_shingles long, digest binary, buckets array<long>"
    sketches = derive_columns(
        docs.select("doc_id", "text"), ["text"], sketch_batch, schema
    )
    is_valid = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return sketches.withColumn("digest", when(is_valid, col("digest")))


def _links_by_id(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from ids with multiple shingle sets to each set's representative."""
    digest_hash = xxhash64("digest")
    ids = sketches.groupBy("doc_id").agg(
        (F.min(digest_hash) < F.max(digest_hash)).alias("several")
    )
    variants = join_lookup(
        sketches, materialize(ids.filter("several")), ["doc_id"], "left_semi"
    )
    representative_ids = representatives.select("digest", col("doc_id").alias("b"))
    return variants.join(representative_ids, "digest").select(
        col("doc_id").alias("a"), "b"
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's ``leader``.

    The leader is the shortest text, because it has the least content beyond what the members share.
    """
    banded = representatives.select(
        "doc_id", "n_bytes", explode("buckets").alias("bucket")
    )
    sort_key = shiftleft("n_bytes", 32) + shiftrightunsigned(xxhash64("doc_id"), 32)
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("members"), min_by("doc_id", sort_key).alias("leader")
    )
    return banded.join(
        materialize(buckets.filter("members > 1").drop("members")), "bucket"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets; ``home`` is each member's largest such bucket."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        (F.min("component") < F.max("component")).alias("unsettled"),
    )
    largest_bucket = (
        F.max(struct("size", "bucket")).over(Window.partitionBy("doc_id")).bucket
    )
    unresolved = members.join(materialize(buckets.filter("unsettled")), "bucket")
    return materialize(unresolved.withColumn("home", largest_bucket))


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets into one ``group`` when at least a third of each has the same ``home``.

    Similar documents collide in many bands, so merging avoids comparing them repeatedly.
    """
    overlaps = (
        members.groupBy("bucket", "size", "home").count().filter("3 * count >= size")
    )
    targets = materialize(
        overlaps.groupBy("bucket").agg(F.max(struct("count", "home")).alias("pool"))
    )
    group = coalesce("pool.home", "bucket").alias("group")
    merged = members.join(targets, "bucket", "left").select(
        group, "doc_id", "n_bytes", "component"
    )
    return materialize(merged.distinct())


class _CandidateVerifier:
    """Verifies candidate ``texts`` by exact Jaccard similarity.

    Comparisons are specified as rows of ``group``, ``doc_id``, ``n_bytes`` and ``probe``. Each
    probe is compared with all other members of its group.
    """

    def __init__(self, texts: DataFrame, minhash: MinHash, block_docs: int) -> None:
        self.texts = texts
        self.minhash = minhash
        self.block_docs = block_docs

    def components(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Compute connected components from ``known_edges`` and verified matches within buckets."""
        components = connected_components(
            self._links(self._around_leaders(members)).union(known_edges)
        )
        unresolved = _find_unresolved_buckets(
            with_components(members, components, "doc_id")
        )
        if unresolved.isEmpty():
            return components
        remaining = self._with_probes(_merge_overlapping_buckets(unresolved))
        return connected_components(self._links(remaining).union(components))

    def _around_leaders(self, members: DataFrame) -> DataFrame:
        members_by_doc = members.filter("doc_id != leader").groupBy("doc_id", "n_bytes")
        assignments = members_by_doc.agg(
            mode("leader", deterministic=True).alias("group")
        )
        group_members = assignments.withColumn(
            "probe", explode(lit([False, True]))
        ).select(
            "group",
            when(col("probe"), col("group")).otherwise(col("doc_id")).alias("doc_id"),
            when(col("probe"), 0).otherwise(col("n_bytes")).alias("n_bytes"),
            "probe",
        )
        return materialize(group_members.distinct())

    def _with_probes(self, members: DataFrame) -> DataFrame:
        """Flag the members outside each group's largest component as probes."""
        sizes = members.groupBy("group", "component").count().groupBy("group")
        largest = F.max(struct("count", "component")).component
        is_oversized = (
            F.sum("count") - F.max("count") > _LARGE_GROUP_BLOCKS * self.block_docs
        )
        groups = materialize(
            sizes.agg(largest.alias("largest"), is_oversized.alias("crowded"))
        )
        flagged = members.join(groups, "group").withColumn(
            "probe", expr("component != largest")
        )
        return (
            flagged
            if groups.filter("crowded").isEmpty()
            else self._without_loners(flagged)
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune unrelated documents from oversized groups caused by shared boilerplate.

        A document can only match another component if at least ``threshold_pct`` percent of its
        shingles occur in other components. The check runs in linear time with no false negatives.
        """
        candidates = members.filter("crowded").select("doc_id", "component")
        minhash = self.minhash

        def shingle_batch(texts: pa.Array) -> list[pa.Array]:
            sets = minhash.shingle_sets(to_utf8_bytes(texts))
            return [
                pa.array(
                    [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
                )
            ]

        texts = candidates.distinct().join(self.texts, "doc_id")
        with materialized(
            derive_columns(texts, ["text"], shingle_batch, "set array<long>")
        ) as sets:
            shingles = sets.withColumn("size", size("set")).select(
                "doc_id", "component", "size", explode("set").alias("shingle")
            )
            flags = shingles.groupBy("shingle").agg(
                (F.min("component") < F.max("component")).alias("shared")
            )
            shared = shingles.join(
                materialize(flags.filter("shared")), "shingle"
            ).groupBy("doc_id")
            meets_threshold = 100 * count("*") >= minhash.threshold_pct * F.min("size")
            flagged = members.join(
                shared.agg(meets_threshold.alias("may_link")), "doc_id", "left"
            )
            return materialize(flagged.filter("may_link OR NOT crowded"))

    def _links(self, members: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` with the same connectivity as the full set of probe matches."""
        minhash, is_probe = self.minhash, col("probe")

        def count_blocks(condition: Column) -> Column:
            by_bytes = F.sum(when(condition, col("n_bytes"))) / _BLOCK_BYTES
            return ceil(
                greatest(count_if(condition) / self.block_docs, by_bytes, lit(1))
            )

        def compare_tile(tile: pa.Table) -> pa.Table:
            # Sort so a retried task emits the same edges, since some may already have been read.
            tile = tile.sort_by("doc_id")
            adjacency = jaccard_links(
                minhash.shingle_sets(to_utf8_bytes(tile["text"])), minhash.threshold_pct
            )
            ids = tile["doc_id"].to_numpy().astype(np.int64)
            roots = ids[merge_labels(np.arange(len(ids)), *np.nonzero(adjacency))]
            return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

        block_counts = members.groupBy("group").agg(
            count_blocks(is_probe).alias("probe_blocks"),
            count_blocks(~is_probe).alias("other_blocks"),
        )
        n_probe = col("probe_blocks")
        n_other = col("other_blocks")
        doc_hash = xxhash64("doc_id")
        block = when(is_probe, pmod(doc_hash, n_probe)).otherwise(
            n_probe + pmod(doc_hash, n_other)
        )
        partner_blocks = sequence(
            lit(0), n_probe + when(is_probe, n_other).otherwise(0) - 1
        )
        tiles = (
            members.join(materialize(block_counts), "group")
            .join(self.texts, "doc_id")
            .withColumn("partner", explode(array_remove(partner_blocks, block)))
            .withColumn("tile", sort_array(array(block, "partner")))
            .select("group", "tile", "doc_id", "text")
        )
        return tiles.groupBy("group", "tile").applyInArrow(
            compare_tile, "a long, b long"
        )
