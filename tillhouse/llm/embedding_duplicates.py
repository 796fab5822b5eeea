"""Exact all-pairs cosine similarity search over embeddings, using PCA-ordered tiles.

After rotation onto the principal axes, most of a vector's norm is in its leading coordinates. The
coordinates after the first ``k`` contribute at most the product of the two suffix norms to the
cosine, and this bound prunes nearly every pair. Vectors are also range-partitioned into blocks
along the first axis and replicated only to blocks close enough to contain a match. Worst-case
running time is still quadratic, but per-task memory and output are not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.functions.measures import or_zero
from tillhouse.llm.batches import derive_columns, pieces
from tillhouse.llm.components import connected_components, merge_labels, with_components
from tillhouse.sources.scratch import materialize
from tillhouse.sources.workers import map_batches

_LINK_COUNTS_SCHEMA = "key long, links long, a long, b long"

# Bounds use single precision, so prune only pairs that miss the threshold by this margin.
_MARGIN = 1e-4
_STAGES = 4
_PAIRS_PER_BATCH = 2**19
_BLOCK_VALUES = 2**21


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.95, block_rows: int = 4096
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold``. Each connected component is labelled by its smallest id, and that row is marked
    as ``kept``. A task compares two blocks of about ``block_rows`` vectors, or fewer in high
    dimensions. Identical vectors are compared once, but every occurrence is counted.

    Rows with a null id have no links, nor do vectors that are null, empty or zero or contain a null
    or non-finite value. Vectors of different dimensions are never linked. Rows that share an id all
    count as links. Other columns are ignored, and empty input returns no rows.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    input_df = embeddings.select(
        "vec_id", when(is_valid, col("embedding")).alias("vector")
    )
    distinct_df = materialize(
        input_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").cast("long").alias("first_id"), count("*").alias("copies"))
        .withColumns({"key": monotonically_increasing_id(), "length": size("vector")})
    )
    match_dfs = [
        _compare_all_pairs(
            distinct_df.filter(col("length") == dim),
            dim,
            n_vectors,
            threshold,
            block_rows,
        )
        for dim, n_vectors in distinct_df.groupBy("length")
        .count()
        .filter("count > 1")
        .collect()
    ]
    template_df = distinct_df.select(
        "key", *(col("key").alias(name) for name in ("links", "a", "b"))
    )
    matches_df = materialize(
        reduce(lambda acc, df: acc.union(df), match_dfs, template_df.limit(0))
    )
    link_counts_df = matches_df.groupBy("key").agg(F.sum("links").alias("links"))
    labelled_df = with_components(
        distinct_df, connected_components(matches_df), "first_id"
    )
    component = coalesce("component", "vec_id")
    return input_df.join(
        labelled_df.join(link_counts_df, "key", "left"), "vector", "left"
    ).select(
        "vec_id",
        (or_zero("links") + or_zero(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending eigenvalue.

    The vectors are not centred, since that would change their cosine similarities.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in pieces(batches, "vector"):
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_df = map_batches(
        vectors.select("vector"), sum_moments, "cell long, moment double"
    )
    totals = (
        partial_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(totals["moment"].to_numpy().reshape(dim, dim))[1][
        :, ::-1
    ].copy()


class Tile:
    """Vectors with their rotated coordinates split into pruning stages, plus suffix norms."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        self.stages = np.array_split(
            (_l2_normalize(vectors) @ axes).astype(np.float32), _STAGES, axis=1
        )
        squared_norms = [np.square(stage).sum(axis=1) for stage in self.stages]
        self.suffixes = [
            np.sqrt(sum(squared_norms[start:])) for start in range(1, _STAGES)
        ]
        self.leading = np.column_stack([self.stages[0], self.suffixes[0]])

    def links(
        self, rows: slice, columns: slice, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs from ``rows`` and ``columns`` whose cosine meets ``threshold``."""
        bounds = self.leading[rows] @ self.leading[columns].T
        candidates = np.flatnonzero(bounds >= threshold - _MARGIN)
        if len(candidates) * self.vectors.shape[1] > 4 * _PAIRS_PER_BATCH:
            # With many near-duplicates, one matrix product is cheaper than checking each pair.
            norm_products = np.outer(self.norms[rows], self.norms[columns])
            cosines = self.vectors[rows] @ self.vectors[columns].T / norm_products
            left, right = np.nonzero(cosines >= threshold)
            return left + rows.start, right + columns.start
        left, right = np.divmod(candidates, bounds.shape[1])
        left, right = self._narrow(
            left + rows.start,
            right + columns.start,
            bounds.ravel()[candidates],
            threshold - _MARGIN,
        )
        dot_products = np.einsum("ij,ij->i", self.vectors[left], self.vectors[right])
        is_match = dot_products / (self.norms[left] * self.norms[right]) >= threshold
        return left[is_match], right[is_match]

    def _narrow(
        self, left: np.ndarray, right: np.ndarray, bounds: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tighten the upper bounds stage by stage, pruning pairs that fall below ``threshold``."""
        for stage, prev_suffix, suffix in zip(
            self.stages[1:], self.suffixes, self.suffixes[1:]
        ):
            partial_dot = np.einsum("ij,ij->i", stage[left], stage[right])
            bounds = (
                bounds
                - prev_suffix[left] * prev_suffix[right]
                + partial_dot
                + suffix[left] * suffix[right]
            )
            left, right, bounds = (
                values[bounds >= threshold] for values in (left, right, bounds)
            )
        return left, right


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_all_pairs(
    vectors: DataFrame, dim: int, n_vectors: int, threshold: float, block_rows: int
) -> DataFrame:
    """Return each matched vector's ``links`` count and an edge ``(a, b)`` to its root, per tile."""
    axes = principal_axes(vectors, dim)
    n_blocks = math.ceil(n_vectors / min(block_rows, _BLOCK_VALUES / dim))
    radius = math.sqrt(max(0.0, 2 - 2 * threshold)) + _MARGIN
    tiles_df = (
        materialize(_assign_blocks(vectors, axes[:, 0], n_blocks, radius))
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumn("tile", sort_array(array("block", "partner")))
        .select("tile", "block", "key", "first_id", "copies", "vector")
    )
    return tiles_df.groupBy("tile").applyInArrow(
        lambda table: _count_tile_links(table, axes, threshold), _LINK_COUNTS_SCHEMA
    )


def _assign_blocks(
    vectors: DataFrame, axis: np.ndarray, n_blocks: int, radius: float
) -> DataFrame:
    """Add each vector's ``block`` along ``axis`` and the range of blocks within ``radius``."""

    def project(values: pa.Array) -> list[pa.Array]:
        return [pa.array(_l2_normalize(_to_scaled_matrix(values)) @ axis)]

    # Break ties on the axis with jitter far below the margin to avoid oversized blocks.
    jittered = col("place") + xxhash64("key") / 2.0**63 * _MARGIN / 100
    projected_df = derive_columns(
        vectors, ["vector"], project, "place double", keep_inputs=True
    )
    jittered_df = projected_df.withColumn("place", jittered)
    quantiles = [block / n_blocks for block in range(1, n_blocks)]
    splits = np.array(
        quantiles and jittered_df.approxQuantile("place", quantiles, 0.1 / n_blocks)
    )

    def bucketize(_: pa.Array, projections: pa.Array) -> list[pa.Array]:
        return [
            pa.array(splits.searchsorted(projections.to_numpy() + offset))
            for offset in (0, -radius, radius)
        ]

    output_ddl = "block long, first_partner long, last_partner long"
    return derive_columns(
        jittered_df, ["vector", "place"], bucketize, output_ddl, keep_inputs=True
    )


def _count_tile_links(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    table = table.sort_by("block")
    tile = Tile(_to_scaled_matrix(table["vector"].combine_chunks()), axes)
    n_rows = len(table)
    low_block, high_block = table["tile"][0].as_py()
    n_low_rows = int(table["block"].to_numpy().searchsorted(low_block, "right"))
    copies = table["copies"].to_numpy()
    ids = table["first_id"].to_numpy()
    link_counts = np.zeros(n_rows, np.int64)
    labels = np.arange(n_rows)
    batch_size = max(1, _PAIRS_PER_BATCH // n_rows)
    for start in range(0, n_low_rows, batch_size):
        columns = slice(start if low_block == high_block else n_low_rows, n_rows)
        left, right = tile.links(
            slice(start, min(start + batch_size, n_low_rows)), columns, threshold
        )
        left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_labels(labels, left, right)
    result = pa.table(
        {"key": table["key"], "links": link_counts, "a": ids, "b": ids[labels]}
    )
    return result.filter(link_counts > 0)
