"""Weighted k-means with multiple restarts, all updated together in each pass over the data.

Each point is a row of integer counts: its weight, then the numerators of its coordinates. Centres
are therefore ratios of exact sums and are deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

_RESTARTS = 64
_MAX_PASSES = 500
_POINT_BATCH_SIZE = 2048

# A restart stops when no step would reduce its cost by this fraction. Only the best restart is
# then run to full convergence.
_CONVERGENCE_TOLERANCE = 0.002


class ClusterStats(NamedTuple):
    """Results of a pass per restart and cluster: the ``sums`` of its points and their ``cost``.

    ``picks`` holds one candidate point per cluster, as ``[score, target cluster, *counts]``.
    """

    sums: np.ndarray
    cost: np.ndarray
    picks: np.ndarray


# Takes each restart's centres and cluster weights. The weights are None during initialization.
AssignmentPass = Callable[[np.ndarray, np.ndarray | None], ClusterStats]


def tally(
    counts: np.ndarray, centres: np.ndarray, masses: np.ndarray | None
) -> ClusterStats:
    """Assign a batch of points to their nearest centres in every restart and return cluster stats.

    Without ``masses`` (cluster weights), candidates are k-means++ samples for the next centre.
    With them, candidates follow Hartigan's method: the point whose reassignment reduces the cost
    most, accounting for the resulting shift in centres.
    """
    weights = counts[:, 0].astype(float)
    points = counts[:, 1:] / weights[:, None]
    sq_dists = ((points - centres[:, :, None]) ** 2).sum(axis=3)
    is_member = sq_dists.argmin(axis=1)[:, None] == np.arange(centres.shape[1])[:, None]
    min_sq_dist = sq_dists.min(axis=1)
    if masses is None:
        scores = weights * min_sq_dist / _draw_exponentials(counts, centres)
        target_cluster = np.zeros(min_sq_dist.shape)
    else:
        mass = (is_member * masses[:, :, None]).sum(axis=1)
        removal_gain = np.divide(
            mass * min_sq_dist,
            mass - weights,
            out=np.zeros(min_sq_dist.shape),
            where=mass > weights,
        )
        insertion_cost = sq_dists * masses[:, :, None] / (masses[:, :, None] + weights)
        insertion_cost[is_member] = np.inf
        scores = weights * (removal_gain - insertion_cost.min(axis=1))
        target_cluster = insertion_cost.argmin(axis=1)
    member_scores = np.where(is_member, scores[:, None], -np.inf)
    best_idx = member_scores.argmax(axis=2)
    candidates = np.dstack(
        [
            member_scores.max(axis=2),
            np.take_along_axis(target_cluster, best_idx, 1),
            counts[best_idx],
        ]
    )
    return ClusterStats(
        is_member @ counts.astype(float),
        (is_member * (weights * min_sq_dist)[:, None]).sum(2),
        candidates,
    )


def make_assignment_pass(points_df: DataFrame) -> AssignmentPass:
    """Build a pass over ``points_df`` that computes partial stats per task and aggregates them."""
    num_columns = len(points_df.columns)
    # Sort so that ties between candidates break the same way within and across partitions.
    sorted_df = points_df.sortWithinPartitions(*map(desc, points_df.columns))

    def run_pass(centres: np.ndarray, masses: np.ndarray | None) -> ClusterStats:
        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for counts in (np.column_stack(batch.columns) for batch in batches):
                for start in range(0, len(counts), _POINT_BATCH_SIZE):
                    sums, cost, candidates = tally(
                        counts[start : start + _POINT_BATCH_SIZE], centres, masses
                    )
                    sums, candidates = (
                        list(stat.reshape(cost.size, -1)) for stat in (sums, candidates)
                    )
                    columns = [np.arange(cost.size), sums, cost.ravel(), candidates]
                    yield pa.record_batch(
                        columns, names=["cell", *ClusterStats._fields]
                    )

        schema = "cell long, sums array<double>, cost double, picks array<double>"
        sums = array(*(F.sum(col("sums")[i]) for i in range(num_columns)))
        by_cluster = sorted_df.mapInArrow(compute_partial_stats, schema).groupBy("cell")
        _, *stats = zip(
            *sorted(by_cluster.agg(sums, F.sum("cost"), F.max("picks")).collect())
        )
        return ClusterStats(
            *(
                np.reshape(stat, centres.shape[:2] + np.shape(stat)[1:])
                for stat in stats
            )
        )

    return run_pass


def fit_centres(
    run_pass: AssignmentPass, k: int, dimensions: int
) -> tuple[float, np.ndarray]:
    """Return the lowest cost found and its centres. Requires at least ``k`` distinct positions."""
    centres = np.zeros((_RESTARTS, 0, dimensions))
    # All points are roughly equidistant from a distant centre, so the first sample is by weight.
    distant_centres = np.full((_RESTARTS, 1, dimensions), 1e3)
    while centres.shape[1] < k:
        sampled_points = _select_best_candidates(
            run_pass(centres if centres.size else distant_centres, None)
        )[:, None, 2:]
        centres = np.hstack([centres, _compute_centres(sampled_points)])
    _, sums = min(_refine_centres(run_pass, centres, _CONVERGENCE_TOLERANCE), key=_rank)
    ((cost, sums),) = _refine_centres(run_pass, _compute_centres(sums)[None], 0)
    return cost, np.array(sorted(_compute_centres(sums).tolist()))


def _refine_centres(
    run_pass: AssignmentPass, centres: np.ndarray, tolerance: float
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each restart's final cost and sums.

    Runs Lloyd's algorithm, with a Hartigan move whenever it stalls.
    """
    masses = np.zeros(centres.shape[:2])
    for _ in range(_MAX_PASSES):
        stats = run_pass(centres, masses)
        sums = stats.sums
        cost = stats.cost.sum(axis=1)
        candidates = _select_best_candidates(stats)
        gain = (
            sums[..., 0] * ((_compute_centres(sums) - centres) ** 2).sum(axis=2)
        ).sum(axis=1)
        stalled = (gain <= tolerance * cost) & masses.any(axis=1)
        has_empty_cluster = (sums[..., 0] == 0).any(axis=1)
        should_move = stalled & (
            candidates[:, 0]
            > np.where(has_empty_cluster, 0, _CONVERGENCE_TOLERANCE * cost + 1e-12)
        )
        sums[should_move, stats.picks[should_move, :, 0].argmax(axis=1)] -= candidates[
            should_move, 2:
        ]
        sums[should_move, candidates[should_move, 1].astype(int)] += candidates[
            should_move, 2:
        ]
        converged = stalled & ~should_move
        yield from zip((cost - gain)[converged], sums[converged])
        if converged.all():
            return
        centres = _compute_centres(sums[~converged])
        masses = sums[~converged, :, 0]
    raise RuntimeError(f"the groups did not settle in {_MAX_PASSES} passes")


def _rank(result: tuple[float, np.ndarray]) -> float:
    """Return the cost up to an additive constant, computed only from the exact sums."""
    sums = result[1]
    return -np.sort((sums[:, 1:] * _compute_centres(sums)).sum(axis=1)).sum()


def _compute_centres(sums: np.ndarray) -> np.ndarray:
    return sums[..., 1:] / np.maximum(sums[..., :1], 1)


def _select_best_candidates(stats: ClusterStats) -> np.ndarray:
    return stats.picks[np.arange(len(stats.picks)), stats.picks[..., 0].argmax(axis=1)]


def _draw_exponentials(counts: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Draw a deterministic exponential sample for each restart and point by hashing the inputs."""
    point_seeds = np.zeros(len(counts), np.uint64)
    for column in counts.T:
        point_seeds = hash_array(point_seeds + column.astype(np.uint64))
    restart_seeds = hash_array(centres.sum(axis=(1, 2)) + 1e6 * np.arange(len(centres)))
    hashes = hash_array((restart_seeds[:, None] + point_seeds).ravel())
    return -np.log(((hashes >> 12) + 0.5) / 2**52).reshape(len(centres), -1)
