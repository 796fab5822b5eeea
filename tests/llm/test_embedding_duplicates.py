import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    frame,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillhouse.llm.embedding_duplicates import (
    Tile,
    find_embedding_duplicates,
    principal_axes,
)

SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count: int, dim: int, n_clusters: int) -> np.ndarray:
    """Generate clustered vectors with many cosine similarities on either side of 0.95."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=count)]
    return (centroids + rng.normal(0, 0.27, (count, dim))) * rng.uniform(
        1, 9, (count, 1)
    )


def cosine_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T >= 0.95


@pytest.mark.parametrize("length, centres", [(64, 1), (64, 60), (5, 9), (2, 3), (1, 2)])
def test_pruning_bounds_preserve_all_similar_pairs(length, centres):
    vectors = generate_clustered_vectors(600, length, centres)
    all_rows = slice(0, 600)
    axes = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
    edges = Tile(vectors, axes).links(all_rows, all_rows, 0.95)
    assert np.array_equal(edges, np.nonzero(cosine_adjacency_matrix(vectors)))


def test_first_principal_axis_is_the_dominant_direction(spark):
    vectors_df = frame(
        spark, [([0, 5, 0.1],), ([0, -2, 0],), ([1, 0, 0],)], "vector array<double>"
    )
    assert np.abs(principal_axes(vectors_df, 3)).argmax(axis=0).tolist() == [1, 0, 2]


def test_edge_counts_and_components_match_brute_force(spark):
    vectors = generate_clustered_vectors(900, 24, 70)
    vectors[600:] = vectors[7] * np.resize([1, 1, 1, 2, 4], (300, 1))
    adjacency = cosine_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    embeddings_df = frame(spark, enumerate(vectors.tolist()), SCHEMA)
    assert to_multiset(
        find_embedding_duplicates(embeddings_df, block_rows=50)
    ) == Counter(
        (i, adjacency[i].sum() - 1, component, i == component)
        for i, component in components.items()
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1, 1]),
    ]
    rows += [
        (30, [1, 1, 0]),
        (31, [1, 1, 0.1]),
        (40, [1] * 5000),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "vector key n_links component kept"
    )
    assert to_multiset(find_embedding_duplicates(embeddings_df)) == {
        **{
            (vec_id, 0, vec_id, True): 1
            for vec_id in [*range(len(invalid_vectors)), None, 40]
        },
        (20, 2, 20, True): 1,
        (21, 2, 20, False): 2,
        (30, 1, 30, True): 1,
        (31, 1, 30, False): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(frame(spark, [], SCHEMA)).collect() == []
