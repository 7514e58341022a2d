"""Tests for cover trees and similarity search, checked against the full cosine similarity matrix."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from pitchlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    DualTreeTraversal,
    chord_distance,
    normalize_vectors,
)
from pitchlake.llm.embeddings import group_similar_vectors, find_similar_pairs
from pitchlake.operators.relational import create_local_df
from tests.builders import values
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def embeddings(spark, vectors: list, ids: list = ()) -> DataFrame:
    rows = list(zip(ids or range(len(vectors)), vectors))
    return with_conflicting_columns(
        create_local_df(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})
    )


def generate_clustered_vectors(dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate noise vectors and clusters ranging from very tight to wider than the threshold, with varied norms."""
    rng = np.random.default_rng(seed)
    spreads = np.repeat([1e-9, 0.01, 0.2, 0.35, 0.5, 100, 100], 70)[:, None]
    centroids = np.repeat(rng.normal(size=(7, dimensions)), 70, axis=0)
    vectors = centroids + spreads * rng.normal(size=(490, dimensions))
    return rng.permutation(vectors * rng.lognormal(0, 3, (490, 1)))


def build_cover_tree(vectors: np.ndarray) -> CoverTree:
    return CoverTree.build(
        np.arange(len(vectors)),
        np.ones(len(vectors), int),
        vectors,
        chord_distance(0.9),
    )


def test_nodes_cover_their_points_and_children_partition_them():
    tree = CoverTree.from_bytes(
        build_cover_tree(generate_clustered_vectors(6)).to_bytes()
    )
    points = normalize_vectors(tree.vectors)
    assert sorted(tree.ids) == list(range(490))
    for node, (start, stop) in enumerate(zip(tree.starts, tree.stops)):
        assert (
            chord_distance(points[start:stop] @ points[start]).max()
            <= tree.radii[node] + DISTANCE_TOLERANCE
        )
        children = tree.first_children[node] + np.arange(tree.fanouts[node])
        assert stop - start == 1 or [*tree.starts[children], stop] == [
            start,
            *tree.stops[children],
        ]


def test_tight_cluster_yields_single_node_pair():
    tree = build_cover_tree(1 + np.random.default_rng(0).normal(0, 0.01, (2_000, 32)))
    assert [
        (a.tolist(), b.tolist()) for a, b in DualTreeTraversal(tree, tree, 0.9)
    ] == [([0], [0])]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(64, 0.9, 4_096), (16, 0.9, 60), (3, 0.995, 25)],
)
def test_pairs_and_components_match_similarity_matrix(
    spark, dimensions, threshold, block_rows
):
    distinct_vectors = generate_clustered_vectors(dimensions)
    vectors = np.concatenate(
        [distinct_vectors, distinct_vectors[[0] * 100 + [1, 2, 3]]]
    )
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    pairs = list(map(tuple, np.argwhere(np.triu(is_similar, 1)).tolist()))
    components = find_connected_components(range(len(vectors)), pairs)
    df = embeddings(spark, vectors.tolist())
    expected = [
        (vec_id, is_similar[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    assert values(group_similar_vectors(df, threshold, block_rows)) == expected
    assert values(find_similar_pairs(df, threshold, block_rows)) == [
        pair for pair in pairs if pair[1] < len(distinct_vectors)
    ]


@pytest.mark.parametrize("panel_blocks", [1, 3])
def test_dense_cell_spanning_panels_emits_each_pair_once(
    spark, monkeypatch, panel_blocks
):
    monkeypatch.setattr("pitchlake.llm.embeddings._PANEL_VALUES", panel_blocks * 20 * 8)
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [1 + rng.normal(0, 0.02, (150, 8)), rng.normal(size=(150, 8))]
    )
    pairs = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9, 1)
    )
    assert values(
        find_similar_pairs(embeddings(spark, vectors.tolist()), block_rows=20)
    ) == list(map(tuple, pairs.tolist()))


def test_handles_invalid_vectors_mixed_dimensions_and_threshold_boundary(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    matched = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [1e300, 1e300],
        [1e-320, 1e-320],
        [1.0, 0.0],
        [1.0, -0.0],
    ]
    unmatched = [[9.0, -3.0, -3.0, -1.0000001], [1.0, 0.0, 0.0]]
    actual = values(
        group_similar_vectors(embeddings(spark, matched + unmatched + invalid)),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert actual == [(n, 1, n - n % 2) for n in range(6)] + [
        (n, 0, n) for n in range(6, 20)
    ]


def test_handles_duplicate_rows_null_ids_and_no_valid_rows(spark):
    duplicates_df = embeddings(spark, [[1.0, 2.0]] * 4, [None, 5, 5, 6])
    assert values(group_similar_vectors(duplicates_df)) == [
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert values(group_similar_vectors(embeddings(spark, [[0.0]]))) == [
        (0, 0, 0, True)
    ]
    assert group_similar_vectors(embeddings(spark, [])).isEmpty()
