"""Tests for NN-Descent clustering of near-duplicate vectors against brute force."""

import numpy as np
import pytest

from playlog.llm import nn_descent
from playlog.llm.nn_descent import NNDescentConfig, cluster_near_duplicate_vectors
from tests.llm.support import (
    INVALID_VECTORS,
    cosine_similarity_matrix,
    embeddings,
    reference_connected_components,
)
from tests.support.frames import values

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_clustered_vectors(
    sizes: list[int], noise_std: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(sizes), 24)), sizes, axis=0)
    return centres + rng.normal(0, noise_std, centres.shape)


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        (cosine_similarity_matrix(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), component_id, node == component_id)
        for node, component_id in components.items()
    ]


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return embeddings(
        spark,
        zip(range(len(labels)), vectors.astype(np.float32).tolist(), labels.tolist()),
    )


def test_finds_pairs_chains_duplicates_and_clusters_larger_than_max_neighbours(spark):
    angles = np.arange(12) * 0.15
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 22))
    )
    loose_cluster = generate_clustered_vectors([90], 0.13, seed=1)
    clusters = np.vstack(
        [
            generate_clustered_vectors([1] * 200 + [2] * 40 + [12, 25, 70], 0.05),
            loose_cluster,
            chain,
            loose_cluster[[0] * 30 + [1]],
        ]
    )
    vectors = np.random.default_rng(2).permutation(clusters)
    vectors, labels = np.vstack([vectors, vectors[:50]]), np.repeat(
        [0, 1], [len(vectors), 50]
    )
    result_df = cluster_near_duplicate_vectors(
        table(spark, vectors, labels),
        NNDescentConfig(max_neighbours=32, block_size=150),
    )
    assert values(result_df, *COLUMNS) == brute_force_components(vectors, labels)
    assert set(values(result_df, "audited_recall")) == {1.0}


def test_large_cluster_cores_are_linked_without_pairwise_comparison(spark, monkeypatch):
    # Two dense clusters. The first has duplicates and border vectors that link to all, some or none of its members.
    clusters = generate_clustered_vectors([150, 150], 0.03)
    border = (
        clusters[:20]
        + np.random.default_rng(3).normal(size=(20, 24))
        * np.linspace(0.05, 0.3, 20)[:, None]
    )
    vectors = np.vstack([clusters, border, clusters[:5], border[8:12]])
    labels = np.zeros(len(vectors), int)
    original_scan = nn_descent._scanned
    visit_counts = []

    def scan_spy(selected_df, *args):
        visit_counts.append(sum(values(selected_df, "n_blocks")))
        return original_scan(selected_df, *args)

    monkeypatch.setattr(nn_descent, "_scanned", scan_spy)
    config = NNDescentConfig(max_neighbours=16, block_size=40, audit_size=8)
    expected = brute_force_components(vectors, labels)
    assert (
        values(
            cluster_near_duplicate_vectors(table(spark, vectors, labels), config),
            *COLUMNS
        )
        == expected
    )
    assert any(0 < n_links < 150 for _, n_links, _, _ in expected[300:320])
    assert sum(visit_counts) < 2 * len(vectors)


def test_descent_reaches_high_recall_from_small_leaves_and_audit_reports_it(spark):
    vectors = generate_clustered_vectors([20] * 10, 0.05)
    labels = np.zeros(200, int)
    # Two leaves of size 4 initialize at most 6 of a vector's 19 links, and min_recall is deliberately unreachable.
    config = NNDescentConfig(n_trees=2, leaf_size=4, min_recall=1.01, max_attempts=1)
    with pytest.warns(UserWarning, match="the audit found only"):
        actual = values(
            cluster_near_duplicate_vectors(table(spark, vectors, labels), config),
            "n_links",
            "audited_recall",
        )
    recall = np.mean([n_links / 19 for n_links, _ in actual])
    assert actual[0][1] == pytest.approx(recall) and recall > 0.9


def test_audit_sample_grows_until_rare_missed_pairs_are_detected(spark, monkeypatch):
    vectors = generate_clustered_vectors([1] * 400 + [2] * 2, 0.01)
    monkeypatch.setattr(nn_descent, "_descend", lambda graph, *_: graph)
    with pytest.warns(UserWarning, match="the audit found only 0.000"):
        result_df = cluster_near_duplicate_vectors(
            table(spark, vectors, np.zeros(404, int)),
            NNDescentConfig(audit_size=4, max_attempts=1),
        )
    assert set(values(result_df, "audited_recall")) == {0.0}


def test_audited_recall_is_null_without_links(spark):
    result_df = cluster_near_duplicate_vectors(
        table(spark, np.eye(6), np.zeros(6, int))
    )
    assert set(values(result_df, "n_links", "audited_recall")) == {(0, None)}


def test_invalid_and_incompatible_vectors_have_no_links(spark):
    duplicates = [(1, [1.0, 0.0], 7), (2, [2.0, -0.0], 7)]
    incompatible = [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 8),
        ([1.0, 0.0, 0.0], 7),
    ]
    unmatched = [
        (n, *row)
        for n, row in enumerate(
            [*incompatible, *((vector, 7) for vector in INVALID_VECTORS * 2)], start=3
        )
    ]
    result_df = cluster_near_duplicate_vectors(
        embeddings(
            spark, [*duplicates, duplicates[0], (None, [1.0, 0.0], 7), *unmatched]
        )
    )
    assert values(result_df, *COLUMNS) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((n, 0, n, True) for n, _, _ in unmatched),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        values(cluster_near_duplicate_vectors(embeddings(spark, []), label_column=None))
        == []
    )
