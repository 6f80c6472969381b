"""Tests for multi-index hashing: the pigeonhole guarantee, learned binary codes and search accuracy."""

import numpy as np
import pytest

from playlog.llm import multi_index_hashing
from playlog.llm.binary_codes import BinaryCoder, hamming_distances
from playlog.llm.multi_index_hashing import SubstringTables, build_multi_index
from playlog.llm.tasks import visit_blocks
from playlog.sources.scratch import materialize_with_total
from tests.llm.support import INVALID_VECTORS, cosine_similarity_matrix, embeddings
from tests.support.frames import values


def test_probe_finds_all_codes_within_radius_without_full_scan():
    rng = np.random.default_rng(0)
    query = rng.random((1, 128)) < 0.5
    flips = rng.random((3000, 128)) < np.linspace(0, 0.5, 3000)[:, None]
    query, codes = (
        np.packbits(bits, axis=1).view(np.uint64) for bits in (query, query ^ flips)
    )
    tables, candidates = SubstringTables(codes), set()
    for radius in range(30):
        candidates.update(tables.probe(query, radius)[1])
        assert candidates >= set(
            np.flatnonzero(hamming_distances(codes, query) <= radius)
        )
    assert len(candidates) < 0.8 * len(codes)


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    true_rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    sample = rng.choice([-1, 1], (2000, 8)) @ true_rotation / np.sqrt(8)
    coder = BinaryCoder.fit(sample, n_bits=64, coverage=0.97, seed=0)
    assert coder.projection[:, :8].T @ coder.projection[:, :8] == pytest.approx(
        np.eye(8)
    )
    assert np.abs(sample @ coder.projection).mean() > 1.05 * np.abs(sample).mean()
    assert coder.radius_for(np.array([-np.inf, 1.0])).tolist() == [64, 0]


@pytest.mark.parametrize(
    ("dimension", "n_clusters", "shift"), [(48, 3000, 0), (200, 30, 3)]
)
def test_search_recall_against_brute_force(spark, dimension, n_clusters, shift):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_clusters, dimension))[np.arange(3000) % n_clusters]
    vectors = (centres + rng.normal(shift, 0.7, centres.shape)).astype(np.float32)
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = build_multi_index(df, sample_size=1000, shard_size=1000)
    queries_df = df.filter("vec_id < 70")

    cosines = cosine_similarity_matrix(vectors) - 3 * np.eye(3000)
    expected = {
        (query, int(neighbour))
        for query in range(70)
        for neighbour in np.argsort(-cosines[query])[:5]
    }
    actual = values(index.search(queries_df))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(70) for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-14
    )
    recall = len(expected & {(row[0], row[2]) for row in actual}) / len(expected)
    assert index.recall(queries_df) == recall >= 0.95


def test_exact_search_batches_queries_and_prunes_results_from_later_shards(
    spark, monkeypatch
):
    def visit_blocks_spy(shards, visits_df, *args):
        matches_df, n_matches = materialize_with_total(
            visit_blocks(shards, visits_df, *args)
        )
        row_counts.append((visits_df.count(), n_matches))
        return matches_df

    row_counts = []
    vectors = np.random.default_rng(0).normal(size=(3200, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    monkeypatch.setattr(multi_index_hashing, "visit_blocks", visit_blocks_spy)
    result_df = build_multi_index(df, sample_size=500, shard_size=50).search_exactly(
        df.filter("vec_id < 100"), k=2
    )

    nearest = np.argsort(
        3 * np.eye(100, 3200) - cosine_similarity_matrix(vectors)[:100].round(12),
        kind="stable",
    )
    expected = [
        (query, rank, nearest[query, rank - 1])
        for query in range(100)
        for rank in (1, 2)
    ]
    assert values(result_df, "query_id", "rank", "vec_id") == expected
    visit_counts, match_counts = zip(*row_counts)
    assert (
        max(visit_counts) < 1.3 * len(vectors)
        and sum(match_counts) < sum(visit_counts) / 2
    )


def test_ties_between_duplicates_are_broken_by_lowest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3], 0) for vec_id in range(500)])
    result_df = build_multi_index(df, shard_size=200).search(
        df.filter("vec_id IN (2, 400)"), k=3
    )
    assert values(result_df, "query_id", "vec_id") == [
        (2, 0),
        (2, 1),
        (2, 3),
        (400, 0),
        (400, 1),
        (400, 2),
    ]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [(1, [1.0, 0.0], 0), (2, [0.0, 3e38], None), (3, [-1e-40, 0.0], 0)]
    invalid_rows = [
        (10 + n, vector, 0)
        for n, vector in enumerate([*INVALID_VECTORS, [1.0, 0.0, 0.0]])
    ]
    df = embeddings(
        spark, [*valid_rows, valid_rows[0], (None, [1.0, 0.0], 0), *invalid_rows]
    )
    result_df = build_multi_index(df).search(
        df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert values(result_df) == [(1, 1, 2, 0.0), (1, 2, 3, -1.0)]


def test_empty_index_returns_no_rows(spark):
    assert (
        values(
            build_multi_index(embeddings(spark, [])).search(
                embeddings(spark, [(1, [1.0], 0)])
            )
        )
        == []
    )
