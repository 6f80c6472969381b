"""Tests for DartMinHash similarity estimates, and for near-duplicate clustering against brute force."""

import random

import numpy as np
import pytest

from playlog.llm import near_dedup
from playlog.llm.arrays import mix64
from playlog.llm.dart_minhash import compute_dart_signatures
from playlog.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.expected import reference_near_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_ids,
)
from tests.support.frames import values


def compute_signatures(
    *weights: np.ndarray, size: int, unit: float = 1.0
) -> np.ndarray:
    set_ids, elements = np.nonzero(np.array(weights))
    return compute_dart_signatures(
        mix64(elements.astype(np.uint64)),
        np.array(weights)[set_ids, elements],
        set_ids,
        size,
        unit,
    )


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(1, 1), (3, 0.001), (50, 1), (50, 1000), (20_000, 2)]
)
def test_signatures_estimate_weighted_jaccard_similarity(n_elements, scale):
    left, right = np.random.default_rng(n_elements).exponential(scale, (2, n_elements))
    left_signature, right_signature = compute_signatures(
        left, right, size=4096, unit=min(scale, 1)
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signatures_are_fully_populated_and_independent_of_batch():
    weights = np.random.default_rng(0).integers(1, 4, (50, 5))
    batch_signatures = compute_signatures(*weights, size=64)
    assert batch_signatures.all()
    assert (
        batch_signatures
        == [compute_signatures(set_weights, size=64)[0] for set_weights in weights]
    ).all()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with exact and near duplicates, a chain, a shared passage and pairs around the threshold."""
    rng = random.Random(0)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    line = generate_text(rng, 10)
    chain = generate_text(rng, 400).split()
    numbered_words = [f"w{number}" for number in range(15)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *[passage] * 100,
        *(apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(120)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{passage} {generate_text(rng, 20)}" for _ in range(40)),
        *(" ".join(numbered_words[:length]) for length in (7, 8, 9)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 50).upper(),
            f"{line} " * 2,
            f"{line} " * 20,
            f"{line}\n" * 22,
            "A",
        ),
    ]
    return dict(enumerate(rng.sample(corpus, len(corpus)), start=-7))


@pytest.mark.parametrize("block_size", [8, 512])
def test_clusters_match_brute_force_regardless_of_block_size(spark, texts, block_size):
    clusters_df = cluster_near_duplicates(
        documents(spark, with_edge_case_ids(texts)),
        SimilarityConfig(block_size=block_size),
    )
    assert values(clusters_df) == reference_near_dedup(texts)


def test_boilerplate_causes_no_missed_matches_or_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 100)
    # Only the last four documents have so little unique text that they match on boilerplate alone.
    lengths = [*(rng.randint(22, 30) for _ in range(300)), 9, 10, 11, 12]
    texts = {
        doc_id: f"{boilerplate} {generate_text(rng, length)}"
        for doc_id, length in enumerate(lengths)
    }
    original_links_in = near_dedup._links_in
    assignment_counts = []

    def links_in_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_links_in(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_links_in", links_in_spy)
    clusters = values(
        cluster_near_duplicates(
            documents(spark, texts.items()), SimilarityConfig(block_size=4)
        )
    )
    assert clusters == reference_near_dedup(texts)
    assert [cluster_id for _, cluster_id, _ in clusters[-4:]] == [300] * 4
    assert sum(assignment_counts) < 10 * len(texts)


def test_empty_input_preserves_schema(spark):
    corpus_df = documents(spark, [])
    deduplicated_df = remove_near_duplicates(corpus_df)
    assert (deduplicated_df.dtypes, values(deduplicated_df)) == (corpus_df.dtypes, [])
