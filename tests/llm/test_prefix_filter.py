"""Tests for prefix filtering (bucketing sets by their rarest elements) against brute force."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from playlog.llm.prefix_filter import build_prefix_buckets
from tests.support.frames import make_df, values


def collect_buckets(
    spark, sets: list[set[int]], threshold: float
) -> dict[int, dict[int, bool]]:
    rows = [
        (doc_id, np.array(sorted(elements), np.int64).tobytes().hex())
        for doc_id, elements in enumerate(sets)
    ]
    packed_df = make_df(spark, "doc_id bigint, digits string", rows).selectExpr(
        "doc_id", "unhex(digits) AS elements"
    )
    buckets_by_doc = defaultdict(dict)
    for doc_id, bucket, may_be_smaller in values(
        build_prefix_buckets(packed_df, threshold)
    ):
        buckets_by_doc[doc_id][bucket] = may_be_smaller
    return buckets_by_doc


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_share_bucket_with_smaller_set_flagged(spark, threshold):
    rng = random.Random(0)
    sets = sorted(
        (set(rng.sample(range(-7, 7), rng.randint(0, 12))) for _ in range(400)), key=len
    )
    buckets_by_doc = collect_buckets(spark, sets, threshold)
    pairs = ((a, b) for a, b in combinations(range(len(sets)), 2) if sets[a])
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    assert len(similar_pairs) > 100
    for smaller, larger in similar_pairs:
        assert any(
            flagged and bucket in buckets_by_doc[larger]
            for bucket, flagged in buckets_by_doc[smaller].items()
        )


def test_shared_passage_yields_one_bucket_for_sets_with_few_unique_elements(spark):
    sets = [
        {*range(80), *range(1000 * n_unique, 1001 * n_unique)}
        for n_unique in (0, 10, 11, 20, 21)
    ]
    buckets_by_doc = collect_buckets(spark, sets, 0.8)
    assert [list(buckets_by_doc[doc_id].values()) for doc_id in range(5)] == [
        [True],
        [True],
        [False],
        [False],
        [],
    ]
