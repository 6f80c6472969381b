"""Tests for longest previous factors and substring deduplication against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playlog.llm.previous_factors import longest_previous_factors, build_suffix_array
from playlog.llm.suffix_dedup import (
    PIECE_BYTES,
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm.expected import reference_substring_dedup
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_ids,
)
from tests.support.frames import values


@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6), st.integers(1, 3))
def test_longest_previous_factors_match_brute_force(text, depth, min_length):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    match_lengths = [
        max(
            (
                len(os.path.commonprefix([window, earlier]))
                for earlier in windows[:start]
            ),
            default=0,
        )
        for start, window in enumerate(windows)
    ]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(text.encode(), np.uint8), np.arange(len(windows)), depth
    )
    assert longest_previous_factors(suffix_array, lcp, min_length).tolist() == [
        n * (n >= min_length) for n in match_lengths
    ]


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 60, "é ka 東 lo mi")
    long_text = generate_text(rng, 30_000)
    boundary_span = long_text[PIECE_BYTES - 50 : PIECE_BYTES + 50]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}",
        f"{passage}#{passage}",
        long_text,
        f"<{boundary_span}>",
        f"<{long_text[500:599]}>",
        long_text[1000:1100] + long_text[3000:3100],
        "y" * 101,
        "abc" * 70,
        long_text,
        long_text[:60],
        long_text[60:120],
    ]
    texts = {7 * index - 20: text for index, text in enumerate(texts)}
    assert values(
        remove_duplicate_spans(documents(spark, with_edge_case_ids(texts)[::-1]))
    ) == reference_substring_dedup(texts, 100)


@pytest.mark.parametrize("length", [9, 100])
def test_matches_reference_when_skewed_anchors_exceed_shard_size(spark, length):
    rng = random.Random(1)
    line = generate_text(rng, 40)[:80]
    passage = generate_text(rng, 30)
    texts = {
        n: f"{generate_text(rng, 4, 'a b')} {rng.choice([line, passage])} {generate_text(rng, 4, 'a b')}"
        for n in range(400)
    }
    assert values(
        remove_duplicate_spans(documents(spark, texts.items()), length, 24)
    ) == reference_substring_dedup(texts, length)


def test_preserves_columns_and_valid_utf8(spark):
    # The duplicate span starts and ends mid-character: é shares one UTF-8 byte with © and another with è.
    rows = [
        (1, "éabcdefé"),
        (2, "<©abcdefè>"),
        (3, "éabcdefé"),
        (3, "éabcdefé"),
        (4, None),
        (None, "x"),
    ]
    corpus_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "id", "text": "body"}
    )
    deduplicated_df = deduplicate_substrings(
        corpus_df, min_length=8, id_column="id", text_column="body"
    )
    extra_values = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert values(deduplicated_df) == [
        (n, text, *extra_values)
        for n, text in enumerate(["éabcdefé", "<>", "", ""], start=1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(remove_duplicate_spans(documents(spark, []))) == []
