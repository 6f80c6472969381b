"""Tests for word splitting, hashing, the token cache and Spark task helpers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when

from playlog.llm import arrays, words
from playlog.llm.corpus import (
    assign_blocks,
    deduplicate_by_id,
    select_texts_by_id,
    working_space,
)
from playlog.llm.memo import TokenCache
from playlog.llm.pre_tokens import is_plain_word
from playlog.llm.tasks import sum_over_partitions
from playlog.llm.tokenizer import DocumentEncoder, resolve_tokenizer_path
from playlog.sources import files
from playlog.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    library_ids,
    reference_connected_components,
    generate_text,
    unpacked,
)
from tests.support.frames import make_df, get_physical_plan, values


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (words.LETTERS, ["été", "x", "東京"]),
        (words.LETTERS_AND_DIGITS, ["été", "x2", "東京"]),
        (words.WORDS_AND_SYMBOLS, ["été", ",", "x2", "東京", "!🎸"]),
        (words.NON_WHITESPACE, ["été,", "x2", "東京!🎸"]),
    ],
)
def test_split_words_respects_unicode_categories_and_text_boundaries(groups, expected):
    spans = words.split_words(
        pa.array(["skipped", " ÉTÉ, x2 東京!🎸", "", "ab", "cd"])[1:], groups
    )
    decoded = [
        spans.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert decoded == [*expected, "ab", "cd"]
    assert spans.per_text().tolist() == [len(expected), 0, 1, 1]


def test_hash_depends_on_every_byte_and_not_on_array_position():
    strings = [b"\0" * length for length in range(40)] + [
        b"a" * n + b"b" + b"a" * (39 - n) for n in range(40)
    ]
    hashes = arrays.hash_strings(pa.array(strings + strings[::-1])).tolist()
    assert len(set(hashes)) == len(strings)
    assert hashes == hashes[::-1]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.label_connected_components(30, left, right))
    ) == reference_connected_components(range(30), edges)


@pytest.mark.parametrize(("max_bytes", "n_encoded"), [(2**20, 3), (1, 4)])
def test_cache_encodes_each_word_once_until_size_limit_is_exceeded(
    max_bytes, n_encoded
):
    def encode(new):
        encoded.extend(new)
        return [list(word.encode()) for word in new]

    cache, encoded = TokenCache(max_bytes), []
    for batch in (["ab", ""], ["c"], [], ["ab"]):
        actual = cache.look_up(pa.array(batch, pa.string()), encode).to_pylist()
        assert list(map(unpacked, actual)) == [list(word.encode()) for word in batch]
    assert len(encoded) == n_encoded


def as_bytes(new: list[str]) -> list[list[int]]:
    return [list(word.encode()) for word in new]


def test_cache_insert_does_not_copy_buffer():
    cache = TokenCache()
    cache.look_up(pa.array([f"word{n}" for n in range(1000)]), as_bytes)
    before = cache._words
    cache.look_up(pa.array(["new", "word7", "new"]), as_bytes)
    assert (
        len(cache._words) == 1001
        and cache._words.buffers()[2].address == before.buffers()[2].address
    )


def test_cache_handles_hash_collisions(monkeypatch):
    def hash_prefixes(data, starts, ends, original_span_hashes=arrays.span_hashes):
        return original_span_hashes(data, starts, np.minimum(ends, starts + 8))

    for module in ("arrays", "memo"):
        monkeypatch.setattr(f"playlog.llm.{module}.span_hashes", hash_prefixes)
    cache, rng = TokenCache(), random.Random(0)
    for _ in range(10):
        batch = [
            rng.choice(["", "samehead"])
            + "x" * rng.randrange(3)
            + generate_text(rng, n % 2)
            for n in range(60)
        ]
        assert list(
            map(unpacked, cache.look_up(pa.array(batch), as_bytes).to_pylist())
        ) == as_bytes(batch)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def named_encoder(request):
    with open(resolve_tokenizer_path(request.param), encoding="utf-8") as file:
        return request.param, DocumentEncoder(file.read(), end_id=2)


@settings(deadline=None, max_examples=40)
@given(texts=st.lists(st.text() | st.text("aB é́̌.'s1\n ")))
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    (name, encoder), texts = named_encoder, [
        *texts,
        *EDGE_CASE_TEXTS[1:-1],
        generate_text(random.Random(0), 20),
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(t, name) for t in texts
    ]


def test_case_and_punctuation_variants_share_cache_entry():
    with open(resolve_tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = DocumentEncoder(file.read(), end_id=2)
    text = "café Café CAFÉ café, (café) Café, ,café café7 77café"
    assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)
    assert sorted(encoder._memo._words.to_pylist()) == ["(", ")", ",", "7", "café"]


def test_encoding_matches_library_for_every_plain_character(named_encoder):
    (name, encoder), characters = named_encoder, pa.array(map(chr, range(0xD800)))
    texts = [
        f"{char} A{char}{char}b1{char}.{char}"
        for char in characters.filter(is_plain_word(characters)).to_pylist()
    ]
    texts += ["It'S <|ENDOFTEXT|> a<|endoftext|>B", "", " "]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library_ids(t, name) for t in texts
    ]


@pytest.mark.parametrize("texts", [[""], [" ", "\n"], ["'"]])
def test_encodes_texts_without_plain_words(named_encoder, texts):
    name, encoder = named_encoder
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        n for text in texts for n in library_ids(text, name)
    ]


def test_deduplicate_by_id_shuffles_only_when_duplicates_exist(spark):
    df = make_df(
        spark,
        "id int, text string, extra map<string, int>",
        [(1, "a", None), (None, "b", None)],
    )
    assert "Exchange" not in get_physical_plan(deduplicate_by_id(df, "id", col("text")))
    duplicates_df = df.union(df.withColumn("text", lit("z"))).union(
        df.withColumn("text", lit(None))
    )
    assert values(deduplicate_by_id(duplicates_df, "id", col("text"))) == [
        (1, "z", None)
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1).select("id", unhex(lit("61FF62")).cast("string").alias("body"))
    assert values(select_texts_by_id(df, "id", "body")) == [(0, "a�b")]


def test_assign_blocks_splits_only_skewed_keys(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, -1).otherwise(col("id") % 100)
    )
    blocks = values(
        assign_blocks(df, "key", "id", lit(1), 100).groupBy("key", "block").count(),
        "key",
        "count",
    )
    assert [count for key, count in blocks if key >= 0] == [20] * 100
    assert len(blocks) == 110 and max(count for _, count in blocks) < 150


def test_arrays_are_summed_across_partitions(spark):
    def scale_by_row_count(batches):
        return np.arange(40_000) * sum(map(len, batches))

    assert (
        sum_over_partitions(
            spark.range(10, numPartitions=3), scale_by_row_count, 40_000
        )
        == np.arange(40_000) * 10
    ).all()


def test_working_space_keeps_result_and_deletes_intermediate_files(spark):
    with working_space(spark) as keep:
        intermediate_df = materialize(spark.range(3))
        paths = intermediate_df.inputFiles()
        result_df = keep(intermediate_df)
    assert values(result_df) == [0, 1, 2]
    assert not any(files.exists(spark, path) for path in paths)
