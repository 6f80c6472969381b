"""Tests for the perfect hash and for byte-level BPE, using tiktoken as the reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlog.llm.byte_bpe import BytePairCodec, decode_documents, encode_documents
from playlog.llm.perfect_hash import PerfectHash
from playlog.llm.tokenizer import resolve_tokenizer_path
from tests.llm.expected import load_tiktoken_encoding
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.frames import make_df, in_order, get_physical_plan

# Characters whose category is the same across all Unicode versions in use.
ASSIGNED_BMP_CHARS = st.characters(
    exclude_categories=["Cn", "Cs"], max_codepoint=0xFFFF
)


@pytest.fixture(scope="module")
def codecs():
    names = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
    return [
        (
            BytePairCodec.from_file(resolve_tokenizer_path(name)),
            load_tiktoken_encoding(name),
        )
        for name in names
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 20_000])
def test_hash_is_minimal_and_perfect(size):
    keys = pa.array(map(str, range(size)))
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert all(0 <= slot < size for slot in perfect_hash.slots(pa.array(["", "other"])))


def test_rejects_duplicate_keys_and_missing_byte_tokens():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array(["a", "a"]))
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(st.text(ASSIGNED_BMP_CHARS) | st.text("aab 's\n\t1!é  "), min_size=1)
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    for codec, reference in codecs:
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_and_long_documents_round_trip(spark, codecs):
    codec, reference = codecs[0]
    long_texts = [generate_text(random.Random(0), 100_000), "ab" * 10_000]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (None, "no id"), (3, "a")]
    encoded_df = encode_documents(documents(spark, rows), codec)
    assert in_order(encoded_df) == [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert in_order(decode_documents(encoded_df, codec)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_handles_empty_and_null_input_and_rejects_unknown_token_id(spark, codecs):
    codec, _ = codecs[0]
    assert (
        in_order(encode_documents(documents(spark, []), codec, with_decoded=True)) == []
    )
    null_ids_df = make_df(spark, "doc_id int, ids array<int>", [(1, None), (2, [None])])
    assert in_order(decode_documents(null_ids_df, codec)) == [(1, b""), (2, b"")]
    with pytest.raises(ValueError, match="the id 50256 is not"):
        codec.decode(pa.array([[0, 50_256]]))
