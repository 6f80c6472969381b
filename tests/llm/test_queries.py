"""Tests for the predefined queries on the sample tables, checked against Python reference results."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from playlog.llm import queries
from playlog.sources.tables import table_path
from tests.llm.expected import (
    reference_near_dedup,
    load_tiktoken_encoding,
    reference_substring_dedup,
)
from tests.llm.support import cosine_similarity_matrix, library_ids
from tests.support.frames import values


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables("sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(table_path(folder, "documents")).sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def texts(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_document_likelihoods(spark, folder, texts):
    actual = values(
        queries.document_likelihoods(spark, folder), "doc_id", "log_likelihood"
    )
    assert [doc_id for doc_id, _ in actual] == list(texts)
    first_score_by_text = {}
    for doc_id, score in actual:
        assert -np.inf < score < 0 and score == pytest.approx(
            first_score_by_text.setdefault(texts[doc_id], score)
        )


def test_nearest_embeddings(spark, folder):
    table = pq.read_table(table_path(folder, "embeddings")).sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    nearest = ids[
        np.argsort(-cosine_similarity_matrix(table["embedding"].to_pylist()))[:, 1:6]
    ]
    expected = {
        (query, vec_id)
        for query, neighbours in zip(ids, nearest)
        if query % 50 == 0
        for vec_id in neighbours
    }
    actual = values(queries.nearest_embeddings(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_repeated_passages(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert values(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in reference_substring_dedup(texts, 100)
    ]


def test_document_languages(spark, folder, rows):
    actual = values(queries.document_languages(spark, folder))
    assert [row[:2] for row in actual] == [
        (r["doc_id"], zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    ]
    assert (
        mean(
            lang == row["lang"]
            for (_, held_out, lang, _), row in zip(actual, rows)
            if held_out
        )
        >= 0.95
    )


def test_byte_pair_round_trip(spark, folder, texts):
    encoding = load_tiktoken_encoding(queries.BYTE_BPE_RANKS_FILE)
    assert values(queries.byte_pair_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            *(
                sha256(payload.encode()).hexdigest()
                for payload in (" ".join(map(str, ids)), text)
            ),
        )
        for (doc_id, text), ids in zip(
            texts.items(), map(encoding.encode_ordinary, texts.values())
        )
    ]


def test_packed_sequences(spark, folder, texts):
    ids_by_doc = {
        doc_id: np.array(library_ids(text), "<u4") for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, folder).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_offsets[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) == 4096
        and mean(sequence_lengths.values()) > 0.95 * 4096
    )


def test_near_duplicate_documents(spark, folder, texts):
    assert values(
        queries.near_duplicate_documents(spark, folder)
    ) == reference_near_dedup(texts)


def test_token_file_round_trip(spark, folder, texts):
    ids = [np.array(library_ids(text), "<u4") for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert values(queries.token_file_round_trip(spark, folder)) == list(expected)
