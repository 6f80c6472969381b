"""Tests for BM25 scoring against the reference formula and for packing invariants."""

import math
import random
from collections import defaultdict
from itertools import accumulate, islice
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm import corpus_index
from playlog.llm.arrays import lengths_to_offsets
from playlog.llm.bm25 import TERM_BUCKETS, CorpusStatistics, Postings, ShardIndex
from playlog.llm.corpus_index import CorpusIndex, Segment
from playlog.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER_FILE
from playlog.llm.retrieval_packing import (
    SEQUENCES_PER_SHARD,
    pack_documents,
    compute_retrieval_order,
)
from playlog.llm.tokenizer import resolve_tokenizer_path
from playlog.llm.words import LETTERS_AND_DIGITS, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_text,
    unpacked,
    with_edge_case_ids,
)
from tests.support.frames import make_df


def build_shard_index(texts: list[str]) -> ShardIndex:
    words = split_words(pa.array(texts), LETTERS_AND_DIGITS)
    doc_freqs = np.bincount(
        Postings.of(words.hashes(), words.per_text()).slots(), minlength=TERM_BUCKETS
    )
    return ShardIndex(
        words.hashes(),
        words.per_text(),
        CorpusStatistics.of(doc_freqs, len(texts), len(words.ends)),
    )


def test_neighbours_ranks_unused_documents_by_bm25_score():
    rng = random.Random(0)
    docs = [generate_text(rng, rng.randint(1, 40)).split() for _ in range(60)]

    def bm25_score(doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / mean(map(len, docs)))
        doc_freqs = {term: sum(term in other for other in docs) for term in docs[0]}
        idf = {
            term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            for term, n in doc_freqs.items()
        }
        return round(
            sum(
                idf[term] * doc.count(term) * 2.2 / (doc.count(term) + length_norm)
                for term in idf
            ),
            5,
        )

    unused, scores = np.arange(60) >= 10, []
    for neighbour in build_shard_index(list(map(" ".join, docs))).neighbours(0, unused):
        unused[neighbour] = False
        scores.append(bm25_score(docs[neighbour]))
    assert scores == sorted(filter(None, map(bm25_score, docs[10:])), reverse=True)


def test_overflowing_document_seeds_next_window():
    index = build_shard_index(["a a b", "lonely", "x y", "a x", "a b", "y"])
    order = compute_retrieval_order(index, [4] * 6, capacity=10).tolist()
    assert order == [[0, 0], [4, 0], [3, 0], [2, 3], [1, 1], [5, 5]]


def pack(spark, rows, **options) -> list[dict]:
    pieces_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        **options,
    )
    return pieces_df.toArrow().to_pylist()


def group_contiguous_pieces(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, list[dict]]:
    """Group pieces by document or sequence and assert that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        assert [piece[offset_key] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return groups


def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(spark):
    rng = random.Random(1)
    duplicate_texts = [generate_text(rng, 20)] * 200
    other_texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(200)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *duplicate_texts,
                *other_texts,
                generate_text(rng, 5000),
            ],
            start=-5,
        )
    )
    pieces = pack(spark, with_edge_case_ids(texts), capacity=256, shard_bytes=30_000)

    assert all(len(unpacked(piece["ids"])) == piece["length"] > 0 for piece in pieces)
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    tokens_by_doc = {
        doc_id: unpacked(b"".join(piece["ids"] for piece in group))
        for doc_id, group in pieces_by_doc.items()
    }
    assert tokens_by_doc == {
        doc_id: library_ids(text) for doc_id, text in texts.items()
    }
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )

    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    sizes = {
        sequence_id: sum(piece["length"] for piece in group)
        for sequence_id, group in sequences.items()
    }
    assert all(
        size == 256 or (size < 256 and sequence_id + 1 not in sizes)
        for sequence_id, size in sizes.items()
    )
    shards_with_duplicates = {
        piece["sequence_id"] // SEQUENCES_PER_SHARD
        for piece in pieces
        if texts[piece["doc_id"]] in duplicate_texts
    }
    assert len(shards_with_duplicates) > 3


def test_most_sequences_contain_single_topic(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"the topic{n % 10}word{rng.randrange(30)}" for _ in range(12))
        for n in range(400)
    ]
    sequences = group_contiguous_pieces(
        pack(spark, enumerate(texts), capacity=256), "sequence_id", "offset"
    )
    assert (
        mean(
            len({piece["doc_id"] % 10 for piece in group}) == 1
            for group in sequences.values()
        )
        > 0.85
    )


def test_retrieves_top_neighbours_across_shards(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(20, 40)) for _ in range(60)]
    # A capacity above half the corpus gives a single initial seed, leaving all other documents unused.
    capacity = sum(len(library_ids(text)) for text in texts) * 9 // 10
    sequences = group_contiguous_pieces(
        pack(spark, enumerate(texts), capacity=capacity, shard_bytes=4000),
        "sequence_id",
        "offset",
    )
    seed, *actual = (piece["doc_id"] for piece in max(sequences.values(), key=len))
    expected = list(
        islice(build_shard_index(texts).neighbours(seed, np.arange(60) != seed), 10)
    )
    assert (
        set(actual[:10]) == set(expected)
        and actual[0] == expected[0]
        and len(sequences) == 2
    )


def test_compacted_index_has_fewer_segments_and_matches_full_scan(spark):
    rng = random.Random(4)
    n_shards = 8 * spark.sparkContext.defaultParallelism
    docs_per_shard = 30
    # Synthetic corpus with duplicate documents and high-frequency terms.
    base_texts = [
        generate_text(rng, rng.randint(1, 40)) + " the" * rng.randrange(3)
        for _ in range(n_shards * docs_per_shard)
    ]
    texts = pa.array(
        [rng.choice([text] * 6 + [base_texts[0], "the", ""]) for text in base_texts]
    )
    words = split_words(texts, LETTERS_AND_DIGITS)
    postings = Postings.of(words.hashes(), words.per_text())
    statistics = CorpusStatistics.of(
        np.bincount(postings.slots(), minlength=TERM_BUCKETS),
        len(texts),
        len(words.ends),
    )
    weights = statistics.weights(postings, words.per_text())
    shard_offsets = np.arange(n_shards + 1) * docs_per_shard
    shards = [
        split_words(texts[start : start + docs_per_shard], LETTERS_AND_DIGITS)
        for start in shard_offsets[:-1]
    ]
    rows = [
        (Segment.of_shard(n, shard.hashes(), shard.per_text()).stored(),)
        for n, shard in enumerate(shards)
    ]
    index = CorpusIndex(
        make_df(spark, "postings binary", rows),
        shard_offsets,
        spark.sparkContext.broadcast(statistics),
    )

    doc_indices = np.arange(len(texts))
    unused = doc_indices % 2 == 1
    is_seed = doc_indices % 20 == 0
    compacted = index.compacted(
        unused | is_seed, max_postings=2 * len(weights) // n_shards
    )
    assert compacted.segments.count() <= n_shards / 2
    query_args = (
        doc_indices[is_seed],
        np.ones(is_seed.sum(), bool),
        np.full(is_seed.sum(), 5),
        unused,
    )
    for seed, hits, original_hits in zip(
        query_args[0], compacted.neighbours(*query_args), index.neighbours(*query_args)
    ):
        is_query_term = np.isin(
            postings.terms, postings.terms[postings.documents == seed]
        )
        scores = (
            np.bincount(postings.documents, weights * is_query_term, len(texts))
            * unused
        )
        assert scores[hits].tolist() == pytest.approx(
            sorted(scores[scores > 0], reverse=True)[:5], rel=1e-6
        )
        assert hits.tolist() == original_hits.tolist()


def test_statistics_from_stored_segments_match_source_texts(spark):
    rng = random.Random(5)
    texts = pa.array(
        [*(generate_text(rng, rng.randint(1, 40)) for _ in range(80)), *[""] * 20]
    )
    all_words, *shards = (
        split_words(subset, LETTERS_AND_DIGITS)
        for subset in (texts, texts[:30], texts[30:80], texts[80:])
    )
    rows = [
        (Segment.of_shard(n, shard.hashes(), shard.per_text()).stored(),)
        for n, shard in enumerate(shards)
    ]
    doc_freqs = np.bincount(
        Postings.of(all_words.hashes(), all_words.per_text()).slots(),
        minlength=TERM_BUCKETS,
    )
    expected = CorpusStatistics.of(doc_freqs, len(texts), len(all_words.ends))
    assert all(
        map(
            np.array_equal,
            corpus_index.compute_corpus_statistics(
                make_df(spark, "postings binary", rows)
            ),
            expected,
        )
    )


@pytest.mark.parametrize("n_scores", [1, 1000, 2**20])
def test_top_k_hits_match_full_scan_for_any_block_size(monkeypatch, n_scores):
    monkeypatch.setattr(corpus_index, "SCORES_AT_ONCE", n_scores)
    rng = random.Random(6)
    doc_indices = np.arange(903)
    # Synthetic corpus with duplicate documents and high-frequency terms.
    base_texts = [
        generate_text(rng, rng.randint(1, 40)) + " the" * rng.randrange(3)
        for _ in doc_indices
    ]
    texts = pa.array(
        [rng.choice([text] * 4 + [base_texts[0], "the", ""]) for text in base_texts]
    )
    words = split_words(texts, LETTERS_AND_DIGITS)
    postings = Postings.of(words.hashes(), words.per_text())
    statistics = CorpusStatistics.of(
        np.bincount(postings.slots(), minlength=TERM_BUCKETS),
        len(texts),
        len(words.ends),
    )
    query_terms = [postings.terms[postings.documents == seed] for seed in range(50)]
    top_ks = np.tile([1, 3, 5, 9, 90], 10)
    offsets = lengths_to_offsets(np.array([len(terms) for terms in query_terms]))
    queries = corpus_index._QueryBatch(
        *np.unique(np.concatenate(query_terms), return_inverse=True), offsets, top_ks
    )

    top_hits, thresholds = corpus_index._top_k_hits(
        np.zeros(0, corpus_index.HIT), top_ks
    )
    for shard_docs in np.split(doc_indices, 3):
        shard_words = split_words(texts.take(shard_docs), LETTERS_AND_DIGITS)
        segment = Segment.of_shard(0, shard_words.hashes(), shard_words.per_text())
        hits = queries.hits(
            shard_docs,
            segment,
            statistics.weights(segment.postings, segment.lengths),
            thresholds,
        )
        top_hits, thresholds = corpus_index._top_k_hits(
            np.concatenate([top_hits, hits]), top_ks
        )

    weights = statistics.weights(postings, words.per_text())
    scores = np.array(
        [
            np.bincount(postings.documents, weights * np.isin(postings.terms, terms))
            for terms in query_terms
        ]
    )
    full_scan_hits = corpus_index._pack_hits(
        *scores.nonzero(), scores[scores > 0].astype(np.float32)
    )
    assert (
        top_hits.tolist()
        == corpus_index._top_k_hits(full_scan_hits, top_ks)[0].tolist()
    )


@pytest.mark.parametrize("n_levels", [2, 30, 1023])
@pytest.mark.parametrize("common_share", [0, 1 / 16, 1])
def test_quantized_bounds_preserve_hits_for_long_queries_and_duplicates(
    monkeypatch, n_levels, common_share
):
    for name, value in {
        "LEVELS": n_levels,
        "COMMON_SHARE": common_share,
        "POSTINGS_AT_ONCE": 5000,
    }.items():
        monkeypatch.setattr(corpus_index, name, value)
    rng = np.random.default_rng(7)
    doc_indices = np.arange(600)
    top_ks = np.tile([1, 4, 30], 4)
    # Synthetic weights that differ by less than one quantization level. Every tenth document is a duplicate.
    weights = rng.uniform(1, 1.001, (300, len(doc_indices))) * (
        rng.random((300, len(doc_indices))) < rng.random((300, 1))
    )
    weights[:, ::10] = weights[:, :1]
    query_terms = [
        rng.choice(len(weights), size, replace=False)
        for size in np.repeat([0, 3, 64, 300], 3)
    ]
    offsets = lengths_to_offsets(np.array([len(terms) for terms in query_terms]))
    queries = corpus_index._QueryBatch(
        np.arange(len(weights)), np.concatenate(query_terms), offsets, top_ks
    )

    top_hits, thresholds = corpus_index._top_k_hits(
        np.zeros(0, corpus_index.HIT), top_ks
    )
    for shard_docs in np.split(doc_indices, 3):
        term_ids, local_indices = weights[:, shard_docs].nonzero()
        segment = Segment(
            shard_docs,
            Postings(term_ids, local_indices.astype(np.uint16), np.ones_like(term_ids)),
            np.bincount(local_indices),
        )
        hits = queries.hits(
            shard_docs,
            segment,
            weights[term_ids, shard_docs[local_indices]],
            thresholds,
        )
        top_hits, thresholds = corpus_index._top_k_hits(
            np.concatenate([top_hits, hits]), top_ks
        )

    scores = np.array([weights[terms].sum(axis=0) for terms in query_terms])
    full_scan_hits = corpus_index._pack_hits(
        *scores.nonzero(), scores[scores > 0].astype(np.float32)
    )
    assert (
        top_hits.tolist()
        == corpus_index._top_k_hits(full_scan_hits, top_ks)[0].tolist()
    )


def test_collecting_pieces_does_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus_df = documents(spark, enumerate(["a b", "b c"]))
    pieces_df = pack_documents(
        corpus_df.mapInArrow(count_rows, corpus_df.schema),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    rows_read_before = rows_read.value
    assert sorted(unpacked(piece.ids) for piece in pieces_df.collect()) == sorted(
        map(library_ids, ["a b", "b c"])
    )
    assert rows_read.value == rows_read_before


def test_packs_documents_without_neighbours_into_full_sequences(spark):
    texts = [f"word{n}" if n % 3 else "" for n in range(90)]
    pieces = pack(spark, enumerate(texts), capacity=8, shard_bytes=15_000)
    sizes = [
        sum(piece["length"] for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert sum(sizes) == sum(len(library_ids(text)) for text in texts) and set(
        sorted(sizes)[1:]
    ) == {8}
    assert len(group_contiguous_pieces(pieces, "doc_id", "start")) == 90


def test_empty_input_returns_no_pieces(spark):
    assert pack(spark, []) == []
