"""A corpus-wide BM25 index, stored as a table of segments. Every query runs against every segment.

Document IDs are assigned shard by shard. Initially a segment holds the postings of one shard; after compaction it
holds those of the unused documents of several. A hit's ``rank`` is a packed sort key that orders by query, then by
descending score, then by a hash of query and document, so identical queries do not all select the same duplicates.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playlog.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_offsets,
    salt_hashes,
)
from playlog.llm.bm25 import (
    DOCUMENT_BITS,
    MAX_QUERY_TERMS,
    MAX_DOCUMENTS,
    TERM_BUCKETS,
    CorpusStatistics,
    Postings,
    ShardIndex,
)
from playlog.llm.tasks import Batches, map_batches, map_groups, sum_over_partitions
from playlog.session import overridden
from playlog.sources.scratch import materialize

TIE_BITS = 20
QUERY_SHIFT = 31 + TIE_BITS
MAX_QUERIES = 2 ** (64 - QUERY_SHIFT)
QUERIES_PER_MERGE = 256
# Score queries in blocks small enough for their scores to stay in the CPU cache.
SCORES_AT_ONCE = 2**19
POSTINGS_AT_ONCE = 2**19
SEGMENT_POSTINGS = 2**21
# Terms that occur in more than this fraction of a segment's documents store their weights as dense rows.
COMMON_SHARE = 1 / 16
# Weights are quantized (rounding up) to this many levels, so the sum over a seed's top terms fits in 16 bits.
LEVELS = (2**16 - 1) // MAX_QUERY_TERMS
# Scores are ranked as float32, so a sum just below a threshold may still round up to it.
ROUNDING = 1e-6
# Score threshold for a query with fewer than k hits so far: any matching term meets it.
NO_FLOOR = float(np.finfo(np.float32).tiny)
HIT = np.dtype([("rank", np.uint64), ("document", np.int64)])


class Segment(NamedTuple):
    """Postings and word counts for a set of documents.

    An address packs the shard into the high bits and the document's index within it into the low bits.
    """

    addresses: np.ndarray
    postings: Postings
    lengths: np.ndarray

    @classmethod
    def of_shard(cls, shard: int, hashes: np.ndarray, lengths: np.ndarray) -> "Segment":
        """Build an inverted index segment from a shard's word hashes and document lengths."""
        return cls(
            shard * MAX_DOCUMENTS + np.arange(len(lengths)),
            Postings.of(hashes, lengths),
            lengths,
        )

    @classmethod
    def merged(cls, parts: list["Segment"]) -> "Segment":
        """Merge several segments into one."""
        addresses, postings, lengths = zip(*parts)
        terms, documents, counts = zip(*postings)
        starts = lengths_to_offsets(np.array([len(part) for part in lengths])).tolist()
        documents = [part + start for part, start in zip(documents, starts)]
        order = np.argsort(np.concatenate(terms), kind="stable")
        postings = Postings(
            *(
                np.concatenate(column).take(order)
                for column in (terms, documents, counts)
            )
        )
        return cls(np.concatenate(addresses), postings, np.concatenate(lengths))

    def stored(self) -> bytes:
        """Serialize the segment to bytes, run-length encoding the terms."""
        postings, buffer = self.postings, io.BytesIO()
        term_offsets = run_offsets(postings.terms)
        sizes, counts = (
            n.astype(np.min_scalar_type(n.max(initial=0)))
            for n in (np.diff(term_offsets), postings.counts)
        )
        for array in (
            self.addresses,
            postings.terms[term_offsets[:-1]],
            sizes,
            postings.documents,
            counts,
            self.lengths,
        ):
            np.save(buffer, array)
        return buffer.getvalue()


def _numbers(addresses: np.ndarray, shard_offsets: np.ndarray) -> np.ndarray:
    return shard_offsets[addresses >> DOCUMENT_BITS] + addresses % MAX_DOCUMENTS


def _deserialize_arrays(content: pa.BinaryScalar) -> Iterator[np.ndarray]:
    """Lazily deserialize the arrays written by `Segment.stored`."""
    stream = pa.BufferReader(content.as_buffer())
    while stream.tell() < stream.size():
        yield np.load(stream)


def _load_segments(
    batches: Batches, shard_offsets: np.ndarray, bitmap: np.ndarray
) -> Iterator[Segment]:
    """Load stored segments, keeping only the documents whose bits are set in ``bitmap``."""
    for batch in batches:
        for content in batch["postings"]:
            addresses = next(arrays := _deserialize_arrays(content))
            doc_ids = _numbers(addresses, shard_offsets)
            is_selected = (bitmap[doc_ids >> 3] >> (7 - (doc_ids & 7)) & 1).astype(bool)
            if is_selected.any():
                terms, sizes, documents, counts, lengths = arrays
                selected = np.flatnonzero(is_selected[documents])
                new_indices = (np.cumsum(is_selected) - 1).astype(np.uint16)
                terms = np.repeat(
                    terms, np.diff(np.searchsorted(selected, lengths_to_offsets(sizes)))
                )
                postings = Postings(
                    terms, new_indices[documents.take(selected)], counts.take(selected)
                )
                yield Segment(addresses[is_selected], postings, lengths[is_selected])


def _merged(segments: Iterator[Segment], max_postings: int) -> Iterator[Segment]:
    """Merge consecutive segments while the result stays within ``max_postings`` and `MAX_DOCUMENTS`."""
    parts, n_postings, n_documents = [], 0, 0
    for segment in segments:
        n_postings = n_postings + len(segment.postings.terms)
        n_documents = n_documents + len(segment.lengths)
        if parts and (n_postings > max_postings or n_documents > MAX_DOCUMENTS):
            yield Segment.merged(parts)
            parts = []
            n_postings = len(segment.postings.terms)
            n_documents = len(segment.lengths)
        parts.append(segment)
    if parts:
        yield Segment.merged(parts)


def _pack_hits(
    queries: np.ndarray, documents: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    queries = queries.astype(np.uint64)
    hits = np.empty(len(documents), HIT)
    # Positive floats sort in the same order as their bit patterns.
    inverted_scores = (2**31 - 1 - scores.view(np.uint32)).astype(np.uint64)
    hits["rank"] = (
        queries << QUERY_SHIFT
        | inverted_scores << TIE_BITS
        | salt_hashes(queries, documents) >> (64 - TIE_BITS)
    )
    hits["document"] = documents
    return hits


def _sparse_nonzero(mask: np.ndarray) -> np.ndarray:
    """Return the flat indices of a sparse mask's true values, scanning eight elements at a time.

    The mask's size must be a multiple of eight.
    """
    words = mask.ravel().view(np.uint64)
    word_indices = (words != 0).nonzero()[0]
    byte_indices = words[word_indices].view(bool).nonzero()[0]
    return word_indices[byte_indices >> 3] << 3 | byte_indices & 7


def _top_k_lower_bounds(bounds: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest value, using the k-th largest of its group maxima."""
    (n_rows, width), n_groups = bounds.shape, 8 * k
    if width < n_groups:
        return np.zeros(n_rows, np.int64)
    group_maxima = (
        bounds[:, : width - width % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
        .astype(np.int64)
    )
    group_maxima.partition(-k)
    return group_maxima[:, -k]


def _top_k_candidates(
    query: int, documents: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of at most about ``2 * k`` of a query's hits, including its top ``k``."""
    candidates = np.arange(len(scores))
    if len(candidates) > 2 * k:
        candidates = (scores >= np.partition(scores, -k)[-k]).nonzero()[0]
    if len(candidates) > 2 * k:
        ranks = _pack_hits(
            np.full(len(candidates), query), documents[candidates], scores[candidates]
        )["rank"]
        candidates = candidates[ranks <= np.partition(ranks, k - 1)[k - 1]]
    return candidates


class _CommonTerms(NamedTuple):
    """Dense rows of exact and quantized weights. Query i uses ``rows[offsets[i]:offsets[i + 1]]``."""

    weights: np.ndarray
    levels: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def add_levels(self, first_query: int, bounds: np.ndarray) -> None:
        """Add quantized weights to every document's score bound, for queries starting at ``first_query``."""
        for query_bounds, (start, end) in zip(
            bounds,
            pairwise(
                self.offsets[first_query : first_query + len(bounds) + 1].tolist()
            ),
        ):
            if end - start > 2:
                query_bounds += np.add.reduce(
                    self.levels.take(self.rows[start:end], axis=0), dtype=bounds.dtype
                )
            else:
                for i in range(start, end):
                    query_bounds += self.levels[self.rows[i]]

    def add_weights(
        self,
        first_query: int,
        counts: np.ndarray,
        places: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add exact weights to candidate scores, for queries starting at ``first_query``.

        ``counts`` holds the number of candidates per query, and ``places`` their document indices in the segment.
        """
        width = self.weights.shape[1]
        offsets = self.offsets[first_query : first_query + len(counts) + 1]
        n_rows = np.diff(offsets)
        candidate_offsets = lengths_to_offsets(counts)
        # With many duplicate documents, summing whole rows is cheaper than gathering individual cells.
        is_dense = counts * n_rows > width
        for query in np.flatnonzero(is_dense).tolist():
            query_slice = slice(*candidate_offsets[query : query + 2])
            sums = np.zeros(width)
            for row in self.rows[offsets[query] : offsets[query + 1]].tolist():
                sums += self.weights[row]
            scores[query_slice] += sums.take(places[query_slice])
        gather_counts = (counts * ~is_dense).repeat(n_rows)
        score_indices = concat_ranges(
            candidate_offsets[:-1].repeat(n_rows), gather_counts
        )
        cells = (self.rows[offsets[0] : offsets[-1]] * width).repeat(
            gather_counts
        ) + places.take(score_indices)
        np.add.at(scores, score_indices, self.weights.take(cells))


class _QueryBatch(NamedTuple):
    """A batch of top-k queries.

    Query i requests ``depths[i]`` hits for ``terms[offsets[i]:offsets[i + 1]]``, which index into ``vocabulary``.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    depths: np.ndarray

    def _blocks(
        self, postings: Postings, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query block, its posting indices, and their flat indices in a query-by-document matrix.

        ``starts`` and ``sizes`` locate the posting list of each vocabulary term.
        """
        n_rows = max(SCORES_AT_ONCE // width, 1)
        n_queries = len(self.depths)
        matched = np.flatnonzero((sizes > 0).take(self.terms))
        terms = self.terms.take(matched)
        offsets = np.searchsorted(matched, self.offsets)
        sizes = sizes.take(terms)
        posting_offsets = lengths_to_offsets(sizes)
        shifts = starts.take(terms) - posting_offsets[:-1]
        postings_per_query = np.diff(posting_offsets[offsets])
        row_starts = np.arange(0, n_rows * width, width)
        block_offsets = run_offsets(
            np.arange(n_queries) // n_rows,
            posting_offsets[offsets[:-1]] // POSTINGS_AT_ONCE,
        )
        for first_query, end_query in pairwise(block_offsets.tolist()):
            start = offsets[first_query]
            end = offsets[end_query]
            posting_indices = shifts[start:end].repeat(sizes[start:end])
            posting_indices += np.arange(posting_offsets[start], posting_offsets[end])
            cells = row_starts[: end_query - first_query].repeat(
                postings_per_query[first_query:end_query]
            )
            cells += postings.documents.take(posting_indices)
            yield slice(first_query, end_query), posting_indices, cells

    def hits(
        self,
        numbers: np.ndarray,
        segment: Segment,
        weights: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return a segment's hits, pruning those that are outranked or below their query's score threshold.

        First compute an upper bound on each document's score by summing its quantized weights, which are rounded
        up. Then compute exact scores only where the bound meets the threshold. This pruning is lossless.
        """
        postings = segment.postings
        if not len(postings.terms):
            return np.zeros(0, HIT)
        term_offsets = run_offsets(postings.terms)
        segment_terms = postings.terms.take(term_offsets[:-1])
        term_indices = np.minimum(
            np.searchsorted(segment_terms, self.vocabulary), len(segment_terms) - 1
        )
        starts = term_offsets[term_indices]
        sizes = np.diff(term_offsets)[term_indices] * (
            segment_terms[term_indices] == self.vocabulary
        )
        scale = (LEVELS - 1) / weights.max()
        levels = np.multiply(
            weights, scale, np.empty(len(weights), np.uint16), casting="unsafe"
        )
        levels += 1

        is_common = sizes > COMMON_SHARE * len(numbers)
        width = len(numbers) + -len(numbers) % 8
        shape = (is_common.sum(), width)
        common_indices = np.flatnonzero(is_common.take(self.terms))
        rows = (np.cumsum(is_common) - 1)[self.terms[common_indices]]
        row_offsets = np.searchsorted(common_indices, self.offsets)
        common = _CommonTerms(
            np.zeros(shape), np.zeros(shape, levels.dtype), rows, row_offsets
        )
        for row, (start, size) in enumerate(
            zip(starts[is_common].tolist(), sizes[is_common].tolist())
        ):
            selection = slice(start, start + size)
            doc_indices = postings.documents[selection].astype(np.intp)
            common.weights[row][doc_indices], common.levels[row][doc_indices] = (
                weights[selection],
                levels[selection],
            )

        n_terms = np.diff(self.offsets)
        block_hits = []
        cell_to_candidate = np.empty(max(SCORES_AT_ONCE, width), np.int32)
        for block, posting_indices, cells in self._blocks(
            postings, starts, sizes * ~is_common, width
        ):
            first_query, dtype = block.start, np.min_scalar_type(
                LEVELS * max(n_terms[block].max(), 1)
            )
            bounds = np.zeros((block.stop - first_query, width), dtype)
            np.add.at(
                bounds.ravel(),
                cells,
                levels.take(posting_indices).astype(dtype, copy=False),
            )
            common.add_levels(first_query, bounds)
            cutoffs = thresholds[block].astype(np.float64) * scale
            if (lacks_threshold := thresholds[block] == NO_FLOOR).any():
                for k in set(self.depths[block][lacks_threshold].tolist()):
                    selection = lacks_threshold & (self.depths[block] == k)
                    # An upper bound exceeds its score by at most one quantization level per term.
                    cutoffs[selection] = (
                        _top_k_lower_bounds(bounds[selection], k)
                        - n_terms[block][selection]
                    )
            cutoffs = np.clip(
                cutoffs * (1 - ROUNDING), 1, np.maximum(LEVELS * n_terms[block], 1)
            )
            is_candidate = bounds >= cutoffs.astype(dtype)[:, None]

            candidates = _sparse_nonzero(is_candidate)
            candidate_postings = is_candidate.take(cells).nonzero()[0]
            cell_to_candidate[candidates], scores = np.arange(
                len(candidates), dtype=cell_to_candidate.dtype
            ), np.zeros(len(candidates))
            np.add.at(
                scores,
                cell_to_candidate.take(cells.take(candidate_postings)),
                weights.take(posting_indices.take(candidate_postings)),
            )
            queries = candidates // width
            doc_indices = candidates - queries * width
            common.add_weights(
                first_query,
                np.bincount(queries, minlength=len(bounds)),
                doc_indices,
                scores,
            )
            queries += first_query
            scores = scores.astype(np.float32)
            hit_indices = (scores >= thresholds[queries]).nonzero()[0]
            if len(hit_indices) > 2 * self.depths[block].sum():
                by_query = np.split(
                    hit_indices,
                    queries[hit_indices].searchsorted(
                        range(first_query + 1, block.stop)
                    ),
                )
                hit_indices = np.concatenate(
                    [
                        selection[
                            _top_k_candidates(
                                query,
                                numbers[doc_indices[selection]],
                                scores[selection],
                                self.depths[query],
                            )
                        ]
                        for query, selection in enumerate(by_query, first_query)
                    ]
                )
            block_hits.append(
                (
                    queries[hit_indices],
                    numbers[doc_indices[hit_indices]],
                    scores[hit_indices],
                )
            )
        return _pack_hits(*map(np.concatenate, zip(*block_hits)))


def _unpack_query_indices(hits: np.ndarray) -> np.ndarray:
    return (hits["rank"] >> QUERY_SHIFT).astype(np.int64)


def _top_k_hits(hits: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k hits in rank order, and the score threshold for entering its top k."""
    hits = hits.take(np.argsort(hits["rank"]))
    if (hits["rank"][1:] == hits["rank"][:-1]).any():
        run_ids = parent_indices(np.diff(run_offsets(hits["rank"])))
        hits = hits.take(
            np.argsort(
                run_ids * (hits["document"].max() + 1) + hits["document"], kind="stable"
            )
        )
    counts = np.bincount(_unpack_query_indices(hits), minlength=len(depths))
    starts = lengths_to_offsets(counts)[:-1]
    is_full = counts >= depths
    thresholds = np.full(len(depths), NO_FLOOR, np.float32)
    kth_score_bits = ~hits["rank"][(starts + depths - 1)[is_full]] >> TIE_BITS & (
        2**31 - 1
    )
    thresholds[is_full] = kth_score_bits.astype(np.uint32).view(np.float32)
    return hits.take(concat_ranges(starts, np.minimum(counts, depths))), thresholds


def _pack_into_row(owner: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns grouped by ``owner`` into a single row of binary values, run-length encoding ``owner``."""
    offsets = run_offsets(owner)
    columns = {"owner": owner[offsets[:-1]], "size": np.diff(offsets), **columns}
    return pa.record_batch(
        {name: [column.tobytes()] for name, column in columns.items()}
    )


@contextmanager
def _iter_segments(segments: DataFrame) -> Iterator[DataFrame]:
    """Set up a scan that reads one segment per Arrow batch.

    Coalescing to one task per core keeps the number of hits to merge from growing with the corpus.
    """
    spark = segments.sparkSession
    with overridden(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        yield segments.coalesce(spark.sparkContext.defaultParallelism)


def _sum_segment_statistics(batches: Batches) -> np.ndarray:
    """Return the segments' document frequency per term bucket, followed by their document and word counts."""
    totals = np.zeros(TERM_BUCKETS + 2, np.int64)
    for batch in batches:
        for content in batch["postings"]:
            _, terms, sizes, _, _, lengths = _deserialize_arrays(content)
            np.add.at(totals, terms & (TERM_BUCKETS - 1), sizes.astype(np.int64))
            totals[TERM_BUCKETS:] += len(lengths), lengths.sum()
    return totals


def compute_corpus_statistics(segments: DataFrame) -> CorpusStatistics:
    """Compute corpus statistics from the serialized segments in the ``postings`` column."""
    with _iter_segments(segments) as segments_df:
        totals = sum_over_partitions(
            segments_df, _sum_segment_statistics, TERM_BUCKETS + 2
        ).astype(np.int64)
    return CorpusStatistics.of(totals[:TERM_BUCKETS], *totals[TERM_BUCKETS:].tolist())


class CorpusIndex(NamedTuple):
    """Serialized segments (in a ``postings`` column), each shard's first document ID, and corpus statistics."""

    segments: DataFrame
    firsts: np.ndarray
    statistics: Broadcast

    def _gather(
        self,
        request: tuple,
        transform: Callable[[DataFrame, Broadcast], DataFrame],
        **dtypes: np.dtype,
    ) -> list[np.ndarray]:
        """Broadcast ``request``, apply ``transform`` to the segments, and collect its `_pack_into_row` output.

        Return the ``owner`` column followed by the columns named in ``dtypes``, all sorted by ascending owner.
        """
        request_broadcast = self.segments.sparkSession.sparkContext.broadcast(request)
        dtypes = {"owner": np.int64, "size": np.int64, **dtypes}
        with _iter_segments(self.segments) as segments:
            results = transform(segments, request_broadcast).select(*dtypes).toArrow()
        request_broadcast.destroy()
        owner, sizes, *columns = (
            flatten_binary_array(results[name].combine_chunks())[0].view(dtypes[name])
            for name in dtypes
        )
        owner = np.repeat(owner, sizes)
        order = np.argsort(owner, kind="stable")
        return [column.take(order) for column in (owner, *columns)]

    def _entries(
        self, documents: np.ndarray, use_all_terms: np.ndarray, *columns: str
    ) -> list[np.ndarray]:
        """Fetch each document's top-weighted terms, or all its terms where ``use_all_terms`` is set.

        ``documents`` must be in ascending order. Return each entry's document ID and the requested ``columns``
        (``term``, ``count`` or both), ordered by document and then by descending weight.
        """
        shard_offsets = self.firsts
        statistics = self.statistics
        is_selected = np.zeros(self.firsts[-1], bool)
        is_selected[documents] = True

        def look_up_terms(
            batches: Batches, bitmap: np.ndarray, untruncated_ids: np.ndarray
        ) -> Batches:
            corpus_stats: CorpusStatistics = statistics.value
            for addresses, postings, lengths in _load_segments(
                batches, shard_offsets, bitmap
            ):
                weights = (
                    corpus_stats.weights(postings, lengths)
                    * corpus_stats.is_shared[postings.slots()]
                )
                order = np.lexsort((-weights, postings.documents))
                doc_ids = _numbers(addresses, shard_offsets)[postings.documents[order]]
                keep_mask = (positions_in_runs(doc_ids) < MAX_QUERY_TERMS) | np.isin(
                    doc_ids, untruncated_ids
                )
                terms = postings.terms[order[keep_mask]]
                counts = postings.counts[order[keep_mask]]
                yield _pack_into_row(
                    doc_ids[keep_mask], term=terms, count=counts.astype(np.int64)
                )

        def scan_segments(
            segments: DataFrame, request_broadcast: Broadcast
        ) -> DataFrame:
            schema = "owner binary, size binary, term binary, count binary"
            return map_batches(
                segments,
                lambda batches: look_up_terms(batches, *request_broadcast.value),
                schema,
            )

        return self._gather(
            (np.packbits(is_selected), documents[use_all_terms]),
            scan_segments,
            **dict.fromkeys(columns, np.int64),
        )

    def compacted(
        self, is_unused: np.ndarray, max_postings: int = SEGMENT_POSTINGS
    ) -> "CorpusIndex":
        """Return an index of only the unused documents, compacted into fewer segments with their IDs preserved."""
        spark = self.segments.sparkSession
        shard_offsets = self.firsts
        bitmap = np.packbits(is_unused)

        def compact_partition(batches: Batches) -> Batches:
            for segment in _merged(
                _load_segments(batches, shard_offsets, bitmap), max_postings
            ):
                yield pa.record_batch({"postings": [segment.stored()]})

        with _iter_segments(self.segments) as segments, overridden(
            spark, "spark.sql.files.maxRecordsPerFile", "1"
        ):
            return self._replace(
                segments=materialize(
                    map_batches(segments, compact_partition, "postings binary")
                )
            )

    def subset(self, documents: np.ndarray) -> ShardIndex:
        """Build an in-memory index of ``documents``, which must be in ascending order and fit in one shard."""
        doc_ids, terms, counts = self._entries(
            documents, np.ones(len(documents), bool), "term", "count"
        )
        lengths = np.bincount(
            np.searchsorted(documents, doc_ids), counts, len(documents)
        )
        return ShardIndex(
            np.repeat(terms << DOCUMENT_BITS, counts),
            lengths.astype(np.int64),
            self.statistics.value,
        )

    def neighbours(
        self,
        seeds: np.ndarray,
        use_all_terms: np.ndarray,
        depths: np.ndarray,
        is_unused: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the top ``depths[i]`` unused documents in the corpus for each seed i.

        Accepts up to `MAX_QUERIES` seeds in ascending order. Each query uses its seed's top-weighted terms, or all
        of them where ``use_all_terms`` is set. Fewer hits than requested means there are no more matches.
        """
        shard_offsets = self.firsts
        statistics = self.statistics
        doc_id_dtype = np.min_scalar_type(self.firsts[-1])
        seed_ids, terms = self._entries(seeds, use_all_terms, "term")
        offsets = np.append(np.searchsorted(seed_ids, seeds), len(terms))
        query_batch = _QueryBatch(
            *np.unique(terms, return_inverse=True), offsets, depths
        )

        def search_partition(
            batches: Batches, bitmap: np.ndarray, queries: _QueryBatch
        ) -> Batches:
            (top_hits, thresholds), pending_hits = (
                _top_k_hits(np.zeros(0, HIT), depths),
                [],
            )
            for segment in _load_segments(batches, shard_offsets, bitmap):
                weights = statistics.value.weights(segment.postings, segment.lengths)
                pending_hits.append(
                    queries.hits(
                        _numbers(segment.addresses, shard_offsets),
                        segment,
                        weights,
                        thresholds,
                    )
                )
                if 2 * sum(map(len, pending_hits)) > len(top_hits):
                    (top_hits, thresholds), pending_hits = (
                        _top_k_hits(np.concatenate([top_hits, *pending_hits]), depths),
                        [],
                    )
            if pending_hits:
                top_hits, _ = _top_k_hits(
                    np.concatenate([top_hits, *pending_hits]), depths
                )
            group_ids = _unpack_query_indices(top_hits) // QUERIES_PER_MERGE
            group_offsets = run_offsets(group_ids)
            serialized_hits = to_binary_array(
                top_hits.view(np.uint8), group_offsets * HIT.itemsize
            )
            yield pa.record_batch(
                {"party": group_ids[group_offsets[:-1]], "found": serialized_hits}
            )

        def merge_hits(group: pa.RecordBatch) -> pa.RecordBatch:
            top_hits, _ = _top_k_hits(
                flatten_binary_array(group["found"])[0].view(HIT), depths
            )
            return _pack_into_row(
                _unpack_query_indices(top_hits),
                document=top_hits["document"].astype(doc_id_dtype),
            )

        def search_segments(
            segments: DataFrame, request_broadcast: Broadcast
        ) -> DataFrame:
            hits_df = map_batches(
                segments,
                lambda batches: search_partition(batches, *request_broadcast.value),
                "party bigint, found binary",
            )
            return map_groups(
                hits_df,
                "party",
                merge_hits,
                "owner binary, size binary, document binary",
            )

        query_indices, documents = self._gather(
            (np.packbits(is_unused), query_batch),
            search_segments,
            document=doc_id_dtype,
        )
        return np.split(
            documents.astype(np.int64),
            np.searchsorted(query_indices, np.arange(1, len(seeds))),
        )
