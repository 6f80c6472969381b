"""One shard of a BM25 inverted index (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# A posting is packed into 64 bits: term hash in the high bits, shard-local document index in the low bits.
DOCUMENT_BITS = 16
MAX_DOCUMENTS = 2**DOCUMENT_BITS
# Document frequencies are stored per term hash bucket, so memory use does not grow with the corpus.
TERM_BUCKETS = 2**20
BM25_K1 = 1.2
BM25_B = 0.75
MAX_QUERY_TERMS = 64


class Postings(NamedTuple):
    """Term frequencies for each (term, document) pair, sorted by term."""

    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, term_hashes: np.ndarray, doc_lengths: np.ndarray) -> "Postings":
        """Build postings from a flat array of term hashes and the length of each document."""
        if len(doc_lengths) > MAX_DOCUMENTS:
            raise ValueError(f"a shard holds at most {MAX_DOCUMENTS} documents")
        keys = term_hashes.view(np.int64) & -MAX_DOCUMENTS | parent_indices(doc_lengths)
        keys.sort()
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        return cls(keys >> DOCUMENT_BITS, keys.astype(np.uint16), np.diff(offsets))

    def slots(self) -> np.ndarray:
        """Return the hash bucket of each posting's term."""
        return self.terms & (TERM_BUCKETS - 1)


class CorpusStatistics(NamedTuple):
    """Global statistics shared by all shards: IDF per hash bucket and mean document length in words.

    ``is_shared`` marks the buckets with a document frequency greater than one.
    """

    idf: np.ndarray
    mean_length: float
    is_shared: np.ndarray

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_documents: int, n_words: int
    ) -> "CorpusStatistics":
        """Compute the statistics from per-bucket document frequencies and corpus totals."""
        doc_freqs = np.minimum(doc_freqs, n_documents)
        idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(
            idf.astype(np.float32), max(n_words, 1) / max(n_documents, 1), doc_freqs > 1
        )

    def weights(self, postings: Postings, doc_lengths: np.ndarray) -> np.ndarray:
        """Compute each posting's contribution to its document's BM25 score."""
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_lengths / self.mean_length)
        weights = postings.counts.astype(np.float64)
        denominators = length_norm.take(postings.documents)
        denominators += weights
        weights *= BM25_K1 + 1
        weights /= denominators
        weights *= self.idf.take(postings.slots())
        return weights


class ShardIndex:
    """Inverted index for finding similar documents within a shard."""

    def __init__(
        self,
        term_hashes: np.ndarray,
        doc_lengths: np.ndarray,
        statistics: CorpusStatistics,
    ):
        postings = Postings.of(term_hashes, doc_lengths)
        self._weights = statistics.weights(postings, doc_lengths)
        self._documents = postings.documents
        self._list_offsets = run_offsets(postings.terms)
        self._list_lengths = np.diff(self._list_offsets)
        self._lists = parent_indices(self._list_lengths)
        # Exclude terms that occur in only one document from queries, since they cannot match any other.
        shared_idx = np.flatnonzero(
            np.repeat(self._list_lengths > 1, self._list_lengths)
        )
        self._own_postings = shared_idx[
            np.argsort(self._documents[shared_idx], kind="stable")
        ]
        self._own_offsets = lengths_to_offsets(
            np.bincount(self._documents[shared_idx], minlength=len(doc_lengths))
        )

    def neighbours(self, seed: int, unused_mask: np.ndarray) -> Iterator[int]:
        """Yield unused documents that share a term with the seed. The caller marks those it consumes as used.

        Matches for the seed's highest-weighted terms come first, by descending BM25 score. A second query with
        all of its terms runs only if the caller keeps iterating. Ties are broken by lowest document index.
        """
        seed_postings = self._own_postings[
            self._own_offsets[seed] : self._own_offsets[seed + 1]
        ]
        term_ids = self._lists[
            seed_postings[np.argsort(-self._weights[seed_postings], kind="stable")]
        ]
        for query_terms in (term_ids[:MAX_QUERY_TERMS], term_ids):
            hits = concat_ranges(
                self._list_offsets[query_terms], self._list_lengths[query_terms]
            )
            scores = (
                np.bincount(
                    self._documents[hits], self._weights[hits], len(unused_mask)
                )
                * unused_mask
            )
            while scores[top_doc := int(scores.argmax())] > 0:
                scores[top_doc] = 0
                yield top_doc
