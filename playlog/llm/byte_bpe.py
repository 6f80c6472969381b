"""Byte-level BPE tokenization from a merge-rank file, with a two-tier lookup.

Most pre-tokens match a vocabulary entry exactly, and a minimal perfect hash resolves those in a single probe.
The rest fall back to BPE merging, which uses a linked list of byte spans and a min-heap of merge ranks.
"""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from playlog.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
)
from playlog.llm.corpus import select_texts
from playlog.llm.memo import TOKEN_ID_DTYPE, TokenCache, encode_word_lists
from playlog.llm.perfect_hash import PerfectHash
from playlog.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    chunk_spans,
    iter_chunks,
    map_batches,
)
from playlog.operators.columns import select_with_aliases

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOMBSTONE = -1


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token IDs in O(n log n).

    Each span is identified by its start offset and linked to both neighbours. Stale heap entries, whose end
    offset no longer matches the current pair of spans, are skipped.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle == TOMBSTONE or next_start[middle] != end:
            continue
        next_start[start], prev_start[end], next_start[middle] = end, start, TOMBSTONE
        if start and (rank := get_rank(pretoken[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


class BytePairCodec:
    """A BPE encoder and decoder that uses ranks as token IDs. Special-token strings are treated as plain text."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = ranks
        self._pattern = regex.compile(split_pattern)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        keys = pa.array(list(ranks), pa.binary())
        self._hash = PerfectHash(keys)
        self._id_in_slot = np.empty(len(ranks), TOKEN_ID_DTYPE)
        self._id_in_slot[self._hash.slots(keys)] = list(ranks.values())
        self._merged = TokenCache()

    @classmethod
    def from_file(
        cls, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern
        )

    def _merge_all(self, pretokens: list[str]) -> list[list[int]]:
        return [merge_bytes(pretoken.encode(), self._ranks) for pretoken in pretokens]

    def _encode_distinct(self, pretokens: pa.Array) -> pa.Array:
        candidate_ids = self._id_in_slot[self._hash.slots(pretokens)]
        is_miss = pc.not_equal(
            self._tokens.take(candidate_ids), pretokens.cast(pa.binary())
        )
        encoded = to_binary_array(candidate_ids, np.arange(len(pretokens) + 1))
        return pc.replace_with_mask(
            encoded,
            is_miss,
            self._merged.look_up(pretokens.filter(is_miss), self._merge_all),
        )

    def _split(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._pattern.findall(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. The array must be non-empty and contain no nulls."""
        pretokens = pa.concat_arrays(
            [self._split(texts[span]) for span in chunk_spans(texts, CHUNK_BYTES // 8)]
        )
        ids, offsets = encode_word_lists(pretokens, self._encode_distinct)
        return to_list_array(ids.view(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, offsets = flatten_list_array(id_lists)
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(
                f"the id {ids[np.asarray(tokens.is_null())][0]} is not in the vocabulary"
            )
        data, token_offsets = flatten_binary_array(tokens)
        return to_binary_array(data, token_offsets[offsets])


def encode_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without a shuffle. Null or empty text yields no tokens.

    If ``with_decoded`` is set, the IDs are decoded in the same task and the bytes are added as ``decoded``.
    Duplicate rows and rows with a null ID are encoded like any other.
    """
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
            batch = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": broadcast_codec.value.encode(chunk["text"]),
                }
            )
            yield (
                batch.append_column(
                    "decoded", broadcast_codec.value.decode(batch["ids"])
                )
                if with_decoded
                else batch
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_batches(
        select_texts(documents, id_column, text_column), encode_batches, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    codec: BytePairCodec,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes per row. Null lists and token IDs yield no bytes; unknown IDs raise."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_codec.value.decode(batch["ids"]),
                }
            )

    ids = array_compact(coalesce(col(ids_column).cast("array<int>"), array()))
    ids_df = select_with_aliases(
        encoded_df, doc_id=col(id_column).cast("bigint"), ids=ids
    )
    return map_batches(ids_df, decode_batches, "doc_id bigint, decoded binary")
