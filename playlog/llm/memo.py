"""A size-bounded cache from words to token ids, so that each word is encoded about once per process."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlog.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    span_hashes,
    hash_strings,
)

Encoder = Callable[[list[str]], list[list[int]]]

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 64 * 2**20
ENCODE_BATCH_SIZE = 2048
SLOTS_PER_WORD = 2
UNKNOWN = -1


def pack_token_ids(rows: Sequence[Sequence[int]]) -> pa.Array:
    """Pack each row of token ids into a binary value of little-endian unsigned 32-bit integers."""
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return to_binary_array(
        np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE),
        lengths_to_offsets(lengths),
    )


def encode_word_lists(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode word lists as flat token ids and offsets. ``encode`` maps distinct words to packed token ids."""
    dict_array = words.flatten().dictionary_encode()
    data, offsets = flatten_binary_array(
        encode(dict_array.dictionary).take(dict_array.indices)
    )
    return (
        data.view(TOKEN_ID_DTYPE),
        offsets[lengths_to_offsets(words.value_lengths().to_numpy())]
        // TOKEN_ID_DTYPE.itemsize,
    )


def _spans_to_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert ordered, non-overlapping byte spans to a string array."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    return (
        to_binary_array(data, bounds)
        .take(np.arange(0, 2 * len(starts), 2))
        .view(pa.string())
    )


class _GrowableArray:
    """A dynamic array that over-allocates so that appends rarely require a copy."""

    def __init__(self, values: np.ndarray):
        self.values = self._space = values

    def extend(self, new_values: np.ndarray) -> None:
        start = len(self.values)
        end = len(self.values) + len(new_values)
        if end > len(self._space):
            self._space = np.empty(2 * end, self.values.dtype)
            self._space[:start] = self.values
        self.values = self._space[:end]
        self.values[start:] = new_values


class _GrowableBinaryArray:
    """An appendable Arrow binary array backed by `_GrowableArray` buffers."""

    def __init__(self):
        self._data = _GrowableArray(np.zeros(0, np.uint8))
        self.offsets = _GrowableArray(np.zeros(1, np.int32))

    def extend(self, new_values: pa.Array) -> None:
        data, offsets = flatten_binary_array(new_values)
        self.offsets.extend(
            pa.array(offsets[1:] + len(self._data.values)).cast(pa.int32()).to_numpy()
        )
        self._data.extend(data)

    def view(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.values),
            pa.py_buffer(self._data.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets.values) - 1, buffers)


class TokenCache:
    """Cache of packed token ids by word. It holds no reference to its owner, so both are freed together.

    Words get sequential ids and are indexed in a hash table, so lookup cost is independent of cache size.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._spellings, self._ids = _GrowableBinaryArray(), _GrowableBinaryArray()
        self._hashes, self._cells = _GrowableArray(np.zeros(0, np.int64)), np.full(
            1, UNKNOWN, np.int32
        )

    @property
    def _words(self) -> pa.Array:
        return self._spellings.view().view(pa.string())

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Look up a word id for each hash by linear probing, returning ``UNKNOWN`` on reaching an empty slot."""
        cached_hashes = self._hashes.values
        mask = len(self._cells) - 1
        word_ids = self._cells.take(hashes & mask).astype(np.intp)
        if len(cached_hashes):
            pending = np.flatnonzero(
                (cached_hashes.take(word_ids) != hashes) & (word_ids != UNKNOWN)
            )
            step = 0
            while len(pending):
                pending_hashes = hashes.take(pending)
                step = step + 1
                word_ids[pending] = probed_ids = self._cells.take(
                    (pending_hashes + step) & mask
                )
                pending = pending.compress(
                    (cached_hashes.take(probed_ids) != pending_hashes)
                    & (probed_ids != UNKNOWN)
                )
        return word_ids

    def _enter(self, pending_ids: np.ndarray) -> None:
        """Insert word ids into the hash table, resizing and rehashing if needed."""
        n_words = len(self._hashes.values)
        if SLOTS_PER_WORD * n_words > len(self._cells):
            self._cells = np.full(
                2 ** (SLOTS_PER_WORD * n_words).bit_length(), UNKNOWN, np.int32
            )
            # Rehash in reverse: the earliest words tend to be the most frequent, and the last write to a slot wins.
            pending_ids = np.arange(n_words)[::-1]
        slots = self._hashes.values.take(pending_ids)
        while len(pending_ids):
            slots &= len(self._cells) - 1
            free = np.flatnonzero(self._cells.take(slots) == UNKNOWN)
            self._cells[slots.take(free)] = pending_ids.take(free)
            collisions = np.flatnonzero(self._cells.take(slots) != pending_ids)
            pending_ids = pending_ids.take(collisions)
            slots = slots.take(collisions) + 1

    def _learn(self, words: pa.Array, encode: Encoder) -> np.ndarray:
        """Encode and cache each distinct word, and return a word id for every input word."""
        dict_array = words.dictionary_encode()
        uniques = dict_array.dictionary
        word_ids = len(self._hashes.values) + np.arange(len(dict_array.dictionary))
        batches = (
            np.asarray(uniques.slice(start, ENCODE_BATCH_SIZE))
            for start in range(0, len(uniques), ENCODE_BATCH_SIZE)
        )
        self._ids.extend(
            pa.concat_arrays(
                [pack_token_ids(encode(batch.tolist())) for batch in batches]
            )
        )
        self._spellings.extend(uniques)
        self._hashes.extend(hash_strings(uniques).view(np.int64))
        self._enter(word_ids)
        return word_ids.take(dict_array.indices.to_numpy())

    def _mistaken(
        self,
        word_ids: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of spans whose hash collides with a different cached word.

        Hash and length uniquely identify words of up to eight bytes, so only longer words are compared in full.
        """
        offsets = self._spellings.offsets.values
        lengths = ends - starts
        is_collision = offsets[1:].take(word_ids) - offsets.take(word_ids) != lengths
        long_indices = np.flatnonzero(lengths > 8)
        long_words = _spans_to_strings(
            data, starts.take(long_indices), ends.take(long_indices)
        )
        is_collision[long_indices] = pc.not_equal(
            self._words.take(word_ids.take(long_indices)), long_words
        )
        return np.flatnonzero(is_collision)

    def look_up_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, encode: Encoder
    ) -> pa.Array:
        """Return packed token ids for the words in ordered, non-overlapping UTF-8 spans. Words may repeat."""
        word_ids = self._numbers(span_hashes(data, starts, ends).view(np.int64))
        if len(misses := np.flatnonzero(word_ids == UNKNOWN)):
            word_ids[misses] = self._learn(
                _spans_to_strings(data, starts.take(misses), ends.take(misses)), encode
            )
        if len(misses := self._mistaken(word_ids, data, starts, ends)):
            word_ids[misses] = self._learn(
                _spans_to_strings(data, starts.take(misses), ends.take(misses)), encode
            )
        token_ids = self._ids.view().take(word_ids)
        if self._words.nbytes + self._ids.view().nbytes > self._max_bytes:
            self._forget()
        return token_ids

    def look_up(self, words: pa.Array, encode: Encoder) -> pa.Array:
        """Return packed token ids for ``words``, calling the expensive encoder only on cache misses."""
        data, offsets = flatten_binary_array(words)
        return self.look_up_spans(data, offsets[:-1], offsets[1:], encode)
