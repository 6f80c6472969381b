"""Executor-side code for `compute_overlaps`: compute one tile of the sparse matrix product.

This module has no intra-package imports and is pickled by value, so executors don't need the package
installed. Each set is identified by a code with its size in the high bits and its rank by name in the
low bits.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

RANK_BITS = 32
GIANTS_PER_TILE = 4
GIANT_BASKET = 1_000

_NOTHING = np.empty(0, dtype=np.int64)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _group_rows_by_code(lists: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    codes, lengths = _flatten_lists(lists)
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return zip(
        unique_codes,
        np.split(np.repeat(np.arange(len(lengths)), lengths)[order], starts[1:]),
    )


def _top_n_indices(
    code: int, others: np.ndarray, n_shared: np.ndarray, n: int
) -> np.ndarray:
    jaccard = n_shared / ((code >> RANK_BITS) + (others >> RANK_BITS) - n_shared)
    return np.lexsort((others, -n_shared, -jaccard))[:n]


def count_tile_overlaps(
    tile: pa.Table, min_shared: int, keep_best: int | None
) -> pa.Table:
    """Count, for each probe set, how often every other set occurs in the baskets of the probe's members.

    Each row holds one member's ``basket`` of sets and the ``whole`` and ``sliced`` probes containing that
    member. Counts for whole probes are final and are filtered here; partial counts for sliced probes are
    emitted unfiltered and summed downstream.

    The few largest baskets are counted once per combination instead of once per probe. Among sets that a
    probe matches only in those baskets, equal counts rank by code, so only the first few can be top matches.
    """
    codes, lengths = _flatten_lists(tile["basket"])
    baskets = np.split(codes, np.cumsum(lengths)[:-1])
    is_large = np.zeros(len(baskets), dtype=bool)
    is_large[np.argsort(lengths)[-GIANTS_PER_TILE:]] = True
    is_large &= lengths > GIANT_BASKET

    def count_codes(rows) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate([_NOTHING, *(baskets[row] for row in rows)]),
            return_counts=True,
        )

    @cache
    def count_large_basket_codes(
        rows: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        others, n_shared = count_codes(rows)
        # Take one extra candidate, because the probe itself may be among them.
        top_n = slice(keep_best and keep_best + 1)
        candidates = (
            others[n_shared == count][top_n]
            for count in range(min_shared, len(rows) + 1)
        )
        return others, n_shared, np.concatenate([_NOTHING, *candidates])

    def compute_final_counts(
        code: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        others, n_shared = count_codes(rows[~is_large[rows]])
        if is_large[rows].any():
            large_codes, large_counts, candidates = count_large_basket_codes(
                tuple(rows[is_large[rows]])
            )
            unseen = np.setdiff1d(candidates, others, assume_unique=True)
            others = np.append(others, unseen)
            n_shared = np.append(n_shared, np.zeros_like(unseen))
            positions = np.searchsorted(large_codes, others).clip(
                max=len(large_codes) - 1
            )
            n_shared += large_counts[positions] * (large_codes[positions] == others)
        indices = np.flatnonzero((n_shared >= min_shared) & (others != code))
        if keep_best:
            indices = indices[
                _top_n_indices(code, others[indices], n_shared[indices], keep_best)
            ]
        return others[indices], n_shared[indices]

    results = [(0, _NOTHING, _NOTHING)]
    results += [
        (code, *compute_final_counts(code, rows))
        for code, rows in _group_rows_by_code(tile["whole"])
    ]
    results += [
        (code, *count_codes(rows)) for code, rows in _group_rows_by_code(tile["sliced"])
    ]
    probes, others, n_shared = zip(*results)
    return pa.table(
        {
            "code": np.repeat(probes, [len(matches) for matches in others]),
            "other_code": np.concatenate(others),
            "n_shared": np.concatenate(n_shared),
        }
    )
