"""Suffix arrays and longest previous factors (LPF) for a text shard.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008): among
suffixes that start earlier in the text, the longest match is the nearest one on either side in the suffix array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

COMPARISON_BATCH_SIZE = 2**12


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts``, and the length of each suffix's longest common
    prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel())
    lcp = np.zeros(len(starts), np.int32)
    for batch_start in range(1, len(starts), COMPARISON_BATCH_SIZE):
        batch = prefixes.take(
            suffix_array[batch_start - 1 : batch_start + COMPARISON_BATCH_SIZE], axis=0
        )
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        mismatches[:, :depth] = batch[1:] != batch[:-1]
        lcp[batch_start : batch_start + COMPARISON_BATCH_SIZE] = mismatches.argmax(
            axis=1
        )
    return suffix_array, lcp


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix array entry that starts earlier in the text.

    Uses vectorized pointer jumping over all suffixes. The search for a suffix stops once its LCP drops
    below ``at_least``.
    """
    pointers = np.arange(len(suffix_array)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= at_least)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] >= at_least]
    return lcp


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest earlier match, in text order, or 0 if below ``at_least``."""
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp, at_least)
    right_lcp = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp[::-1], 1), at_least
    )[::-1]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return np.where(factors >= at_least, factors, 0)
