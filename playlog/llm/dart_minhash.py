"""Weighted MinHash signatures (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's weight axis is partitioned into regions of doubling height. A Poisson process generates random
points ("darts") in each region, with positions and arrival times determined only by hashes of the element and
region. A dart hits a set if it lies below the element's weight in that set. Each dart maps to one signature
coordinate, which keeps its earliest hit. The probability that two sets agree in a coordinate equals their
weighted Jaccard similarity. Computing k coordinates for n elements takes O(k log k + n) darts instead of k * n.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playlog.llm.arrays import mix64, parent_indices, concat_ranges, salt_hashes


class _Regions(NamedTuple):
    """Regions at least partly below an element's weight: set ID, hash seed, height and fraction below the weight."""

    sets: np.ndarray
    seeds: np.ndarray
    heights: np.ndarray
    shares: np.ndarray

    def take(self, indices: np.ndarray) -> "_Regions":
        return _Regions(*(column[indices] for column in self))


def _build_regions(
    elements: np.ndarray, weights: np.ndarray, set_ids: np.ndarray
) -> _Regions:
    """Split each element's weight range into regions, where region r covers [2**r - 1, 2**(r + 1) - 1)."""
    n_regions = np.maximum(np.ceil(np.log2(weights + 1.0)), 1).astype(np.int64)
    element_indices = parent_indices(n_regions)
    levels = concat_ranges(0, n_regions)
    heights = np.exp2(levels)
    covered_fractions = (weights[element_indices] - (heights - 1)) / heights
    return _Regions(
        set_ids[element_indices],
        salt_hashes(elements[element_indices], levels),
        heights,
        covered_fractions,
    )


def _iter_dart_hits(
    regions: _Regions, time_limits: np.ndarray, n_hashes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (flat signature index, time, hash) for the darts that hit each set within its time limit."""
    last_times = np.zeros(len(regions.sets))
    n_generated = 0
    while len(last_times):
        batch_size = max(n_generated // 2, 2)
        dart_hashes = salt_hashes(
            regions.seeds,
            np.arange(n_generated + 1, n_generated + batch_size + 1)[:, None],
        )
        times = (
            np.log(((dart_hashes >> 12).view(np.int64) + 0.5) * 2.0**-52)
            / -regions.heights
        )
        times[0] += last_times
        np.cumsum(times, axis=0, out=times)
        is_within_limit = times <= time_limits[regions.sets]
        position_hashes = mix64(dart_hashes)
        hit_indices = np.flatnonzero(
            is_within_limit
            & ((position_hashes >> 32).view(np.int64) < regions.shares * 2.0**32)
        )
        cells = regions.sets * n_hashes + (
            (position_hashes.view(np.int64) & 0xFFFFFFFF) * n_hashes >> 32
        )
        yield cells.take(hit_indices), times.take(hit_indices), dart_hashes.take(
            hit_indices
        )
        active_indices = np.flatnonzero(is_within_limit[-1])
        regions = regions.take(active_indices)
        last_times = times[-1, active_indices]
        n_generated = n_generated + batch_size


def compute_dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_hashes: int,
    weight_unit: float = 1.0,
) -> np.ndarray:
    """Compute one row of ``n_hashes`` hashes per set. Set IDs start at 0, and each set needs a positive total weight.

    ``elements`` are unsigned 64-bit hashes, distinct within each set. ``weight_unit`` is the height of the lowest
    region. It should not be much larger than a typical weight, because darts above the weights are discarded.
    """
    weights = weights / weight_unit
    total_weights = np.bincount(set_ids, weights)
    if not (np.isfinite(total_weights) & (total_weights > 0)).all():
        raise ValueError("every set needs a positive, finite total weight")
    regions = _build_regions(elements, weights, set_ids)
    time_limits = n_hashes * (math.log(n_hashes) + 2) / total_weights
    min_times = np.full(len(total_weights) * n_hashes, np.inf)
    signatures = np.zeros(len(total_weights) * n_hashes, np.uint64)
    while len(regions.sets):
        for cells, times, dart_hashes in _iter_dart_hits(
            regions, time_limits, n_hashes
        ):
            np.minimum.at(min_times, cells, times)
            earliest_hits = np.flatnonzero(times == min_times[cells])
            signatures[cells[earliest_hits]] = dart_hashes[earliest_hits]
        is_incomplete = np.isinf(min_times).reshape(-1, n_hashes).any(axis=1)
        regions = regions.take(np.flatnonzero(is_incomplete[regions.sets]))
        time_limits = 2 * time_limits
    return signatures.reshape(-1, n_hashes)
