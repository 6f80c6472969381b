"""Binary quantization of unit vectors using learned rotations, with Hamming radii calibrated to cosine similarity.

The rotations follow Gong and Lazebnik, "Iterative Quantization: A Procrustean Approach to Learning Binary
Codes" (2011). Codes with more bits than dimensions concatenate several independently initialized rotations.
"""

from typing import NamedTuple

import numpy as np

ITERATIONS = 20
COSINE_BINS = 100
MIN_PAIRS_PER_BIN = 100
CALIBRATION_QUERIES = 1024


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Hamming distances between codes packed as 64-bit words along the last axis."""
    popcounts = np.bitwise_count(left ^ right)
    return sum(
        popcounts[..., word].astype(np.int32) for word in range(popcounts.shape[-1])
    )


def _cosine_bins(similarities: np.ndarray) -> np.ndarray:
    return np.clip((similarities + 1) / 2 * COSINE_BINS, 0, COSINE_BINS - 1).astype(
        np.int64
    )


def _fit_itq_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = u @ vt
    return rotation


class BinaryCoder(NamedTuple):
    """Encodes unit vectors as binary codes. ``radii`` holds the Hamming radius for each cosine similarity bin."""

    centre: np.ndarray
    projection: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_bits: int, coverage: float, seed: int
    ) -> "BinaryCoder":
        """Fit the rotations and calibrate radii to include a ``coverage`` fraction of the pairs in each bin."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        pca_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :n_bits]
        rotated = [
            pca_axes @ _fit_itq_rotation(centred @ pca_axes, rng)
            for _ in range(0, n_bits, pca_axes.shape[1])
        ]
        coder = cls(
            centre, np.hstack(rotated)[:, :n_bits], np.full(COSINE_BINS, n_bits)
        )
        return coder._replace(radii=coder._calibrated(sample, coverage))

    def _calibrated(self, sample: np.ndarray, coverage: float) -> np.ndarray:
        codes = self.encode(sample)
        n_bits = self.projection.shape[1]
        histogram = np.zeros((COSINE_BINS, n_bits + 1), np.int64)
        for row in range(min(len(sample), CALIBRATION_QUERIES)):
            bins = _cosine_bins(sample[row + 1 :] @ sample[row])
            np.add.at(
                histogram.ravel(),
                bins * (n_bits + 1) + hamming_distances(codes[row + 1 :], codes[row]),
                1,
            )
        cumulative_counts = np.cumsum(histogram, axis=1)
        has_enough_pairs = cumulative_counts[:, -1] >= MIN_PAIRS_PER_BIN
        radii = np.where(
            has_enough_pairs,
            (cumulative_counts < coverage * cumulative_counts[:, -1:]).sum(axis=1),
            0,
        )
        # Each radius must also cover all higher similarities. Sparse bins inherit the radius of a lower bin.
        radii = np.where(
            has_enough_pairs, np.maximum.accumulate(radii[::-1])[::-1], n_bits
        )
        radii[0] = n_bits
        return np.minimum.accumulate(radii)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return np.packbits(
            (unit_vectors - self.centre) @ self.projection > 0, axis=1
        ).view(np.uint64)

    def radius_for(self, min_similarities: np.ndarray) -> np.ndarray:
        """Return the Hamming search radius for each minimum cosine similarity. ``-inf`` covers all codes."""
        return self.radii[_cosine_bins(min_similarities)]
