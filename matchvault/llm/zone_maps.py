"""Hilbert curve ordering of integer vectors and centroid pruning by bounding box."""

import numpy as np

# Limits the distances held in memory at once, regardless of how many centroids survive pruning.
_MATRIX_CELLS = 2**21


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid ``cells`` as big-endian bytes.

    Coordinates must be below ``2**bits``. Consecutive cells on the curve are adjacent in the grid
    (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = cells.T.astype(np.min_scalar_type(2**bits - 1), order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask - invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit in range(bits - 1, 0, -1):
        axes ^= (last_axis >> bit & 1) * (2**bit - 1)
    interleaved_bits = np.concatenate(
        [axes >> bit & 1 for bit in reversed(range(bits))]
    )
    return np.packbits(interleaved_bits.T, axis=1)


def find_candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return indices of centroids that may be nearest, or tied, for a point in the bounding box.

    The best centroid has the smallest maximum distance to the box. A centroid is pruned if its
    minimum distance exceeds that bound, or if it is farther than the best centroid even from its
    most favourable corner (Kanungo et al., "An efficient k-means clustering algorithm", 2002).
    """
    low, high, centroids = _to_exact_dtype(low, high, centroids)
    min_sq_distances = _squared_norms(
        np.minimum(np.maximum(centroids, low), high) - centroids
    )
    max_sq_distances = _squared_norms(np.maximum(centroids - low, high - centroids))
    indices = np.flatnonzero(min_sq_distances <= max_sq_distances.min())
    candidates = centroids[indices]
    best = centroids[max_sq_distances.argmin()]
    corners = np.where(candidates > best, high, low)
    return indices[
        _squared_norms(corners - candidates) <= _squared_norms(corners - best)
    ]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and exact squared distance."""
    points, centroids = _to_exact_dtype(points, centroids)
    norms = _squared_norms(centroids)
    chunk_size = max(_MATRIX_CELLS // len(centroids), 1)
    chunks = np.split(points, range(chunk_size, len(points), chunk_size))
    labels = np.concatenate(
        [(norms - 2 * (chunk @ centroids.T)).argmin(axis=1) for chunk in chunks]
    )
    return labels, _squared_norms(points - centroids[labels])


def _to_exact_dtype(*vectors: np.ndarray) -> list[np.ndarray]:
    """Cast integer vectors to float64 if all squared distances stay exact, else to Python ints."""
    max_abs = max(max(-int(array.min()), int(array.max())) for array in vectors)
    fits_float64 = vectors[0].shape[-1] * (2 * max_abs) ** 2 <= 2**53
    return [array.astype(np.float64 if fits_float64 else object) for array in vectors]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
