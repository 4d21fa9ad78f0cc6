"""Count-weighted word shingles, DartMinHash signatures and exact weighted Jaccard similarity.

Each shingle's hash seeds a set of random points (darts) in a weight-rank plane. A dart hits a text
if it falls below the shingle's weight in that text. Each dart maps to one signature coordinate,
which keeps the lowest-ranked hit. The probability that two texts agree in a coordinate equals their
weighted Jaccard similarity. Only low-rank darts are generated, so the cost is the number of
shingles plus ``k log k`` instead of their product (Christiani, "DartMinHash", 2020).
"""

import math
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchvault.llm.words import (
    GOLDEN_GAMMA,
    PhraseHasher,
    TokenizedTexts,
    changes,
    enumerate_parts,
    mix64,
    runs,
)

_HASH_BITS = 48
MAX_TEXTS = 2 ** (64 - _HASH_BITS)
_MATRIX_CELLS = 2**22

# Inverse CDF lookup table for Poisson(1), the distribution of the dart count per unit cell.
_POISSON_CDF = list(
    accumulate(1 / math.e / math.factorial(darts) for darts in range(12))
)
_DARTS_IN_AREA = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class Shingles(NamedTuple):
    """The distinct shingles and total weight of each text in a batch."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> Self:
        """Build shingles of ``size`` lowercased words. A shorter text produces a single shingle."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"at most {MAX_TEXTS} texts can be shingled at once")
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        totals = np.maximum(words.counts - size + 1, 1)
        text_ids, positions = enumerate_parts(totals)
        starts = words.bounds[text_ids] + positions
        hashes = PhraseHasher(words).between(
            starts, starts + np.minimum(words.counts, size)[text_ids]
        )
        keys = np.sort(
            text_ids.view(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS
        )
        run_starts, weights = runs(changes(keys))
        keys = keys[run_starts]
        return cls(
            (keys >> _HASH_BITS).view(np.int64), keys % 2**_HASH_BITS, weights, totals
        )

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a text index and a hash for each unit of shingle weight.

        For each shingle, the number of units two texts share is the minimum of their weights.
        """
        shingle_idx, unit_idx = enumerate_parts(self.weights)
        return (
            self.owners[shingle_idx],
            self.hashes[shingle_idx] + unit_idx.view(np.uint64) * GOLDEN_GAMMA,
        )


def compute_signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Return a 64-bit fingerprint of the lowest-ranked dart for each text and coordinate."""
    min_ranks = np.full((len(shingles.totals), num_hashes), np.inf)
    # This rank limit fills every coordinate for most texts. The rest retry with the limit doubled.
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / shingles.totals
    text_ids, hashes, weights, _ = shingles
    while len(text_ids):
        for shingle_idx, darts, ranks in _generate_darts(
            hashes, weights, rank_limits[text_ids]
        ):
            coordinates = (
                (darts * GOLDEN_GAMMA >> 32) * np.uint64(num_hashes) >> 32
            ).view(np.int64)
            np.minimum.at(
                min_ranks.ravel(),
                text_ids[shingle_idx] * num_hashes + coordinates,
                ranks,
            )
        retry = np.isinf(min_ranks).any(axis=1)[text_ids]
        text_ids = text_ids[retry]
        hashes = hashes[retry]
        weights = weights[retry]
        rank_limits = 2 * rank_limits
    return min_ranks.view(np.uint64)


def pairwise_similarities(shingles: Shingles) -> np.ndarray:
    """Compute the weighted Jaccard similarity of every pair of texts."""
    overlaps = pairwise_overlaps(*shingles.units(), len(shingles.totals))
    return overlaps / (shingles.totals[:, None] + shingles.totals - overlaps)


def pairwise_overlaps(
    text_ids: np.ndarray, units: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the units shared by every pair of texts. Units must be unique within each text."""
    order = np.argsort(units)
    _, doc_freqs = runs(changes(units[order]))
    rows = text_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns, _ = enumerate_parts(doc_freqs[doc_freqs > 1])

    num_shared_units = np.count_nonzero(doc_freqs > 1)
    chunk_size = _MATRIX_CELLS // num_texts
    overlaps = np.zeros((num_texts, num_texts))
    for offset in range(0, num_shared_units, chunk_size):
        chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
        incidence = np.zeros(
            (num_texts, min(chunk_size, num_shared_units - offset)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - offset] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, np.bincount(text_ids, minlength=num_texts))
    return overlaps


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(shingle index, dart, rank)`` for darts below each shingle's weight and rank limit.

    Both axes are split at 0, 1, 3, 7 and so on. A region spanning ``weight_span`` in weight and
    ``rank_span`` in rank consists of ``rank_span`` columns and ``weight_span`` rows of unit cells.
    """
    candidates = np.arange(len(hashes))
    for weight_span in (2**level for level in count()):
        active = candidates = candidates[weights[candidates] > weight_span - 1]
        if not len(candidates):
            return
        for rank_span in (2**level for level in count()):
            active = active[rank_limits[active] > rank_span - 1]
            if not len(active):
                break
            # Each shingle's extent within the region, measured in columns and rows.
            widths = np.minimum(
                (weights[active] - (weight_span - 1)) * (rank_span / weight_span),
                rank_span,
            )
            heights = np.minimum(
                (rank_limits[active] - (rank_span - 1)) * (weight_span / rank_span),
                weight_span,
            )
            region_seed = mix64(np.array([weight_span << 32 | rank_span], np.uint64))
            rect_idx, darts, y = _generate_region_darts(
                mix64(hashes[active] + region_seed), widths, heights
            )
            yield active[rect_idx], darts, rank_span - 1 + y * (rank_span / weight_span)


def _generate_region_darts(
    seeds: np.ndarray, widths: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(index, dart, y)`` for the darts in rectangles of ``widths`` by ``heights`` cells."""
    num_columns = np.ceil(widths).astype(np.int64)
    rect_idx, cell_idx = enumerate_parts(
        num_columns * np.ceil(heights).astype(np.int64)
    )
    row, column = np.divmod(cell_idx, num_columns[rect_idx])
    cell_seeds = mix64(
        seeds[rect_idx] + (row << 32 | column).view(np.uint64) * GOLDEN_GAMMA
    )
    cell_idx, dart_idx = enumerate_parts(
        _DARTS_IN_AREA[(cell_seeds >> 48).view(np.int64)]
    )
    darts = mix64(cell_seeds[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
    rect_idx = rect_idx[cell_idx]
    y = row[cell_idx] + (darts >> 32).view(np.int64) * 2.0**-32
    x = column[cell_idx] + (darts & 0xFFFFFFFF).view(np.int64) * 2.0**-32
    hits = np.flatnonzero((y < heights[rect_idx]) & (x < widths[rect_idx]))
    return rect_idx[hits], darts[hits], y[hits]
