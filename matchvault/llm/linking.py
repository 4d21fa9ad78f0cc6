"""Helpers for finding links within large groups of rows without materializing all pairs.

Each group is split into tiles of bounded size, and each task compares one pair of tiles. A task
emits a spanning forest of the links it finds, so it outputs fewer edges than it has input rows.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_tile_pairs(tile: Column, num_leading: Column, num_tiles: Column) -> Column:
    """Generate a ``(left, right)`` row for each tile pair that includes ``tile``.

    The first ``num_leading`` of a group's ``num_tiles`` tiles are paired with every tile, including
    themselves. The remaining tiles do not need to be compared with each other.
    """
    partners = F.sequence(
        F.lit(0), F.when(tile < num_leading, num_tiles).otherwise(num_leading) - 1
    )

    def make_pair(other: Column) -> Column:
        return F.struct(
            F.least(tile, other).alias("left"), F.greatest(tile, other).alias("right")
        )

    return F.inline(F.transform(partners, make_pair))


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges ``(left, right)`` and return the new roots.

    An item's root is the smallest index in its component, in both the input and the result.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
