"""Exact cosine similarity join for embeddings, using the pigeonhole principle on subspaces.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
If their coordinates are split into blocks, at least one block contributes no more than an equal
share of that bound. A range join in each low-dimensional block therefore yields candidates that
include every match, and these are then verified. The vectors are rotated first to spread the
variance evenly across the blocks.

Each block is partitioned by a grid. A vector is assigned to one home cell and replicated to the
later neighbouring cells within range. Oversized cells are split into tiles. Rotated coordinates are
integers, so all tasks agree exactly on the first block in which a pair is in range, and the pair is
counted only in that block.

Instead of full vectors, the range join uses quantised *sketches*, with one byte for each coordinate
of the block and for a few extra coordinates. Full vectors are shuffled for verification only to the
tile pairs in which their sketch matched a candidate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.llm.linking import merge_components, explode_tile_pairs
from matchvault.llm.tables import deduplicate_by_id
from matchvault.llm.words import (
    GOLDEN_GAMMA,
    split_at_offsets,
    flatten_strings,
    mix64,
    sizes_to_offsets,
)
from matchvault.operators.graphs import connected_components
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import materialize

_STEPS_PER_UNIT = 2**16
_MAX_GRID_AXES = 8
_STRIP_ROWS = 128
# Rotated coordinates are about one unit in magnitude; at this step size a byte covers four times that.
_SKETCH_STEP = _STEPS_PER_UNIT // 32
_SKETCH_EXTRA_AXES = 16
_TILE_PAIR_KEYS = ("space", "block", "cell", "left", "right")
_CELLS_TYPE = "array<struct<block: int, cell: long, is_home: boolean>>"


@dataclass(frozen=True)
class Subspaces:
    """Block decomposition of rotated ``dims``-dimensional vectors for a cosine ``threshold``."""

    dims: int
    threshold: float
    max_blocks: int

    @property
    def padded(self) -> int:
        """The number of rotated coordinates: ``dims`` rounded up to a power of two."""
        return 1 << (self.dims - 1).bit_length()

    @property
    def blocks(self) -> int:
        """The number of equally sized blocks."""
        return math.gcd(self.max_blocks, self.padded)

    @property
    def budget(self) -> float:
        """The per-block squared distance bound for a match, including a margin for rounding error."""
        radius = (
            math.sqrt(2 - 2 * self.threshold) * _STEPS_PER_UNIT
            + math.sqrt(self.dims)
            + 1
        )
        return self.padded * radius**2 / self.blocks

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors, apply a randomised Hadamard transform and split them into blocks.

        The result is indexed by block, vector and axis.
        """
        unit_vectors = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        signs = np.where(
            mix64(np.arange(1, self.dims + 1, dtype=np.uint64) * GOLDEN_GAMMA) & 1,
            1,
            -1,
        )
        rotated = np.zeros((len(vectors), self.padded))
        rotated[:, : self.dims] = np.rint(unit_vectors * _STEPS_PER_UNIT) * signs
        for level in range(self.padded.bit_length() - 1):
            low, high = rotated.reshape(-1, 2, 1 << level).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
        return rotated.reshape(len(vectors), self.blocks, -1).swapaxes(0, 1).copy()

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return an int8 sketch for each vector and block.

        A sketch holds the block's quantised coordinates, followed by some from the next blocks.
        Clipping can only reduce distances, and rounding increases them by at most 1 per axis.
        """
        quantised = np.rint(np.hstack(self.split(vectors)) / _SKETCH_STEP).clip(
            -127, 127
        )
        block_size = self.padded // self.blocks
        axes = np.arange(min(block_size + _SKETCH_EXTRA_AXES, self.padded))
        block_starts = np.arange(0, self.padded, block_size)
        return quantised.astype(np.int8).take(
            block_starts[:, None] + axes, axis=1, mode="wrap"
        )

    def cells(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield ``(row indices, cell ids, is_home)`` for a grid over the axes of ``points``."""
        max_sq_dist = math.ceil(self.budget)
        # Cells are wider than twice the radius, so only the nearer neighbour per axis can be in range.
        cell_width = 2 * (math.isqrt(max_sq_dist) + 1)
        home, offset = np.divmod(points.astype(np.int64), cell_width)
        step = np.where(2 * offset < cell_width, -1, 1)
        gap = np.minimum(offset, cell_width - offset)
        weights = mix64(
            np.arange(1, points.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        yield np.arange(len(points)), home @ weights, True
        for axis_mask in map(
            np.array, filter(any, product((0, 1), repeat=points.shape[1]))
        ):
            is_later = step[:, axis_mask.argmax()] > 0
            rows = np.flatnonzero(is_later & ((gap * gap) @ axis_mask <= max_sq_dist))
            yield rows, (home[rows] + step[rows] * axis_mask) @ weights, False


def link_embeddings(
    vectors: DataFrame, threshold: float, blocks: int = 8, tile_rows: int = 8192
) -> DataFrame:
    """Link vectors that share a label and have a cosine similarity of at least ``threshold``.

    Takes ``(vec_id, embedding, label)`` rows. For each vector, returns ``n_links`` (the number of
    directly linked vectors), ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether it has that smallest id). There are no false negatives, and similarities are
    computed in double precision.

    A vector has no links if it or its label is null, or if it is empty, zero or has a null or
    non-finite component. Vectors of different dimensions are never linked. Rows with a null id are
    dropped, duplicate ids count once, other columns are ignored, and empty input gives empty output.

    ``blocks`` must be a power of two. A task holds at most about ``2 * tile_rows`` vectors.
    """
    embedding = F.col("embedding")
    rows = vectors.select(vectors["vec_id"].cast("long"), "label", "embedding")
    rows = deduplicate_by_id(rows, "vec_id")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid_vector = is_finite & F.exists(embedding, lambda value: value != 0)
    valid_rows = rows.where(F.col("label").isNotNull() & is_valid_vector)

    # Collapse identical vectors into one node before comparing.
    nodes = materialize(
        valid_rows.groupBy("label", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    candidates = _filter_candidates(
        _assign_to_cells(nodes, threshold, blocks, tile_rows), threshold, blocks
    )
    candidate_vectors = skew_safe_join(
        candidates, nodes.drop("label").hint("merge"), "node"
    )
    matches = materialize(_compare(candidate_vectors, threshold, blocks))
    roots = connected_components(matches.selectExpr("node AS a", "root AS b"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))

    duplicates = skew_safe_join(
        valid_rows, nodes.where(F.col("copies") > 1), ["label", "embedding"]
    )
    members = rows.select("vec_id").join(
        duplicates.drop("label", "embedding"), "vec_id", "left"
    )
    members = members.withColumn("node", F.coalesce("node", "vec_id"))
    return skew_safe_join(
        members, degrees.join(roots, "node", "left"), "node", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(root, node) AS component_id",
        "coalesce(root, node) = vec_id AS kept",
    )


def _assign_to_cells(
    nodes: DataFrame, threshold: float, blocks: int, tile_rows: int
) -> DataFrame:
    """Return one row per node and tile pair, for its home cells and the cells it is replicated to."""
    nodes = nodes.withColumn("dims", F.size("embedding"))
    # Each grid axis roughly halves the vectors per cell, but adds replicas.
    num_axes = F.greatest(F.lit(1), F.ceil(F.log2(F.count("*") / tile_rows)))
    spaces = nodes.groupBy("label", "dims").agg(
        F.min("node").alias("space"),
        F.least(num_axes, F.lit(_MAX_GRID_AXES)).alias("axes"),
    )

    @F.arrow_udf(_CELLS_TYPE)
    def cells_udf(embeddings: pa.Array, num_axes: pa.Array) -> pa.Array:
        return _compute_cells(embeddings, num_axes.to_numpy(), threshold, blocks)

    @F.arrow_udf("array<binary>")
    def sketches_udf(embeddings: pa.Array) -> pa.Array:
        return _compute_sketches(embeddings, threshold, blocks)

    assignments = materialize(
        skew_safe_join(
            nodes, broadcast_if_small(spaces, spaces.count()), ["label", "dims"]
        ).select(
            *("space", "node", "dims"),
            cells_udf("embedding", "axes").alias("cells"),
            sketches_udf("embedding").alias("sketch"),
        )
    )
    assignments = assignments.select("*", F.inline("cells")).drop("cells")
    assignments = assignments.withColumn("sketch", F.get("sketch", "block"))

    cell_keys = ["space", "block", "cell"]
    is_home = F.col("is_home")
    hot_cells = materialize(
        assignments.groupBy(*cell_keys)
        .agg(F.count_if(is_home).alias("homes"), F.count_if(~is_home).alias("visitors"))
        .where(F.col("homes") + F.col("visitors") > 2 * tile_rows)
        .select(
            *cell_keys,
            F.ceil(F.col("homes") / tile_rows).alias("home_tiles"),
            F.ceil(F.col("visitors") / tile_rows).alias("visitor_tiles"),
        )
    )
    home_tiles = F.col("home_tiles")
    replica_tiles = F.col("visitor_tiles")
    # Unless the cell is oversized, replicas share a single tile with the home rows.
    tile = F.when(
        is_home | (replica_tiles == 0), F.pmod(F.xxhash64("node"), home_tiles)
    )
    tile = tile.otherwise(home_tiles + F.pmod(F.xxhash64("node"), replica_tiles))
    return (
        skew_safe_join(
            assignments,
            broadcast_if_small(hot_cells, hot_cells.count()),
            cell_keys,
            "left",
        )
        .fillna({"home_tiles": 1, "visitor_tiles": 0})
        .where(home_tiles > 0)
        .withColumn("tile", tile)
        .select(
            "*",
            explode_tile_pairs(F.col("tile"), home_tiles, home_tiles + replica_tiles),
        )
        .drop("home_tiles", "visitor_tiles")
    )


def _compute_cells(
    embeddings: pa.Array, num_axes: np.ndarray, threshold: float, blocks: int
) -> pa.Array:
    dims = pc.list_value_length(embeddings).to_numpy()
    chunks = []
    for dim, grid_axes in set(zip(dims.tolist(), num_axes.tolist())):
        group_rows = np.flatnonzero((dims == dim) & (num_axes == grid_axes))
        subspaces = Subspaces(dim, threshold, blocks)
        for block, points in enumerate(
            subspaces.split(_to_scaled_matrix(embeddings.take(group_rows)))
        ):
            for rows, cells, is_home in subspaces.cells(points[:, :grid_axes]):
                count = len(rows)
                chunks.append(
                    (
                        group_rows[rows],
                        np.full(count, block, np.int32),
                        cells,
                        np.full(count, is_home),
                    )
                )
    row_ids, *fields = map(np.concatenate, zip(*chunks))
    structs = pa.StructArray.from_arrays(fields, ["block", "cell", "is_home"])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row_ids)), structs.take(np.argsort(row_ids))
    )


def _compute_sketches(embeddings: pa.Array, threshold: float, blocks: int) -> pa.Array:
    dims = pc.list_value_length(embeddings).to_numpy()
    chunks = []
    for dim in np.unique(dims).tolist():
        sketches = Subspaces(dim, threshold, blocks).sketches(
            _to_scaled_matrix(embeddings.filter(dims == dim))
        )
        count, num_blocks, width = sketches.shape
        values = split_at_offsets(
            sketches.tobytes(), np.arange(0, sketches.size + 1, width)
        ).cast(pa.binary())
        chunks.append(
            pa.ListArray.from_arrays(np.arange(count + 1) * num_blocks, values)
        )
    return pa.concat_arrays(chunks).take(np.argsort(np.argsort(dims, kind="stable")))


def _filter_candidates(placed: DataFrame, threshold: float, blocks: int) -> DataFrame:
    """Keep rows whose sketch has a candidate match in their tile pair, and drop the sketch."""

    def filter_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
        subspaces = Subspaces(rows["dims"][0].as_py(), threshold, blocks)
        data, _ = flatten_strings(rows["sketch"].combine_chunks())
        sketches = (
            np.frombuffer(data, np.int8).reshape(len(rows), -1).astype(np.float64)
        )
        block_coords = sketches[:, : subspaces.padded // subspaces.blocks].copy()
        block_bound = _sketch_distance_bound(subspaces.budget, block_coords.shape[1])
        total_bound = _sketch_distance_bound(
            subspaces.budget * subspaces.blocks, sketches.shape[1]
        )
        has_candidate = np.zeros(len(rows), bool)
        for left, right, in_range in _range_join(
            block_coords, block_bound, *_split_join_sides(key, rows)
        ):
            in_range &= _within_distance(sketches[left], sketches[right], total_bound)
            has_candidate[left[in_range.any(axis=1)]] = has_candidate[
                right[in_range.any(axis=0)]
            ] = True
        return rows.drop_columns(["dims", "sketch"]).filter(has_candidate)

    schema = placed.drop("dims", "sketch").schema.toNullable()
    return placed.groupBy(*_TILE_PAIR_KEYS).applyInArrow(filter_tile_pair, schema)


def _sketch_distance_bound(max_sq_dist: float, num_axes: int) -> float:
    return (math.sqrt(math.ceil(max_sq_dist)) / _SKETCH_STEP + math.sqrt(num_axes)) ** 2


def _split_join_sides(key: tuple, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean row masks for the left and right sides of a tile pair."""
    *_, left, right = (value.as_py() for value in key)
    tile = rows["tile"].to_numpy()
    return rows["is_home"].to_numpy() & (tile == left), tile == right


def _compare(placed: DataFrame, threshold: float, blocks: int) -> DataFrame:
    """Verify candidates and return ``(node, links, root)`` per tile pair in which a node has links."""

    def compare_tile_pair(key: tuple, rows: pa.Table) -> pa.Table:
        block = key[_TILE_PAIR_KEYS.index("block")].as_py()
        rows = rows.sort_by("node")
        node_ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        vectors = _to_scaled_matrix(rows["embedding"].combine_chunks())
        subspaces = Subspaces(vectors.shape[1], threshold, blocks)
        degrees = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left, right in _find_links(
            vectors, subspaces, block, *_split_join_sides(key, rows)
        ):
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = merge_components(roots, left, right)
        return pa.table(
            {"node": node_ids, "links": degrees, "root": node_ids[roots]}
        ).filter(degrees > 0)

    return placed.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        compare_tile_pair, "node long, links long, root long"
    )


def _find_links(
    vectors: np.ndarray,
    subspaces: Subspaces,
    block: int,
    is_left: np.ndarray,
    is_right: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct links between two sets of rows whose first in-range block is ``block``."""
    points = subspaces.split(vectors)
    sq_norms = (vectors * vectors).sum(axis=1)
    for left, right, is_linked in _range_join(
        points[block], subspaces.budget, is_left, is_right
    ):
        norm_products = np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        is_linked &= (
            vectors[left] @ vectors[right].T / norm_products >= subspaces.threshold
        )
        for prev_block in points[:block]:
            if is_linked.any():
                is_linked &= ~_within_distance(
                    prev_block[left], prev_block[right], subspaces.budget
                )
        rows, columns = np.nonzero(is_linked)
        yield left[rows], right[columns]


def _range_join(
    points: np.ndarray, max_sq_dist: float, is_left: np.ndarray, is_right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``(left rows, right rows, in-range mask)``, reporting each pair once.

    Sweeps along the last axis, comparing each strip of left rows with the right rows within range.
    """
    sweep_coords = points[:, -1]
    radius = math.sqrt(max_sq_dist) + 1
    order = np.argsort(sweep_coords)
    sorted_left = order[is_left[order]]
    sorted_right = order[is_right[order]]
    # A row on both sides is probed only by earlier rows, so that no pair is tested twice.
    rank = np.where(is_left, np.argsort(order), len(points))
    for start in range(0, len(sorted_left), _STRIP_ROWS):
        left = sorted_left[start : start + _STRIP_ROWS]
        bounds = sweep_coords[left[0]] - radius, sweep_coords[left[-1]] + radius
        right = sorted_right[
            slice(*np.searchsorted(sweep_coords[sorted_right], bounds))
        ]
        right = right[rank[left[0]] < rank[right]]
        in_range = _within_distance(points[left], points[right], max_sq_dist) & (
            rank[left, None] < rank[right]
        )
        rows = in_range.any(axis=1)
        columns = in_range.any(axis=0)
        yield left[rows], right[columns], in_range[rows][:, columns]


def _within_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a pairwise mask of the integer-valued points within the given squared distance."""
    scores = (2 * left) @ right.T
    scores -= (right * right).sum(axis=1)
    return scores >= (left * left).sum(axis=1, keepdims=True) - math.ceil(max_sq_dist)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to keep squares finite."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
