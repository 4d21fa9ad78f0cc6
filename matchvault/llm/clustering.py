"""Exact k-means on integer vectors, using zone maps to prune distance computations where possible.

Vectors are sorted once along a Hilbert curve and stored in blocks, each with a min/max bounding
box. In each iteration, the bounding box prunes centroids and the block's vectors are compared with
the remaining candidates. An iteration scans the blocks once and shuffles only per-cluster sums.
All arithmetic is exact, so the result is independent of block layout and row order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.llm.tables import deduplicate_by_id
from matchvault.llm.words import split_at_offsets, flatten_strings, sizes_to_offsets
from matchvault.llm.zone_maps import find_candidate_centroids, hilbert_index, nearest
from matchvault.session import materialize

# Limit on centroid count times dimensions, since the centroids are collected and broadcast.
MAX_CENTROID_COMPONENTS = 2**22

_INT64_MAX = 2**63 - 1
# The Hilbert curve uses the highest-variance dimensions, each bucketed into cells around its mean.
_CURVE_AXES = 64
_CURVE_BITS = 4
_GRID_DEVIATIONS = 4
_COMPONENTS_PER_TASK = 2**24
_BLOCKS_SCHEMA = "ids binary, points binary, low binary, high binary"
_SUMS_SCHEMA = "cluster long, axis long, size long, total decimal(38,0)"
_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long, compared int"


class Clustering(NamedTuple):
    """The result of a k-means run.

    ``members`` has ``vec_id``, ``cluster``, the squared ``distance`` and ``compared``, the number
    of centroids evaluated. ``clusters`` has each cluster's ``centroid``, ``size`` and ``inertia``,
    the sum of its squared distances. A distance or inertia that overflows 64 bits is null.
    """

    members: DataFrame
    clusters: DataFrame


class _BlockAssignment(NamedTuple):
    ids: np.ndarray
    points: np.ndarray
    clusters: np.ndarray
    distances: np.ndarray
    compared: int


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, point)`` using floor(scale * x) per component.

    Drops rows with a null id, and vectors that are null, have the wrong length or contain a null or
    non-finite component. Rows are deduplicated by id, and other columns are ignored.
    """
    vectors_df = embeddings.select(embeddings["vec_id"].cast("long"), "embedding")
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above all other numbers, so the upper bound also rejects NaN.
    is_finite = (F.array_min(vector) > -np.inf) & (F.array_max(vector) < np.inf)
    is_complete = (F.size(vector) == dimensions) & (
        F.size(F.array_compact(vector)) == dimensions
    )
    point = F.transform(vector, lambda component: F.floor(component * scale)).alias(
        "point"
    )
    return (
        deduplicate_by_id(vectors_df, "vec_id")
        .where(is_complete & is_finite)
        .select("vec_id", point)
    )


def seed_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[list[int]]:
    """Sample up to ``num_clusters`` points in ascending order of SHA-256 of ``<seed>:<vec_id>``."""
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row.point for row in points.orderBy(sort_key).take(num_clusters)]


def k_means(
    points: DataFrame,
    initial_centroids: list[list[int]],
    max_iter: int,
    block_size: int = 512,
) -> Clustering:
    """Cluster ``(vec_id, point)`` rows of equal dimension, with centroids indexed from 0.

    Each iteration assigns every point to its nearest centroid, breaking ties by lowest index. Each
    centroid is then updated to the floor of its cluster's mean, or left unchanged if the cluster is
    empty. A final assignment follows the last iteration. Duplicate points all count and are
    distributed across tasks, however many there are. Empty input produces no members. Components at
    the limits of the 64-bit range are rejected because they indicate overflow.
    """
    spark = points.sparkSession
    centroids = np.array(initial_centroids, np.int64, ndmin=2)[: len(initial_centroids)]
    if centroids.size > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"the centroids have over {MAX_CENTROID_COMPONENTS} components"
        )
    blocks, dtype = _build_blocks(points.select("vec_id", "point"), block_size)
    for _ in range(max_iter):
        new_centroids = _update_centroids(blocks, dtype, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    members = materialize(_compute_memberships(blocks, dtype, centroids))
    inertia = F.when(F.count("distance") == F.count("*"), F.try_sum("distance"))
    stats = members.groupBy("cluster").agg(
        F.count("*").alias("size"), inertia.alias("inertia")
    )
    centroid_columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
    }
    is_empty = F.col("size").isNull()
    clusters = spark.createDataFrame(pa.table(centroid_columns)).join(
        stats, "cluster", "left"
    )
    zero_filled = {
        name: F.when(is_empty, 0).otherwise(F.col(name)) for name in ("size", "inertia")
    }
    return Clustering(
        members, materialize(clusters.withColumns(zero_filled).coalesce(1))
    )


def _build_blocks(points: DataFrame, block_size: int) -> tuple[DataFrame, np.dtype]:
    """Return the materialized blocks and their dtype, the smallest that fits every component."""
    components = points.select(F.posexplode("point").alias("axis", "x"))
    aggregations = F.count("x"), F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x")
    axis_stats = sorted(components.groupBy("axis").agg(*aggregations).collect()) or [
        (0,) * 6
    ]
    _, counts, mins, maxes, means, stddevs = zip(*axis_stats)
    if (max_abs := max(-min(mins), max(maxes))) >= _INT64_MAX:
        raise ValueError("a component does not fit 64 bits")
    dtype = np.min_scalar_type(-max_abs - 1)
    top_axes = np.argsort(stddevs)[::-1][:_CURVE_AXES]
    center = np.take(means, top_axes)
    width = np.take(stddevs, top_axes) * _GRID_DEVIATIONS + 1

    def add_hilbert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = (
                batch["point"].flatten().to_numpy().reshape(len(batch), len(counts))
            )
            cells = np.floor(
                ((vectors[:, top_axes] - center) / width + 0.5) * 2**_CURVE_BITS
            )
            keys = hilbert_index(cells.clip(0, 2**_CURVE_BITS - 1), _CURVE_BITS)
            columns = [
                _serialize_rows(keys),
                batch["vec_id"],
                _serialize_rows(vectors.astype(dtype)),
            ]
            yield pa.record_batch(columns, names=["curve", "vec_id", "packed"])

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = range(0, len(batch), block_size)
            yield pa.RecordBatch.from_pylist(
                [serialize_block(batch.slice(n, block_size)) for n in starts]
            )

    def serialize_block(rows: pa.RecordBatch) -> dict[str, bytes]:
        vectors = np.frombuffer(flatten_strings(rows["packed"])[0], dtype).reshape(
            len(rows), -1
        )
        block = {"ids": rows["vec_id"].to_numpy(), "points": vectors}
        block |= {"low": vectors.min(axis=0), "high": vectors.max(axis=0)}
        return {name: values.tobytes() for name, values in block.items()}

    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, sum(counts) // _COMPONENTS_PER_TASK)
    keyed_df = points.mapInArrow(
        add_hilbert_keys, "curve binary, vec_id long, packed binary"
    )
    sorted_df = keyed_df.repartitionByRange(
        num_partitions, "curve", "vec_id"
    ).sortWithinPartitions("curve")
    return materialize(sorted_df.mapInArrow(split_into_blocks, _BLOCKS_SCHEMA)), dtype


def _update_centroids(
    blocks: DataFrame, dtype: np.dtype, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    bc_centroids = blocks.sparkSession.sparkContext.broadcast(centroids)
    sum_dtype = np.int64 if dtype.itemsize < 8 else object

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(bc_centroids.value.shape, sum_dtype)
        sizes = np.zeros(len(bc_centroids.value), np.int64)
        for block in _assign_clusters(batches, dtype, bc_centroids.value):
            cluster_ids, counts = np.unique(block.clusters, return_counts=True)
            sorted_points = block.points[np.argsort(block.clusters)].astype(sum_dtype)
            totals[cluster_ids] += np.add.reduceat(
                sorted_points, sizes_to_offsets(counts)[:-1]
            )
            sizes[cluster_ids] += counts
        cluster, axis = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
        sums = pa.array(totals[cluster, axis].tolist(), pa.decimal128(38))
        names = ["cluster", "axis", "size", "total"]
        yield pa.record_batch([cluster, axis, sizes[cluster], sums], names=names)

    floored_mean = F.expr("(sum(total) - pmod(sum(total), sum(size))) div sum(size)")
    means = (
        blocks.mapInArrow(compute_partial_sums, _SUMS_SCHEMA)
        .groupBy("cluster", "axis")
        .agg(floored_mean)
        .toArrow()
    )
    bc_centroids.unpersist()
    cluster, axis, mean = (column.to_numpy() for column in means.columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = mean
    return new_centroids


def _compute_memberships(
    blocks: DataFrame, dtype: np.dtype, centroids: np.ndarray
) -> DataFrame:
    bc_centroids = blocks.sparkSession.sparkContext.broadcast(centroids)

    def build_member_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _assign_clusters(batches, dtype, bc_centroids.value):
            overflow_mask = block.distances > _INT64_MAX
            distances = np.where(overflow_mask, 0, block.distances).astype(np.int64)
            yield pa.record_batch(
                {
                    "vec_id": block.ids,
                    "cluster": block.clusters.astype(np.int32),
                    "distance": pa.array(distances, mask=overflow_mask),
                    "compared": np.full(len(block.ids), block.compared, np.int32),
                }
            )

    return blocks.mapInArrow(build_member_batches, _MEMBERS_SCHEMA)


def _assign_clusters(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, centroids: np.ndarray
) -> Iterator[_BlockAssignment]:
    for ids, *buffers in (block for batch in batches for block in zip(*batch.columns)):
        points, low, high = (np.frombuffer(values.as_py(), dtype) for values in buffers)
        points = points.reshape(-1, len(low))
        candidates = find_candidate_centroids(low, high, centroids)
        nearest_idx, distances = nearest(points, centroids[candidates])
        ids = np.frombuffer(ids.as_py(), np.int64)
        yield _BlockAssignment(
            ids, points, candidates[nearest_idx], distances, len(candidates)
        )


def _serialize_rows(matrix: np.ndarray) -> pa.Array:
    return split_at_offsets(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[:1].nbytes
    )
