"""Partition a corpus into byte-balanced shards using a k-d tree over its metadata.

Each node is split at the byte-weighted median of the dimension with the highest byte-weighted
variance. This co-locates similar documents, so a reader filtering on language or source can skip
most shards. All nodes at one level are split together. Medians are exact and computed without
sorting: each pass builds a byte-weighted histogram of a key range and narrows it to one bin.

Only DataFrame expressions are used. The driver collects one row per node, never documents.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchvault.functions.numbers import WIDE_DECIMAL
from matchvault.llm.tables import deduplicate_by_id, with_position
from matchvault.operators.joins import skew_safe_join
from matchvault.session import materialize, estimate_num_tasks

# Caps the size of the node tables, which are collected and broadcast.
MAX_SHARDS = 2**20

_COORDINATE_STEPS = 2**16 - 1
_TIEBREAK_BITS = 46
_BINS = 4096
_TEXT_KEY_COLUMNS = ["text_crc32", "size"]


class _MedianSearch(NamedTuple):
    """Search state: a node's median is ``wanted`` bytes into keys ``[low, high]`` on ``axis``."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: int


class _NodeSplit(NamedTuple):
    """A split that moves points whose key on ``axis`` exceeds ``last`` to node ``right``."""

    shard: int
    axis: int
    last: int
    right: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> DataFrame:
    """Assign each document to a shard, returning ``(doc_id, size, text_crc32, shard, slot)``.

    Nodes are split until each leaf holds about ``target_bytes``, or ``1 / shards`` of the total if
    ``shards`` is set. ``size`` is the text's UTF-8 byte length (0 if null) plus one separator byte.
    ``slot`` is the zero-based position within the shard, in a deterministic pseudo-random order.

    Numeric ``dimensions`` are log-scaled and others are hashed; nulls sort first. Ties are broken
    by a hash of the text, so a constant dimension does not cause skew.

    Documents with identical text use the metadata of the smallest id and always share a shard.
    Shard sizes deviate from the mean by at most the largest such group, so some shards may be empty
    when there are very few texts. A group's weight is capped at one shard's bytes: an oversized
    group produces an oversized shard, and the remaining data is balanced across the others.

    Rows with a null id are dropped, ids are deduplicated, and extra columns are ignored. Empty
    input returns an empty DataFrame.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = docs.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.array(*[_dimension_value(docs, name) for name in dimensions]).alias("point"),
    )
    doc_metadata = materialize(deduplicate_by_id(doc_metadata))
    ranges = _ranges("point", len(dimensions))
    num_rows, total_bytes, extents = doc_metadata.agg(
        F.count("*"), F.zeroifnull(F.sum("size")), ranges
    ).first()
    shards = max(1, -(-total_bytes // target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards are not between 1 and {MAX_SHARDS}")

    spark = docs.sparkSession
    text_groups = doc_metadata.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.min_by(F.struct("doc_id", "point"), "doc_id").alias("first"),
        F.sum("size").alias("bytes"),
    )
    shard_bytes = _bytes_per_shard(text_groups, total_bytes, shards)
    points = _build_points(doc_metadata, text_groups, extents, math.ceil(shard_bytes))
    points = materialize(
        points.withColumn("shard", F.lit(0)).repartition(
            estimate_num_tasks(spark, num_rows)
        )
    )
    # Each node is keyed by its first shard; ``node_ends`` holds the exclusive end of its range.
    node_ends = {0: shards}
    while splits := _find_node_splits(points, len(dimensions), node_ends, shard_bytes):
        for split in splits:
            node_ends[split.right], node_ends[split.shard] = (
                node_ends[split.shard],
                split.right,
            )
        new_shard = F.when(_sort_key() > F.col("last"), F.col("right")).otherwise(
            F.col("shard")
        )
        joined = points.join(_broadcast_nodes(spark, splits), "shard", "left")
        points = materialize(
            joined.withColumn("shard", new_shard.cast("int")).select(points.columns)
        )
    assignments = points.select("doc_id", "size", "text_crc32", "shard")
    return with_position(assignments, "slot", "shard", ["doc_id"])


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet to ``<output_dir>/shard=<n>/``, sorted by slot.

    Existing ``shard`` and ``slot`` columns are replaced; all others are passed through.
    """
    positions = assignments.select("doc_id", "shard", "slot")
    sharded_docs = (
        deduplicate_by_id(docs).drop("shard", "slot").join(positions, "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _dimension_value(docs: DataFrame, name: str) -> Column:
    """Encode a dimension column as a finite double, or null."""
    if not isinstance(docs.schema[name].dataType, NumericType):
        return F.when(docs[name].isNotNull(), F.hash(docs[name]).cast("double"))
    value = docs[name].cast("double")
    return F.when(F.abs(value) < float("inf"), F.signum(value) * F.log1p(F.abs(value)))


def _ranges(column: str, num_axes: int) -> Column:
    values = [F.col(column)[axis] for axis in range(num_axes)]
    return F.array(*[F.array(F.min(value), F.max(value)) for value in values]).alias(
        "ranges"
    )


def _bytes_per_shard(text_groups: DataFrame, total_bytes: int, shards: int) -> float:
    """Return the mean shard size after reserving one shard for each oversized group."""
    for (group_bytes,) in (
        text_groups.select("bytes").orderBy(F.desc("bytes")).take(shards)
    ):
        if group_bytes * shards > total_bytes:
            total_bytes = total_bytes - group_bytes
            shards = shards - 1
    return max(total_bytes / shards, 1)


def _build_points(
    doc_metadata: DataFrame,
    text_groups: DataFrame,
    extents: list[list[float]],
    max_weight: int,
) -> DataFrame:
    """Quantize each document's ``coordinates`` to a common integer scale and add a tiebreaker.

    Identical texts share both values, and the smallest id carries the group's entire ``weight``.
    """
    joined = skew_safe_join(
        doc_metadata, text_groups.where("bytes > size"), _TEXT_KEY_COLUMNS, "left"
    )
    point = F.coalesce("first.point", "point")

    def quantize_axis(axis: int, low: float | None, high: float | None) -> Column:
        normalized = (point[axis] - (low or 0.0)) / (
            (high or 0.0) - (low or 0.0) or 1.0
        )
        return F.coalesce(F.floor(normalized * (_COORDINATE_STEPS - 1)) + 1, F.lit(0))

    group_weight = F.least(F.coalesce("bytes", "size"), F.lit(max_weight))
    return joined.select(
        "doc_id",
        *_TEXT_KEY_COLUMNS,
        F.array(
            *[quantize_axis(axis, *bounds) for axis, bounds in enumerate(extents)]
        ).alias("coordinates"),
        F.pmod(F.xxhash64(*_TEXT_KEY_COLUMNS), 2**_TIEBREAK_BITS).alias("tie"),
        F.when(F.col("doc_id") > F.col("first.doc_id"), 0)
        .otherwise(group_weight)
        .alias("weight"),
    )


def _moments(num_axes: int) -> Column:
    """Compute the weighted sum and weighted sum of squares of the coordinates on each axis."""
    weight = F.col("weight").cast(WIDE_DECIMAL)
    values = [F.col("coordinates")[axis] for axis in range(num_axes)]
    return F.array(
        *[F.array(F.sum(weight * x), F.sum(weight * (x * x))) for x in values]
    )


def _sort_key() -> Column:
    """Return a point's sort key along its node's ``axis``."""
    return F.shiftleft(
        F.get("coordinates", F.col("axis").cast("int")), _TIEBREAK_BITS
    ) + F.col("tie")


def _find_node_splits(
    points: DataFrame, num_axes: int, node_ends: dict[int, int], shard_bytes: float
) -> list[_NodeSplit]:
    """Find a split for each non-empty node that spans more than one shard."""
    midpoints = {
        start: (start + end) // 2 for start, end in node_ends.items() if end - start > 1
    }
    if not midpoints:
        return []
    aggregations = F.sum("weight"), _ranges("coordinates", num_axes), _moments(num_axes)
    node_stats = points.groupBy("shard").agg(*aggregations)
    searches, preceding_bytes = [], 0
    for shard, size, ranges, moments in sorted(node_stats.collect()):
        if shard in midpoints:
            scaled_variances = [
                size * int(sum_squares) - int(weighted_sum) ** 2
                for weighted_sum, sum_squares in moments
            ]
            axis = scaled_variances.index(max(scaled_variances))
            low, high = ranges[axis]
            # Target a global byte offset so that errors from earlier splits do not accumulate.
            target_offset = min(
                max(round(midpoints[shard] * shard_bytes) - preceding_bytes, 1), size
            )
            key_range = low << _TIEBREAK_BITS, ((high + 1) << _TIEBREAK_BITS) - 1
            searches.append(_MedianSearch(shard, axis, *key_range, target_offset))
        preceding_bytes += size
    splits = []
    while searches:
        narrowed = _narrow_searches(points, searches)
        searches = [search for search, _ in narrowed if search.low < search.high]
        for (shard, axis, low, high, target_offset), size in narrowed:
            if low == high:
                splits.append(
                    _NodeSplit(
                        shard, axis, low - (2 * target_offset < size), midpoints[shard]
                    )
                )
    return splits


def _narrow_searches(
    points: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[_MedianSearch, int]]:
    """Narrow each search to the bin containing its median, returning it with that bin's bytes."""
    bins = (
        points.join(_broadcast_nodes(points.sparkSession, searches), "shard")
        .withColumn("key", _sort_key())
        .where("key BETWEEN low AND high")
        .withColumn("bin", F.expr(f"(key - low) div ((high - low) div {_BINS} + 1)"))
        .groupBy("shard", "axis", "wanted", "bin")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("bytes"),
        )
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("bytes")
    bins = bins.withColumn("wanted", F.col("wanted") - preceding_bytes)
    median_bins = (
        bins.where("wanted BETWEEN 1 AND bytes")
        .select(*_MedianSearch._fields, "bytes")
        .collect()
    )
    return [(_MedianSearch(*search), size) for *search, size in median_bins]


def _broadcast_nodes(
    spark: SparkSession, nodes: Sequence[_MedianSearch] | Sequence[_NodeSplit]
) -> DataFrame:
    """Build a broadcast DataFrame of nodes from one JSON literal to avoid using Python workers."""
    rows = F.explode(
        F.from_json(F.lit(json.dumps(nodes)), "array<array<bigint>>")
    ).alias("row")
    columns = [
        F.col("row")[index].alias(name) for index, name in enumerate(nodes[0]._fields)
    ]
    return F.broadcast(spark.range(1, numPartitions=1).select(rows).select(columns))
