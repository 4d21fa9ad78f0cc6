"""Near-duplicate detection using LSH banding of DartMinHash signatures and exact verification.

1. Documents with identical shingles are deduplicated.
2. Documents whose signatures match in a band share a bucket. Buckets with the same leader (smallest
   id) are merged into a candidate group, so a text is shuffled once per group, not once per bucket.
3. Each group is split into tiles, and each tile is compared exactly with itself and the leader.
   Groups that fit in one tile or are now connected need no further work.
4. In the remaining groups, outliers (members outside the largest class) are compared with every
   tile. Documents with too much weight in unshared shingles cannot reach the threshold, and are
   pruned first.

Similar documents that share a bucket therefore always end up in the same class, while the cost stays
roughly linear for very large groups of near duplicates or of documents that only share a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.llm.dart_minhash import (
    Shingles,
    pairwise_overlaps,
    compute_signatures,
    pairwise_similarities,
)
from matchvault.llm.linking import merge_components, explode_tile_pairs
from matchvault.llm.tables import deduplicate_texts_by_id, map_texts
from matchvault.llm.words import (
    GOLDEN_GAMMA,
    changes,
    rebatch_by_size,
    split_at_offsets,
    mix64,
    sizes_to_offsets,
    runs,
)
from matchvault.operators.graphs import connected_components
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import (
    materialize,
    materialize_and_count,
    get_shuffle_partitions,
)

_CHUNK_BYTES = 2**19
_CHUNK_ROWS = 256
_SHINGLES_PER_TILE = 2**18
_SHINGLES_PER_PART = 2**21
_ROUNDING_TOLERANCE = 1e-9
_DIFFERENCES_SCHEMA = "leader long, doc_id long, copies long, total long, units array<long>, is_stray boolean"


@dataclass(frozen=True)
class SimilarityRule:
    """Settings for linking documents with a weighted Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``shingle_words`` lowercased, whitespace-delimited words, weighted by
    its frequency in the text. With the default ``bands`` and ``band_size``, the false negative rate
    is 1 in 20,000 at a similarity of 0.8 and 1 in two million at 0.85. Pairs below the threshold
    are never linked. Each task compares at most about ``2 * tile_rows`` documents.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_rows: int = 512


def find_near_duplicate_classes(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Group ``(doc_id, text)`` into near-duplicate classes and return ``(doc_id, class_id, kept)``.

    ``class_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts are never truncated, and the threshold is inclusive. A text shorter than one
    shingle only matches texts with the same words, so null, empty and blank texts form one class.
    Rows with a null id are dropped, ids are deduplicated and other columns are ignored. Empty input
    produces empty output.
    """
    classes = _assign_classes(deduplicate_texts_by_id(docs), rule)
    return classes.selectExpr("doc_id", "class_id", "class_id = doc_id AS kept")


def count_near_duplicate_links(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the output of :func:`find_near_duplicate_classes` with an added ``n_links`` column.

    ``n_links`` is the exact number of other documents in the class that a document is similar to.
    By the triangle inequality for Jaccard distance, texts within half the maximum link distance of
    their class leader are all linked, so they are counted without pairwise comparison. Only the
    outliers are compared with the whole class, in tiles, using just the shingles that differ from
    the leader. The extra cost is proportional to the number of outliers times the class size.
    """
    texts = deduplicate_texts_by_id(docs)
    classes, _ = materialize_and_count(_assign_classes(texts, rule))
    nodes = classes.groupBy("class_id", "node", "weight").count()
    nodes, _ = materialize_and_count(nodes.toDF("leader", "doc_id", "weight", "copies"))
    multi_node_classes = (
        nodes.groupBy("leader")
        .agg(
            _required_tile_count(F.lit(True), rule).alias("tiles"),
            F.count("*").alias("nodes"),
        )
        .where("nodes > 1")
    )
    members, count = materialize_and_count(
        skew_safe_join(nodes, multi_node_classes, "leader")
    )
    differences = materialize(_diff_against_leader(members, count, texts, rule))

    inliers = differences.where("NOT is_stray").select("leader", "doc_id", "copies")
    inlier_counts = inliers.groupBy("leader").agg(F.sum("copies").alias("core"))
    link_counts = (
        nodes.where("copies > 1")
        .selectExpr("doc_id AS node", "copies - 1 AS links")
        .union(
            skew_safe_join(inliers, inlier_counts, "leader").selectExpr(
                "doc_id", "core - copies"
            )
        )
        .union(_count_outlier_links(differences, rule))
    )
    link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    return skew_safe_join(classes, link_counts, "node", "left").selectExpr(
        "doc_id",
        "class_id",
        "class_id = doc_id AS kept",
        "coalesce(links, 0) AS n_links",
    )


def _assign_classes(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each document's ``weight``, ``node`` and ``class_id``.

    ``node`` is the smallest id among the documents with identical shingles.
    """
    sketches = materialize(sketch_documents(texts, rule))
    canonical_ids = sketches.groupBy("content").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicates, count = materialize_and_count(
        skew_safe_join(
            sketches.select("doc_id", "content"),
            canonical_ids.where("copies > 1"),
            "content",
        )
        .where("doc_id != node")
        .select("doc_id", "node")
    )
    deduped = sketches.join(
        broadcast_if_small(duplicates.drop("node"), count), "doc_id", "left_anti"
    )
    members, count = materialize_and_count(_build_candidate_groups(deduped, rule))
    roots = connected_components(
        _find_links(_assign_self_tile_pairs(members), count, texts, rule)
    )

    unresolved, count = materialize_and_count(
        _flag_outliers(members.where("tiles > 1"), roots)
    )
    if count:
        candidates = _filter_by_overlap(unresolved, count, texts, rule)
        tiled, count = materialize_and_count(
            _assign_outlier_tile_pairs(candidates, rule, "root")
        )
        roots = _update_roots(
            roots, connected_components(_find_links(tiled, count, texts, rule))
        )

    nodes = sketches.select("doc_id", "weight").join(duplicates, "doc_id", "left")
    nodes = nodes.withColumn("node", F.coalesce("node", "doc_id"))
    return skew_safe_join(nodes, roots, "node", "left").selectExpr(
        "doc_id", "weight", "node", "coalesce(root, node) AS class_id"
    )


def sketch_documents(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compute each document's total shingle ``weight``, ``content`` digest and LSH ``buckets``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sketch_chunk(chunk, rule)
            for chunk in rebatch_by_size(batches, _CHUNK_BYTES, _CHUNK_ROWS)
        )

    return map_texts(
        texts, sketch, "doc_id long, weight long, content binary, buckets array<long>"
    )


def _sketch_chunk(chunk: pa.RecordBatch, rule: SimilarityRule) -> pa.RecordBatch:
    shingles = Shingles.of(chunk["text"], rule.shingle_words)
    num_rows = len(chunk)
    num_hashes = rule.bands * rule.band_size
    salted_hashes = mix64(
        compute_signatures(shingles, num_hashes)
        + np.arange(num_hashes, dtype=np.uint64) * GOLDEN_GAMMA
    )
    buckets = salted_hashes.reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
    hash_halves = np.column_stack(
        [mix64(shingles.hashes + GOLDEN_GAMMA), mix64(~shingles.hashes)]
    )
    weighted = hash_halves * shingles.weights.view(np.uint64)[:, None]
    digests = np.add.reduceat(weighted, np.flatnonzero(changes(shingles.owners)))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "weight": shingles.totals,
            "content": split_at_offsets(
                digests.tobytes(), np.arange(num_rows + 1) * 16
            ).cast(pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * rule.bands, buckets
            ),
        }
    )


def _build_candidate_groups(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(leader, doc_id, weight, tiles)`` for the documents that share an LSH bucket."""
    banded = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .where("members > 1")
    )
    members = skew_safe_join(banded, shared_buckets, "bucket").select(
        "leader", "doc_id", "weight"
    )
    members, _ = materialize_and_count(members.distinct())
    tile_counts = members.groupBy("leader").agg(
        _required_tile_count(F.lit(True), rule).alias("tiles")
    )
    return skew_safe_join(members, tile_counts, "leader")


def _required_tile_count(condition: Column, rule: SimilarityRule) -> Column:
    """Build an aggregate for the tiles needed by rows matching ``condition``, by count and weight."""
    num_rows = F.count_if(condition)
    weight = F.sum(F.when(condition, F.col("weight")))
    return F.least(
        num_rows,
        F.ceil(F.greatest(num_rows / rule.tile_rows, weight / _SHINGLES_PER_TILE)),
    )


def _assign_self_tile_pairs(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Assign each member to one self-paired tile, replicating the leader to every tile."""
    num_tiles = F.col("tiles")
    leader_tiles = F.when(
        F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), num_tiles - 1)
    )
    tile = F.explode(leader_tiles.otherwise(F.array(_hash_to_tile(num_tiles)))).alias(
        "left"
    )
    tiled = members.select("leader", "doc_id", *extra_cols, tile)
    return tiled.selectExpr("*", "left AS right", "doc_id AS root")


def _assign_outlier_tile_pairs(
    members: DataFrame, rule: SimilarityRule, *extra_cols: str
) -> DataFrame:
    """Assign members to tiles and pair each outlier tile with every tile in its group."""
    is_outlier, outlier_tiles, other_tiles = map(
        F.col, ("is_stray", "stray_tiles", "other_tiles")
    )
    tile_counts = members.groupBy("leader").agg(
        _required_tile_count(is_outlier, rule).alias("stray_tiles"),
        _required_tile_count(~is_outlier, rule).alias("other_tiles"),
    )
    tile = F.when(is_outlier, _hash_to_tile(outlier_tiles))
    tile = tile.otherwise(outlier_tiles + _hash_to_tile(other_tiles))
    tiled = skew_safe_join(
        members, tile_counts.where(outlier_tiles > 0), "leader"
    ).withColumn("tile", tile)
    tile_pairs = explode_tile_pairs(
        F.col("tile"), outlier_tiles, outlier_tiles + other_tiles
    )
    return tiled.select("leader", "doc_id", *extra_cols, tile_pairs)


def _find_links(
    tiled: DataFrame, count: int, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the roots of similar documents in each tile pair."""

    def compare_tiles(rows: pa.Table) -> pa.Table:
        roots, root_idx = np.unique(rows["root"].to_numpy(), return_inverse=True)
        shingles = Shingles.of(rows["text"].combine_chunks(), rule.shingle_words)
        left, right = np.nonzero(pairwise_similarities(shingles) >= rule.threshold)
        new_roots = roots[
            merge_components(np.arange(len(roots)), root_idx[left], root_idx[right])
        ]
        return pa.table(
            {"a": roots[roots != new_roots], "b": new_roots[roots != new_roots]}
        )

    with_texts = texts.join(broadcast_if_small(tiled, count), "doc_id")
    return with_texts.groupBy("leader", "left", "right").applyInArrow(
        compare_tiles, "a long, b long"
    )


def _diff_against_leader(
    members: DataFrame, count: int, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return each member's ``total`` weight and symmetric difference (``units``) from its leader.

    ``is_stray`` flags outliers: members not within half the maximum link distance of the leader.
    """
    radius = (1 - rule.threshold) / 2 - _ROUNDING_TOLERANCE

    def diff_tile(key: tuple, rows: pa.Table) -> pa.Table:
        leader, tile = (value.as_py() for value in key)
        is_leader = rows["doc_id"].to_numpy() == leader
        shingles = Shingles.of(rows["text"].combine_chunks(), rule.shingle_words)
        totals = shingles.totals
        leader_idx = is_leader.argmax()
        doc_units = np.split(shingles.units()[1].view(np.int64), np.cumsum(totals)[:-1])
        diffs = [
            np.setxor1d(units, doc_units[leader_idx], assume_unique=True)
            for units in doc_units
        ]
        diff_sizes = np.array(list(map(len, diffs)))
        columns = {
            **{name: rows[name] for name in ("leader", "doc_id", "copies")},
            "total": totals,
            "units": pa.ListArray.from_arrays(
                sizes_to_offsets(diff_sizes), np.concatenate(diffs)
            ),
            "is_stray": 2 * diff_sizes / (totals + totals[leader_idx] + diff_sizes)
            > radius,
        }
        return pa.table(columns).filter(~is_leader | (tile == 0))

    with_texts = texts.join(
        broadcast_if_small(_assign_self_tile_pairs(members, "copies"), count), "doc_id"
    )
    return with_texts.groupBy("leader", "left").applyInArrow(
        diff_tile, _DIFFERENCES_SCHEMA
    )


def _count_outlier_links(differences: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(doc_id, links)`` per tile pair, counting similar texts and their exact duplicates.

    The symmetric difference of two texts equals that of their differences from the leader.
    """

    def count_links(rows: pa.Table) -> pa.Table:
        units, totals, tiles = (
            rows[name].combine_chunks() for name in ("units", "total", "tile")
        )
        totals = totals.to_numpy()
        tiles = tiles.to_numpy()
        doc_idx = units.value_parent_indices().to_numpy()
        overlaps = pairwise_overlaps(doc_idx, units.flatten().to_numpy(), len(rows))
        corrections = (totals - overlaps.diagonal()) / 2
        overlaps += corrections[:, None] + corrections
        is_linked = overlaps / (totals[:, None] + totals - overlaps) >= rule.threshold
        sides = np.arange(len(rows)) if rows["left"][0] == rows["right"][0] else tiles
        link_counts = (is_linked & (sides[:, None] != sides)) @ rows[
            "copies"
        ].to_numpy()
        return pa.table({"doc_id": rows["doc_id"], "links": link_counts}).filter(
            link_counts > 0
        )

    weighted = differences.withColumn("weight", F.size("units"))
    tiled = _assign_outlier_tile_pairs(
        weighted, rule, "tile", "copies", "total", "units"
    )
    return tiled.groupBy("leader", "left", "right").applyInArrow(
        count_links, "doc_id long, links long"
    )


def _filter_by_overlap(
    members: DataFrame, count: int, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Keep the members that share enough shingle weight with others to reach the threshold."""
    total_weight = members.agg(F.sum("weight")).first()[0]
    num_partitions = max(
        total_weight // _SHINGLES_PER_PART, get_shuffle_partitions(texts.sparkSession)
    )

    def partition_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches, 8 * _CHUNK_BYTES, 8 * _CHUNK_ROWS):
            doc_idx, units = Shingles.of(chunk["text"], rule.shingle_words).units()
            postings = _keep_two_per_unit(
                np.array([chunk["doc_id"].take(doc_idx), units.view(np.int64)])
            )
            partition_ids = postings[1] % num_partitions
            order = np.lexsort((postings[0], partition_ids))
            starts, sizes = runs(changes(partition_ids[order]))
            lists = [
                pa.ListArray.from_arrays(sizes_to_offsets(sizes), row[order])
                for row in postings
            ]
            yield pa.record_batch(
                [partition_ids[order][starts], *lists], ["part", "doc_ids", "units"]
            )

    member_ids = broadcast_if_small(members.select("doc_id"), count)
    member_texts = texts.join(member_ids, "doc_id", "left_semi")
    unshared_counts = (
        map_texts(
            member_texts,
            partition_units,
            "part long, doc_ids array<long>, units array<long>",
        )
        .groupBy("part")
        .applyInArrow(_count_unshared, "doc_id long, units long")
        .groupBy("doc_id")
        .agg(F.sum("units").alias("own"))
    )
    shared_ratio = (F.col("weight") - F.coalesce("own", F.lit(0))) / F.col("weight")
    candidates = members.join(unshared_counts, "doc_id", "left").where(
        shared_ratio >= rule.threshold
    )
    return materialize_and_count(candidates)[0]


def _hash_to_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), num_tiles)


def _flag_outliers(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-class groups, with their ``root`` and ``is_stray`` outlier flag."""
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots, _ = materialize_and_count(
        with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    )
    multi_class_groups = (
        with_roots.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
    )
    return skew_safe_join(with_roots, multi_class_groups, "leader").selectExpr(
        "leader", "doc_id", "weight", "root", "root != largest.root AS is_stray"
    )


def _update_roots(roots: DataFrame, merges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` after applying ``merges``, which maps old roots to new ones."""
    joined = skew_safe_join(
        roots, merges.selectExpr("node AS root", "root AS above"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(above, root) AS root").union(merges)


def _count_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the units unique to each document. Two postings per unit suffice to detect sharing."""
    postings, num_unsorted = [], 0
    for batch in batches:
        postings.append(
            np.array([batch["doc_ids"].flatten(), batch["units"].flatten()])
        )
        num_unsorted += postings[-1].shape[1]
        if num_unsorted > 2 * _SHINGLES_PER_PART:
            postings = [_keep_two_per_unit(np.hstack(postings))]
            num_unsorted = 0
    doc_ids, units = _keep_two_per_unit(np.hstack(postings))
    starts, doc_freqs = runs(changes(units))
    doc_ids, counts = np.unique(doc_ids[starts[doc_freqs == 1]], return_counts=True)
    yield pa.record_batch({"doc_id": doc_ids, "units": counts})


def _keep_two_per_unit(postings: np.ndarray) -> np.ndarray:
    """Sort the columns of a ``[doc_ids, units]`` array by unit and keep at most two per unit."""
    order = np.argsort(postings[1])
    is_first = changes(postings[1, order])
    return postings[:, order[is_first | np.roll(is_first, 1)]]
