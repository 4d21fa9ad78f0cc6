import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from matchvault.llm import queries, zone_maps
from matchvault.llm.clustering import k_means, quantize, seed_centroids
from matchvault.llm.zone_maps import find_candidate_centroids, hilbert_index
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import read_sample_rows, table, make_dirty_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
POINT_SCHEMA = "vec_id long, point array<long>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(
    points: dict[int, list[int]], k: int, iterations: int
) -> tuple[list, list]:
    """Return k-means assignments and centroids by comparing every point with every centroid."""
    seed_ids = sorted(points, key=lambda vec_id: sha256(f"2:{vec_id}"))[:k]
    vectors, centroids = (
        np.array([points[n] for n in ids], object) for ids in (points, seed_ids)
    )
    for remaining in range(iterations, -1, -1):
        distances = np.column_stack(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if remaining else ():
            members = vectors[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    return (
        list(zip(points, nearest.tolist(), distances.min(axis=1))),
        centroids.tolist(),
    )


def assert_matches_brute_force(
    spark, points: list[list[int]], k: int, block_size: int
) -> list[tuple]:
    points_df = table(spark, enumerate(points), POINT_SCHEMA)
    result = k_means(points_df, seed_centroids(points_df, k, seed=2), 3, block_size)
    members, centroids = brute_force(dict(enumerate(points)), k, 3)

    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    actual = rows_of(result.members)
    assert [row[:3] for row in actual] == [
        (n, cluster, null_on_overflow(d)) for n, cluster, d in members
    ]
    distances = [
        [d for _, cluster, d in members if cluster == n] for n in range(len(centroids))
    ]
    expected = [
        (n, centroids[n], len(dists), null_on_overflow(sum(dists)))
        for n, dists in enumerate(distances)
    ]
    assert rows_of(result.clusters) == expected
    return actual


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    sort_keys = [row.tobytes() for row in hilbert_index(cells, bits)]
    path = cells[sorted(range(len(cells)), key=sort_keys.__getitem__)]
    assert (
        len(set(sort_keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_bounding_box_pruning_keeps_nearest_and_tied_centroids():
    rng = np.random.default_rng(0)
    for _ in range(300):
        centroids = rng.integers(-6, 7, (8, 3))
        low = rng.integers(-6, 7, 3)
        high = low + rng.integers(0, 4, 3)
        box_points = np.array(list(product(*map(range, low, high + 1))))
        distances = ((box_points[:, None] - centroids) ** 2).sum(axis=2)
        nearest_ids = np.flatnonzero(
            (distances == distances.min(axis=1, keepdims=True)).any(axis=0)
        )
        assert set(nearest_ids) <= set(find_candidate_centroids(low, high, centroids))


@pytest.mark.parametrize("cells", [1, 150])
def test_chunked_nearest_centroid_search_matches_brute_force(monkeypatch, cells):
    monkeypatch.setattr(zone_maps, "_MATRIX_CELLS", cells)
    points, centroids = np.split(
        np.random.default_rng(2).integers(-3, 4, (140, 3)), [100]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    expected = distances.argmin(axis=1), distances.min(axis=1)
    assert np.array_equal(zone_maps.nearest(points, centroids), expected)


def test_pruning_skips_most_comparisons_on_clustered_points(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (30, 16))
    points = centres[rng.integers(0, 30, 4000)] + rng.integers(-8, 9, (4000, 16))
    members = assert_matches_brute_force(spark, points.tolist(), 30, block_size=16)
    assert np.mean([comparisons for *_, comparisons in members]) < 6


def test_handles_ties_duplicates_empty_clusters_and_negative_means(spark):
    points = (
        [[0, 0]] * 300
        + [[x, y] for x in range(-4, 3) for y in range(-3, 3)]
        + [[-128, 127]]
    )
    assert_matches_brute_force(spark, points, 12, block_size=7)


def test_components_beyond_double_precision_stay_exact(spark):
    large_points = [[2**62 + n, -(2**62) - 3 * n] for n in range(6)] + [
        [2**30 + n, 1] for n in range(4)
    ]
    assert_matches_brute_force(
        spark,
        [*large_points, [-(2**61), 0], *([n, n % 3] for n in range(9))],
        4,
        block_size=3,
    )
    with pytest.raises(ValueError, match="64 bits"):
        k_means(
            quantize(table(spark, [(1, [1e30])], EMBEDDING_SCHEMA), 1, 256), [[0]], 1
        )


def test_drops_invalid_vectors_and_handles_fewer_points_than_clusters(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors = [[0.5, -0.001], [0.0, -0.0], *invalid, [math.inf, 0.0], [1.0, None, 2.0]]
    df = make_dirty_df(
        table(spark, enumerate(vectors), EMBEDDING_SCHEMA), "vec_id"
    ).selectExpr("*", "1 point")
    points = quantize(df, 2, 256)
    assert rows_of(points) == [(0, [128, -1]), (1, [0, 0])]
    members = k_means(points, seed_centroids(points, 40, seed=2), 5).members
    assert rows_of(members.select("cluster", "distance")) == [(0, 0), (1, 0)]


def test_empty_input(spark, tmp_path):
    table(spark, [], EMBEDDING_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    points = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    members, centroids = brute_force(points, 40, 5)
    inertia = Counter()
    for _, cluster, distance in members:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], inertia.total(), digests[row[1]]) for row in members
    ]
    assert_same_rows(queries.embedding_clusters(spark, sample_dir), expected)
