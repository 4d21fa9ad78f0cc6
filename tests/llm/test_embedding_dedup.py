import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchvault.llm import embedding_dedup, queries
from matchvault.llm.embedding_dedup import link_embeddings
from matchvault.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    reference_components,
    read_sample_rows,
    table,
    make_dirty_df,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    groups, links = defaultdict(dict), []
    for vec_id, vector, label in rows:
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        if is_valid and label is not None:
            groups[label, len(vector)][vec_id] = np.array(vector) / math.hypot(*vector)
    for unit_vectors in groups.values():
        ids, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        is_similar = np.triu(matrix @ matrix.T >= threshold, 1)
        links += [(ids[a], ids[b]) for a, b in np.argwhere(is_similar)]
    degrees = Counter(node for link in links for node in link)
    roots = reference_components([row[0] for row in rows], links)
    return [(n, degrees[n], root, n == root) for n, root in roots.items()]


def make_near_duplicate_vectors() -> list[tuple]:
    """Generate clusters straddling the cosine threshold, a dense cluster, duplicates and invalid vectors."""
    rng, rows = np.random.default_rng(0), []
    cluster_specs = [
        (64, 0.3, 150),
        (64, 0.01, 120),
        (24, 0.4, 100),
        (3, 2, 60),
        (1, 2, 9),
    ]
    for dims, noise, count in cluster_specs:
        centre = rng.normal(size=dims)
        for n in range(count):
            vector = rng.normal(centre, noise) * 10.0 ** rng.integers(-200, 200)
            rows.append((vector.tolist(), int(n % 5 == 0)))
    rows += (
        rows[:5] * 20
        + [(vector, 0) for vector in INVALID_VECTORS * 2]
        + [([1.0, 2.0], None)] * 2
    )
    return [(int(n), *row) for n, row in zip(rng.permutation(len(rows)), rows)]


def test_matches_brute_force(spark):
    rows = make_near_duplicate_vectors()
    result = link_embeddings(
        make_dirty_df(table(spark, rows, VECTOR_SCHEMA), "vec_id"), 0.93
    )
    assert_same_rows(result, brute_force(rows, 0.93))


def test_fine_grids_small_tiles_and_shuffle_joins_count_each_link_once(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = make_near_duplicate_vectors()
    result = link_embeddings(
        table(spark, rows, VECTOR_SCHEMA), 0.93, blocks=16, tile_rows=16
    )
    assert_same_rows(result, brute_force(rows, 0.93))


def test_verifies_only_vectors_in_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    compared_ids = []
    original_compare = embedding_dedup._compare
    vectors = rng.normal(size=(1000, 64))
    vectors[:20] = rng.normal(vectors[20:40], 0.35)

    def spy_compare(df, *args):
        compared_ids.extend(row.node for row in df.select("node").collect())
        return original_compare(df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    assert_same_rows(
        link_embeddings(table(spark, rows, VECTOR_SCHEMA), 0.93),
        brute_force(rows, 0.93),
    )
    assert len(set(compared_ids)) < 60


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.00001], 0)]
    result = link_embeddings(table(spark, rows, VECTOR_SCHEMA), 0.6)
    assert_same_rows(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_input(spark):
    assert link_embeddings(table(spark, [], VECTOR_SCHEMA), 0.93).collect() == []


@pytest.mark.parametrize("threshold", [0.93, 0.3])
def test_job_matches_brute_force(spark, sample_dir, threshold):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "embeddings")]
    result = queries.similar_embeddings(spark, sample_dir, threshold)
    assert_same_rows(result, brute_force(rows, threshold))
