"""Test sketches against exact results and models against independent reference fits."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchvault.operators import activity
from matchvault.operators.models import (
    Clustering,
    LinearModel,
    fit_clusters,
    fit_least_squares,
    fit_logistic,
    build_winner_examples,
)
from matchvault.plans import models, reports
from matchvault.sources.tables import read_archive
from matchvault.storage.table import Table
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of, run_reference_sql


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def fit_logistic_newton(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (p * (1 - p)) @ features, features.T @ (labels - p)
        )
    return weights


def squared_error(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        points[clusters == c].var(axis=0).sum() * sum(clusters == c)
        for c in set(clusters)
    )


def assign_nearest_centroids(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[clusters == c].mean(axis=0) for c in np.unique(clusters)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def best_k_means_error(points: np.ndarray, runs: int) -> float:
    rng, errors = np.random.default_rng(0), []
    for _ in range(runs):
        distances = [((points - rng.choice(points)) ** 2).sum(axis=1)]
        for _ in range(2):
            sampling_weights = np.min(distances, axis=0)
            centroid = rng.choice(points, p=sampling_weights / sampling_weights.sum())
            distances.append(((points - centroid) ** 2).sum(axis=1))
        clusters = np.argmin(distances, axis=0)
        for _ in range(100):
            clusters = assign_nearest_centroids(points, clusters)
        errors.append(squared_error(points, clusters))
    return min(errors)


def read_valid_games(data_dir: str) -> list[tuple]:
    facts = run_reference_sql("medic_facts", data_dir)
    return [
        fact[1:] for fact in facts if fact[2] < 15 and not fact[1].startswith("BOT")
    ]


def test_player_counts_are_exact_at_low_cardinality(spark, data_dir):
    estimates_df = reports.approx_active_players(spark, data_dir)
    assert_same_rows(estimates_df, run_reference_sql("exact_active_players", data_dir))


def test_high_cardinality_estimates_are_accurate_and_independent_of_batching(spark):
    body_expr = """format_string('{"info":{"map":"m"},"players":{"a%d":{},"b%d":{}}}', id, id)"""
    raw_df = spark.range(60_000).selectExpr(
        "id AS log_id",
        f"{body_expr} AS body",
        "TIMESTAMP_NTZ '2024-01-01' AS stored_at",
    )
    early_df = raw_df.where("log_id < 40000")
    late_df = raw_df.where("log_id >= 25000")
    overlapping_df = activity.build_player_sketches(early_df).union(
        activity.build_player_sketches(late_df)
    )
    merged = rows_of(activity.estimate_players(activity.merge_sketches(overlapping_df)))
    assert merged == rows_of(
        activity.estimate_players(activity.build_player_sketches(raw_df))
    )
    assert [players for *_, players in merged] == pytest.approx([120_000] * 4, rel=0.03)


def test_damage_quantiles_are_within_rank_error(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in run_reference_sql("class_damage_values", data_dir)
    }
    estimates = rows_of(reports.approx_class_damage_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(v) for key, v in exact.items()
    }
    for name, kind, num_entries, *quantiles in estimates:
        values = exact[name, kind]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) / num_entries <= probability + 0.005
            assert bisect_right(values, estimate) / num_entries >= probability - 0.005


def test_expected_drops_match_least_squares_fit(spark, data_dir, out):
    games = read_valid_games(data_dir)
    features = np.array([(1, *game[2:]) for game in games], float)
    weights = np.linalg.lstsq(features, [game[1] for game in games])[0]
    expected = defaultdict(lambda: np.zeros(3))
    for game, fitted in zip(games, features @ weights):
        expected[game[0]] += (1, game[1], fitted)

    result_df = models.expected_drops_model(spark, data_dir, out)
    assert_same_rows(
        result_df, [(k, int(n), int(d), float(e)) for k, (n, d, e) in expected.items()]
    )
    saved_model = LinearModel.from_table(Table(spark, f"{out}/drops_model").read())
    assert saved_model.intercept == pytest.approx(weights[0])


def test_least_squares_handles_collinear_and_constant_features(spark):
    columns = "id AS a", "3 * id + 1 AS b", "1 AS c", "sin(id) + id % 60 AS y"
    # Merging the means of 49-row partitions adds rounding error, giving the constant nonzero variance.
    df = spark.range(0, 49 * 4, numPartitions=4).selectExpr(*columns)
    full_model = fit_least_squares(df, ["a", "b", "c"], "y")
    reduced_model = fit_least_squares(df, ["a"], "y")
    assert (
        df.agg(F.max(F.abs(full_model.value() - reduced_model.value()))).first()[0]
        < 1e-9
    )


def test_winner_model_matches_logistic_fit_on_training_set(spark, data_dir, out):
    stat_diffs = defaultdict(lambda: np.zeros(3))
    teams = defaultdict(set)
    for log_id, _, _, team, *counters in run_reference_sql("medic_entries", data_dir):
        stat_diffs[log_id] += {"Red": 1, "Blue": -1}.get(team, 0) * np.array(counters)
        teams[log_id].add(team)
    examples = [
        (fact[0], bool(fact[4]), (1, *stat_diffs[fact[0]] * 60 / fact[-1]))
        for fact in rows_of(run_reference_sql("match_facts", data_dir))
        if fact[4] + fact[5] and teams[fact[0]] >= {"Red", "Blue"} and fact[-1] > 0
    ]
    ids, labels, features = map(np.array, zip(*examples))
    held_out = ids % 5 == 0
    probabilities = 1 / (
        1
        + np.exp(
            -features @ fit_logistic_newton(features[~held_out], labels[~held_out])
        )
    )

    scored = rows_of(models.match_winner_model(spark, data_dir, out))
    assert [row[:3] for row in scored] == list(zip(ids, held_out, labels))
    assert [row[3] for row in scored] == pytest.approx(probabilities, abs=1e-3)
    (auc,) = Table(spark, f"{out}/winner_model_quality").read().first()
    assert auc == pytest.approx(
        area_under_roc(probabilities[held_out], labels[held_out]), abs=0.01
    )
    saved_model = LinearModel.from_table(Table(spark, f"{out}/winner_model").read())
    rescored_df = build_winner_examples(read_archive(spark, data_dir)).select(
        "log_id", saved_model.probability()
    )
    assert_same_rows(rescored_df, [(row[0], row[3]) for row in scored])


def test_logistic_fit_handles_single_class_empty_and_separable_data(spark):
    df = spark.range(20).selectExpr("double(id) AS x", "0D AS flat", "id >= 10 AS won")
    for training_df in (df.where("won"), df.limit(0)):
        fallback_model = fit_logistic(training_df, ["x", "flat"], "won")
        assert rows_of(df.select(fallback_model.probability()).distinct()) == [(0.5,)]
    fitted_model = fit_logistic(df, ["x", "flat"], "won")
    assert df.where((fitted_model.probability() > 0.5) != df.won).isEmpty()


def test_style_clustering_error_is_close_to_best_k_means_run(spark, data_dir, out):
    games_by_player = defaultdict(list)
    for steam_id, drops, heals, ubers, length in read_valid_games(data_dir):
        if length > 0:
            games_by_player[steam_id].append((heals, ubers, drops, length / 60))
    sums = {
        key: np.sum(games, axis=0)
        for key, games in games_by_player.items()
        if len(games) >= 5
    }

    result = rows_of(models.medic_style_clusters(spark, data_dir, out))
    rates = [(key, *(total[:3] / total[3]).tolist()) for key, total in sums.items()]
    assert_same_rows([row[:4] for row in result], rates)
    points = np.array([row[1:4] for row in result])
    clusters = np.array([row[4] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == {0, 1, 2}
    assert (assign_nearest_centroids(points, clusters) == clusters).mean() >= 0.98
    assert squared_error(points, clusters) <= 1.05 * best_k_means_error(points, runs=30)
    assert (
        len(Clustering.from_table(Table(spark, f"{out}/style_model").read()).centres)
        == 3
    )


@pytest.mark.parametrize(
    "values", [[], [4] * 5, [1, 1, 1, 2], [0] * 200 + [1] * 200 + [1.001]]
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, values):
    df = make_df(
        spark, [(float(value), 0.1) for value in values], "x double, flat double"
    )
    clusters_df = df.select(
        "x", fit_clusters(df, ["x", "flat"], 3).nearest()
    ).distinct()
    assert sorted(cluster for _, cluster in clusters_df.collect()) == list(
        range(len(set(values)))
    )
