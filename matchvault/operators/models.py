"""Regression and clustering models of medic performance.

Models are trained with Spark. Their parameters are saved as a small table and applied as a column
expression, so scoring needs no shuffle and works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.functions.arrays import array_sum
from matchvault.functions.numbers import WIDE_DECIMAL, try_cast_bigint, decimal_sum
from matchvault.functions.players import is_bot
from matchvault.operators.medics import opposing_medics
from matchvault.operators.players import medic_facts
from matchvault.session import run_concurrently, create_single_row_df

HOLDOUT_MODULUS = 5
WINNER_FEATURES = ("heal_lead", "ubers_lead", "drops_lead")
DROP_FEATURES = ("ubers", "heals", "length")
# Maps each play style feature to the medic fact column it is derived from.
STYLE_RATES = {"heal_rate": "heals", "uber_rate": "ubers", "drop_rate": "drops"}


@dataclass(frozen=True)
class _Model:
    schema: ClassVar[str]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return create_single_row_df(spark, asdict(self), self.schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Deserialize a model from the output of :meth:`to_table`."""
        return cls(**table.first().asDict())


@dataclass(frozen=True)
class LinearModel(_Model):
    """A linear model with an intercept and one weight per feature column."""

    schema = "intercept double, weights map<string, double>"
    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        """Return the linear prediction for each row."""
        return sum(
            (F.col(n) * weight for n, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the linear prediction from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


@dataclass(frozen=True)
class Clustering(_Model):
    """Cluster centroids in standardized feature space, with each feature's mean and scale."""

    schema = (
        "features array<string>, means array<double>, scales array<double>, "
        "centres array<array<double>>"
    )
    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    def point(self) -> list[Column]:
        """Return the standardized feature columns."""
        scaling_params = zip(self.features, self.means, self.scales)
        return [(F.col(name) - mean) * scale for name, mean, scale in scaling_params]

    def nearest(self) -> Column:
        """Return the zero-based index of the nearest centroid for each row."""
        point = self.point()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            ]
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares from means and covariances aggregated in a single pass.

    Uses the minimum-norm solution when features are collinear.
    """
    columns = [*features, target]
    means, covariances, scales = df.agg(
        F.array(*map(_mean, columns)),
        F.array(*[F.array(*[F.covar_pop(a, b) for b in columns]) for a in features]),
        F.array(*map(_standard_scale, features)),
    ).first()
    weights = np.zeros(len(features))
    if any(scales):
        scaled_cov = np.diag(scales) @ covariances
        correlations = scaled_cov[:, :-1] * scales
        target_cov = scaled_cov[:, -1]
        weights = np.linalg.lstsq(correlations, target_cov, rcond=1e-12)[0] * scales
    intercept = means[-1] - float(weights @ means[:-1])
    return LinearModel(intercept, dict(zip(features, weights.tolist())))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit unregularized logistic regression. The model predicts 0.5 if either class is absent."""
    if not _has_both_labels(df, label):
        return LinearModel(0.0, dict.fromkeys(features, 0.0))
    examples = df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression().fit(examples)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))


def area_under_roc(df: DataFrame, score: str, label: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is absent."""
    if not _has_both_labels(df, label):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, numBins=0
    )
    return evaluator.evaluate(df.select(score, F.col(label).cast("double")))


def fit_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, restarts: int = 10
) -> Clustering:
    """Fit k-means on standardized features and keep the lowest-cost of ``restarts`` runs.

    Constant features are scaled to 0. The cluster count is capped at the number of distinct
    points, as Spark's k-means fails otherwise.
    """
    means, scales = df.agg(
        F.array(*map(_mean, features)), F.array(*map(_standard_scale, features))
    ).first()
    single_cluster = Clustering(list(features), means, scales, [[0.0] * len(features)])
    if not any(scales):
        return single_cluster
    points = df.select(
        array_to_vector(F.array(*single_cluster.point())).alias("features")
    )
    num_clusters = points.distinct().limit(num_clusters).count()

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(points)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    _, centroids = min(
        run_concurrently(
            df.sparkSession, *[partial(fit_kmeans, s) for s in range(restarts)]
        )
    )
    return Clustering(list(features), means, scales, centroids)


def build_winner_examples(matches: DataFrame) -> DataFrame:
    """Build labeled examples from matches that have a winner and a medic on each team.

    The features are Red's per-minute lead over Blue in healing, ubers and drops.
    """

    def compute_lead(counter: str) -> Column:
        red, blue = (
            array_sum(F.col(side)[counter], WIDE_DECIMAL) for side in ("red", "blue")
        )
        return ((red - blue) * 60.0 / F.col("length")).alias(f"{counter}_lead")

    is_valid = F.col("winner").isNotNull() & (F.col("length") > 0)
    return (
        opposing_medics(matches)
        .where(is_valid & (F.size("red") > 0) & (F.size("blue") > 0))
        .select(
            "log_id",
            (F.col("log_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            (F.col("winner") == "Red").alias("red_won"),
            *[compute_lead(counter) for counter in ("heal", "ubers", "drops")],
        )
    )


def valid_medic_games(matches: DataFrame) -> DataFrame:
    """Return medic facts, excluding bots and games with a stuck drop counter."""
    return medic_facts(matches, corrected=True).where(~is_bot(F.col("steam_id")))


def actual_vs_expected_drops(games: DataFrame, model: LinearModel) -> DataFrame:
    """Aggregate actual and model-predicted drops per medic."""
    return games.groupBy("steam_id").agg(
        F.count("*").alias("games"),
        try_cast_bigint(decimal_sum("drops")).alias("drops"),
        F.sum(model.value()).alias("expected_drops"),
    )


def style_rates(matches: DataFrame, min_games: int) -> DataFrame:
    """Compute healing, ubers and drops per minute for medics with at least ``min_games`` games."""
    seconds = decimal_sum("length")
    rates = [
        (decimal_sum(fact) * 60.0 / seconds).alias(name)
        for name, fact in STYLE_RATES.items()
    ]
    return (
        valid_medic_games(matches)
        .where(F.col("length") > 0)
        .groupBy("steam_id")
        .agg(F.count("*").alias("games"), *rates)
        .where(F.col("games") >= min_games)
        .drop("games")
    )


def _mean(name: str) -> Column:
    return F.coalesce(F.avg(name), F.lit(0.0))


def _standard_scale(name: str) -> Column:
    """Return the factor that scales a column to unit variance, or 0 for a constant column.

    Compares min and max because rounding error can give a constant column a nonzero variance.
    """
    return F.when(F.min(name) < F.max(name), 1 / F.stddev_pop(name)).otherwise(0.0)


def _has_both_labels(df: DataFrame, label: str) -> bool:
    return bool(df.agg(F.min(label) != F.max(label)).first()[0])
