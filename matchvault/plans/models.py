"""Jobs that fit, save and apply models of medic play."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators import models
from matchvault.session import materialize, resolve_output_folder, create_single_row_df
from matchvault.storage.holdings import read_matches
from matchvault.storage.table import publish

log = logging.getLogger(__name__)


def match_winner_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict Red's win probability for each decided match, using only medic features.

    One match in five is held out from training. The model is saved with its holdout ROC AUC.
    """
    examples = materialize(models.build_winner_examples(read_matches(spark, data_dir)))
    held_out = F.col("held_out")
    model = models.fit_logistic(
        examples.where(~held_out), models.WINNER_FEATURES, "red_won"
    )
    scored = examples.select(
        "log_id", held_out, "red_won", model.probability().alias("p_red")
    )
    auc = models.area_under_roc(scored.where(held_out), "p_red", "red_won")
    log.info("held-out area under the ROC curve: %s", auc)

    out = resolve_output_folder(spark, out, "winner_model")
    publish(model.to_table(spark), out, "winner_model")
    metrics = create_single_row_df(
        spark, {"area_under_roc": auc}, "area_under_roc double"
    )
    publish(metrics, out, "winner_model_quality")
    return scored


def expected_drops_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare each medic's drops with those predicted from game length, ubers and healing."""
    games = materialize(models.valid_medic_games(read_matches(spark, data_dir)))
    model = models.fit_least_squares(games, models.DROP_FEATURES, "drops")
    publish(model.to_table(spark), out, "drops_model")
    return models.actual_vs_expected_drops(games, model)


def medic_style_clusters(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    styles: int = 3,
    min_games: int = 5,
) -> DataFrame:
    """Cluster regular medics into playing styles by their healing, ubers and drops per minute."""
    rates = materialize(models.style_rates(read_matches(spark, data_dir), min_games))
    model = models.fit_clusters(rates, list(models.STYLE_RATES), styles)
    publish(model.to_table(spark), out, "style_model")
    return rates.withColumn("style", model.nearest())
