"""Rate medics by their results, adjusted for opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.operators.graphs import iterate_over_groups


def fit_strength_ratings(records: DataFrame, iterations: int) -> DataFrame:
    """Fit Bradley-Terry strengths to the records from ``medics.head_to_head``.

    Uses the minorization update from Hunter, "MM algorithms for generalized Bradley-Terry models",
    2004. As a prior, each medic gets one win and one loss against an opponent of strength 1. This
    keeps ratings finite for unbeaten and winless medics and makes rescaling unnecessary.
    """
    unpivot_expr = "stack(2, medic_a, wins_a + draws / 2, medic_b, wins_b + draws / 2) AS (steam_id, points)"
    memberships = records.withColumn(
        "group", F.monotonically_increasing_id()
    ).selectExpr("group", "meetings AS weight", unpivot_expr)
    ratings = iterate_over_groups(
        memberships,
        constants=[F.sum("weight").alias("meetings"), F.sum("points").alias("points")],
        start=F.lit(1.0),
        term=F.col("weight") / F.col("pool"),
        update=(F.col("points") + 1) / (2 / (F.col("value") + 1) + F.col("total")),
        iterations=iterations,
    )
    return ratings.withColumnRenamed("value", "strength")
