"""Jobs that analyze the graphs of teammates and of opposing medics."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import teammates
from matchvault.operators.medics import head_to_head
from matchvault.operators.ratings import fit_strength_ratings
from matchvault.operators.teammates import TeammateNetwork, match_sides
from matchvault.storage.holdings import read_matches


def frequent_teammates(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each player's ``size`` most frequent teammates."""
    return TeammateNetwork.of(match_sides(read_matches(spark, data_dir))).most_frequent(
        size
    )


def player_circles(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find player circles: the connected components of the graph of regular teammates."""
    return teammates.player_circles(read_matches(spark, data_dir), min_shared)


def player_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each player's centrality in the teammate graph using weighted PageRank."""
    network = TeammateNetwork.of(match_sides(read_matches(spark, data_dir)))
    return teammates.player_centrality(network, iterations)


def medic_strength_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit each medic's Bradley-Terry strength from their results against opposing medics."""
    return fit_strength_ratings(head_to_head(read_matches(spark, data_dir)), iterations)
