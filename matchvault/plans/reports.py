"""Reports on medics, players and maps."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import activity, histories, maps, medics, profiles
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS, Totals
from matchvault.session import resolve_output_folder
from matchvault.sources.tables import read_table
from matchvault.storage.holdings import (
    read_addresses,
    read_top_n_candidates,
    read_matches,
    read_player_summaries,
)
from matchvault.storage.merged import MergedTable


def top_medics(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the top ``size`` medics by each of the five totals and three drop rates."""
    candidates = read_top_n_candidates(
        spark, data_dir, MEDIC_TOTALS, MEDIC_TOTALS.metrics, size
    )
    return medics.top_medics(candidates, size)


def top_totals(
    spark: SparkSession,
    data_dir: str,
    totals: Totals,
    metric: str,
    size: int,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a totals table, ordered by any of its sums or rates."""
    candidates = read_top_n_candidates(spark, data_dir, totals, [metric], offset + size)
    return totals.page(candidates[metric], metric, size, offset)


def top_aliases(
    spark: SparkSession, data_dir: str, size: int = 100, offset: int = 50
) -> DataFrame:
    """Return one page of the most used player names."""
    return top_totals(spark, data_dir, ALIAS_TOTALS, "count", size, offset)


def top_maps(
    spark: SparkSession, data_dir: str, size: int = 25, offset: int = 0
) -> DataFrame:
    """Return one page of the most played maps, with all their totals."""
    return top_totals(spark, data_dir, MAP_TOTALS, "count", size, offset)


def monthly_medic_leaderboard(
    spark: SparkSession, data_dir: str, ranks: int = 10
) -> DataFrame:
    """Return each month's top medics by drops, with their rank in the previous month."""
    return medics.monthly_leaderboard(read_matches(spark, data_dir), ranks)


def medic_totals_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medic totals excluding stuck drop counters, along with the excluded amounts."""
    return medics.totals_excluding_stuck_drops(read_matches(spark, data_dir))


def medic_totals_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift from the true totals when revised matches are never retracted."""
    revisions = read_table(spark, data_dir, "log_revisions")
    return medics.totals_drift(read_matches(spark, data_dir), revisions)


def medic_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of each pair of medics who have faced each other."""
    return medics.head_to_head(read_matches(spark, data_dir))


def medic_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative drops, recent drop rate and no-drop streak per medic and game."""
    return histories.medic_form(read_matches(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's name history, with the first and last match of each period."""
    return histories.name_spells(read_matches(spark, data_dir))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's display name, profile URL, medic totals and leaderboard rank."""
    registry = read_addresses(spark, data_dir)
    return profiles.player_profiles(read_player_summaries(spark, data_dir), registry)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career matches, kills, deaths, damage and main class."""
    return profiles.player_careers(read_matches(spark, data_dir))


def map_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw map name, its normalized name, and whether it is a stopwatch map."""
    return maps.map_catalog(read_matches(spark, data_dir))


def map_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank maps by popularity and report which side each favours."""
    return maps.balance_report(read_matches(spark, data_dir))


def map_results_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins and midfights per map, correcting the known errors in the existing totals."""
    return maps.corrected_results(read_matches(spark, data_dir))


def class_report_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kills per death, damage per minute and damage share for the nine classes per map."""
    return maps.class_report(read_matches(spark, data_dir))


def midfight_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which midfight wins convert to round wins, per map."""
    return maps.midfight_conversion(read_matches(spark, data_dir))


def approx_class_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate damage quantiles per map and class."""
    return maps.damage_quantiles(read_matches(spark, data_dir))


def approx_active_players(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct players per month and map, with roll-ups, from stored sketches.

    New sketches are merged into any already stored in ``out`` without double-counting players.
    """
    path = f"{resolve_output_folder(spark, out, 'sketches')}/player_sketches"
    sketch_table = MergedTable(
        spark, path, activity.SKETCHES_SCHEMA, activity.merge_sketches
    )
    sketch_table.apply(activity.build_player_sketches(read_matches(spark, data_dir)))
    return activity.estimate_players(sketch_table.read())
