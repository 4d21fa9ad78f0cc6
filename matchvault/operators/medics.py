"""Medic reports: leaderboards, monthly rankings, head-to-head records and audits of the totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.arrays import inline_struct, let
from matchvault.functions.numbers import try_cast_bigint, safe_divide, decimal_sum
from matchvault.functions.players import STUCK_DROPS, is_bot, medic_entries
from matchvault.operators.joins import union_all
from matchvault.operators.matches import with_result
from matchvault.operators.ordering import top_rows, with_rank
from matchvault.operators.players import MEDIC_FIELDS, medic_facts
from matchvault.session import materialize, get_shuffle_partitions
from matchvault.sources.documents import parse_documents

MEDICS_PER_BLOCK = 256


def top_medics(candidates_by_metric: Mapping[str, DataFrame], size: int) -> DataFrame:
    """Return the top ``size`` medics per metric, given each metric's candidate medic totals."""
    return union_all(
        top_rows(medics.select("steam_id", metric), metric, ["steam_id"], size).select(
            F.lit(metric).alias("metric"),
            "place",
            "steam_id",
            F.col(metric).cast("double").alias("metric_value"),
        )
        for metric, medics in candidates_by_metric.items()
    )


def totals_excluding_stuck_drops(matches: DataFrame) -> DataFrame:
    """Aggregate medic totals, reporting games with a stuck drop counter separately as outliers."""
    is_stuck = F.col("drops") >= STUCK_DROPS
    drops = _sum_if(~is_stuck, "drops")
    ubers = _sum_if(~is_stuck, "ubers")
    return (
        medic_facts(matches)
        .groupBy("steam_id")
        .agg(
            F.count_if(~is_stuck).alias("games"),
            try_cast_bigint(drops).alias("drops"),
            try_cast_bigint(ubers).alias("ubers"),
            safe_divide(drops, ubers).alias("dpu"),
            F.count_if(is_stuck).alias("outlier_games"),
            try_cast_bigint(_sum_if(is_stuck, "drops")).alias("outlier_drops"),
        )
    )


def totals_drift(raw_matches: DataFrame, revisions: DataFrame) -> DataFrame:
    """Find the medics whose game counts drift when updates are appended and deletes are ignored.

    Each match version is projected to its medic entries first, to avoid shuffling full documents.
    """

    def extract_medics(documents: DataFrame, revision_id: Column) -> DataFrame:
        return parse_documents(documents, ("players.ubers", "players.drops")).select(
            "log_id",
            revision_id.cast("long").alias("revision_id"),
            medic_entries(F.col("players")).alias("medics"),
        )

    revised_versions = (
        extract_medics(revisions, F.col("revision_id"))
        .dropDuplicates(["revision_id"])
        .join(raw_matches.select("log_id"), "log_id", "left_semi")
    )
    all_versions = materialize(
        extract_medics(raw_matches, F.lit(None)).unionByName(revised_versions)
    )
    # Use a struct so an original document's null revision_id sorts first instead of being skipped.
    latest_medics = F.max_by("medics", F.struct("revision_id"))
    current_versions = all_versions.groupBy("log_id").agg(latest_medics.alias("medics"))
    entries = all_versions.select(
        F.inline("medics"), F.lit(False).alias("current")
    ).unionByName(
        current_versions.select(F.inline("medics"), F.lit(True).alias("current"))
    )
    is_current = F.col("current")
    comparison = entries.groupBy("steam_id").agg(
        F.count_if(~is_current).alias("additive_games"),
        F.count_if(is_current).alias("true_games"),
        try_cast_bigint(_sum_if(~is_current, "drops")).alias("additive_drops"),
        try_cast_bigint(_sum_if(is_current, "drops")).alias("true_drops"),
    )
    return comparison.where(F.col("additive_games") != F.col("true_games"))


def monthly_leaderboard(matches: DataFrame, max_rank: int) -> DataFrame:
    """Rank non-bot medics by monthly drops, up to ``max_rank``, with the previous month's rank."""
    counters = ("drops", "ubers")
    monthly_totals = (
        parse_documents(matches, ("players.ubers", "players.drops"))
        .select(
            F.trunc(F.col("stored_at").cast("date"), "month").alias("month_start"),
            F.inline(medic_entries(F.col("players"))),
        )
        .where(~is_bot(F.col("steam_id")))
        .groupBy("month_start", "steam_id")
        .agg(
            F.count("*").alias("games"),
            *[decimal_sum(name).alias(name) for name in counters]
        )
    )
    ranked = with_rank(
        materialize(monthly_totals), "drops", "drops_rank", within=["month_start"]
    )
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "steam_id",
        F.col("drops_rank").alias("previous_rank"),
    )
    leaders = ranked.where(F.col("drops_rank") <= max_rank)
    leaders = leaders.withColumns(
        {name: try_cast_bigint(F.col(name)) for name in counters}
    )
    return leaders.join(previous_ranks, ["month_start", "steam_id"], "left")


def opposing_medics(matches: DataFrame) -> DataFrame:
    """Return each match's ``winner``, ``length``, and ``red`` and ``blue`` medic entries."""

    def split_by_team(medics: Column) -> Column:
        return F.struct(
            F.filter(medics, lambda medic: medic["team"] == "Red").alias("red"),
            F.filter(medics, lambda medic: medic["team"] == "Blue").alias("blue"),
        )

    return with_result(matches, ("players.team", *MEDIC_FIELDS)).select(
        "log_id",
        "winner",
        F.col("info.total_length").alias("length"),
        inline_struct(let(medic_entries(F.col("players")), split_by_team)),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opposing non-bot medics, lower id first.

    The result needs the full cross product of each match's Red and Blue medics. To avoid skew from
    very large matches, both teams are split into blocks and the block pairs are repartitioned
    across tasks.
    """

    def explode_blocks(side: str) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(side), F.lit(1)), F.lit(MEDICS_PER_BLOCK)
        )
        return F.explode(
            F.transform(starts, lambda start: F.slice(side, start, MEDICS_PER_BLOCK))
        )

    red, blue = F.col("red"), F.col("blue")
    is_red_first = red["steam_id"] < blue["steam_id"]
    matchups = (
        opposing_medics(matches)
        .select("winner", explode_blocks("red").alias("red"), "blue")
        .select("winner", "red", explode_blocks("blue").alias("blue"))
        .repartition(get_shuffle_partitions(matches.sparkSession))
        .select("winner", F.explode("red").alias("red"), "blue")
        .select("winner", "red", F.explode("blue").alias("blue"))
        .where(~is_bot(red["steam_id"]) & ~is_bot(blue["steam_id"]))
        .select(
            "winner",
            F.when(is_red_first, red).otherwise(blue).alias("a"),
            F.when(is_red_first, blue).otherwise(red).alias("b"),
        )
    )
    winner = F.col("winner")
    group_keys = [
        F.col("a.steam_id").alias("medic_a"),
        F.col("b.steam_id").alias("medic_b"),
    ]
    return matchups.groupBy(*group_keys).agg(
        F.count("*").alias("meetings"),
        F.count_if(winner == F.col("a.team")).alias("wins_a"),
        F.count_if(winner == F.col("b.team")).alias("wins_b"),
        F.count_if(winner.isNull()).alias("draws"),
        try_cast_bigint(decimal_sum("a.drops")).alias("drops_a"),
        try_cast_bigint(decimal_sum("b.drops")).alias("drops_b"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return decimal_sum(F.when(condition, F.col(column)).otherwise(0))
