"""Per-match transformations for rounds, results and class totals. None requires a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.arrays import size_or_zero, inline_struct, flatten_non_null
from matchvault.functions.classes import (
    CLASSES,
    METRICS,
    all_class_entries,
    class_column_name,
    class_totals,
)
from matchvault.functions.maps import clean_map, is_stopwatch_map
from matchvault.functions.scoring import (
    attack_summary,
    match_scores,
    count_midfight_wins,
    other_team,
    get_played_rounds,
    stopwatch_result,
)
from matchvault.sources.documents import parse_documents

ROUND_FIELDS = ("rounds", "info.rounds")
SCORE_FIELDS = ("info.map", "info.AD_scoring", "teams", *ROUND_FIELDS)
MATCH_FACT_FIELDS = (*SCORE_FIELDS, "info.total_length", "players.class_stats")


def filter_named_maps(matches: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse matches, add the normalized ``map`` name, and drop rows where it is null or empty."""
    parsed = parse_documents(matches, ("info.map", *fields))
    return parsed.withColumn("map", clean_map(F.col("info.map"))).where(
        F.col("map") != ""
    )


def with_result(
    matches: DataFrame, fields: Iterable[str] = (), corrected: bool = False
) -> DataFrame:
    """Parse matches and add ``red_score``, ``blue_score`` and ``winner`` (null for a draw)."""
    red_score = F.col("red_score")
    blue_score = F.col("blue_score")
    parsed = parse_documents(matches, (*SCORE_FIELDS, *fields))
    scored = parsed.select("*", inline_struct(match_scores(corrected)))
    return scored.withColumn(
        "winner",
        F.when(red_score > blue_score, "Red").when(blue_score > red_score, "Blue"),
    )


def summarize_documents(matches: DataFrame) -> DataFrame:
    """Return each document's header fields, schema layout and nested collection sizes."""
    layout = (
        F.when(F.col("has_rounds"), "current")
        .when(F.col("info.rounds").isNotNull(), "legacy")
        .otherwise("none")
    )
    return parse_documents(matches).select(
        "log_id",
        "success",
        F.col("info.map").alias("raw_map"),
        F.col("info.AD_scoring").alias("ad_scoring"),
        "info.total_length",
        F.col("teams.Red.score").alias("red_score"),
        F.col("teams.Blue.score").alias("blue_score"),
        layout.alias("layout"),
        size_or_zero(get_played_rounds()).alias("n_rounds"),
        size_or_zero(flatten_non_null(get_played_rounds()["events"])).alias("n_events"),
        size_or_zero(F.col("players")).alias("n_players"),
        size_or_zero(F.col("names")).alias("n_names"),
        size_or_zero(all_class_entries(F.col("players"))).alias("n_class_entries"),
    )


def round_events(matches: DataFrame) -> DataFrame:
    """Explode played rounds into one row per event, indexed from 0 by array position, not time."""
    return (
        parse_documents(matches, ROUND_FIELDS)
        .select("log_id", F.posexplode(get_played_rounds()).alias("round_no", "played"))
        .select("*", F.posexplode("played.events").alias("event_no", "event"))
        .select(
            "log_id",
            "round_no",
            "event_no",
            F.col("event.type").alias("event_type"),
            "event.team",
            "event.point",
            F.col("event.time").alias("event_time"),
            "played.winner",
            "played.firstcap",
        )
    )


def round_summary(matches: DataFrame) -> DataFrame:
    """Summarize the captures and times of each match's first two rounds."""
    summary = attack_summary(get_played_rounds())
    return parse_documents(matches, ROUND_FIELDS).select(
        "log_id", inline_struct(summary)
    )


def stopwatch_winners(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Derive the winner and deciding factor of each stopwatch-map match from its events."""
    return (
        parse_documents(matches, ("info.map", *ROUND_FIELDS))
        .where(is_stopwatch_map(F.col("info.map")))
        .select(
            "log_id", inline_struct(stopwatch_result(get_played_rounds(), corrected))
        )
    )


def team_results(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Return one row per match and team with both scores, a win indicator and midfight wins."""

    def build_team_struct(team: str, score_col: str, opponent_score_col: str) -> Column:
        return F.struct(
            F.lit(team).alias("team"),
            other_team(F.lit(team)).alias("opponent"),
            F.col(score_col).alias("score"),
            F.col(opponent_score_col).alias("opponent_score"),
            _win_indicator(team).alias("won"),
            _count_midfights(team, corrected).alias("midfights"),
        )

    teams = F.array(
        build_team_struct("Red", "red_score", "blue_score"),
        build_team_struct("Blue", "blue_score", "red_score"),
    )
    return with_result(matches, corrected=corrected).select("log_id", F.inline(teams))


def match_facts(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Build one fact row per match: map, scores, wins, midfights, 27 class totals and length."""
    class_metric_cols = [
        F.expr(
            f"classes[{index}].{metric.name} AS {class_column_name(class_type, metric)}"
        )
        for metric in METRICS
        for index, class_type in enumerate(CLASSES)
    ]
    return (
        with_result(matches, MATCH_FACT_FIELDS, corrected)
        .withColumn("classes", class_totals(F.col("players")))
        .select(
            "log_id",
            clean_map(F.col("info.map")).alias("map"),
            "red_score",
            "blue_score",
            _win_indicator("Red").alias("red_wins"),
            _win_indicator("Blue").alias("blue_wins"),
            _count_midfights("Red", corrected).alias("midfight_red"),
            _count_midfights("Blue", corrected).alias("midfight_blue"),
            *class_metric_cols,
            F.col("info.total_length").alias("length"),
        )
    )


def _win_indicator(team: str) -> Column:
    return F.col("winner").eqNullSafe(team).cast("long")


def _count_midfights(team: str, corrected: bool) -> Column:
    """Count a team's midfight wins. Rounds in legacy documents count only if ``corrected``."""
    return count_midfight_wins(
        get_played_rounds() if corrected else F.col("rounds"), team
    )
