"""Per-map reports. Partial aggregation before the shuffle keeps popular maps from causing skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.arrays import array_sum
from matchvault.functions.classes import (
    CLASSES,
    METRICS,
    all_class_entries,
    class_totals,
)
from matchvault.functions.maps import clean_map, is_stopwatch_map
from matchvault.functions.numbers import safe_divide, decimal_sum
from matchvault.functions.scoring import TEAMS, count_midfight_wins, get_played_rounds
from matchvault.operators.matches import SCORE_FIELDS, filter_named_maps, with_result
from matchvault.operators.ordering import with_rank
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def map_catalog(matches: DataFrame) -> DataFrame:
    """List each raw map name with its normalized name, stopwatch flag and match count."""
    raw_map = F.col("raw_map")
    return (
        parse_documents(matches, ["info.map"])
        .groupBy(F.col("info.map").alias("raw_map"))
        .agg(F.count("*").alias("matches"))
        .where(raw_map.isNotNull())
        .select(
            raw_map,
            clean_map(raw_map).alias("map"),
            is_stopwatch_map(raw_map).alias("is_stopwatch"),
            "matches",
        )
    )


def balance_report(matches: DataFrame) -> DataFrame:
    """Report each map's match and version counts, win split, mean length and popularity rank."""
    seconds = decimal_sum("info.total_length").alias("seconds")
    version_stats = (
        with_result(filter_named_maps(matches, (*SCORE_FIELDS, "info.total_length")))
        .groupBy("map", F.col("info.map").alias("raw_map"))
        .agg(F.count("*").alias("matches"), *_win_counts(), seconds)
    )
    match_count = F.sum("matches")
    red_wins = F.sum("red_wins")
    blue_wins = F.sum("blue_wins")
    map_stats = version_stats.groupBy("map").agg(
        match_count.alias("matches"),
        F.count("*").alias("versions"),
        red_wins.alias("red_wins"),
        blue_wins.alias("blue_wins"),
        (match_count - red_wins - blue_wins).alias("draws"),
        F.try_divide(red_wins, red_wins + blue_wins).alias("red_share"),
        (F.sum("seconds").cast("double") / match_count).alias("mean_length"),
    )
    return with_rank(materialize(map_stats), "matches", "popularity_rank")


def corrected_results(matches: DataFrame) -> DataFrame:
    """Count wins and midfights per map, fixing three bugs in the uncorrected totals.

    The stopwatch clock resets at the end of the first round, midfights in legacy documents are
    included, and midfights are attributed to the correct team. ``flipped`` counts the matches
    whose winner changes as a result.
    """
    uncorrected = with_result(filter_named_maps(matches, SCORE_FIELDS))
    comparison = with_result(
        uncorrected.withColumnRenamed("winner", "established").drop(
            "red_score", "blue_score"
        ),
        corrected=True,
    )
    return comparison.groupBy("map").agg(
        F.count("*").alias("matches"),
        *_win_counts(),
        F.count_if(~F.col("winner").eqNullSafe(F.col("established"))).alias("flipped"),
        *[
            F.sum(count_midfight_wins(get_played_rounds(), t)).alias(
                f"midfight_{t.lower()}"
            )
            for t in TEAMS
        ],
    )


def class_report(matches: DataFrame) -> DataFrame:
    """Report kills, deaths, damage, K/D, damage per minute and damage share per map and class."""

    def sum_class_metrics(index: int, class_type: str) -> Column:
        sums = [
            F.expr(f"sum(classes[{index}].{m.name})").alias(m.name) for m in METRICS
        ]
        return F.struct(F.lit(class_type).alias("class_type"), *sums)

    map_stats = (
        filter_named_maps(matches, ("info.total_length", "players.class_stats"))
        .withColumn("classes", class_totals(F.col("players")))
        .groupBy("map")
        .agg(
            decimal_sum("info.total_length").alias("seconds"),
            F.array(*[sum_class_metrics(*item) for item in enumerate(CLASSES)]).alias(
                "classes"
            ),
        )
    )
    total_damage = array_sum(F.col("classes.damage"))
    damage = F.col("damage")
    return map_stats.select("*", F.inline("classes")).select(
        "map",
        "class_type",
        "kills",
        "deaths",
        "damage",
        safe_divide(F.col("kills"), F.col("deaths")).alias("kills_per_death"),
        safe_divide(damage * 60, F.col("seconds")).alias("damage_per_minute"),
        safe_divide(damage, total_damage).alias("damage_share"),
    )


def midfight_conversion(matches: DataFrame) -> DataFrame:
    """Report how often the team that captures first wins the round, per non-stopwatch map."""
    fields = [
        f"{path}.{name}"
        for path in ("rounds", "info.rounds")
        for name in ("winner", "firstcap")
    ]
    firstcap = F.col("firstcap")
    winner = F.col("winner")
    return (
        filter_named_maps(matches, fields)
        .where(~is_stopwatch_map(F.col("info.map")))
        .select("map", F.inline(get_played_rounds()))
        .where(firstcap.isin(*TEAMS) & winner.isin(*TEAMS))
        .groupBy("map")
        .agg(
            F.count("*").alias("rounds"),
            F.count_if(firstcap == "Red").alias("red_midfights"),
            F.count_if(firstcap == winner).alias("converted"),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("rounds"))
    )


def damage_quantiles(matches: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of class entry damage per map and class."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("dmg", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        filter_named_maps(
            matches, ("players.class_stats.type", "players.class_stats.dmg")
        )
        .select("map", F.inline(all_class_entries(F.col("players"))))
        .select("map", F.col("type").alias("class_type"), "dmg")
        .where(F.col("class_type").isin(*CLASSES))
        .groupBy("map", "class_type")
        .agg(
            F.count("dmg").alias("entries"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .where(F.col("entries") > 0)
    )


def _win_counts() -> list[Column]:
    return [
        F.count_if(F.col("winner") == team).alias(f"{team.lower()}_wins")
        for team in TEAMS
    ]
