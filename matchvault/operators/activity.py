"""Player activity per map: exact daily counts and monthly estimates from mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.arrays import array_sum
from matchvault.functions.numbers import WIDE_DECIMAL, try_cast_bigint
from matchvault.functions.players import is_bot, medic_entries, player_id
from matchvault.operators.matches import filter_named_maps

DAY_KEY = ["stored_day", "map"]
DAILY_COUNTS_SCHEMA = f"stored_day date, map string, matches bigint, play_time {WIDE_DECIMAL}, players bigint, drops {WIDE_DECIMAL}"
SKETCHES_SCHEMA = "stored_month string, map string, sketch binary"

# A sketch keeps 2^14 hashes: exact up to that many players, with about 0.8% error above that.
SKETCH_SIZE_LOG2 = 14


def match_activity(matches: DataFrame) -> DataFrame:
    """Return the day, map, duration, medic drops and player ids of each match on a named map."""
    drops = medic_entries(F.col("players"))["drops"]
    return filter_named_maps(
        matches, ("info.total_length", "players.ubers", "players.drops")
    ).select(
        F.col("stored_at").cast("date").alias("stored_day"),
        "map",
        F.col("info.total_length").cast(WIDE_DECIMAL).alias("play_time"),
        array_sum(drops, WIDE_DECIMAL).alias("drops"),
        _distinct_player_ids().alias("steam_ids"),
    )


def daily_players(activity: DataFrame) -> DataFrame:
    """Deduplicate players per day and map. In streaming, each is emitted when first seen."""
    return activity.select(
        *DAY_KEY, F.explode("steam_ids").alias("steam_id")
    ).dropDuplicates()


def daily_increments(activity: DataFrame) -> DataFrame:
    """Return daily count increments: one per match and one per distinct day, map and player."""
    matches = activity.select(*DAY_KEY, F.lit(1).alias("matches"), "play_time", "drops")
    players = daily_players(activity).select(*DAY_KEY, F.lit(1).alias("players"))
    return matches.unionByName(players, allowMissingColumns=True)


def merge_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum the measures by day and map."""
    measures = ("matches", "play_time", "players", "drops")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    return counts.groupBy(*DAY_KEY).agg(*sums)


def cast_daily_counts(counts: DataFrame) -> DataFrame:
    """Cast the daily table's decimal sums to bigint, returning null on overflow."""
    return counts.withColumns(
        {name: try_cast_bigint(F.col(name)) for name in ("play_time", "drops")}
    )


def build_player_sketches(matches: DataFrame) -> DataFrame:
    """Build a theta sketch of non-bot players for each month and map.

    Unlike with HyperLogLog, the estimate from merged theta sketches depends only on the set of
    players, not on input order or batching.
    """
    month = F.col("stored_at").cast("string").substr(1, 7)
    return (
        filter_named_maps(matches, ["players.drops"])
        .select(
            month.alias("stored_month"),
            "map",
            F.explode(_distinct_player_ids()).alias("steam_id"),
        )
        .where(~is_bot(F.col("steam_id")))
        .groupBy("stored_month", "map")
        .agg(
            F.theta_sketch_agg(F.xxhash64("steam_id"), SKETCH_SIZE_LOG2).alias("sketch")
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into one per month and map."""
    return sketches.groupBy("stored_month", "map").agg(
        _merge_sketches().alias("sketch")
    )


def estimate_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players over a cube of month and map. Rolled-up keys are empty strings."""
    players = F.theta_sketch_estimate(_merge_sketches()).alias("players")
    return sketches.cube("stored_month", "map").agg(players).fillna("")


def _merge_sketches() -> Column:
    return F.theta_union_agg("sketch", SKETCH_SIZE_LOG2)


def _distinct_player_ids() -> Column:
    return F.array_distinct(F.transform(F.map_keys("players"), player_id))
