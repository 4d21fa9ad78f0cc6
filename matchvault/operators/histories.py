"""Per-player running statistics and name history across matches.

One player can appear in a third of all matches. To avoid skew, windows over matches are partitioned
by player and id block, and one summary row per block propagates state to later blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.functions.arrays import array_sum, deduplicate_sorted
from matchvault.functions.numbers import (
    WIDE_DECIMAL,
    try_cast_bigint,
    safe_divide,
    decimal_sum,
)
from matchvault.functions.players import name_uses
from matchvault.operators.ordering import preceding_rows_frame, id_block
from matchvault.operators.players import medic_facts
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents

RECENT_GAMES = 10
_BLOCK_KEY = ["steam_id", "block"]


def medic_form(matches: DataFrame, recent_games: int = RECENT_GAMES) -> DataFrame:
    """Return cumulative drops, rolling drop rate and drop-free streak for each medic and game."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("log_id")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    games = materialize(
        medic_facts(matches)
        .select(
            "steam_id",
            id_block(F.col("log_id")).alias("block"),
            "log_id",
            "drops",
            "ubers",
        )
        .withColumn("place", F.row_number().over(block_window))
        .withColumn(
            "is_late", F.lead("log_id", recent_games).over(block_window).isNull()
        )
    )

    def rolling_sum(column: str) -> Column:
        carryover_count = F.greatest(recent_games - F.col("place"), F.lit(0))
        carryover_values = F.slice(F.col("late_games")[column], 1, carryover_count)
        rolling_window = block_window.rowsBetween(1 - recent_games, Window.currentRow)
        return array_sum(carryover_values, WIDE_DECIMAL) + decimal_sum(column).over(
            rolling_window
        )

    game_no = F.col("games_before") + F.col("place")
    last_drop = F.max(F.when(F.col("drops") != 0, game_no)).over(running_window)
    return games.join(_form_at_block_start(games, recent_games), _BLOCK_KEY).select(
        "steam_id",
        "log_id",
        game_no.alias("game_no"),
        "drops",
        try_cast_bigint(
            F.col("drops_before") + decimal_sum("drops").over(running_window)
        ).alias("career_drops"),
        safe_divide(rolling_sum("drops"), rolling_sum("ubers")).alias("recent_dpu"),
        (game_no - F.coalesce(last_drop, "last_drop_before", F.lit(0))).alias(
            "clean_streak"
        ),
    )


def name_spells(matches: DataFrame) -> DataFrame:
    """Return one row per spell: a run of a player's consecutive matches under the same name."""
    spells = materialize(_spells_within_blocks(matches))
    player_window = Window.partitionBy("steam_id").orderBy("block")
    is_continuation = F.col("first_name").eqNullSafe(
        F.lag("last_name").over(player_window)
    )
    block_offsets = (
        spells.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("spells"),
            F.min_by("name", "place").alias("first_name"),
            F.max_by("name", "place").alias("last_name"),
        )
        .withColumn("begun", F.col("spells") - is_continuation.cast("int"))
        .select(
            *_BLOCK_KEY,
            (F.sum("begun").over(player_window) - F.col("spells")).alias("offset"),
            F.sum("begun").over(Window.partitionBy("steam_id")).alias("last_spell"),
        )
    )
    return (
        spells.join(block_offsets, _BLOCK_KEY)
        .withColumn("spell_no", F.col("offset") + F.col("place"))
        .groupBy("steam_id", "spell_no", "name")
        .agg(
            F.min("first_log_id").alias("first_log_id"),
            F.max("last_log_id").alias("last_log_id"),
            F.sum("matches").alias("matches"),
            F.bool_or(F.col("spell_no") == F.col("last_spell")).alias("is_current"),
        )
    )


def _form_at_block_start(games: DataFrame, recent_games: int) -> DataFrame:
    """Return each medic's state at the start of each block, with ``late_games`` newest first."""
    trailing_game = F.when(F.col("is_late"), F.struct("log_id", "drops", "ubers"))
    summaries = games.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("games"),
        decimal_sum("drops").alias("drops"),
        F.max(F.when(F.col("drops") != 0, F.col("place"))).alias("last_drop"),
        F.collect_list(trailing_game).alias("late_games"),
    )
    player_window = Window.partitionBy("steam_id").orderBy("block")
    trailing_games = F.flatten(
        F.collect_list("late_games").over(player_window.rowsBetween(-recent_games, -1))
    )
    last_drop = F.max(F.col("games_before") + F.col("last_drop")).over(
        preceding_rows_frame(player_window)
    )
    games_before = F.sum("games").over(player_window) - F.col("games")
    return summaries.withColumn("games_before", games_before).select(
        *_BLOCK_KEY,
        "games_before",
        (F.sum("drops").over(player_window) - F.col("drops")).alias("drops_before"),
        last_drop.alias("last_drop_before"),
        F.slice(F.sort_array(trailing_games, asc=False), 1, recent_games).alias(
            "late_games"
        ),
    )


def _spells_within_blocks(matches: DataFrame) -> DataFrame:
    max_name_per_player = deduplicate_sorted(
        F.reverse(name_uses(F.col("names"))), "steam_id"
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("log_id")
    return (
        parse_documents(matches, ["names"])
        .select(
            "log_id",
            id_block(F.col("log_id")).alias("block"),
            F.inline(max_name_per_player),
        )
        .withColumn(
            "changed", ~F.col("name").eqNullSafe(F.lag("name").over(block_window))
        )
        .withColumn("place", F.count_if("changed").over(block_window))
        .groupBy(*_BLOCK_KEY, "place", "name")
        .agg(
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
            F.count("*").alias("matches"),
        )
    )
