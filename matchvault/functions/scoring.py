"""Column expressions that determine match winners from recorded scores or round events."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchvault.functions.arrays import size_or_zero, let
from matchvault.functions.maps import is_stopwatch_map

TEAMS = ("Red", "Blue")


def other_team(team: Column) -> Column:
    """Return Blue for Red, and Red for any other value."""
    return F.when(team == "Red", "Blue").otherwise("Red")


def get_played_rounds() -> Column:
    """Return a parsed match's rounds, using legacy ``info.rounds`` only if ``rounds`` is absent."""
    return F.when(F.col("has_rounds"), F.col("rounds")).otherwise(F.col("info.rounds"))


def count_midfight_wins(rounds: Column, team: str) -> Column:
    """Count the rounds in which the team made the first capture."""
    return size_or_zero(
        F.filter(rounds["firstcap"], lambda first_cap_team: first_cap_team == team)
    )


def attack_summary(rounds: Column) -> Column:
    """Return a struct of the attackers' captures and timings in the first two rounds.

    The attackers are always logged as Blue, so a Blue win ends the second attack like a capture.
    """
    first_events = F.get(rounds, 0)["events"]
    second_events = F.get(rounds, 1)["events"]
    first_captures = F.filter(first_events, _is_capture)
    second_captures = F.filter(
        second_events, lambda event: _is_capture(event) | _is_attackers_win(event)
    )
    return F.struct(
        _extreme_or_zero(F.array_max, first_captures["point"]).alias("first_caps"),
        _extreme_or_zero(F.array_max, first_captures["time"]).alias("first_time"),
        _extreme_or_zero(F.array_max, second_captures["point"]).alias("second_caps"),
        _extreme_or_zero(F.array_max, second_captures["time"]).alias("second_time"),
        _extreme_or_zero(F.array_min, second_events["time"]).alias("second_start"),
        _extreme_or_zero(F.array_max, second_events["time"]).alias("second_end"),
    )


def stopwatch_result(rounds: Column, corrected: bool = False) -> Column:
    """Return a ``(winner, decided_by)`` struct for a match where the teams took turns attacking.

    Blue attacks first and wins with more captures, or with equal captures in less time. Otherwise
    Red wins. Two data quality issues in the logs are handled:

    - If the second attack won with fewer logged captures, its missing final capture is added.
    - If the clock was not reset for the second round, an offset is subtracted from that round's
      time. The legacy results use the end of the *second* round as the offset, so Red wins all such
      ties. ``corrected`` uses the end of the first round.
    """

    def determine_winner(attacks: Column) -> Column:
        blue_caps = attacks["first_caps"]
        blue_time = attacks["first_time"]
        logged_caps = attacks["second_caps"]
        logged_time = attacks["second_time"]
        is_capture_missing = (F.get(rounds, 1)["winner"] == "Blue") & (
            logged_caps < blue_caps
        )
        red_caps = logged_caps + F.when(is_capture_missing, 1).otherwise(0)

        if corrected:
            offset = _extreme_or_zero(F.array_max, F.get(rounds, 0)["events"]["time"])
        else:
            offset = attacks["second_end"]
        clock_not_reset = attacks["second_start"] > blue_time
        red_time = logged_time.cast("decimal(20,0)") - F.when(
            clock_not_reset, offset
        ).otherwise(0)

        caps_tied = blue_caps == red_caps
        blue_won = F.when(caps_tied, blue_time < red_time).otherwise(
            blue_caps > red_caps
        )
        return F.struct(
            F.when(blue_won, "Blue").otherwise("Red").alias("winner"),
            F.when(caps_tied, "time").otherwise("captures").alias("decided_by"),
        )

    return let(attack_summary(rounds), determine_winner)


def match_scores(corrected: bool = False) -> Column:
    """Return a ``(red_score, blue_score)`` struct for a parsed match.

    On stopwatch maps, the recorded scores are used only if ``info.AD_scoring`` is true.
    Otherwise the winner from :func:`stopwatch_result` scores 1 and the loser 0.
    """

    def build_scores(red: Column, blue: Column) -> Column:
        return F.struct(
            red.cast("long").alias("red_score"), blue.cast("long").alias("blue_score")
        )

    has_ad_scoring = F.col("info.AD_scoring").eqNullSafe("true")
    recorded_scores = [F.coalesce(f"teams.{team}.score", F.lit(0)) for team in TEAMS]
    red_won = stopwatch_result(get_played_rounds(), corrected)["winner"] == "Red"
    return (
        F.when(
            has_ad_scoring | ~is_stopwatch_map(F.col("info.map")),
            build_scores(*recorded_scores),
        )
        .when(red_won, build_scores(F.lit(1), F.lit(0)))
        .otherwise(build_scores(F.lit(0), F.lit(1)))
    )


def _is_capture(event: Column) -> Column:
    return event["type"] == "pointcap"


def _is_attackers_win(event: Column) -> Column:
    return (event["type"] == "round_win") & (event["team"] == "Blue")


def _extreme_or_zero(agg_func: Callable[[Column], Column], values: Column) -> Column:
    return F.coalesce(agg_func(values), F.lit(0))
