"""Flatten matches by player, medic, name and class.

Here and in the other operators, ``matches`` are archive rows, either with their JSON ``body`` or
already parsed. Nothing in this module shuffles, so it also works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.classes import METRICS
from matchvault.functions.maps import clean_map
from matchvault.functions.players import (
    STUCK_DROPS,
    held_charge,
    is_medic_entry,
    medic_keys,
    name_uses,
    player_id,
    player_ids,
)
from matchvault.sources.documents import parse_documents

MEDIC_FIELDS = ("info.total_length", "players.heal", "players.ubers", "players.drops")
NAME_FIELDS = ("info.total_length", "names")


def explode_players() -> Column:
    """Explode a parsed match's players into one ``(player_key, player)`` row per entry."""
    return F.explode("players").alias("player_key", "player")


def player_entries(matches: DataFrame) -> DataFrame:
    """Return one row per match and player key. An account listed in two id formats gets two rows."""
    parsed = parse_documents(matches, ("players.team", *MEDIC_FIELDS))
    return parsed.select("log_id", explode_players()).select(
        "log_id",
        "player_key",
        _steam_id(),
        "player.team",
        "player.heal",
        "player.ubers",
        "player.drops",
    )


def medic_facts(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Return one row per match and medic entry. ``corrected`` excludes stuck drop counters."""
    facts = (
        parse_documents(matches, MEDIC_FIELDS)
        .select("log_id", _length(), explode_players())
        .where(is_medic_entry(F.col("player")))
        .select(
            "log_id",
            _steam_id(),
            "player.drops",
            F.col("player.heal").alias("heals"),
            "player.ubers",
            "length",
        )
    )
    return facts.where(F.col("drops") < STUCK_DROPS) if corrected else facts


def medic_outcome_facts(matches: DataFrame) -> DataFrame:
    """Return one row per player who held a charge, with the map and the recorded outcome."""
    red_score = F.col("teams.Red.score")
    blue_score = F.col("teams.Blue.score")
    outcomes = parse_documents(matches, ("info.map", "teams", *MEDIC_FIELDS)).select(
        "log_id",
        clean_map(F.col("info.map")).alias("map"),
        (red_score > blue_score).cast("long").alias("red_wins"),
        (blue_score > red_score).cast("long").alias("blue_wins"),
        _length(),
        "players",
    )
    return (
        outcomes.select("*", explode_players())
        .where(held_charge(F.col("player")))
        .select(
            "log_id",
            "player_key",
            "map",
            "red_wins",
            "blue_wins",
            F.col("player.heal").alias("heals"),
            "player.ubers",
            "length",
        )
    )


def name_facts(matches: DataFrame) -> DataFrame:
    """Return one row per entry in each match's names, including malformed keys and null names."""
    return (
        parse_documents(matches, NAME_FIELDS)
        .select("log_id", F.explode("names").alias("player_key", "name"), _length())
        .select("log_id", "player_key", _steam_id(), "name", "length")
    )


def used_names(matches: DataFrame) -> DataFrame:
    """Return one row per match, player and name, deduplicated across both Steam id formats."""
    parsed = parse_documents(matches, NAME_FIELDS)
    return parsed.select("log_id", F.inline(name_uses(F.col("names"))), _length())


def class_entries(matches: DataFrame) -> DataFrame:
    """Return one row per match, player key and class played. ``outlier`` flags implausible values."""
    entry = F.col("entry")
    is_plausible = F.least(
        F.lit(True), *[metric.is_plausible(entry) for metric in METRICS]
    )
    return (
        parse_documents(matches, ["players.class_stats"])
        .select("log_id", explode_players())
        .select(
            "log_id",
            "player_key",
            F.posexplode("player.class_stats").alias("pos", "entry"),
        )
        .select(
            "log_id",
            "player_key",
            "pos",
            entry["type"].alias("class_type"),
            *[f"entry.{metric.field}" for metric in METRICS],
            (~is_plausible).alias("outlier"),
        )
    )


def rosters(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Return each match's player ids and medic keys. ``corrected`` lists the medics by id as well."""
    players = F.col("players")
    return parse_documents(matches, ("players.ubers", "players.drops")).select(
        "log_id",
        player_ids(players).alias("players"),
        medic_keys(players, corrected).alias("medics"),
    )


def _steam_id() -> Column:
    return player_id(F.col("player_key")).alias("steam_id")


def _length() -> Column:
    return F.col("info.total_length").alias("length")
