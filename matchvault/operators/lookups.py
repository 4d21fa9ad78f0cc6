"""Match and totals lookups by player, map and value. Requests are DataFrames and may be large."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from matchvault.functions.arrays import deduplicate_sorted, let, is_run_start
from matchvault.functions.maps import clean_map
from matchvault.functions.players import held_charge, medic_keys, player_id, player_ids
from matchvault.operators.joins import (
    is_broadcastable,
    broadcast_if_small,
    skew_safe_join,
)
from matchvault.operators.players import explode_players
from matchvault.session import materialize
from matchvault.sources.documents import (
    PLAYER_SCHEMA,
    parse_documents,
    with_json_fields,
)

# Lookup columns of the match index. `players` holds normalized ids; `medics` holds raw player keys.
INDEX_FIELDS = {
    "success": "string",
    "map": "string",
    "players": "array<string>",
    "medics": "array<string>",
}

# Maps a column name to its inclusive (lower, upper) bounds.
Ranges = Mapping[str, tuple[float | None, float | None]]


def requested_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct ``steam_id`` values across all requests, without normalizing them."""
    return requests.select(F.explode("steam_ids").alias("steam_id")).dropna().distinct()


def with_index_columns(matches: DataFrame) -> DataFrame:
    """Add the ``INDEX_FIELDS``. ``players`` is null if and only if a row has no document."""
    players = F.col("players")
    has_document = (
        F.col("body").isNotNull() if "body" in matches.columns else F.lit(True)
    )
    fields = ("success", "info.map", "players.ubers", "players.drops")
    return parse_documents(matches, fields).select(
        *matches.drop(*INDEX_FIELDS).columns,
        "success",
        clean_map(F.col("info.map")).alias("map"),
        F.when(has_document, player_ids(players)).alias("players"),
        medic_keys(players).alias("medics"),
    )


def index_columns(matches: DataFrame) -> list[str]:
    """Return the ``INDEX_FIELDS`` names if :func:`with_index_columns` was applied, else ``[]``."""
    return list(INDEX_FIELDS) if INDEX_FIELDS.items() <= set(matches.dtypes) else []


def build_match_index(matches: DataFrame) -> DataFrame:
    """Build an index with one row per match, holding only ``log_id`` and the lookup columns.

    Once stored, the index serves lookups without parsing any documents.
    """
    return with_index_columns(matches).select("log_id", *INDEX_FIELDS)


def player_appearances(matches: DataFrame) -> DataFrame:
    """Return ``(steam_id, log_id, player_key, is_first, is_medic)`` per match and player key.

    ``is_first`` flags an account's shortest key in the match, with ties broken lexicographically.
    ``is_medic`` flags entries that held a charge.
    """

    def to_sort_struct(player: Column) -> Column:
        return _account_sort_struct(
            player, held_charge(player["value"]).eqNullSafe(True).alias("is_medic")
        )

    def flag_first_per_account(entries: Column) -> Column:
        return F.transform(
            entries,
            lambda x, i: x.withField("is_first", is_run_start(entries, i, "steam_id")),
        )

    entries = let(
        F.sort_array(F.transform(F.map_entries("players"), to_sort_struct)),
        flag_first_per_account,
    )
    return (
        parse_documents(matches, ("players.ubers", "players.drops"))
        .select("log_id", F.inline(entries))
        .select("steam_id", "log_id", "player_key", "is_first", "is_medic")
    )


def matches_with_players(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, return the indexed matches that include all of its player ids."""
    return join_containing_all(index, "players", requests)


def matches_with_medics(
    index: DataFrame, requests: DataFrame, corrected: bool = False
) -> DataFrame:
    """For each request, return the indexed matches in which all of its players held a charge.

    Requests are compared against raw player keys, or against normalized ids if ``corrected``.
    """
    if corrected:
        index = index.withColumn("medics", F.transform("medics", player_id))
    return join_containing_all(index, "medics", requests)


def matches_with_entry(
    matches: DataFrame, keys: DataFrame, field_values: Mapping[str, str | int]
) -> DataFrame:
    """For each raw ``player_key``, return the matches where its entry has ``field_values``."""
    fields = [f"players.{name}" for name in field_values or ["team"]]
    entries = parse_documents(matches, fields).select("log_id", explode_players())
    for name, value in field_values.items():
        entries = entries.where(F.col("player")[name] == value)
    return skew_safe_join(
        entries.select("player_key", "log_id"), keys, "player_key", "left_semi"
    )


def stat_history(
    matches: DataFrame, players: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Return per-match ``stats`` for each ``steam_id``, regardless of player key format.

    Any player field can be requested. Fields missing from the schema are returned as strings and
    require the JSON ``body``. If an account has several keys in one match, the shortest is kept,
    with ties broken lexicographically.
    """
    known_fields = {field.name: field for field in PLAYER_SCHEMA}
    stats_schema = StructType(
        [known_fields.get(name, StructField(name, StringType())) for name in stats]
    )
    if known_fields.keys() >= set(stats):
        parsed = parse_documents(matches, [f"players.{name}" for name in stats])
    else:
        schema = StructType().add("players", MapType(StringType(), stats_schema))
        parsed = with_json_fields(matches.select("log_id", "body"), schema)

    def to_sort_struct(player: Column) -> Column:
        return _account_sort_struct(player, player["value"].alias("stats"))

    entries = F.sort_array(F.transform(F.map_entries("players"), to_sort_struct))
    history = parsed.select(
        "log_id", F.inline(deduplicate_sorted(entries, "steam_id"))
    ).select(
        "steam_id",
        "log_id",
        "player_key",
        *[F.col("stats")[name].alias(name) for name in stats],
    )
    return skew_safe_join(history, players, "steam_id", "left_semi")


def matches_by_success(matches: DataFrame, flag: str) -> DataFrame:
    """Return the matches whose ``success`` equals the string ``flag``, with their error message."""
    parsed = parse_documents(matches, ("success", "error"))
    return parsed.where(F.col("success") == flag).select("log_id", "stored_at", "error")


def matches_on_map(matches: DataFrame, map_name: str) -> DataFrame:
    """Return the matches played on any version of a map, given its normalized ``map_name``."""
    if "body" in matches.columns:
        # Prefilter to reduce parsing: a matching document contains the literal name or an escape.
        matches = matches.where(
            F.col("body").contains(map_name) | F.col("body").contains("\\")
        )
    return (
        parse_documents(matches, ("info.map", "info.total_length"))
        .where(clean_map(F.col("info.map")) == map_name)
        .select(
            "log_id",
            F.col("info.map").alias("raw_map"),
            F.col("info.total_length").alias("length"),
            "stored_at",
        )
    )


def in_ranges(ranges: Ranges | None) -> Column:
    """Build a predicate for rows within all ranges. Bounds are inclusive; ``None`` is unbounded."""
    predicate = F.lit(True)
    for name, (lower, upper) in (ranges or {}).items():
        if lower is not None:
            predicate &= F.col(name) >= lower
        if upper is not None:
            predicate &= F.col(name) <= upper
    return predicate


def filter_by_keys_and_ranges(
    table: DataFrame, keys: DataFrame | None = None, ranges: Ranges | None = None
) -> DataFrame:
    """Filter a totals table or snapshot to rows that match a key and fall within all ranges.

    The columns of ``keys`` are the join keys and must be a subset of the table's columns.
    """
    filtered = table.where(in_ranges(ranges))
    if keys is not None:
        filtered = filtered.join(keys.distinct(), keys.columns, "left_semi")
    return filtered.select(*table.columns)


def join_containing_all(
    index: DataFrame, array_col: str, requests: DataFrame
) -> DataFrame:
    """Join each request to the matches whose ``array_col`` contains all of its ids.

    ``index`` is scanned once and filtered to the requested ids in the same pass.
    """
    appearances = index.select(
        "log_id", F.explode(F.array_distinct(array_col)).alias("steam_id")
    )
    requested = requests.select(F.explode("steam_ids").alias("steam_id"))
    count = requested.count()
    requested = broadcast_if_small(
        requested if is_broadcastable(count) else requested.distinct(), count
    )
    return find_shared_matches(
        skew_safe_join(appearances, requested, "steam_id", "left_semi"), requests
    )


def find_shared_matches(appearances: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the matches shared by all ids in each request, given distinct ``(steam_id, log_id)``.

    Joining on every requested id would fan out each request for a frequent player to all of that
    player's matches. Instead, each distinct request is joined only on its least frequent id, and
    the resulting candidate matches are checked for the remaining ids.
    """
    appearances = materialize(appearances.select("steam_id", "log_id"))
    ids_by_match = appearances.groupBy("log_id").agg(
        F.collect_list("steam_id").alias("present")
    )
    frequencies = appearances.groupBy("steam_id").count()

    ids = F.col("steam_ids")
    is_valid = (F.size(ids) > 0) & F.forall(ids, lambda steam_id: steam_id.isNotNull())
    valid_requests = requests.where(is_valid).select(
        "lookup_id", F.sort_array(F.array_distinct(ids)).alias("wanted")
    )
    distinct_requests = valid_requests.groupBy("wanted").agg(
        F.min("lookup_id").alias("request")
    )
    exploded_requests = distinct_requests.select(
        "request", F.explode("wanted").alias("steam_id")
    )
    rarest_ids = (
        skew_safe_join(exploded_requests, frequencies, "steam_id", "left")
        .groupBy("request")
        .agg(F.min(F.struct("count", "steam_id"))["steam_id"].alias("steam_id"))
        .join(distinct_requests, "request")
    )
    shared_matches = (
        appearances.join(rarest_ids, "steam_id")
        .join(ids_by_match, "log_id")
        .where(
            F.forall("wanted", lambda steam_id: F.array_contains("present", steam_id))
        )
    )
    return (
        shared_matches.select("wanted", "log_id")
        .join(valid_requests, "wanted")
        .select("lookup_id", "log_id")
    )


def _account_sort_struct(player: Column, payload: Column) -> Column:
    """Convert a player entry to a struct that sorts by account id, key length, then raw key."""
    return F.struct(
        player_id(player["key"]).alias("steam_id"),
        F.octet_length(player["key"]).alias("key_bytes"),
        player["key"].alias("player_key"),
        payload,
    )
