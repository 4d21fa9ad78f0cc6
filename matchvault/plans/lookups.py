"""Jobs that look up matches, totals and names.

``data_dir`` may be a warehouse. Requests and searches default to the tables in that folder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchvault.functions.players import player_id
from matchvault.operators import lookups, name_index, search, snapshots
from matchvault.operators.totals import ALIAS_TOTALS, MEDIC_TOTALS, Totals
from matchvault.plans.snapshots import medic_aliases
from matchvault.session import materialize
from matchvault.sources.tables import read_table
from matchvault.storage.holdings import (
    read_appearances,
    read_index,
    read_matches,
    read_player_matches,
    read_name_tables,
    read_player_summaries,
    read_exact_totals,
    read_totals,
)
from matchvault.storage.table import publish

# Default filters and search patterns.
DEFAULT_MAP = "cp_lanternway"
BLUE_NO_DROPS_FILTER = {"team": "Blue", "drops": 0}
FREQUENT_DROPPER_RANGES = {"games": (5, None), "dpu": (0.125, 0.5)}
NAME_PATTERNS = {
    "wildcard": "%a_%",
    "wildcard_any_case": "%OO%",
    "regex": "[A-Z][a-z]{3}|[0-9]",
}


def match_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an index of each match's success flag, map, players and medics to avoid reparsing."""
    return publish(
        lookups.build_match_index(read_matches(spark, data_dir)), out, "match_index"
    )


def matches_with_players(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """For each request, return the matches that include all of its players."""
    requests = _read_table_if_none(requests, spark, data_dir, "player_lookups")
    if (
        appearances := read_appearances(
            spark, data_dir, lookups.requested_ids(requests)
        )
    ) is None:
        return lookups.matches_with_players(read_index(spark, data_dir), requests)
    return lookups.find_shared_matches(appearances.where("is_first"), requests)


def matches_with_medics(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """For each request, return the matches where all its keys, compared verbatim, were medics."""
    requests = _read_table_if_none(requests, spark, data_dir, "player_lookups")
    players = _to_steam_ids(lookups.requested_ids(requests).toDF("player_key"))
    if (appearances := read_appearances(spark, data_dir, players)) is None:
        return lookups.matches_with_medics(read_index(spark, data_dir), requests)
    raw_medic_keys = appearances.where("is_medic").selectExpr(
        "player_key AS steam_id", "log_id"
    )
    return lookups.find_shared_matches(raw_medic_keys, requests)


def matches_with_player_entry(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[str, str | int] = BLUE_NO_DROPS_FILTER,
    requests: DataFrame | None = None,
) -> DataFrame:
    """For each requested key, return the matches where its entry has the given field values."""
    keys = _requested_ids(requests, spark, data_dir).toDF("player_key")
    matches = read_player_matches(spark, data_dir, _to_steam_ids(keys))
    return lookups.matches_with_entry(matches, keys, values)


def player_stat_history(
    spark: SparkSession,
    data_dir: str,
    stats: Sequence[str] = ("drops", "ubers", "heal"),
    players: DataFrame | None = None,
) -> DataFrame:
    """Return per-match ``stats`` for ``players``, which defaults to all requested players."""
    if players is None:
        players = _requested_ids(None, spark, data_dir)
    return lookups.stat_history(
        read_player_matches(spark, data_dir, players), players, stats
    )


def matches_by_success(
    spark: SparkSession, data_dir: str, flag: str = "false"
) -> DataFrame:
    """Return the stored error responses, or the valid matches if ``flag`` is ``true``."""
    return lookups.matches_by_success(
        read_matches(spark, data_dir, ("success", flag)), flag
    )


def matches_on_map(
    spark: SparkSession, data_dir: str, map_name: str = DEFAULT_MAP
) -> DataFrame:
    """Return the matches played on any version of a map."""
    return lookups.matches_on_map(
        read_matches(spark, data_dir, ("map", map_name)), map_name
    )


def medic_range_lookup(
    spark: SparkSession,
    data_dir: str,
    ranges: lookups.Ranges = FREQUENT_DROPPER_RANGES,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return the requested players' medic totals that fall within the given ranges."""
    players = _requested_ids(requests, spark, data_dir)
    return find_totals(spark, data_dir, MEDIC_TOTALS, players, ranges)


def find_totals(
    spark: SparkSession,
    data_dir: str,
    totals: Totals,
    keys: DataFrame | None = None,
    ranges: lookups.Ranges | None = None,
) -> DataFrame:
    """Read a totals table, optionally filtered by player or map keys and by value ranges."""
    return totals.for_readers(read_exact_totals(spark, data_dir, totals, keys, ranges))


def search_names(
    spark: SparkSession,
    data_dir: str,
    searches: DataFrame,
    threshold: float = name_index.DEFAULT_THRESHOLD,
    medics_only: bool = False,
) -> DataFrame:
    """Run :func:`name_index.search_names` on a table of ``(search_id, search_kind, pattern)``.

    With ``medics_only``, return only the frequent aliases of players who have played medic.
    """
    tables = read_name_tables(spark, data_dir)
    tables = tables or name_index.NameTables.of(
        read_exact_totals(spark, data_dir, ALIAS_TOTALS)
    )
    results = name_index.search_names(tables, searches, threshold)
    if not medics_only:
        return results
    results = materialize(results.where(snapshots.is_frequent_alias()))
    medics = read_exact_totals(
        spark, data_dir, MEDIC_TOTALS, results.select("steam_id")
    )
    return snapshots.medic_aliases(results, medics).select(*results.columns)


def name_search(
    spark: SparkSession, data_dir: str, searches: DataFrame | None = None
) -> DataFrame:
    """For each saved search, return the player names that contain its term."""
    searches = _read_table_if_none(searches, spark, data_dir, "name_searches")
    if tables := read_name_tables(spark, data_dir):
        results = name_index.search_names(
            tables, _searches_of_kind(searches, "substring")
        )
        return results.drop("search_kind", "score")
    return search.find_names_containing(
        read_totals(spark, data_dir, ALIAS_TOTALS), searches
    )


def name_similarity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = name_index.DEFAULT_THRESHOLD,
    searches: DataFrame | None = None,
) -> DataFrame:
    """For each saved search, return the player names that fuzzy-match its term, allowing typos."""
    searches = _read_table_if_none(searches, spark, data_dir, "name_searches")
    if tables := read_name_tables(spark, data_dir):
        results = name_index.search_names(
            tables, _searches_of_kind(searches, "fuzzy"), threshold
        )
        return results.drop("search_kind", "count")
    return search.find_similar_names(
        read_totals(spark, data_dir, ALIAS_TOTALS), searches, threshold
    )


def medic_name_patterns(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = NAME_PATTERNS
) -> DataFrame:
    """Return the frequent medic aliases that match wildcard patterns or a regular expression."""
    return search.find_names_matching(medic_aliases(spark, data_dir), patterns)


def lookalike_medics(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Find players with names similar to a ranked medic's: possible alt accounts or imitators."""
    return search.find_lookalike_medics(
        read_player_summaries(spark, data_dir), threshold
    )


def _searches_of_kind(terms: DataFrame, kind: str) -> DataFrame:
    non_empty_terms = terms.where("term <> ''")
    return non_empty_terms.selectExpr(
        "search_id", f"'{kind}' AS search_kind", "term AS pattern"
    )


def _to_steam_ids(keys: DataFrame) -> DataFrame:
    return keys.select(player_id(keys["player_key"]).alias("steam_id"))


def _requested_ids(
    requests: DataFrame | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    return lookups.requested_ids(
        _read_table_if_none(requests, spark, data_dir, "player_lookups")
    )


def _read_table_if_none(
    df: DataFrame | None, spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_table(spark, data_dir, table_name) if df is None else df
