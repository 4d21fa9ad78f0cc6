"""Readers that load data for lookups and reports from an input folder.

The folder is either a data folder with ``logs_raw``, from which everything is computed, or a
warehouse, whose tables are read directly. The output folder of ``document_parse`` or
``match_index`` also works for jobs that only need the data it contains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import profiles
from matchvault.operators.id_sets import IdSet
from matchvault.operators.key_sets import KeySet
from matchvault.operators.lookups import (
    Ranges,
    filter_by_keys_and_ranges,
    build_match_index,
)
from matchvault.operators.name_index import NameTables
from matchvault.operators.totals import ALIAS_TOTALS, MEDIC_TOTALS, Totals
from matchvault.session import materialize
from matchvault.sources.documents import with_variant
from matchvault.sources.tables import read_archive, read_table, table_path
from matchvault.storage import files
from matchvault.storage.table import Table
from matchvault.storage.totals import StoredTotals
from matchvault.storage.warehouse import Warehouse


def find_warehouse(spark: SparkSession, folder: str) -> Warehouse | None:
    """Return the warehouse in ``folder``, or None if there is none."""
    subfolders = ("matches", "_base")
    is_warehouse = any(
        files.exists(spark, f"{folder}/archive/{name}") for name in subfolders
    )
    return Warehouse(spark, folder) if is_warehouse else None


def read_matches(
    spark: SparkSession, folder: str, index_filter: tuple[str, ...] = ()
) -> DataFrame:
    """Read the current matches, either with their JSON ``body`` or already parsed.

    ``index_filter`` is an (index field, value) pair. It is only applied when reading a warehouse.
    """
    if warehouse := find_warehouse(spark, folder):
        archive = warehouse.archive
        return (archive.having(*index_filter) if index_filter else archive.read()).drop(
            "revision_id"
        )
    parsed_table = _find_published_table(spark, folder, "documents")
    return parsed_table.read() if parsed_table else read_archive(spark, folder)


def read_player_matches(
    spark: SparkSession, folder: str, players: DataFrame
) -> DataFrame:
    """Read a superset of the current matches involving any ``steam_id`` in ``players``.

    A warehouse returns exactly those matches. It looks up their ids without parsing, using the
    player-to-match table or falling back to the index, then reads only the buckets and row groups
    that contain them.
    """
    warehouse = find_warehouse(spark, folder)
    if (appearances := read_appearances(spark, folder, players)) is None:
        if not warehouse or not warehouse.archive.is_loaded:
            return read_matches(spark, folder)
        all_appearances = warehouse.archive.index().selectExpr(
            "log_id", "explode(players) AS steam_id"
        )
        appearances = KeySet.of(players, "steam_id").pick(all_appearances)
    return warehouse.archive.read(IdSet.of_scattered(appearances)).drop("revision_id")


def read_appearances(
    spark: SparkSession, folder: str, players: DataFrame
) -> DataFrame | None:
    """Return the player-to-match rows for ``players``, or None if the table is missing or stale."""
    warehouse = find_warehouse(spark, folder)
    if warehouse and warehouse.player_matches.version == warehouse.archive.version:
        return warehouse.player_matches.read(KeySet.of(players, "steam_id"))
    return None


def read_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Read each current match's ``log_id`` and its full document as the variant column ``json``."""
    if warehouse := find_warehouse(spark, folder):
        return warehouse.archive.with_variants(["log_id"])
    return with_variant(read_archive(spark, folder)).select("log_id", "json")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read or build the index of each match's success flag, cleaned map, players and medics."""
    if warehouse := find_warehouse(spark, folder):
        return warehouse.archive.index()
    index = _find_published_table(spark, folder, "match_index")
    return index.read() if index else build_match_index(read_matches(spark, folder))


def read_totals(spark: SparkSession, folder: str, totals: Totals) -> DataFrame:
    """Read a totals table, computing it from the matches if it is missing or stale."""
    return totals.for_readers(read_exact_totals(spark, folder, totals))


def read_exact_totals(
    spark: SparkSession,
    folder: str,
    totals: Totals,
    keys: DataFrame | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Read or compute exact totals, optionally filtered by player or map keys and by ranges."""
    if not (stored_totals := _get_current_totals(spark, folder, totals)):
        return filter_by_keys_and_ranges(
            totals.to_store(read_matches(spark, folder)), keys, ranges
        )
    key_set = None if keys is None else KeySet.of(keys, totals.keys[0])
    if ranges:
        return stored_totals.find(totals, key_set, ranges)
    return stored_totals.sums(totals, key_set)


def read_top_n_candidates(
    spark: SparkSession, folder: str, totals: Totals, metrics: Sequence[str], top_n: int
) -> dict[str, DataFrame]:
    """Return a superset of the ``top_n`` rows for each metric, with exact sums."""
    if stored_totals := _get_current_totals(spark, folder, totals):
        return stored_totals.leading(totals, metrics, top_n)
    sums = totals.to_store(read_matches(spark, folder))
    return dict.fromkeys(metrics, materialize(sums) if len(metrics) > 1 else sums)


def read_exact_player_totals(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the exact medic and alias totals, sharing one parse if they have to be computed."""
    if find_warehouse(spark, folder):
        return read_exact_totals(spark, folder, MEDIC_TOTALS), read_exact_totals(
            spark, folder, ALIAS_TOTALS
        )
    return profiles.medic_and_alias_totals(read_matches(spark, folder))


def read_player_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's display name, alias count and exact medic totals."""
    if find_warehouse(spark, folder):
        return profiles.summaries_from_totals(*read_exact_player_totals(spark, folder))
    return profiles.player_summaries(read_matches(spark, folder))


def read_name_tables(spark: SparkSession, folder: str) -> NameTables | None:
    """Return the name search index tables, or None if they are missing or stale."""
    warehouse = find_warehouse(spark, folder)
    if warehouse and warehouse.name_index.version == warehouse.archive.version:
        return warehouse.name_index.read()
    return None


def read_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each player's vanity URL."""
    warehouse = find_warehouse(spark, folder)
    return (
        warehouse.registry.read()
        if warehouse
        else read_table(spark, folder, "vanity_urls")
    )


def _get_current_totals(
    spark: SparkSession, folder: str, totals: Totals
) -> StoredTotals | None:
    """Return the warehouse's stored totals if the requested table is up to date, otherwise None."""
    warehouse = find_warehouse(spark, folder)
    if (
        warehouse
        and warehouse.totals.tables[totals].version == warehouse.archive.version
    ):
        return warehouse.totals
    return None


def _find_published_table(spark: SparkSession, folder: str, name: str) -> Table | None:
    """Find a derived table, ignoring it if the folder also has raw logs, which may be newer."""
    has_raw = files.exists(spark, table_path(folder, "logs_raw"))
    if has_raw or not files.exists(spark, f"{folder}/{name}"):
        return None
    return Table(spark, f"{folder}/{name}")
