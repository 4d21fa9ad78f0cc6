"""Jobs that incrementally apply a backlog of changes to a stored table and then query it.

Each job initializes a warehouse in ``out`` from ``logs_raw`` and ingests ``log_responses`` and
``log_revisions``. The lookup jobs can then be run against that folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.joins import union_all
from matchvault.operators.key_sets import KeySet
from matchvault.operators.lookups import requested_ids
from matchvault.operators.name_index import build_searches_from_terms
from matchvault.operators.totals import (
    ALIAS_TOTALS,
    ALL_TOTALS,
    MEDIC_TOTALS,
    Totals,
    combine_totals,
)
from matchvault.plans.backlog import Backlog
from matchvault.plans.lookups import player_stat_history, search_names
from matchvault.session import resolve_output_folder, run_concurrently
from matchvault.sources.tables import read_table


def player_match_index(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the player-to-match index and return the stored table."""
    backlog = Backlog.of(spark, data_dir, out, kept=())
    backlog.warehouse.index_players()
    backlog.append()
    backlog.revise()
    return backlog.warehouse.player_matches.read()


def warehouse_player_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the player-to-match index and return per-match statistics for the requested players.

    Only the match documents that the index lists for those players are read.
    """
    root = resolve_output_folder(spark, out, "warehouse")
    player_match_index(spark, data_dir, root)
    players = requested_ids(read_table(spark, data_dir, "player_lookups"))
    return player_stat_history(spark, root, players=players)


def warehouse_name_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the player name index and run each saved search in four search modes."""
    backlog = Backlog.of(spark, data_dir, out, [ALIAS_TOTALS])
    backlog.warehouse.index_names()
    backlog.append()
    backlog.revise()
    searches = build_searches_from_terms(read_table(spark, data_dir, "name_searches"))
    return search_names(spark, backlog.warehouse.root, searches)


def snapshot_change_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the snapshots after the appends and after the revisions, and return the changes."""
    backlog = Backlog.of(spark, data_dir, out, [MEDIC_TOTALS, ALIAS_TOTALS])
    warehouse = backlog.warehouse
    warehouse.refresh_snapshots()
    for apply_changes in (backlog.append, backlog.revise):
        apply_changes()
        warehouse.refresh_snapshots()
    return warehouse.snapshots.changes(since=0)


def warehouse_totals_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None, min_matches: int = 16
) -> DataFrame:
    """Look up the medic and alias totals of the requested players and of all frequent players.

    ``found_by`` is ``key`` for a player lookup, or ``range`` for at least ``min_matches`` matches.
    """
    totals_specs = (MEDIC_TOTALS, ALIAS_TOTALS)
    backlog = Backlog.of(spark, data_dir, out, totals_specs)
    backlog.append()
    backlog.revise()
    store = backlog.warehouse.totals
    players = KeySet.of(
        requested_ids(read_table(spark, data_dir, "player_lookups")), "steam_id"
    )
    by_key = {totals: store.find(totals, players) for totals in totals_specs}
    by_range = {
        t: store.find(t, ranges={t.counter: (min_matches, None)}) for t in totals_specs
    }

    def label_results(lookup_type: str, results: dict) -> DataFrame:
        return combine_totals(results).select(F.lit(lookup_type).alias("found_by"), "*")

    return label_results("key", by_key).union(label_results("range", by_range))


def warehouse_top_lists(
    spark: SparkSession, data_dir: str, out: str | None = None, size: int = 25
) -> DataFrame:
    """Update all totals and return the top medics, aliases and maps, using data skipping.

    ``ranked_by`` gives each list's ranking metric: ``matches`` or ``seconds`` played.
    """
    backlog = Backlog.of(spark, data_dir, out, ALL_TOTALS)
    backlog.append()
    backlog.revise()

    def build_rankings(totals: Totals) -> DataFrame:
        labels = {totals.counter: "matches", totals.measures[-1]: "seconds"}
        return union_all(
            totals.page(rows, metric, size).withColumn(
                "ranked_by", F.lit(labels[metric])
            )
            for metric, rows in backlog.warehouse.totals.leading(
                totals, list(labels), size
            ).items()
        )

    rankings = run_concurrently(
        spark, *[partial(build_rankings, totals) for totals in ALL_TOTALS]
    )
    return combine_totals(dict(zip(ALL_TOTALS, rankings)), "ranked_by", "place")
