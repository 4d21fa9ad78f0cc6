"""Command line for operating a warehouse: ``python -m matchvault <command> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchvault import catalog
from matchvault.operators.lookups import requested_ids
from matchvault.operators.name_index import SEARCHES_SCHEMA, find_invalid_searches
from matchvault.operators.totals import ALL_TOTALS
from matchvault.plans import lookups
from matchvault.plans.facts import extract_paths
from matchvault.plans.ingest import run_cycle, run_refill, run_replay
from matchvault.plans.overflow import overflow_report
from matchvault.plans.reports import top_totals
from matchvault.plans.requests import player_report
from matchvault.plans.text_logs import run_backfill, run_retries, search_text_logs
from matchvault.session import build_session
from matchvault.sources.service import LiveService, RecordedService, Service
from matchvault.sources.tables import SCHEMAS
from matchvault.storage.holdings import find_warehouse
from matchvault.storage.text_tree import TextLogTree
from matchvault.storage.warehouse import Warehouse
from matchvault.streaming.follower import follow_archive
from matchvault.streaming.ingest import POLL_SECONDS, poll_service
from matchvault.streaming.runner import Pace
from matchvault.streaming.text_logs import unpack_zip_folder

Arguments = argparse.Namespace

_INDEX_BUILDERS = {
    "players": Warehouse.index_players,
    "names": Warehouse.index_names,
    "variants": Warehouse.store_variants,
}
_TOTALS_BY_NAME = {totals.name: totals for totals in ALL_TOTALS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, by default on a session with the recommended settings."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    arguments.command(spark or build_session(), arguments)


def load(spark: SparkSession, arguments: Arguments) -> None:
    """Start a warehouse from a Parquet table of matches that were archived elsewhere."""
    matches = _read(spark, "logs_raw", arguments.matches)
    warehouse = Warehouse(spark, arguments.warehouse, base=matches)
    if warehouse.archive.version:
        raise SystemExit(f"{arguments.warehouse} is in use already")
    warehouse.archive.load_base()
    warehouse.catch_up()


def cycle(spark: SparkSession, arguments: Arguments) -> None:
    """Archive the matches that have settled since the last cycle."""
    text_logs = TextLogTree(spark, arguments.text_logs)
    warehouse = Warehouse(spark, arguments.warehouse)
    _show_status_counts(
        run_cycle(_create_service(spark, arguments), warehouse, text_logs)
    )


def poll(spark: SparkSession, arguments: Arguments) -> None:
    """Run cycles against the match service without end."""
    service = _create_live_service(spark, arguments)
    text_logs = TextLogTree(spark, arguments.text_logs)
    warehouse = Warehouse(spark, arguments.warehouse)
    poll_service(service, warehouse, text_logs, arguments.every).awaitTermination()


def retry(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch the quarantined matches and the missing text logs again."""
    service = _create_live_service(spark, arguments)
    tree = TextLogTree(spark, arguments.text_logs)
    warehouse = Warehouse(spark, arguments.warehouse)
    _show_status_counts(run_replay(service, warehouse))
    files = run_retries(service, tree.missing(warehouse.archive.ids()), tree)
    print(f"{files.count()} files recovered")


def refill(spark: SparkSession, arguments: Arguments) -> None:
    """Fetch again every id below the resume point that the archive lacks."""
    service = _create_service(spark, arguments, "gap_responses", "gap_zips")
    text_logs = TextLogTree(spark, arguments.text_logs)
    report = run_refill(service, Warehouse(spark, arguments.warehouse), text_logs)
    report.groupBy("status").count().orderBy("status").show()


def backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Unpack the text logs of an inclusive id range, without touching any warehouse."""
    tree = TextLogTree(spark, arguments.text_logs)
    files = run_backfill(
        _create_service(spark, arguments), arguments.first, arguments.last, tree
    )
    print(
        f"{files.count()} files in the range; {tree.bad_zips().count()} bad zips on record"
    )


def revise(spark: SparkSession, arguments: Arguments) -> None:
    """Carry a Parquet table of updated and deleted matches into the archive and its totals."""
    revisions = _read(spark, "log_revisions", arguments.revisions)
    Warehouse(spark, arguments.warehouse).revise(revisions)


def sightings(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a Parquet table of profile addresses into the warehouse's registry."""
    seen = _read(spark, "vanity_updates", arguments.sightings)
    Warehouse(spark, arguments.warehouse).registry.merge(seen)


def unpack(spark: SparkSession, arguments: Arguments) -> None:
    """Unpack the zip files that have arrived in a folder, and list the bad ones."""
    files = unpack_zip_folder(
        spark, arguments.zips, arguments.text_logs, Pace(arguments.every)
    )
    _save_or_show(files.where("status = 'bad'").select("file", "error"), arguments)


def index(spark: SparkSession, arguments: Arguments) -> None:
    """Build what speeds up lookups by player, by name or by path. Every batch then updates it."""
    if not (warehouse := find_warehouse(spark, arguments.warehouse)):
        raise SystemExit(f"{arguments.warehouse} holds no archive yet")
    for name in arguments.indexes:
        _INDEX_BUILDERS[name](warehouse)


def refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Bring the four snapshots up to date."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.refresh_snapshots()
    print(f"refresh {warehouse.snapshots.published} is published")


def changes(spark: SparkSession, arguments: Arguments) -> None:
    """List the names, ranks and totals that have moved since an earlier refresh."""
    _save_or_show(
        Warehouse(spark, arguments.warehouse).snapshots.changes(arguments.since),
        arguments,
    )


def follow(spark: SparkSession, arguments: Arguments) -> None:
    """Keep totals in another folder from the changes of a warehouse, which is only read."""
    archive = Warehouse(spark, arguments.warehouse).archive
    followed = follow_archive(
        spark, archive.path, arguments.folder, Pace(arguments.every)
    )
    print(f"the totals are those of version {followed.version}")


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the tables' batches, and print the folders that are no longer needed."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.compact()
    print(*warehouse.superseded_folders(), sep="\n")


def sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a statement over the warehouse, and show its first rows or save all of them."""
    relations = catalog.get_warehouse_relations(Warehouse(spark, arguments.warehouse))
    _save_or_show(catalog.run_query(spark, relations, arguments.statement), arguments)


def players(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a Parquet table of requests with the players' shared matches and records."""
    requests = _read(spark, "player_lookups", arguments.requests)
    _save_or_show(player_report(spark, arguments.warehouse, requests), arguments)


def matches(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a Parquet table of requests with the matches that all their players were in."""
    requests = _read(spark, "player_lookups", arguments.requests)
    find = (
        lookups.matches_with_medics
        if arguments.medics
        else lookups.matches_with_players
    )
    _save_or_show(find(spark, arguments.warehouse, requests), arguments)


def entries(spark: SparkSession, arguments: Arguments) -> None:
    """Find the matches in which a requested key has some values, given as a JSON object."""
    requests = _read(spark, "player_lookups", arguments.requests)
    found = lookups.matches_with_player_entry(
        spark, arguments.warehouse, arguments.entry, requests
    )
    _save_or_show(found, arguments)


def history(spark: SparkSession, arguments: Arguments) -> None:
    """Give some statistics of the requested players in each of their matches."""
    wanted = requested_ids(_read(spark, "player_lookups", arguments.requests))
    found = lookups.player_stat_history(
        spark, arguments.warehouse, arguments.stats, wanted
    )
    _save_or_show(found, arguments)


def totals(spark: SparkSession, arguments: Arguments) -> None:
    """Look up the rows of a totals table for some players or maps, and in some ranges."""
    table = _TOTALS_BY_NAME[arguments.table]
    keys = arguments.key and spark.createDataFrame(zip(arguments.key), table.keys[:1])
    ranges = {name: tuple(map(json.loads, ends)) for name, *ends in arguments.range}
    _save_or_show(
        lookups.find_totals(spark, arguments.warehouse, table, keys, ranges), arguments
    )


def top(spark: SparkSession, arguments: Arguments) -> None:
    """Give one page of a totals table by one of its sums or rates, the greatest first."""
    table = _TOTALS_BY_NAME[arguments.table]
    metric = arguments.metric
    if metric not in table.metrics:
        raise SystemExit(
            f"{table.name} has no {metric}, but {', '.join(table.metrics)}"
        )
    page = top_totals(
        spark, arguments.warehouse, table, metric, arguments.size, arguments.offset
    )
    _save_or_show(page, arguments)


def names(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a Parquet table of (search_id, search_kind, pattern) over all player names."""
    searches = spark.read.schema(SEARCHES_SCHEMA).parquet(arguments.searches)
    if not (unusable := find_invalid_searches(searches)).isEmpty():
        unusable.show(truncate=False)
    found = lookups.search_names(
        spark, arguments.warehouse, searches, medics_only=arguments.medics
    )
    _save_or_show(found, arguments)


def paths(spark: SparkSession, arguments: Arguments) -> None:
    """Pull the values at some paths, such as $.players.*.heal, out of all documents."""
    _save_or_show(extract_paths(spark, arguments.warehouse, arguments.paths), arguments)


def overflows(spark: SparkSession, arguments: Arguments) -> None:
    """List the sums that no longer fit a bigint, and the matches that caused it."""
    _save_or_show(overflow_report(spark, arguments.warehouse), arguments)


def search(spark: SparkSession, arguments: Arguments) -> None:
    """Find the text logs that mention each term. The terms are numbered from 0."""
    terms = spark.createDataFrame(
        list(enumerate(arguments.terms)), SCHEMAS["name_searches"]
    )
    _save_or_show(search_text_logs(spark, arguments.text_logs, terms), arguments)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _save_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=False)


def _create_service(
    spark: SparkSession, arguments: Arguments, *recorded_tables: str
) -> Service:
    if arguments.recorded:
        return RecordedService(spark, arguments.recorded, *recorded_tables)
    return _create_live_service(spark, arguments)


def _create_live_service(spark: SparkSession, arguments: Arguments) -> LiveService:
    if arguments.per_second is None:
        return LiveService(spark, arguments.service)
    return LiveService(
        spark, arguments.service, arguments.per_second, arguments.per_second
    )


def _show_status_counts(report: DataFrame) -> None:
    report.groupBy("status", "reason").count().orderBy("status", "reason").show()


def _build_parser() -> argparse.ArgumentParser:
    shared_options = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    warehouse, source, fetching, saving, asking, medics, repeating = shared_options
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    service_help = "the address of the match service, or the URI of a mirror of it"
    either = source.add_mutually_exclusive_group(required=True)
    either.add_argument("--service", help=service_help)
    either.add_argument(
        "--recorded", help="a folder with tables of the service's answers"
    )
    fetching.add_argument(
        "--text-logs", required=True, help="the folder for unpacked text logs"
    )
    fetching.add_argument(
        "--per-second", type=float, help="the limit on requests; 0 for none"
    )
    saving.add_argument("--save", help="a new folder for the whole result as Parquet")
    asking.add_argument("requests")
    medics.add_argument("--medics", action="store_true", help="look at medics only")
    repeating.add_argument(
        "--every", type=int, help="keep running, and look every so many seconds"
    )

    parser = argparse.ArgumentParser(prog="matchvault")
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(load, warehouse).add_argument("matches")
    add(cycle, source, warehouse, fetching)
    add(refill, source, warehouse, fetching)
    polling = add(poll, warehouse, fetching)
    polling.add_argument("--service", required=True, help=service_help)
    polling.add_argument(
        "--every", type=int, default=POLL_SECONDS, help="seconds between polls"
    )
    add(retry, warehouse, fetching).add_argument(
        "--service", required=True, help=service_help
    )
    id_range = add(backfill, source, fetching)
    id_range.add_argument("first", type=int)
    id_range.add_argument("last", type=int)
    add(revise, warehouse).add_argument("revisions")
    add(sightings, warehouse).add_argument("sightings")
    add(refresh, warehouse)
    add(compact, warehouse)
    add(sql, warehouse, saving).add_argument("statement")
    add(index, warehouse).add_argument("indexes", nargs="+", choices=_INDEX_BUILDERS)
    add(follow, warehouse, repeating).add_argument("folder")
    add(changes, warehouse, saving).add_argument("since", type=int)
    add(overflows, warehouse, saving)
    add(players, warehouse, saving, asking)
    add(matches, warehouse, saving, asking, medics)
    add(entries, warehouse, saving, asking).add_argument("entry", type=json.loads)
    add(history, warehouse, saving, asking).add_argument("stats", nargs="+")
    add(names, warehouse, saving, medics).add_argument("searches")
    add(paths, warehouse, saving).add_argument("paths", nargs="+")
    finding = add(totals, warehouse, saving)
    finding.add_argument("table", choices=_TOTALS_BY_NAME)
    finding.add_argument("--key", action="append", help="a player id or a map")
    range_help = "a column, and its least and greatest value or null"
    finding.add_argument(
        "--range", action="append", default=[], nargs=3, help=range_help
    )
    paging = add(top, warehouse, saving)
    paging.add_argument("table", choices=_TOTALS_BY_NAME)
    paging.add_argument("metric")
    paging.add_argument("--size", type=int, default=20, help="the number of places")
    paging.add_argument(
        "--offset", type=int, default=0, help="the number of places to pass over"
    )
    unpacking = add(unpack, saving, repeating)
    unpacking.add_argument(
        "--text-logs", required=True, help="the folder for unpacked text logs"
    )
    unpacking.add_argument("zips")
    searching = add(search, saving)
    searching.add_argument(
        "--text-logs", required=True, help="the folder of unpacked text logs"
    )
    searching.add_argument("terms", nargs="+")
    return parser
