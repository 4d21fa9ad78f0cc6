"""Jobs that serve player lookups from the tables a warehouse maintains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.joins import skew_safe_join
from matchvault.operators.key_sets import KeySet
from matchvault.operators.lookups import requested_ids
from matchvault.operators.totals import MEDIC_TOTALS
from matchvault.plans.ingest import archive_cycle
from matchvault.plans.lookups import matches_with_players
from matchvault.plans.vanity import vanity_registry_merge
from matchvault.session import resolve_output_folder, run_concurrently
from matchvault.sources.tables import read_table, table_path
from matchvault.storage.warehouse import Warehouse


def player_report(
    spark: SparkSession, warehouse_dir: str, requests: DataFrame
) -> DataFrame:
    """Return the request's shared match count and the player's profile, per request and player.

    A profile has the name, profile URL, rank, medic totals and exact drop rates, each null if
    missing. Only stored tables are read, and names and ranks are as of the last refresh.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not (snapshots := warehouse.snapshots.read()):
        raise FileNotFoundError(
            f"the snapshots of {warehouse_dir} were never refreshed"
        )
    players = KeySet.of(requested_ids(requests), "steam_id")
    medics = MEDIC_TOTALS.for_readers(warehouse.totals.sums(MEDIC_TOTALS, players))
    medics = MEDIC_TOTALS.with_rates(medics, exact=True)
    profiles = players.keys
    for attributes in (
        players.pick(snapshots["user_names"]),
        players.pick(warehouse.registry.read()).select("steam_id", "url"),
        players.pick(snapshots["ranked_medic_stats"]).select("steam_id", "drops_rank"),
        medics.select("steam_id", "games", "drops", "dpu", "dps", "dpg"),
    ):
        profiles = profiles.join(attributes, "steam_id", "left")
    shared_match_stats = (
        matches_with_players(spark, warehouse_dir, requests)
        .groupBy("lookup_id")
        .agg(F.count("*").alias("shared_matches"), F.max("log_id").alias("last_log_id"))
    )
    exploded = requests.join(shared_match_stats, "lookup_id", "left").select(
        "lookup_id",
        F.explode(F.array_distinct(F.array_compact("steam_ids"))).alias("steam_id"),
        F.coalesce("shared_matches", F.lit(0)).alias("shared_matches"),
        "last_log_id",
    )
    return skew_safe_join(exploded, profiles, "steam_id").select(
        *exploded.columns, *profiles.columns[1:]
    )


def warehouse_player_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a warehouse, ingest recorded responses and vanity URLs, and build the player report."""
    root = resolve_output_folder(spark, out, "warehouse")
    warehouse = Warehouse(spark, root, table_path(data_dir, "logs_raw"))
    run_concurrently(
        spark,
        warehouse.archive.load_base,
        lambda: vanity_registry_merge(spark, data_dir, root),
    )
    archive_cycle(spark, data_dir, root)
    warehouse.refresh_snapshots()
    return player_report(spark, root, read_table(spark, data_dir, "player_lookups"))
