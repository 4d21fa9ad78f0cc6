"""Streaming jobs that maintain the totals and the leaderboard."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import snapshots
from matchvault.operators.key_sets import KeySet
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS, Totals
from matchvault.session import materialize, resolve_output_folder
from matchvault.sources.tables import table_path
from matchvault.storage.table import MAX_DELTAS, Table
from matchvault.storage.totals import StoredTotals
from matchvault.storage.warehouse import Warehouse
from matchvault.streaming.runner import AVAILABLE_NOW, Pace


def stream_medic_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add matches to the stored medic totals as they arrive in the archive."""
    return _stream_totals_from_archive(spark, data_dir, out, pace, MEDIC_TOTALS)


def stream_alias_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add matches to the stored alias totals as they arrive in the archive."""
    return _stream_totals_from_archive(spark, data_dir, out, pace, ALIAS_TOTALS)


def stream_map_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add matches to the stored map totals as they arrive in the archive."""
    return _stream_totals_from_archive(spark, data_dir, out, pace, MAP_TOTALS)


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Republish the medic leaderboard after every batch of matches.

    Streaming DataFrames cannot be ranked, so each batch updates the stored totals and ranks those.
    """
    folder = f"{resolve_output_folder(spark, out, 'stream')}/stream_leaderboard"
    totals = StoredTotals(spark, folder, [MEDIC_TOTALS, ALIAS_TOTALS])
    leaderboard_table = Table(spark, f"{folder}/leaderboard")

    def republish(version: int) -> None:
        if leaderboard_table.version < version:
            leaderboard_table.replace(read_leaderboard(totals), version)

    def process_batch(matches: DataFrame, batch_id: int) -> None:
        totals.add(batch_id, matches)
        republish(batch_id + 1)

    pace.run(
        pace.read(spark, data_dir, "logs_raw"), process_batch, f"{folder}/checkpoint"
    )
    # Publish an empty leaderboard if no matches have arrived yet.
    republish(0)
    return leaderboard_table.read()


def read_leaderboard(totals: StoredTotals) -> DataFrame:
    """Build the leaderboard from stored totals, merging aliases only for qualifying medics."""
    drops_range = {"drops": (snapshots.RANKED_DROPS_THRESHOLD + 1, None)}
    medics = materialize(totals.find(MEDIC_TOTALS, ranges=drops_range))
    names = snapshots.preferred_names(
        totals.sums(ALIAS_TOTALS, KeySet.of(medics, "steam_id"))
    )
    return snapshots.leaderboard(snapshots.named_medics(medics, names))


def stream_revised_medic_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply updates and deletions to the medic totals, tolerating late and duplicate revisions."""
    return _stream_totals_from_revisions(spark, data_dir, out, pace, MEDIC_TOTALS)


def stream_revised_map_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply updates and deletions to the map totals, including changes to a match's map."""
    return _stream_totals_from_revisions(spark, data_dir, out, pace, MAP_TOTALS)


def _stream_totals_from_revisions(
    spark: SparkSession, data_dir: str, out: str | None, pace: Pace, totals: Totals
) -> DataFrame:
    """Stream revisions into the totals. The archive skips stale revisions, so replays are safe."""
    root = resolve_output_folder(spark, out, "warehouse")
    warehouse = Warehouse(spark, root, table_path(data_dir, "logs_raw"), [totals])
    warehouse.catch_up()

    def process_batch(revisions: DataFrame, _: int) -> None:
        warehouse.revise(revisions)
        warehouse.compact(MAX_DELTAS)

    checkpoint = f"{root}/stream_revised_{totals.name}/checkpoint"
    pace.run(pace.read(spark, data_dir, "log_revisions"), process_batch, checkpoint)
    return warehouse.totals.read(totals)


def _stream_totals_from_archive(
    spark: SparkSession, data_dir: str, out: str | None, pace: Pace, totals: Totals
) -> DataFrame:
    folder = f"{resolve_output_folder(spark, out, 'stream')}/stream_{totals.name}"
    stored_totals = StoredTotals(spark, folder, [totals])
    pace.run(
        pace.read(spark, data_dir, "logs_raw"),
        lambda matches, batch_id: stored_totals.add(batch_id, matches),
        f"{folder}/checkpoint",
    )
    return stored_totals.read(totals)
