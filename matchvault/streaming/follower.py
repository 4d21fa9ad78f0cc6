"""Downstream job that maintains its own totals from a live archive's change feed."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.totals import ALL_TOTALS, combine_totals
from matchvault.plans.backlog import Backlog
from matchvault.session import materialize, resolve_output_folder
from matchvault.sources.documents import parse_documents
from matchvault.storage.archive import Archive
from matchvault.storage.change_feed import ADD, COMMIT, REMOVE, RESET, stream_changes
from matchvault.storage.totals import StoredTotals
from matchvault.streaming.runner import AVAILABLE_NOW, Pace


def follow_archive(
    spark: SparkSession, archive_dir: str, follower_dir: str, pace: Pace = AVAILABLE_NOW
) -> StoredTotals:
    """Keep the medic, alias and map totals in ``follower_dir`` in sync with an archive.

    Archive access is read-only, so any number of followers can run alongside its writer. Each table
    records the archive version it reflects, which makes micro-batch replays idempotent. A lagging
    follower catches up in micro-batches of the size set by ``pace``.
    """
    totals = StoredTotals(spark, follower_dir)
    fields = [field for spec in ALL_TOTALS for field in spec.fields]
    change, batch_processed = F.col("change"), Event()

    def process_batch(changes: DataFrame, _: int) -> None:
        parsed = materialize(parse_documents(changes, fields).drop("body"))
        markers = dict(
            parsed.where(change.isin(RESET, COMMIT)).select(change, "version").collect()
        )
        update = totals.replace if RESET in markers else totals.add
        update(
            markers[COMMIT], parsed.where(change == ADD), parsed.where(change == REMOVE)
        )
        batch_processed.set()

    committed_version = Archive(spark, archive_dir).version
    # Without a trigger interval, Spark stops a query on a Python source after one micro-batch.
    while True:
        batch_processed.clear()
        changes = stream_changes(spark, archive_dir, totals.version, **pace.batch_limit)
        pace.run(changes, process_batch, f"{follower_dir}/checkpoint")
        if totals.version >= committed_version or not batch_processed.is_set():
            return totals


def stream_warehouse_follower(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process a data folder's backlog with a follower attached and return the follower's totals.

    The follower is paused during the last batch and the compaction, and catches up afterwards.
    """
    root = resolve_output_folder(spark, out, "following")
    backlog = Backlog.of(spark, data_dir, f"{root}/warehouse", kept=())
    archive = backlog.warehouse.archive
    backlog.append()
    backlog.revise(leaving=1)
    follow_archive(spark, archive.path, f"{root}/follower")
    backlog.revise()
    archive.compact()
    totals = follow_archive(spark, archive.path, f"{root}/follower")
    return combine_totals({spec: totals.read(spec) for spec in ALL_TOTALS})
