"""Streaming job that maintains daily counts per map."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import activity
from matchvault.session import materialize, resolve_output_folder, session_settings
from matchvault.storage.merged import MergedTable
from matchvault.storage.table import MAX_DELTAS
from matchvault.streaming.runner import AVAILABLE_NOW, ROCKSDB_STATE_CONFIG, Pace


def stream_daily_map_activity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count matches, play time, distinct players and drops per day and map as matches arrive.

    Distinct counts are not additive, so players are deduplicated per day and map using streaming
    state. There is no watermark, as any match may arrive late.
    """
    folder = f"{resolve_output_folder(spark, out, 'stream')}/stream_daily_activity"
    merge = activity.merge_daily_counts
    daily_table = MergedTable(
        spark,
        f"{folder}/daily_activity",
        activity.DAILY_COUNTS_SCHEMA,
        merge,
        MAX_DELTAS,
    )

    def process_batch(increments: DataFrame, batch_id: int) -> None:
        # A batch commits its state only when evaluated, so materialize replayed batches too.
        daily_table.apply(materialize(merge(increments)), batch_id)

    matches = activity.match_activity(pace.read(spark, data_dir, "logs_raw"))
    with session_settings(spark, ROCKSDB_STATE_CONFIG):
        query = pace.start(
            activity.daily_increments(matches), process_batch, f"{folder}/checkpoint"
        )
    query.awaitTermination()
    return activity.cast_daily_counts(daily_table.read())
