"""Streaming job that enqueues match ids for fetching once listings show they have settled."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.frontier import (
    get_max_frontier_id,
    get_last_archived_id,
    compute_poll_frontiers,
    get_ids_to_fetch,
)
from matchvault.session import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    create_single_row_df,
)
from matchvault.sources.listings import find_invalid_polls
from matchvault.sources.tables import read_archive
from matchvault.storage.table import MAX_DELTAS, Table
from matchvault.streaming.runner import AVAILABLE_NOW, Pace

_FRONTIER_SCHEMA = "log_id bigint"


class StreamFrontier:
    """The highest settled id after each micro-batch. Begins at ``start`` and never decreases."""

    def __init__(self, spark: SparkSession, path: str, start: int):
        self._positions = Table(spark, path, _FRONTIER_SCHEMA)
        self._start = start

    def before(self, batch_id: int) -> int:
        """Return the frontier position before a batch, even if that batch is being replayed."""
        position = self._positions.read(as_of=batch_id - 1).first()
        return position["log_id"] if position else self._start

    def advance(self, frontiers: DataFrame, batch_id: int) -> int:
        """Advance to the highest frontier in a batch's polls and return the new position."""
        log_id = get_max_frontier_id(frontiers, at_least=self.before(batch_id))
        position = create_single_row_df(
            self._positions.spark, {"log_id": log_id}, _FRONTIER_SCHEMA
        )
        self._positions.replace(position, batch_id)
        return log_id


def stream_settled_ids(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each settled id above the archive's maximum to ``work_queue`` exactly once.

    Polls without a valid listing are recorded in the ``unusable_polls`` table.
    """
    folder = f"{resolve_output_folder(spark, out, 'stream')}/stream_settled_ids"
    start = get_last_archived_id(read_archive(spark, data_dir))
    cursor = StreamFrontier(spark, f"{folder}/cursor", start)
    queue = Table(spark, f"{folder}/work_queue", "log_id bigint, poll_id bigint")
    invalid_polls = Table(spark, f"{folder}/unusable_polls")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        frontiers = materialize(batch_df)

        def enqueue_ids() -> None:
            queue.append(
                get_ids_to_fetch(frontiers, cursor.before(batch_id)).drop(
                    "released_at"
                ),
                batch_id,
            )

        run_concurrently(
            spark,
            enqueue_ids,
            lambda: invalid_polls.append(find_invalid_polls(frontiers), batch_id),
            lambda: cursor.advance(frontiers, batch_id),
        )
        queue.compact(MAX_DELTAS)
        invalid_polls.compact(MAX_DELTAS)

    polls = pace.read(spark, data_dir, "log_listings")
    pace.run(compute_poll_frontiers(polls), process_batch, f"{folder}/checkpoint")
    return queue.read()
