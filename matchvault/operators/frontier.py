"""Determine which match ids to fetch: settled matches and gaps in the archive.

A game in progress keeps uploading its log, so a match is fetched only after an hour without
updates. This delays recent data, unlike a watermark, which drops old data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.operators.ordering import id_block, with_running_aggregate
from matchvault.session import materialize
from matchvault.sources.documents import parse_documents
from matchvault.sources.listings import EPOCH, decode_listings

SETTLE_SECONDS = 3600


def get_resume_cursor(archive: DataFrame) -> DataFrame:
    """Return one row with ``last_archived``: the highest id, or 0 for an empty archive."""
    return archive.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("last_archived"))


def get_last_archived_id(archive: DataFrame) -> int:
    """Return the result of :func:`get_resume_cursor` as an integer."""
    return get_resume_cursor(archive).first()[0]


def compute_poll_frontiers(
    polls: DataFrame, settle_seconds: int = SETTLE_SECONDS
) -> DataFrame:
    """Return the id (``frontier_id``) and position (``pos``) of each poll's first settled match.

    ``status`` is ``failed`` if the poll has a ``problem``, ``unsettled`` if no listed match has
    settled, and ``ok`` otherwise.
    """
    poll_seconds = (F.col("polled_at") - F.expr(EPOCH)).cast("decimal(20,6)")
    settled_flags = F.transform(
        "logs", lambda entry: entry["date"] < F.col("settled_before")
    )
    pos = F.col("pos")
    status = (
        F.when(F.col("problem").isNotNull(), "failed")
        .when(pos < 0, "unsettled")
        .otherwise("ok")
    )
    return (
        decode_listings(polls)
        .withColumn(
            "settled_before", F.ceil(poll_seconds).cast("long") - settle_seconds
        )
        .withColumn("pos", (F.array_position(settled_flags, True) - 1).cast("int"))
        .select(
            "poll_id",
            "polled_at",
            "problem",
            status.alias("status"),
            F.get("logs", pos)["id"].alias("frontier_id"),
            F.when(pos >= 0, pos).alias("pos"),
        )
    )


def get_max_frontier_id(frontiers: DataFrame, at_least: int) -> int:
    """Return the highest ``frontier_id``, with ``at_least`` as a lower bound."""
    return frontiers.agg(F.greatest(F.max("frontier_id"), F.lit(at_least))).first()[0]


def get_ids_to_fetch(
    frontiers: DataFrame, cursor: int, overshoot: int = 0
) -> DataFrame:
    """Return each id in ``(cursor, highest frontier]`` with the earliest poll that covers it.

    ``frontiers`` should be materialized. ``overshoot`` extends each frontier by that many
    unsettled ids.
    """
    log_id, poll = F.col("log_id"), F.col("poll")
    max_id = get_max_frontier_id(frontiers, at_least=cursor - overshoot) + overshoot
    frontier_polls = frontiers.groupBy(
        (F.col("frontier_id") + overshoot).alias("log_id")
    ).agg(F.min(F.struct("polled_at", "poll_id")).alias("poll"))
    ids = frontiers.sparkSession.range(cursor + 1, max_id + 1).toDF("log_id")
    joined = ids.join(frontier_polls, "log_id", "left")
    first_poll = F.least(poll, "further")
    return with_running_aggregate(
        joined, "further", "min", poll, log_id.desc(), -id_block(log_id)
    ).select(
        log_id,
        first_poll["poll_id"].alias("poll_id"),
        first_poll["polled_at"].alias("released_at"),
    )


def find_archive_gaps(matches: DataFrame) -> DataFrame:
    """Find ranges of ids, from 1 to the highest, that are missing or hold only error responses.

    Missing ids are never enumerated. Each row is keyed by the previous valid match, so a group
    contains the stored rows of one gap and the valid match that ends it.
    """
    log_id, is_valid = F.col("log_id"), F.col("real")
    flagged = materialize(
        parse_documents(matches.where(log_id >= 1), ["success"]).select(
            log_id, F.col("success").eqNullSafe("true").alias("real")
        )
    )
    gap_length = F.col("last_id") - F.col("first_id") + 1
    return (
        with_running_aggregate(
            flagged,
            "previous",
            "max",
            F.when(is_valid, log_id),
            log_id,
            id_block(log_id),
        )
        .withColumn("first_id", F.coalesce("previous", F.lit(0)) + 1)
        .withColumn("last_id", log_id - is_valid.cast("int"))
        .where(gap_length > 0)
        .groupBy("first_id")
        .agg(
            F.max("last_id").alias("last_id"), F.count_if(~is_valid).alias("stored_ids")
        )
        .withColumn("absent_ids", gap_length - F.col("stored_ids"))
    )
