"""Jobs that determine which matches to fetch."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import frontier
from matchvault.session import materialize
from matchvault.sources.listings import (
    decode_listings,
    explode_listings,
    find_invalid_polls,
)
from matchvault.sources.tables import read_archive, read_table
from matchvault.storage.table import publish


def listing_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return one row per listing and match. Invalid polls are written to ``unusable_polls``."""
    polls = materialize(
        decode_listings(read_table(spark, data_dir, "log_listings")).drop("body")
    )
    publish(find_invalid_polls(polls), out, "unusable_polls")
    return explode_listings(polls)


def settled_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's frontier: the id up to which live games can no longer change the data."""
    frontiers = frontier.compute_poll_frontiers(
        read_table(spark, data_dir, "log_listings")
    )
    return frontiers.select("poll_id", "status", "frontier_id", "pos")


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id after which archiving resumes."""
    return frontier.get_resume_cursor(read_archive(spark, data_dir))


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized ids after the resume cursor and the poll time when each became final."""
    cursor = frontier.get_last_archived_id(read_archive(spark, data_dir))
    frontiers = frontier.compute_poll_frontiers(
        read_table(spark, data_dir, "log_listings")
    )
    return frontier.get_ids_to_fetch(materialize(frontiers), cursor).drop("poll_id")


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id ranges before the resume cursor that have no valid match and can be refetched."""
    return frontier.find_archive_gaps(read_archive(spark, data_dir))
