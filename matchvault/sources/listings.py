"""Parsing and validation of the service's listing of recent matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from matchvault.functions.json_text import is_json
from matchvault.sources.documents import with_json_fields

_ENTRY_SCHEMA = StructType().add("id", LongType()).add("date", LongType())
LISTING_SCHEMA = (
    StructType().add("success", BooleanType()).add("logs", ArrayType(_ENTRY_SCHEMA))
)

# The epoch has no time zone, so derived timestamps do not depend on the session time zone.
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def decode_listings(polls: DataFrame) -> DataFrame:
    """Parse each poll and add ``logs`` and ``problem``, the reason a poll is invalid.

    ``logs`` is null for an invalid poll, even if the response contained entries.
    """
    entries_valid = F.forall(
        "logs", lambda entry: entry["id"].isNotNull() & entry["date"].isNotNull()
    )
    error_reason = (
        F.when(F.col("irregular") & ~is_json("body"), "invalid_json")
        .when(~F.col("success").eqNullSafe(True), "refused")
        .when(~entries_valid.eqNullSafe(True), "bad_entries")
    )
    return (
        with_json_fields(polls, LISTING_SCHEMA, maybe_broken=True)
        .withColumn("problem", error_reason)
        .withColumn("logs", F.when(F.col("problem").isNull(), F.col("logs")))
        .select(*polls.columns, "logs", "problem")
    )


def explode_listings(decoded_polls: DataFrame) -> DataFrame:
    """Return one row per entry of each valid poll, with its position in the listing.

    ``listed_at`` is null if the date is outside the timestamp range.
    """
    listed_at = F.expr(f"try_add({EPOCH}, try_cast(entry.date AS INTERVAL SECOND))")
    return decoded_polls.select(
        "poll_id", F.posexplode("logs").alias("pos", "entry")
    ).select(
        "poll_id",
        "pos",
        F.col("entry.id").alias("log_id"),
        listed_at.alias("listed_at"),
    )


def find_invalid_polls(decoded_polls: DataFrame) -> DataFrame:
    """Return the polls without a valid listing, with the reason for each."""
    return decoded_polls.where(F.col("problem").isNotNull()).select(
        "poll_id", "polled_at", "problem"
    )
