"""Operators for the vanity URL registry, which holds one profile URL per player."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.operators.joins import latest_per_key


def is_complete() -> Column:
    """Return whether a sighting has a non-null player, URL and timestamp. An empty URL is valid."""
    return (
        F.col("steam_id").isNotNull()
        & F.col("url").isNotNull()
        & F.col("seen_at").isNotNull()
    )


def newest_addresses(sightings: DataFrame) -> DataFrame:
    """Return each player's latest complete sighting, breaking ties by the greatest URL."""
    return latest_per_key(
        sightings.where(is_complete()), ["steam_id"], F.struct("seen_at", "url")
    )


def with_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each row of the registry ``after`` a merge as inserted, updated or unchanged."""
    entry = F.struct("url", "seen_at")
    previous_entry = F.col("earlier")
    outcome = (
        F.when(previous_entry.isNull(), "inserted")
        .when(previous_entry == entry, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("steam_id", entry.alias("earlier")), "steam_id", "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))


def resolve_address_owners(registry: DataFrame) -> DataFrame:
    """Return each URL's latest claimant (smallest id on a tie) and its number of claimants."""
    latest_first = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - seen_at")
    return registry.groupBy("url").agg(
        F.min(F.struct(latest_first, "steam_id"))["steam_id"].alias("steam_id"),
        F.max("seen_at").alias("seen_at"),
        F.count("*").alias("claimants"),
    )
