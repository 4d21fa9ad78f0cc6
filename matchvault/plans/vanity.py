"""Jobs that process the players' vanity profile URLs."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators import vanity
from matchvault.session import resolve_output_folder
from matchvault.sources.tables import read_table
from matchvault.storage.registry import VanityRegistry


def vanity_registry_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert vanity URL updates into the registry and return each player's row with its outcome."""
    base_urls = read_table(spark, data_dir, "vanity_urls")
    registry = VanityRegistry(
        spark, resolve_output_folder(spark, out, "registry"), base_urls, max_deltas=0
    )
    previous_urls = registry.read()
    registry.merge(read_table(spark, data_dir, "vanity_updates"))
    return vanity.with_outcome(registry.read(), previous_urls)


def vanity_url_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of each vanity URL and the number of players who claim it."""
    updates = read_table(spark, data_dir, "vanity_updates")
    all_urls = read_table(spark, data_dir, "vanity_urls").unionByName(updates)
    return vanity.resolve_address_owners(vanity.newest_addresses(all_urls))
