"""Streaming job that maintains the vanity URL registry."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.session import resolve_output_folder
from matchvault.sources.tables import read_table
from matchvault.storage.registry import VanityRegistry
from matchvault.storage.table import MAX_DELTAS
from matchvault.streaming.runner import AVAILABLE_NOW, Pace


def stream_vanity_registry(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming vanity URL updates into the registry, quarantining rows with nulls."""
    root = resolve_output_folder(spark, out, "registry")
    registry = VanityRegistry(spark, root, read_table(spark, data_dir, "vanity_urls"))

    def process_batch(updates: DataFrame, _: int) -> None:
        registry.merge(updates)
        registry.compact(MAX_DELTAS)

    updates = pace.read(spark, data_dir, "vanity_updates")
    pace.run(updates, process_batch, f"{root}/stream_sightings/checkpoint")
    return registry.read()
