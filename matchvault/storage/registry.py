"""Storage for the registry of profile vanity URLs."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.vanity import is_complete, newest_addresses
from matchvault.session import run_concurrently
from matchvault.sources.tables import SCHEMAS
from matchvault.storage.merged import MergedTable
from matchvault.storage.table import MAX_DELTAS, NEVER_WRITTEN, Table


class VanityRegistry:
    """One vanity URL per player, optionally seeded from ``base``, plus a quarantine table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        max_deltas: int = MAX_DELTAS,
    ):
        schema = SCHEMAS["vanity_urls"]
        self._base = base
        self._addresses = MergedTable(
            spark, f"{path}/vanity_urls", schema, newest_addresses, max_deltas
        )
        self._incomplete = Table(spark, f"{path}/vanity_quarantine", schema)

    def read(self) -> DataFrame:
        """Return the latest vanity URL for each player."""
        return self._base if self._is_only_base() else self._addresses.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct records quarantined for containing a null."""
        return self._incomplete.read()

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert vanity URL records. Older or previously merged records have no effect."""
        incomplete_df = updates_df.where(~is_complete()).subtract(self.quarantined())
        if self._is_only_base():
            updates_df = updates_df.unionByName(self._base)
        run_concurrently(
            updates_df.sparkSession,
            lambda: self._incomplete.append(incomplete_df),
            lambda: self._addresses.apply(newest_addresses(updates_df)),
        )

    def compact(self, max_deltas: int = 0) -> None:
        """Compact each table that has more than ``max_deltas`` deltas."""
        self._addresses.compact(max_deltas)
        self._incomplete.compact(max_deltas)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by later writes."""
        return (
            self._addresses.superseded_folders() + self._incomplete.superseded_folders()
        )

    def _is_only_base(self) -> bool:
        return self._base is not None and self._addresses.version == NEVER_WRITTEN
