"""Storage for the medic, alias and map totals."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.key_sets import KeySet
from matchvault.operators.lookups import Ranges, in_ranges
from matchvault.operators.ordering import TIER_FACTOR, contenders
from matchvault.operators.totals import ALL_TOTALS, Totals
from matchvault.session import materialize, run_concurrently
from matchvault.sources.documents import is_parsed, parse_documents
from matchvault.storage.archive import Archive
from matchvault.storage.merged import Clustering, MergedTable
from matchvault.storage.table import MAX_DELTAS, all_rows


class StoredTotals:
    """A set of totals tables in one folder, updated together under a shared version number.

    Each table is clustered by the order of magnitude of a key's match count, then by the key, which
    has a Bloom filter. A lookup therefore reads only the row groups containing its keys. Since all
    sums grow with the match count, queries for large sums skip the many keys with few matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kept: Sequence[Totals] = ALL_TOTALS,
        max_deltas: int = MAX_DELTAS,
    ):
        self._spark = spark
        self.tables = {
            totals: MergedTable(
                spark,
                f"{path}/{totals.name}",
                totals.schema,
                totals.merge,
                max_deltas,
                _tier_and_key_clustering(totals),
            )
            for totals in kept
        }

    @property
    def version(self) -> int:
        """The latest version that all tables have reached."""
        return min(table.version for table in self.tables.values())

    def read(self, totals: Totals) -> DataFrame:
        """Read a totals table. Sums that overflow a bigint are returned as null."""
        return totals.for_readers(self.sums(totals))

    def sums(self, totals: Totals, keys: KeySet | None = None) -> DataFrame:
        """Read a totals table with exact sums, optionally filtered by player or map keys."""
        return self.tables[totals].read(keys=keys.pick if keys else all_rows)

    def find(
        self, totals: Totals, keys: KeySet | None = None, ranges: Ranges | None = None
    ) -> DataFrame:
        """Return exact totals matching any of ``keys`` and all ``ranges``, using data skipping."""
        if keys:
            return self.sums(totals, keys).where(in_ranges(ranges))
        return self.tables[totals].where(in_ranges(ranges))

    def leading(
        self, totals: Totals, metrics: Sequence[str], top_n: int
    ) -> dict[str, DataFrame]:
        """Return a superset of the ``top_n`` exact totals for each metric, using data skipping."""
        df = self.tables[totals].skippable(materialize)
        queries = [
            partial(contenders, df, metric, top_n, totals.counter) for metric in metrics
        ]
        return dict(zip(metrics, run_concurrently(self._spark, *queries)))

    def overflowed(self, totals: Totals) -> DataFrame:
        """Return the exact totals for keys with a sum that overflows a bigint."""
        return self.tables[totals].where(totals.has_overflowed())

    def add(
        self, version: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Apply ``added`` matches and retract ``removed`` ones in tables older than ``version``."""
        self._apply(self._behind(version), version, added, removed)

    def replace(self, version: int, added: DataFrame, removed: DataFrame) -> None:
        """Overwrite tables older than ``version`` from a batch that supersedes all earlier ones."""

        def overwrite_table(totals: Totals, table: MergedTable) -> None:
            table.replace(totals.merge(totals.change(added, removed)), version)

        self._each(self._behind(version), overwrite_table)

    def catch_up(self, archive: Archive) -> None:
        """Incrementally refresh each table to the archive's version.

        Only tables that are new or predate the archive's last compaction need a full rebuild.
        """
        target_version = archive.version
        versions = {totals: table.version for totals, table in self.tables.items()}
        for version in {
            version for version in versions.values() if version < target_version
        }:
            stale_totals = [
                totals for totals in versions if versions[totals] == version
            ]
            if archive.remembers_since(version):
                self._apply(
                    stale_totals, target_version, *archive.changes_since(version)
                )
            else:
                self.rebuild(archive, stale_totals)

    def rebuild(self, archive: Archive, stale_totals: list[Totals]) -> None:
        """Recompute the given totals tables from all matches in the archive."""
        version = archive.version
        documents = _parse_if_shared(archive.read(), stale_totals)
        self._each(
            stale_totals,
            lambda totals, table: table.replace(totals.to_store(documents), version),
        )

    def _behind(self, version: int) -> list[Totals]:
        return [
            totals for totals, table in self.tables.items() if table.version < version
        ]

    def _apply(
        self,
        stale_totals: list[Totals],
        version: int,
        added: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        documents = [
            _parse_if_shared(df, stale_totals)
            for df in (added, removed)
            if df is not None
        ]
        self._each(
            stale_totals,
            lambda totals, table: table.apply(totals.change(*documents), version),
        )

    def _each(
        self, stale_totals: list[Totals], update: Callable[[Totals, MergedTable], None]
    ) -> None:
        run_concurrently(
            self._spark,
            *[partial(update, totals, self.tables[totals]) for totals in stale_totals],
        )


def _tier_and_key_clustering(totals: Totals) -> Clustering:
    tier_expr = f"floor(log({TIER_FACTOR}, {totals.counter}))"
    return Clustering(totals.keys[0], [tier_expr, *totals.keys])


def _parse_if_shared(documents: DataFrame, consumers: list[Totals]) -> DataFrame:
    """Parse and materialize documents shared by several totals. For one, parsing inline is cheaper."""
    if len(consumers) < 2 or is_parsed(documents):
        return documents
    fields = [field for totals in consumers for field in totals.fields]
    return materialize(parse_documents(documents, fields).drop("body"))
