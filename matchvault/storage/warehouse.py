"""An archive and the tables that are kept in sync with it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.id_sets import IdSet
from matchvault.operators.joins import union_all
from matchvault.operators.key_sets import KeySet
from matchvault.operators.snapshots import build_snapshots, update_snapshots
from matchvault.operators.totals import ALIAS_TOTALS, ALL_TOTALS, MEDIC_TOTALS, Totals
from matchvault.operators.validation import get_first_accepted
from matchvault.session import run_concurrently
from matchvault.storage.archive import Archive, Quarantine
from matchvault.storage.name_index import NameIndex
from matchvault.storage.player_matches import PlayerMatches
from matchvault.storage.registry import VanityRegistry
from matchvault.storage.snapshots import Snapshots
from matchvault.storage.table import MAX_DELTAS, NEVER_WRITTEN
from matchvault.storage.totals import StoredTotals

_PLAYER_TOTALS = (MEDIC_TOTALS, ALIAS_TOTALS)


class Warehouse:
    """Single-writer store of the archive, quarantine, totals, snapshots and registry in ``root``.

    The archive is the source of truth. Each derived table records the archive version it reflects
    and applies later batches incrementally, so a job can be rerun after a failure at any point
    without data loss or double counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: DataFrame | str | None = None,
        kept: Sequence[Totals] = ALL_TOTALS,
        max_deltas: int = MAX_DELTAS,
        bucket_width: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.archive = Archive(spark, f"{root}/archive", base, bucket_width)
        self.quarantine = Quarantine(spark, f"{root}/quarantine")
        self.totals = StoredTotals(spark, root, kept, max_deltas)
        self.snapshots = Snapshots(spark, root)
        self.registry = VanityRegistry(spark, root)
        self.player_matches = PlayerMatches(spark, f"{root}/player_matches")
        self.name_index = NameIndex(spark, f"{root}/name_index")

    def ingest(
        self, validated_df: DataFrame, *prerequisites: Callable[[], object]
    ) -> None:
        """Ingest validated responses, which should be materialized as they are read repeatedly.

        Rejected responses are quarantined, and the first accepted response for each new id is added
        to the archive and its totals. Archiving a match advances the resume point, so the archive
        is written only after the quarantine write and all ``prerequisites`` have succeeded.
        """

        def quarantine_rejected() -> IdSet:
            ids = IdSet.of(validated_df)
            self.quarantine.add(validated_df, ids)
            return ids

        ids, *_ = run_concurrently(self.spark, quarantine_rejected, *prerequisites)
        self.archive.append(get_first_accepted(validated_df), ids)
        self.catch_up()

    def revise(self, revisions: DataFrame) -> None:
        """Apply match updates and deletions to the archive and its totals."""
        self.archive.revise(revisions)
        self.catch_up()

    def catch_up(self) -> None:
        """Sync the totals and any existing lookup tables with the archive."""

        def sync_totals_and_name_index() -> None:
            self.totals.catch_up(self.archive)
            if (
                self.name_index.version != NEVER_WRITTEN
                and ALIAS_TOTALS in self.totals.tables
            ):
                self.name_index.catch_up(self.totals.tables[ALIAS_TOTALS])

        def sync_player_matches() -> None:
            if self.player_matches.version != NEVER_WRITTEN:
                self.player_matches.catch_up(self.archive)

        run_concurrently(self.spark, sync_totals_and_name_index, sync_player_matches)

    def index_players(self) -> None:
        """Build the player-to-match index. Every subsequent batch updates it."""
        self.player_matches.catch_up(self.archive)

    def index_names(self) -> None:
        """Build the name search index. Every subsequent batch updates it."""
        self.catch_up()
        self.name_index.catch_up(self.totals.tables[ALIAS_TOTALS])

    def store_variants(self) -> None:
        """Also store the documents as variants, so path and SQL queries skip JSON parsing."""
        self.catch_up()
        self.archive.store_variants()

    def refresh_snapshots(self) -> None:
        """Sync the four snapshots with the archive. Nothing is written if no total has changed.

        Rows are recomputed for the players in the totals' deltas since the last refresh. Only the
        first refresh, or one following a rebuild of the totals, scans all players' aliases.
        """
        self.catch_up()
        snapshot_version = self.snapshots.archive_version
        target_version = self.archive.version
        if snapshot_version == target_version:
            return
        changed = self._changed_players(snapshot_version)
        if changed and not changed.count:
            return
        medics, aliases = (
            self.totals.sums(totals, changed) for totals in _PLAYER_TOTALS
        )
        if changed:
            all_medics = self.totals.tables[MEDIC_TOTALS].unmerged()
            tables = update_snapshots(
                self.snapshots.read(), changed, medics, aliases, all_medics
            )
        else:
            tables = build_snapshots(medics, aliases)
        self.snapshots.publish(tables, target_version, changed)

    def compact(self, max_batches: int = 0) -> None:
        """Compact each table with more than ``max_batches`` batches, preserving rows and totals."""
        self.catch_up()
        compactions = [
            partial(store.compact, max_batches) for store in self._batched_parts()
        ]
        run_concurrently(self.spark, *compactions)

    def superseded_folders(self) -> list[str]:
        """Return the folders a retention job may delete once in-flight reads have finished.

        Folders needed by the next snapshot refresh are excluded.
        """
        needed = set()
        if (since := self.snapshots.archive_version) != NEVER_WRITTEN:
            for table in filter(None, map(self.totals.tables.get, _PLAYER_TOTALS)):
                needed |= set(table.folders_until(table.version)) - set(
                    table.folders_until(since)
                )
        stores = [*self._batched_parts(), self.snapshots]
        return [
            f for store in stores for f in store.superseded_folders() if f not in needed
        ]

    def _changed_players(self, since: int) -> KeySet | None:
        """Return players whose snapshot rows became stale after a version, or None if unknown."""
        deltas = [
            self.totals.tables[totals].changes_since(since) for totals in _PLAYER_TOTALS
        ]
        if None in deltas:
            return None
        changed_dfs = [
            df.where(totals.has_moved()) for totals, df in zip(_PLAYER_TOTALS, deltas)
        ]
        changed = KeySet.of(
            union_all(df.select("steam_id") for df in changed_dfs), "steam_id"
        )
        overflow_df = self.snapshots.read()["ranked_medic_stats"].where("drops IS NULL")
        if not changed.count or overflow_df.isEmpty():
            return changed
        return KeySet.of(changed.keys.union(overflow_df.select("steam_id")), "steam_id")

    def _batched_parts(self) -> list:
        tables = [
            *self.totals.tables.values(),
            self.player_matches,
            *self.name_index.tables,
        ]
        return [self.archive, self.quarantine, self.registry, *tables]
