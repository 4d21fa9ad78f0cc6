"""Atomic publishing of the four snapshots, with a change log for each refresh."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.joins import union_all
from matchvault.operators.key_sets import KeySet
from matchvault.operators.snapshot_changes import (
    ROW_CHANGES_SCHEMA,
    net_field_changes,
    diff_snapshots,
)
from matchvault.session import run_concurrently
from matchvault.storage import files
from matchvault.storage.table import NEVER_WRITTEN, Table

SNAPSHOT_NAMES = ("user_names", "ranked_medic_stats", "medic_names", "global_stats")
# Snapshots in which a player's rows do not depend on other players' totals.
_PER_PLAYER_SNAPSHOTS = ("user_names", "medic_names")


class Snapshots:
    """Four tables that readers always see at the same refresh. Refresh ids start at 0.

    The last table is written after the others and acts as the commit marker: its version determines
    which refresh is read. A failure at any point therefore leaves the previous refresh intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._tables = {name: Table(spark, f"{path}/{name}") for name in SNAPSHOT_NAMES}
        self._moves = Table(spark, f"{path}/snapshot_moves", ROW_CHANGES_SCHEMA)

    @property
    def published(self) -> int:
        """The id of the latest completed refresh."""
        return self._tables[SNAPSHOT_NAMES[-1]].version

    @property
    def archive_version(self) -> int:
        """The archive version that the latest refresh reflects, or ``NEVER_WRITTEN`` if unknown."""
        return int(self._note(self.published, None) or NEVER_WRITTEN)

    def publish(
        self,
        snapshots: Mapping[str, DataFrame],
        archive_version: int | None = None,
        changed_players: KeySet | None = None,
    ) -> None:
        """Replace all four tables, limiting per-player diffs to ``changed_players`` if given."""
        previous = self.read()
        refresh_id = self.published + 1
        *other_names, marker_name = SNAPSHOT_NAMES

        def write_snapshot(name: str) -> DataFrame:
            self._tables[name].replace(
                snapshots[name].sortWithinPartitions("steam_id"), refresh_id
            )
            return self._tables[name].read(refresh_id)

        def filter_for_diff(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            filtered = {
                name: changed_players.pick(tables[name])
                for name in _PER_PLAYER_SNAPSHOTS
                if changed_players
            }
            return {**tables, **filtered}

        written_dfs = run_concurrently(
            self._spark, *[partial(write_snapshot, name) for name in other_names]
        )
        if previous:
            current = {**snapshots, **dict(zip(other_names, written_dfs))}
            self._moves.replace(
                diff_snapshots(
                    filter_for_diff(previous), filter_for_diff(current), refresh_id
                ),
                refresh_id,
            )
        self._tables[marker_name].replace(snapshots[marker_name], refresh_id)
        if archive_version is not None:
            self._note(refresh_id, str(archive_version))

    def read(self) -> dict[str, DataFrame]:
        """Return the latest published tables by name, or an empty dict before the first refresh."""
        refresh_id = self.published
        if refresh_id == NEVER_WRITTEN:
            return {}
        return {name: table.read(refresh_id) for name, table in self._tables.items()}

    def changes(self, since: int) -> DataFrame:
        """Return every name, rank and total that differs between refresh ``since`` and the latest.

        The result is computed from the change log, so old snapshots need not be retained.
        """
        change_dfs = [
            self._moves.read(refresh_id)
            for refresh_id in range(since + 1, self.published + 1)
        ]
        return net_field_changes(
            union_all([self._moves.read(NEVER_WRITTEN), *change_dfs])
        )

    def superseded_folders(self) -> list[str]:
        """List the snapshot folders that predate the latest completed refresh."""
        refresh_id = self.published
        return [
            f
            for table in self._tables.values()
            for f in table.superseded_folders(refresh_id)
        ]

    def _note(self, refresh_id: int, archive_version: str | None) -> str | None:
        return files.read_or_create_text_file(
            self._spark, f"{self._path}/_refreshes/{refresh_id}", archive_version
        )
