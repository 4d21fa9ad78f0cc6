"""Keyed merge-on-read tables, with optional clustering for fast lookups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.key_sets import KeySet
from matchvault.storage.table import (
    MAX_DELTAS,
    NEVER_WRITTEN,
    ReadFilter,
    Table,
    all_rows,
)

Transform = Callable[[DataFrame], DataFrame]


def bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet writer options for an adaptively sized Bloom filter per row group.

    The false positive rate is low enough to skip row groups when looking up hundreds of values.
    """
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.00005,
        f"parquet.bloom.filter.candidates.number#{column}": 8,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


@dataclass(frozen=True)
class Clustering:
    """A sort ``order``, as SQL expressions, that maximizes Parquet data skipping on ``key``."""

    key: str
    order: Sequence[str]


class MergedTable(Table):
    """A keyed merge-on-read table that stores changes as rows, such as increments or upserts.

    ``merge`` reduces rows to one per key, and must give the same result whether applied
    incrementally or all at once. Write cost depends only on the size of the change until more than
    ``max_deltas`` deltas accumulate. The table is then compacted to keep reads cheap.

    With ``clustering``, each file is sorted so that its row groups do not overlap. Compaction also
    range-partitions the rows so that files do not overlap either.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        max_deltas: int = MAX_DELTAS,
        clustering: Clustering | None = None,
    ):
        options = clustering and bloom_filter_options(clustering.key)
        super().__init__(spark, path, schema, options=options)
        self._merge = merge
        self._max_deltas = max_deltas
        self._clustering = clustering

    def read(self, as_of: int | None = None, keys: ReadFilter = all_rows) -> DataFrame:
        """Return one row per key, applying the ``keys`` filter before merging."""
        active_commits = self._live(as_of)
        df = keys(self._scan(active_commits))
        return (
            df if all(commit.is_full for commit in active_commits) else self._merge(df)
        )

    def unmerged(self) -> DataFrame:
        """Return the rows as stored, for callers that do not need to merge all of them."""
        return super().read()

    def where(self, condition: Column) -> DataFrame:
        """Filter the merged rows of a clustered table, using data skipping."""
        return self.skippable().where(condition)

    def skippable(self, cache_fn: Transform = all_rows) -> DataFrame:
        """Return the merged rows of a clustered table with a plan that allows predicate pushdown.

        Only keys that appear in a delta are merged. Callers that filter repeatedly can pass
        ``cache_fn`` to materialize those rows, so that they are merged only once.
        """
        active_commits = self._live(None)
        if all(commit.is_full for commit in active_commits):
            return self._scan(active_commits)
        delta_df = self._scan(
            [commit for commit in active_commits if not commit.is_full]
        )
        base_df = self._scan([commit for commit in active_commits if commit.is_full])
        changed_keys = KeySet.of(delta_df, self._clustering.key)
        return changed_keys.omit(base_df).unionByName(
            cache_fn(self.read(keys=changed_keys.pick))
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the changes applied after ``version``, or None if the history is incomplete."""
        commits = list(
            takewhile(lambda commit: commit.version > version, self._writes())
        )
        deltas = [commit for commit in commits if not commit.is_full]
        is_complete = {commit.version for commit in commits} == {
            commit.version for commit in deltas
        }
        return self._scan(deltas) if is_complete and version != NEVER_WRITTEN else None

    def apply(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge changes into the table, unless ``version`` has already been applied."""
        active_commits = self._live(None)
        if (
            active_commits
            and version is not None
            and version <= active_commits[-1].version
        ):
            return
        if active_commits and self._max_deltas:
            self.append(changes, version)
            self.compact(self._max_deltas)
        else:
            combined_df = self._scan(active_commits).unionByName(
                changes, allowMissingColumns=True
            )
            self.replace(self._merge(combined_df), version)

    def compact(self, max_deltas: int = 0, row_filter: ReadFilter = all_rows) -> None:
        """Compact the table if it has more than ``max_deltas`` deltas."""
        super().compact(max_deltas, lambda df: self._in_ranges(row_filter(df)))

    def follow(
        self,
        source: Self,
        transform: Transform,
        delta_transform: Transform | None = None,
    ) -> None:
        """Refresh this derived table to the version of ``source``, incrementally if possible.

        ``transform`` builds the table from all source rows. ``delta_transform`` maps source changes
        to changes for this table. It defaults to ``transform``, as the two are the same for sums.
        """
        current_version = self.version
        target_version = source.version
        if current_version >= target_version:
            return
        if (changes := source.changes_since(current_version)) is None:
            self.replace(self._in_ranges(transform(source.read())), target_version)
        else:
            self.apply((delta_transform or transform)(changes), target_version)

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        if not self._clustering:
            return df
        return df.repartitionByRange(*map(F.expr, self._clustering.order))

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        if self._clustering:
            rows = rows.sortWithinPartitions(*map(F.expr, self._clustering.order))
        super()._write(rows, version, commit_type)
