"""Versioned Parquet tables with atomic append and replace, even if a job fails mid-write.

Each write goes to its own folder, ``<table>/write=<version>-<full|delta>-<attempt>``, and is
committed once Spark creates the ``_SUCCESS`` marker. A table consists of its latest full write plus
subsequent deltas. Nothing is overwritten, renamed or deleted, so concurrent readers are unaffected
and any file system or object store is supported. Each table must have only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchvault.session import resolve_output_folder
from matchvault.storage import files

NEVER_WRITTEN = -1
# Maximum number of deltas a table can accumulate before it is compacted.
MAX_DELTAS = 16
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # A row group is the smallest unit a task can read. This fits about 8,000 compressed documents.
    "parquet.block.size": 8 * 2**20,
}

# A function that filters a table's rows.
ReadFilter = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    version: int
    is_full: bool
    folder: str


def all_rows(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the no-op default for filter parameters."""
    return rows


class Table:
    """A versioned table written with :meth:`append` or :meth:`replace`.

    Both take the version to write, defaulting to the next one. Appending an existing version is a
    no-op, so replaying a streaming batch is idempotent. ``options`` are Parquet writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._options = {**_WRITE_OPTIONS, **(options or {})}
        self._finished: set[str] = set()

    @property
    def version(self) -> int:
        """The latest committed version."""
        return next((commit.version for commit in self._writes()), NEVER_WRITTEN)

    @property
    def replaced_at(self) -> int:
        """The version of the latest full write."""
        return next(
            (commit.version for commit in self._writes(only_full=True)), NEVER_WRITTEN
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        return self._scan(self._live(as_of))

    def appended_since(self, version: int) -> DataFrame:
        """Read all deltas committed after ``version``."""
        commits = takewhile(lambda commit: commit.version > version, self._writes())
        return self._scan([commit for commit in commits if not commit.is_full])

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as a delta."""
        latest_version = self.version
        if version is None or version > latest_version:
            self._write(
                rows, latest_version + 1 if version is None else version, "delta"
            )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``, which may derive from the table itself."""
        self._write(rows, self.version + 1 if version is None else version, "full")

    def compact(self, max_deltas: int = 0, row_filter: ReadFilter = all_rows) -> None:
        """Rewrite the current version as one full write if it has more than ``max_deltas`` deltas.

        ``row_filter`` can drop rows that are no longer needed.
        """
        if sum(not commit.is_full for commit in self._live(None)) > max_deltas:
            self.replace(row_filter(self.read()), self.version)

    def folders_until(self, version: int) -> list[str]:
        """List the folders of all commits up to and including ``version``."""
        return [commit.folder for commit in self._writes() if commit.version <= version]

    def superseded_folders(self, as_of: int | None = None) -> list[str]:
        """List the folders needed only by earlier versions, for a retention job to expire."""
        active_commits = self._live(as_of)
        return [
            commit.folder
            for commit in self._writes()
            if active_commits and commit < active_commits[0]
        ]

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        prefix = f"{version:010d}-{commit_type}-"
        attempts = [
            int(name.removeprefix(prefix))
            for name in self._names()
            if name.startswith(prefix)
        ]
        folder = f"{self.path}/write={prefix}{max(attempts, default=0) + 1:06d}"
        rows.write.options(**self._options).partitionBy(self._partition_by).parquet(
            folder
        )
        self._schema = self._schema or rows.schema

    def _names(self) -> list[str]:
        return files.partition_values(self.spark, self.path, "write")

    def _writes(
        self, as_of: int | None = None, only_full: bool = False
    ) -> Iterator[_Commit]:
        """Yield commits, newest first, checking their ``_SUCCESS`` markers lazily."""
        for name in sorted(self._names(), reverse=True):
            version, commit_type, _ = name.split("-")
            folder = f"{self.path}/write={name}"
            if (as_of is not None and int(version) > as_of) or (
                only_full and commit_type != "full"
            ):
                continue
            if name in self._finished or files.exists(self.spark, f"{folder}/_SUCCESS"):
                self._finished.add(name)
                yield _Commit(int(version), commit_type == "full", folder)

    def _live(self, as_of: int | None) -> list[_Commit]:
        active_commits = []
        for commit in self._writes(as_of):
            active_commits.insert(0, commit)
            if commit.is_full:
                break
        return active_commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = self.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        if commits:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*[commit.folder for commit in commits]).drop("write")
        # An explicit limit(0) lets Catalyst optimize away joins and unions with an empty table.
        return df if commits else df.limit(0)


class PartitionedTable(Table):
    """A table with dynamic partition overwrite, used for the archive's per-bucket commits.

    A full write replaces only the partitions it contains, and must include every partition that has
    deltas. Only the latest version can be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        options: Mapping,
    ):
        super().__init__(spark, path, schema, [partition_column], options)

    def read(self) -> DataFrame:
        """Read all partitions. Filtering on the partition column lets Spark prune them."""
        return self._scan(
            [commit for commits in self._parts().values() for commit in commits]
        )

    def partitions(self) -> list[str]:
        """List the partition values that have rows."""
        return list(self._parts())

    def unmerged(self) -> list[str]:
        """List the partition values that have uncompacted deltas."""
        return [
            value for value, commits in self._parts().items() if not commits[0].is_full
        ]

    def superseded_folders(self) -> list[str]:
        """List old commit folders, or only the replaced partitions of commits still in use."""
        active_folders = {
            commit.folder for commits in self._parts().values() for commit in commits
        }
        superseded = []
        for commit_folder in super().superseded_folders():
            partition_folders = set(self._held(commit_folder).values())
            superseded += (
                sorted(partition_folders - active_folders)
                if partition_folders & active_folders
                else [commit_folder]
            )
        return superseded

    def _held(self, commit_folder: str) -> dict[str, str]:
        """Map each partition value in ``commit_folder`` to its subfolder."""
        (partition_column,) = self._partition_by
        values = files.partition_values(self.spark, commit_folder, partition_column)
        return {
            value: f"{commit_folder}/{partition_column}={value}" for value in values
        }

    def _parts(self) -> dict[str, list[_Commit]]:
        """Map each partition to its active commits, newest first, scoped to its subfolders."""
        deltas = [commit for commit in reversed(self._live(None)) if not commit.is_full]
        commits_by_partition = defaultdict(list)
        for commit in [*deltas, *self._writes(only_full=True)]:
            for value, folder in self._held(commit.folder).items():
                if (
                    not commits_by_partition[value]
                    or not commits_by_partition[value][-1].is_full
                ):
                    commits_by_partition[value].append(commit._replace(folder=folder))
        return dict(commits_by_partition)


def publish(
    rows: DataFrame,
    output_folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace table ``name`` in the output folder, and return its stored rows."""
    spark = rows.sparkSession
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_folder, name)}/{name}",
        rows.schema,
        partition_by,
    )
    table.replace(rows)
    return table.read().select(*rows.columns)
