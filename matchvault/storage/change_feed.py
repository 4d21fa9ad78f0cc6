"""A Structured Streaming source for an archive's committed changes.

Spark's file source cannot stream an archive: it would read files from uncommitted batches and treat
compacted buckets as new matches. This source uses archive versions as offsets instead, so each
micro-batch covers consecutive committed batches and compaction emits no changes.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from matchvault.storage import files
from matchvault.storage.table import NEVER_WRITTEN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADD = "add"
REMOVE = "remove"
RESET = "reset"
COMMIT = "commit"

_CHANGE_SCHEMA = "version bigint, change string, log_id bigint, body string"
_TASK_BYTES_RANGE = 2**19, 2**27
_DOCUMENTS_PER_READ = 512


def stream_changes(
    spark: SparkSession, archive_dir: str, seen: int = NEVER_WRITTEN, **rate_limits: int
) -> DataFrame:
    """Return a ``(version, change, log_id, body)`` stream from which the archive can be rebuilt.

    ``change`` is ``add`` for a new document and ``remove`` for one that was replaced or deleted.
    Each micro-batch has one ``commit`` row with its end version.

    The first micro-batch contains a ``reset`` row and a full snapshot of the archive. So does one
    that resumes after a retention job has expired unread batches. On a reset, the consumer must
    discard its existing state.

    Other micro-batches respect the ``maxFilesPerTrigger`` and ``maxBytesPerTrigger`` options in
    ``rate_limits``, but always include at least one batch. Spark doesn't tell a source where it
    resumes, so limits are counted from ``seen``. This must be the version of the consumer's last
    ``commit`` row, never an earlier one.
    """
    base = files.read_or_create_text_file(spark, f"{archive_dir}/_base", None)
    spark.dataSource.register(ArchiveChangesDataSource)
    return spark.readStream.format(ArchiveChangesDataSource.name()).load(
        archive=files.arrow_uri(spark, archive_dir),
        base=files.arrow_uri(spark, base) if base else "",
        tasks=spark.sparkContext.defaultParallelism,
        seen=seen,
        **rate_limits,
    )


class ArchiveChangesDataSource(DataSource):
    """The data source behind :func:`stream_changes`."""

    @classmethod
    def name(cls) -> str:
        return "matchvault_changes"

    def schema(self) -> str:
        return _CHANGE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangeReader(self.options)


class _Batch(NamedTuple):
    """A Parquet table of documents, holding a delta or a snapshot at one archive version."""

    version: int
    path: str
    store: FileSystem
    is_revision: bool = False

    def files(self) -> list[FileInfo]:
        if (info := self.store.get_file_info(self.path)).is_file:
            return [info]
        entries = self.store.get_file_info(FileSelector(self.path, recursive=True))
        return [file for file in entries if file.is_file and not self._is_hidden(file)]

    def _is_hidden(self, file: FileInfo) -> bool:
        names = file.path.removeprefix(self.path).split("/")
        return any(name.startswith(("_", ".")) and "=" not in name for name in names)


class _FileSlice(NamedTuple):
    """Every ``step``-th row group of a file in a batch, starting at index ``first``."""

    batch: _Batch
    file: str
    first: int
    step: int


class _ChangeMarker(NamedTuple):
    version: int
    change: str


class _ChangeReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._store, self._root = FileSystem.from_uri(options["archive"])
        self._base_uri = options["base"]
        self._tasks = int(options["tasks"])
        self._max_files = float(options.get("maxFilesPerTrigger", math.inf))
        self._max_bytes = float(options.get("maxBytesPerTrigger", math.inf))
        self._reached = int(options["seen"])

    def initialOffset(self) -> dict:
        return {"version": NEVER_WRITTEN}

    def latestOffset(self) -> dict:
        latest_version = self._newest_version()
        is_initial_load = self._reached == NEVER_WRITTEN
        pending = (
            None
            if is_initial_load
            else self._batches_between(self._reached, latest_version)
        )
        self._reached = self._last_within_limit(pending) if pending else latest_version
        return {"version": self._reached}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start_version = start["version"]
        end_version = end["version"]
        # Spark doesn't call latestOffset when it replays a micro-batch after a failure.
        self._reached = max(self._reached, end_version)
        markers = [_ChangeMarker(end_version, COMMIT)]
        if (
            start_version == NEVER_WRITTEN
            or (batches := self._batches_between(start_version, end_version)) is None
        ):
            markers.append(_ChangeMarker(end_version, RESET))
            batches = self._whole_archive(end_version)
        return [InputPartition(items) for items in [markers, *self._dealt_out(batches)]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for item in partition.value:
            if isinstance(item, _ChangeMarker):
                yield _build_change_batch(
                    *item, pa.nulls(1, pa.int64()), pa.nulls(1, pa.string())
                )
            else:
                yield from _read_slice(*item)

    def _newest_version(self) -> int:
        latest_batches = (
            next(self._complete(table), None) for table in ("matches", "revisions")
        )
        versions = [batch.version for batch in latest_batches if batch]
        return max(versions, default=0 if self._base_uri else NEVER_WRITTEN)

    def _last_within_limit(self, pending: list[_Batch]) -> int:
        """Return the last pending version within the rate limits, taking at least one batch."""
        pending = sorted(pending, key=lambda batch: batch.version)
        file_count = 0
        total_bytes = 0
        for batch in pending:
            sizes = [file.size for file in batch.files()]
            file_count = file_count + len(sizes)
            total_bytes = total_bytes + sum(sizes)
            if file_count > self._max_files or total_bytes > self._max_bytes:
                return max(batch.version - 1, pending[0].version)
        return pending[-1].version

    def _complete(self, table: str, write_type: str = "") -> Iterator[_Batch]:
        """Yield a table's committed writes, newest first, optionally only ``full`` or ``delta``."""
        for name in sorted(self._subfolders(f"{self._root}/{table}"), reverse=True):
            path = f"{self._root}/{table}/{name}"
            if (
                write_type in name
                and self._store.get_file_info(f"{path}/_SUCCESS").is_file
            ):
                version = int(name.removeprefix("write=").partition("-")[0])
                yield _Batch(version, path, self._store, table == "revisions")

    def _subfolders(self, folder: str) -> list[str]:
        entries = self._store.get_file_info(FileSelector(folder, allow_not_found=True))
        return [entry.base_name for entry in entries if "=" in entry.base_name]

    def _batches_between(self, seen: int, end_version: int) -> list[_Batch] | None:
        """Return the appends and revisions in ``(seen, end_version]``, or None if any expired."""
        deltas = [
            *self._complete("matches", "delta"),
            *self._complete("revisions", "delta"),
        ]
        pending = [batch for batch in deltas if seen < batch.version <= end_version]
        return pending if len(pending) == end_version - seen else None

    def _whole_archive(self, version: int) -> list[_Batch]:
        """Return each bucket's last compaction (or the base) and later batches, as of ``version``."""
        compactions = [
            c for c in self._complete("matches", "full") if c.version <= version
        ]
        snapshots = {}
        for compaction in compactions:
            for name in self._subfolders(compaction.path):
                snapshots.setdefault(
                    name, compaction._replace(path=f"{compaction.path}/{name}")
                )
        if self._base_uri and not compactions:
            fs, path = FileSystem.from_uri(self._base_uri)
            snapshots["base"] = _Batch(0, path, fs)
        # Buckets expire together with the batches that caused a later compaction to rewrite them.
        compacted_at = compactions[0].version if compactions else 0
        deltas = self._batches_between(compacted_at, self._newest_version())
        if deltas is None:
            raise FileNotFoundError(
                f"version {version} of {self._root} has expired; start anew"
            )
        return [
            *snapshots.values(),
            *(batch for batch in deltas if batch.version <= version),
        ]

    def _dealt_out(self, batches: list[_Batch]) -> Iterator[list[_FileSlice]]:
        """Yield the file slices for each task, splitting large files and bin-packing small ones."""
        batch_files = [(batch, file) for batch in batches for file in batch.files()]
        min_bytes, max_bytes = _TASK_BYTES_RANGE
        target_bytes = min(
            max(sum(file.size for _, file in batch_files) / self._tasks, min_bytes),
            max_bytes,
        )
        slices, task_bytes = [], 0
        for batch, file in batch_files:
            num_slices = math.ceil(file.size / target_bytes)
            for slice_index in range(num_slices):
                if slices and task_bytes + file.size / num_slices > target_bytes:
                    yield slices
                    slices, task_bytes = [], 0
                slices.append(_FileSlice(batch, file.path, slice_index, num_slices))
                task_bytes += file.size / num_slices
        yield slices


def _read_slice(
    batch: _Batch, file: str, first: int, step: int
) -> Iterator[pa.RecordBatch]:
    change_by_column = {"body": ADD} | (
        {"previous_body": REMOVE} if batch.is_revision else {}
    )
    with pq.ParquetFile(file, filesystem=batch.store) as source:
        row_groups = list(range(first, source.num_row_groups, step))
        for rows in source.iter_batches(
            _DOCUMENTS_PER_READ, row_groups, ["log_id", *change_by_column], False
        ):
            for column, change in change_by_column.items():
                documents = rows.select(["log_id", column]).drop_null()
                yield _build_change_batch(batch.version, change, *documents.columns)


def _build_change_batch(
    version: int, change: str, ids: pa.Array, bodies: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "version": pa.repeat(version, len(ids)),
            "change": pa.repeat(change, len(ids)),
            "log_id": ids.cast(pa.int64()),
            "body": bodies.cast(pa.string()),
        }
    )
