"""Validate zipped text logs and extract them into rows or files.

Spark has no zip codec, so tasks open each payload with ``zipfile``. Members are streamed in chunks
and never fully loaded, so a small zip that expands to gigabytes cannot exhaust a worker's memory.
"""

import hashlib
import io
import os
import posixpath
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchvault.storage.files import arrow_uri, is_folder, qualified_path

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_KEY = ["log_id", "fetched_at"]
_REQUEST_SCHEMA = "log_id bigint, fetched_at timestamp_ntz"
INSPECTED_SCHEMA = (
    f"{_REQUEST_SCHEMA}, answered boolean, error string, "
    "files array<struct<member: string, size_bytes: bigint, sha256: string>>"
)
EXTRACTED_SCHEMA = (
    f"{_REQUEST_SCHEMA}, member string, ok boolean, size_bytes bigint, sha256 string, error string, "
    "part string, piece int, content binary"
)
RENAMED_SCHEMA = f"{_REQUEST_SCHEMA}, member string, saved_as string"
# A file's relative path, size, and modification time in epoch milliseconds.
FILE_METADATA_SCHEMA = "name string, size_bytes bigint, modified bigint"

# Subfolder of the output tree for files that are no longer in any current zip.
SUPERSEDED = "_superseded"

PIECE_BYTES = 16 * 1024 * 1024
_BATCH_ROWS = 4096
_ZIP_GLOB = "log_*.log.zip"
_LOG_ID_PATTERN = r"/log_(-?[0-9]+)\.log\.zip\z"
_DIR_ENTRY_SCHEMA = "name string, is_folder boolean"
# Number of folder levels to repartition after listing. Deeper levels are listed within each task.
_PARALLEL_LISTING_DEPTH = 2
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 64 * 1024 * 1024


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``log_<id>.log.zip`` files as ``log_zips`` rows with a ``file`` column.

    The modification time is used as the fetch time. Spark skips empty files.
    """
    reader = spark.read.options(recursiveFileLookup=True)
    return _as_downloads(reader.load(folder, "binaryFile", pathGlobFilter=_ZIP_GLOB))


def stream_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that lists a folder's log zips on every trigger, including empty files.

    Each row has the full path in ``file`` and the relative path in ``name``. Every action on a
    batch repeats the listing. It runs on the executors, because Spark's file source would collect
    the status of every file on the driver.
    """
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"there is no folder at {folder}")
    fs, root = FileSystem.from_uri(arrow_uri(spark, folder))

    def expand_entry(entry: dict, recursive: bool) -> Iterator[dict]:
        if not entry["is_folder"]:
            yield entry
            return
        for name, is_dir in _list_entries(fs, posixpath.join(root, entry["name"])):
            if not _is_hidden(name):
                child = {
                    "name": posixpath.join(entry["name"], name),
                    "is_folder": is_dir,
                }
                yield from expand_entry(child, recursive) if recursive else [child]

    triggers = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    entries = triggers.select(F.lit("").alias("name"), F.lit(True).alias("is_folder"))
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = _map_downloads(
            entries, partial(expand_entry, recursive=False), _DIR_ENTRY_SCHEMA, keys=()
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "name")
    files = _map_downloads(
        entries, partial(expand_entry, recursive=True), _DIR_ENTRY_SCHEMA, keys=()
    )
    file_col = F.concat(F.lit(_folder_prefix(spark, folder)), "name").alias("file")
    return files.select(file_col, "name").where(_extract_log_id("file").isNotNull())


def describe_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the size and modification time of each ``name`` in a folder, skipping missing files."""
    spark = files.sparkSession
    fs, root = FileSystem.from_uri(arrow_uri(spark, folder))

    def stat_file(file: dict) -> Iterator[dict]:
        info = fs.get_file_info(posixpath.join(root, file["name"]))
        if info.is_file:
            yield {"size_bytes": info.size, "modified": info.mtime_ns // 1_000_000}

    repartitioned = files.select("name").repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return _map_downloads(repartitioned, stat_file, FILE_METADATA_SCHEMA, keys=["name"])


def read_zip_files(file_metadata: DataFrame, folder: str) -> DataFrame:
    """Read the files in a persisted :func:`describe_files` result as :func:`read_zip_folder` rows.

    Empty files, which failed downloads often leave behind, are included. Files deleted since their
    metadata was collected are skipped.
    """
    spark = file_metadata.sparkSession
    fs, root = FileSystem.from_uri(arrow_uri(spark, folder))
    prefix = _folder_prefix(spark, folder)

    def read_file(file: dict) -> Iterator[dict]:
        path = posixpath.join(root, file["name"])
        with suppress(FileNotFoundError), fs.open_input_stream(
            path, compression=None
        ) as source:
            yield {"path": prefix + file["name"], "content": source.read()}

    file_count, total_bytes = file_metadata.agg(
        F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0))
    ).first()
    num_tasks = file_count // _FILES_PER_TASK + total_bytes // _BYTES_PER_TASK
    repartitioned = file_metadata.repartition(
        max(spark.sparkContext.defaultParallelism, num_tasks), "name"
    )
    ddl = "modified bigint, path string, content binary"
    files = _map_downloads(repartitioned, read_file, ddl, keys=["modified"])
    return _as_downloads(
        files.withColumn("modificationTime", F.timestamp_millis("modified"))
    )


def inspect_zips(downloads: DataFrame) -> DataFrame:
    """Return one row per download, with ``files`` for a valid zip and ``error`` otherwise.

    A zip is valid if it opens, every member passes its checksum, and no member name allows path
    traversal. Members are deduplicated by name, keeping the last.
    """

    def inspect_download(download: dict) -> Iterator[dict]:
        files, error = _inspect_zip(download["payload"])
        yield {
            "answered": download["payload"] is not None,
            "error": error,
            "files": files,
        }

    return _map_downloads(downloads, inspect_download, INSPECTED_SCHEMA)


def extract_zips(downloads: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Extract valid zips into metadata rows and raw content rows, distinguished by ``part``.

    The ``files`` part has one row per file or invalid payload. The ``pieces`` part has each file's
    ``content`` in one or more chunks, indexed from 0 by ``piece``.
    """

    def extract_download(download: dict) -> Iterator[dict]:
        files, error = _inspect_zip(download["payload"])
        if error:
            yield {"part": "files", "member": "", "ok": False, "error": error}
            return
        zip_file = _open(download["payload"])
        for file in files:
            yield {"part": "files", **file, "ok": True}
            for i, chunk in enumerate(
                _read_chunks(zip_file, file["member"], piece_bytes)
            ):
                yield {
                    "part": "pieces",
                    "member": file["member"],
                    "piece": i,
                    "content": chunk,
                }

    return _map_downloads(downloads, extract_download, EXTRACTED_SCHEMA)


def assemble_files(extracted: DataFrame) -> DataFrame:
    """Concatenate :func:`extract_zips` chunks into one ``content`` value per file (at most 2 GB)."""
    chunks = F.sort_array(F.collect_list(F.struct("piece", "content")))["content"]
    content = F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    chunks_by_file = extracted.where(F.col("part") == "pieces").groupBy(
        *REQUEST_KEY, "member"
    )
    return chunks_by_file.agg(content.alias("content"))


def save_zips(downloads: DataFrame, root_uri: str) -> DataFrame:
    """Extract valid zips to files under ``root_uri`` when the result is evaluated.

    Each file is written to ``<folder>/<member>``, unless the ``elsewhere`` map overrides the path
    for its position in the zip. The result has one row per overridden file. Files are written to a
    temporary path and then renamed, so a failed or retried task never leaves a partial target file.
    """
    fs, root = FileSystem.from_uri(root_uri)
    saved_keys = set()

    def save_download(download: dict) -> Iterator[dict]:
        if (key := tuple(download[name] for name in REQUEST_KEY)) in saved_keys:
            return
        saved_keys.add(key)
        folder = download["folder"]
        path_overrides = dict(download["elsewhere"])
        fs.create_dir(f"{root}/{folder}")
        zip_file = _open(download["payload"])
        for position, member in enumerate(
            dict.fromkeys(filter(_is_file, zip_file.namelist()))
        ):
            temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(
                f"{root}/{temp_path}", compression=None
            ) as target:
                for chunk in _read_chunks(zip_file, member, PIECE_BYTES):
                    target.write(chunk)
            _move(
                fs, root, temp_path, path_overrides.get(position, f"{folder}/{member}")
            )
            if position in path_overrides:
                yield {"member": member, "saved_as": path_overrides[position]}

    return _map_downloads(downloads, save_download, RENAMED_SCHEMA)


def move_files(moves: DataFrame, root_uri: str) -> DataFrame:
    """Move saved files from ``lay_at`` to ``saved_as`` when the result is evaluated.

    Moves are idempotent: a completed move is skipped, even if a new file exists at the old path.
    """
    fs, root = FileSystem.from_uri(root_uri)

    def move_file(file: dict) -> Iterator[dict]:
        paths = file["lay_at"], file["saved_as"]
        source, target = fs.get_file_info([f"{root}/{path}" for path in paths])
        if source.is_file and not target.is_file:
            _move(fs, root, *paths)
        yield {"member": file["member"], "saved_as": file["saved_as"]}

    return _map_downloads(moves, move_file, RENAMED_SCHEMA)


def _list_entries(fs: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry in a folder, or nothing if the folder is missing."""
    with suppress(FileNotFoundError):
        if fs.type_name == "local":
            # Unlike Arrow, scandir doesn't materialize the whole listing or stat each file.
            with os.scandir(folder.encode()) as entries:
                for entry in entries:
                    yield entry.name.decode(errors="replace"), entry.is_dir()
        else:
            for entry in fs.get_file_info(FileSelector(folder)):
                yield entry.base_name, entry.type == FileType.Directory


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this name as a hidden file or an in-progress write."""
    has_hidden_prefix = name.startswith(".") or (
        name.startswith("_") and "=" not in name
    )
    return has_hidden_prefix or name.endswith("._COPYING_")


def _folder_prefix(spark: SparkSession, folder: str) -> str:
    return f"{qualified_path(spark, folder).rstrip('/')}/"


def _extract_log_id(path_col: str) -> Column:
    return F.regexp_extract(path_col, _LOG_ID_PATTERN, 1).try_cast("long")


def _as_downloads(files: DataFrame) -> DataFrame:
    # Hadoop timestamps have millisecond precision at best. A content hash in the microseconds
    # breaks ties between files with the same match and modification time.
    micros = F.unix_micros("modificationTime") + F.pmod(F.xxhash64("content"), 1000)
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * micros
    return files.select(
        _extract_log_id("path").alias("log_id"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("fetched_at"),
        F.col("content").alias("payload"),
        F.col("path").alias("file"),
    ).where(F.col("log_id").isNotNull())


def _move(fs: FileSystem, root: str, source: str, target: str) -> None:
    source = f"{root}/{source}"
    target = f"{root}/{target}"
    # A folder of superseded files may already exist at the target path.
    if fs.get_file_info(target).type == FileType.Directory:
        fs.create_dir(f"{root}/{SUPERSEDED}")
        fs.move(target, f"{root}/{SUPERSEDED}/{uuid.uuid4().hex}")
    if posixpath.dirname(source) != posixpath.dirname(target):
        fs.create_dir(posixpath.dirname(target))
    fs.move(source, target)


def _map_downloads(
    df: DataFrame,
    map_fn: Callable[[dict], Iterator[dict]],
    ddl: str,
    keys: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Flat-map rows into size-bounded Arrow batches, copying ``keys`` to each output row."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (row for batch in batches for row in batch.to_pylist()):
            key = {name: record[name] for name in keys}
            for row in map_fn(record):
                rows.append(key | row)
                buffered_bytes += len(row.get("content", b""))
                if buffered_bytes >= PIECE_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _open(payload: bytes) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(payload))


def _is_file(name: str) -> bool:
    return not name.endswith("/")


def _read_chunks(
    zip_file: zipfile.ZipFile, member: str | zipfile.ZipInfo, chunk_size: int
) -> Iterator[bytes]:
    """Yield a member's bytes in one or more chunks. Reading to the end verifies the checksum."""
    with zip_file.open(member) as source:
        yield source.read(chunk_size)
        while chunk := source.read(chunk_size):
            yield chunk


def _inspect_zip(payload: bytes | None) -> tuple[list[dict] | None, str | None]:
    if payload is None:
        return None, "no answer"
    files = {}
    try:
        zip_file = _open(payload)
        for member in zip_file.infolist():
            name = member.filename
            if name.startswith("/") or ".." in name.split("/"):
                return None, f"unsafe member name {name!r}"
            digest, size = hashlib.sha256(), 0
            for chunk in _read_chunks(zip_file, member, PIECE_BYTES):
                digest.update(chunk)
                size += len(chunk)
            if _is_file(name):
                files[name] = {
                    "member": name,
                    "size_bytes": size,
                    "sha256": digest.hexdigest(),
                }
    except MemoryError:
        raise
    except Exception as error:
        # zipfile and its codecs raise many unrelated exception types on corrupt input.
        return None, f"{type(error).__name__}: {error}"
    return list(files.values()), None
