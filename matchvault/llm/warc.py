"""Read and write WARC 1.1 files (ISO 28500), with one gzip member per record.

Tasks stream the files through Arrow, so memory use depends on record size rather than file size.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchvault.storage.files import arrow_uri, qualified_path
from matchvault.storage.table import NEVER_WRITTEN, Table

_MANIFEST_SCHEMA = "file string, records long"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 2**20
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 encoding used in WARC headers."""
    chunks = [
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    digits = F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def write_records(
    records_df: DataFrame, archive_dir: str, compression_level: int = 3
) -> None:
    """Overwrite an archive with ``(headers, block)`` records, writing one file per task.

    ``headers`` is a map whose null values are omitted; the block's length and digest are added.
    Each file is committed by a rename, and the manifest is updated only after all files are
    complete. A retried task therefore overwrites its own file, and a failed job is invisible to
    readers. Files from earlier writes remain in place but are no longer listed in the manifest.
    """
    spark = records_df.sparkSession
    uri = arrow_uri(spark, archive_dir)
    write_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["fields"], batch["block"])
        )
        if not (first_row := next(rows, None)):
            return
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.part"
        num_records = 0
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as sink:
            for header_text, block in chain([first_row], rows):
                sink.write(
                    zlib.compress(
                        _serialize_record(header_text.as_py(), block.as_py()),
                        compression_level,
                        wbits=31,
                    )
                )
                num_records += 1
        file_name = f"{write_id}-{TaskContext.get().partitionId():05d}.warc.gz"
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [num_records]})

    header_lines = F.transform(
        F.map_entries("headers"),
        lambda field: F.concat(field.key, F.lit(": "), field.value),
    )
    formatted_df = records_df.select(
        F.array_join(header_lines, "\r\n").alias("fields"), "block"
    )
    _manifest_table(spark, archive_dir).replace(
        formatted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )


def read_records(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read an archive into one row per record, with its ``file`` and ``headers`` (lowercase keys).

    ``payload_bytes`` and ``payload_digest`` are computed from ``payload``, which excludes any HTTP
    headers. If ``payloads`` is false, the ``payload`` column is null. Corrupt files raise an error.
    If there is no manifest, as when another tool wrote the directory, all ``*.warc.gz`` files are
    read recursively.
    """
    uri = arrow_uri(spark, archive_dir)
    files_df = _list_files(spark, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows, batch_bytes = [], 0
        for file_name in (
            name for batch in batches for name in batch["file"].to_pylist()
        ):
            with fs.open_input_stream(
                f"{root}/{file_name}", None, _BUFFER_BYTES
            ) as source:
                for headers, payload in parse_records(gzip.GzipFile(fileobj=source)):
                    payload_fields = (
                        len(payload),
                        _digest(payload),
                        payload if payloads else None,
                    )
                    rows.append(
                        dict(
                            zip(
                                _RECORDS_SCHEMA.names,
                                (file_name, headers, *payload_fields),
                            )
                        )
                    )
                    batch_bytes += len(payload)
                    if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, payload)`` for each record in an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block


def _serialize_record(header_text: str, block: bytes) -> bytes:
    computed_headers = (
        f"WARC-Block-Digest: sha1:{_digest(block)}\r\nContent-Length: {len(block)}"
    )
    return _BLANK_LINE.join(
        [f"WARC/1.1\r\n{header_text}\r\n{computed_headers}".encode(), block, b""]
    )


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _list_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    if (manifest := _manifest_table(spark, archive_dir)).version != NEVER_WRITTEN:
        return manifest.read()
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files_df = reader.load(archive_dir, "binaryFile")
    relative_path_start = len(qualified_path(spark, archive_dir).rstrip("/")) + 2
    return files_df.select(F.substr("path", F.lit(relative_path_start)).alias("file"))


def _manifest_table(spark: SparkSession, archive_dir: str) -> Table:
    return Table(spark, f"{archive_dir}/_manifest", _MANIFEST_SCHEMA)
