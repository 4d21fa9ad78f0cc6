"""Input tables, each at ``<data_dir>/<name>.parquet`` as a file, folder or partitioned dataset."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from matchvault.storage import files

SCHEMAS = {
    # The archive: one JSON document per match.
    "logs_raw": "log_id bigint, body string, stored_at timestamp_ntz",
    # Match service responses. The body or payload is null if none was received.
    "log_responses": "log_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "log_listings": "poll_id bigint, polled_at timestamp_ntz, body string",
    "log_zips": "log_id bigint, fetched_at timestamp_ntz, payload binary",
    # Responses from refetching missing ids.
    "gap_responses": "log_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "gap_zips": "log_id bigint, fetched_at timestamp_ntz, payload binary",
    # Responses for matches that were logged with corrupt counters.
    "glitch_responses": "log_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    # Changes to archived matches. A null body deletes the match.
    "log_revisions": "revision_id bigint, log_id bigint, changed_at timestamp_ntz, body string",
    # Vanity URLs: each player's stored URL, and newly observed updates.
    "vanity_urls": "steam_id string, url string, seen_at timestamp_ntz",
    "vanity_updates": "steam_id string, url string, seen_at timestamp_ntz",
    # Batches of requests from users.
    "player_lookups": "lookup_id bigint, steam_ids array<string>",
    "name_searches": "search_id bigint, term string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the match documents in ``logs_raw``, the input to most jobs."""
    return read_table(spark, data_dir, "logs_raw")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read an input table as a file stream. ``options`` are passed to Spark's file source."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], **options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Stream the columns in ``schema`` from a Parquet file, or recursively from a folder.

    The schema may include partition columns, as written by ``partitionBy``, provided at least one
    partition folder exists when the stream starts.
    """
    spark_schema = StructType.fromDDL(schema)
    reader = file_stream_reader(spark, spark_schema, **options)
    if not files.is_folder(spark, path):
        # The file source treats a plain path as a folder, so use a glob to match a single file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    elif set(files.partition_columns(spark, path)) & set(spark_schema.names):
        reader = reader.option("recursiveFileLookup", False)
    return reader.parquet(path).select(*spark_schema.names)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, **options: int
) -> DataStreamReader:
    """Return a stream reader that finds files recursively, regardless of their age.

    By default Spark ignores files over a week older than the newest, which can skip copied files.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d", **options)
