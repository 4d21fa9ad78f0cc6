"""Streaming jobs that extract text logs from zips arriving in a table or as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.joins import skew_safe_join
from matchvault.operators.ordering import with_running_aggregate
from matchvault.operators.text_logs import zip_sizes
from matchvault.session import materialize, resolve_output_folder
from matchvault.sources.zips import (
    FILE_METADATA_SCHEMA,
    REQUEST_KEY,
    describe_files,
    read_zip_files,
    stream_zip_folder,
)
from matchvault.storage.table import MAX_DELTAS, Table
from matchvault.storage.text_tree import TextLogTree
from matchvault.streaming.runner import AVAILABLE_NOW, Pace

_ARRIVAL_SCHEMA = "file string, log_id bigint, fetched_at timestamp_ntz"


def stream_text_log_unpack(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Extract each match's latest valid zip into the tree at ``out`` and record invalid zips."""
    root = resolve_output_folder(spark, out, "text_logs")
    tree = TextLogTree(spark, root)

    def process_batch(zips: DataFrame, _: int) -> None:
        tree.unpack(zips)
        tree.compact(MAX_DELTAS)

    pace.run(
        pace.read(spark, data_dir, "log_zips"), process_batch, f"{root}/_checkpoint"
    )
    return zip_sizes(tree.saved())


def unpack_zip_folder(
    spark: SparkSession, zip_dir: str, text_log_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Extract zip files arriving in a folder or its subfolders and return each file's status.

    A file's ``status`` is ``unpacked`` if it is its match's latest valid zip, ``superseded`` if a
    later one is, and ``bad`` (with an ``error``) if it is empty or invalid. The source folder is
    never modified and each file is read once. A tree supports one source folder, but may receive
    zips from elsewhere between runs.

    Each batch's file list is persisted before extraction, so a failed batch is replayed with the
    same files. Move files into the folder only once they are fully written.
    """
    tree = TextLogTree(spark, text_log_dir)
    arrivals = Table(spark, f"{text_log_dir}/_zip_folder/arrivals", _ARRIVAL_SCHEMA)
    planned = Table(
        spark,
        f"{text_log_dir}/_zip_folder/planned",
        f"{FILE_METADATA_SCHEMA}, batch bigint",
    )

    def unpack_pending_batches() -> None:
        files, batch_col = planned.read(), F.col("batch")
        pending_batches = (
            files.where(batch_col > arrivals.version).select(batch_col).distinct()
        )
        for (batch_id,) in sorted(pending_batches.collect()):
            # Extraction takes two passes, and opening a small file costs more than reading it.
            zips = materialize(
                read_zip_files(files.where(batch_col == batch_id), zip_dir)
            )
            tree.unpack(zips.drop("file"))
            arrivals.append(zips.select("file", *REQUEST_KEY), batch_id)
            tree.compact(MAX_DELTAS)
            arrivals.compact(MAX_DELTAS)

    def process_batch(listed_files: DataFrame, _: int) -> None:
        unpack_pending_batches()
        # Force a sort-merge join: paths compress so well that Spark would broadcast millions.
        new_files = listed_files.join(
            arrivals.read().hint("merge"), "file", "left_anti"
        )
        file_metadata = materialize(describe_files(new_files, zip_dir))
        if not file_metadata.isEmpty():
            planned.replace(
                _assign_batches(file_metadata, pace, first=arrivals.version + 1)
            )
            unpack_pending_batches()

    pace.run(
        stream_zip_folder(spark, zip_dir),
        process_batch,
        f"{text_log_dir}/_zip_folder/triggers",
    )

    outcomes = zip_sizes(tree.saved()).unionByName(
        tree.bad_zips(), allowMissingColumns=True
    )
    status = F.when(F.col("error").isNotNull(), "bad").when(
        F.col("files").isNull(), "superseded"
    )
    return skew_safe_join(arrivals.read(), outcomes, REQUEST_KEY, "left").select(
        "file",
        *REQUEST_KEY,
        status.otherwise("unpacked").alias("status"),
        *outcomes.columns[2:],
    )


def _assign_batches(files: DataFrame, pace: Pace, first: int) -> DataFrame:
    """Add a ``batch`` column to file metadata, oldest first, respecting the batch size limit."""
    limit = pace.files_per_batch or pace.bytes_per_batch
    weight = F.lit(1) if pace.files_per_batch else F.greatest("size_bytes", F.lit(1))
    if files.agg(F.sum(weight)).first()[0] <= limit:
        return files.withColumn("batch", F.lit(first).cast("long"))
    sort_key = F.struct("modified", "name")
    minute = F.expr("modified DIV 60000")
    offsets_df = with_running_aggregate(
        files, "start", "sum", weight, sort_key, minute
    ).fillna(0, "start")
    offsets_df = offsets_df.withColumn("last", F.col("start") + weight - 1)
    # A file that spans a batch boundary (a multiple of the limit) gets its own batch.
    batch_col = F.expr(f"{first} + start DIV {limit} + last DIV {limit}").alias("batch")
    return offsets_df.select(*files.columns, batch_col).sortWithinPartitions("batch")
