"""Corpus table helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchvault.operators.joins import broadcast_if_small
from matchvault.operators.ordering import with_running_aggregate
from matchvault.session import (
    RECOMMENDED_SETTINGS,
    materialize_and_count,
    get_shuffle_partitions,
)
from matchvault.sources.tables import table_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id.

    Rows with a null id are dropped, since results could not reference them. If rows with the same
    id differ, a hash of their values breaks the tie. The id column is checked first, so full rows
    are only shuffled when there are duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_ids_df = (
        df.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    )
    if not duplicate_ids_df.count():
        return df
    struct_df = df.select(F.struct("*").alias("row"))
    selected_row = F.max_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return struct_df.groupBy(F.col("row")[key]).agg(selected_row).select("row.*")


def deduplicate_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` and apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs_df.select(docs_df["doc_id"].cast("long"), "text"))


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to text rows, in 2 MB batches unless the session sets its own size.

    A task holds several off-heap copies of a batch. At Spark's default batch size, these use most
    of an executor's memory overhead. For the same reason, unused Arrow memory is released after
    each task, since Python workers are reused.

    The batch size is one of the recommended settings. It is session-scoped and read at execution
    time, so if it is unset, this function sets it for the rest of the session.
    """

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, RECOMMENDED_SETTINGS[_BATCH_BYTES_SETTING])
    return df.mapInArrow(apply_and_release_memory, schema)


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id appears in ``excluded_df``, preserving the schema."""
    ids_df = broadcast_if_small(*materialize_and_count(excluded_df.select(key)))
    return df.join(ids_df, key, "left_anti").to(df.schema)


def with_position(
    df: DataFrame, output_col: str, group_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number per ``group_col`` value, in deterministic pseudo-random order.

    ``key_cols`` must uniquely identify a row. Groups are numbered in blocks, so a single group can
    safely contain every row. ``df`` is read twice and should be materialized.
    """
    key_hash = F.xxhash64(*key_cols)
    block = F.pmod(key_hash, F.lit(get_shuffle_partitions(df.sparkSession)))
    numbered_df = with_running_aggregate(
        df,
        output_col,
        "sum",
        F.lit(1),
        F.struct(key_hash, *key_cols),
        block,
        [group_col],
    )
    return numbered_df.withColumn(output_col, F.coalesce(output_col, F.lit(0)))
