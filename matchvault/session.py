"""Session settings, the shared scratch folder, and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchvault.storage.files import temporary_folder

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents and zips reach a megabyte each, so the default batch of 4,096 rows can be gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Compressed JSON is expensive to process per byte, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site of every expression takes longer than many of the jobs' stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_NARROW_ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("matchvault")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matchvault-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None, name: str) -> str:
    """Return ``path`` if given, otherwise a unique path under ``outputs`` in the shared folder."""
    return (
        path
        or f"{get_shared_folder(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` and count narrow rows, coalescing partitions based on the row count."""
    checkpointed = materialize(rows)
    count = checkpointed.count()
    return checkpointed.coalesce(estimate_num_tasks(rows.sparkSession, count)), count


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks to use for ``row_count`` narrow rows."""
    return max(
        spark.sparkContext.defaultParallelism, row_count // _NARROW_ROWS_PER_TASK
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared folder."""
    return temporary_folder(spark, get_shared_folder(spark))


def materialize_as_table(rows: DataFrame, scratch_dir: str) -> DataFrame:
    """Like :func:`materialize`, but write the rows as Parquet in a :func:`scratch_folder`.

    Use this for iterative self-joins. A checkpoint inherits the planner's size estimate, which
    every self-join squares. After about twenty joins the estimate has millions of digits and
    planning stalls. Reading from files resets the estimate to their actual size.
    """
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object], schema: str
) -> DataFrame:
    """Create a one-row DataFrame via Arrow, which, unlike a list, needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist([values], to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
