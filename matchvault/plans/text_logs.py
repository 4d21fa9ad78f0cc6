"""Jobs that process the zipped text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators import text_logs
from matchvault.operators.id_sets import HIGHEST_ID, LOWEST_ID, IdSet, between_ids
from matchvault.session import resolve_output_folder
from matchvault.sources.service import LiveService, RecordedService, Service
from matchvault.sources.tables import read_archive, read_table
from matchvault.sources.text_search import search_files
from matchvault.sources.zips import (
    REQUEST_KEY,
    extract_zips,
    inspect_zips,
    assemble_files,
)
from matchvault.storage.table import Table, publish
from matchvault.storage.text_tree import TextLogTree


def run_backfill(
    service: Service, first: int, last: int, tree: TextLogTree
) -> DataFrame:
    """Extract the text logs for an inclusive id range into ``tree`` and list the range's files.

    The archive and its totals are not modified. Invalid zips are recorded in ``tree.bad_zips()``.
    """
    for batch in service.steps(first, last):
        tree.unpack(service.zips(*batch))
    return text_logs.list_zip_members(
        tree.saved(lambda df: between_ids(df, first, last))
    )


def run_retries(
    service: LiveService, retry_ids: DataFrame, tree: TextLogTree
) -> DataFrame:
    """Extract and list the text logs for ``retry_ids``, e.g. from :func:`missing_text_logs`."""
    zips = service.zips_of(retry_ids)
    tree.unpack(zips)
    return text_logs.list_zip_members(tree.saved(IdSet.of(zips).pick))


def search_text_logs(
    spark: SparkSession, text_log_dir: str, searches: DataFrame
) -> DataFrame:
    """For each ``(search_id, term)``, return the saved files and lines that contain the term."""
    tree = TextLogTree(spark, text_log_dir)
    return search_files(tree.files(), tree.root_uri, searches)


def text_log_backfill(
    spark: SparkSession,
    data_dir: str,
    first: int = LOWEST_ID,
    last: int = HIGHEST_ID,
    out: str | None = None,
) -> DataFrame:
    """Run a backfill from the recorded downloads into the folder ``out``."""
    tree = TextLogTree(spark, resolve_output_folder(spark, out, "text_logs"))
    return run_backfill(RecordedService(spark, data_dir), first, last, tree)


def text_log_search(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the folder ``out`` from the recorded downloads and run the saved searches."""
    root = resolve_output_folder(spark, out, "text_logs")
    text_log_backfill(spark, data_dir, out=root)
    return search_text_logs(spark, root, read_table(spark, data_dir, "name_searches"))


def zip_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract every download into a table and list the extracted files and invalid zips."""
    downloads = read_table(spark, data_dir, "log_zips").dropDuplicates(REQUEST_KEY)
    extracted = publish(
        extract_zips(downloads), out, "text_files", partition_by=["part"]
    )
    return extracted.where(F.col("part") == "files").drop("part", "piece", "content")


def read_extracted(spark: SparkSession, out: str) -> DataFrame:
    """Read the full ``content`` of each file that :func:`zip_extract` wrote to ``out``."""
    return assemble_files(Table(spark, f"{out}/text_files").read())


def missing_text_logs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the retry list for the next backfill: each match missing a text log, and the cause."""
    inspected = inspect_zips(read_table(spark, data_dir, "log_zips"))
    missing = text_logs.missing_text_logs(read_archive(spark, data_dir), inspected)
    return publish(missing, out, "text_log_retries")
