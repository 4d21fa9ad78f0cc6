"""Jobs that report on totals that overflow a bigint and therefore read as null."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.overflow import find_overflow_causes
from matchvault.operators.totals import ALL_TOTALS, GLOBAL_TOTALS, MEDIC_TOTALS
from matchvault.operators.validation import validate_responses
from matchvault.session import materialize, resolve_output_folder, run_concurrently
from matchvault.sources.tables import read_table, table_path
from matchvault.storage.holdings import read_matches, read_exact_totals
from matchvault.storage.warehouse import Warehouse


def overflow_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each overflowed sum in a warehouse, its exact value and the matches that caused it.

    This job is read-only. Revising or deleting the reported matches restores the sums.
    """
    sums = {
        totals: read_exact_totals(spark, warehouse_dir, totals) for totals in ALL_TOTALS
    }
    sums[GLOBAL_TOTALS] = GLOBAL_TOTALS.merge(sums[MEDIC_TOTALS])
    return find_overflow_causes(sums, read_matches(spark, warehouse_dir))


def totals_overflow_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Seed a warehouse from ``logs_raw``, ingest ``glitch_responses``, and report overflows."""
    root = resolve_output_folder(spark, out, "warehouse")
    warehouse = Warehouse(spark, root, table_path(data_dir, "logs_raw"))

    def load() -> None:
        warehouse.archive.load_base()
        warehouse.catch_up()

    responses = read_table(spark, data_dir, "glitch_responses")
    _, validated = run_concurrently(
        spark, load, lambda: materialize(validate_responses(responses))
    )
    warehouse.ingest(validated)
    return overflow_report(spark, root)
