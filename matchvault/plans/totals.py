"""Jobs that build the medic, alias and map totals and update the stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession

from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS, Totals
from matchvault.operators.validation import validate_responses
from matchvault.session import materialize, resolve_output_folder, run_concurrently
from matchvault.sources.tables import read_table, table_path
from matchvault.storage.warehouse import Warehouse


def medic_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store each medic's games, healing, drops, ubers, time and drop rates."""
    return _build_totals(spark, data_dir, out, MEDIC_TOTALS)


def alias_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the match count and play time for each player and alias."""
    return _build_totals(spark, data_dir, out, ALIAS_TOTALS)


def map_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store each map's matches, wins, scores, midfights, class totals and play time."""
    return _build_totals(spark, data_dir, out, MAP_TOTALS)


def medic_totals_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert newly fetched matches into the medic totals and return each row with its outcome."""
    return _upsert_totals(spark, data_dir, out, MEDIC_TOTALS)


def alias_totals_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert newly fetched matches into the alias totals and return each row with its outcome."""
    return _upsert_totals(spark, data_dir, out, ALIAS_TOTALS)


def map_totals_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert newly fetched matches into the map totals and return each row with its outcome."""
    return _upsert_totals(spark, data_dir, out, MAP_TOTALS)


def medic_totals_revised(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply match updates and deletes to the stored medic totals."""
    return _revise_totals(spark, data_dir, out, MEDIC_TOTALS)


def alias_totals_revised(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply match updates and deletes to the stored alias totals."""
    return _revise_totals(spark, data_dir, out, ALIAS_TOTALS)


def map_totals_revised(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply match updates and deletes to the stored map totals, including changes of map."""
    return _revise_totals(spark, data_dir, out, MAP_TOTALS)


def _open(
    spark: SparkSession, data_dir: str, out: str | None, totals: Totals
) -> Warehouse:
    """Open a warehouse seeded from the archive that always keeps its table fully compacted."""
    root = resolve_output_folder(spark, out, totals.name)
    return Warehouse(
        spark, root, table_path(data_dir, "logs_raw"), [totals], max_deltas=0
    )


def _build_totals(
    spark: SparkSession, data_dir: str, out: str | None, totals: Totals
) -> DataFrame:
    warehouse = _open(spark, data_dir, out, totals)
    warehouse.totals.rebuild(warehouse.archive, [totals])
    return warehouse.totals.read(totals)


def _upsert_totals(
    spark: SparkSession, data_dir: str, out: str | None, totals: Totals
) -> DataFrame:
    warehouse = _open(spark, data_dir, out, totals)
    responses = read_table(spark, data_dir, "log_responses")
    _, validated_responses = run_concurrently(
        spark,
        warehouse.catch_up,
        lambda: materialize(validate_responses(responses, indexed=True)),
    )
    previous_totals = warehouse.totals.read(totals)
    warehouse.ingest(validated_responses)
    return totals.with_outcome(warehouse.totals.read(totals), previous_totals)


def _revise_totals(
    spark: SparkSession, data_dir: str, out: str | None, totals: Totals
) -> DataFrame:
    warehouse = _open(spark, data_dir, out, totals)
    warehouse.catch_up()
    warehouse.revise(read_table(spark, data_dir, "log_revisions"))
    return warehouse.totals.read(totals)
