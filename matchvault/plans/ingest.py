"""Jobs that ingest documents into the archive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.functions.buckets import (
    INNER_BUCKET,
    OUTER_BUCKET,
    bucket,
    bucket_folder,
)
from matchvault.operators import refills, validation
from matchvault.operators.frontier import get_max_frontier_id, compute_poll_frontiers
from matchvault.operators.id_sets import LOWEST_ID, IdSet, between_ids
from matchvault.operators.joins import skew_safe_join
from matchvault.operators.text_logs import zip_sizes
from matchvault.operators.totals import ALL_TOTALS
from matchvault.session import materialize, resolve_output_folder, run_concurrently
from matchvault.sources.service import LiveService, RecordedService, Service
from matchvault.sources.tables import read_archive, read_table, table_path
from matchvault.storage.table import MAX_DELTAS, Table, publish
from matchvault.storage.text_tree import TextLogTree
from matchvault.storage.warehouse import Warehouse


def archive_range(
    service: Service,
    warehouse: Warehouse,
    text_logs: TextLogTree,
    first: int,
    last: int,
) -> None:
    """Fetch and store an inclusive id range in batches. A failed id does not block later ones."""
    for batch_range in service.steps(first, last):
        _store(service.responses(*batch_range), service, warehouse, text_logs)


def run_cycle(
    service: Service, warehouse: Warehouse, text_logs: TextLogTree
) -> DataFrame:
    """Archive all finalized matches after the resume cursor and return the status of each id.

    An interrupted cycle is always safe to rerun. :func:`run_refill` retries the ids that the
    cursor moved past without storing them.
    """
    cursor, frontier = run_concurrently(
        warehouse.spark,
        warehouse.archive.last_id,
        lambda: get_max_frontier_id(
            compute_poll_frontiers(service.listings()), at_least=LOWEST_ID
        ),
    )
    first, last = cursor + 1, max(cursor, frontier)
    archive_range(service, warehouse, text_logs, first, last)

    in_range = partial(between_ids, first=first, last=last)
    stored = warehouse.archive.arrivals(first, last).withColumnRenamed(
        "stored_at", "fetched_at"
    )
    responses = in_range(warehouse.quarantine.read()).unionByName(
        stored, allowMissingColumns=True
    )
    status = F.coalesce("status", F.lit("unanswered"))
    return (
        warehouse.spark.range(first, last + 1)
        .toDF("log_id")
        .join(validation.validation_outcomes(responses), "log_id", "left")
        .join(
            zip_sizes(text_logs.saved(in_range)).select("log_id", "files"),
            "log_id",
            "left",
        )
        .select(
            "log_id",
            status.alias("status"),
            "fetched_at",
            "reason",
            F.when(status == "stored", F.col("files")).alias("text_files"),
        )
    )


def run_refill(
    service: Service, warehouse: Warehouse, text_logs: TextLogTree
) -> DataFrame:
    """Refetch the ids missing from the archive below the resume cursor and report on each.

    Gaps are recomputed on every run, so the next refill retries any that remain, and an
    interrupted refill is always safe to rerun. Each gap is recorded before it is filled, so the
    report also includes the gaps filled by earlier runs.
    """
    archive = warehouse.archive
    refilled = Table(warehouse.spark, f"{warehouse.root}/refilled", "log_id bigint")
    cursor = archive.last_id()
    for batch in service.steps(1, cursor):
        responses = service.missing_responses(
            *batch, archive.arrivals(*batch).select("log_id")
        )
        _store(responses, service, warehouse, text_logs, refilled)
        refilled.compact(MAX_DELTAS)

    filled = IdSet.of(
        materialize(archive.read(IdSet.of(refilled.read())).select("log_id"))
    )
    rejected = between_ids(warehouse.quarantine.read(), 1, cursor)
    unfilled = skew_safe_join(
        rejected, archive.ids(IdSet.of(rejected)), "log_id", "left_anti"
    )
    totals = {spec: warehouse.totals.read(spec) for spec in ALL_TOTALS}
    report = refills.report_filled_gaps(
        archive.read(filled), text_logs.saved(filled.pick), totals
    )
    return report.unionByName(
        refills.report_unfilled_gaps(unfilled), allowMissingColumns=True
    )


def compact_archive(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact a warehouse's archive and totals, and list the stored matches."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.compact()
    bucket_col = bucket(F.col("log_id"), warehouse.archive.bucket_width).alias("bucket")
    matches = warehouse.archive.read()
    return matches.select(
        "log_id", bucket_col, "revision_id", "stored_at", _body_hash()
    )


def run_replay(service: LiveService, warehouse: Warehouse) -> DataFrame:
    """Refetch each quarantined match from the service and return its validation outcome."""
    warehouse.quarantine.release(warehouse.archive)
    quarantined_ids = warehouse.quarantine.read().select("log_id").distinct()
    validated = materialize(
        validation.validate_responses(service.responses_of(quarantined_ids))
    )
    warehouse.ingest(validated)
    warehouse.quarantine.release(warehouse.archive)
    return validation.validation_outcomes(validated)


def archive_cycle(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    text_log_dir: str | None = None,
) -> DataFrame:
    """Run one cycle from the recorded responses into a warehouse seeded from ``logs_raw``."""
    return run_cycle(
        RecordedService(spark, data_dir), *_open(spark, data_dir, out, text_log_dir)
    )


def archive_gap_refill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    text_log_dir: str | None = None,
) -> DataFrame:
    """Run a refill from the recorded gap responses into a warehouse seeded from ``logs_raw``."""
    service = RecordedService(spark, data_dir, "gap_responses", "gap_zips")
    return run_refill(service, *_open(spark, data_dir, out, text_log_dir))


def document_validate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate each fetched document and mark it as accepted or rejected.

    Bodies are written in one pass to the partitions ``shelf=accepted`` and ``shelf=quarantine``.
    """
    responses = read_table(spark, data_dir, "log_responses")
    validated = validation.validate_responses(
        responses.dropDuplicates(["log_id", "fetched_at"])
    )
    accepted = validation.is_accepted()
    labeled = validated.withColumn(
        "shelf", F.when(accepted, "accepted").otherwise("quarantine")
    )
    stored = publish(labeled, out, "checked_responses", partition_by=["shelf"])
    return stored.select("log_id", "fetched_at", accepted.alias("accepted"), "reason")


def raw_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load ``logs_raw`` into an archive, append newly fetched matches, and list its contents."""
    warehouse = _documents_only_warehouse(spark, data_dir, out)
    responses = read_table(spark, data_dir, "log_responses")
    _, validated = run_concurrently(
        spark,
        warehouse.archive.load_base,
        lambda: materialize(validation.validate_responses(responses, indexed=True)),
    )
    warehouse.ingest(validated)

    existing = read_archive(spark, data_dir).select(
        "log_id", F.lit("existing").alias("origin")
    )
    origin = F.coalesce("origin", F.lit("appended")).alias("origin")
    return (
        warehouse.archive.read()
        .select("log_id", "stored_at", _body_hash())
        .join(existing, "log_id", "left")
        .select("log_id", origin, "stored_at", "body_sha256")
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the later responses for initially rejected matches and report on each match.

    Recovered matches move to the archive. The rest stay quarantined with all their responses.
    """
    warehouse = _documents_only_warehouse(spark, data_dir, out)
    responses = read_table(spark, data_dir, "log_responses")
    archived = IdSet.of(responses).pick(read_archive(spark, data_dir)).select("log_id")
    unarchived = skew_safe_join(responses, archived, "log_id", "left_anti")
    validated = materialize(validation.validate_responses(unarchived))
    retried = materialize(validation.retried_responses(validated))
    warehouse.ingest(retried)
    warehouse.quarantine.release(warehouse.archive)
    return validation.recovery_report(retried)


def archive_revision_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge updates and deletes into the archive and list the remaining matches."""
    archive = _documents_only_warehouse(spark, data_dir, out).archive
    archive.revise(read_table(spark, data_dir, "log_revisions"))
    archive.compact()
    return archive.read().select("log_id", "revision_id", "stored_at", _body_hash())


def archive_layout(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load ``logs_raw`` into an archive bucketed by id and return each match's folder path."""
    archive = _documents_only_warehouse(spark, data_dir, out).archive
    archive.load_base()
    log_id = F.col("log_id")
    return archive.read().select(
        log_id,
        bucket(log_id, OUTER_BUCKET).alias("bucket_1m"),
        bucket(log_id, INNER_BUCKET).alias("bucket_1k"),
        bucket_folder(log_id).alias("path"),
        "stored_at",
        F.octet_length("body").cast("long").alias("body_bytes"),
    )


def _store(
    responses: DataFrame,
    service: Service,
    warehouse: Warehouse,
    text_logs: TextLogTree,
    audit_table: Table | None = None,
) -> None:
    """Validate and ingest responses.

    Stored matches are never refetched, so text logs and any ``audit_table`` rows are written first.
    """

    def save_text_logs() -> None:
        accepted = IdSet.of(validated.where(validation.is_accepted()))
        if accepted.count:
            text_logs.unpack(service.zips_for(accepted))
            if audit_table:
                audit_table.append(accepted.ids)

    validated = materialize(validation.validate_responses(responses, indexed=True))
    warehouse.ingest(validated, save_text_logs, warehouse.catch_up)


def _open(
    spark: SparkSession, data_dir: str, out: str | None, text_log_dir: str | None
) -> tuple[Warehouse, TextLogTree]:
    root = resolve_output_folder(spark, out, "warehouse")
    warehouse = Warehouse(spark, root, table_path(data_dir, "logs_raw"))
    return warehouse, TextLogTree(spark, text_log_dir or f"{root}/text_logs")


def _documents_only_warehouse(
    spark: SparkSession, data_dir: str, out: str | None
) -> Warehouse:
    """Open a warehouse that defers updating its totals to the next job that needs them."""
    root = resolve_output_folder(spark, out, "warehouse")
    return Warehouse(spark, root, table_path(data_dir, "logs_raw"), kept=())


def _body_hash() -> Column:
    return F.sha2("body", 256).alias("body_sha256")
