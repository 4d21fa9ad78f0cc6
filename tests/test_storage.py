"""Tests for storage idempotency and recovery from failed jobs."""

import shutil

import pytest
from pyspark.sql import functions as F

from matchvault.operators.lookups import build_match_index
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS
from matchvault.operators.validation import validate_responses, get_first_accepted
from matchvault.plans import ingest, snapshots, totals, vanity
from matchvault.session import materialize
from matchvault.sources.tables import read_archive, read_table
from matchvault.storage.merged import MergedTable
from matchvault.storage.registry import VanityRegistry
from matchvault.storage.snapshots import Snapshots
from matchvault.storage.table import Table
from matchvault.storage.warehouse import Warehouse
from tests.brute_force import bucket_folder, latest_good_zips, rejection_reason
from tests.builders import (
    add_file,
    make_archive_df,
    timestamp_at,
    make_df,
    make_match,
    make_medic,
    make_settled_poll,
    read_table_rows,
    write_tables,
    make_zip,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_tree_files,
    rows_of,
    run_reference_sql,
)
from tests.failures import dies_writing


def make_single_medic_match(drops: int, steam_id: str = "a") -> str:
    return make_match({steam_id: make_medic(drops)}, names={steam_id: "doc"})


def drops_by_medic(warehouse: Warehouse) -> list[tuple]:
    return rows_of(
        warehouse.totals.read(MEDIC_TOTALS).select("steam_id", "games", "drops")
    )


@pytest.fixture
def small_dir(tmp_path) -> str:
    """Write inputs: match 1 archived, 2 accepted on retry, 3 rejected, and 4 accepted."""
    bodies = [
        (1, make_single_medic_match(999)),
        (2, "<html>"),
        (2, make_single_medic_match(20)),
        (3, None),
        (4, make_single_medic_match(300)),
    ]
    return write_tables(
        tmp_path / "in",
        logs_raw=[(1, make_single_medic_match(1), timestamp_at(0))],
        log_listings=[make_settled_poll(1, 4)],
        log_responses=[
            (log_id, timestamp_at(n), 200, body)
            for n, (log_id, body) in enumerate(bodies)
        ]
        * 2,
        log_zips=[
            (n, timestamp_at(0), make_zip((f"{n}.log", b"text"))) for n in (2, 3)
        ],
        log_revisions=[(1, 1, timestamp_at(0), make_single_medic_match(5, "b"))],
    )


def test_table_ignores_replays_and_uncommitted_writes(spark, out):
    table = Table(spark, out, "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(0, 2), version=0)
    table.append(spark.range(5, 9), version=0)
    with dies_writing(out):
        table.replace(spark.range(5, 9))
    table.append(spark.range(2, 3))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]

    table.replace(table.read().where("id > 0"))
    assert rows_of(table.read()) == [(1,), (2,)]
    assert rows_of(table.read(as_of=0)) == [(0,), (1,)]
    assert len(table.superseded_folders()) == 2


def test_merged_table_compacts_deltas_periodically(spark, out):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, out, "key string, n bigint", sum_by_key, max_deltas=2)
    last_full_writes = []
    for version in (0, 0, 1, 1, 2, 2, 3, 3, 4):
        table.apply(
            make_df(spark, [("a", 10**version)], "key string, n bigint"), version
        )
        assert rows_of(table.read()) == [("a", int("1" * (version + 1)))]
        last_full_writes.append(table.replaced_at)
    assert last_full_writes == [0] * 6 + [3] * 3


def test_totals_stay_consistent_across_appends_revisions_and_compaction(spark, out):
    def apply_revisions(*revisions: tuple) -> None:
        rows = [
            (revision_id, log_id, timestamp_at(0), body)
            for revision_id, log_id, body in revisions
        ]
        warehouse.revise(make_df(spark, rows, "log_revisions"))

    def ingest_response(log_id: int, body: str) -> None:
        response_df = make_df(
            spark, [(log_id, timestamp_at(0), 200, body)], "log_responses"
        )
        warehouse.ingest(validate_responses(response_df))

    warehouse = Warehouse(
        spark,
        out,
        make_archive_df(
            spark, make_single_medic_match(1), make_single_medic_match(2, "b")
        ),
        [MEDIC_TOTALS],
    )
    ingest_response(3_000_000, make_single_medic_match(10))
    apply_revisions(
        (5, 2, None),
        (6, 3_000_000, make_single_medic_match(100)),
        (7, 99, make_single_medic_match(1000)),
    )
    assert drops_by_medic(warehouse) == [("a", 2, 101)]

    warehouse.compact()
    for folder in warehouse.superseded_folders():
        shutil.rmtree(folder)
    warehouse = Warehouse(spark, out, kept=[MEDIC_TOTALS])
    ingest_response(2, make_single_medic_match(7, "b"))
    apply_revisions(
        (4, 2, make_single_medic_match(8, "b")),
        (6, 3_000_000, make_single_medic_match(100)),
    )
    assert drops_by_medic(warehouse) == [("a", 2, 101)]

    apply_revisions((8, 2, make_single_medic_match(9, "b")))
    assert drops_by_medic(warehouse) == [("a", 2, 101), ("b", 1, 9)]
    assert rows_of(warehouse.archive.read_range(2, 2)) == [
        (2, make_single_medic_match(9, "b"), timestamp_at(2), 8)
    ]


def test_archive_cycle_matches_brute_force(spark, data_dir, out, tmp_path):
    archived = read_table_rows(data_dir, "logs_raw")
    responses = read_table_rows(data_dir, "log_responses")
    zips = latest_good_zips(read_table_rows(data_dir, "log_zips"))
    expected_report = []
    expected_quarantine = []
    expected_files = {}
    for log_id, _ in run_reference_sql("pending_ids", data_dir):
        attempts = sorted(
            {(r[1], r[3], rejection_reason(r[3])) for r in responses if r[0] == log_id}
        )
        expected_quarantine += [
            (log_id, *attempt) for attempt in attempts if attempt[2]
        ]
        if accepted := [attempt for attempt in attempts if not attempt[2]]:
            members = zips[log_id][1] if log_id in zips else None
            expected_files |= {
                f"{bucket_folder(log_id)}/{name}": text
                for name, text in (members or {}).items()
            }
            file_count = None if members is None else len(members)
            expected_report.append((log_id, "stored", accepted[0][0], None, file_count))
            archived.append((log_id, accepted[0][1], accepted[0][0]))
        elif attempts:
            expected_report.append(
                (log_id, "rejected", attempts[-1][0], attempts[-1][2], None)
            )
        else:
            expected_report.append((log_id, "unanswered", None, None, None))

    assert_same_rows(ingest.archive_cycle(spark, data_dir, out), expected_report)
    assert (
        ingest.archive_cycle(spark, data_dir, out).where("status = 'stored'").isEmpty()
    )

    warehouse = Warehouse(spark, out, read_archive(spark, data_dir))
    assert_same_rows(warehouse.archive.read().drop("revision_id"), archived)
    assert_same_rows(warehouse.quarantine.read(), expected_quarantine)
    assert read_tree_files(f"{out}/text_logs") == expected_files
    final_dir = write_tables(tmp_path / "final", logs_raw=archived)
    for totals_spec, name in (
        (MEDIC_TOTALS, "medic"),
        (ALIAS_TOTALS, "alias"),
        (MAP_TOTALS, "map"),
    ):
        assert_matches_sql(
            warehouse.totals.read(totals_spec), f"{name}_totals", final_dir
        )


@pytest.mark.parametrize("table", ["_downloads", "archive/matches", "medic_stats"])
def test_archive_cycle_recovers_from_write_failure(spark, small_dir, out, table):
    warehouse = Warehouse(spark, out, read_archive(spark, small_dir))
    warehouse.catch_up()
    with dies_writing(table):
        ingest.archive_cycle(spark, small_dir, out)
    ingest.archive_cycle(spark, small_dir, out)

    assert drops_by_medic(warehouse) == [("a", 3, 321)]
    assert rows_of(warehouse.totals.read(ALIAS_TOTALS)) == [("a", "doc", 3, 1800)]
    assert rows_of(warehouse.quarantine.read().select("log_id")) == [(2,), (3,)]
    assert read_tree_files(f"{out}/text_logs") == {"0000000/0000000/2.log": b"text"}


def test_counter_overflow_does_not_block_later_batches(spark, out):
    max_heal_match = make_match({"a": make_medic(heal=2**63 - 1)})
    warehouse = Warehouse(
        spark, out, make_archive_df(spark, max_heal_match), [MEDIC_TOTALS], max_deltas=1
    )
    for log_id, body in enumerate(
        [
            max_heal_match,
            make_single_medic_match(1, "b"),
            make_single_medic_match(2, "b"),
        ],
        2,
    ):
        response_df = make_df(
            spark, [(log_id, timestamp_at(0), 200, body)], "log_responses"
        )
        warehouse.ingest(validate_responses(response_df))
    heals_df = warehouse.totals.read(MEDIC_TOTALS).select("steam_id", "games", "heals")
    assert rows_of(heals_df) == [("a", 2, None), ("b", 2, 2000)]
    assert rows_of(warehouse.totals.overflowed(MEDIC_TOTALS).select("heals")) == [
        (2**64 - 2,)
    ]

    warehouse.revise(make_df(spark, [(1, 2, timestamp_at(0), None)], "log_revisions"))
    assert warehouse.totals.read(MEDIC_TOTALS).agg(F.max("heals")).first() == (
        2**63 - 1,
    )


def test_rebuild_overwrites_totals(spark, small_dir, out):
    totals.medic_totals(spark, small_dir, out)
    add_file(small_dir, "logs_raw", [(2, make_single_medic_match(20), timestamp_at(0))])
    assert rows_of(
        totals.medic_totals(spark, small_dir, out).select("games", "drops")
    ) == [(2, 21)]


def test_replayed_upsert_does_not_double_count(spark, small_dir, out):
    for outcome in ("updated", "unchanged"):
        merged_df = totals.medic_totals_upsert(spark, small_dir, out)
        assert rows_of(merged_df.select("games", "drops", "outcome")) == [
            (3, 321, outcome)
        ]


@pytest.mark.parametrize(
    "job",
    [
        totals.medic_totals_revised,
        ingest.raw_append,
        ingest.archive_layout,
        ingest.archive_revision_merge,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, small_dir, out, job):
    assert rows_of(job(spark, small_dir, out)) == rows_of(job(spark, small_dir, out))


def test_quarantine_replay_archives_recovered_matches_once(spark, small_dir, out):
    warehouse = Warehouse(spark, out, read_archive(spark, small_dir))
    for _ in range(2):
        ingest.quarantine_replay(spark, small_dir, out)
        assert rows_of(warehouse.quarantine.read()) == [
            (3, timestamp_at(3), None, "invalid_json")
        ]
        assert rows_of(warehouse.archive.ids()) == [(1,), (2,)]


def test_validation_stores_response_bodies_unchanged(spark, small_dir, out):
    ingest.document_validate(spark, small_dir, out)
    stored_df = Table(spark, f"{out}/checked_responses").read()
    assert stored_df.where("shelf = 'accepted'").count() == 3
    assert rows_of(stored_df.where("shelf = 'quarantine'").select("body")) == [
        (None,),
        ("<html>",),
    ]


def test_failed_refresh_preserves_all_previous_snapshots(spark, small_dir, out):
    def count_snapshot_rows() -> dict[str, int]:
        return {name: df.count() for name, df in Snapshots(spark, out).read().items()}

    snapshots.refresh_snapshots(spark, small_dir, out)
    initial_counts = {
        "user_names": 1,
        "ranked_medic_stats": 0,
        "medic_names": 0,
        "global_stats": 1,
    }
    add_file(
        small_dir, "logs_raw", [(2, make_single_medic_match(500, "b"), timestamp_at(0))]
    )
    with dies_writing("medic_names"):
        snapshots.refresh_snapshots(spark, small_dir, out)
    assert count_snapshot_rows() == initial_counts
    snapshots.refresh_snapshots(spark, small_dir, out)
    assert count_snapshot_rows() == initial_counts | {
        "user_names": 2,
        "ranked_medic_stats": 1,
    }


def test_vanity_registry_merge_is_idempotent(spark, odd_dir, out):
    vanity.vanity_registry_merge(spark, odd_dir, out)
    rerun_df = vanity.vanity_registry_merge(spark, odd_dir, out)
    assert_same_rows(
        rerun_df,
        [
            (*row, "unchanged")
            for row in run_reference_sql("current_addresses", odd_dir)
        ],
    )
    registry = VanityRegistry(spark, out, read_table(spark, odd_dir, "vanity_urls"))
    incomplete_rows = {
        row for row in read_table_rows(odd_dir, "vanity_updates") if None in row
    }
    assert_same_rows(registry.quarantined(), list(incomplete_rows))


def test_ingest_stores_precomputed_index_without_reparsing(spark, data_dir, out):
    responses_df = read_table(spark, data_dir, "log_responses")
    validated_df = materialize(validate_responses(responses_df, indexed=True))
    expected_df = build_match_index(
        get_first_accepted(validated_df).select("log_id", "body")
    )
    warehouse = Warehouse(spark, out, kept=[])
    warehouse.ingest(validated_df.withColumn("body", F.lit("{}")))
    assert_same_rows(warehouse.archive.index(), expected_df)
