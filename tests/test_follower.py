"""Test streaming an archive's committed changes to a follower."""

import shutil
from pathlib import Path

import pytest

from matchvault.operators.totals import ALL_TOTALS
from matchvault.storage.change_feed import stream_changes
from matchvault.storage.table import NEVER_WRITTEN
from matchvault.storage.totals import StoredTotals
from matchvault.storage.warehouse import Warehouse
from matchvault.streaming.follower import follow_archive, stream_warehouse_follower
from matchvault.streaming.runner import AVAILABLE_NOW, Pace
from tests.builders import add_file, timestamp_at
from tests.changing import (
    list_all_paths,
    append,
    compact_and_expire,
    make_single_medic_match,
    revise,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.failures import dies_writing

INITIAL_MATCHES = {
    1: make_single_medic_match("a"),
    2: make_single_medic_match("b", 2, map_name="koth_mill"),
    5_000_000: make_single_medic_match("c", 4),
}


@pytest.fixture
def source(spark, tmp_path) -> Warehouse:
    """Return a warehouse with no totals and a partitioned base table that is not yet loaded."""
    for log_id, body in INITIAL_MATCHES.items():
        add_file(
            tmp_path, "logs_raw", [(log_id, body, timestamp_at(0))], f"day={log_id % 2}"
        )
    return Warehouse(
        spark, str(tmp_path / "source"), f"{tmp_path}/logs_raw.parquet", kept=()
    )


def assert_follower_in_sync(
    source: Warehouse, output_dir: str, trigger: Pace = AVAILABLE_NOW
) -> StoredTotals:
    paths_before = list_all_paths(source.root)
    totals = follow_archive(source.spark, source.archive.path, output_dir, trigger)
    for totals_spec in ALL_TOTALS:
        assert_same_rows(
            totals.read(totals_spec), totals_spec.of(source.archive.read())
        )
    assert totals.version == source.archive.version
    assert list_all_paths(source.root) == paths_before
    return totals


def test_follower_matches_reference_sql(spark, odd_dir):
    assert_matches_sql(
        stream_warehouse_follower(spark, odd_dir), "final_totals_overview", odd_dir
    )


def test_change_feed_emits_only_committed_batches_and_ignores_compaction(
    spark, source, out
):
    def read_new_changes() -> list[tuple]:
        collected_rows = []
        changes_df = stream_changes(spark, source.archive.path)
        AVAILABLE_NOW.run(
            changes_df,
            lambda batch_df, _: collected_rows.extend(rows_of(batch_df)),
            out,
        )
        return collected_rows

    initial_adds = [(0, "add", *row) for row in INITIAL_MATCHES.items()]
    assert read_new_changes() == [
        *initial_adds,
        (0, "commit", None, None),
        (0, "reset", None, None),
    ]
    append(source, {3: make_single_medic_match("d")})
    revise(source, {1: None, 3: make_single_medic_match("e")})
    source.compact()
    # Simulate a writer that crashed after writing all data files but before the _SUCCESS marker.
    (delta_dir,) = Path(source.archive.path).glob("matches/*delta*")
    uncommitted_dir = delta_dir.with_name("write=0000000003-delta-000001")
    shutil.copytree(
        delta_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    assert read_new_changes() == [
        (1, "add", 3, make_single_medic_match("d")),
        (2, "add", 3, make_single_medic_match("e")),
        (2, "commit", None, None),
        (2, "remove", 1, make_single_medic_match("a")),
        (2, "remove", 3, make_single_medic_match("d")),
    ]
    assert read_new_changes() == []


def test_crashed_follower_resumes_after_compaction(spark, source, out):
    follow_archive(spark, source.archive.path, out)
    append(source, {3: make_single_medic_match("a", 8, "nurse")})
    with dies_writing("/player_names"):
        follow_archive(spark, source.archive.path, out)
    revise(source, {2: None, 3: make_single_medic_match("b", 16, map_name="pl_weir")})
    source.compact()
    totals = assert_follower_in_sync(source, out)
    assert {table.replaced_at for table in totals.tables.values()} == {0}


def test_follower_rebuilds_when_unread_batches_have_expired(spark, source, out):
    source.archive.load_base()
    follow_archive(spark, source.archive.path, out)
    revise(source, {1: None, 2: make_single_medic_match("d", 32)})
    compact_and_expire(source)
    append(source, {4: make_single_medic_match("e")})
    revise(source, {4: None})
    assert_follower_in_sync(source, out, Pace(bytes_per_batch=1))


def test_backlog_processing_respects_rate_limits(spark, source, out, tmp_path):
    def collect_commit_versions(
        last_seen_version: int, **rate_limits: int
    ) -> list[int]:
        versions = []
        changes_df = stream_changes(
            spark, source.archive.path, last_seen_version, **rate_limits
        )
        commits_df = changes_df.where("change = 'commit'").select("version")
        query = Pace(every_seconds=0).start(
            commits_df,
            lambda batch_df, _: versions.extend(batch_df.first()),
            str(tmp_path / "feed"),
        )
        query.processAllAvailable()
        query.stop()
        return versions

    assert collect_commit_versions(NEVER_WRITTEN) == [0]
    follow_archive(spark, source.archive.path, out)
    append(source, {3: make_single_medic_match("d")})
    append(source, {4: make_single_medic_match("a", 8)})
    revise(source, {3: None})
    num_delta_files = len(
        list(Path(source.archive.path).glob("matches/*delta*/**/*.parquet"))
    )
    assert collect_commit_versions(0, maxFilesPerTrigger=num_delta_files) == [2, 3]

    throttled_trigger = Pace(bytes_per_batch=1)
    with dies_writing("/map_stats"):
        follow_archive(spark, source.archive.path, out, throttled_trigger)
    totals = assert_follower_in_sync(source, out, throttled_trigger)
    assert {len(table.folders_until(3)) for table in totals.tables.values()} == {4}
