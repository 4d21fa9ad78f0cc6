"""Tests that streaming jobs match batch results across micro-batch boundaries and failures."""

import os
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame

from matchvault.session import session_settings
from matchvault.storage.table import MAX_DELTAS, Table
from matchvault.streaming import activity, text_logs, totals, vanity
from matchvault.streaming.runner import Pace
from tests.brute_force import bucket_folder, latest_good_zips, unzip
from tests.builders import (
    add_file,
    timestamp_at,
    make_match,
    make_medic,
    read_table_rows,
    write_tables,
    make_zip,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_tree_files,
    rows_of,
)
from tests.failures import dies_writing

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Streaming job -> (source table, reference query, table where a write failure is injected).
STREAMS = {
    totals.stream_medic_totals: ("logs_raw", "medic_totals", "/medic_stats"),
    totals.stream_alias_totals: ("logs_raw", "alias_totals", "/player_names"),
    totals.stream_map_totals: ("logs_raw", "map_totals", "/map_stats"),
    totals.stream_leaderboard: ("logs_raw", "medic_leaderboard", "/player_names"),
    totals.stream_revised_medic_totals: (
        "log_revisions",
        "medic_totals_revised",
        "/medic_stats",
    ),
    totals.stream_revised_map_totals: (
        "log_revisions",
        "map_totals_revised",
        "/revisions",
    ),
    activity.stream_daily_map_activity: (
        "logs_raw",
        "daily_map_activity",
        "/daily_activity",
    ),
    vanity.stream_vanity_registry: (
        "vanity_updates",
        "current_addresses",
        "/vanity_quarantine",
    ),
}


@pytest.mark.parametrize("layout", ["", "day={}", "2024/01/{}"])
def test_discovers_files_in_any_folder_layout_across_restarts(
    spark, odd_dir, tmp_path, out, layout
):
    rows = read_table_rows(odd_dir, "logs_raw")
    folder = tmp_path / "in"
    (folder / "logs_raw.parquet").mkdir(parents=True)
    assert totals.stream_medic_totals(spark, str(folder), out).isEmpty()
    add_file(folder, "logs_raw", rows[::2], layout.format(1))
    totals.stream_medic_totals(spark, str(folder), out)
    file_with_old_mtime = add_file(folder, "logs_raw", rows[1::2], layout.format(2))
    os.utime(file_with_old_mtime, (86_400, 86_400))
    assert_matches_sql(
        totals.stream_medic_totals(spark, str(folder), out), "medic_totals", odd_dir
    )


def test_schema_column_can_be_read_from_partition_path(spark, tmp_path, out):
    updates = [
        ("a", "old", timestamp_at(1)),
        ("b", "other", timestamp_at(2)),
        ("a", "new", timestamp_at(3)),
    ]
    folder = write_tables(tmp_path / "in", vanity_updates=None)
    for day, update in enumerate(updates):
        add_file(
            folder, "vanity_updates", [update], f"day={day}/url={update[1]}", omit="url"
        )
        registry_df = vanity.stream_vanity_registry(spark, folder, out)
    assert_same_rows(registry_df, updates[1:])


def test_totals_are_correct_after_delta_compaction(spark, odd_dir, tmp_path, out):
    rows = read_table_rows(odd_dir, "logs_raw")
    num_batches = MAX_DELTAS + 3
    for batch_index in range(num_batches):
        add_file(tmp_path / "in", "logs_raw", rows[batch_index::num_batches])
    result_df = totals.stream_medic_totals(
        spark, str(tmp_path / "in"), out, ONE_FILE_PER_BATCH
    )
    assert_matches_sql(result_df, "medic_totals", odd_dir)
    assert (
        Table(spark, f"{out}/stream_medic_stats/medic_stats").replaced_at
        == MAX_DELTAS + 1
    )


def test_late_match_players_are_deduplicated_against_daily_state(spark, tmp_path, out):
    folder = str(tmp_path / "in")
    body = make_match({"a": make_medic()})
    add_file(
        folder,
        "logs_raw",
        [(day, body, timestamp_at(day * 86_400)) for day in range(3)],
    )
    activity.stream_daily_map_activity(spark, folder, out)
    stream_dir = Path(out, "stream_daily_activity")
    assert {path.name for path in stream_dir.iterdir()} == {
        "checkpoint",
        "daily_activity",
    }
    # Deleting the commit forces a replay of the batch, even though its counts are already stored.
    for commit in list(stream_dir.glob("checkpoint/commits/*")):
        commit.unlink()
    add_file(
        folder,
        "logs_raw",
        [(10 + day, body, timestamp_at(day * 86_400)) for day in (0, 2)],
    )
    result_df = activity.stream_daily_map_activity(spark, folder, out)
    assert rows_of(result_df.select("matches", "players")) == [(1, 1), (2, 1), (2, 1)]


def test_extracts_zips_once_and_reports_bad_zips(spark, odd_dir, tmp_path, out):
    downloads = sorted(
        {row for row in read_table_rows(odd_dir, "log_zips") if row[2] is not None}
    )
    Random(0).shuffle(downloads)

    def write_download(
        subdir: str, log_id: int, fetched_at: datetime, payload: bytes
    ) -> Path:
        file = tmp_path / "zips" / subdir / f"log_{log_id}.log.zip"
        file.parent.mkdir(parents=True)
        file.write_bytes(payload)
        os.utime(file, (0, fetched_at.replace(tzinfo=UTC).timestamp()))
        return file

    def run_stream() -> DataFrame:
        return text_logs.unpack_zip_folder(spark, str(tmp_path / "zips"), out)

    early_files = [
        write_download(f"early/{n}", *download)
        for n, download in enumerate(downloads[::2])
    ]
    early_files[0].with_suffix(".part").write_bytes(b"still being written")
    run_stream()
    # Corrupt the processed files so that any reprocessing would report them as bad zips.
    for file in early_files:
        file.write_bytes(b"ruined")
    for n, download in enumerate(downloads[1::2]):
        write_download(f"late/{n}", *download)
    with dies_writing("/arrivals"):
        run_stream()
    tied_downloads = [
        (77, timestamp_at(-9_000_000), payload)
        for payload in (b"<html>", make_zip(("77.log", b"text")))
    ]
    for n, download in enumerate(tied_downloads):
        write_download(f"same time/{n}", *download)

    latest_zips = latest_good_zips(downloads + tied_downloads)
    expected = [
        (
            n,
            (
                "bad"
                if unzip(payload) is None
                else "superseded" if latest_zips[n][0] > fetched_at else "unpacked"
            ),
        )
        for n, fetched_at, payload in downloads + tied_downloads
    ]
    assert_same_rows(run_stream().select("log_id", "status"), expected)
    assert read_tree_files(out) == expected_tree_files(latest_zips)


def test_empty_zip_files_are_reported_once_as_bad(spark, tmp_path, out):
    folder = tmp_path / "zips" / "a+b 50% ü"
    folder.mkdir(parents=True)
    for log_id, payload in enumerate([b"", make_zip(("1.log", b"text")), b""]):
        (file := folder / f"log_{log_id}.log.zip").write_bytes(payload)
        os.utime(file, (0, 1_700_000_000 + log_id))
    # With this compaction interval, the second batch's source log also lists the first batch's files.
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        trigger_config = Pace(files_per_batch=2)
        report_df = text_logs.unpack_zip_folder(
            spark, str(folder.parent), out, trigger_config
        )
    statuses = enumerate(["bad", "unpacked", "bad"])
    expected = [
        (f"file:{folder}/log_{log_id}.log.zip", status) for log_id, status in statuses
    ]
    assert rows_of(report_df.select("file", "status")) == expected
    assert read_tree_files(out) == {"0000000/0000000/1.log": b"text"}


def write_zip(
    folder: Path, log_id: int, mtime_offset: int = 0, content: bytes = b"text"
) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    (file := folder / f"log_{log_id}.log.zip").write_bytes(
        make_zip((f"{log_id}.log", content))
    )
    os.utime(file, (0, 1_700_000_000 + mtime_offset))
    return file


def test_discovers_zips_recursively_without_one_task_per_file(spark, tmp_path, out):
    def run_marker_job() -> int:
        spark.range(1).collect()
        return max(tracker.getJobIdsForGroup())

    folder = tmp_path / "zips"
    tracker = spark.sparkContext.statusTracker()
    subdirs = ["", "a", "a/b", "a/b/c/d/e", "_day=1"]
    files = [write_zip(folder / subdirs[n % 5], n) for n in range(600)]
    for hidden_dir in ("_staging", "a/.new", "a/b/c/_temporary", "b._COPYING_"):
        write_zip(folder / hidden_dir, 999)
    for ignored_name in (
        "log_x.log.zip",
        "old_log_1.log.zip",
        os.fsdecode(b"\xff.txt"),
    ):
        (folder / ignored_name).write_bytes(b"no download")

    marker_job_id = run_marker_job()
    report_df = text_logs.unpack_zip_folder(spark, str(folder), out)
    assert_same_rows(
        report_df.select("file", "status"), [(f"file:{f}", "unpacked") for f in files]
    )
    # Spark's built-in file source launches one task per file to send its status to the driver.
    jobs = filter(
        None, map(tracker.getJobInfo, range(marker_job_id + 1, run_marker_job()))
    )
    stages = filter(
        None, (tracker.getStageInfo(n) for job in jobs for n in job.stageIds)
    )
    assert max(stage.numTasks for stage in stages) < len(files)


@pytest.mark.parametrize("pace", [Pace(files_per_batch=2), Pace(bytes_per_batch=250)])
def test_zip_batches_are_oldest_first_and_preserved_after_failure(
    spark, tmp_path, out, pace
):
    folder = tmp_path / "zips"
    for log_id, mtime_offset in [(3, 0), (2, 1), (1, 100)]:
        assert (
            250 / 3 < write_zip(folder, log_id, mtime_offset).stat().st_size < 250 / 2
        )
    with dies_writing("/arrivals"):
        text_logs.unpack_zip_folder(spark, str(folder), out, pace)
    write_zip(folder, 4, -100, Random(0).randbytes(1000))
    assert text_logs.unpack_zip_folder(spark, str(folder), out, pace).count() == 4

    success_markers = sorted(Path(out).glob("_zip_folder/arrivals/*/_SUCCESS"))
    batches = [
        rows_of(spark.read.parquet(str(marker.parent)).select("log_id"))
        for marker in success_markers
    ]
    assert batches == [[(2,), (3,)], [(1,)], [(4,)]]


def expected_tree_files(zips: dict[int, tuple]) -> dict[str, bytes]:
    return {
        f"{bucket_folder(n)}/{name}": text
        for n in zips
        for name, text in zips[n][1].items()
    }
