"""Tests for match service ingestion and the CLI, using a local mirror of the service."""

import io
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark import TaskContext

from matchvault import cli
from matchvault.operators.totals import MEDIC_TOTALS
from matchvault.operators.validation import fetch_outcomes
from matchvault.plans.ingest import run_cycle, run_refill
from matchvault.sources.service import RateLimitedClient, LiveService, Poller
from matchvault.storage.text_tree import TextLogTree
from matchvault.storage.warehouse import Warehouse
from matchvault.streaming.runner import Pace
from tests.builders import (
    timestamp_at,
    make_listing,
    make_match,
    make_medic,
    write_tables,
    make_zip,
)
from tests.comparing import read_tree_files, rows_of
from tests.failures import dies_writing


@pytest.fixture
def mirror(tmp_path: Path) -> Path:
    """Four settled matches: 1 is valid, 2 is a JSON error, 3 an HTML error, 4 has no response."""
    files = {
        "listing.json": make_listing((4, 0)).encode(),
        "api/v1/log/1": make_match(
            {"a": make_medic(101)}, names={"a": "Ünder"}
        ).encode(),
        "api/v1/log/2": b'{"success": false}',
        "api/v1/log/3": b"<html>\xff",
        "logs/log_1.log.zip": make_zip(("log_1.log", b"text")),
    }
    for path, content in files.items():
        file = tmp_path / "mirror" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return tmp_path / "mirror"


def wait_until(condition: Callable[[], object], timeout_seconds: int = 180) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_fetches_each_id_in_range_once(spark, mirror):
    service = LiveService(spark, mirror.as_uri(), None)
    responses = service.responses(1, 4)
    (mirror / "api/v1/log/4").write_text("{}")
    outcomes = fetch_outcomes(responses).drop("body_sha256")
    assert rows_of(outcomes) == [
        (1, "json"),
        (2, "json"),
        (3, "not_json"),
        (4, "unanswered"),
    ]
    assert service.responses(9, 3).isEmpty()


def test_rate_limit_applies_across_all_tasks(spark, mirror):
    service = LiveService(spark, mirror.as_uri(), documents_per_second=20, tasks=4)
    fetch_times = sorted(
        row["fetched_at"] for row in service.responses(1, 44).collect()
    )
    assert (fetch_times[-1] - fetch_times[0]).total_seconds() > 1.9


def test_client_returns_http_error_bodies_and_retries_connection_errors(monkeypatch):
    requested_ids = []

    def failing_urlopen(url: str, timeout: float):
        requested_ids.append(url[-1])
        if requested_ids == ["5", "5"]:
            raise urllib.error.HTTPError(
                url, 404, "", {}, io.BytesIO(b'{"success": false}')
            )
        raise urllib.error.URLError("no route")

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    client = RateLimitedClient("https://service.invalid/")
    assert client.get("api/v1/log/5") == (404, b'{"success": false}')
    assert client.get("api/v1/log/6") == (None, None)
    assert requested_ids == ["5", "5", "6", "6", "6"]


def test_failed_cycle_preserves_completed_steps(spark, mirror, out):
    service = LiveService(spark, mirror.as_uri(), 128, None, seconds_per_step=2 / 128)
    assert list(service.steps(1, 5)) == [(1, 2), (3, 4), (5, 5)]
    warehouse = Warehouse(spark, out)
    tree = TextLogTree(spark, f"{out}/text_logs")
    warehouse.catch_up()
    (mirror / "api/v1/log/4").write_text("{}")
    with dies_writing("medic_stats"):
        run_cycle(service, warehouse, tree)
    assert rows_of(warehouse.archive.ids()) == [(1,), (2,)]


def test_failed_requests_do_not_block_later_ids_and_are_refetched(spark, mirror, out):
    service = LiveService(spark, mirror.as_uri(), None, None)
    warehouse = Warehouse(spark, out)
    tree = TextLogTree(spark, f"{out}/text_logs")
    (mirror / "listing.json").write_text(make_listing((5, 0)))
    (mirror / "api/v1/log/5").write_text("{}")
    # Simulate a connection failure by putting a directory in place of the response file.
    (mirror / "api/v1/log/4").mkdir()
    (mirror / "logs/log_2.log.zip").mkdir()
    run_cycle(service, warehouse, tree)
    assert rows_of(warehouse.archive.ids()) == [(1,), (2,), (5,)]

    (mirror / "api/v1/log/4").rmdir()
    (mirror / "api/v1/log/4").write_text(make_match({"a": make_medic()}))
    (mirror / "logs/log_4.log.zip").write_bytes(make_zip(("log_4.log", b"late")))
    for _ in range(2):
        report = run_refill(service, warehouse, tree).select(
            "log_id", "status", "medic_games"
        )
        assert rows_of(report) == [(3, "rejected", None), (4, "stored", 2)]
        assert rows_of(warehouse.totals.read(MEDIC_TOTALS).select("games")) == [(2,)]
        assert sorted(read_tree_files(f"{out}/text_logs").values()) == [
            b"late",
            b"text",
        ]


def test_listings_are_fetched_by_parallel_tasks(spark, mirror, out):
    def poll(poll_id: int) -> tuple:
        task = TaskContext.get()
        return poll_id, polled_at, task and f"task {task.partitionId()}"

    polled_at, batches = timestamp_at(0), []
    service = LiveService(spark, mirror.as_uri(), tasks=4)
    polls_df = service.listing_stream(
        Poller(lambda completed: min(300, 500 - completed), poll)
    )
    query = Pace(0).start(
        polls_df, lambda batch_df, _: batches.append(batch_df.collect()), out
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    for rows, poll_ids in zip(batches, [range(300), range(300, 500)], strict=True):
        assert sorted(row[:2] for row in rows) == [
            (poll_id, polled_at) for poll_id in poll_ids
        ]
        assert {row.body for row in rows} == {
            f"task {partition_id}" for partition_id in range(4)
        }


def test_poll_backlog_is_fully_processed_in_few_batches(spark, mirror, out):
    polled_at, batches = timestamp_at(0), []
    poller = Poller(
        lambda completed: min(10, 4020 - completed),
        lambda n: (n, polled_at, ""),
        backlog=4000,
    )
    polls_df = LiveService(spark, mirror.as_uri()).listing_stream(poller)
    query = Pace(0).start(
        polls_df, lambda batch_df, _: batches.append(batch_df.collect()), out
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row.poll_id for rows in batches for row in sorted(rows)] == list(
        range(4020)
    )
    # Once the backlog is cleared, each batch contains only the polls that are due.
    assert list(map(len, batches)) == [10, 40, 200, 1000, 1000, 1000, 750, 10, 10]


@pytest.fixture
def run(spark, capsys) -> Callable[..., str]:
    """Return a function that runs a CLI command and returns its stdout."""

    def run_command(*args: str) -> str:
        cli.main(args, spark)
        return capsys.readouterr().out

    return run_command


def test_cli_resumes_after_load_and_retries(spark, run, mirror, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in", logs_raw=[(2, make_match(), timestamp_at(0))]
    )
    common_args = (
        "--service",
        mirror.as_uri(),
        "--warehouse",
        out,
        "--text-logs",
        f"{out}/text",
    )
    run("load", "--warehouse", out, f"{input_dir}/logs_raw.parquet")
    assert "stored" not in run("cycle", *common_args)

    (mirror / "api/v1/log/3").write_text(make_match({"a": make_medic()}))
    (mirror / "logs/log_3.log.zip").write_bytes(make_zip(("log_3.log", b"late")))
    assert "1 files recovered" in run("retry", *common_args, "--per-second", "0")
    warehouse = Warehouse(spark, out)
    assert rows_of(warehouse.archive.ids()) == [(2,), (3,)]
    assert rows_of(warehouse.quarantine.read().select("log_id")) == [(4,), (4,)]
    assert warehouse.totals.read(MEDIC_TOTALS).count() == 1


def test_cli_end_to_end(spark, run, mirror, tmp_path, out):
    service_args = ("--service", mirror.as_uri())
    warehouse_args = ("--warehouse", out)
    assert "stored" in run(
        "cycle", *service_args, *warehouse_args, "--text-logs", f"{out}/text"
    )
    run("refresh", *warehouse_args)
    assert "Ünder" in run("sql", *warehouse_args, "SELECT name FROM ranked_medic_stats")

    input_dir = write_tables(
        tmp_path / "in",
        log_revisions=[(1, 1, timestamp_at(0), None)],
        vanity_updates=[("a", "the-address", timestamp_at(0))],
        player_lookups=[(1, ["a"])],
    )
    run("sightings", *warehouse_args, f"{input_dir}/vanity_updates.parquet")
    assert "the-address" in run("sql", *warehouse_args, "SELECT url FROM vanity_urls")
    report = run("players", *warehouse_args, f"{input_dir}/player_lookups.parquet")
    assert "25.2500000000000000000" in report
    assert "log_1.log" in run("search", "--text-logs", f"{out}/text", "EX")
    (mirror / "api/v1/log/3").write_text("{}")
    assert "stored" not in run(
        "refill", *service_args, *warehouse_args, "--text-logs", f"{out}/text"
    )

    run("revise", *warehouse_args, f"{input_dir}/log_revisions.parquet")
    assert "archive/revisions" in run("compact", *warehouse_args)
    run(
        "sql", *warehouse_args, "SELECT log_id FROM logs_raw", "--save", f"{out}/result"
    )
    assert rows_of(spark.read.parquet(f"{out}/result")) == [(2,)]

    assert "1 files" in run(
        "backfill", "1", "2", *service_args, "--text-logs", f"{out}/again"
    )
    assert read_tree_files(f"{out}/again") == read_tree_files(f"{out}/text")
