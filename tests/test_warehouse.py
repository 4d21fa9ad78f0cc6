"""Tests for backfilling warehouse gaps and serving lookups and reports from stored tables."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from pathlib import Path

import pytest

from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS
from matchvault.plans import facts, ingest, lookups, reports, requests, snapshots
from matchvault.sources.tables import read_table
from matchvault.storage import holdings
from matchvault.storage.warehouse import Warehouse
from tests.brute_force import bucket_folder, latest_good_zips, rejection_reason
from tests.builders import (
    timestamp_at,
    make_df,
    make_match,
    make_medic,
    read_table_rows,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_tree_files,
    rows_of,
    run_reference_sql,
)
from tests.failures import dies_writing
from tests.test_plans import get_executed_plan


def first_accepted(responses: list[tuple], log_ids: set[int]) -> list[tuple]:
    """Return the earliest accepted response for each given log ID, as archive rows."""
    latest_first = sorted(responses, key=lambda response: response[1], reverse=True)
    accepted = [
        (n, body, fetched_at)
        for n, fetched_at, _, body in latest_first
        if not rejection_reason(body)
    ]
    return list({row[0]: row for row in accepted if row[0] in log_ids}.values())


def test_gap_refill_matches_brute_force(spark, data_dir, out, tmp_path):
    archived = read_table_rows(data_dir, "logs_raw")
    responses = read_table_rows(data_dir, "gap_responses")
    archived_ids = {row[0] for row in archived}
    gap_ids = {
        row[0] for row in responses if 0 < row[0] < max(archived_ids)
    } - archived_ids
    backfilled = first_accepted(responses, gap_ids)
    final_dir = write_tables(tmp_path / "final", logs_raw=archived + backfilled)

    def sum_key_counts_per_match(fact_rows: list[tuple]) -> Counter:
        key_counts = Counter(row[1:] for row in fact_rows)
        sums = Counter()
        for row in fact_rows:
            sums[row[0]] += key_counts[row[1:]]
        return sums

    counts = [
        sum_key_counts_per_match(
            [row[:2] for row in run_reference_sql("medic_facts", final_dir)]
        ),
        sum_key_counts_per_match(
            [row[:3] for row in run_reference_sql("name_uses", final_dir)]
        ),
        sum_key_counts_per_match(
            [row[:2] for row in run_reference_sql("match_facts", final_dir) if row[1]]
        ),
    ]
    zips = latest_good_zips(read_table_rows(data_dir, "gap_zips"))
    files = {n: zips[n][1] if n in zips else {} for n, _, _ in backfilled}
    log_id_by_path = {
        (bucket_folder(n), name): n for n in sorted(files) for name in files[n]
    }
    expected_stored = []
    for n, _, fetched_at in backfilled:
        displaced_count = sum(
            log_id_by_path[bucket_folder(n), name] > n for name in files[n]
        )
        expected_stored.append(
            (
                n,
                "stored",
                fetched_at,
                len(files[n]),
                displaced_count,
                *[c[n] for c in counts],
            )
        )
    ids_with_body = {row[0] for row in responses if row[3] is not None}
    unfilled_ids = gap_ids - files.keys()
    expected_unfilled = [
        (n, "rejected" if n in ids_with_body else "unanswered", *[None] * 6)
        for n in unfilled_ids
    ]

    with dies_writing("archive/matches"):
        ingest.archive_gap_refill(spark, data_dir, out)
    with dies_writing("/map_stats"):
        ingest.archive_gap_refill(spark, data_dir, out)
    for _ in range(2):
        assert_same_rows(
            ingest.archive_gap_refill(spark, data_dir, out),
            expected_stored + expected_unfilled,
        )
    assert_same_rows(holdings.read_matches(spark, out), archived + backfilled)
    for totals_spec, name in (
        (MEDIC_TOTALS, "medic"),
        (ALIAS_TOTALS, "alias"),
        (MAP_TOTALS, "map"),
    ):
        assert_matches_sql(
            Warehouse(spark, out).totals.read(totals_spec), f"{name}_totals", final_dir
        )
    expected_contents = [
        content for members in files.values() for content in members.values()
    ]
    assert sorted(read_tree_files(f"{out}/text_logs").values()) == sorted(
        expected_contents
    )


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Build a warehouse by running an archive cycle, a vanity URL merge and a snapshot refresh."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    requests.warehouse_player_report(spark, odd_dir, root)
    return root


@pytest.fixture(scope="module")
def final_dir(odd_dir, tmp_path_factory) -> str:
    """Write the expected state of `warehouse_dir` as input tables."""
    pending_ids = {row[0] for row in run_reference_sql("pending_ids", odd_dir)}
    return write_tables(
        tmp_path_factory.mktemp("final"),
        logs_raw=read_table_rows(odd_dir, "logs_raw")
        + first_accepted(read_table_rows(odd_dir, "log_responses"), pending_ids),
        vanity_urls=run_reference_sql("current_addresses", odd_dir),
        player_lookups=read_table_rows(odd_dir, "player_lookups"),
    )


def exact_rate(amount: int, divisor: int) -> Decimal:
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        return (Decimal(amount) / divisor if divisor else Decimal(0)).quantize(
            Decimal("1e-19")
        )


def test_player_report_matches_brute_force_and_is_read_only(
    spark, warehouse_dir, final_dir
):
    shared_matches = defaultdict(list)
    for lookup_id, log_id in run_reference_sql("matches_with_players", final_dir):
        shared_matches[lookup_id].append(log_id)
    names = dict(run_reference_sql("preferred_names", final_dir))
    urls = {row[0]: row[1] for row in read_table_rows(final_dir, "vanity_urls")}
    ranks = {
        row[0]: row[9] for row in run_reference_sql("medic_leaderboard", final_dir)
    }
    totals = {
        player: (
            games,
            drops,
            *[exact_rate(drops, divisor) for divisor in (ubers, playtime, games)],
        )
        for player, games, _, drops, ubers, playtime, *_ in run_reference_sql(
            "medic_totals", final_dir
        )
    }
    expected = [
        (n, p, len(shared_matches[n]), max(shared_matches[n], default=None))
        + (names.get(p), urls.get(p), ranks.get(p), *totals.get(p, [None] * 5))
        for n, players in read_table_rows(final_dir, "player_lookups")
        for p in set(players or []) - {None}
    ]
    paths_before = set(Path(warehouse_dir).rglob("*"))
    requests_df = read_table(spark, final_dir, "player_lookups")
    assert_same_rows(
        requests.player_report(spark, warehouse_dir, requests_df), expected
    )
    assert set(Path(warehouse_dir).rglob("*")) == paths_before


@pytest.mark.parametrize(
    "job",
    [
        lookups.matches_with_players,
        lookups.matches_with_medics,
        lookups.medic_range_lookup,
    ],
    ids=lambda job: job.__name__,
)
def test_lookups_find_matches_stored_by_archive_cycle(
    spark, warehouse_dir, final_dir, job
):
    requests_df = read_table(spark, final_dir, "player_lookups")
    assert_matches_sql(
        job(spark, warehouse_dir, requests=requests_df), job.__name__, final_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.top_maps,
        reports.player_profiles,
        snapshots.medic_aliases,
        snapshots.medic_leaderboard,
        lookups.matches_on_map,
        lookups.matches_by_success,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_can_read_from_warehouse(spark, warehouse_dir, final_dir, job):
    assert_matches_sql(job(spark, warehouse_dir), job.__name__, final_dir)


def test_stored_index_and_totals_are_read_without_parsing(spark, warehouse_dir):
    index_df = holdings.read_index(spark, warehouse_dir)
    for df in (index_df, holdings.read_totals(spark, warehouse_dir, MEDIC_TOTALS)):
        assert "from_json" not in get_executed_plan(
            df
        ) and "body" not in get_executed_plan(df)


def test_index_reflects_revisions(spark, out):
    base_df = make_df(
        spark,
        [(n, make_match({"a": make_medic()}), timestamp_at(0)) for n in (1, 2)],
        "logs_raw",
    )
    archive = Warehouse(spark, out, base_df).archive
    revisions = [
        (1, 1, timestamp_at(0), None),
        (2, 2, timestamp_at(0), make_match({"b": {}})),
    ]
    archive.revise(make_df(spark, revisions, "log_revisions"))
    for _ in range(2):
        assert rows_of(archive.index()) == [(2, "true", "cp_mill", ["b"], [])]
        archive.compact()


def test_jobs_can_read_from_typed_table_and_index(spark, odd_dir, out):
    facts.document_parse(spark, odd_dir, out)
    lookups.match_index(spark, out, out)
    requests_df = read_table(spark, odd_dir, "player_lookups")
    players_df = requests_df.selectExpr("explode(steam_ids) AS steam_id")
    history_df = lookups.player_stat_history(spark, out, players=players_df)
    assert "from_json" not in get_executed_plan(history_df)
    assert_matches_sql(history_df, "player_stat_history", odd_dir)
    matches_df = lookups.matches_with_medics(spark, out, requests_df)
    assert_matches_sql(matches_df, "matches_with_medics", odd_dir)
