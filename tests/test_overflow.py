"""Sums that overflow 64 bits are reported and do not corrupt other values."""

from collections import Counter, defaultdict

import pytest

from matchvault.plans import analysts, models, reports, snapshots
from matchvault.plans.overflow import overflow_report, totals_overflow_report
from matchvault.sources.tables import table_path
from matchvault.storage.warehouse import Warehouse
from matchvault.streaming.activity import stream_daily_map_activity
from matchvault.streaming.totals import stream_leaderboard
from tests.builders import (
    timestamp_at,
    make_match,
    make_medic,
    read_table_rows,
    write_tables,
)
from tests.changing import list_all_paths, make_single_medic_match
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_reference_sql,
)
from tests.test_warehouse import first_accepted

MOST, LEAST = 2**63 - 1, -(2**63)


def brute_force(data_dir: str) -> list[tuple]:
    contributions = defaultdict(Counter)

    def add_contributions(key: tuple, log_id: int, **amounts: int | None) -> None:
        for metric, amount in amounts.items():
            contributions[*key, metric][log_id] += amount or 0

    for log_id, player, drops, heals, ubers, duration in run_reference_sql(
        "medic_facts", data_dir
    ):
        add_contributions(
            ("medic_totals", player, ""),
            log_id,
            drops=drops,
            ubers=ubers,
            medic_time=duration,
            heals=heals,
        )
        add_contributions(
            ("global_totals", "", ""),
            log_id,
            drops=drops,
            ubers=ubers,
            medic_time=duration,
        )
    for log_id, player, name, duration in run_reference_sql("name_uses", data_dir):
        add_contributions(("alias_totals", player, name), log_id, use_time=duration)
    for log_id, map_name, red, blue, *_, duration in run_reference_sql(
        "match_facts", data_dir
    ):
        if map_name:
            add_contributions(
                ("map_totals", map_name, ""),
                log_id,
                red_score=red,
                blue_score=blue,
                play_time=duration,
            )
    overflow_rows = []
    for key, by_match in contributions.items():
        total = remaining = sum(by_match.values())
        sign = 1 if total > 0 else -1
        for log_id in sorted(
            by_match, key=lambda n: (sign * by_match[n], n), reverse=True
        ):
            if remaining <= MOST if total > 0 else remaining >= LEAST:
                break
            overflow_rows.append((*key, total, log_id, by_match[log_id]))
            remaining -= by_match[log_id]
    return overflow_rows


def test_overflow_report_matches_brute_force_and_is_read_only(
    spark, data_dir, out, tmp_path
):
    archived = read_table_rows(data_dir, "logs_raw")
    responses = read_table_rows(data_dir, "glitch_responses")
    new_ids = {row[0] for row in responses} - {row[0] for row in archived}
    final_dir = write_tables(
        tmp_path / "final", logs_raw=archived + first_accepted(responses, new_ids)
    )
    expected = brute_force(final_dir)
    assert (
        len({row[0] for row in expected}) == 4 and min(row[4] for row in expected) < 0
    )
    assert_same_rows(totals_overflow_report(spark, data_dir, out), expected)
    paths_before = list_all_paths(out)
    report = overflow_report(spark, out)
    assert report.count() == len(expected) and list_all_paths(out) == paths_before
    assert [dtype for _, dtype in report.dtypes[4:]] == [
        "decimal(38,0)",
        "bigint",
        "decimal(38,0)",
    ]


def test_sum_at_bigint_limit_is_not_reported(spark, tmp_path):
    bodies = [
        make_single_medic_match("a", MOST - 1, length=LEAST),
        make_single_medic_match("a", 1, length=0),
    ]
    input_dir = write_tables(
        tmp_path, logs_raw=[(n, body, timestamp_at(0)) for n, body in enumerate(bodies)]
    )
    assert overflow_report(spark, input_dir).isEmpty()


@pytest.mark.parametrize("source", ["folder", "warehouse"])
def test_overflow_preserves_medic_rank_and_other_sums(spark, tmp_path, out, source):
    drops = [("a", MOST), ("a", 200), ("b", 107), ("c", MOST), ("d", MOST - 1)]
    rows = [
        (n, make_single_medic_match(*medic_drops), timestamp_at(0))
        for n, medic_drops in enumerate(drops)
    ]
    input_dir = write_tables(tmp_path / "in", logs_raw=rows)
    expected_ranks = [("a", None, 1), ("b", 107, 4), ("c", MOST, 2), ("d", MOST - 1, 3)]
    if source == "warehouse":
        warehouse = Warehouse(spark, out, table_path(input_dir, "logs_raw"))
        warehouse.refresh_snapshots()
        input_dir, source_leaderboard = (
            out,
            warehouse.snapshots.read()["ranked_medic_stats"],
        )
    else:
        source_leaderboard = stream_leaderboard(spark, input_dir)
    jobs = snapshots.medic_leaderboard, reports.player_profiles
    for leaderboard in [*(job(spark, input_dir) for job in jobs), source_leaderboard]:
        assert (
            rows_of(leaderboard.select("steam_id", "drops", "drops_rank"))
            == expected_ranks
        )
        assert "decimal" not in leaderboard.schema.simpleString()
    assert rows_of(snapshots.global_totals(spark, input_dir)) == [(None, 20, 5, 3000)]


@pytest.fixture(scope="module")
def glitched_dir(tmp_path_factory) -> str:
    """Synthetic 1v1 matches with corrupt counters. Sums for "c" overflow, then return to range."""

    def make_duel(
        red: str, blue: str, drops: int, ubers: int, length: int = MOST
    ) -> str:
        players = {
            red: make_medic(drops, ubers, MOST),
            blue: make_medic(drops, ubers, LEAST, "Blue"),
        }
        teams = {"Red": {"score": drops % 2 * 2}, "Blue": {"score": 1}}
        return make_match(
            players, length=length, teams=teams, names={red: red, blue: blue}
        )

    bodies = [
        *[make_duel("a", "b", drops, MOST) for drops in (MOST, MOST - 1, 3, 4)],
        *[make_duel("c", "d", drops, 5) for drops in (MOST, 500, LEAST)],
        *[make_duel("e", "f", LEAST, 2) for _ in range(2)],
        *[make_duel("b", "g", drops, 7, 600) for drops in range(1, 13)],
    ]
    return write_tables(
        tmp_path_factory.mktemp("glitched"),
        logs_raw=[(40_001 * n, body, timestamp_at(n)) for n, body in enumerate(bodies)],
        log_revisions=[
            (1, 0, timestamp_at(0), bodies[1]),
            (2, 160_004, timestamp_at(0), None),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.medic_totals_capped,
        reports.medic_totals_drift,
        reports.monthly_medic_leaderboard,
        reports.medic_head_to_head,
        reports.medic_form,
        reports.map_balance_report,
        reports.class_report_by_map,
        stream_daily_map_activity,
    ],
)
def test_reports_match_reference_sql_with_corrupt_counters(spark, glitched_dir, job):
    report = job(spark, glitched_dir)
    assert_matches_sql(report, job.__name__.removeprefix("stream_"), glitched_dir)
    assert "decimal" not in report.schema.simpleString()


def test_medic_map_report_computes_rates_when_sums_overflow(spark, glitched_dir):
    report = analysts.sql_medic_map_report(spark, glitched_dir).where(
        "steam_id IN ('a', 'c')"
    )
    expected = [("a", None, None, 0.5), ("c", 499, 15, 499 / 15)]
    assert_same_rows(report.select("steam_id", "drops", "ubers", "dpu"), expected)


@pytest.mark.parametrize(
    "job",
    [
        models.match_winner_model,
        models.expected_drops_model,
        models.medic_style_clusters,
    ],
)
def test_models_tolerate_corrupt_counters(spark, glitched_dir, job):
    scored_df = job(spark, glitched_dir)
    assert scored_df.collect() and "decimal" not in scored_df.schema.simpleString()
