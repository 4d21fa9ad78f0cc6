"""Tests for incremental snapshot refresh and the snapshot change feed."""

import pytest

from matchvault.operators import snapshots
from matchvault.operators.totals import ALIAS_TOTALS, MEDIC_TOTALS
from matchvault.plans.upkeep import snapshot_change_refresh
from matchvault.sources.tables import read_table
from matchvault.storage.snapshots import SNAPSHOT_NAMES
from matchvault.storage.warehouse import Warehouse
from tests.builders import make_archive_df
from tests.changing import (
    list_all_paths,
    append,
    compact_and_expire,
    make_single_medic_match,
    revise,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.failures import dies_writing

REFERENCE_QUERIES = (
    "preferred_names",
    "medic_leaderboard",
    "medic_aliases",
    "global_totals",
)


@pytest.fixture
def warehouse(spark, out) -> Warehouse:
    bodies = (
        make_single_medic_match("a", 300, "ann"),
        make_single_medic_match("b", 200, "bo"),
        make_single_medic_match("c", 1, "cy"),
    )
    warehouse = Warehouse(
        spark, out, make_archive_df(spark, *bodies), [MEDIC_TOTALS, ALIAS_TOTALS]
    )
    warehouse.refresh_snapshots()
    return warehouse


@pytest.fixture
def renamed(warehouse, monkeypatch) -> list[set[str]]:
    """Record the ids of the players whose aliases each subsequent refresh reads."""
    original_preferred_names = snapshots.preferred_names
    ids_per_refresh = []

    def spy_preferred_names(aliases):
        ids_per_refresh.append({row.steam_id for row in aliases.collect()})
        return original_preferred_names(aliases)

    monkeypatch.setattr(snapshots, "preferred_names", spy_preferred_names)
    return ids_per_refresh


def leaderboard_rows(warehouse: Warehouse) -> list[tuple]:
    leaderboard_df = warehouse.snapshots.read()["ranked_medic_stats"]
    return rows_of(leaderboard_df.select("name", "drops", "drops_rank"))


def test_incremental_refresh_matches_full_refresh_and_reports_changes(
    spark, odd_dir, changed_dir, out
):
    changes_df = snapshot_change_refresh(spark, odd_dir, out)
    assert_matches_sql(changes_df, "snapshot_change_refresh", odd_dir)
    warehouse = Warehouse(spark, out, kept=[MEDIC_TOTALS, ALIAS_TOTALS])
    for name, query_name in zip(SNAPSHOT_NAMES, REFERENCE_QUERIES):
        assert_matches_sql(warehouse.snapshots.read()[name], query_name, changed_dir)
    warehouse.revise(read_table(spark, odd_dir, "log_revisions"))
    paths_before = list_all_paths(out)
    warehouse.refresh_snapshots()
    assert (
        list_all_paths(out) == paths_before
        and warehouse.snapshots.changes(since=2).isEmpty()
    )


def test_changes_survive_failed_refresh_and_compaction(warehouse, renamed):
    append(
        warehouse,
        {
            4: make_single_medic_match("b", 150, "zed"),
            5: make_single_medic_match("d", 999, "di"),
        },
    )
    with dies_writing("/global_stats"):
        warehouse.refresh_snapshots()
    assert leaderboard_rows(warehouse) == [("ann", 300, 1), ("bo", 200, 2)]

    revise(
        warehouse,
        {3: make_single_medic_match("c", 1, "cy", title="changes no total"), 5: None},
    )
    compact_and_expire(warehouse)
    warehouse.refresh_snapshots()
    assert renamed == [{"b", "d"}, {"b"}]
    assert leaderboard_rows(warehouse) == [("ann", 300, 2), ("zed", 350, 1)]
    changes_df = warehouse.snapshots.changes(since=0).where(
        "field IN ('name', 'drops_rank')"
    )
    assert rows_of(changes_df.drop("alias")) == [
        ("ranked_medic_stats", "a", "drops_rank", "updated", "1", "2"),
        ("ranked_medic_stats", "b", "drops_rank", "updated", "2", "1"),
        ("ranked_medic_stats", "b", "name", "updated", "bo", "zed"),
        ("user_names", "b", "name", "updated", "bo", "zed"),
    ]


def test_overflowed_medic_keeps_rank_until_all_matches_are_deleted(warehouse):
    append(warehouse, {4: make_single_medic_match("b", 2**63 - 1, "bo")})
    warehouse.refresh_snapshots()
    append(warehouse, {5: make_single_medic_match("c", 400, "cy")})
    warehouse.refresh_snapshots()
    assert leaderboard_rows(warehouse) == [
        ("ann", 300, 3),
        ("bo", None, 1),
        ("cy", 401, 2),
    ]

    revise(warehouse, dict.fromkeys(range(1, 6)))
    warehouse.refresh_snapshots()
    assert list(map(rows_of, warehouse.snapshots.read().values())) == [
        [],
        [],
        [],
        [(None,) * 4],
    ]
