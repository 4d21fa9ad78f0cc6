"""Lookups on stored totals skip most rows and return the same results as a full table scan."""

import pytest

from matchvault.operators import joins, key_sets
from matchvault.operators.key_sets import KeySet
from matchvault.operators.ordering import contenders
from matchvault.operators.totals import MEDIC_TOTALS
from matchvault.plans import reports
from matchvault.plans.upkeep import warehouse_top_lists, warehouse_totals_lookup
from matchvault.storage.totals import StoredTotals
from tests.builders import make_archive_df, make_df
from tests.changing import make_single_medic_match
from tests.comparing import assert_matches_sql, rows_of
from tests.measuring import count_scanned_rows

NUM_MEDICS = 80_000
GAMES = {f"p{n}": 100 if n % 1000 == 0 else 1 + n % 3 for n in range(NUM_MEDICS)}
# Expected game counts after an uncompacted delta batch, which also deletes p3's only match.
GAMES_AFTER_UPDATE = {
    key: n
    for key, n in (GAMES | {"p1000": 99, "p5": 100, "new": 1}).items()
    if key != "p3"
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> StoredTotals:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    totals = StoredTotals(
        session, str(tmp_path_factory.mktemp("totals")), [MEDIC_TOTALS]
    )
    games_expr = "IF(id % 1000 = 0, 100, 1 + id % 3)"
    sum_exprs = [
        f"CAST({games_expr} AS decimal(38,0)) AS {name}"
        for name in MEDIC_TOTALS.unchecked
    ]
    medics_df = session.range(NUM_MEDICS).selectExpr(
        "'p' || id AS steam_id", f"{games_expr} AS games", *sum_exprs
    )
    totals.tables[MEDIC_TOTALS].append(medics_df, 0)
    totals.tables[MEDIC_TOTALS].compact()
    added_df = make_archive_df(
        session, make_single_medic_match("new"), *[make_single_medic_match("p5")] * 97
    )
    totals.add(
        1,
        added_df,
        make_archive_df(
            session, make_single_medic_match("p1000"), make_single_medic_match("p3")
        ),
    )
    return totals


def players(totals: StoredTotals, *steam_ids: str | None) -> KeySet:
    session = totals.tables[MEDIC_TOTALS].spark
    return KeySet.of(
        make_df(session, [(steam_id,) for steam_id in steam_ids], "steam_id string"),
        "steam_id",
    )


def test_lookup_matches_reference_sql(spark, odd_dir):
    assert_matches_sql(
        warehouse_totals_lookup(spark, odd_dir), "warehouse_totals_lookup", odd_dir
    )


def test_key_lookup_prunes_files_before_merging_deltas(stored):
    # These keys span the whole key range, so only Bloom filters can prune the files in between.
    lookup_keys = ["new", "p0", "p3", "p5", "p9999", "q"]
    result_df = stored.find(MEDIC_TOTALS, players(stored, *lookup_keys, None)).select(
        "steam_id", "games"
    )
    assert rows_of(result_df) == [
        (key, GAMES_AFTER_UPDATE[key])
        for key in lookup_keys
        if key in GAMES_AFTER_UPDATE
    ]
    assert count_scanned_rows(result_df) < 0.3 * NUM_MEDICS


def test_range_lookup_skips_keys_with_few_matches(stored):
    result_df = stored.find(MEDIC_TOTALS, ranges={"drops": (100, None)}).select(
        "steam_id"
    )
    assert rows_of(result_df) == sorted(
        (key,) for key, games in GAMES_AFTER_UPDATE.items() if games >= 100
    )
    assert count_scanned_rows(result_df) < 0.3 * NUM_MEDICS


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_join_fallback_for_large_key_sets_returns_same_result(
    stored, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    by_key_df = stored.find(
        MEDIC_TOTALS, players(stored, "p3", "p4", "p5"), {"games": (None, 99)}
    )
    assert rows_of(by_key_df.select("steam_id", "games")) == [("p4", 2)]
    by_range_df = stored.find(MEDIC_TOTALS, ranges={"games": (4, 99)})
    assert rows_of(by_range_df.select("steam_id", "games")) == [("p1000", 99)]


def test_empty_key_set_returns_no_rows(stored):
    assert stored.find(MEDIC_TOTALS, players(stored)).isEmpty()


def test_top_lists_match_reference_sql(spark, odd_dir, changed_dir, out):
    assert_matches_sql(
        warehouse_top_lists(spark, odd_dir, out), "warehouse_top_lists", odd_dir
    )
    for job in (reports.top_medics, reports.top_aliases, reports.top_maps):
        assert_matches_sql(job(spark, out), job.__name__, changed_dir)


@pytest.mark.parametrize(
    "offset, size, most_read", [(0, 10, 0.3), (70, 11, 0.3), (75, 10, 1.1)]
)
def test_pagination_scans_low_count_rows_only_when_needed(
    stored, offset, size, most_read
):
    candidates_df = stored.leading(MEDIC_TOTALS, ["drops"], offset + size)["drops"]
    page_df = MEDIC_TOTALS.page(candidates_df, "drops", size, offset).select(
        "place", "steam_id", "drops"
    )
    ranked_keys = enumerate(
        sorted(GAMES_AFTER_UPDATE, key=lambda key: (-GAMES_AFTER_UPDATE[key], key)), 1
    )
    assert (
        rows_of(page_df)
        == [(rank, key, GAMES_AFTER_UPDATE[key]) for rank, key in ranked_keys][offset:][
            :size
        ]
    )
    assert count_scanned_rows(page_df) < most_read * NUM_MEDICS


def test_top_n_candidates_include_low_count_rows_and_ties(spark):
    rows = [
        ("a", 900, 0.5),
        ("b", 70, 0.25),
        ("c", 300, None),
        ("d", 1, 9.0),
        ("e", 2, 0.25),
    ]
    df = make_df(
        spark, [*rows, ("f", 20, 0.1)], "key string, games bigint, rate double"
    )
    candidates_df = contenders(df, "rate", 2, "games")
    assert [key for key, *_ in rows_of(candidates_df)] == ["a", "b", "d", "e"]
    assert contenders(df, "rate", 6, "games").count() == 6
