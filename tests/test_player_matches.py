"""Tests for the player-to-match index and the lookups that use it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchvault.operators.key_sets import KeySet
from matchvault.plans import lookups
from matchvault.plans.upkeep import player_match_index, warehouse_player_history
from matchvault.sources.tables import read_table
from matchvault.storage import player_matches
from matchvault.storage.warehouse import Warehouse
from tests.builders import (
    account,
    timestamp_at,
    make_df,
    make_match,
    make_medic,
    old_key,
)
from tests.changing import append, compact_and_expire, make_single_medic_match, revise
from tests.comparing import assert_matches_sql, rows_of
from tests.failures import dies_writing
from tests.measuring import count_parsed_documents


@pytest.fixture(scope="module")
def indexed_dir(spark, odd_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("indexed"))
    player_match_index(spark, odd_dir, root)
    return root


@pytest.fixture
def crowd(spark, out) -> Warehouse:
    """A loaded warehouse with 50 players, two matches per player and a bucket width of 10."""
    matches = [
        (n, make_single_medic_match(old_key(n % 50), drops=n + 1), timestamp_at(0))
        for n in range(100)
    ]
    warehouse = Warehouse(
        spark, out, make_df(spark, matches, "logs_raw"), kept=(), bucket_width=10
    )
    warehouse.archive.load_base()
    return warehouse


def test_index_matches_reference_sql(spark, indexed_dir, odd_dir):
    index_df = Warehouse(spark, indexed_dir).player_matches.read()
    assert_matches_sql(index_df, "player_match_index", odd_dir)
    assert len(list(Path(indexed_dir).glob("player_matches/*full*"))) == 1


@pytest.mark.parametrize(
    "job",
    [
        lookups.matches_with_players,
        lookups.matches_with_medics,
        lookups.matches_with_player_entry,
    ],
    ids=lambda job: job.__name__,
)
def test_lookups_reflect_appends_revisions_and_deletions(
    spark, indexed_dir, changed_dir, job
):
    requests_df = read_table(spark, changed_dir, "player_lookups")
    assert_matches_sql(
        job(spark, indexed_dir, requests=requests_df), job.__name__, changed_dir
    )


def test_player_history_reflects_changes_after_batch_replay(
    spark, indexed_dir, odd_dir
):
    history_df = warehouse_player_history(spark, odd_dir, indexed_dir)
    assert_matches_sql(history_df, "warehouse_player_history", odd_dir)


@pytest.mark.parametrize("has_table", [True, False])
def test_lookups_read_and_parse_only_matching_documents(spark, crowd, has_table):
    if has_table:
        crowd.index_players()
    player_df = make_df(spark, [(account(7),)], "steam_id string")
    history_df = lookups.player_stat_history(spark, crowd.root, ["drops"], player_df)
    request_df = make_df(spark, [(1, [old_key(7)])], "player_lookups")
    entries_df = lookups.matches_with_player_entry(
        spark, crowd.root, {"drops": 58}, request_df
    )
    # Corrupt all other buckets, so reading any of them fails the test.
    for file in Path(crowd.archive.path).glob("matches/*/*/*.parquet"):
        if file.parent.name not in ("bucket_10=0", "bucket_10=50"):
            file.write_bytes(b"ruined")
    assert (count_parsed_documents(history_df), count_parsed_documents(entries_df)) == (
        2,
        2,
    )
    assert rows_of(history_df) == [(account(7), n, old_key(7), n + 1) for n in (7, 57)]
    assert rows_of(entries_df) == [(old_key(7), 57)]


def test_lookup_reads_one_partition_per_write(spark, crowd, monkeypatch):
    crowd.index_players()
    monkeypatch.setattr(player_matches, "ROWS_PER_PARTITION", 100)
    append(crowd, {100 + n: make_single_medic_match(account(n)) for n in range(20)})
    files = list(Path(crowd.root).glob("player_matches/*/*/*.parquet"))
    player_partitions = {
        f.parent for f in files if account(7) in pq.ParquetFile(f).read()[0].to_pylist()
    }
    assert len(player_partitions) == 2 and len({file.parent for file in files}) > 16
    # Corrupt all other partitions and all archive files, so reading any of them fails the test.
    for file in [*files, *Path(crowd.archive.path).rglob("*.parquet")]:
        if file.parent not in player_partitions:
            file.write_bytes(b"ruined")
    request_df = make_df(spark, [(1, [account(7)])], "player_lookups")
    result_df = lookups.matches_with_players(spark, crowd.root, request_df)
    assert rows_of(result_df) == [(1, 7), (1, 57), (1, 107)]


def test_failed_write_leaves_no_missing_stale_or_duplicate_rows(spark, crowd):
    crowd.index_players()
    mixed_id_match = make_match(
        {old_key(7): {"ubers": 1}, account(7): make_medic(0, 0)}
    )
    with dies_writing("/player_matches"):
        revise(crowd, {7: None, 57: mixed_id_match})
    request_df = make_df(spark, [(1, [account(7)])], "player_lookups")
    assert rows_of(lookups.matches_with_players(spark, crowd.root, request_df)) == [
        (1, 57)
    ]

    player_keys = KeySet.of(
        make_df(spark, [(account(7),)], "steam_id string"), "steam_id"
    )
    entries = [(old_key(7), False, True), (account(7), True, False)]
    expected = [(account(7), 57, *entry) for entry in entries]
    revise(crowd, {7: None, 57: mixed_id_match})
    assert rows_of(crowd.player_matches.read(player_keys)) == expected
    compact_and_expire(crowd)
    assert rows_of(crowd.player_matches.read(player_keys)) == expected
    assert crowd.player_matches.read().count() == 100
