"""Check that SQL functions match their Column API equivalents and views match the batch jobs."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from matchvault import catalog
from matchvault.functions.classes import CLASSES, METRICS
from matchvault.plans.analysts import adhoc_sql
from matchvault.sources.tables import read_archive
from tests.builders import timestamp_at, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_reference_sql,
)

VIEWS = {
    "log_medic_stats": "medic_facts",
    "log_player_names": "name_facts",
    "log_class_stats": "medic_outcome_facts",
    "medic_stats": "medic_totals",
    "player_names": "alias_totals",
    "map_stats": "map_totals",
    "user_names": "preferred_names",
    "medic_names": "medic_aliases",
    "ranked_medic_stats": "medic_leaderboard",
    "global_stats": "global_totals",
}


@pytest.fixture(scope="module")
def sql(spark, odd_dir):
    session = spark.newSession()
    catalog.register(
        session, catalog.get_archive_relations(read_archive(session, odd_dir))
    )
    return session.sql


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_reference_sql(sql, odd_dir, view):
    assert_matches_sql(sql(f"SELECT * FROM {view}"), VIEWS[view], odd_dir)


def test_functions_reproduce_match_facts(sql):
    team_exprs = [
        f"{function}(doc, '{team}')"
        for function in ("get_team_score", "get_wins", "get_midfight_wins")
        for team in ("Red", "Blue")
    ]
    class_exprs = [
        f"get_class_{m.name}(doc, '{name}')" for m in METRICS for name in CLASSES
    ]
    columns = ", ".join(["clean_map_name(doc.info.map)", *team_exprs, *class_exprs])
    result = sql(f"SELECT log_id, {columns}, doc.info.total_length FROM matches")
    assert_same_rows(result, sql("SELECT * FROM log_map_stats"))


def test_functions_reproduce_rosters(sql, odd_dir):
    rosters = sql(
        "SELECT log_id, extract_players(doc), extract_medics(doc) FROM matches"
    )
    assert_same_rows(rosters, run_reference_sql("match_rosters", odd_dir))


def test_finds_player_drops_under_either_steam_id_format(sql, odd_dir):
    history = sql("""
        SELECT log_id, doc.players[un_normalize_steam_id('[U:1:1]', doc)].drops
        FROM matches
        WHERE array_contains(extract_players(doc), '[U:1:1]')
        """)
    rows = run_reference_sql("player_stat_history", odd_dir)
    assert_same_rows(history, [(row[1], row[3]) for row in rows if row[0] == "[U:1:1]"])


def test_functions_with_scalar_arguments(sql):
    values = sql("""
        SELECT normalize_steam_id('STEAM_0:1:5'), normalize_steam_id('STEAM_ID_LAN'), dpx(1, 4),
               dpx(3, 0), map_is_stopwatch(NULL), get_other_team('Red'), get_other_team(NULL)
        """)
    assert values.first() == ("[U:1:11]", None, 0.25, 0, False, "Blue", "Red")


@pytest.mark.parametrize(
    "call", ["get_wins(doc, 'red')", "get_class_kills(doc, 'heavy')"]
)
def test_invalid_team_or_class_raises(sql, call):
    with pytest.raises(SparkRuntimeException, match="is none of"):
        sql(f"SELECT {call} FROM matches").collect()


def test_exact_rates_round_half_away_from_zero(sql):
    rates = sql(
        "SELECT exact_dpx(2, 3), exact_dpx(-1, 4000000000000000000), exact_dpx(1, 0)"
    )
    assert rates.first() == (Decimal("0.6666666666666666667"), Decimal("-3e-19"), 0)


def test_query_reads_only_referenced_relations(spark, tmp_path):
    folder = write_tables(tmp_path, logs_raw=[(1, '{"a": 1, "a": 2}', timestamp_at(0))])
    assert rows_of(adhoc_sql(spark, folder, "SELECT json:a::int FROM LOGS_RAW")) == [
        (2,)
    ]
    # Deliberately corrupt the file so that any attempt to read it fails.
    (tmp_path / "logs_raw.parquet/part-000.parquet").write_bytes(b"ruined")
    assert rows_of(adhoc_sql(spark, folder, "SELECT 1")) == [(1,)]
