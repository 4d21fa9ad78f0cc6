"""Test the scalable operators against brute-force results on adversarial inputs."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchvault.operators import (
    frontier,
    graphs,
    histories,
    lookups,
    medics,
    ordering,
    search,
    teammates,
)
from matchvault.operators.census import profile_fields
from matchvault.operators.totals import ALIAS_TOTALS
from matchvault.session import materialize
from matchvault.sources.listings import (
    decode_listings,
    explode_listings,
    find_invalid_polls,
)
from matchvault.sources.tables import read_archive, read_table
from matchvault.storage.table import publish
from tests.builders import (
    START_EPOCH,
    make_archive_df,
    timestamp_at,
    make_df,
    make_listing,
    make_match,
    make_medic,
    make_settled_poll,
    read_table_rows,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_reference_sql,
)


def test_rank_handles_ties_adjacent_floats_and_extremes(spark):
    rng = Random(1)
    values = [0.0, -0.0, 5e-324, -5e-324, 1e308, -1e308, 1.0, 1 + 2**-52] + [3.5] * 150
    values += [rng.gauss(0, 10 ** rng.randrange(-5, 5)) for _ in range(300)]
    rows = [(n, n % 2, value) for n, value in enumerate(values)]
    df = make_df(spark, rows, "n int, half int, x double")
    ranked_df = ordering.with_rank(df, "x", "x_rank", within=["half"])
    expected = [
        (n, 1 + sum(y > x and h == half for _, h, y in rows)) for n, half, x in rows
    ]
    assert_same_rows(ranked_df.select("n", "x_rank"), expected)


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = make_df(spark, [(f"k{n:02d}", n % 3) for n in range(25)], "key string, x int")
    pages = [
        rows_of(ordering.top_rows(df, "x", ["key"], 10, offset))
        for offset in (0, 10, 20)
    ]
    sorted_rows = sorted(rows_of(df), key=lambda row: (-row[1], row[0]))
    assert sum(pages, []) == [(rank, *row) for rank, row in enumerate(sorted_rows, 1)]


def test_recent_form_window_spans_multiple_blocks(spark):
    drops = [n % 4 * (n % 7 > 2) for n in range(40)]
    ids = [n * ordering.IDS_PER_BLOCK if n < 25 else 10**9 + n for n in range(40)]
    rows = [
        (log_id, make_match({"a": make_medic(d, 2)}), timestamp_at(0))
        for log_id, d in zip(ids, drops)
    ]
    form_df = histories.medic_form(make_df(spark, rows, "logs_raw")).select(
        "game_no", "recent_dpu"
    )
    windows = [drops[max(0, n - 10) : n] for n in range(1, 41)]
    assert_same_rows(
        form_df, [(n, sum(w) / (2 * len(w))) for n, w in enumerate(windows, 1)]
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    # An ordered chain is the worst case: this one takes over twenty self-joins.
    chain = range(4000)
    shuffled = Random(2).sample(range(5000, 5200), 200)
    star_edges = [(7000, n) for n in range(6900, 7100)]
    edges = [*pairwise(chain), *pairwise(shuffled), *star_edges, (9000, 9000)]
    result_df = graphs.connected_components(make_df(spark, edges, "a int, b int"))
    components = [chain, range(5000, 5200), range(6900, 7100)]
    assert rows_of(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def test_results_stay_exact_when_most_teams_are_oversized(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(graphs, "MEMBERSHIPS_PER_SHARD", 7)
    raw_df = read_archive(spark, odd_dir)
    network = teammates.TeammateNetwork.of(
        teammates.match_sides(raw_df), regular_side=3
    )
    assert_matches_sql(network.most_frequent(5), "frequent_teammates", odd_dir)
    assert_matches_sql(
        teammates.player_centrality(network, 20), "player_centrality", odd_dir
    )
    assert_matches_sql(
        teammates.player_circles(raw_df, 5, regular_side=3), "player_circles", odd_dir
    )


def test_oversized_team_is_not_exploded_into_pairs(spark):
    oversized_match = make_match({f"p{n:04d}": {"team": "Red"} for n in range(5000)})
    network = teammates.TeammateNetwork.of(
        teammates.match_sides(make_archive_df(spark, *[oversized_match] * 5))
    )
    assert (network.partners.count(), network.attendance.count()) == (0, 1)
    assert rows_of(network.teammate_counts().select("teammates").distinct()) == [
        (4999,)
    ]
    top_teammates_df = network.most_frequent(2).where("steam_id = 'p0001'")
    assert rows_of(top_teammates_df) == [
        ("p0001", 1, "p0000", 5),
        ("p0001", 2, "p0002", 5),
    ]


def test_overlapping_oversized_teams_do_not_materialize_pairs(spark, monkeypatch):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    names = [f"p{n:04d}" for n in range(2000)]
    monkeypatch.setattr(teammates, "materialize", materialize_and_count)
    is_red = np.random.default_rng(0).random((12, len(names))) < 0.5
    teams = np.where(is_red, {"team": "Red"}, {"team": "Blue"})
    matches_df = make_archive_df(
        spark, *[make_match(dict(zip(names, row))) for row in teams]
    )
    network = teammates.TeammateNetwork.of(teammates.match_sides(matches_df))
    shared_games = (is_red[:, :, None] == is_red[:, None, :]).sum(axis=0)
    np.fill_diagonal(shared_games, 0)

    expected_top_teammates = [
        (name, rank, names[teammate], int(row[teammate]))
        for name, row in zip(names, shared_games)
        for rank, teammate in enumerate(np.argsort(-row, kind="stable")[:5], 1)
    ]
    assert rows_of(network.most_frequent(5)) == expected_top_teammates
    assert rows_of(network.teammate_counts()) == list(
        zip(names, (shared_games > 0).sum(axis=1))
    )
    roots = np.arange(len(names))
    while (
        (
            min_adjacent_roots := np.where(shared_games >= 11, roots, len(names)).min(
                axis=1
            )
        )
        < roots
    ).any():
        roots = np.minimum(roots, min_adjacent_roots)
    expected_components = [
        (name, names[root]) for name, root in zip(names, roots) if name != names[root]
    ]
    assert rows_of(network.components(11)) == expected_components
    assert max(row_counts) <= is_red.size


def test_head_to_head_is_independent_of_block_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(medics, "MEDICS_PER_BLOCK", 1)
    result_df = medics.head_to_head(read_archive(spark, odd_dir))
    assert_matches_sql(result_df, "medic_head_to_head", odd_dir)


def test_backslash_in_wildcard_pattern_is_literal(spark):
    rows = [("p", "x\\a", 1), ("p", "xa", 1)]
    aliases_df = make_df(spark, rows, "steam_id string, name string, count int")
    result_df = search.find_names_matching(
        aliases_df, {"wildcard": "%\\a%", "wildcard_any_case": "X\\_"}
    )
    assert [row["name"] for row in result_df.collect()] == ["x\\a"] * 2


def test_field_profile_matches_brute_force_traversal(spark, data_dir):
    def walk(value: object, path: str, log_id: int) -> None:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        log_ids_by_field[path, json_types.get(type(value), "number")].append(log_id)
        for item in value if isinstance(value, list) else []:
            walk(item, f"{path}[]", log_id)
        for key, item in value.items() if isinstance(value, dict) else []:
            walk(
                item,
                f"{path}.{'*' if path in ('$.players', '$.names') else key}",
                log_id,
            )

    edge_case_body = ' {"a.b": 1e999, "a": {"b": -2, "names": {"x y": "\\"{"}}, "":[[null]],"\\u00e9~": "t"} '
    bodies = [
        edge_case_body,
        "null",
        '"~"',
        "[" * 300 + "]" * 300,
        '{"twice": 1, "twice": {}}',
    ]
    rows = read_table_rows(data_dir, "logs_raw") + [
        (-9 - n, b, timestamp_at(0)) for n, b in enumerate(bodies)
    ]
    log_ids_by_field = defaultdict(list)
    for log_id, body, _ in rows:
        walk(json.loads(body), "$", log_id)
    expected = [
        (*key, len(ids), len(set(ids)), min(ids), max(ids))
        for key, ids in log_ids_by_field.items()
    ]
    assert_same_rows(profile_fields(make_df(spark, rows, "logs_raw")), expected)


@pytest.mark.parametrize("tenths", [1, 3, 6, 10])
def test_similarity_search_matches_brute_force(spark, tenths):
    rng = Random(tenths)
    texts = ["".join(rng.choices("abc  ", k=rng.randrange(12))) for _ in range(300)]

    def get_trigrams(text: str) -> set[str]:
        return {
            f"  {word} "[n : n + 3]
            for word in text.split()
            for n in range(len(word) + 1)
        }

    names_df = make_df(
        spark,
        [(str(n), t) for n, t in enumerate(texts)],
        "steam_id string, name string",
    )
    terms_df = make_df(spark, list(enumerate(texts[:60])), "name_searches")
    expected = [
        (search_id, str(n), name, len(intersection) / len(union))
        for search_id, term in enumerate(texts[:60])
        for n, name in enumerate(texts)
        if (intersection := get_trigrams(term) & get_trigrams(name))
        and 10 * len(intersection)
        >= tenths * len(union := get_trigrams(term) | get_trigrams(name))
    ]
    assert_same_rows(
        search.find_similar_names(names_df, terms_df, tenths / 10), expected
    )


def test_stat_history_supports_fields_not_in_schema(spark):
    raw_df = make_archive_df(
        spark, make_match({"STEAM_0:1:5": make_medic(drops=3) | {"airshots": 4}})
    )
    players_df = make_df(spark, [("[U:1:11]",)], "steam_id string")
    history_df = lookups.stat_history(raw_df, players_df, ["airshots", "drops"])
    assert rows_of(history_df) == [("[U:1:11]", 1, "STEAM_0:1:5", "4", 3)]


def test_filters_arbitrary_table_by_keys_and_ranges(spark, odd_dir):
    aliases_df = ALIAS_TOTALS.of(read_archive(spark, odd_dir))
    keys_df = make_df(spark, [("ann",), ("ann",), ("Bo",), (None,)], "name string")
    expected = [
        r
        for r in run_reference_sql("alias_totals", odd_dir)
        if r[1] in ("ann", "Bo") and r[2] <= 2
    ]
    assert_same_rows(
        lookups.filter_by_keys_and_ranges(aliases_df, keys_df, {"count": (None, 2)}),
        expected,
    )


def test_stored_index_lookups_match_reference_sql(spark, odd_dir, out):
    index_df = publish(
        lookups.build_match_index(read_archive(spark, odd_dir)), out, "index"
    )
    requests_df = read_table(spark, odd_dir, "player_lookups")
    for column in ("players", "medics"):
        result_df = lookups.join_containing_all(index_df, column, requests_df)
        assert_matches_sql(result_df, f"matches_with_{column}", odd_dir)
    map_matches_df = lookups.filter_by_keys_and_ranges(
        index_df, make_df(spark, [("cp_lanternway",)], "map string")
    )
    assert_same_rows(
        map_matches_df.select("log_id"),
        [r[:1] for r in run_reference_sql("matches_on_map", odd_dir)],
    )


def test_frontier_is_the_first_entry_over_an_hour_old(spark):
    body = make_listing((9, 9990), (8, 6400), (6, 6399), (7, 5000))
    polls_df = make_df(
        spark,
        [(1, timestamp_at(10_000), body), (2, timestamp_at(10_000.001), body)],
        "log_listings",
    )
    frontiers_df = frontier.compute_poll_frontiers(polls_df).select(
        "poll_id", "frontier_id", "pos"
    )
    assert rows_of(frontiers_df) == [(1, 6, 2), (2, 8, 1)]


def test_ids_to_fetch_can_span_multiple_blocks(spark):
    last_id = 3 * ordering.IDS_PER_BLOCK + 7
    polls = [
        make_settled_poll(1, 10),
        make_settled_poll(2, last_id),
        make_settled_poll(3, 20),
    ]
    frontiers_df = frontier.compute_poll_frontiers(
        make_df(spark, polls, "log_listings")
    )
    ids_by_poll = frontier.get_ids_to_fetch(
        frontiers_df, cursor=4, overshoot=1
    ).groupBy("poll_id")
    id_ranges_df = ids_by_poll.agg(
        F.min("log_id"), F.max("log_id"), F.count("*"), F.count_distinct("log_id")
    )
    assert rows_of(id_ranges_df) == [
        (1, 5, 11, 7, 7),
        (2, 12, last_id + 1, last_id - 10, last_id - 10),
    ]


def test_invalid_polls_are_reported_and_out_of_range_dates_become_null(spark):
    extreme_dates_body = make_listing((1, 9 * 10**18), (2, -START_EPOCH))
    bodies = [
        extreme_dates_body,
        "<html>",
        '{"success": false}',
        '{"success": true, "logs": [{"id": 1}]}',
    ]
    decoded_df = decode_listings(
        make_df(spark, [(0, timestamp_at(0), body) for body in bodies], "log_listings")
    )
    assert rows_of(explode_listings(decoded_df)) == [
        (0, 0, 1, None),
        (0, 1, 2, datetime(1970, 1, 1)),
    ]
    problem_counts = Counter(
        poll["problem"] for poll in find_invalid_polls(decoded_df).collect()
    )
    assert problem_counts == {"invalid_json": 1, "refused": 1, "bad_entries": 1}
