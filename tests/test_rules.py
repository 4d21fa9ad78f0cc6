"""Tests for the business rules of the game data, with hand-computed expected values."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from matchvault.functions.buckets import bucket_folder
from matchvault.functions.grams import padded_words, trigrams
from matchvault.functions.maps import clean_map, is_stopwatch_map
from matchvault.functions.numbers import safe_divide
from matchvault.functions.players import original_key, player_id
from matchvault.functions.scoring import other_team
from matchvault.operators import matches, players, snapshots
from matchvault.operators.totals import ALIAS_TOTALS, MAP_TOTALS, MEDIC_TOTALS
from matchvault.sources.documents import parse_documents
from tests.builders import make_archive_df, make_df, make_match, make_medic
from tests.comparing import rows_of

CASES = {
    player_id: {
        "STEAM_0:1:5": "[U:1:11]",
        "STEAM_1:0:2200000000": "[U:1:4400000000]",
        "STEAM_0:9:" + "9" * 18: "[U:1:2000000000000000007]",
        "STEAM_0:1:" + "9" * 19: None,
        "STEAM_0:1:5\n": None,
        "STEAM_ID_LAN": None,
        "steam_0:1:5": "steam_0:1:5",
        "[U:1:11]": "[U:1:11]",
        None: None,
    },
    clean_map: {
        "cp_mill_final1": "cp_mill",
        "koth_weir_rcx": "koth_weir",
        "cp_mill_pro_rc8": "cp_mill_pro",
        "cp_mill_f12": "cp_mill_f",
        "cp_mill_beta": "cp_mill",
        "koth_a_b1": "koth_a",
        "CP_Mill_RC1": "CP_Mill_RC",
        "cp_mill_rc2\n": "cp_mill_rc2\n",
        "ctf_2mills": "ctf_2mills",
        "123": "",
    },
    is_stopwatch_map: {
        "pl_mill": True,
        "plr_mill": True,
        "cp_steel_f12": True,
        "cp-gorge": True,
        "cp_mill": False,
        "PL_mill": False,
        "pl": False,
        None: False,
    },
    other_team: {"Red": "Blue", "Blue": "Red", None: "Red"},
    bucket_folder: {
        2: "0000000/0000000",
        3_456_789: "3000000/3456000",
        123_456_789: "123000000/123456000",
        -1_500: "0000000/-001000",
    },
}


def make_capture_event(point: int, time: int) -> dict:
    return {"type": "pointcap", "point": point, "time": time}


def make_win_event(time: int) -> dict:
    return {"type": "round_win", "team": "Blue", "time": time}


def make_stopwatch_rounds(
    first: list[dict], second: list[dict], second_winner: str = "Blue"
) -> list[dict]:
    return [{"events": first}, {"events": second, "winner": second_winner}]


# Each case is (stopwatch rounds, winner under the legacy rule, winner under the corrected rule).
STOPWATCH_CASES = [
    (
        make_stopwatch_rounds(
            [make_capture_event(2, 200)], [make_capture_event(1, 50)], "Red"
        ),
        "Blue",
        "Blue",
    ),
    (
        make_stopwatch_rounds(
            [make_capture_event(1, 100)], [make_capture_event(2, 90)]
        ),
        "Red",
        "Red",
    ),
    (
        make_stopwatch_rounds(
            [make_capture_event(2, 200)], [{"time": 10}, make_capture_event(2, 300)]
        ),
        "Blue",
        "Blue",
    ),
    (
        make_stopwatch_rounds(
            [make_capture_event(2, 200)], [{"time": 10}, make_capture_event(2, 200)]
        ),
        "Red",
        "Red",
    ),
    (
        make_stopwatch_rounds(
            [make_capture_event(2, 200)],
            [make_capture_event(1, 50), make_win_event(150)],
        ),
        "Red",
        "Red",
    ),
    (
        make_stopwatch_rounds(
            [make_capture_event(2, 200), make_win_event(205)],
            [{"time": 220}, make_capture_event(2, 600)],
        ),
        "Red",
        "Blue",
    ),
    ([{"events": [make_capture_event(1, 100)]}], "Blue", "Blue"),
    ([], "Red", "Red"),
]


@pytest.fixture(scope="module")
def three_documents(spark):
    """A current-format and a legacy-format document for the same medic, plus an error response."""

    def make_class_stats(*entries: tuple) -> dict:
        return {
            "class_stats": [
                dict(zip(("type", "kills", "deaths", "dmg"), e)) for e in entries
            ]
        }

    current_doc = make_match(
        {
            "[U:1:11]": make_medic(2, 10, 30_000)
            | make_class_stats(("medic", 1, 8, 400)),
            "[U:1:20]": make_class_stats(
                ("scout", 25, 12, 10_000), ("heavyweapons", 100, 1, 9999)
            ),
        },
        "cp_mill_final",
        1800,
        teams={"Red": {"score": 5}, "Blue": {"score": 3}},
        names={"[U:1:11]": "Ace", "[U:1:20]": "Bee"},
        rounds=[{"firstcap": "Red"}, {"firstcap": "Red"}, {"firstcap": "Blue"}],
    )
    legacy_doc = {
        "info": {
            "map": "cp_mill_rc2",
            "total_length": 1200,
            "rounds": [{"firstcap": "Blue"}],
        },
        "teams": {"Red": {"score": 2}, "Blue": {"score": 2}},
        "names": {"STEAM_0:1:5": "doc"},
        "players": {
            "STEAM_0:1:5": make_medic(15, 6, 10_000)
            | make_class_stats(("medic", 0, "20", 100))
        },
    }
    return make_archive_df(
        spark, current_doc, json.dumps(legacy_doc), '{"success": false}'
    )


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_scalar_rule(spark, rule):
    dtype = "bigint" if rule is bucket_folder else "string"
    values = make_df(spark, [(value,) for value in CASES[rule]], f"value {dtype}")
    assert dict(values.select("value", rule(F.col("value"))).collect()) == CASES[rule]


def test_safe_divide_returns_zero_for_zero_divisor(spark):
    pairs = make_df(spark, [(3, 0), (None, 0), (3, None), (1, 3)], "a bigint, b bigint")
    results = pairs.select(
        safe_divide(pairs.a, pairs.b), safe_divide(pairs.a, pairs.b, exact=True)
    ).collect()
    assert results == [(0, 0), (0, 0), (None, None), (1 / 3, Decimal("0." + "3" * 19))]


def test_trigrams_are_extracted_per_word(spark):
    texts = make_df(spark, [("--Ab, c ab!",), ("𐐀",), ("...",)], "text string")
    actual = [
        set(grams)
        for grams, in texts.select(trigrams(padded_words(texts.text))).collect()
    ]
    assert actual == [{"  a", " ab", "ab ", "  c", " c "}, {"  𐐨", " 𐐨 "}, set()]


@pytest.mark.parametrize("corrected", [False, True])
def test_stopwatch_winner(spark, corrected):
    bodies = [
        make_match(map_name="pl_mill", rounds=case[0]) for case in STOPWATCH_CASES
    ]
    winners = rows_of(
        matches.stopwatch_winners(make_archive_df(spark, *bodies), corrected)
    )
    assert [winner for _, winner, _ in winners] == [
        case[1 + corrected] for case in STOPWATCH_CASES
    ]


def test_explicit_null_rounds_override_legacy_rounds(spark):
    legacy_doc = {
        "info": {"map": "pl_mill", "rounds": [{"events": [make_capture_event(1, 9)]}]}
    }
    archive = make_archive_df(
        spark, json.dumps(legacy_doc), json.dumps(legacy_doc | {"rounds": None})
    )
    winners = rows_of(matches.stopwatch_winners(archive))
    assert winners == [(1, "Blue", "captures"), (2, "Red", "time")]


def test_totals_aggregate_across_document_formats(three_documents):
    assert rows_of(MEDIC_TOTALS.of(three_documents)) == [
        ("[U:1:11]", 2, 40_000, 17, 16, 3000, 17 / 16, 17 / 3000, 8.5)
    ]
    names = snapshots.preferred_names(ALIAS_TOTALS.of(three_documents))
    assert rows_of(names) == [("[U:1:11]", "doc"), ("[U:1:20]", "Bee")]

    (totals,) = MAP_TOTALS.of(three_documents).collect()
    assert {name: value for name, value in totals.asDict().items() if value} == {
        "map": "cp_mill",
        "count": 2,
        "red_wins": 1,
        "red_score": 7,
        "blue_score": 5,
        "midfight_blue": 2,
        "midfight_red": 1,
        "scout_kills": 25,
        "scout_deaths": 12,
        "heavy_deaths": 1,
        "heavy_damage": 9999,
        "medic_kills": 1,
        "medic_deaths": 28,
        "medic_damage": 500,
        "play_time": 3000,
    }


def test_corrected_facts(three_documents):
    assert rows_of(
        players.medic_facts(three_documents, corrected=True).select("log_id")
    ) == [(1,)]
    for corrected, expected_medic, expected_midfights in (
        (False, "STEAM_0:1:5", 0),
        (True, "[U:1:11]", 1),
    ):
        legacy_df = three_documents.where("log_id = 2")
        assert players.rosters(legacy_df, corrected).first()["medics"] == [
            expected_medic
        ]
        assert (
            matches.match_facts(legacy_df, corrected).first()["midfight_blue"]
            == expected_midfights
        )


def test_original_key_returns_shortest_matching_key(spark):
    parsed = parse_documents(
        make_archive_df(spark, make_match({"STEAM_0:1:5": {}, "[U:1:11]": {}}))
    )
    keys = [
        original_key(F.lit(steam_id), parsed.players)
        for steam_id in ("[U:1:11]", "[U:1:12]")
    ]
    assert parsed.select(*keys).first() == ("[U:1:11]", "")


def test_leaderboard_ties_and_exclusions(spark):
    medics = [("a", "A", 200), ("b", "B", 200), ("c", "", 101), ("d", "D", 100)]
    rows = [(*row, 1, 1, 1) for row in [*medics, ("BOT_1", "E", 300), ("f", None, 300)]]
    schema = "steam_id string, name string, drops long, games long, ubers long, medic_time long"
    ranked = snapshots.leaderboard(
        MEDIC_TOTALS.with_rates(make_df(spark, rows, schema))
    )
    assert rows_of(ranked.select("steam_id", "drops_rank")) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
    ]
