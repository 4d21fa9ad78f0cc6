"""Generate edge-case tables that are as irregular as the archive's validation rules allow.

All data is synthetic, including the malformed documents and corrupt zips. Mistyped values can
appear in any field, one medic is a hot key present in a third of the matches, large rosters overlap
and repeat, and accounts appear on both teams under two Steam ID formats.
"""

import json
import zipfile
from datetime import timedelta
from random import Random

from matchvault.functions.classes import CLASSES
from tests.brute_force import first_violated_rule
from tests.builders import (
    account,
    timestamp_at,
    make_listing,
    make_match,
    old_key,
    make_zip,
)

MAPS = [
    "cp_lanternway",
    "cp_lanternway_rc2",
    "cp_lanternway_f12",
    "pl_mill_b4",
    "plr_weir",
    "pl",
]
MAPS += [
    "cp_steelyard2",
    "koth_größe_final1",
    "cp_lanternway_rc2\n",
    "CP_MILL_RC1",
    "2077",
    "",
]
NAMES = [
    "pocket doc",
    "Doc Pocket",
    "pocket dok",
    "x_x",
    "100%",
    "Ünder",
    "ÜNDER",
    "...",
    "",
    "🦆",
]
NAMES += ["Ｚoo", "ann", "Bo", 'say "~hi"\\', "~", "two\nlines", "𐐀𐐁 la"]
MISTYPED_VALUES = [
    None,
    True,
    7,
    -3,
    2.5,
    "7",
    "x",
    "",
    "{}",
    "[]",
    [],
    [1],
    {},
    {"drops": 1},
    2**63,
]
HOT_KEY_MEDIC = 1
MAX_LOG_ID = 3_000_400


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    range_starts = (-3, 990, 99_980, 999_990, 2_500_000, MAX_LOG_ID - 44)
    ids = [
        start + n
        for start in range_starts
        for n in range(45)
        if n == 44 or rng.random() < 0.9
    ]
    new_ids = list(range(MAX_LOG_ID + 1, MAX_LOG_ID + 61))
    backfill_ids = [-9, 0, *range(980, 1000), *range(5000, 5060), MAX_LOG_ID + 1]
    # Ingestion dates span months, and one falls on a daylight saving time transition.
    day_offsets = [-400, -297, -296, -270, -240, -150, -1, 0]
    ingest_times = [
        timestamp_at(rng.randrange(86_400)) + timedelta(rng.choice(day_offsets))
        for _ in ids
    ]
    return {
        "logs_raw": [
            (log_id, _random_valid_body(rng), time)
            for log_id, time in zip(ids, ingest_times)
        ],
        "log_responses": _with_duplicates(
            rng, _random_responses(rng, new_ids + ids[-6:] + [500])
        ),
        "log_listings": _random_polls(rng),
        "log_zips": _with_duplicates(
            rng, _downloads(rng, new_ids + ids[:8] + ids[-6:])
        ),
        "log_revisions": _with_duplicates(rng, _revisions(rng, ids[::5] + new_ids[:2])),
        "vanity_urls": [
            (account(n), rng.choice(NAMES), timestamp_at(n % 3)) for n in range(1, 20)
        ],
        "vanity_updates": _with_duplicates(
            rng, [_random_sighting(rng) for _ in range(90)]
        ),
        "player_lookups": list(enumerate(_random_requests(rng))),
        "name_searches": list(
            enumerate([*NAMES, None, "O", "o", "_", "\\", "T D", "ndér"])
        ),
        "gap_responses": _with_duplicates(rng, _random_responses(rng, backfill_ids)),
        "gap_zips": _with_duplicates(
            rng, _random_conflicting_downloads(rng, backfill_ids)
        ),
        "glitch_responses": _with_duplicates(
            rng, _random_malformed_responses(rng, new_ids + ids[:3])
        ),
    }


def random_document(rng: Random) -> object:
    """Generate a match document that may contain mistyped values and violate any validation rule."""
    if rng.random() < 0.08:
        return rng.choice(
            [
                {"success": False, "error": "gone"},
                {"success": "false"},
                *MISTYPED_VALUES,
            ]
        )
    players = _random_players(rng)
    document = {
        "success": rng.choice([True] * 8 + ["true", "True"]),
        "info": {
            "map": rng.choice(MAPS),
            "total_length": rng.choice([0, 300, 600, 900, 1800]),
            "AD_scoring": rng.choice([False, False, None, True, "true", "True"]),
        },
        "teams": {team: {"score": rng.randrange(3)} for team in ("Red", "Blue")},
        "players": players,
        "names": {
            key: _random_name(rng, key)
            for key in [*players, "STEAM_ID_WAITING", old_key(1)]
        },
    }
    info = document["info"]
    for parent in rng.choice([[document], [document], [info], [document, info]]):
        parent["rounds"] = [_random_round(rng) for _ in range(rng.randrange(4))]
    for _ in range(rng.choice([0, 0, 1, 3])):
        _inject_mistyped_value(rng, document)
    return document


def _random_players(rng: Random) -> dict:
    if rng.random() < 0.08:
        first_id = rng.choice([20, 40, 200])
        red = list(range(first_id, first_id + rng.choice([17, 30])))
    else:
        first_id = rng.choice([2, 4, 6, 8, 20, 22, 70, 72])
        red = [first_id, first_id + 1, first_id + 2, rng.randrange(80, 120)]
    blue = [
        account_id
        for account_id in rng.sample(range(2, 30), 3)
        if account_id not in red
    ]
    if rng.random() < 1 / 3:
        blue.insert(0, HOT_KEY_MEDIC)
    format_id, format_alt_id = rng.choice(
        [(account, old_key)] * 3 + [(old_key, account)]
    )
    players = {}
    for team, account_ids in (("Red", red), ("Blue", blue)):
        for index, account_id in enumerate(account_ids):
            players[format_id(account_id)] = _random_player_entry(
                rng, team, index == 0 or rng.random() < 0.05
            )
    if rng.random() < 0.2:
        team = rng.choice(["Red", "Blue", "Blue", "red"])
        players |= {
            format_alt_id(account_id): _random_player_entry(rng, team, False)
            for account_id in red[:2]
        }
    if rng.random() < 0.2:
        players[rng.choice(["BOT", "BOT_2", "steam_0:1:5", ""])] = _random_player_entry(
            rng, "Red", True
        )
    return players


def _random_player_entry(rng: Random, team: str, is_medic: bool) -> dict:
    def random_counter(*values: int) -> int | str:
        return rng.choice([int, int, int, str])(rng.choice(values))

    class_stats = [
        {
            "type": rng.choice([*CLASSES, "unknown", "Scout"]),
            "kills": random_counter(0, 3, 12, 99, 100, -9, -10),
            "deaths": random_counter(0, 5, 99, 100),
            "dmg": random_counter(
                rng.randrange(9000), 9999, 10_000, -999, -1000, 2**32
            ),
        }
        for _ in range(rng.randrange(3))
    ]
    entry = {
        "team": team,
        "class_stats": class_stats,
        "heal": 0,
        "ubers": 0,
        "drops": 0,
    }
    if is_medic:
        entry["heal"] = rng.randrange(30_000)
        entry["ubers"] = rng.choice([-1, 0, 4, 12, 30, 40])
        entry["drops"] = rng.choice([-1, 0, 0, 0, 1, 2, 14, 15, 40, None])
        entry["medicstats"] = {"avg_time_to_build": rng.randrange(400, 800) / 8}
    return entry


def _random_name(rng: Random, key: str) -> str | None:
    preferred_name = NAMES[sum(key.encode()) % len(NAMES)]
    return preferred_name if rng.random() < 0.75 else rng.choice([*NAMES, None])


def _random_round(rng: Random) -> dict:
    events = [
        {
            "type": rng.choice(["pointcap", "pointcap", "round_win", "charge"]),
            "team": rng.choice(["Red", "Blue"]),
            "point": rng.choice([1, 2, "2", None]),
            "time": rng.choice([10, 100, "200", 300, 700]),
        }
        for _ in range(rng.randrange(4))
    ]
    teams = ["Red", "Blue", "Blue", None]
    return {
        "winner": rng.choice(teams),
        "firstcap": rng.choice(teams),
        "events": events,
    }


def _inject_mistyped_value(rng: Random, container: dict | list) -> None:
    key = rng.choice(
        list(container) if isinstance(container, dict) else range(len(container))
    )
    child = container[key]
    if child and isinstance(child, dict | list) and rng.random() < 0.7:
        _inject_mistyped_value(rng, child)
    else:
        container[key] = json.loads(json.dumps(rng.choice(MISTYPED_VALUES)))


def _random_valid_body(rng: Random) -> str:
    while first_violated_rule(document := random_document(rng)):
        continue
    return json.dumps(document, ensure_ascii=rng.random() < 0.5)


def _random_responses(rng: Random, ids: list[int]) -> list[tuple]:
    def random_body() -> str | None:
        text = json.dumps(random_document(rng), indent=rng.choice([None, 1]))
        duplicate_key_body = text.replace(
            '"players": {', f'"players": {{"{account(4)}": {{"drops": 0}},'
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            text[:-1],
            f"{text} junk",
            text.replace("STEAM_0:", "STEAM"),
        ]
        return rng.choice([text] * 12 + [duplicate_key_body] * 2 + malformed_bodies)

    return [
        (rng.choice(ids), timestamp_at(second), 200, random_body())
        for second in range(130)
    ]


def _random_malformed_responses(rng: Random, ids: list[int]) -> list[tuple]:
    def random_counter() -> int:
        return rng.choice([2**63 - 1, -(2**63)] * 2 + [2**63 - 2, 2**62, -(2**62), 3])

    def random_body() -> str:
        keys = [rng.choice([account, old_key])(n) for n in rng.sample(range(1, 7), 2)]
        entries = [
            {name: random_counter() for name in ("heal", "ubers", "drops")}
            for _ in keys
        ]
        teams = {team: {"score": random_counter()} for team in ("Red", "Blue")}
        names = dict.fromkeys(keys, "doc")
        players = dict(zip(keys, entries))
        return make_match(
            players, rng.choice(MAPS), random_counter(), teams=teams, names=names
        )

    return [
        (rng.choice(ids), timestamp_at(second), 200, random_body())
        for second in range(70)
    ]


def _random_polls(rng: Random) -> list[tuple]:
    def random_entries(now: int) -> list[tuple[int, int]]:
        ages = [rng.choice([5, 3599, 3600, 3601]) for _ in range(rng.randrange(4))]
        return [(MAX_LOG_ID + rng.randrange(-9, now // 100), now - age) for age in ages]

    polls = [
        (timestamp_at(n + rng.choice([0, 0.25])), make_listing(*random_entries(n)))
        for n in range(0, 5500, 250)
    ]
    polls.append((polls[-1][0], make_listing((MAX_LOG_ID + 52, 0))))
    high_id_body = make_listing((MAX_LOG_ID + 900, 0))
    invalid = [
        None,
        "[]",
        f"{high_id_body}]",
        high_id_body.replace("true", "false"),
        high_id_body.replace("true", '"true"'),
    ]
    invalid += [
        high_id_body.replace("date", "day"),
        high_id_body.replace("[", "[5, "),
        '{"success": true}',
    ]
    polls += [(timestamp_at(9000), body) for body in invalid]
    return [(poll_id, *poll) for poll_id, poll in enumerate(polls)]


def _downloads(rng: Random, ids: list[int]) -> list[tuple]:
    def random_payload(log_id: int) -> bytes | None:
        log = (f"log_{log_id}.log", b"line \xff\n" + rng.randbytes(rng.randrange(40)))
        valid_zips = [make_zip(log)] * 4 + [
            make_zip(),
            make_zip((log[0], b"older"), log),
        ]
        valid_zips.append(make_zip(("extra/", b""), (f"extra/é {log_id}.gz", b""), log))
        bad_checksum_zip = make_zip(log, method=zipfile.ZIP_STORED).replace(
            b"line", b"lime"
        )
        unsafe_zips = [
            make_zip((name, b"x"), log) for name in ("../up.txt", "/root.txt", "a/../b")
        ]
        return rng.choice(
            [*valid_zips, None, b"", make_zip(log)[:30], bad_checksum_zip, *unsafe_zips]
        )

    sampled_ids = [rng.choice(ids) for _ in range(140)]
    return [
        (log_id, timestamp_at(second), random_payload(log_id))
        for second, log_id in enumerate(sampled_ids)
    ]


def _random_conflicting_downloads(rng: Random, ids: list[int]) -> list[tuple]:
    names = [
        "same",
        "Same",
        "same/inner",
        "same/inner/deep",
        "./same",
        "other",
        "n" * 300,
    ]

    def random_payload() -> bytes | None:
        sampled_names = rng.sample(names, rng.randrange(4))
        members = [(name, rng.randbytes(8)) for name in sampled_names]
        return make_zip(*members) if rng.random() < 0.9 else None

    return [
        (rng.choice(ids), timestamp_at(second), random_payload())
        for second in range(90)
    ]


def _revisions(rng: Random, ids: list[int]) -> list[tuple]:
    bodies = [
        None if rng.random() < 0.3 else _random_valid_body(rng) for _ in range(70)
    ]
    return [
        (n, rng.choice(ids), timestamp_at(rng.randrange(99)), body)
        for n, body in enumerate(bodies)
    ]


def _random_sighting(rng: Random) -> tuple:
    values = (
        account(rng.randrange(10, 40)),
        rng.choice(NAMES),
        timestamp_at(rng.randrange(-1, 4)),
    )
    return tuple(None if rng.random() < 0.05 else value for value in values)


def _random_requests(rng: Random) -> list[list[str | None] | None]:
    id_formatters = [account, account, old_key]
    requests = [
        [
            rng.choice(id_formatters)(rng.randrange(1, 10))
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(40)
    ]
    return [
        *requests,
        *requests[:3],
        None,
        [],
        [None],
        [account(1), None],
        ["BOT"],
        [""],
        ["nobody"],
    ]


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(all_rows)
    return all_rows
