"""Test name search using the trigram index. All names and patterns are synthetic."""

import re
import warnings
from random import Random

import pytest

from matchvault.functions.patterns import regex_outline
from matchvault.operators import joins, key_sets, name_index
from matchvault.operators.name_index import SEARCHES_SCHEMA, NameTables, added_up
from matchvault.operators.totals import ALIAS_TOTALS, MEDIC_TOTALS
from matchvault.plans import lookups
from matchvault.plans.upkeep import warehouse_name_search
from matchvault.sources.tables import read_table
from matchvault.storage.warehouse import Warehouse
from tests.builders import make_archive_df, make_df, make_match
from tests.changing import (
    list_all_paths,
    append,
    compact_and_expire,
    make_single_medic_match,
    revise,
)
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.failures import dies_writing

NAME_FRAGMENTS = [
    "ab",
    "abc",
    "Abc",
    "cab",
    "b",
    " ",
    "-",
    "%",
    "_",
    "|",
    "\\",
    "7",
    "ΟΣ",
    "İ",
    "🦆",
    "\n",
]
REGEX_FRAGMENTS = [
    "ab",
    "abc",
    "cab",
    "Abc",
    " ",
    "-",
    "%",
    "|",
    "^",
    "$",
    ".",
    "c?",
    "b*",
    "a+",
]
REGEX_FRAGMENTS += [
    r"\d",
    "b{0}",
    "[a|c]",
    "[^)b]",
    "(ab|7)",
    "(?:c(a|b)b)?",
    "(?!ab)",
    r"\|",
]
REGEX_FRAGMENTS += [
    r"\x61",
    "ΟΣ",
    "🦆",
    "(abc|cab)+",
    "(^|-)",
    "(a(bc|b )|)",
    "(?<!cab)",
    "(?=abc)",
]
SPECIAL_REGEXES = [
    "(?i)aBC",
    "(?x) a b c",
    "[]ab]c",
    r"(a)b\1bc",
    "(?i:ABC)ab",
    "",
    "^$",
]


def trigrams(text: str) -> set[str]:
    words = [f"  {word} " for word in re.findall(r"[^\W_]+", text.lower())]
    return {word[start : start + 3] for word in words for start in range(len(word) - 2)}


def covers(pattern: str, name: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    parts = [
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"(?s)\\?.", pattern)
    ]
    return bool(re.fullmatch("".join(parts), name, re.DOTALL))


def brute_force(searches: list[tuple], aliases: list[tuple]) -> list[tuple]:
    matchers = {
        "wildcard": covers,
        "wildcard_any_case": lambda pattern, name: covers(
            pattern.lower(), name.lower()
        ),
        "regex": lambda pattern, name: re.search(pattern, name, re.ASCII),
        "substring": lambda pattern, name: pattern.lower() in name.lower(),
    }
    results = []
    for search_id, kind, pattern in searches:
        for alias in aliases:
            pattern_grams = trigrams(pattern)
            name_grams = trigrams(alias[1])
            score = (
                len(pattern_grams & name_grams) / len(pattern_grams | name_grams or {0})
                if kind == "fuzzy"
                else None
            )
            if score >= 0.3 if kind == "fuzzy" else matchers[kind](pattern, alias[1]):
                results.append((search_id, kind, *alias, score))
    return results


@pytest.mark.parametrize("limit", [0, 100_000], ids=["shuffled", "listed"])
def test_random_searches_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", limit)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rng = Random(limit)

    def generate_text(fragments: list[str], *lengths: int) -> str:
        return "".join(rng.choices(fragments, k=rng.choice(lengths)))

    names = {
        generate_text(NAME_FRAGMENTS, 0, 1, 2, 3, 4, 5, 6, 50) for _ in range(300)
    } | {"a" * 63, "a" * 64}
    aliases = [
        (f"p{n}", name, n + 1)
        for name in sorted(names)
        for n in range(1 + len(name) % 2)
    ]
    queries = [
        ("regex", generate_text(REGEX_FRAGMENTS, 1, 2, 3, 4)) for _ in range(200)
    ]
    queries += [("regex", pattern) for pattern in SPECIAL_REGEXES]
    for kind in ("wildcard", "wildcard_any_case", "substring", "fuzzy"):
        queries += [
            (kind, generate_text([*NAME_FRAGMENTS, *"%%%%%"], 0, 1, 2, 3, 4))
            for _ in range(120)
        ]
    searches = [(n, *query) for n, query in enumerate(queries)]

    tables = NameTables.of(
        make_df(spark, aliases, "steam_id string, name string, count bigint")
    )
    result_df = name_index.search_names(
        tables, make_df(spark, searches, SEARCHES_SCHEMA)
    )
    with warnings.catch_warnings(action="ignore"):
        assert_same_rows(result_df, brute_force(searches, aliases))


def test_regex_outline_keeps_literals_of_required_groups(spark):
    outlines = {
        "^(pocket|battle) med(ic)?": "% pocket med%%|% battle med%%",
        "(?:d(o|u)c)+k": "%doc%k%|%duc%k%",
        "(?!bot)(?<who>doc)(x|y)*": "%%doc%%",
        "doc|{2}tor": "%doc%|%tor%",
        f"x({'|'.join(map(str, range(33)))})y": "%x%y%",
    }
    patterns_df = make_df(spark, [(pattern,) for pattern in outlines], "pattern string")
    assert (
        dict(
            patterns_df.select(
                "pattern", regex_outline(patterns_df["pattern"])
            ).collect()
        )
        == outlines
    )


def test_search_matches_reference_sql_and_other_jobs_reuse_index(
    spark, odd_dir, changed_dir, out
):
    assert_matches_sql(
        warehouse_name_search(spark, odd_dir, out), "warehouse_name_search", odd_dir
    )
    paths_before = list_all_paths(out)
    terms_df = read_table(spark, odd_dir, "name_searches")
    for job in (lookups.name_search, lookups.name_similarity):
        assert_matches_sql(
            job(spark, out, searches=terms_df), job.__name__, changed_dir
        )
    assert list_all_paths(out) == paths_before


def test_search_uses_postings_unless_pattern_has_no_required_trigrams(spark):
    names_df = make_df(
        spark, [("p", "pocket doc", 1)], "steam_id string, name string, count bigint"
    )
    tables = NameTables.of(names_df)
    queries = [
        ("wildcard", "%ket d%"),
        ("regex", "^po|oc$"),
        ("fuzzy", "pocket"),
        ("substring", "K"),
    ]
    queries += [
        ("regex", "doc("),
        ("regex", None),
        ("sounds_like", "doc"),
        (None, "doc"),
    ]
    searches_df = make_df(
        spark, [(n, *query) for n, query in enumerate(queries)], SEARCHES_SCHEMA
    )
    result_df = name_index.search_names(
        tables._replace(postings=tables.postings.limit(0)), searches_df
    )
    assert rows_of(result_df.select("search_id")) == [(3,)]
    expected_reasons = ["invalid_regex", "no_pattern", "unknown_kind", "unknown_kind"]
    invalid_df = name_index.find_invalid_searches(searches_df).select(
        "search_id", "reason"
    )
    assert rows_of(invalid_df) == list(enumerate(expected_reasons, 4))


def test_postings_change_only_for_added_or_removed_names(spark, out):
    non_medic_matches = [make_match(names={"c": "doctor"})] * 11
    base_df = make_archive_df(
        spark,
        make_single_medic_match("a", name="old doc"),
        *[make_single_medic_match("b")] * 11,
        *non_medic_matches,
    )
    warehouse = Warehouse(spark, out, base_df, [MEDIC_TOTALS, ALIAS_TOTALS])
    warehouse.archive.load_base()
    warehouse.index_names()
    with dies_writing("/postings"):
        append(
            warehouse,
            {
                50: make_single_medic_match("a"),
                51: make_single_medic_match("a", name="gone"),
            },
        )
    revise(warehouse, {1: make_single_medic_match("a", name="dock"), 51: None})
    _, postings, _ = warehouse.name_index.tables
    changes_df = postings.changes_since(0).select("name_key", "count").distinct()
    assert rows_of(changes_df) == [("dock", 1), ("old doc", -1)]

    searches_df = make_df(spark, [(1, "wildcard", "%doc%")], SEARCHES_SCHEMA)
    result_df = lookups.search_names(spark, out, searches_df).select(
        "steam_id", "name", "count"
    )
    frequent_aliases = [("b", "doc", 11), ("c", "doctor", 11)]
    assert rows_of(result_df) == [("a", "doc", 1), ("a", "dock", 1), *frequent_aliases]
    compact_and_expire(warehouse)
    rebuilt_index = NameTables.of(warehouse.totals.read(ALIAS_TOTALS))
    for stored_df, expected_df in zip(warehouse.name_index.read(), rebuilt_index):
        assert_same_rows(stored_df, added_up(expected_df))
    medics_only_df = lookups.search_names(spark, out, searches_df, medics_only=True)
    assert rows_of(medics_only_df) == [(1, "wildcard", "b", "doc", 11, None)]
