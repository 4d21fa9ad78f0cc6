"""Tests for VARIANT storage and JSON path extraction, using synthetic documents."""

import json
import re
from collections.abc import Iterator

import pytest

from matchvault.operators.census import profile_fields
from matchvault.operators.paths import extract_path_values
from matchvault.plans.analysts import adhoc_sql
from matchvault.plans.facts import extract_paths
from matchvault.storage.warehouse import Warehouse
from tests.builders import make_archive_df
from tests.changing import append, compact_and_expire, revise
from tests.comparing import rows_of
from tests.failures import dies_writing
from tests.test_plans import get_executed_plan

BODIES = [
    '{"a": {"b": [1, "7", null, true, [2.5], {}], "B": 0.1}, "": {"": ""}, "n": null}',
    '{"a": {"b": {"0": 1e3}, "x.y": 9007199254740993, "[U:1:5]": {"\\u00e9\\"\'?": false}}}',
    '{"a": [{"b": 123456789012345678901234567890123456789012345}, [], 0.30000000000000004]}',
    '{"a": 1, "a": {"b": "the last of repeated keys"}}',
    '[[1, [2]], {"a": null}]',
    '"{}"',
    "null",
]
PATHS = [
    "$",
    "$.n",
    "$.a.b",
    "$.*",
    "$[]",
    "$[][]",
    "$.a.b[]",
    "$.a.*.*",
    "$.*[].b",
    "$..",
    "$.A",
]
PATHS += ["$.a.[U:1:5].é\"'?", "$.a.b[][]"]
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json_path(value, segments: list[str], location: str = "$") -> Iterator[tuple]:
    if not segments:
        json_type = JSON_TYPES.get(type(value), "number")
        text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
        entry_count = len(value) if json_type in ("object", "array") else None
        yield location, json_type, text, (
            float(value) if json_type == "number" else None
        ), entry_count
    elif segments[0] == "[]" and isinstance(value, list):
        for index, element in enumerate(value):
            yield from walk_json_path(element, segments[1:], f"{location}[{index}]")
    elif isinstance(value, dict):
        for key in (key for key in value if segments[0] in (".*", f".{key}")):
            yield from walk_json_path(value[key], segments[1:], f"{location}.{key}")


def brute_force(bodies: dict[int, str]) -> list[tuple]:
    return sorted(
        (log_id, path, *result)
        for log_id, body in bodies.items()
        for path in PATHS
        for result in walk_json_path(
            json.loads(body), re.split(r"(?=\.|\[\])", path)[1:]
        )
    )


def test_stored_variants_stay_in_sync_with_archive_and_serve_path_queries(spark, out):
    bodies = dict(enumerate(BODIES * 3, 1))
    warehouse = Warehouse(spark, out, make_archive_df(spark, *bodies.values()), kept=())
    warehouse.archive.load_base()
    with dies_writing("archive/matches"):
        warehouse.store_variants()
    assert rows_of(extract_paths(spark, out, PATHS)) == brute_force(bodies)

    warehouse.store_variants()
    reopened = Warehouse(spark, out, kept=())
    append(reopened, {50: BODIES[1]})
    revise(reopened, {1: None, 2: BODIES[0]})
    del bodies[1]
    expected = brute_force(bodies | {2: BODIES[0], 50: BODIES[1]})
    for _ in range(2):
        values_df = extract_paths(spark, out, PATHS * 2)
        assert not re.search(
            "(?i)parse_?json|from_json|body", get_executed_plan(values_df)
        )
        assert rows_of(values_df) == expected
        compact_and_expire(reopened)

    result_df = adhoc_sql(
        spark, out, "SELECT json:a.B::double FROM logs_raw WHERE log_id = 2"
    )
    assert not re.search("(?i)parse_?json|body", get_executed_plan(result_df))
    assert rows_of(result_df) == [(0.1,)]


def test_too_deeply_nested_document_is_reported_as_unreadable(spark, out):
    base_df = make_archive_df(spark, "[" * 1500 + "]" * 1500, "{}")
    Warehouse(spark, out, base_df, kept=()).store_variants()
    values_df = extract_paths(spark, out, ["$.a[]"])
    assert rows_of(values_df) == [(1, "$.a[]", "$", "unreadable", None, None, None)]


@pytest.mark.parametrize("paths", [[], [""], ["a.b"], ["$[0]"], ["$[]x"]])
def test_rejects_malformed_paths(spark, paths):
    with pytest.raises(ValueError):
        extract_path_values(spark.range(0), paths)


def test_field_profile_includes_deeply_nested_documents(spark):
    bodies = ["[" * depth + "]" * depth for depth in (1200, 1_000_000)]
    profile_rows = rows_of(
        profile_fields(make_archive_df(spark, *bodies, '{"\\ud800": 1e999}'))
    )
    nested_rows = [("$" + "[]" * depth, "array", 1, 1, 1, 1) for depth in range(1200)]
    other_fields = [("$", "unreadable", 2), ("$", "object", 3), ("$.?", "number", 3)]
    assert profile_rows == sorted(
        nested_rows
        + [(*path_and_type, 1, 1, n, n) for *path_and_type, n in other_fields]
    )
