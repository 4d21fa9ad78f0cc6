"""Test the JSON reader against Python's JSON parser. The malformed inputs are synthetic."""

import json
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, DataType, LongType, MapType, StructType

from matchvault.functions.json_text import is_json
from matchvault.operators.matches import match_facts
from matchvault.operators.validation import validate_responses
from matchvault.sources.documents import (
    DOCUMENT_SCHEMA,
    prune_document_schema,
    parse_documents,
)
from tests.brute_force import INVALID, field, as_int64, load_json, rejection_reason
from tests.builders import (
    make_archive_df,
    timestamp_at,
    make_df,
    make_match,
    make_medic,
    read_table_rows,
)
from tests.comparing import assert_same_rows
from tests.odd_data import MISTYPED_VALUES, random_document

LENIENT_INTEGER_FIELDS = ("kills", "deaths", "dmg", "point", "time")
INVALID_JSON_TEXTS = [
    None,
    "",
    " ",
    "{",
    '{"a":1}}',
    '{"a":1}] x',
    '{"a":1},{"seal":1}',
    "{}{}",
    "1,2",
]
INVALID_JSON_TEXTS += [
    "{'a':1}",
    '{"a":1,}',
    "[1,]",
    "NaN",
    '{"a":-Infinity}',
    "01",
    "1.",
    "+1",
    "tru",
]
INVALID_JSON_TEXTS += [
    '{"a":"\t"}',
    '{"a":"\\x"}',
    "{a:1}",
    "/**/1",
    "\ufeff{}",
    '{"a":[{"b":01}]}',
]
INVALID_JSON_TEXTS += [
    '{}],"all":[{}',
    '{}],"all":[{},{}',
    "{}]}",
    '{},{"_seal":1}]}',
    '{"a":[{}',
]
VALID_JSON_TEXTS = [
    "{}",
    ' \n{"a":1}\t\r\n',
    "null",
    "-0",
    "1e400",
    '"x"',
    "[]",
    '{"_seal":[],"_seal":1}',
]


class DuplicateKeyObject(dict):
    """A JSON object that uses the last value of a duplicate key but keeps all pairs for serialization."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self.pairs = pairs


def json_text(value) -> str:
    if isinstance(value, DuplicateKeyObject):
        return (
            "{"
            + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.pairs)
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    return json.dumps(value)


def dump_with_duplicate_keys(rng: Random, value) -> str:
    """Serialize to JSON, duplicating some keys with a mistyped value before or after the original."""
    if isinstance(value, list):
        return f"[{','.join(dump_with_duplicate_keys(rng, item) for item in value)}]"
    if not isinstance(value, dict):
        return json.dumps(value)
    pairs = list(value.items())
    if pairs and rng.random() < 0.08:
        duplicate = rng.choice(pairs)[0], rng.choice(MISTYPED_VALUES)
        pairs.insert(rng.choice([0, len(pairs)]), duplicate)
    members = [
        f"{json.dumps(key)}:{dump_with_duplicate_keys(rng, item)}"
        for key, item in pairs
    ]
    return "{" + ",".join(members) + "}"


def coerce_to_schema(value, data_type: DataType, field_name: str = ""):
    """Coerce a value to a Spark type. A missing object becomes a struct with all fields missing."""
    match data_type:
        case StructType():
            return {
                f.name: coerce_to_schema(field(value, f.name), f.dataType, f.name)
                for f in data_type
            }
        case MapType():
            entries = value.items() if isinstance(value, dict) else None
            return entries and {
                key: coerce_to_schema(item, data_type.valueType)
                for key, item in entries
            }
        case ArrayType():
            return (
                [coerce_to_schema(v, data_type.elementType) for v in value]
                if isinstance(value, list)
                else None
            )
        case LongType() if field_name in LENIENT_INTEGER_FIELDS and re.fullmatch(
            "-?[0-9]+", str(value)
        ):
            return as_int64(int(value))
        case LongType():
            return as_int64(value)
    return value if isinstance(value, str | None) else json_text(value)


@pytest.fixture(scope="module")
def irregular_bodies() -> list[str]:
    rng = Random(11)
    return [dump_with_duplicate_keys(rng, random_document(rng)) for _ in range(1500)]


def evaluate_is_json(spark, texts: list[str | None]) -> list[bool]:
    df = make_df(spark, [(text,) for text in texts], "body string")
    return [valid for valid, in df.select(is_json("body")).collect()]


def get_rejection_reasons(spark, bodies: list[str | None]) -> list[str | None]:
    responses_df = make_df(
        spark, [(0, timestamp_at(0), 200, body) for body in bodies], "log_responses"
    )
    return [row["reason"] for row in validate_responses(responses_df).collect()]


def test_is_json_accepts_only_a_single_standard_json_value(spark):
    assert not any(evaluate_is_json(spark, INVALID_JSON_TEXTS))
    assert all(evaluate_is_json(spark, VALID_JSON_TEXTS))


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text('{}[]",:1e-\\ n', max_size=7), min_size=60, max_size=200))
def test_validation_matches_python_parser_on_arbitrary_text(spark, texts):
    assert evaluate_is_json(spark, texts) == [
        load_json(text) is not INVALID for text in texts
    ]
    assert get_rejection_reasons(spark, texts) == [
        rejection_reason(text) for text in texts
    ]


def test_parser_nulls_mistyped_values_and_keeps_last_duplicate_key(
    spark, irregular_bodies
):
    for row in parse_documents(make_archive_df(spark, *irregular_bodies)).collect():
        expected = coerce_to_schema(
            json.loads(row["body"], object_pairs_hook=DuplicateKeyObject),
            DOCUMENT_SCHEMA,
        )
        assert coerce_to_schema(row.asDict(recursive=True), DOCUMENT_SCHEMA) == expected


def test_rejection_reasons_match_brute_force(spark, irregular_bodies):
    both_id_formats = make_match(
        {"[U:1:11]": make_medic(), "STEAM_0:1:5": make_medic()}
    )
    edge_cases = [
        both_id_formats,
        make_match({"STEAM_ID_LAN": {}}),
        make_match(length=None),
    ]
    bodies = [*irregular_bodies, *INVALID_JSON_TEXTS, *VALID_JSON_TEXTS, *edge_cases]
    reasons = get_rejection_reasons(spark, bodies)
    assert reasons == [rejection_reason(body) for body in bodies]
    assert len(set(reasons)) == 7


def test_validation_matches_brute_force_on_single_character_mutations(
    spark, irregular_bodies
):
    rng = Random(5)

    def mutate_one_char(text: str) -> str:
        index = rng.randrange(len(text))
        return text[:index] + rng.choice(["", *'{}[]",:\\0-']) + text[index + 1 :]

    bodies = [mutate_one_char(body) for body in irregular_bodies]
    assert get_rejection_reasons(spark, bodies) == [
        rejection_reason(body) for body in bodies
    ]


def test_quoted_numbers_are_cast_only_if_plain_integers(spark):
    cases = {
        "7": 7,
        "-10": -10,
        " 7": None,
        "7.0": None,
        "": None,
        "9" * 19: None,
        "~7": None,
    }
    body = make_match({"a": {"class_stats": [{"kills": text} for text in cases]}})
    parsed_df = parse_documents(make_archive_df(spark, body)).selectExpr(
        "players['a'].class_stats.kills"
    )
    assert parsed_df.first()[0] == list(cases.values())


def test_double_encoded_object_is_not_parsed_as_object(spark):
    body = make_match({"a": json.dumps(make_medic()), "b": make_medic(drops=2)})
    players = parse_documents(make_archive_df(spark, body), ["players.drops"]).first()[
        "players"
    ]
    assert {key: entry["drops"] for key, entry in players.items()} == {
        "a": None,
        "b": 2,
    }


def test_reparsing_preserves_long_escaped_strings(spark):
    name = 'a"\\' * 100_000
    body = make_match({"a": 5}, names={"a": name})
    assert parse_documents(make_archive_df(spark, body)).first()["names"] == {"a": name}


def test_schema_is_pruned_to_requested_paths():
    pruned_schema = prune_document_schema(
        ["players.class_stats.dmg", "info.map"]
    ).simpleString()
    assert pruned_schema == (
        "struct<info:struct<map:string>,"
        "players:map<string,struct<class_stats:array<struct<dmg:bigint>>>>>"
    )
    with pytest.raises(ValueError, match="assists"):
        prune_document_schema(["players.assists"])


def test_operators_return_same_rows_for_raw_and_parsed_input(spark, odd_dir):
    raw_df = make_df(spark, read_table_rows(odd_dir, "logs_raw"), "logs_raw")
    assert_same_rows(
        match_facts(parse_documents(raw_df).drop("body")), match_facts(raw_df)
    )
