"""Parse untrusted JSON text against a declared schema without leaving the JVM.

``from_json`` alone is not enough for external documents. One mistyped element nulls its entire
array or map, maps retain duplicate keys, and anything after the first value is ignored. Here only
the mistyped value becomes null, and duplicate keys resolve to their last value.

Well-formed documents take a fast path of one ``from_json`` call. Only those it flags are reparsed,
level by level. These expressions mirror the schema, so they are generated from it as SQL text,
which takes one JVM call instead of several thousand.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Metadata for an integer field that may also be written as a string, like "7".
MAY_BE_QUOTED = {"may_be_quoted": True}

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

# The string "7" and the number 7 are indistinguishable when read as text, so the fallback parser
# works on a copy of the document in which every string and key is prefixed with a tilde.
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'


def is_json(column: str) -> Column:
    """Check whether a column holds exactly one standard JSON value, ignoring outer whitespace.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is parsed as the second element only if the text is a single complete value.
    """
    elements = _from_json(
        f"concat('[', {column}, ',', {_sentinel_sql(column)}, ']')", "array<string>"
    )
    return F.expr(f"slice({elements}, 2, 2) <=> array({_sentinel_sql(column)})")


def read_json(
    column: str, schema: StructType, detect_malformed: bool = False
) -> Column:
    """Parse a text column into a struct with the fields of ``schema`` and an ``irregular`` flag.

    String fields accept any value, keeping non-strings as JSON text. ``irregular`` is true if a
    value has the wrong JSON type or a declared map has duplicate keys. With ``detect_malformed``
    it is also true for all invalid JSON, so only irregular rows need an :func:`is_json` check.
    """
    if detect_malformed:
        sentinel = _sentinel_sql(column)
        sentinel_json = f"""'{{"_seal":', {sentinel}, '}}'"""
        text = f"""concat('{{"all":[', {sentinel_json}, ',', {column}, ',', {sentinel_json}, ']}}')"""
        parse_schema = StructType().add(
            "all", ArrayType(_add_string_field(schema, "_seal"))
        )
        document = "get(quick.all, 1)"
        fallback_checks = [
            f"NOT quick.all._seal <=> array({sentinel}, NULL, {sentinel})"
        ]
    else:
        text, parse_schema, document, fallback_checks = column, schema, "quick", []

    ddl = _add_string_field(parse_schema, "_complaint").simpleString()
    fast_parse = _from_json(text, ddl, "'columnNameOfCorruptRecord', '_complaint'")
    fallback_checks += [
        "quick._complaint IS NOT NULL",
        *_duplicate_key_checks(document, schema),
    ]
    parsed_fields = ", ".join(f"'{name}', {document}.{name}" for name in schema.names)
    regular = f"named_struct({parsed_fields}, 'irregular', false)"
    irregular = f"named_struct({_read_fields(schema)}, 'irregular', true)"
    fallback_parse = _with_fields(_prefix_strings(column), schema, irregular)
    return F.expr(
        _let(
            "quick",
            fast_parse,
            f"IF({' OR '.join(fallback_checks)}, {fallback_parse}, {regular})",
        )
    )


def has_mistyped_value(column: str, schema: StructType) -> Column:
    """Check whether a map, array or integer in ``schema`` is present with the wrong JSON type.

    Nulls are not mistyped. Neither is a non-object value for a struct: its fields count as absent.
    """
    return F.expr(f"({_is_mistyped(_prefix_strings(column), schema)}) IS TRUE")


def _from_json(text: str, ddl: str, *options: str) -> str:
    return f"from_json({text}, '{ddl}', map({', '.join([_STRICT_JSON_OPTIONS, *options])}))"


def _sentinel_sql(column: str) -> str:
    return f"CAST(xxhash64({column}) AS STRING)"


def _add_string_field(schema: StructType, name: str) -> StructType:
    return StructType([*schema, StructField(name, StringType())])


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_strings(text: str) -> str:
    return f"""regexp_replace({text}, r'"{_STRING_CONTENT_PATTERN}"', '"~$1"')"""


def _duplicate_key_checks(value: str, data_type: DataType) -> Iterator[str]:
    """Yield a duplicate-key predicate for each map reachable through struct fields only."""
    if isinstance(data_type, MapType):
        yield f"size(array_distinct(map_keys({value}))) < size({value})"
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            yield from _duplicate_key_checks(f"{value}.{field.name}", field.dataType)


def _field(field: StructField) -> str:
    return f"fields.`~{field.name}`"


def _with_fields(prefixed: str, schema: StructType, body: str) -> str:
    """Split an object into each field's prefixed text, which ``body`` accesses via ``_field``."""
    ddl = ", ".join(f"`~{name}` string" for name in schema.names)
    return _let("fields", _from_json(prefixed, ddl), body)


def _read_fields(schema: StructType) -> str:
    def read_field(field: StructField) -> str:
        if field.metadata == MAY_BE_QUOTED:
            return _read(
                rf"regexp_extract({_field(field)}, r'\A~?(-?[0-9]+)\z')", field.dataType
            )
        return _read(_field(field), field.dataType)

    return ", ".join(f"'{field.name}', {read_field(field)}" for field in schema)


def _deduplicated_entries(prefixed: str) -> str:
    """Build SQL for an object's prefixed keys and values, keeping the last entry for each key."""
    entries = f"map_entries({_from_json(prefixed, 'map<string,string>')})"
    sorted_entries = (
        f"sort_array(transform({entries}, (e, place) -> struct(e.key, place, e.value)))"
    )
    return _let(
        "es",
        sorted_entries,
        "filter(es, (e, place) -> NOT e.key <=> get(es, place + 1).key)",
    )


def _read(prefixed: str, data_type: DataType) -> str:
    match data_type:
        case StructType():
            return _with_fields(
                prefixed, data_type, f"named_struct({_read_fields(data_type)})"
            )
        case MapType():
            entry = f"struct(substr(e.key, 2), {_read('e.value', data_type.valueType)})"
            return f"map_from_entries(transform({_deduplicated_entries(prefixed)}, e -> {entry}))"
        case ArrayType():
            items = _from_json(prefixed, "array<string>")
            return f"transform({items}, item -> {_read('item', data_type.elementType)})"
        case StringType():
            # The text is either a single prefixed string or JSON containing prefixed strings.
            prefix_pattern = rf'(?s)\A~(.*)|(")~{_STRING_CONTENT_PATTERN}(")'
            return f"regexp_replace({prefixed}, r'{prefix_pattern}', '$1$2$3$4')"
        case LongType():
            return f"try_cast({prefixed} AS BIGINT)"
        case BooleanType():
            return f"CASE {prefixed} WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise TypeError(f"cannot read {data_type.simpleString()} from JSON")


def _is_mistyped(prefixed: str, data_type: DataType) -> str:
    match data_type:
        case StructType():
            checks = " OR ".join(
                _is_mistyped(_field(field), field.dataType) for field in data_type
            )
            return _with_fields(prefixed, data_type, checks)
        case MapType():
            value_check = f"exists({_deduplicated_entries(prefixed)}, e -> {_is_mistyped('e.value', data_type.valueType)})"
            return f"(NOT startswith({prefixed}, '{{') OR {value_check})"
        case ArrayType():
            return f"(NOT startswith({prefixed}, '['))"
    return f"({prefixed} IS NOT NULL AND {_read(prefixed, data_type)} IS NULL)"
