"""The match document schema and helpers for parsing its JSON into typed columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from matchvault.functions.arrays import inline_struct
from matchvault.functions.json_text import MAY_BE_QUOTED, read_json


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _with_lenient_integers(struct: StructType, *names: str) -> StructType:
    return StructType(
        [*struct, *[StructField(n, LongType(), metadata=MAY_BE_QUOTED) for n in names]]
    )


_TEXT = StringType()
_INTEGER = LongType()

_EVENT_SCHEMA = _with_lenient_integers(
    _struct_type(type=_TEXT, team=_TEXT), "point", "time"
)
_ROUNDS_SCHEMA = ArrayType(
    _struct_type(winner=_TEXT, firstcap=_TEXT, events=ArrayType(_EVENT_SCHEMA))
)
_CLASS_ENTRY_SCHEMA = _with_lenient_integers(
    _struct_type(type=_TEXT), "kills", "deaths", "dmg"
)
PLAYER_SCHEMA = _struct_type(
    team=_TEXT,
    heal=_INTEGER,
    ubers=_INTEGER,
    drops=_INTEGER,
    class_stats=ArrayType(_CLASS_ENTRY_SCHEMA),
)

DOCUMENT_SCHEMA = _struct_type(
    success=_TEXT,
    error=_TEXT,
    info=_struct_type(
        map=_TEXT, total_length=_INTEGER, AD_scoring=_TEXT, rounds=_ROUNDS_SCHEMA
    ),
    teams=_struct_type(
        Red=_struct_type(score=_INTEGER), Blue=_struct_type(score=_INTEGER)
    ),
    names=MapType(_TEXT, _TEXT),
    players=MapType(_TEXT, PLAYER_SCHEMA),
    rounds=_ROUNDS_SCHEMA,
)


def prune_document_schema(fields: Iterable[str]) -> StructType:
    """Prune the document schema to the dotted paths in ``fields``.

    Paths can traverse arrays and maps, as in ``players.class_stats.dmg``.
    """
    return _prune_type(DOCUMENT_SCHEMA, [field.split(".") for field in fields])


def parse_documents(
    rows: DataFrame, fields: Iterable[str] = tuple(DOCUMENT_SCHEMA.names)
) -> DataFrame:
    """Add a typed column for each top-level field of ``body``, pruned to the given paths.

    Catalyst cannot prune inside ``from_json``, so each job lists the paths it needs and the parser
    skips the rest. Requesting ``rounds`` also adds ``has_rounds``, which distinguishes a null
    ``rounds`` from a missing key.

    Already parsed rows are returned unchanged. This lets several operators share one parse, or
    read a stored table of parsed documents instead of the raw JSON.
    """
    if is_parsed(rows):
        return rows
    schema = prune_document_schema(fields)
    matches = with_json_fields(rows, schema)
    if "rounds" not in schema.names:
        return matches
    has_rounds_key = F.array_contains(F.json_object_keys("body"), "rounds")
    return matches.withColumn(
        "has_rounds", F.col("rounds").isNotNull() | has_rounds_key.eqNullSafe(True)
    )


def is_parsed(rows: DataFrame) -> bool:
    """Return whether :func:`parse_documents` has already been applied to the rows."""
    return "irregular" in rows.columns


def with_variant(rows: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant column ``json``, which is null if parsing fails.

    As a side effect, this allows duplicate variant keys for the rest of the session. The last
    value is kept, consistent with the archive.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumn("json", F.try_parse_json("body"))


def with_json_fields(
    rows: DataFrame, schema: StructType, maybe_broken: bool = False
) -> DataFrame:
    """Parse the ``body`` column and add the fields of ``schema`` and the ``irregular`` flag."""
    return rows.select("*", inline_struct(read_json("body", schema, maybe_broken)))


def _prune_type(data_type: DataType, paths: list[list[str]]) -> DataType:
    if [] in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _prune_type(data_type.valueType, paths))
    field_names = data_type.names if isinstance(data_type, StructType) else []
    subpaths: dict[str, list[list[str]]] = {name: [] for name in field_names}
    for name, *rest in paths:
        if name not in subpaths:
            raise ValueError(f"the match document declares no field {name!r} here")
        subpaths[name].append(rest)
    selected = [field for field in data_type if subpaths[field.name]]
    return StructType(
        [
            StructField(
                f.name, _prune_type(f.dataType, subpaths[f.name]), metadata=f.metadata
            )
            for f in selected
        ]
    )
