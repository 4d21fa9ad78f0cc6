"""Extract values at arbitrary JSON paths from variant documents."""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EVERY_MEMBER, _EVERY_ELEMENT = ".*", "[]"
_STEP_PATTERN = r"\[\]|\.(?:(?!\[\])[^.])*"
_SCALAR_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}


class _PathSegment(NamedTuple):
    """A wildcard step over object members or array elements, and the member names that follow it."""

    fan: str
    names: list[str]


def extract_path_values(documents: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Return one row per ``(log_id, json)`` document, path and matched value.

    In a path, ``$`` is the root, ``.name`` selects that member, ``.*`` every member and ``[]`` every
    element. ``location`` is the path with wildcards resolved to keys and indexes. Depending on its
    ``json_type``, a value has a ``text_value``, a ``number_value`` or a count of ``entries``.
    JSON null counts as a value. A missing member or a type mismatch produces no row. A document
    with no variant produces the type ``unreadable`` at ``$`` for each path.

    All paths are evaluated in a single scan with no shuffle. Their leading steps are pushed down to
    the scan, so Parquet reads only those columns of a shredded variant.
    """
    segments_by_path = {path: _parse_segments(path) for path in paths}
    if not segments_by_path:
        raise ValueError("no path was given")
    is_unreadable = F.col("json").isNull()
    root_structs = [
        F.struct(
            F.lit(path).alias("path"),
            F.when(is_unreadable, "$")
            .otherwise(".".join(["$", *first.names]))
            .alias("location"),
            _descend(F.col("json"), first.names).alias("value"),
        )
        for path, (first, *_) in segments_by_path.items()
    ]
    rows = documents.select("log_id", F.inline(F.array(*root_structs)))
    for depth in range(1, max(map(len, segments_by_path.values()))):
        rows = _explode_segment(
            rows,
            {
                p: segments[depth]
                for p, segments in segments_by_path.items()
                if depth < len(segments)
            },
        )
    return _describe_values(rows.where("value IS NOT NULL OR location = '$'"))


def _parse_segments(path: str) -> list[_PathSegment]:
    steps = re.findall(_STEP_PATTERN, path)
    if "".join(["$", *steps]) != path:
        raise ValueError(f"{path!r} is not $ followed by steps like .name, .* and []")
    segments = [_PathSegment("", [])]
    for step in steps:
        if step in (_EVERY_MEMBER, _EVERY_ELEMENT):
            segments.append(_PathSegment(step, []))
        else:
            segments[-1].names.append(step[1:])
    return segments


def _descend(value: Column, names: list[str]) -> Column:
    if not names:
        return value
    if all(re.fullmatch(r"\w+", name) for name in names):
        return F.try_variant_get(value, ".".join(["$", *names]), "variant")
    # Spark's path syntax cannot express every member name, so fall back to map lookups.
    return reduce(
        lambda parent, name: F.try_element_at(_as_variant_map(parent), F.lit(name)),
        names,
        value,
    )


def _as_variant_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _explode_segment(rows: DataFrame, segments: dict[str, _PathSegment]) -> DataFrame:
    """Expand the next segment of the given paths. Rows for other paths pass through unchanged."""
    path = F.col("path")
    key = F.col("key")
    position = F.col("pos")
    should_expand = path.isin(*segments) & F.col("parent").isNotNull()

    def case_by_path(
        build_expr: Callable[[_PathSegment], Column], passthrough_col: str
    ) -> Column:
        base_case = F.when(~should_expand, F.col(passthrough_col))
        return reduce(
            lambda acc, p: acc.when(path == p, build_expr(segments[p])),
            segments,
            base_case,
        )

    def build_location(segment: _PathSegment) -> Column:
        index_step = F.concat(F.lit("["), position.cast("string"), F.lit("]"))
        is_member = segment.fan == _EVERY_MEMBER
        step = (
            F.concat(F.lit("."), key) if is_member else F.when(key.isNull(), index_step)
        )
        return F.concat("location", step, F.lit(".".join(["", *segment.names])))

    parents = rows.withColumnRenamed("value", "parent")
    explode_input = parents.withColumn("opened", F.when(should_expand, F.col("parent")))
    entries = rows.sparkSession.tvf.variant_explode_outer(F.col("opened").outer())
    children = explode_input.lateralJoin(entries)
    return children.select(
        "log_id",
        "path",
        case_by_path(build_location, "location").alias("location"),
        case_by_path(
            lambda segment: _descend(F.col("value"), segment.names), "parent"
        ).alias("value"),
    ).dropna(subset="location")


def _describe_values(rows: DataFrame) -> DataFrame:
    value = F.col("value")
    type_col = F.col("json_type")
    member_count = F.col("members")
    element_count = F.col("elements")
    with_sizes = rows.withColumns(
        {
            "members": F.array_size(F.map_keys(_as_variant_map(value))),
            "elements": F.array_size(value.try_cast("array<variant>")),
        }
    )
    scalar_types = F.map_from_arrays(
        F.lit(list(_SCALAR_TYPES)), F.lit(list(_SCALAR_TYPES.values()))
    )
    json_type = (
        F.when(value.isNull(), "unreadable")
        .when(member_count.isNotNull(), "object")
        .when(element_count.isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )
    return with_sizes.withColumn("json_type", json_type).select(
        "log_id",
        "path",
        "location",
        "json_type",
        F.when(type_col.isin("string", "boolean"), value.cast("string")).alias(
            "text_value"
        ),
        F.when(type_col == "number", value.cast("double")).alias("number_value"),
        F.coalesce(member_count, element_count).cast("long").alias("entries"),
    )
