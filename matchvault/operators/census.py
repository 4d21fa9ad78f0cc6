"""Profile the fields present in JSON documents, whether or not a schema declares them.

No built-in function traverses arbitrarily nested JSON in one pass, so tasks parse a few hundred
documents at a time, traverse them breadth-first, and emit only aggregates.
"""

import json
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Paths of objects keyed by player id rather than by field name.
_PLAYER_KEYED_PATHS = ["$.players", "$.names"]
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    bytes: "unreadable",
}
_DOCUMENTS_PER_BATCH = 256
_COUNTS_SCHEMA = (
    "path string, json_type string, values long, matches long, first long, last long"
)


def profile_fields(raw: DataFrame) -> DataFrame:
    """Return the occurrence count, match count and id range per ``path`` and ``json_type``.

    A document that cannot be parsed is reported with type ``unreadable`` at path ``$``.
    """

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [
            ("log_id", agg) for agg in ("count", "count_distinct", "min", "max")
        ]
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                values = pa.Table.from_batches(
                    _iter_levels(batch.slice(start, _DOCUMENTS_PER_BATCH))
                )
                grouped = values.group_by(["path", "json_type"], use_threads=False)
                yield from grouped.aggregate(aggregations).to_batches()

    counts = raw.select(raw["log_id"].cast("long"), "body").mapInArrow(
        count_fields, _COUNTS_SCHEMA
    )
    return counts.groupBy("path", "json_type").agg(
        F.sum("values").alias("occurrences"),
        F.sum("matches").alias("matches"),
        F.min("first").alias("first_log_id"),
        F.max("last").alias("last_log_id"),
    )


def _iter_levels(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield ``(path, json_type, log_id)`` for every value, one batch per nesting level."""
    type_codes = {python_type: code for code, python_type in enumerate(_JSON_TYPES)}
    type_names = pa.array(_JSON_TYPES.values())
    values = [_parse(body) for body in documents["body"].to_pylist()]
    paths = pa.repeat("$", len(values))
    ids = documents["log_id"]
    while values:
        types = np.fromiter(
            map(type_codes.get, map(type, values)), np.int8, len(values)
        )
        yield pa.record_batch(
            {"path": paths, "json_type": type_names.take(types), "log_id": ids}
        )

        object_indices = np.flatnonzero(types == type_codes[dict])
        array_indices = np.flatnonzero(types == type_codes[list])
        objects, arrays = (
            [values[i] for i in idx.tolist()] for idx in (object_indices, array_indices)
        )
        sizes = np.fromiter(map(len, objects + arrays), np.int64)
        parents = np.repeat(np.concatenate([object_indices, array_indices]), sizes)
        paths = _build_child_paths(paths.take(parents), list(chain(*objects)))
        ids = ids.take(parents)
        values = list(chain(*map(dict.values, objects), *arrays))


def _build_child_paths(parent_paths: pa.Array, keys: list[str]) -> pa.Array:
    """Extend the parent paths: first for object members with ``keys``, then for array elements."""
    try:
        names = pa.array(keys, pa.string())
    except UnicodeEncodeError:
        names = pa.array([key.encode(errors="replace") for key in keys], pa.string())
    object_paths = parent_paths[: len(keys)]
    array_paths = parent_paths[len(keys) :]
    names = pc.if_else(
        pc.is_in(object_paths, pa.array(_PLAYER_KEYED_PATHS)), "*", names
    )
    join = pc.binary_join_element_wise
    return pa.concat_arrays(
        [join(object_paths, names, "."), join(array_paths, "[]", "")]
    )


def _parse(body: str | None) -> object:
    try:
        return json.loads(body or "", parse_int=float)
    except (ValueError, RecursionError):
        return b""
