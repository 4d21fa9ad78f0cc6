"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def inline_struct(struct: Column) -> Column:
    """Expand a struct into columns with a generator, evaluating the struct once per row.

    A plain projection would be copied into every filter that Catalyst pushes through it, and
    evaluated once per copy. Predicates on a generator's output are not pushed down.
    """
    return F.inline(F.array(struct))


def size_or_zero(collection: Column) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0)).cast("long")


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    """Sum an integer array as ``data_type``, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_or_empty(array: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(array, F.array())


def flatten_non_null(arrays: Column) -> Column:
    """Flatten nested arrays, skipping null ones, which would make ``flatten`` return null."""
    return F.flatten(F.array_compact(arrays))


def is_run_start(items: Column, index: Column, field: str | None = None) -> Column:
    """Check whether the element at ``index``, or its ``field``, differs from the previous one."""
    current = F.get(items, index)
    previous = F.get(items, index - 1)
    return (
        ~current[field].eqNullSafe(previous[field])
        if field
        else ~current.eqNullSafe(previous)
    )


def deduplicate_sorted(sorted_array: Column, field: str | None = None) -> Column:
    """Deduplicate a sorted array, avoiding ``array_distinct``'s pairwise struct comparisons."""
    return let(
        sorted_array,
        lambda items: F.filter(items, lambda _, i: is_run_start(items, i, field)),
    )
