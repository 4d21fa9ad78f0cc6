"""Audit the removals, redundancy and cost of each filter in a cleaning pipeline, for every order.

The texts are scanned once to store the ids that fail each filter; the rest is joins on ids. The
documents that reach a step depend only on the set of preceding filters, its *prefix*, and not on
their order. The 600 steps across all orders of five filters therefore need only 32 prefixes:

* kept, per prefix: the documents anti-joined with the ids that fail the prefix's filters;
* removed, per filter: the documents semi-joined with its ids and anti-joined with the prefix's;
* redundant, per filter: the same documents, semi-joined with the prefix's ids instead;
* lost, per label: the removals among the documents semi-joined with the label's ids.

Prefixes are encoded as bitmasks in the join condition, so one join handles all of them. Each id is
shuffled once, and rows are exploded by prefix only after the shuffle.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.llm.tables import deduplicate_by_id
from matchvault.operators.joins import skew_safe_join, union_all
from matchvault.session import materialize, run_concurrently, estimate_num_tasks
from matchvault.storage.table import Table

_STEP_SCHEMA = "filter_order string, step int, filter string, bit long, prefix long"


class DuplicateFilter(NamedTuple):
    """A filter that rejects a document if one with a smaller id has the same non-null ``key``."""

    key: Column


class FilterFailures(NamedTuple):
    """The ``(doc_id, part)`` of all ``documents``, and a table of failing ``doc_id`` per filter."""

    documents: DataFrame
    ids: Mapping[str, DataFrame]


def quality_filters() -> dict[str, Column | DuplicateFilter]:
    """Return five common quality filters on the full ``text``, treating null as empty.

    A rejects short texts, B repetitive texts, C texts with many uppercase letters, D texts with
    markup or junk symbols, and E duplicates. A text exactly at a threshold passes.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    num_words, num_distinct = (
        F.size(array).cast("long") for array in (words, F.array_distinct(words))
    )
    num_uppercase = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[A-Z]+", "")
    )
    return {
        "A": num_words < 200,
        "B": 100 * num_distinct < 50 * num_words,
        "C": 100 * num_uppercase.cast("long") > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(F.unhex(F.sha2(text, 256))),
    }


def store_failures(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: Column,
    folder: str,
) -> FilterFailures:
    """Evaluate every filter on every document, and write each filter's failing ids to ``folder``.

    A filter is either a failure predicate, where null passes, or a :class:`DuplicateFilter`. A null
    ``part`` becomes the empty string. Rows with a null id are dropped, duplicate ids count once,
    and columns that no filter reads are ignored.
    """
    spark = docs.sparkSession
    filter_exprs = [
        rule.key if isinstance(rule, DuplicateFilter) else rule
        for rule in filters.values()
    ]
    evaluated = docs.select(
        docs["doc_id"].cast("long"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        *[expr.alias(f"test_{index}") for index, expr in enumerate(filter_exprs)],
    )
    evaluated = deduplicate_by_id(materialize(evaluated))

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(spark, f"{folder}/{name}", df.schema)
        table.replace(df)
        return table.read()

    def write_failing_ids(index: int, name: str) -> DataFrame:
        column = f"test_{index}"
        if not isinstance(filters[name], DuplicateFilter):
            return write_table(
                f"failing/{name}", evaluated.where(column).select("doc_id")
            )
        first_id = F.min("doc_id").alias("first")
        group_size = F.count("*").alias("size")
        groups = evaluated.groupBy(column).agg(first_id, group_size)
        duplicates = skew_safe_join(
            evaluated.select("doc_id", column), groups.where("size > 1"), column
        )
        return write_table(
            f"failing/{name}", duplicates.where("doc_id > first").select("doc_id")
        )

    documents, *ids = run_concurrently(
        spark,
        partial(write_table, "documents", evaluated.select("doc_id", "part")),
        *[
            partial(write_failing_ids, *indexed_name)
            for indexed_name in enumerate(filters)
        ],
    )
    return FilterFailures(documents, dict(zip(filters, ids)))


def audit_filter_orders(
    failures: FilterFailures,
    labels: Mapping[str, DataFrame],
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` (all orders by default) and ``step``.

    * ``kept``: remaining after the step. ``removed``: dropped by the step.
    * ``redundant``: failing the step's filter, but removed earlier.
    * ``unique_fails``: failing only the step's filter.
    * ``<label>_lost``: removed by the step and listed by ``doc_id`` in that label's table in
      ``labels``. Null, unknown and duplicate ids in the table do not affect the counts.
    * ``shapley``: the filter's removals, summed over the orders. Divide by the number of orders to
      get its average marginal contribution to the total removed (its Shapley value).

    Zero counts are included. Only parts with a document appear, so empty input gives empty output.
    """
    bits = {name: 1 << index for index, name in enumerate(failures.ids)}
    steps = _steps(bits, permutations(bits) if orders is None else orders, separator)
    full_mask = sum(bits.values())
    leave_one_out_masks = [full_mask - bit for bit in bits.values()]
    prefixes = {full_mask, *leave_one_out_masks, *(step["prefix"] for step in steps)}
    counts = materialize(_count_by_prefix(failures, labels, bits, sorted(prefixes)))

    kept_counts = counts.where("bit = 0").selectExpr(
        "part", "prefix AS applied", "kept"
    )
    exploded_steps = F.inline(
        F.from_json(F.lit(json.dumps(steps)), f"array<struct<{_STEP_SCHEMA}>>")
    )
    filter_window = Window.partitionBy("part", "bit")
    unique_fails = counts.where(F.col("prefix") + F.col("bit") == full_mask)
    return (
        kept_counts.where("applied = 0")
        .select("part", exploded_steps)
        .withColumn("applied", F.col("prefix") + F.col("bit"))
        .join(kept_counts, ["part", "applied"], "left")
        .join(counts.drop("kept"), ["part", "prefix", "bit"], "left")
        .join(
            unique_fails.selectExpr("part", "bit", "removed AS unique_fails"),
            ["part", "bit"],
            "left",
        )
        .fillna(0)
        .select(
            *(
                "part",
                "filter_order",
                "step",
                "kept",
                "removed",
                "redundant",
                "unique_fails",
            ),
            *[f"{label}_lost" for label in labels],
            F.sum("removed").over(filter_window).alias("shapley"),
            "filter",
        )
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the lowest-cost ``filter_order`` for each ``part`` of :func:`audit_filter_orders`.

    All orders keep the same documents, but a filter only incurs cost for those that reach it.
    ``costs`` maps each filter to its cost per document, defaulting to 0. The result includes the
    best order's ``cost`` and the ``worst_cost`` of any order. Ties go to the first order by name.
    """
    unit_cost = F.lit(0.0)
    for name, cost in costs.items():
        unit_cost = F.when(F.col("filter") == name, float(cost)).otherwise(unit_cost)
    # Sum in ascending order so that floating-point rounding does not depend on the step order.
    step_costs = F.sort_array(
        F.collect_list(unit_cost * (F.col("kept") + F.col("removed")))
    )
    total_cost = F.aggregate(step_costs, F.lit(0.0), lambda acc, x: acc + x)
    return (
        audit.groupBy("part", "filter_order")
        .agg(total_cost.alias("cost"))
        .groupBy("part")
        .agg(
            F.min(F.struct("cost", "filter_order")).alias("best"),
            F.max("cost").alias("worst"),
        )
        .selectExpr("part", "best.filter_order", "best.cost", "worst AS worst_cost")
    )


def _steps(
    bits: Mapping[str, int], orders: Iterable[Sequence[str]], separator: str
) -> list[dict]:
    steps = []
    for order in dict.fromkeys(map(tuple, orders)):
        if sorted(order) != sorted(bits):
            raise ValueError(f"{order} is no order of the filters {list(bits)}")
        for step, name in enumerate(order, 1):
            prefix = sum(bits[prev_filter] for prev_filter in order[: step - 1])
            step_fields = {
                "filter_order": separator.join(order),
                "step": step,
                "filter": name,
            }
            steps.append(step_fields | {"bit": bits[name], "prefix": prefix})
    return steps


def _count_by_prefix(
    failures: FilterFailures,
    labels: Mapping[str, DataFrame],
    bits: Mapping[str, int],
    prefixes: list[int],
) -> DataFrame:
    """Count documents per ``part``, ``prefix`` and next filter's ``bit`` (0 for ``kept`` counts)."""
    num_tasks = estimate_num_tasks(
        failures.documents.sparkSession, failures.documents.count() * len(bits)
    )

    def repartition_by_id(df: DataFrame) -> DataFrame:
        return df.repartition(num_tasks, df.columns[0])

    def join_failures(df: DataFrame, how: str, mask_col: str) -> DataFrame:
        """Join with the ids failing any filter in a bitmask. ``num_tasks`` bounds the hash table size."""
        join_condition = F.expr(
            f"doc_id = failing_id AND {mask_col} & failing_bit != 0"
        )
        return df.join(failing_ids.hint("shuffle_hash"), join_condition, how)

    def explode_failures(docs: DataFrame) -> DataFrame:
        """Return one row per document, failed filter and prefix that excludes that filter."""
        failed = join_failures(
            docs.withColumn("bit", explode_masks(bits.values())), "left_semi", "bit"
        )
        return failed.withColumn("prefix", explode_masks(prefixes)).where(
            "prefix & bit = 0"
        )

    def explode_masks(masks: Iterable[int]) -> Column:
        return F.explode(F.lit(list(masks)).cast("array<long>"))

    tables = [
        ids.select("doc_id", F.lit(bits[name])) for name, ids in failures.ids.items()
    ]
    failing_ids = repartition_by_id(
        union_all(table.toDF("failing_id", "failing_bit") for table in tables)
    )
    docs = repartition_by_id(failures.documents)
    relations = {
        "kept": join_failures(
            docs.withColumn("prefix", explode_masks(prefixes)), "left_anti", "prefix"
        ),
        "removed": join_failures(explode_failures(docs), "left_anti", "prefix"),
        "redundant": join_failures(explode_failures(docs), "left_semi", "prefix"),
    }
    for label, ids in labels.items():
        label_ids = repartition_by_id(
            ids.select(ids["doc_id"].cast("long")).distinct()
        ).hint("shuffle_hash")
        labelled_docs = docs.join(label_ids, "doc_id", "left_semi")
        relations[f"{label}_lost"] = join_failures(
            explode_failures(labelled_docs), "left_anti", "prefix"
        )

    def count_docs(name: str, df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("doc_id").columns).agg(F.count("*").alias(name))

    counts = union_all(
        (count_docs(*relation) for relation in relations.items()), allow_missing=True
    )
    sums = [F.sum(name).alias(name) for name in relations]
    return counts.fillna(0).groupBy("part", "prefix", "bit").agg(*sums)
