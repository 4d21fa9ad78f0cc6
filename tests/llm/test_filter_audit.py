import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from matchvault.llm import queries
from matchvault.llm.filter_audit import (
    DuplicateFilter,
    audit_filter_orders,
    find_cheapest_orders,
    quality_filters,
    store_failures,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    random_text,
    table,
    make_dirty_df,
)

DISTINCT_WORDS = [f"w{n}" for n in range(200)]
BOUNDARY_TEXTS = [
    *(" ".join(DISTINCT_WORDS[:count]) for count in (199, 200)),
    *(
        " ".join(DISTINCT_WORDS[:100] * 2 + extra_words)
        for extra_words in ([], ["w0"], ["W0"])
    ),
    *("ABC" + "😀" * count for count in (96, 97)),
    " ".join(DISTINCT_WORDS) + " ÄÖÜ" * 300,
]


def failed_filters(text: str, previous_texts: list[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in previous_texts,
    }
    return {name for name in failure_flags if failure_flags[name]}


def brute_force(
    doc_failures: list[set[str]], partition: str, ids: set[int], labels: list[set]
) -> list[tuple]:
    """Compute the expected audit rows by applying the filters sequentially in every order."""
    rows, shapley = [], Counter()
    for order in permutations("ABCDE"):
        remaining = set(ids)
        for step, name in enumerate(order, 1):
            failing = {n for n in ids if name in doc_failures[n]}
            removed, remaining = remaining & failing, remaining - failing
            exclusive = [n for n in ids if doc_failures[n] == {name}]
            id_sets = (
                remaining,
                removed,
                failing - removed,
                exclusive,
                *[removed & labelled for labelled in labels],
            )
            rows.append((partition, "".join(order), step, *map(len, id_sets), name))
            shapley[name] += len(removed)
    return [(*row[:-1], shapley[row[-1]], row[-1]) for row in rows]


def test_edge_case_documents_match_brute_force(spark, out):
    base_texts = [
        random_text(150 + 100 * (n % 2), n % 29, (40, 5000)[n % 5 > 1])
        for n in range(150)
    ]
    mixed = [text if n % 7 else f"{text}|" for n, text in enumerate(base_texts)]
    texts = [
        *EDGE_CASE_TEXTS,
        *BOUNDARY_TEXTS,
        *mixed,
        *map(str.upper, mixed[::3]),
        *["HOT & COLD"] * 100,
    ]
    filled_texts = [text or "" for text in texts]
    doc_failures = [
        failed_filters(text, filled_texts[:n]) for n, text in enumerate(filled_texts)
    ]
    docs = make_dirty_df(documents(spark, texts)).selectExpr(
        "*", "1 AS part", "2 AS test_0", "3 AS bit"
    )
    failures = store_failures(docs, quality_filters(), F.col("lang"), out)
    for name, ids in failures.ids.items():
        assert rows_of(ids) == [
            (n,) for n in range(len(texts)) if name in doc_failures[n]
        ]

    labels = {"good": [*range(0, 400, 2), 0, 0, None], "toxic": [3, 20, 21, -1]}
    label_dfs = {
        name: table(spark, zip(ids), "doc_id int") for name, ids in labels.items()
    }
    expected = []
    labelled_ids = list(map(set, labels.values()))
    for first_id, partition in enumerate(("en", "de", "")):
        expected += brute_force(
            doc_failures, partition, set(range(first_id, len(texts), 3)), labelled_ids
        )
    assert_same_rows(audit_filter_orders(failures, label_dfs), expected)


def test_supports_custom_filters_and_orders(spark, out):
    filters = {
        "short": F.length("text") < 2,
        "same_source": DuplicateFilter(F.col("source")),
    }
    docs = documents(spark, ["aa", "b", None, "c", "d", "ee"])
    failures = store_failures(docs, filters, F.lit("all"), out)
    assert rows_of(
        audit_filter_orders(failures, {}, [("short", "same_source")], " > ")
    ) == [
        ("all", "short > same_source", 1, 3, 3, 0, 2, 3, "short"),
        ("all", "short > same_source", 2, 2, 1, 1, 1, 1, "same_source"),
    ]
    with pytest.raises(ValueError):
        audit_filter_orders(failures, {}, [("short",)])


def test_empty_input(spark, out):
    failures = store_failures(
        documents(spark, []), quality_filters(), F.col("lang"), out
    )
    assert audit_filter_orders(failures, {"good": documents(spark, [])}).collect() == []


def test_job_matches_duckdb(spark, sample_dir):
    expected = query_duckdb(queries.FILTER_INTERACTIONS_SQL, sample_dir)
    assert len(expected) == 4 * 600
    assert_same_rows(queries.filter_interactions(spark, sample_dir), expected)


def test_cheapest_order_matches_exhaustive_search(spark, out):
    divisors = {"x": 2, "y": 3, "z": 5}
    costs = {"x": 9, "y": 0.5}
    docs = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS parity")
    filters = {
        name: docs["doc_id"] % divisor == 0 for name, divisor in divisors.items()
    }
    audit = audit_filter_orders(store_failures(docs, filters, docs["parity"], out), {})

    def evaluate_order(
        order: tuple[str, ...], remaining: list[int]
    ) -> tuple[float, str]:
        cost = 0.0
        for name in order:
            cost += costs.get(name, 0) * len(remaining)
            remaining = [doc_id for doc_id in remaining if doc_id % divisors[name]]
        return cost, "".join(order)

    expected = []
    for parity in (0, 1):
        ranked = sorted(
            evaluate_order(order, list(range(parity, 60, 2)))
            for order in permutations(divisors)
        )
        expected.append((str(parity), ranked[0][1], ranked[0][0], ranked[-1][0]))
    assert_same_rows(find_cheapest_orders(audit, costs), expected)
