from collections import Counter

import numpy as np
import pytest

from matchvault.llm import queries
from matchvault.llm.mixing import Margin, mix_documents, build_mixture_report, rake
from matchvault.llm.topics import assign_topics
from matchvault.operators import joins
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, make_dirty_df

LANGUAGE_TEXT_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture
def skewed(spark):
    """Return documents where one source has half the rows and language correlates with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "array('web', 'web', 'books', NULL)[int(id % 4)] AS source",
        "IF(pmod(hash(id), 10) < 4 + id % 4, 'en', 'de') AS lang",
        "IF(pmod(hash(id, 1), 3) = 0, 'law', 'sport') AS topic",
        "10 + id % 37 AS n_tokens",
    )


@pytest.fixture(params=["in_memory", "as_table"])
def any_plan(request, monkeypatch):
    if request.param == "as_table":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


def count_tokens_by(rows: list, column: str, weight_column: str | None) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return totals


def token_shares(totals: dict) -> dict:
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


def reference_targets(rows: list, margin: Margin, fraction: float) -> dict:
    """Return target token counts per value, scaled by bisection to meet the sampling fraction."""
    available = count_tokens_by(rows, margin.column, None)
    low, high = 0, available.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            value: min(n, scale * n**margin.exponent) for value, n in available.items()
        }
        under_budget = sum(targets.values()) < fraction * available.total()
        low, high = (scale, high) if under_budget else (low, scale)
    return targets


def reference_rates(rows: list, targets: dict, fraction: float) -> list:
    """Compute sampling rates by per-document raking (iterative proportional fitting)."""
    docs = [row.asDict() | {"rate": fraction} for row in rows]
    for column, target in 20 * list(reversed(targets.items())):
        sampled = Counter()
        for doc in docs:
            sampled[doc[column]] += doc["n_tokens"] * min(doc["rate"], 1)
        for doc in docs:
            doc["rate"] *= target[doc[column]] / sampled[doc[column]]
    return [min(doc["rate"], 1) for doc in docs]


def test_raking_meets_margins_and_preserves_odds_ratio():
    available = np.array([[40.0, 10], [20, 30]])
    rates = rake(available, [np.array([10.0, 20]), np.array([15.0, 15])], 0.3)
    sampled = rates * available
    assert [*sampled.sum(axis=1), *sampled.sum(axis=0)] == pytest.approx(
        [10, 20, 15, 15]
    )
    assert rates[0, 0] * rates[1, 1] == pytest.approx(rates[0, 1] * rates[1, 0])


def test_raking_converges_for_nearly_monolingual_sources():
    available = np.array([[1e9, 1e3], [1e3, 1e9]])
    rates = np.outer([1, 1.5], [0.3, 0.2])
    targets = [(available * rates).sum(axis=1), (available * rates).sum(axis=0)]
    np.testing.assert_allclose(rake(available, targets, 0.3), rates, rtol=0.01)


def test_reports_conflicting_margins(spark, any_plan, caplog):
    rows = [(n, "ab"[n % 2], ("en", "de")[n % 2], 10) for n in range(100)]
    docs = table(spark, rows, "doc_id long, source string, lang string, n_tokens long")
    margins = [Margin("source", {"a": 3, "b": 1}), Margin("lang", {"en": 1, "de": 1})]
    mixed_df = mix_documents(docs, margins, 0.4)
    assert rows_of(mixed_df.select("missed_margins").distinct()) == [("lang",)]
    assert "2 targets are missed" in caplog.text
    expected = [
        ("lang", "de", 500, 200.0, 100.0, False),
        ("lang", "en", 500, 200.0, 300.0, False),
        ("source", "a", 500, 300.0, 300.0, True),
        ("source", "b", 500, 100.0, 100.0, True),
    ]
    assert_same_rows(
        build_mixture_report(mixed_df, margins, 0.4).drop("drawn"), expected
    )


def test_sample_meets_all_three_targets(spark, skewed):
    margins = [
        Margin("source", {"web": 0.3, "books": 0.45, None: 0.25}),
        Margin("lang", {"en": 0.5, "de": 0.5}),
        Margin("topic", {"law": 0.4, "sport": 0.6}),
    ]
    rows = mix_documents(skewed, margins, 0.4).collect()
    assert len(rows) == 40_000 and max(row.probability for row in rows) == 1
    assert {row.missed_margins for row in rows} == {""}
    sampled, total = (
        count_tokens_by(rows, "lang", weight).total()
        for weight in ("probability", None)
    )
    assert sampled == pytest.approx(0.4 * total)
    for margin in margins:
        expected_shares = token_shares(
            count_tokens_by(rows, margin.column, "probability")
        )
        assert expected_shares == pytest.approx(margin.weights)
        selected_shares = token_shares(count_tokens_by(rows, margin.column, "selected"))
        assert selected_shares == pytest.approx(margin.weights, abs=0.015)
    assert_same_rows(mix_documents(skewed.repartition(5), margins, 0.4), rows)


def test_fully_samples_undersized_source_and_excludes_unlisted_source(spark, skewed):
    margin = Margin("source", {"web": 1, "books": 9, "gone": 5})
    rows = mix_documents(skewed, [margin], 0.5).collect()
    sampled = count_tokens_by(rows, "source", "probability")
    available = count_tokens_by(rows, "source", None)
    remaining_budget = 0.5 * available.total() - available["books"]
    assert sampled == pytest.approx(
        {"books": available["books"], "web": remaining_budget, None: 0}
    )


def test_each_long_tail_source_has_its_own_target(spark, any_plan):
    docs = spark.range(1000).selectExpr(
        "id doc_id", "greatest(id, 799) source", "1 n_tokens"
    )
    rows = mix_documents(docs, [Margin("source", exponent=0)], 0.2).collect()
    expected = dict.fromkeys(range(799, 1000), 200 / 201)
    assert count_tokens_by(rows, "source", "probability") == pytest.approx(expected)


def test_high_cardinality_margins_match_brute_force(spark, any_plan):
    """Cover one large source, 1,200 small sources, and 20 sources small enough to be fully sampled."""
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 20 THEN -1 - id WHEN id % 4 > 0 THEN pmod(hash(id), 1200) END AS source",
        "nullif(pmod(hash(id, 1), 120), 0) AS lang",
        "pmod(hash(id, 2), 3) AS topic",
        "IF(id < 20, 1, 10 + id % 37) AS n_tokens",
    )
    rows = mix_documents(docs, queries.MIXTURE, 0.3).collect()
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert [len({row[column] for row in rows}) for column in ("source", "lang")] == [
        1221,
        120,
    ]
    assert [row.probability for row in rows if row.doc_id < 20] == pytest.approx(
        [1] * 20
    )

    targets = {
        margin.column: reference_targets(rows, margin, 0.3)
        for margin in queries.MIXTURE
    }
    for column, target in targets.items():
        assert count_tokens_by(rows, column, "probability") == pytest.approx(target)
    np.testing.assert_allclose(
        [row.probability for row in rows], reference_rates(rows, targets, 0.3)
    )


def test_job_smooths_source_and_language_shares_and_preserves_topic_shares(
    spark, sample_dir
):
    rows = queries.source_mixture(spark, sample_dir).collect()
    for margin in queries.MIXTURE:
        available = count_tokens_by(rows, margin.column, None)
        target_shares = token_shares(
            {value: tokens**margin.exponent for value, tokens in available.items()}
        )
        expected_shares = token_shares(
            count_tokens_by(rows, margin.column, "probability")
        )
        assert expected_shares == pytest.approx(target_shares, abs=1e-6)


def test_topics_group_by_subject_rather_than_language(spark):
    rng, rows = np.random.default_rng(0), []
    for doc_id in range(600):
        lang, subject = ["en", "de", None][doc_id % 3], doc_id // 3 % 2
        words = [f"{lang}{n}" for n in rng.integers(30, size=80)]
        words += [f"{lang}on{subject}x{n}" for n in rng.integers(20, size=20)]
        rows.append((doc_id, lang, " ".join(words), subject))
    docs = table(spark, rows, f"{LANGUAGE_TEXT_SCHEMA}, subject int")
    assignments = assign_topics(docs, topics=24).collect()
    assert [row.n_tokens for row in assignments] == [100] * 600
    subjects = {(row.lang, row.topic, row.subject) for row in assignments}
    assert len(subjects) == len({(row.lang, row.topic) for row in assignments})

    coarse_topics_df = assign_topics(docs, topics=3)
    assert len({(row.lang, row.topic) for row in coarse_topics_df.collect()}) >= 6
    assert_same_rows(assign_topics(docs.repartition(5), topics=3), coarse_topics_df)


def test_equivalent_texts_share_a_topic_and_all_words_are_counted(spark):
    texts = ["Court and PRICE, price", "court and price price", "priceless", None, ""]
    docs = table(
        spark, [(n, "en", text) for n, text in enumerate(texts)], LANGUAGE_TEXT_SCHEMA
    )
    rows = assign_topics(docs).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [4, 4, 1, 0, 0]
    assert (rows[0].topic, rows[3].topic) == (rows[1].topic, rows[4].topic)
    assert len({row.topic for row in rows}) == 3


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None, ""], []], ids=["odd", "blank", "none"]
)
def test_edge_case_documents_get_valid_probabilities(spark, texts):
    rows = queries.sample_mixture(make_dirty_df(documents(spark, texts))).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert all(0 <= row.probability <= 1 for row in rows)
