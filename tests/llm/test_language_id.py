import random
import re
import zlib
from collections import Counter
from unicodedata import category

import numpy as np
import pytest

from matchvault.llm import char_grams, queries
from matchvault.llm.char_grams import NormalizedTexts
from matchvault.llm.language_id import (
    LanguageFilters,
    ProfileConfig,
    fit_filters,
    identify_languages,
    correct_hit_rates,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    make_dirty_df,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
ALPHABET = "abcdefghijklmnopqrstuvwxyzäéж\u0941"
NGRAM_ORDERS = ProfileConfig().orders


def make_language_text(language_id: int, num_words: int, seed: int) -> str:
    """Generate text in a synthetic language defined by 30 random syllables."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(seed)
    syllables = ["".join(language_rng.choices(ALPHABET, k=2)) + "a" for _ in range(30)]
    return ", ".join(
        "".join(text_rng.choices(syllables, k=2)).title() for _ in range(num_words)
    )


# Use more than eight languages so the language bitmask spans multiple bytes.
ROWS = [
    (make_language_text(n, 40, seed), f"l{n:02d}")
    for n in range(11)
    for seed in range(12)
]


def plain_grams(text: str) -> list[str]:
    letters = "".join(c.lower()[0] if category(c)[0] in "LM" else " " for c in text)
    normalized = re.sub(" +", " ", f" {letters} ")
    grams = [
        normalized[i : i + n]
        for n in NGRAM_ORDERS
        for i in range(len(normalized) - n + 1)
    ]
    return [gram for gram in grams if gram != " "]


def reference_shares(texts: list[str], config: ProfileConfig) -> np.ndarray:
    """Return each text's n-gram hit rate per language, using exact sets instead of Bloom filters."""
    counts = {lang: Counter() for _, lang in ROWS}
    for text, lang in ROWS:
        counts[lang].update(set(plain_grams(text)))
    totals = {lang: counter.total() for lang, counter in counts.items()}
    lang_freqs = [
        {gram: n / totals[lang] for gram, n in counter.items()}
        for lang, counter in counts.items()
    ]
    max_freqs = {
        gram: max(freqs.get(gram, 0) for freqs in lang_freqs)
        for gram in set().union(*lang_freqs)
    }
    min_freq = 1 / config.grams_per_language
    ratio = config.rival_ratio
    profiles = [
        {g for g in freqs if freqs[g] >= max(min_freq, ratio * max_freqs[g])}
        for freqs in lang_freqs
    ]
    text_grams = list(map(plain_grams, texts))
    return np.array(
        [
            [np.mean([gram in profile for gram in grams]) for profile in profiles]
            for grams in text_grams
        ]
    )


@pytest.fixture(scope="module")
def filters(spark):
    return fit_filters(table(spark, ROWS, LABELLED_TEXT_SCHEMA))


@pytest.mark.parametrize("window", [5, 2**15])
def test_ngram_hashes_are_consistent_and_collision_free(monkeypatch, window):
    monkeypatch.setattr(char_grams, "_WINDOW", window)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:6]] + [
        "One one",
        "a",
        "",
        make_language_text(1, 30, 1),
    ]
    actual = [Counter() for _ in texts]
    for text_indices, hashes in NormalizedTexts.of(texts).grams(NGRAM_ORDERS):
        for text_index, gram_hash in zip(text_indices, hashes):
            actual[text_index][gram_hash] += 1
    expected = [Counter(plain_grams(text)) for text in texts]
    for hash_counts, gram_counts in [
        *zip(actual, expected),
        (sum(actual, Counter()), sum(expected, Counter())),
    ]:
        assert sorted(hash_counts.values()) == sorted(gram_counts.values())


def test_filters_approximate_exact_sets(spark):
    config = ProfileConfig(grams_per_language=3000)
    texts = [
        f"{make_language_text(n % 11, 30, 100 + n)} {make_language_text(n % 4, 10, n)}"
        for n in range(22)
    ]
    model = fit_filters(table(spark, ROWS, LABELLED_TEXT_SCHEMA), config)
    rows = rows_of(identify_languages(documents(spark, texts), model))
    hit_rates = reference_shares(texts, config)
    assert [row[1] for row in rows] == [f"l{n % 11:02d}" for n in range(22)]
    second_best, best = np.sort(hit_rates)[:, -2:].T
    np.testing.assert_allclose(
        [row[2:] for row in rows], np.c_[best, best - second_best], atol=0.02
    )


def test_corrects_hit_rates_for_false_positives(spark):
    undersized_config = ProfileConfig(filter_bytes=8192)
    model = fit_filters(table(spark, ROWS, LABELLED_TEXT_SCHEMA), undersized_config)
    texts = [
        "".join(random.Random(1).choices([*map(chr, range(0x4E00, 0x5E00))], k=5000))
    ]
    gram_counts, hits = model.hits(texts)
    assert model.slices.nbytes == 8192 and (hits / gram_counts).min() > 0.1
    assert (
        correct_hit_rates(gram_counts, hits, model.false_positive_rates()).max() < 0.03
    )


def test_fit_ignores_duplicates_nulls_and_row_order(spark, filters):
    noisy_rows = [
        *reversed(ROWS),
        *[ROWS[0]] * 500,
        (None, "xx"),
        ("no language", None),
    ]
    refitted = fit_filters(
        make_dirty_df(
            table(spark, noisy_rows, LABELLED_TEXT_SCHEMA).selectExpr(
                "*", "1L AS doc_id"
            )
        )
    )
    assert (
        refitted.languages == filters.languages
        and (refitted.slices == filters.slices).all()
    )


def test_caps_training_sample_and_breaks_ties_by_language_size(spark):
    rows = [(chr(0x4E00 + n), "many") for n in range(200)] + [("a", "few")]
    model = fit_filters(
        table(spark, rows, LABELLED_TEXT_SCHEMA), ProfileConfig(texts_per_language=40)
    )
    result = rows_of(
        identify_languages(documents(spark, [text for text, _ in rows]), model)
    )
    assert [row[1] for row in result] == [lang for _, lang in rows]
    assert sum(row[2] for row in result) == pytest.approx(41)


def test_scores_edge_case_documents_without_truncation(spark, filters):
    long_bilingual_text = (
        f"{make_language_text(1, 9000, 1)} {make_language_text(2, 30_000, 2)}"
    )
    docs = make_dirty_df(
        documents(spark, [*EDGE_CASE_TEXTS, "12 + 3 😀 ́", long_bilingual_text])
    )
    rows = identify_languages(docs, filters).collect()
    assert len(rows) == docs.count() and all(
        0 <= row.margin <= row.score <= 1 for row in rows
    )
    by_id = {row.doc_id: row for row in rows if row.doc_id is not None}
    undetermined = {n: row.score for n, row in by_id.items() if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([0, 1, 2, len(EDGE_CASE_TEXTS)], 0)
    assert by_id[len(EDGE_CASE_TEXTS) + 1].lang_pred == "l02"


def test_empty_input_and_empty_model(spark, filters):
    assert identify_languages(documents(spark, []), filters).collect() == []
    empty_model = fit_filters(documents(spark, []))
    assert rows_of(identify_languages(documents(spark, ["word"]), empty_model)) == [
        (0, "und", 0, 0)
    ]


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    docs = {row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.99

    masked_docs = [
        docs[row.doc_id] | ({"lang": "xx"} if row.held_out else {}) for row in rows
    ]
    table(spark, map(dict.values, masked_docs), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), rows)


def test_filters_round_trip_for_all_or_selected_languages(spark, out):
    slices = np.random.default_rng(0).integers(0, 256, (2, 64), np.uint8) & np.uint8(
        [[255], [7]]
    )
    filters = LanguageFilters(list("kjihgfedcba"), (2, 3), slices)
    filters.to_table(spark).write.parquet(out)
    stored_df = spark.read.parquet(out)
    restored = LanguageFilters.from_table(stored_df)
    assert (restored.languages, restored.orders) == (filters.languages, filters.orders)
    assert np.array_equal(restored.slices, slices)

    texts = ["some made-up words", "", "and others"]
    subset = LanguageFilters.from_table(stored_df.where("lang IN ('a', 'i')"))
    assert subset.languages == ["i", "a"]
    assert np.array_equal(subset.hits(texts)[1], filters.hits(texts)[1][:, [2, 10]])
    empty_model = LanguageFilters.from_table(stored_df.limit(0))
    docs = spark.sql("SELECT 1 AS doc_id, 'words' AS text")
    assert identify_languages(docs, empty_model).first().lang_pred == "und"
    incompatible_df = LanguageFilters(["z"], (4,), slices).to_table(spark)
    with pytest.raises(ValueError, match="differ"):
        LanguageFilters.from_table(stored_df.union(incompatible_df))
