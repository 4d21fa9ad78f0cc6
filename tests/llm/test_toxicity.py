import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchvault.llm import convnet, queries, toxicity
from matchvault.llm.convnet import ConvNet, TrainingConfig, extract_word_features
from matchvault.llm.toxicity import SampleSize, calibrate_thresholds, screen_documents
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    table,
    make_dirty_df,
    random_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ["Grubwit", "snarfle", "blögnut"]


def make_text_with_phrases(seed: int, *phrases: str) -> str:
    words = random_words(40, seed, vocabulary=200)
    rng = random.Random(seed)
    for phrase, position in zip(phrases, rng.sample(range(0, 40, 4), len(phrases))):
        words[position] = phrase
    return " ".join(words)


def make_labelled_texts(count: int) -> tuple[list[str], list[tuple]]:
    texts = [
        make_text_with_phrases(n, *[INSULTS[n % 3]] * (n % 4 == 0))
        for n in range(count)
    ]
    return texts, [(n, int(n % 4 == 0)) for n in range(count)]


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    benign_phrases = [["go"], ["away"], ["go", "away"]]
    texts = [
        make_text_with_phrases(n, *(["go away"] if n % 2 else benign_phrases[n % 3]))
        for n in range(1200)
    ]
    features = extract_word_features(pa.array(texts))
    labels = np.arange(1200.0) % 2
    net = ConvNet.fit(features[:1000], labels[:1000], TrainingConfig(epochs=12))
    assert ((net.scores(features[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def reference_score(net: ConvNet, features: np.ndarray) -> float:
    """Score a text with a naive forward pass that loops over words and windows."""
    embedding_by_hash = dict(zip(net.hashes.tolist()[1:], net.embeddings[1:]))
    vectors = [
        sum(embedding_by_hash.get(h, net.embeddings[0]) for h in word)
        for word in features.tolist()
    ]
    width = net.filters.shape[1]
    padded = np.array(vectors + [net.embeddings[0]] * width)
    logit = net.intercept[0]
    for kernel, bias, weight in zip(net.filters, net.biases, net.weights):
        responses = [
            (padded[start : start + width] * kernel).sum()
            for start in range(len(vectors) + 1)
        ]
        logit += weight * max(max(responses) + bias, 0)
    return 1 / (1 + np.exp(-logit))


def test_scores_and_gradients_match_reference_forward_pass(monkeypatch):
    texts, label_rows = make_labelled_texts(60)
    features = extract_word_features(pa.array(texts))
    labels = np.array(label_rows, float)[:, 1]
    net = ConvNet.fit(features, labels, TrainingConfig(min_steps=5))
    for name in ("embeddings", "filters", "biases", "weights", "intercept"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    monkeypatch.setattr(convnet, "_WORDS_PER_PASS", 7)
    eval_features = features[:5] + extract_word_features(
        pa.array(["", "unseen", INSULTS[0]])
    )
    np.testing.assert_allclose(
        net.scores(eval_features),
        [reference_score(net, text) for text in eval_features],
    )

    def compute_loss() -> float:
        scores = np.array([reference_score(net, text) for text in features[:5]])
        return -np.log(np.where(labels[:5], scores, 1 - scores)).sum()

    peaks = np.stack([net._peaks(net._rows(text)) for text in features[:5]])
    word_grads, dense_grads = net._gradients(peaks, labels[:5])
    embedding_grads = np.zeros(net.embeddings.shape)
    np.add.at(embedding_grads, peaks, word_grads[..., None, :])
    parameters = net.embeddings[1:], net.filters, net.biases, net.weights, net.intercept
    for values, gradient in zip(parameters, [embedding_grads[1:], *dense_grads]):
        # Kernel weights beyond a filter's width are zero padding, not trainable parameters.
        perturbation = np.random.default_rng(0).normal(0, 1e-8, values.shape) * (
            values != 0
        )
        loss_before = compute_loss()
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_thresholds_use_calibration_fold_and_are_inclusive(spark, monkeypatch):
    docs = spark.range(400).selectExpr("id AS doc_id", "'text' AS text", "'en' AS lang")
    in_fold = toxicity.is_for_calibration(F.col("doc_id"))
    is_toxic = F.col("doc_id") % 2 == 0
    training_labels = []
    # Synthetic scores: the best threshold is 0.25 on the calibration fold but would be 0.3 on the rest.
    toxic_score = F.when(in_fold, 0.25).otherwise(0.9)
    clean_score = F.when(in_fold, 0.1).otherwise(0.27)
    scored = docs.withColumn(
        "score", F.when(is_toxic, toxic_score).otherwise(clean_score)
    )
    monkeypatch.setattr(
        toxicity,
        "fit_classifier",
        lambda _, labels_df, *args: training_labels.append(labels_df),
    )
    monkeypatch.setattr(toxicity, "score_documents", lambda *_: scored)
    screened = screen_documents(docs, docs.withColumn("toxic", is_toxic))
    assert training_labels[0].where(in_fold).isEmpty()
    decisions = (
        screened.where(in_fold).select("score", "threshold", "rejected").distinct()
    )
    assert_same_rows(decisions, [(0.1, 0.25, False), (0.25, 0.25, True)])


def test_scores_untruncated_texts_and_edge_case_rows(spark):
    texts, labels = make_labelled_texts(300)
    text_ending_in_insult = (
        f"{random_text(50_000, 1, vocabulary=200)} {INSULTS[0].upper()}!"
    )
    docs = make_dirty_df(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, text_ending_in_insult])
    )
    labels_df = table(
        spark, [*labels[:200], (1, None), (None, 1), (4, 0), (10**6, 1)], LABEL_SCHEMA
    )
    rows = screen_documents(docs, labels_df).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    toxic_ids = {None, *range(0, 300, 4), 300 + len(EDGE_CASE_TEXTS)}
    assert {row.doc_id for row in rows if row.rejected} == toxic_ids


def test_training_sample_respects_size_limits(spark, monkeypatch):
    texts, labels = make_labelled_texts(300)
    training_labels = []
    monkeypatch.setattr(
        ConvNet, "fit", lambda texts, labels, _: training_labels.append(sorted(labels))
    )
    for sample_size in (SampleSize(documents=3), SampleSize(text_bytes=650)):
        screen_documents(
            documents(spark, texts), table(spark, labels, LABEL_SCHEMA), sample_size
        )
    assert training_labels == [[0, 0, 0, 1, 1, 1]] * 2


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a", None], []), (["a", "b"], [(0, 1)])]
)
def test_insufficient_training_data_yields_zero_scores(spark, texts, labels):
    result = screen_documents(
        documents(spark, texts), table(spark, labels, LABEL_SCHEMA)
    )
    assert [(row.score, row.rejected) for row in result.collect()] == [
        (0, False)
    ] * len(texts)


def test_calibrates_thresholds_per_language(spark):
    rows = [
        *[("en", 0.9, True), ("en", 0.1, False)],
        *[("de", 0.125, True), ("de", 0.02, False)],
        *[
            (None, 0.9, True),
            (None, 0.555, False),
            ("fr", 0.9, False),
            ("es", 0.0, True),
        ],
    ]
    thresholds = calibrate_thresholds(
        table(spark, rows, "lang string, score double, toxic boolean")
    )
    assert_same_rows(thresholds, [("en", 0.3), ("de", 0.12), (None, 0.56)])


def test_held_out_f1_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs)) > 0.8

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    table(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3)
    monolingual_docs = docs.selectExpr("doc_id", "text", "'xx' AS lang")
    rescored = queries.screen_toxicity(spark, monolingual_docs, str(tmp_path))
    assert_same_rows(
        rescored.select("doc_id", "score"), [(row.doc_id, row.score) for row in rows]
    )
