"""Score documents for toxicity and reject them using a threshold calibrated per language.

The model is trained on a bounded sample of labelled texts and broadcast. Inference runs on the
executors over every word of every document, without shuffling texts. A score depends only on the
text.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.llm.convnet import ConvNet, TrainingConfig, extract_word_features
from matchvault.llm.tables import map_texts
from matchvault.llm.words import rebatch_by_size
from matchvault.operators.joins import skew_safe_join
from matchvault.session import materialize

DEFAULT_THRESHOLD = 0.3
_THRESHOLD_STEPS = 100
# One of these folds is excluded from training and used to calibrate the thresholds.
_CALIBRATION_FOLDS = 8
# A language with fewer toxic documents in the calibration fold uses the default threshold.
_MIN_TOXIC_DOCS = 10
_CHUNK_ROWS = 4096
_SAMPLE_PARTS = 8


@dataclass(frozen=True)
class SampleSize:
    """Per-label limits on the number of documents and bytes of text in the training sample."""

    documents: int = 6000
    text_bytes: int = 20 * 2**20


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fixed 25% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def is_for_calibration(doc_id: Column) -> Column:
    """Return whether a document is in the threshold calibration fold.

    A separate fold is needed because the model is overconfident on its training data.
    """
    return F.pmod(F.hash(doc_id.cast("long")), _CALIBRATION_FOLDS) == 0


def screen_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: SampleSize = SampleSize(),
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return ``(doc_id, lang, score, threshold, rejected)`` for each ``(doc_id, text, lang)`` row.

    ``labels_df`` holds the ``(doc_id, toxic)`` training labels, with one fold used for calibration.
    Null labels are ignored, and a document with several labels is toxic if any of them is. Null and
    empty texts are scored like a text with no known words. If the sample lacks either toxic or
    clean texts, no model is trained and all scores are 0.

    Duplicate rows and rows with a null id are kept. A null language forms its own group, and a
    score equal to the threshold is rejected. Texts are never truncated, other columns are ignored,
    and empty input gives empty output.
    """
    docs_df = docs_df.select(
        docs_df["doc_id"].cast("long"), "text", docs_df["lang"].cast("string")
    )
    doc_labels_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels_df = materialize(
        doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    is_calibration = is_for_calibration(F.col("doc_id"))
    # If the fold is too small to calibrate any threshold, use it for training instead.
    is_calibration &= (
        doc_labels_df.where(is_calibration & F.col("toxic")).count() >= _MIN_TOXIC_DOCS
    )
    model = fit_classifier(
        docs_df, doc_labels_df.where(~is_calibration), sample_size, training_config
    )
    scored_df = materialize(score_documents(docs_df, model))

    language_key = F.struct("lang").alias("language")
    calibration_df = scored_df.join(doc_labels_df.where(is_calibration), "doc_id")
    thresholds_df = calibrate_thresholds(calibration_df, _MIN_TOXIC_DOCS).select(
        language_key, "threshold"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return skew_safe_join(
        scored_df.select("*", language_key), thresholds_df, "language", "left"
    ).select(
        *scored_df.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def fit_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_size: SampleSize,
    training_config: TrainingConfig,
) -> ConvNet | None:
    """Train a classifier on a deterministic pseudo-random sample of texts for each label."""
    texts_df = docs_df.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("draw")
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    labelled_df = texts_df.select("doc_id", "draw", text_bytes).join(
        labels_df, "doc_id"
    )
    labelled_df = materialize(
        labelled_df.where(F.col("size") <= sample_size.text_bytes).distinct()
    )
    labels_by_hash = {}
    for toxic in (False, True):
        candidates = (
            labelled_df.where(F.col("toxic") == toxic)
            .orderBy("draw")
            .limit(sample_size.documents)
        )
        candidates = candidates.toArrow()
        within_budget = (
            np.cumsum(candidates["size"].to_numpy(), dtype=np.int64)
            <= sample_size.text_bytes
        )
        if not within_budget.any():
            logging.getLogger(__name__).warning(
                "no text has toxic = %s, so all score 0", toxic
            )
            return None
        labels_by_hash |= dict.fromkeys(
            candidates["draw"].filter(within_budget).to_pylist(), toxic
        )

    sample_hashes_df = F.broadcast(
        docs_df.sparkSession.createDataFrame(pa.table({"draw": list(labels_by_hash)}))
    )
    features = _collect_features(
        texts_df.join(sample_hashes_df, "draw", "left_semi").dropDuplicates(["draw"])
    )
    labels = np.array(list(labels_by_hash.values()), np.float64)
    return ConvNet.fit(
        [features[doc_hash] for doc_hash in labels_by_hash], labels, training_config
    )


def score_documents(docs_df: DataFrame, model: ConvNet | None) -> DataFrame:
    """Replace the ``text`` column with a toxicity ``score`` between 0 and 1."""
    zero_scores_df = docs_df.drop("text", "score").withColumn("score", F.lit(0.0))
    if model is None:
        return zero_scores_df
    # The model's size is bounded by the number of hash slots.
    model_params_bc = docs_df.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, max_rows=_CHUNK_ROWS):
            scores = ConvNet(**model_params_bc.value).scores(
                extract_word_features(batch["text"])
            )
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores))

    return map_texts(
        docs_df.drop("score"), score_batches, zero_scores_df.schema.toNullable()
    )


def calibrate_thresholds(labelled_df: DataFrame, min_toxic_docs: int = 1) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 per language over all ``(lang, score, toxic)`` rows.

    Thresholds are multiples of 0.01, and ties go to the one closest to the default. Languages with
    no clean rows or fewer than ``min_toxic_docs`` toxic rows are omitted.
    """
    step, toxic = F.col("step"), F.col("toxic")
    histogram_df = labelled_df.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_rejected = (F.col("bin") >= step).cast("long")
    true_positives = F.sum(is_rejected * toxic)
    false_positives = F.sum(is_rejected * F.col("clean"))
    has_enough_labels = (F.sum(toxic) >= min_toxic_docs) & (F.sum("clean") > 0)
    f1 = F.when(
        has_enough_labels,
        2 * true_positives / (true_positives + false_positives + F.sum(toxic)),
    ).alias("f1")
    threshold = step / _THRESHOLD_STEPS
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(threshold - DEFAULT_THRESHOLD), step
    )
    return (
        histogram_df.repartition("lang")
        .withColumn("step", steps)
        .groupBy("lang", "step")
        .agg(f1)
        .dropna(subset="f1")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .select("lang", threshold.alias("threshold"))
    )


def _collect_features(sample_df: DataFrame) -> dict[int, np.ndarray]:
    """Extract features on the driver, one partition at a time, without retaining the texts."""
    rows = sample_df.repartition(_SAMPLE_PARTS).toLocalIterator()
    return {
        row.draw: extract_word_features(pa.array([row.text], pa.string()))[0]
        for row in rows
    }
