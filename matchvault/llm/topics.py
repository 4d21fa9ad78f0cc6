"""Derive a topic and token count for each document, for corpora that provide neither.

Topics are k-means clusters of TF-IDF vectors, reduced to a few dimensions by signed feature
hashing. Without adjustment, the clusters would just reproduce the languages. IDF is therefore
computed per language, and each language's common direction is projected out of its vectors.

Both the document frequencies and the clustering use every word of every document. The texts are
read twice and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.llm.clustering import k_means, seed_centroids
from matchvault.llm.tables import deduplicate_by_id, map_texts
from matchvault.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    rebatch_by_size,
    mix64,
)
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import materialize, materialize_and_count

# Number of hash slots for words. Bounds the frequency table that is collected and broadcast.
_SLOTS = 2**19
_DIMENSIONS = 64
# Components are quantized to integers so that sums do not depend on row order.
_UNIT_LENGTH = 1024
_CHUNK_ROWS = 4096


def assign_topics(
    docs_df: DataFrame, topics: int = 8, num_iterations: int = 4
) -> DataFrame:
    """Replace the text of each ``(doc_id, lang, text)`` row with ``topic`` and ``n_tokens``.

    Topics are numbered from 0. Identical texts in the same language get the same topic, and ties go
    to the lowest number. Tokens are whitespace-delimited. Null texts are treated as empty, texts
    are never truncated, and a null language forms its own group. Rows with a null id are dropped,
    the rest are deduplicated by id, and empty input gives empty output. Other columns are
    preserved, except that existing ``topic`` and ``n_tokens`` columns are overwritten.
    """
    docs_df = deduplicate_by_id(docs_df.drop("topic", "n_tokens"))
    language_hash = F.xxhash64(docs_df["lang"].cast("string")).alias("language")
    texts_df = docs_df.select(docs_df["doc_id"].cast("long"), language_hash, "text")
    vectors_df = materialize(_vectors(texts_df, _document_frequencies(texts_df)))
    points_df = materialize(_remove_language_component(vectors_df))
    assignments_df = k_means(
        points_df, seed_centroids(points_df, topics, seed=0), num_iterations
    ).members
    return (
        docs_df.drop("text")
        .join(
            assignments_df.selectExpr("vec_id AS doc_id", "cluster AS topic"), "doc_id"
        )
        .join(vectors_df.select("doc_id", "n_tokens"), "doc_id")
    )


def _document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Count, for each slot, the documents with a word or language that hashes to it."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_SLOTS, np.int64)
        for batch in rebatch_by_size(batches):
            _, slots, _ = _word_counts(batch)
            np.add.at(
                doc_counts, np.append(slots, _hash_to_slots(_language_hashes(batch))), 1
            )
        slots = np.flatnonzero(doc_counts)
        yield pa.record_batch([slots, doc_counts[slots]], names=["slot", "holders"])

    partial_counts_df = map_texts(
        texts_df.drop("doc_id"), count_documents, "slot long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("slot")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_frequencies = np.ones(_SLOTS, np.float32)
    doc_frequencies[totals["slot"].to_numpy()] = totals["holders"].to_numpy()
    return doc_frequencies


def _vectors(texts_df: DataFrame, doc_frequencies: np.ndarray) -> DataFrame:
    """Return ``(doc_id, language, n_tokens, vector)`` with a hashed TF-IDF vector for each text."""
    frequencies_bc = texts_df.sparkSession.sparkContext.broadcast(doc_frequencies)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, max_rows=_CHUNK_ROWS):
            row_idx, slots, counts = _word_counts(batch)
            language_doc_counts = frequencies_bc.value[
                _hash_to_slots(_language_hashes(batch))
            ]
            idf = np.log(
                np.maximum(
                    language_doc_counts[row_idx] / frequencies_bc.value[slots], 1
                )
            )
            weights = (1 + np.log(counts)) * np.where(slots & _DIMENSIONS, idf, -idf)
            flat_idx = row_idx * _DIMENSIONS + slots % _DIMENSIONS
            components = np.bincount(flat_idx, weights, len(batch) * _DIMENSIONS)
            with_token_counts = batch.append_column(
                "n_tokens", pa.array(TokenizedTexts.of(batch["text"]).counts)
            )
            yield with_token_counts.drop_columns(["text"]).append_column(
                "vector", _normalize_vectors(components)
            )

    return map_texts(
        texts_df,
        vectorize,
        "doc_id long, language long, n_tokens long, vector array<short>",
    )


def _remove_language_component(vectors_df: DataFrame) -> DataFrame:
    """Return ``(vec_id, point)`` with each vector's component orthogonal to its language's sum."""

    @F.arrow_udf("array<short>")
    def orthogonalize(vectors: pa.Array, language_sums: pa.Array) -> pa.Array:
        vectors, language_sums = (
            column.flatten().to_numpy().reshape(-1, _DIMENSIONS).astype(np.float64)
            for column in (vectors, language_sums)
        )
        coefficients = (vectors * language_sums).sum(axis=1) / np.maximum(
            (language_sums * language_sums).sum(axis=1), 1
        )
        return _normalize_vectors(
            np.rint(vectors - coefficients[:, None] * language_sums)
        )

    vector_sum = F.expr(
        f"array({', '.join(f'sum(vector[{axis}])' for axis in range(_DIMENSIONS))})"
    )
    language_sums_df, num_languages = materialize_and_count(
        vectors_df.groupBy("language").agg(vector_sum.alias("common"))
    )
    return skew_safe_join(
        vectors_df,
        broadcast_if_small(language_sums_df, num_languages * _DIMENSIONS),
        "language",
    ).select(
        F.col("doc_id").alias("vec_id"),
        orthogonalize("vector", "common").cast("array<long>").alias("point"),
    )


def _word_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash slot and count of each distinct word per text, ignoring case."""
    words = TokenizedTexts.of(pc.utf8_lower(batch["text"]), ALPHANUMERIC_TABLE)
    row_idx = np.repeat(np.arange(len(batch)), words.counts)
    slots = _hash_to_slots(words.hashes() + _language_hashes(batch)[row_idx])
    keys, counts = np.unique(row_idx * _SLOTS + slots, return_counts=True)
    return *np.divmod(keys, _SLOTS), counts


def _language_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["language"].to_numpy().view(np.uint64)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes).view(np.int64) & (_SLOTS - 1)


def _normalize_vectors(components: np.ndarray) -> pa.Array:
    """Scale vectors to an L2 norm of ``_UNIT_LENGTH``, leaving zero vectors unchanged."""
    vectors = components.reshape(-1, _DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scaled = np.rint(_UNIT_LENGTH * vectors / np.where(norms > 0, norms, 1)).astype(
        np.int16
    )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * _DIMENSIONS, scaled.ravel()
    )
