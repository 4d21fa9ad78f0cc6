"""Substring deduplication: remove passages that already occur earlier in the corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.llm.super_kmers import find_duplicate_windows
from matchvault.llm.tables import deduplicate_texts_by_id, map_texts
from matchvault.llm.words import (
    TokenizedTexts,
    changes,
    rebatch_by_size,
    enumerate_parts,
    sizes_to_offsets,
    runs,
)

_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 3 * 2**20
) -> DataFrame:
    """Remove every span of ``window`` words in ``(doc_id, text)`` that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id``, then by start position. Duplicates are detected before any words are removed.

    Returns ``n_words``, ``n_removed``, the ``removed`` word index spans, and ``kept_text`` (the
    remaining words joined by single spaces) for each document. Texts are never truncated. Null text
    has no words, and text shorter than a window keeps all its words. Rows with a null id are
    dropped, ids are deduplicated, and extra columns are ignored. Empty input returns an empty
    DataFrame.

    One bucket is created per ``bucket_bytes`` of text, and a task holds one bucket at a time.
    """

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_remove_runs(batch, window) for batch in rebatch_by_size(batches))

    texts = deduplicate_texts_by_id(docs)
    runs_agg = F.collect_list(F.struct("start", "size")).alias("runs")
    duplicate_runs = (
        find_duplicate_windows(texts, window, bucket_bytes)
        .groupBy("doc_id")
        .agg(runs_agg)
    )
    return map_texts(
        texts.join(duplicate_runs, "doc_id", "left"), clean_batches, _CLEANED_SCHEMA
    )


def _remove_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"])
    run_starts, run_sizes = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    runs_per_text = pc.list_value_length(batch["runs"]).fill_null(0).to_numpy()
    first_word_indices = np.repeat(words.bounds[:-1], runs_per_text) + run_starts
    num_boundaries = len(words.starts) + 1
    coverage_deltas = np.bincount(first_word_indices, minlength=num_boundaries)
    coverage_deltas -= np.bincount(
        first_word_indices + run_sizes + window - 1, minlength=num_boundaries
    )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0

    removed_indices = np.flatnonzero(is_removed)
    removed_counts = np.diff(np.searchsorted(removed_indices, words.bounds))
    doc_indices, _ = enumerate_parts(removed_counts)
    span_indices, span_lengths = runs(
        changes(doc_indices, removed_indices - np.arange(len(removed_indices)))
    )
    span_starts = (
        removed_indices[span_indices] - words.bounds[doc_indices[span_indices]]
    )
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + span_lengths], ["start", "end"]
    )
    span_offsets = sizes_to_offsets(
        np.bincount(doc_indices[span_indices], minlength=len(batch))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": removed_counts,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept_text": words.joined(~is_removed).cast(pa.string()),
        }
    )
