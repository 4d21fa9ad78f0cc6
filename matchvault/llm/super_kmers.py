"""Find duplicate word windows in a corpus using super-k-mer partitioning.

A window's minimiser is its lowest-ranking short phrase. Identical windows have the same minimiser,
and adjacent windows usually share one. Each run of windows with the same minimiser (a super-k-mer)
is therefore shuffled as a single string, bucketed by that minimiser. This shuffles each word about
three times instead of once per window. Sorting within a bucket then groups identical windows
(Li et al., "Memory efficient minimum substring partitioning", 2013).

Hashes are only used to partition windows and rule out matches; equality is always checked on the
bytes. Two measures limit bucket skew: map-side deduplication sends only the first occurrence of
each string, and frequent phrases are avoided as minimisers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchvault.llm.tables import map_texts
from matchvault.llm.words import (
    PhraseHasher,
    TokenizedTexts,
    changes,
    rebatch_by_size,
    enumerate_parts,
    flatten_strings,
    mix64,
    sizes_to_offsets,
    runs,
)
from matchvault.session import materialize, get_shuffle_partitions

_MINIMISER_WORDS = 4
# Split longer runs so that highly repetitive text yields identical strings, which are deduplicated
# before the shuffle.
_MAX_RUN = 256
# Bytes of strings that a task buffers before deduplicating them.
_GATHERED_BYTES = 20 * 2**20

# Frequent phrases and the compression dictionary are derived from a sample. They only affect
# partitioning and compression ratio, not the result.
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_COUNT = 4
_MAX_FREQUENT_PHRASES = 2**20
_FILTER_SLOTS = 2**23
_FREQUENT_PHRASE_PENALTY = np.uint64(2**63)
_DICTIONARY_BYTES = 2**18
_DICTIONARY_EXCERPTS = 4096
_EXCERPT_BYTES = 512
_MIN_EXCERPTS = 64

# The runs that one task sends to one bucket. A null ``packed`` marks them as known duplicates.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
        "sizes": pa.list_(pa.int16()),
        "packed": pa.binary(),
    }
)


class _Runs(NamedTuple):
    """Runs of ``sizes`` consecutive windows, beginning at word offsets ``starts``."""

    doc_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def take(self, indices: np.ndarray) -> Self:
        return _Runs(*(column[indices] for column in self))


def find_duplicate_windows(
    texts: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return ``(doc_id, start, size)`` runs covering exactly the windows that also occur earlier.

    ``texts`` must have one ``(doc_id, text)`` row per id. ``bucket_bytes`` is the target amount of
    input text per bucket.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(total_bytes // bucket_bytes, 4 * get_shuffle_partitions(spark))
    sample_df = materialize(texts.sample(_SAMPLED_SHARE, seed=0))
    frequent_phrases_bc = spark.sparkContext.broadcast(
        _find_frequent_phrases(sample_df, window_size)
    )
    dictionary = _build_compression_dictionary(sample_df)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        is_frequent = np.zeros(_FILTER_SLOTS, bool)
        is_frequent[frequent_phrases_bc.value % _FILTER_SLOTS] = True
        super_kmers = (
            _extract_super_kmers(batch, window_size, buckets, is_frequent)
            for batch in rebatch_by_size(batches)
        )
        for unique, duplicates in map(
            _deduplicate_strings, _coalesce_tables(super_kmers)
        ):
            compress = partial(
                _compress_texts, compressor, unique["text"].combine_chunks()
            )
            yield _build_shuffle_blocks(
                unique["bucket"].to_numpy(), _Runs.of(unique), compress
            )
            yield _build_shuffle_blocks(
                _hash_to_bucket(duplicates.doc_ids, buckets), duplicates, lambda _: None
            )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        seen = []
        for table in _coalesce_tables(
            _decompress_blocks(decompressor, blocks) for blocks in batches
        ):
            has_text = table["text"].is_valid()
            yield _runs_to_batch(_Runs.of(table.filter(pc.invert(has_text))))
            unique, duplicates = _deduplicate_strings(
                pa.concat_tables([*seen, table.filter(has_text)])
            )
            seen = [unique]
            yield _runs_to_batch(duplicates)
        for super_kmers in filter(len, seen):
            yield _runs_to_batch(_find_duplicates_in_bucket(super_kmers, window_size))

    blocks_df = map_texts(
        texts, map_partition, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )
    return blocks_df.groupBy("bucket").applyInArrow(
        reduce_bucket, "doc_id long, start int, size int"
    )


def _find_frequent_phrases(sample_df: DataFrame, window_size: int) -> np.ndarray:
    """Return a bounded set of hashes of phrases that would cause bucket skew as minimisers."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            phrase_hashes = PhraseHasher(TokenizedTexts.of(batch["text"])).sliding(
                min(window_size, _MINIMISER_WORDS)
            )
            yield pa.record_batch({"phrase": phrase_hashes.view(np.int64)})

    counts_df = (
        map_texts(sample_df, hash_phrases, "phrase long").groupBy("phrase").count()
    )
    frequent_df = counts_df.where(F.col("count") >= _MIN_SAMPLED_COUNT).orderBy(
        F.desc("count")
    )
    return (
        frequent_df.limit(_MAX_FREQUENT_PHRASES)
        .toArrow()["phrase"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_compression_dictionary(sample_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary so that even small shuffle blocks compress well."""
    excerpts_df = sample_df.select(
        F.col("text").cast("binary").substr(1, _EXCERPT_BYTES).alias("part")
    )
    full_excerpts = excerpts_df.where(F.length("part") == _EXCERPT_BYTES).take(
        _DICTIONARY_EXCERPTS
    )
    if len(full_excerpts) < _MIN_EXCERPTS:
        return b""
    samples = [bytes(excerpt) for (excerpt,) in full_excerpts]
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()


def _extract_super_kmers(
    batch: pa.RecordBatch, window_size: int, buckets: int, is_frequent: np.ndarray
) -> pa.Table:
    """Return the runs of windows that share a minimiser, each with its ``bucket`` and ``text``."""
    words = TokenizedTexts.of(batch["text"])
    doc_idx, window_starts = enumerate_parts(
        np.maximum(words.counts - window_size + 1, 0)
    )
    first_word = words.bounds[doc_idx] + window_starts
    minimisers = _compute_minimisers(PhraseHasher(words), window_size, is_frequent)[
        first_word
    ]
    _, offset_in_run = enumerate_parts(runs(changes(minimisers, doc_idx))[1])
    run_starts, run_sizes = runs(offset_in_run % _MAX_RUN == 0)

    doc_idx = doc_idx[run_starts]
    first_word = first_word[run_starts]
    joined_text, text_offsets = flatten_strings(words.joined())
    word_offsets = sizes_to_offsets(words.lengths + 1)
    shift = (text_offsets - word_offsets[words.bounds])[doc_idx]
    byte_starts = word_offsets[first_word] + shift
    byte_ends = word_offsets[first_word + run_sizes + window_size - 1] + shift - 1
    return pa.table(
        {
            "bucket": _hash_to_bucket(minimisers[run_starts], buckets),
            "doc_ids": batch["doc_id"].take(doc_idx),
            "starts": window_starts[run_starts].astype(np.int32),
            "sizes": run_sizes.astype(np.int16),
            "text": _slice_bytes(joined_text, byte_starts, byte_ends),
        }
    )


def _compute_minimisers(
    hasher: PhraseHasher, window_size: int, is_frequent: np.ndarray
) -> np.ndarray:
    """Return the minimiser rank of the window starting at each word.

    Frequent phrases rank last. A window with only frequent phrases falls back to its own hash.
    """
    covered_words = min(window_size, _MINIMISER_WORDS)
    phrase_hashes = hasher.sliding(covered_words)
    slots = (phrase_hashes & (_FILTER_SLOTS - 1)).view(np.int64)
    min_ranks = phrase_hashes >> 1 | is_frequent[slots] * _FREQUENT_PHRASE_PENALTY
    span = 1
    while covered_words < window_size:
        step = min(span, window_size - covered_words)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        span = span + step
        covered_words = covered_words + step
    fallback_idx = np.flatnonzero(min_ranks >= _FREQUENT_PHRASE_PENALTY)
    min_ranks[fallback_idx] = hasher.between(fallback_idx, fallback_idx + window_size)
    return min_ranks


def _hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % buckets).view(np.int64)


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _has_earlier_duplicate(texts: pa.Array, positions: _Runs) -> np.ndarray:
    """Flag texts that also occur at an earlier position, using byte-exact dictionary encoding."""
    codes = texts.dictionary_encode().indices.to_numpy()
    repeated_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    sort_keys = (
        positions.starts[repeated_idx],
        positions.doc_ids[repeated_idx],
        codes[repeated_idx],
    )
    sorted_idx = repeated_idx[np.lexsort(sort_keys)]
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[sorted_idx] = ~changes(codes[sorted_idx])
    return is_duplicate


def _deduplicate_strings(strings: pa.Table) -> tuple[pa.Table, _Runs]:
    """Split strings into first occurrences and duplicate runs, whose windows are all duplicates."""
    positions = _Runs.of(strings)
    is_duplicate = _has_earlier_duplicate(strings["text"].combine_chunks(), positions)
    return strings.filter(~is_duplicate), positions.take(is_duplicate)


def _find_duplicates_in_bucket(strings: pa.Table, window_size: int) -> _Runs:
    """Return the windows in a bucket's strings that duplicate an earlier window.

    Windows are sorted by hash. Those that share a hash are then sorted by content and position.
    """
    bucket_runs = _Runs.of(strings)
    data, offsets = flatten_strings(strings["text"].combine_chunks())
    hashes = []
    byte_starts = []
    byte_ends = []
    row_offset = 0
    for batch in rebatch_by_size(strings.to_batches()):
        words = TokenizedTexts.of(batch["text"])
        run_idx, offset_in_run = enumerate_parts(batch["sizes"].to_numpy())
        first_word = words.bounds[run_idx] + offset_in_run
        hashes.append(PhraseHasher(words).between(first_word, first_word + window_size))
        byte_starts.append(words.starts[first_word] + offsets[row_offset])
        byte_ends.append(
            (words.starts + words.lengths)[first_word + window_size - 1]
            + offsets[row_offset]
        )
        row_offset += len(batch)
    hashes, byte_starts, byte_ends = map(
        np.concatenate, (hashes, byte_starts, byte_ends)
    )

    order = np.argsort(hashes)
    _, counts = runs(changes(hashes[order]))
    candidates = order[np.repeat(counts > 1, counts)]
    run_idx, offset_in_run = (
        column[candidates] for column in enumerate_parts(bucket_runs.sizes)
    )
    positions = _Runs(
        bucket_runs.doc_ids[run_idx],
        bucket_runs.starts[run_idx] + offset_in_run,
        np.ones(len(run_idx), np.int64),
    )
    return positions.take(
        _has_earlier_duplicate(
            _slice_bytes(data, byte_starts[candidates], byte_ends[candidates]),
            positions,
        )
    )


def _build_shuffle_blocks(
    buckets: np.ndarray,
    window_runs: _Runs,
    compress: Callable[[np.ndarray], bytes | None],
) -> pa.RecordBatch:
    """Build one row per bucket, with its runs and the result of ``compress`` on their indices."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts, sizes = runs(changes(buckets[order]))
    payloads = [
        compress(order[start : start + size])
        for start, size in zip(bucket_starts, sizes)
    ]
    list_columns = [
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), column)
        for column in window_runs.take(order)
    ]
    return pa.record_batch(
        [buckets[order][bucket_starts], *list_columns, payloads],
        schema=_SHUFFLE_BLOCK_SCHEMA,
    )


def _compress_texts(
    packer: zstandard.ZstdCompressor, texts: pa.Array, chosen: np.ndarray
) -> bytes:
    return packer.compress(
        b"\n".join(texts.take(chosen).to_numpy(zero_copy_only=False))
    )


def _decompress_blocks(
    decompressor: zstandard.ZstdDecompressor, blocks: pa.RecordBatch
) -> pa.Table:
    texts = []
    for payload, sizes in zip(blocks["packed"].to_pylist(), blocks["sizes"]):
        texts += (
            decompressor.decompress(payload).split(b"\n")
            if payload
            else [None] * len(sizes)
        )
    columns = {name: blocks[name].flatten() for name in _Runs._fields}
    return pa.table(columns | {"text": pa.array(texts, pa.large_binary())})


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    slices = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.array(slices, pa.large_binary())


def _runs_to_batch(duplicates: _Runs) -> pa.RecordBatch:
    """Convert runs to a record batch, merging adjacent runs."""
    doc_ids, starts, sizes = duplicates.take(
        np.lexsort((duplicates.starts, duplicates.doc_ids))
    )
    offsets = sizes_to_offsets(sizes)
    group_starts, counts = runs(changes(doc_ids, starts - offsets[:-1]))
    return pa.record_batch(
        {
            "doc_id": doc_ids[group_starts],
            "start": starts[group_starts].astype(np.int32),
            "size": (offsets[group_starts + counts] - offsets[group_starts]).astype(
                np.int32
            ),
        }
    )
