"""Pack documents into training sequences using shortest-pack-first histogram packing (SPFHP).

The packing plan is computed from a histogram of at most ``capacity`` lengths, so its cost is
independent of corpus size (Krell et al., "Efficient sequence packing without cross-contamination",
2021). The plan is a list of patterns, each with the number of sequences that use it. Pieces are
assigned to sequences by their rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple, Self
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchvault.llm.tables import deduplicate_texts_by_id, map_texts, with_position
from matchvault.llm.tokenizing import SharedWordCache, WordFunction
from matchvault.llm.words import (
    rebatch_by_size,
    split_at_offsets,
    enumerate_parts,
    flatten_strings,
    sizes_to_offsets,
)
from matchvault.session import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 2 * 2**20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Lowercase and uppercase letters in the Latin, Greek and Cyrillic Unicode blocks.
_LETTERS = [code for code in range(0x530) if category(chr(code)) in ("Ll", "Lu")]
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = (
    "run_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "times",
)


class Pattern(NamedTuple):
    """A packing layout shared by ``count`` sequences, as ``runs`` of ``(length, repeats)``."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> Self:
        """Return a pattern for ``count`` sequences with one piece of ``length`` appended."""
        *prefix, (last_length, repeats) = self.runs
        suffix = (
            [(last_length, repeats + 1)]
            if last_length == length
            else [(last_length, repeats), (length, 1)]
        )
        return Pattern(self.used + length, (*prefix, *suffix), count)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``eos_id``, and split every ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its token ``ids`` encoded
    as little-endian uint32. Null or empty text yields only ``eos_id``, and long text is never
    truncated. Rows with a null id are dropped, ids are deduplicated, and extra columns are
    ignored. Empty input returns an empty DataFrame.

    ``tokenizer_json`` must define a tokenizer that splits on punctuation and drops whitespace, so
    that each worker encodes each distinct word only once. Other tokenizers raise ``ValueError``.
    """
    tokenizer = _load_tokenizer(tokenizer_json)
    _require_word_tokenizer(tokenizer)
    letters = list(_map_plain_letters(tokenizer))
    encode_words = SharedWordCache(
        docs.sparkSession,
        partial(_build_word_encoder, tokenizer_json),
        pa.large_binary(),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            words, first_word_indices = _split_words(batch["text"], letters)
            encoded, word_offsets = flatten_strings(encode_words(words))
            doc_offsets = word_offsets[first_word_indices] // _TOKEN_ID_DTYPE.itemsize
            token_ids = np.insert(
                np.frombuffer(encoded, _TOKEN_ID_DTYPE), doc_offsets[1:], eos_id
            )
            token_counts = np.diff(doc_offsets) + 1
            doc_indices, piece_indices = enumerate_parts(-(-token_counts // capacity))
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": split_at_offsets(
                        token_ids, sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    return map_texts(deduplicate_texts_by_id(docs), tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Pieces are keyed by ``(doc_id, start)`` and must have a ``length`` from 1 to ``capacity``.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are passed through.
    Pieces of equal length are ordered by a hash of their key, so the result does not depend on
    input order or partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = _build_placements(shortest_pack_first(histogram, capacity))

    wrapped = pieces.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    ranked = with_position(wrapped, "rank", "length", ["doc_id", "start"])
    join_condition = F.expr(
        "length = run_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(placements)), join_condition
    ).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its padded token ``ids`` and piece ``lengths``.

    Sequences whose length is already a power of two are not padded.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes())
    num_tokens = F.sum("length")
    padded_size = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity).cast("int")
        * _TOKEN_ID_DTYPE.itemsize
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, padded_size.alias("size"))
        .select(
            "sequence_id",
            F.col("pieces.length").alias("lengths"),
            F.rpad(concatenated_ids, F.col("size"), padding).alias("ids"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build packing patterns by adding pieces, longest first, to the shortest sequences with room.

    Pieces that fit no existing sequence start new ones, each holding as many as fit. Each length
    splits at most one pattern and creates at most two, giving at most ``3 * capacity`` patterns.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heappop(patterns)
            num_assigned = min(remaining, shortest.count)
            heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.count:
                heappush(
                    patterns, shortest._replace(count=shortest.count - num_assigned)
                )
            remaining -= num_assigned
        num_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, num_full), (remainder, 1)):
            if repeats and count:
                heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(patterns, reverse=True)


def _build_placements(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each run of each pattern.

    A pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths, so capacity bounds the table.
    """
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * repeats
            placements.append(
                (length, first_rank, next_rank[length], sequence_id, offset, repeats)
            )
            offset += length * repeats
        sequence_id += pattern.count
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), names=_PLACEMENT_COLUMNS)


def _split_words(texts: pa.Array, letters: list[int]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that can be encoded separately without changing the token ids.

    Returns the words and the index of each text's first word. To minimize distinct words, all
    whitespace is normalized to spaces. A new word starts at each space, and at each comma or period
    that follows one of ``letters`` (code points of at most two UTF-8 bytes).
    """
    data, offsets = flatten_strings(texts)
    data = data.translate(_WHITESPACE_TO_SPACE)
    byte_values = np.frombuffer(data + b"  ", np.uint8)
    punct_offsets = np.flatnonzero(
        (byte_values == ord(",")) | (byte_values == ord("."))
    )
    lead_byte = byte_values[punct_offsets - 2].astype(np.int64)
    last_byte = byte_values[punct_offsets - 1]
    two_byte_code_points = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 0x1F) << 6 | last_byte & 0x3F, 0
    )
    is_boundary = byte_values[:-1] == ord(" ")
    is_boundary[punct_offsets] = np.isin(
        np.where(last_byte < 0x80, last_byte, two_byte_code_points), letters
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def _build_word_encoder(definition: str) -> WordFunction:
    """Build a word encoder that passes plain-letter words directly to the model for a 4x speedup."""
    tokenizer = _load_tokenizer(definition)
    normalization_map = _map_plain_letters(tokenizer)
    tokenize = tokenizer.model.tokenize
    is_plain = frozenset(map(chr, normalization_map)).issuperset
    is_normalized = frozenset(
        normalized
        for code, normalized in normalization_map.items()
        if normalized == chr(code)
    ).issuperset
    id_to_bytes = [
        token_id.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
        for token_id in range(tokenizer.get_vocab_size())
    ]

    def encode(word: str) -> bytes:
        word = word.lstrip(" ")
        if is_normalized(word):
            return b"".join([id_to_bytes[token.id] for token in tokenize(word)])
        if is_plain(word):
            return b"".join(
                [
                    id_to_bytes[token.id]
                    for token in tokenize(word.translate(normalization_map))
                ]
            )
        return np.array(
            tokenizer.encode(word, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()

    return encode


def _map_plain_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map context-independent letters that never split a word to their normalized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    normalized_letters = {
        letter: "".join(pre_tokenize(letter)) for letter in map(chr, _LETTERS)
    }
    return {
        ord(c): normalized
        for c, normalized in normalized_letters.items()
        if pre_tokenize(f"{c}a{c}") == [f"{normalized}a{normalized}"]
    }


def _require_word_tokenizer(tokenizer: Tokenizer) -> None:
    encode = partial(tokenizer.encode, add_special_tokens=False)
    expected_words = ["One", "two", ",", "three", ".", "four", "5"]
    if (
        encode(" One two,  three.\nfour\t5 ").ids
        != encode(expected_words, is_pretokenized=True).ids
    ):
        raise ValueError(
            "the tokenizer must split off punctuation and drop white space"
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
