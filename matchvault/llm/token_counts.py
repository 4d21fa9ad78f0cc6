"""Count byte-level BPE tokens without materializing them.

Each word starts as a linked list of bytes. A heap is used to merge the lowest-ranked adjacent pair
until no ranked pair remains. Each merge removes one symbol, so the count is bytes minus merges.
The job needs no shuffle, and each worker caches the counts of distinct words.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from matchvault.llm.tables import map_texts
from matchvault.llm.tokenizing import SharedWordCache, WordFunction
from matchvault.llm.words import (
    rebatch_by_size,
    split_at_offsets,
    flatten_strings,
    sizes_to_offsets,
)

Ranks = Mapping[tuple[str, str], int]

_CHUNK_BYTES = 2 * 2**20
# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_SPACE_OR_NEWLINE = bytes(byte in b" \n" for byte in range(256))


def count_tokens(docs_df: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each ``(doc_id, text)`` row.

    ``tokenizer`` is the JSON definition of a byte-level BPE; other types raise ``ValueError``.
    Counts match the ``tokenizers`` library with no extra tokens added, and a special token that
    appears in a text counts as one token. Texts are never truncated, and a null text has zero bytes
    and tokens. Duplicate rows and rows with a null id are kept. Other columns are ignored, and
    empty input gives empty output.
    """
    config = json.loads(tokenizer)
    _require_byte_level_bpe(config)
    special_tokens = [token["content"] for token in config["added_tokens"]]
    no_split_bytes = _WHITESPACE_LEAD_BYTES + bytes(
        token.encode()[0] for token in special_tokens
    )
    word_start_table = bytes(byte not in no_split_bytes for byte in range(256))
    count_word_tokens = SharedWordCache(
        docs_df.sparkSession, partial(_build_word_token_counter, tokenizer), pa.int32()
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _CHUNK_BYTES):
            data, offsets = flatten_strings(batch["text"])
            split_offsets = _find_split_offsets(data, offsets, word_start_table)
            token_offsets = sizes_to_offsets(
                count_word_tokens(split_at_offsets(data, split_offsets)).to_numpy()
            )
            token_counts = np.diff(
                token_offsets[np.searchsorted(split_offsets, offsets)]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "n_tokens": token_counts,
                }
            )

    texts_df = docs_df.select(docs_df["doc_id"].cast("long"), "text")
    return map_texts(
        texts_df, count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merged_symbols(word: Sequence[str], ranks: Ranks) -> int:
    """Count the symbols left after applying all BPE merges, lowest rank and leftmost first."""
    get_rank, num_symbols = ranks.get, len(word)
    # None is both the sentinel for either end of the list and the tombstone for merged symbols.
    symbols = [*word, None]
    next_idx = list(range(1, num_symbols + 1))
    prev_idx = list(range(-1, num_symbols))
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_symbols - num_merges


def _build_word_token_counter(tokenizer: str) -> WordFunction:
    config = json.loads(tokenizer)
    merges = config["model"]["merges"]
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_word_tokens(word: str) -> int:
        parts = split_on_special_tokens(word)
        num_tokens = len(parts) - 1
        for part in parts:
            for symbols, _ in pre_tokenize(part):
                num_tokens += count_merged_symbols(symbols, ranks)
        return num_tokens

    return count_word_tokens


def _find_split_offsets(
    data: bytes, offsets: np.ndarray, word_start_table: bytes
) -> np.ndarray:
    """Find offsets that no token spans: text boundaries and the last whitespace before a word."""
    is_space = np.frombuffer(data.translate(_SPACE_OR_NEWLINE) + bytes(1), bool)
    can_start_word = np.frombuffer(data.translate(word_start_table) + bytes(2), bool)
    is_split = is_space & can_start_word[1:]
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_split[offsets - 1] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges")),
        *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
