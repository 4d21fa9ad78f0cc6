import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchvault.llm import queries
from matchvault.llm.token_counts import count_tokens, count_merged_symbols
from matchvault.llm.tokenizing import read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    make_dirty_df,
)

TOKENIZER_JSON = read_tokenizer("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
MERGES = [
    ("a", "a"),
    ("a", "b"),
    ("aa", "a"),
    ("b", "ab"),
    ("aa", "aa"),
    ("c", "aa"),
    ("b", "c"),
]


def count_bytes_and_tokens(text: str | None) -> tuple[int, int]:
    return len((text or "").encode()), len(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False)
    )


@settings(deadline=None)
@given(st.text("abc", max_size=20))
def test_heap_merge_matches_naive_bpe(word):
    ranks = {pair: rank for rank, pair in enumerate(MERGES)}
    symbols = list(word)
    while candidates := [
        (ranks[p], n) for n, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert count_merged_symbols(word, ranks) == len(symbols)


def test_counts_match_reference_tokenizer_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000'sa1.<é語€",
        "<|endoftext|>",
        "the",
        "ll",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(3000)
    ]
    expected = [(n, *count_bytes_and_tokens(text)) for n, text in enumerate(texts)]
    expected += expected[:4] + [(None, *row[1:]) for row in expected[:4]]
    assert_same_rows(
        count_tokens(make_dirty_df(documents(spark, texts)), TOKENIZER_JSON), expected
    )


def test_job_matches_reference_tokenizer(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    counts = [(row["doc_id"], *count_bytes_and_tokens(row["text"])) for row in rows]
    expected = [(*row, row[2] > 512) for row in counts]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_JSON).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), read_tokenizer("word_bpe_49k.json"))
