import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchvault.llm import tokenizing
from matchvault.llm.linking import merge_components
from matchvault.llm.tables import deduplicate_by_id, with_position, exclude_ids
from matchvault.llm.words import PhraseHasher, TokenizedTexts, rebatch_by_size
from tests.comparing import rows_of
from tests.llm.corpora import reference_components, table

TEXTS = st.lists(st.none() | st.text("ab\x00é \n\v ", max_size=40), max_size=8)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_joined_and_hashed_by_content(texts):
    words = TokenizedTexts.of(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.joined().to_pylist() == [
        " ".join(split(text)).encode() for text in texts
    ]
    all_words = [word for text in texts for word in split(text)]
    for items, hashes in [
        (all_words, words.hashes()),
        (list(zip(all_words, all_words[1:])), PhraseHasher(words).sliding(2)),
    ]:
        assert (
            len(set(zip(items, hashes, strict=True)))
            == len(set(items))
            == len(set(hashes))
        )


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 60), st.integers(1, 6))
def test_rebatching_preserves_rows_and_respects_limits(batches, max_bytes, max_rows):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    output_batches = [
        chunk["text"].to_pylist()
        for chunk in rebatch_by_size(input_batches, max_bytes, max_rows)
    ]
    assert sum(output_batches, []) == sum(batches, [])
    for batch in output_batches:
        assert 0 < len(batch) <= max_rows
        assert sum(len((text or "").encode()) for text in batch[:-1]) < max_bytes


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_component_root_is_smallest_node(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    roots = merge_components(np.arange(20), left, right)
    assert dict(enumerate(roots)) == reference_components(range(20), edges)


def test_word_cache_memoizes_and_stays_correct_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_WORDS", 8)
    cache_misses = []
    cache = tokenizing.WordCache(lambda word: cache_misses.append(word) or len(word))
    assert [cache[word] for word in ("aa", "b", "aa", "ccc", "b")] == [2, 1, 2, 3, 1]
    assert cache_misses == ["aa", "b", "ccc"]
    for _ in range(2):
        assert [cache["z" * n] for n in range(50)] == list(range(50))
    assert len(cache) <= 8


def test_deduplicate_by_id_is_order_independent(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    forward, backward = (
        rows_of(
            deduplicate_by_id(table(spark, ordered_rows, "doc_id long, text string"))
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and [row[0] for row in forward] == [1, 2]


def test_exclude_ids_preserves_column_order(spark):
    df = table(spark, [("a", 1), ("b", 2)], "`odd.name` string, doc_id long")
    assert rows_of(exclude_ids(df, df.where("doc_id = 1"))) == [("b", 2)]


def test_positions_are_contiguous_in_skewed_group(spark):
    df = spark.range(500).selectExpr("id", "least(id % 10, 1) AS part")
    positions = with_position(df, "place", "part", ["id"]).select("part", "place")
    assert rows_of(positions) == [(0, n) for n in range(50)] + [
        (1, n) for n in range(450)
    ]
