import re

import numpy as np
import pytest

from matchvault.llm import queries, super_kmers
from matchvault.llm.substring_dedup import remove_duplicate_substrings
from matchvault.llm.words import TokenizedTexts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    random_text,
    make_dirty_df,
)

PASSAGE = random_text(60, seed=1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        f"{random_text(n % 30, n + 100)}\n{PASSAGE}\t {random_text(n % 7, n + 900)}"
        for n in range(150)
    ],
    *[random_text(95, seed=2)] * 200,
    *[random_text(400, seed, vocabulary=2) for seed in range(20)],
    *[random_text(size, seed=3) for size in (19, 19, 20, 20, 21)],
    PASSAGE.upper(),
    f"{random_text(25, 4)} between {random_text(25, 4)}",
]


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        starts = sorted(n for n in removed if n - 1 not in removed)
        ends = sorted(n + 1 for n in removed if n + 1 not in removed)
        deduplicated_text = " ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                list(zip(starts, ends)),
                deduplicated_text,
            )
        )
    return rows


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_brute_force(spark, window):
    result = remove_duplicate_substrings(make_dirty_df(documents(spark, TEXTS)), window)
    assert_same_rows(result, brute_force(TEXTS, window))


def test_partitioning_and_buffer_sizes_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(super_kmers, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(super_kmers, "_GATHERED_BYTES", 100)
    result = remove_duplicate_substrings(
        documents(spark, TEXTS).repartition(17), bucket_bytes=2000
    )
    assert_same_rows(result, brute_force(TEXTS, 20))


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: words.lengths.astype(np.uint64)
    )
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, TEXTS)), brute_force(TEXTS, 20)
    )


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_input_without_full_window(spark, texts):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, texts)), brute_force(texts, 20)
    )


def test_job_matches_duckdb(spark, sample_dir):
    expected = query_duckdb(queries.REPEATED_PASSAGES_SQL, sample_dir)
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
