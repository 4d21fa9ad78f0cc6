import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from matchvault.llm import queries
from matchvault.llm.dart_minhash import (
    Shingles,
    compute_signatures,
    pairwise_similarities,
)
from matchvault.llm.near_dedup import (
    SimilarityRule,
    find_near_duplicate_classes,
    count_near_duplicate_links,
    sketch_documents,
)
from matchvault.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
    read_sample_rows,
    make_dirty_df,
    random_words,
)


def shingles(text: str | None, size: int = 5) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force(texts: list[str | None], with_links: bool = False) -> list[tuple]:
    counts = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    links = [
        (a, b) for a, b in pairs if jaccard_similarity(counts[a], counts[b]) >= 0.8
    ]
    rows = [
        (n, root, n == root)
        for n, root in reference_components(range(len(texts)), links).items()
    ]
    degrees = Counter(doc_id for link in links for doc_id in link)
    return [(*row, degrees[row[0]]) for row in rows] if with_links else rows


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"new{seed}" if n in positions else word for n, word in enumerate(words)]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate variants above and below the threshold, a chain of edits, and texts sharing a prefix."""
    chain = [random_words(150, seed=2)]
    for seed in range(60):
        chain.append(replace_random_words(chain[-1], 2 + seed % 2, seed))
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(replace_random_words(random_words(150, seed=1), n % 6, n))
            for n in range(150)
        ],
        *map(" ".join, chain),
        *[
            f"{random_text(80, 3)} {random_text(5 + n % 30, 100 + n)}"
            for n in range(100)
        ],
        *["Exactly the same", "exactly  THE same"] * 40,
        "la " * 1000,
        "la " * 2900,
        random_text(12, 4),
        random_text(14, 4),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "a, b",
    [
        (random_text(300, 1), random_text(240, 1)),
        (random_text(30_000, 1, 10**6), random_text(9000, 1, 10**6)),
        (random_text(500, 1, 20), random_text(300, 2, 20)),
        ("a " * 1000 + "b c", "a " * 333 + "b d"),
        ("a", "a b"),
        ("a", "b"),
    ],
    ids=range(6),
)
def test_signatures_estimate_weighted_jaccard_similarity(a, b):
    pair_shingles = Shingles.of(pa.array([a, b]), 1)
    expected = jaccard_similarity(shingles(a, 1), shingles(b, 1))
    signature_a, signature_b = compute_signatures(pair_shingles, 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    assert pairwise_similarities(pair_shingles)[0, 1] == expected
    assert (
        compute_signatures(Shingles.of(pa.array([b]), 1), 4096) == signature_b
    ).all()


def test_matches_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert_same_rows(
        find_near_duplicate_classes(make_dirty_df(documents(spark, texts))),
        brute_force(texts),
    )


def test_small_tiles_and_shuffle_joins_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts()
    texts += texts[::7]
    result = count_near_duplicate_links(
        make_dirty_df(documents(spark, texts)), SimilarityRule(tile_rows=6)
    )
    assert_same_rows(result, brute_force(texts, with_links=True))


def test_pairs_at_threshold_share_an_lsh_bucket(spark):
    pairs = [(random_text(84, seed), random_text(104, seed)) for seed in range(3000)]
    assert {jaccard_similarity(*map(shingles, pair)) for pair in pairs} == {0.8}
    docs = documents(spark, [text for pair in pairs for text in pair]).select(
        "doc_id", "text"
    )
    buckets = {
        row.doc_id: set(row.buckets)
        for row in sketch_documents(docs, SimilarityRule()).collect()
    }
    assert (
        sum(buckets[2 * n].isdisjoint(buckets[2 * n + 1]) for n in range(len(pairs)))
        <= 1
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_empty_or_single_document_input(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(find_near_duplicate_classes(docs), brute_force(texts))
    assert_same_rows(
        count_near_duplicate_links(docs), brute_force(texts, with_links=True)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    ids = [row["doc_id"] for row in rows]
    classes = brute_force([row["text"] for row in rows], with_links=True)
    expected = [(ids[n], ids[root], *rest) for n, root, *rest in classes]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
