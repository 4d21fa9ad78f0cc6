import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from matchvault.llm import queries
from matchvault.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    table,
    make_dirty_df,
)

DIMENSIONS = ["lang", "source", "n_chars"]


def assert_balanced(rows: list, texts: dict[int, str | None], shards: int) -> None:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(
        set(encoded.values())
    )
    assert {row.shard for row in rows} <= set(range(shards))
    mean_shard_bytes = sum(row.size for row in rows) / shards
    max_group_bytes = max(
        copies * (len(text) + 1) for text, copies in Counter(encoded.values()).items()
    )
    for shard in range(shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_shard_bytes, abs=max_group_bytes + 1
        )


def reference_kd_tree(
    points: np.ndarray, sizes: np.ndarray, shards: int
) -> dict[int, int]:
    """Map each point to its leaf in a k-d tree built by sorting at every node."""

    def split(
        ids: np.ndarray, start: int, end: int, byte_offset: int
    ) -> dict[int, int]:
        if end - start == 1:
            return dict.fromkeys(ids.tolist(), start)
        axis = np.diag(np.cov(points[ids].T, aweights=sizes[ids])).argmax()
        ids = ids[points[ids, axis].argsort()]
        mid = (start + end) // 2
        offsets = byte_offset + np.cumsum([0, *sizes[ids]])
        deviations = np.abs(offsets - round(mid * sizes.sum() / shards))
        pivot = np.flatnonzero(deviations == deviations.min())[-1]
        return split(ids[:pivot], start, mid, byte_offset) | split(
            ids[pivot:], mid, end, offsets[pivot]
        )

    return split(np.arange(len(points)), 0, shards, 0)


def test_job_balances_bytes_and_colocates_duplicate_texts(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.metadata_shards(spark, sample_dir).collect()
    assert_balanced(rows, texts, 16)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(0)
    # After log scaling, each dimension has distinct values from 0 to 1.
    points = (
        np.array([[0, 999, *rng.sample(range(1, 999), 398)] for _ in range(3)]).T / 999
    )
    texts = [f"{n} {'x' * rng.randrange(300)}" for n in range(400)]
    rows = [(n, text, *map(math.expm1, points[n])) for n, text in enumerate(texts)]
    docs = table(spark, rows, "doc_id long, text string, a double, b double, c double")
    assigned = assign_shards(docs, ["a", "b", "c"], shards=7).select("doc_id", "shard")
    sizes = np.array([len(text) + 1 for text in texts])
    assert dict(assigned.collect()) == reference_kd_tree(points, sizes, 7)


def test_isolates_oversized_duplicate_group_and_balances_other_shards(spark):
    texts = ["one and the same text"] * 2000 + [
        random_text(5, n % 100) for n in range(1200)
    ]
    rows = assign_shards(documents(spark, texts), DIMENSIONS, shards=5).collect()
    assert_balanced(rows, dict(enumerate(texts)), 5)
    *other_sizes, _ = sorted(
        sum(row.size for row in rows if row.shard == shard) for shard in range(5)
    )
    expected_size = sum(row.size for row in rows if row.doc_id >= 2000) / 4
    assert all(
        0.45 * expected_size < size < 1.55 * expected_size for size in other_sizes
    )


def test_target_size_shards_partition_by_metadata_ranges(spark):
    rows = [(n, f"{n:09d}", ("en", "de")[n % 2], float(n // 2)) for n in range(400)]
    docs = table(spark, rows, "doc_id long, text string, lang string, year double")
    assigned = assign_shards(docs, ["lang", "year"], target_bytes=1000).join(
        docs, "doc_id"
    )
    group_counts = rows_of(
        assigned.groupBy("shard", "lang", assigned.year < 100).count()
    )
    assert [(row[0], row[-1]) for row in group_counts] == [
        (shard, 100) for shard in range(4)
    ]


def test_writes_edge_case_documents_to_assigned_slots(spark, out):
    docs = make_dirty_df(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "double('NaN') AS unknown"
    )
    assigned = assign_shards(docs, [*DIMENSIONS, "unknown", "shard"], shards=4)
    assert_balanced(assigned.collect(), dict(enumerate(EDGE_CASE_TEXTS)), 4)
    write_shards(docs, assigned, out)
    columns = ["doc_id", "shard", "slot"]
    assert_same_rows(spark.read.parquet(out).select(columns), assigned.select(columns))


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), DIMENSIONS, shards=16).collect() == []
