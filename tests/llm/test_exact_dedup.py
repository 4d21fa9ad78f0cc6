import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matchvault.llm import exact_dedup, queries
from matchvault.llm.exact_dedup import DedupStream, find_duplicate_groups
from matchvault.llm.tables import deduplicate_by_id
from matchvault.storage.table import Table
from matchvault.streaming.runner import Pace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    documents,
    query_duckdb,
    make_dirty_df,
)

BATCHES = [
    [(5, "Same"), (2, "else"), (7, "sAME"), (8, "Über")],
    [(1, "same"), (9, "ELSE"), (3, "über"), (4, None)],
    [(6, ""), (0, "über"), (10, "same ")],
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text).digest())
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.fixture
def source(tmp_path):
    (source_dir := tmp_path / "new documents").mkdir()
    return source_dir


def write_batch(source_dir, batch_index: int) -> None:
    batch = make_arrow_table(BATCHES[batch_index], "doc_id long, text string")
    (partition := source_dir / f"crawl={batch_index}").mkdir()
    pq.write_table(batch, partition / "part.parquet")


def test_edge_case_documents_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[text and text.upper() for text in EDGE_CASE_TEXTS],
        *["hot", "HOT"] * 200,
    ]
    result = find_duplicate_groups(make_dirty_df(documents(spark, texts)))
    assert_same_rows(result, brute_force(list(enumerate(texts))))


def test_materializes_input_unless_it_is_a_full_directory_scan(spark, out, monkeypatch):
    source_paths = []
    monkeypatch.setattr(
        exact_dedup, "duplicate_groups_in", lambda _, path: source_paths.append(path)
    )
    documents(spark, ["a", "b", "A"]).write.parquet(out)
    stored_df = spark.read.parquet(out)
    for docs in (
        stored_df,
        deduplicate_by_id(stored_df),
        stored_df.where("doc_id > 0"),
        stored_df.fillna("text"),
    ):
        find_duplicate_groups(docs)
    assert [path.endswith(out) for path in source_paths] == [True, True, False, False]


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_state_persists_across_restarts_and_batch_failure(
    spark, source, out, monkeypatch
):
    def append_then_fail(*args, append=Table.append):
        append(*args)
        raise OSError("the job dies before the stream commits its batch")

    write_batch(source, 0)
    DedupStream(spark, str(source), out).run()
    write_batch(source, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        DedupStream(spark, str(source), out).run()
    stream = DedupStream(spark, str(source), out)
    stream.run()
    assert_same_rows(stream.groups(), brute_force(BATCHES[0] + BATCHES[1]))

    first_ids = dict(stream.ledger.read().select("doc_id", "first_id").collect())
    assert first_ids == {5: 5, 7: 5, 1: 5, 2: 2, 9: 2, 8: 8, 3: 3, 4: 4}
    assert list(source.parent.glob("out/checkpoint/state/**/*.sst"))


def test_resolves_hash_collisions_by_comparing_bytes(spark, source, out):
    for batch_index in range(len(BATCHES)):
        write_batch(source, batch_index)
    stream = DedupStream(
        spark, str(source), out, digest=lambda text: F.lit(b"always the same")
    )
    stream.run(Pace(files_per_batch=2))
    expected = [row[:-1] for row in brute_force(sum(BATCHES, []))]
    assert_same_rows(stream.groups().drop("digest"), expected)


def test_job_matches_duckdb(spark, sample_dir):
    expected = query_duckdb(queries.EXACT_DUPLICATES_SQL, sample_dir)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
