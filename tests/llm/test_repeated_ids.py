"""Conflicting rows with the same id are deduplicated to one of them, regardless of input order."""

import pytest
from pyspark.sql import functions as F

from matchvault.llm import queries
from matchvault.llm.clustering import quantize
from matchvault.llm.embedding_dedup import link_embeddings
from matchvault.llm.exact_dedup import find_duplicate_groups
from matchvault.llm.filter_audit import quality_filters, store_failures
from matchvault.llm.near_dedup import find_near_duplicate_classes
from matchvault.llm.revisits import resolve_revisits, write_deduplicated
from matchvault.llm.sharding import assign_shards
from matchvault.llm.substring_dedup import remove_duplicate_substrings
from matchvault.llm.tables import deduplicate_by_id
from matchvault.llm.warc import read_records
from tests.comparing import rows_of
from tests.llm.corpora import DOCUMENT_SCHEMA, random_text, table

ROWS = [(n % 2, random_text(30 + n, n), "en", f"source {n}", n) for n in range(5)]


def make_embeddings(docs):
    return docs.selectExpr(
        "doc_id vec_id", "array(1f, float(n_chars)) embedding", "0 label"
    )


def archived(docs, out):
    write_deduplicated(
        docs.selectExpr("doc_id page_id", "source url", "text payload"), out
    )
    return resolve_revisits(read_records(docs.sparkSession, out))


OPERATORS = {
    "web_archive": archived,
    "substring_dedup": lambda docs, _: remove_duplicate_substrings(docs, 20),
    "embedding_dedup": lambda docs, _: link_embeddings(make_embeddings(docs), 0.93),
    "packing": lambda docs, _: queries.tokenize_documents(docs),
    "mixing": lambda docs, _: queries.sample_mixture(docs),
    "sharding": lambda docs, _: assign_shards(docs, ["source"], shards=1),
    "near_dedup": lambda docs, _: find_near_duplicate_classes(docs),
    "exact_dedup": lambda docs, _: find_duplicate_groups(docs),
    "audit": lambda docs, out: store_failures(
        docs, quality_filters(), F.col("lang"), out
    ).ids["A"],
    "clustering": lambda docs, _: quantize(make_embeddings(docs), 2, 256),
}


def test_deduplication_is_order_independent(spark):
    forward, backward = (
        rows_of(deduplicate_by_id(table(spark, ROWS[::n], DOCUMENT_SCHEMA)))
        for n in (1, -1)
    )
    assert forward == backward and len(forward) == 2 and set(forward) <= set(ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_id(spark, out, name):
    result = OPERATORS[name](table(spark, ROWS, DOCUMENT_SCHEMA), out)
    assert sorted(row[0] for row in result.collect()) == [0, 1]
