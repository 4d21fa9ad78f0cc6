import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    make_dirty_df,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labelled_texts

STAGES = dict(corpus_pipeline.STAGES)
TEXTS, KNOWN = make_labelled_texts(300)
LONG_TEXT = random_text(200, 1, vocabulary=200)
INJECTED_DUPLICATES = {
    300: TEXTS[1].upper(),
    301: LONG_TEXT,
    302: f"{LONG_TEXT} w1",
    303: f"w2 {LONG_TEXT}",
}
# EDGE_CASE_TEXTS starts with null and empty text (exact duplicates), then whitespace-only text (no words).
DROPPED_EDGE_CASE_IDS = {
    "toxicity": {n for n, toxic in KNOWN[len(EDGE_CASE_TEXTS) :] if toxic},
    "exact_dedup": {0},
    "near_dedup": {1, 2},
    "packing": set(),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, [*TEXTS, *INJECTED_DUPLICATES.values()]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, KNOWN, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, out):
    pieces = corpus_pipeline.run(spark, corpus_dir, out)
    input_rows = set(rows_of(spark.read.parquet(f"{corpus_dir}/documents.parquet")))
    output_ids = {}
    for name in list(STAGES)[:-1]:
        rows = rows_of(spark.read.parquet(f"{out}/{name}"))
        output_ids[name] = {row[0] for row in rows}
        assert set(rows) <= input_rows and len(rows) == len(output_ids[name])
    assert output_ids["toxicity"] == {n for n, toxic in KNOWN if not toxic} | set(
        INJECTED_DUPLICATES
    )
    assert output_ids["exact_dedup"] == output_ids["toxicity"] - {1}
    assert output_ids["near_dedup"] == output_ids["exact_dedup"] - {302, 303}
    assert output_ids["mixing"] < output_ids["near_dedup"]
    assert len(output_ids["mixing"]) == pytest.approx(
        0.6 * len(output_ids["near_dedup"]), rel=0.2
    )
    assert {row.doc_id for row in pieces.collect()} == output_ids["mixing"]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name):
    docs = make_dirty_df(
        documents(spark, EDGE_CASE_TEXTS + TEXTS[len(EDGE_CASE_TEXTS) :])
    )
    result = STAGES[name](spark, docs, corpus_dir)
    if name == "packing":
        result = result.where("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    ids = [row.doc_id for row in result.collect()]
    assert ids and None not in ids and len(ids) == len(set(ids))
    all_ids = set(range(len(TEXTS)))
    if name in DROPPED_EDGE_CASE_IDS:
        assert all_ids - set(ids) == DROPPED_EDGE_CASE_IDS[name]
    assert STAGES[name](spark, documents(spark, []), corpus_dir).collect() == []
