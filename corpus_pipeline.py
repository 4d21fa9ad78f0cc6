"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last only filter rows and
preserve the input schema, including any extra columns. Every stage drops rows with a null
``doc_id``, deduplicates by id, treats null text as empty, never truncates text, and returns an
empty result for empty input. Filtering shuffles the text only when the set of ids to drop is too
large to broadcast.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchvault.llm import queries
from matchvault.llm.exact_dedup import find_duplicate_groups
from matchvault.llm.near_dedup import find_near_duplicate_classes
from matchvault.llm.packing import pack_pieces
from matchvault.llm.tables import deduplicate_by_id, read_table, exclude_ids
from matchvault.session import build_session, resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, queries.screen_toxicity(spark, docs, sf_dir).where("rejected")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_duplicate_groups(docs).where("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, find_near_duplicate_classes(docs).where("NOT kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to match the target proportions of source, language and topic.

    Sampling uses a hash of the id, so otherwise identical documents are sampled independently.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, queries.sample_mixture(docs).where("NOT selected"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each token chunk a position in a training sequence.

    Long texts are split into as many chunks as needed. Equal-length chunks are ordered by hash.
    """
    return pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in a data folder and return the final result.

    Each stage writes Parquet to ``<output_dir>/<stage>``, which the next stage reads.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, df, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        df = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return df


def main() -> None:
    """Run the pipeline on a session with the recommended settings."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out)


if __name__ == "__main__":
    main()
