"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count rows row size score threshold rejected node root kept weight shard slot block cell "
    "digest place runs start length offset n_tokens topic probability selected toxic copies"
).split()


def random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(random_words(count, seed, vocabulary))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Ünï çödé 語 😀 İ ΟΔΟΣ é ́x \x00 \x1c\x85 end",
    "it's  I'LL\n\n\nwe'd 1234 5.6 <|endoftext|> a\n\n<|endoftext|>b <|startoftext|> <| ",
    "x" * 30_000,
    "la " * 3000,
    random_text(40_000, seed=99),
]


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with ids starting at 0. Some have a null language, source or length."""
    rows = [
        (
            n,
            text,
            ("en", "de", None)[n % 3],
            ("web", None, "books")[n // 2 % 3],
            text and len(text),
        )
        for n, text in enumerate(texts)
    ]
    return table(spark, [(*row[:4], row[4] or None) for row in rows], DOCUMENT_SCHEMA)


def make_dirty_df(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add duplicate rows, rows with null keys, and columns with conflicting names."""
    duplicates_df = df.where(f"{key} < 4")
    null_key_df = duplicates_df.withColumn(key, duplicates_df[key] + None)
    extra_columns = [
        f"'other' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.union(duplicates_df).union(null_key_df).selectExpr("*", *extra_columns)


def read_sample_rows(sample_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(sample_dir) / f"{name}.parquet").to_pylist()


def query_duckdb(sql: str, sample_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.register(
                name, pq.read_table(Path(sample_dir) / f"{name}.parquet")
            )
        return connection.execute(sql).fetchall()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}
