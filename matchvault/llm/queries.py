"""Jobs that run the corpus operators on a data directory with production settings.

The DuckDB queries are reference implementations that tests use to verify some of the jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.llm.clustering import k_means, quantize, seed_centroids
from matchvault.llm.embedding_dedup import link_embeddings
from matchvault.llm.exact_dedup import duplicate_groups_in
from matchvault.llm.filter_audit import (
    audit_filter_orders,
    quality_filters,
    store_failures,
)
from matchvault.llm.language_id import fit_filters, identify_languages
from matchvault.llm.mixing import Margin, mix_documents
from matchvault.llm.near_dedup import count_near_duplicate_links
from matchvault.llm.packing import pack_pieces, tokenize_into_pieces
from matchvault.llm.revisits import resolve_revisits, write_deduplicated
from matchvault.llm.sharding import assign_shards
from matchvault.llm.substring_dedup import remove_duplicate_substrings
from matchvault.llm.tables import read_table
from matchvault.llm.token_counts import count_tokens
from matchvault.llm.tokenizing import read_tokenizer
from matchvault.llm.topics import assign_topics
from matchvault.llm.toxicity import DEFAULT_THRESHOLD, is_held_out, screen_documents
from matchvault.llm.warc import read_records
from matchvault.session import resolve_output_folder
from matchvault.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Downweight large sources and languages while preserving the topic distribution.
MIXTURE = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("topic"),
)


def deduplicated_web_archive(
    spark: SparkSession, data_dir: str, out: str | None = None, min_bytes: int = 0
) -> DataFrame:
    """Write ``pages`` to a deduplicated WARC archive and read back its record metadata."""
    output_dir = resolve_output_folder(spark, out, "web_archive")
    pages = read_table(spark, data_dir, "pages")
    write_deduplicated(
        pages.withColumn("payload", F.col("html")), output_dir, min_bytes
    )
    return resolve_revisits(read_records(spark, output_dir, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def screen_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` for toxicity, training on the ``labels`` outside the held-out set."""
    labels = read_table(spark, data_dir, "labels")
    return screen_documents(docs, labels.where(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    return screen_toxicity(
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and cleaned-text digest."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE size = 20
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS content
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(size, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Link similar embeddings within each label and find their connected components."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a training sequence, each with a checksum."""
    tokenizer_json = read_tokenizer("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_json, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def sample_mixture(docs: DataFrame, fraction: float = 0.6) -> DataFrame:
    """Return each document's sampling probability and selection flag for the production mixture."""
    docs_with_topics = assign_topics(docs.select("doc_id", "source", "lang", "text"))
    return mix_documents(docs_with_topics, MIXTURE, fraction)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`sample_mixture` on all documents."""
    return sample_mixture(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those with more than ``limit`` tokens."""
    tokenizer_json = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def metadata_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot. Shards are byte-balanced but change as data grows."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, ["lang", "source", "n_chars"], shards=shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, keep flag and link count."""
    return count_near_duplicate_links(read_table(spark, data_dir, "documents"))


def exact_duplicates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case.

    If ``out`` is set, state is persisted there and later runs process only new files.
    """
    groups = duplicate_groups_in(spark, table_path(data_dir, "documents"), out)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY content)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on ``lang`` labels outside the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    predictions = identify_languages(docs, fit_filters(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute per-language metrics for each step of every ordering of the five quality filters.

    The ids that fail each filter are written to ``out``.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    output_dir = resolve_output_folder(spark, out, "filter_audit")
    failures = store_failures(docs, quality_filters(), F.col("lang"), output_dir)
    labeled_subsets = {
        "good": labels.where("quality = 1"),
        "toxic": labels.where("toxic = 1"),
    }
    return audit_filter_orders(failures, labeled_subsets).drop("filter")


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', ''),
        if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, filter_order[:step - 1], '') = failed AS arrives
    FROM judged, orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (arrives AND NOT fails) AS kept,
       count(*) FILTER (arrives AND fails) AS removed,
       count(*) FILTER (NOT arrives AND fails) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (arrives AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (arrives AND fails AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""


def embedding_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 40, num_iterations: int = 5
) -> DataFrame:
    """Run k-means and return each vector's cluster, distance, inertias and centroid digest."""
    points = quantize(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
    )
    clustering = k_means(
        points, seed_centroids(points, num_clusters, seed=2), num_iterations
    )
    inertias = [
        inertia for (inertia,) in clustering.clusters.select("inertia").collect()
    ]
    total_inertia = (
        None if None in inertias or sum(inertias) >= 2**63 else sum(inertias)
    )
    cluster_stats = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(F.concat_ws(",", "centroid"), 256).alias("centroid_sha256"),
    )
    members = clustering.members.drop("compared")
    joined = members.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*members.columns, *cluster_stats.columns[1:])
