"""Language identification using per-language Bloom filters of character n-grams.

All filters use the same slots and are stored bit-sliced: each slot holds one bit per language. The
bitwise AND of an n-gram's slots therefore tests membership in all languages at once. Hits are
counted per language over the whole text and corrected for the filter's false positive rate, and
the highest-scoring language is predicted.

Training counts n-grams and builds the filters in Spark. Prediction broadcasts the filters and
requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchvault.llm.char_grams import NormalizedTexts
from matchvault.llm.tables import map_texts
from matchvault.llm.words import rebatch_by_size
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.session import materialize, materialize_and_count

UNDETERMINED = "und"
# Exceeds the number of ISO 639-3 codes. A limit is needed because the labels are collected to the
# driver and each one adds a bit to every slot.
MAX_LANGUAGES = 10_000

# An n-gram's slot indices are three bit ranges of its hash.
_PROBE_SHIFTS = (0, 21, 42)
_SLOTS_PER_GRAM = 16
_TEXTS_PER_STRATUM = 32
_FILTERS_SCHEMA = "number long, lang string, orders array<long>, bits binary"
_CHUNK_BYTES = 2**18
_CHUNK_ROWS = 512
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class ProfileConfig:
    """Settings for building language profiles.

    Each profile is trained on at most ``texts_per_language`` distinct, untruncated texts. N-grams
    of the lengths in ``orders`` are counted once per text. A profile includes an n-gram only if its
    relative frequency is at least ``1 / grams_per_language``, which caps the profile's size. That
    frequency must also be at least ``rival_ratio`` times the highest in any language. Otherwise,
    quotations and mislabelled texts would eventually add every short n-gram to every profile.

    ``filter_bytes`` caps the combined size of the filters. With very many languages, each filter
    gets fewer slots and needs a larger false positive correction.
    """

    orders: Sequence[int] = (1, 2, 3, 4)
    texts_per_language: int = 2048
    grams_per_language: int = 50_000
    rival_ratio: float = 0.25
    filter_bytes: int = 32 * 2**20

    def slots(self, num_languages: int) -> int:
        """Return the number of slots per filter, always a power of two."""
        max_slots = self.filter_bytes // max(-(-num_languages // 8), 1)
        target_slots = min(
            self.grams_per_language * _SLOTS_PER_GRAM, 2 ** _PROBE_SHIFTS[1]
        )
        return 2 ** (max(min(max_slots, target_slots), 8).bit_length() - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where language ``n`` uses bit ``n % 8`` of ``slices[n // 8]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    slices: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the filters to a DataFrame with one row of packed ``bits`` per ``lang``."""
        rows = [
            (
                n,
                lang,
                list(self.orders),
                np.packbits(self.slices[n // 8] >> n % 8 & 1).tobytes(),
            )
            for n, lang in enumerate(self.languages)
        ]
        return spark.createDataFrame(rows, _FILTERS_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load the output of :meth:`to_table`. Pass a subset of rows to restrict the languages."""
        rows = table.orderBy("number").collect()
        if not rows:
            return cls([], ProfileConfig.orders, np.zeros((0, 8), np.uint8))
        if len({(len(row.bits), *row.orders) for row in rows}) > 1:
            raise ValueError(
                "these filters differ in size or in the lengths of their n-grams"
            )
        slices = np.zeros((-(-len(rows) // 8), 8 * len(rows[0].bits)), np.uint8)
        for n, row in enumerate(rows):
            slices[n // 8] |= np.unpackbits(np.frombuffer(row.bits, np.uint8)) << n % 8
        return cls([row.lang for row in rows], tuple(rows[0].orders), slices)

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each filter's false positive rate from its fill ratio."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.slices
        ]
        fill_ratios = np.ravel(set_bits)[: len(self.languages)] / self.slices.shape[1]
        return fill_ratios ** len(_PROBE_SHIFTS)

    def hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its number of filter hits per language."""
        gram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.slices), 8))
        for text_idx, hashes in NormalizedTexts.of(texts).grams(self.orders):
            if not len(text_idx):
                continue
            span = slice(text_idx[0], text_idx[-1] + 1)
            count = text_idx[-1] + 1 - text_idx[0]
            hashes, offsets = (
                hashes.view(np.int64),
                (text_idx - text_idx[0]).astype(np.intp) << 8,
            )
            first, *others = [
                (hashes >> n) & (self.slices.shape[1] - 1) for n in _PROBE_SHIFTS
            ]
            for plane_idx, plane in enumerate(self.slices):
                masks = plane.take(first)
                for slots in others:
                    masks &= plane.take(slots)
                # Build a histogram of the masks first, so there are far fewer bits to count.
                histogram = np.bincount(offsets + masks, minlength=count * 256).reshape(
                    count, 256
                )
                hits[span, plane_idx] += histogram @ _BITS_OF_BYTE
            gram_counts[span] += histogram.sum(axis=1)
        return gram_counts, hits.reshape(len(texts), -1)[:, : len(self.languages)]


def fit_filters(
    labelled: DataFrame, config: ProfileConfig = ProfileConfig()
) -> LanguageFilters:
    """Fit a Bloom filter per language on ``(text, lang)``, ignoring rows with a null in either.

    Texts are sampled by hash and deduplicated within each language, so the result does not depend
    on ids, row order or duplicate texts. Languages are ordered by descending sample size, then by
    name.
    """
    spark = labelled.sparkSession
    texts = labelled.select(labelled["lang"].cast("string"), "text").dropna()
    texts = texts.withColumn("draw", F.xxhash64("text"))
    keys, count = materialize_and_count(
        _sample_per_language(texts, config.texts_per_language)
    )
    sample_sizes = keys.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [lang for lang, _ in sample_sizes.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so these are no languages"
        )

    num_slots = config.slots(len(languages))
    words = np.zeros(-(-len(languages) // 8) * num_slots // 8, "<i8")
    if languages:
        lang_ids = pa.table({"lang": languages, "language": np.arange(len(languages))})
        sample = skew_safe_join(
            texts, broadcast_if_small(keys, count), ["lang", "draw"], "left_semi"
        )
        sample = sample.join(F.broadcast(spark.createDataFrame(lang_ids)), "lang")
        sample = sample.dropDuplicates(["language", "draw"]).select("language", "text")
        sample = sample.repartition(spark.sparkContext.defaultParallelism)
        bits = _build_filter_bits(_build_profiles(sample, config), num_slots).toArrow()
        words[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return LanguageFilters(
        languages, config.orders, words.view(np.uint8).reshape(-1, num_slots)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, margin)`` for each ``(doc_id, text)`` row.

    ``score`` is the fraction of the text's n-grams found in the predicted language, corrected for
    false positives, from 0 to 1. ``margin`` is its lead over the second-best score. Ties go to the
    language listed first. Null texts and texts without letters get ``und`` with a score of 0, as do
    all texts if ``filters`` has no languages.

    Texts are never truncated. Every row is scored, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    # ProfileConfig.filter_bytes bounds the size of the broadcast.
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))
    fp_rates = filters.false_positive_rates()

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageFilters(**broadcast_filters.value)
        labels = pa.array([*model.languages, UNDETERMINED])
        for chunk in rebatch_by_size(batches, _CHUNK_BYTES, _CHUNK_ROWS):
            texts = chunk["text"].fill_null("").to_pylist()
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            scores = np.zeros((len(texts), len(labels) + 1))
            if model.languages:
                scores[:, :-2] = (
                    correct_hit_rates(*model.hits(texts), fp_rates)
                    * has_letter[:, None]
                )
            second_best, best = np.partition(scores, -2, axis=1)[:, -2:].T
            label_idx = np.where(
                has_letter, scores.argmax(axis=1), len(model.languages)
            )
            columns = [
                chunk["doc_id"],
                labels.take(label_idx),
                best,
                best - second_best,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "lang_pred", "score", "margin"]
            )

    texts = docs.select(docs["doc_id"].cast("long"), "text")
    return map_texts(
        texts,
        predict_batches,
        "doc_id long, lang_pred string, score double, margin double",
    )


def correct_hit_rates(
    gram_counts: np.ndarray, hits: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Return the hit rate per text and language, corrected for Bloom filter false positives.

    With a true hit rate s and a false positive rate p, the observed hit rate is s + (1 - s) p.
    """
    excess_rates = hits / np.maximum(gram_counts, 1)[:, None] - fp_rates
    return np.clip(excess_rates / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1)


def _sample_per_language(texts: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` ``(lang, draw)`` keys per language: each stratum's lowest hashes.

    The per-stratum limit is small enough for Spark to apply it in every task before the shuffle,
    however many texts a language has.
    """
    num_strata = -(-max_texts // _TEXTS_PER_STRATUM)
    rank = F.row_number().over(
        Window.partitionBy("lang", F.pmod("draw", num_strata)).orderBy("draw")
    )
    ranked = texts.select("lang", "draw").distinct().withColumn("place", rank)
    return ranked.where(F.col("place") <= max_texts // num_strata).drop("place")


def _build_profiles(sample: DataFrame, config: ProfileConfig) -> DataFrame:
    """Build ``(language, gram)`` profiles from a sample of ``(language, text)`` rows."""
    orders = config.orders

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            lang_ids = chunk["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                lang_texts = chunk["text"].filter(lang_ids == lang_id).to_pylist()
                all_grams = np.concatenate(
                    [_distinct_grams(text, orders) for text in lang_texts]
                )
                grams, doc_freqs = np.unique(all_grams, return_counts=True)
                columns = [
                    np.full(len(grams), lang_id),
                    grams.view(np.int64),
                    doc_freqs,
                ]
                yield pa.record_batch(columns, names=["language", "gram", "holders"])

    counts = map_texts(
        sample.sortWithinPartitions("language"),
        count_grams,
        "language long, gram long, holders long",
    )
    counts = materialize(
        counts.groupBy("language", "gram").agg(F.sum("holders").alias("holders"))
    )
    totals = F.broadcast(
        counts.groupBy("language").agg(F.sum("holders").alias("total"))
    )
    relative_freq = F.col("holders") / F.col("total")
    return (
        counts.join(totals, "language")
        .where(F.col("holders") * config.grams_per_language >= F.col("total"))
        .withColumn("highest", F.max(relative_freq).over(Window.partitionBy("gram")))
        .where(relative_freq >= config.rival_ratio * F.col("highest"))
        .select("language", "gram")
    )


def _distinct_grams(text: str, orders: Sequence[int]) -> np.ndarray:
    parts = [
        pa.array(hashes).unique()
        for _, hashes in NormalizedTexts.of([text]).grams(orders)
    ]
    return pa.concat_arrays(parts).unique().to_numpy()


def _build_filter_bits(profiles: DataFrame, num_slots: int) -> DataFrame:
    """Return the ``bits`` of each nonzero 64-bit ``word`` of the slices (eight slots per word)."""
    probes = ", ".join(
        f"shiftright(gram, {shift}) & {num_slots - 1}" for shift in _PROBE_SHIFTS
    )
    return (
        profiles.selectExpr("language", f"explode(array({probes})) AS slot")
        .groupBy(F.expr(f"(language div 8 * {num_slots} + slot) div 8").alias("word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + language % 8)))").alias(
                "bits"
            )
        )
    )
