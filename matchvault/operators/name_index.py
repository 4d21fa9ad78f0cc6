"""Batch name search over a trigram inverted index, and incremental maintenance of that index.

Three additive tables serve every search kind. ``aliases`` holds the alias totals by name,
``postings`` maps each trigram to the names containing it, and ``frequencies`` counts those names.
Each search is joined to the postings of its rarest trigrams, and the candidates are then verified.

A posting stores its name in ``name_key``, so most candidates are verified without a lookup. Long
names store a digest instead; otherwise their postings would grow quadratically with name length.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.functions import patterns
from matchvault.functions.arrays import let
from matchvault.functions.grams import padded_words, substrings, trigrams
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.operators.key_sets import KeySet
from matchvault.operators.search import BYTES_PER_ROW, at_least
from matchvault.session import materialize

SEARCH_KINDS = ("wildcard", "wildcard_any_case", "regex", "substring", "fuzzy")
SEARCHES_SCHEMA = "search_id bigint, search_kind string, pattern string"
DEFAULT_THRESHOLD = 0.3

_DIGEST_LENGTH = 64
_ENDS_OF_TERM = 4


class NameTables(NamedTuple):
    """The three index tables. A key may have multiple rows, whose counts are summed."""

    aliases: DataFrame
    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def of(cls, alias_totals: DataFrame) -> Self:
        """Build the index tables from alias totals, for use when no index is stored."""
        aliases = materialize(aliases_by_name(alias_totals))
        postings = postings_of(aliases)
        return cls(aliases, postings, frequencies_of(postings))


def aliases_by_name(aliases: DataFrame) -> DataFrame:
    """Return ``(name_key, name, steam_id, count)`` from alias totals or their deltas."""
    name = F.col("name")
    key = F.when(F.octet_length(name) < _DIGEST_LENGTH, name).otherwise(
        F.sha2(name, 256)
    )
    return added_up(aliases.select("name", "steam_id", "count")).select(
        key.alias("name_key"), "*"
    )


def postings_of(aliases: DataFrame) -> DataFrame:
    """Return ``(gram, name_key, name_grams, count)`` for each trigram of each distinct name."""
    return _postings(
        aliases.select("name_key", "name", F.lit(1).alias("count")).distinct()
    )


def compute_posting_deltas(alias_deltas: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return postings with count 1 for newly used names and -1 for names no longer in use.

    ``aliases`` must already include the deltas. Only its rows for changed names are read.
    """
    name_deltas = materialize(
        added_up(alias_deltas.select("name_key", "name", "count"))
    )
    changed_aliases = KeySet.of(name_deltas, "name_key").pick(aliases)
    use_counts = changed_aliases.groupBy("name_key").agg(F.sum("count").alias("uses"))
    current_uses = F.coalesce("uses", F.lit(0))
    presence_delta = (current_uses > 0).cast("int") - (
        current_uses - F.col("count") > 0
    ).cast("int")
    transitions = name_deltas.join(use_counts, "name_key", "left").select(
        "name_key", "name", presence_delta.alias("count")
    )
    return _postings(transitions.where(F.col("count") != 0))


def frequencies_of(postings: DataFrame) -> DataFrame:
    """Return ``(gram, count)`` from postings or their deltas."""
    return added_up(postings.select("gram", "count"))


def added_up(rows: DataFrame) -> DataFrame:
    """Sum ``count`` grouped by all other columns, dropping groups that sum to 0."""
    sums = rows.groupBy(*rows.drop("count").columns).agg(F.sum("count").alias("count"))
    return sums.where(F.col("count") != 0)


def build_searches_from_terms(terms: DataFrame) -> DataFrame:
    """Expand each user-entered ``(search_id, term)`` into four searches, skipping null or empty terms.

    The searches are a prefix match, a case-insensitive match of the term's words in order, a regex
    for names that start with its prefix or end with its suffix plus digits, and a fuzzy match.
    """
    term, wildcard = F.col("term"), F.lit("%")
    affixes = [slice_fn(term, F.lit(_ENDS_OF_TERM)) for slice_fn in (F.left, F.right)]
    prefix, suffix = map(patterns.literal_regex, affixes)
    patterns_by_kind = {
        "wildcard": F.concat(term, wildcard),
        "wildcard_any_case": F.concat(wildcard, F.translate(term, " ", "%"), wildcard),
        "regex": F.concat(F.lit("^"), prefix, F.lit("|"), suffix, F.lit(r"[0-9]+\z")),
        "fuzzy": term,
    }
    pattern_map = F.map_from_arrays(
        F.lit(list(patterns_by_kind)), F.array(*patterns_by_kind.values())
    )
    return terms.where(term != "").select(
        "search_id", F.explode(pattern_map).alias("search_kind", "pattern")
    )


def find_invalid_searches(searches: DataFrame) -> DataFrame:
    """Return the searches that fail validation, each with a ``reason``."""
    return searches.withColumn("reason", _invalid_reason()).dropna(subset="reason")


def search_names(
    tables: NameTables, searches: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all aliases matching each ``(search_id, search_kind, pattern)``, with no false negatives.

    * ``wildcard``: see :func:`patterns.wildcard_regex`. ``wildcard_any_case`` lowercases both sides.
    * ``regex``: a Java regular expression, matched anywhere in the name.
    * ``substring``: a case-insensitive literal substring.
    * ``fuzzy``: a term whose trigram Jaccard ``score`` against the name is at least ``threshold``.
      The score is null for the other kinds.

    Duplicate searches are evaluated once. Patterns with no required trigram share one scan of the
    names, using a required character as the join key if they have one. Searches reported by
    :func:`find_invalid_searches` match nothing and do not block the others.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    searches = searches.select("search_id", "search_kind", "pattern")
    probes = materialize(_build_probes(searches))
    join_keys = materialize(_join_keys(probes, tables.frequencies, threshold))
    size_in_rows = F.sum(
        F.ceil(F.octet_length(F.to_json(F.struct("*"))) / BYTES_PER_ROW)
    )
    probes = broadcast_if_small(probes, probes.agg(size_in_rows).first()[0] or 0)
    gram_key_count, character_key_count = join_keys.agg(
        F.count("gram"), F.count("character")
    ).first()

    gram_keys = join_keys.select("probe", "gram", "grams_left").dropna()
    postings = (
        KeySet.of(gram_keys, "gram").pick(tables.postings).where(F.col("count") > 0)
    )
    name_key = F.col("name_key")
    candidates = (
        skew_safe_join(
            skew_safe_join(
                postings, broadcast_if_small(gram_keys, gram_key_count), "gram"
            ),
            probes,
            "probe",
        )
        .where(
            _passes_length_filter(threshold)
            & (_is_digest(name_key) | _matches(name_key, threshold))
        )
        .select("probe", "name_key", "name_grams")
    )
    if character_key_count:
        character_keys = broadcast_if_small(
            join_keys.select("probe", "character").dropna(), character_key_count
        )
        characters = F.explode(F.array_append(substrings(F.lower("name"), 1), ""))
        names = tables.aliases.select("name_key", "name", characters.alias("character"))
        scan_candidates = skew_safe_join(
            skew_safe_join(names, character_keys, "character"), probes, "probe"
        )
        scan_hits = scan_candidates.where(_matches_pattern(F.col("name"))).select(
            "probe", "name_key"
        )
        candidates = candidates.unionByName(scan_hits, allowMissingColumns=True)

    # Postings were read without their retractions, so names no longer in use are dropped here.
    candidates = materialize(candidates.dropDuplicates(["probe", "name_key"]))
    aliases = added_up(KeySet.of(candidates, "name_key").pick(tables.aliases))
    hits = (
        skew_safe_join(skew_safe_join(aliases, candidates, "name_key"), probes, "probe")
        .where(~_is_digest(name_key) | _matches(F.col("name"), threshold))
        .withColumn("score", F.when(_is_fuzzy(), _jaccard_similarity(F.col("name"))))
    )
    return skew_safe_join(hits, searches, ["search_kind", "pattern"]).select(
        "search_id", "search_kind", "steam_id", "name", "count", "score"
    )


def _postings(names: DataFrame) -> DataFrame:
    grams = names.select(
        "name_key", trigrams(padded_words(F.col("name"))).alias("grams"), "count"
    )
    return grams.withColumn("name_grams", F.size("grams")).select(
        F.explode("grams").alias("gram"),
        "name_key",
        "name_grams",
        F.col("count").cast("long"),
    )


def _invalid_reason() -> Column:
    kind = F.col("search_kind")
    pattern = F.col("pattern")
    return (
        F.when(kind.isNull() | ~kind.isin(*SEARCH_KINDS), "unknown_kind")
        .when(pattern.isNull(), "no_pattern")
        .when((kind == "regex") & ~patterns.is_valid_regex(pattern), "invalid_regex")
    )


def _build_probes(searches: DataFrame) -> DataFrame:
    """Return each distinct valid search with an id and either ``grams`` or ``regex`` and ``outline``."""
    kind, text = F.col("search_kind"), F.col("text")
    ignore_case = kind.isin("wildcard_any_case", "substring")
    normalized = F.when(ignore_case, F.lower("pattern")).otherwise(F.col("pattern"))
    escaped = F.when(kind == "substring", patterns.literal_regex(normalized)).otherwise(
        normalized
    )
    is_wildcard = kind.startswith("wildcard")
    is_regex = kind.isin("regex", "substring")
    valid_searches = (
        searches.drop("search_id").distinct().where(_invalid_reason().isNull())
    )
    return valid_searches.withColumn("text", escaped).select(
        F.monotonically_increasing_id().alias("probe"),
        "search_kind",
        "pattern",
        ignore_case.alias("folds_case"),
        F.when(_is_fuzzy(), trigrams(padded_words(text))).alias("grams"),
        F.when(is_wildcard, patterns.wildcard_regex(text))
        .when(is_regex, text)
        .alias("regex"),
        F.when(is_wildcard, patterns.wildcard_outline(text))
        .when(is_regex, patterns.regex_outline(text))
        .alias("outline"),
    )


def _join_keys(
    probes: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Select ``gram`` or ``character`` join keys per probe so that every matching name contains one.

    A pattern uses the rarest trigram of each alternative. A fuzzy term uses prefix filtering: a name
    with none of its few rarest trigrams cannot reach the threshold on the rest (``grams_left``).
    """
    alternative = F.col("alternative")
    exploded_alternatives = F.explode_outer(
        patterns.alternatives(F.col("outline"))
    ).alias("alternative")
    requirements = probes.select("probe", "grams", exploded_alternatives).withColumn(
        "grams", F.coalesce("grams", patterns.required_trigrams(alternative))
    )
    character_keys = requirements.where(
        alternative.isNotNull() & (F.size("grams") == 0)
    ).select("probe", patterns.required_character(alternative).alias("character"))

    probe_grams = requirements.withColumn("size", F.size("grams")).withColumn(
        "gram", F.explode("grams")
    )
    gram_counts = added_up(KeySet.of(probe_grams, "gram").pick(frequencies))
    rarest_first = Window.partitionBy("probe", alternative).orderBy("count", "gram")
    gram_index = F.row_number().over(rarest_first) - 1
    grams_left = F.col("grams_left")
    size = F.col("size")
    gram_keys = (
        skew_safe_join(probe_grams, gram_counts, "gram", "left")
        .withColumn("grams_left", size - gram_index)
        .where(
            at_least(
                grams_left,
                F.when(alternative.isNull(), size * threshold).otherwise(size),
            )
        )
        .where(F.col("count") > 0)
        .select("probe", "gram", "grams_left")
    )
    return gram_keys.unionByName(character_keys, allowMissingColumns=True)


def _is_fuzzy() -> Column:
    return F.col("search_kind") == "fuzzy"


def _is_digest(name_key: Column) -> Column:
    return F.octet_length(name_key) == _DIGEST_LENGTH


def _passes_length_filter(threshold: float) -> Column:
    min_overlap = (F.size("grams") + F.col("name_grams")) * threshold / (1 + threshold)
    return ~_is_fuzzy() | at_least(F.least("grams_left", "name_grams"), min_overlap)


def _matches(name: Column, threshold: float) -> Column:
    return F.when(_is_fuzzy(), _jaccard_similarity(name) >= threshold).otherwise(
        _matches_pattern(name)
    )


def _matches_pattern(name: Column) -> Column:
    return F.rlike(
        F.when(F.col("folds_case"), F.lower(name)).otherwise(name), F.col("regex")
    )


def _jaccard_similarity(name: Column) -> Column:
    def count_overlap(words: Column) -> Column:
        return F.size(F.filter("grams", lambda gram: words.contains(gram)))

    combined_size = F.size("grams") + F.col("name_grams")
    return let(
        let(padded_words(name), count_overlap),
        lambda overlap: overlap / (combined_size - overlap),
    )
