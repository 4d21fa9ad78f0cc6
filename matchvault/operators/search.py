"""Substring, pattern and fuzzy search over player names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.grams import padded_words, substrings, trigrams
from matchvault.operators.joins import broadcast_if_small, skew_safe_join
from matchvault.operators.snapshots import is_ranked
from matchvault.session import materialize

_GRAM_LENGTH = 3
# Number of term bytes that count as one narrow row when estimating broadcast size.
BYTES_PER_ROW = 16
# Absorbs floating-point error that could push a product such as 0.6 * 35 just above an integer.
_ROUNDING_TOLERANCE = 1e-9

# Match function for each pattern kind. Wildcards match the whole name; only % and _ are special.
PATTERN_KINDS = {"wildcard": F.like, "wildcard_any_case": F.ilike, "regex": F.rlike}


def find_names_containing(aliases: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the aliases that contain each search's ``term`` as a case-insensitive literal substring.

    A name can contain a term only if it contains all of the term's n-grams. The rarest n-gram is the
    join key, and each candidate name is then verified against the full term. Names and terms are
    deduplicated first, and their n-gram rows carry only an id.
    """
    term, lower_name = F.col("term"), F.col("folded")
    terms = searches.where(term != "").select("search_id", F.lower(term).alias("term"))
    probes = _distinct_with_id(terms.select(term), "probe")
    total_term_length = probes.agg(F.sum(F.length(term))).first()[0] or 0
    term_grams = F.when(F.length(term) > _GRAM_LENGTH, substrings(term, _GRAM_LENGTH))
    probe_grams = probes.select(
        "probe", F.explode(term_grams.otherwise(F.array(term))).alias("gram")
    )

    aliases = materialize(aliases.withColumn("folded", F.lower("name")))
    names = _distinct_with_id(aliases.select(lower_name), "number")
    name_grams = F.concat(
        *[substrings(lower_name, length + 1) for length in range(_GRAM_LENGTH)]
    )
    postings = names.select("number", F.explode(name_grams).alias("gram"))
    gram_keys = broadcast_if_small(
        probe_grams.select("gram").distinct(), total_term_length
    )
    postings = materialize(skew_safe_join(postings, gram_keys, "gram", "left_semi"))
    rarest_grams = (
        skew_safe_join(probe_grams, postings.groupBy("gram").count(), "gram", "left")
        .groupBy("probe")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
        .join(probes, "probe")
    )
    candidates = skew_safe_join(
        postings, broadcast_if_small(rarest_grams, total_term_length), "gram"
    )
    hits = candidates.join(names, "number").where(lower_name.contains(term))
    return skew_safe_join(aliases, hits.join(terms, "term"), "folded").select(
        "search_id", "steam_id", "name", "count"
    )


def find_names_matching(aliases: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return the aliases that match each pattern. ``patterns`` is keyed by ``PATTERN_KINDS``."""

    def tag_if_matched(kind: str, pattern: str) -> Column:
        escaped_pattern = pattern if kind == "regex" else pattern.replace("\\", "\\\\")
        return F.when(PATTERN_KINDS[kind](F.col("name"), F.lit(escaped_pattern)), kind)

    matched_kinds = F.array_compact(
        F.array(*[tag_if_matched(*pattern) for pattern in patterns.items()])
    )
    return aliases.select(
        F.explode(matched_kinds).alias("search_kind"), "steam_id", "name", "count"
    )


def find_similar_names(
    aliases: DataFrame, searches: DataFrame, threshold: float
) -> DataFrame:
    """Return all aliases whose trigram ``score`` against each search term is at least ``threshold``."""
    terms = searches.select("search_id", padded_words(F.col("term")).alias("probe"))
    names = aliases.select(
        "steam_id", "name", padded_words(F.col("name")).alias("target")
    )
    return _similarity_join(terms, materialize(names), threshold)


def find_lookalike_medics(players: DataFrame, threshold: float) -> DataFrame:
    """For each ranked medic in the player summaries, find other players with a similar display name."""
    named_players = materialize(
        players.where(F.col("name").isNotNull()).select(
            "steam_id",
            is_ranked().alias("ranked"),
            padded_words(F.col("name")).alias("words"),
        )
    )
    medics = named_players.where("ranked").selectExpr(
        "steam_id AS medic_id", "words AS probe"
    )
    others = named_players.selectExpr("steam_id AS other_id", "words AS target")
    return _similarity_join(medics, others, threshold).where("medic_id <> other_id")


def _distinct_with_id(rows: DataFrame, id_col: str) -> DataFrame:
    return materialize(
        rows.distinct().withColumn(id_col, F.monotonically_increasing_id())
    )


def _similarity_join(
    probes: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Join rows whose padded words ``probe`` and ``target`` meet the trigram similarity threshold.

    ``score`` is the Jaccard similarity. Prefix filtering (Xiao et al., "Efficient similarity joins
    for near duplicate detection", 2008) has no false negatives: a target with none of a probe's few
    rarest trigrams cannot reach the threshold on the rest. Only those trigrams are used as join
    keys, and each candidate is then scored exactly. Duplicate strings are compared once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def build_trigram_sets(rows: DataFrame, side: str) -> DataFrame:
        sets = rows.select(side).distinct().withColumn("grams", trigrams(F.col(side)))
        return sets.withColumn(f"{side}_size", F.size("grams"))

    def explode_trigrams(sets: DataFrame) -> DataFrame:
        return sets.withColumn("gram", F.explode_outer("grams")).drop("grams")

    probe_grams = explode_trigrams(build_trigram_sets(probes, "probe"))
    postings = explode_trigrams(materialize(build_trigram_sets(targets, "target")))
    grams_left = F.col("probe_size") - F.col("place")
    rarest_grams = materialize(
        skew_safe_join(probe_grams, postings.groupBy("gram").count(), "gram", "left")
        .groupBy("probe", "probe_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "grams"
            )
        )
        .select("*", F.posexplode("grams").alias("place", "gram"))
        .where(at_least(grams_left, F.col("probe_size") * threshold))
    )
    total_grams, max_probe_size = (
        rarest_grams.agg(F.sum("probe_size"), F.max("probe_size")).fillna(0).first()
    )
    length_filtered = postings.where(
        at_least(F.lit(max_probe_size), F.col("target_size") * threshold)
    )

    combined_size = F.col("probe_size") + F.col("target_size")
    min_overlap = combined_size * threshold / (1 + threshold)
    overlap = F.size(F.filter("grams", lambda gram: F.col("target").contains(gram)))
    similar_pairs = (
        length_filtered.join(broadcast_if_small(rarest_grams, total_grams), "gram")
        .where(
            at_least(F.least(grams_left, "target_size"), min_overlap)
            & at_least(overlap, min_overlap)
        )
        .select("probe", "target", (overlap / (combined_size - overlap)).alias("score"))
        .distinct()
    )
    columns = [*probes.drop("probe").columns, *targets.drop("target").columns, "score"]
    return similar_pairs.join(probes, "probe").join(targets, "target").select(*columns)


def at_least(count: Column, minimum: Column) -> Column:
    """Check that an integer count meets a floating-point minimum, tolerating rounding error."""
    return count >= minimum - _ROUNDING_TOLERANCE
