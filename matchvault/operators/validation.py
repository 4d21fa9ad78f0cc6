"""Validate fetched documents against the rules that the totals depend on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchvault.functions.json_text import has_mistyped_value, is_json
from matchvault.functions.maps import clean_map
from matchvault.functions.players import medic_entries, player_id
from matchvault.operators.joins import skew_safe_join
from matchvault.operators.lookups import INDEX_FIELDS, index_columns, with_index_columns
from matchvault.operators.players import MEDIC_FIELDS
from matchvault.sources.documents import prune_document_schema, with_json_fields

# One field from each of the class and round arrays is enough to have those arrays type-checked.
_ARRAY_FIELDS = ("players.class_stats.type", "rounds.winner")
_VALIDATION_SCHEMA = prune_document_schema(
    [*MEDIC_FIELDS, "success", "info.map", "teams", *_ARRAY_FIELDS]
)
_OUTPUT_COLUMNS = ("log_id", "fetched_at", "body", "reason")


def validate_responses(responses: DataFrame, indexed: bool = False) -> DataFrame:
    """Return ``(log_id, fetched_at, body, reason)`` per response, with a null reason if accepted.

    The rejection reason is the first of these that applies:

    - ``invalid_json``: the body is not exactly one standard JSON value.
    - ``bad_type``: a counter, the players, the rounds or a player's classes have the wrong type.
    - ``bad_player_id``: a player's key is malformed.
    - ``missing_medic_field``: a medic lacks healing or ubers, or the medic's match has no length.
    - ``duplicate_medic``: two medic entries belong to one account.
    - ``missing_length``: the match has a named map but no length.

    The service's own JSON error bodies pass validation and are archived like matches. If
    ``indexed`` is set, ``INDEX_FIELDS`` are included so the archive need not parse the body again.
    """
    medics = F.col("medics")
    irregular = F.col("irregular")
    no_length = F.col("info.total_length").isNull()
    has_malformed_id = F.exists(
        F.map_keys("players"), lambda key: player_id(key).isNull()
    )
    incomplete = F.exists(
        medics, lambda m: m["heal"].isNull() | m["ubers"].isNull() | no_length
    )
    reason = (
        F.when(irregular & ~is_json("body"), "invalid_json")
        .when(irregular & has_mistyped_value("body", _VALIDATION_SCHEMA), "bad_type")
        .when(has_malformed_id, "bad_player_id")
        .when(incomplete, "missing_medic_field")
        .when(
            F.size(F.array_distinct(medics["steam_id"])) < F.size(medics),
            "duplicate_medic",
        )
        .when(no_length & (clean_map(F.col("info.map")) != ""), "missing_length")
    )
    validated = (
        with_json_fields(responses, _VALIDATION_SCHEMA, maybe_broken=True)
        .withColumn("medics", medic_entries(F.col("players")))
        .withColumn("reason", reason)
    )
    if indexed:
        return with_index_columns(validated).select(*_OUTPUT_COLUMNS, *INDEX_FIELDS)
    return validated.select(*_OUTPUT_COLUMNS)


def is_accepted() -> Column:
    """Return whether a response passed validation."""
    return F.col("reason").isNull()


def get_first_accepted(
    validated: DataFrame, order_by: Column | str = "fetched_at"
) -> DataFrame:
    """Return each id's first accepted response as an archive row, stamped with its fetch time."""
    document = F.struct(
        "body", F.col("fetched_at").alias("stored_at"), *index_columns(validated)
    )
    return (
        validated.where(is_accepted())
        .groupBy("log_id")
        .agg(F.min_by(document, order_by).alias("document"))
        .select("log_id", "document.*")
    )


def validation_outcomes(validated: DataFrame) -> DataFrame:
    """Report each id as ``stored`` at its first accepted response, or ``rejected`` at its last."""
    accepted_at = F.min(F.when(is_accepted(), F.col("fetched_at")))
    is_rejected = accepted_at.isNull()
    return validated.groupBy("log_id").agg(
        F.when(is_rejected, "rejected").otherwise("stored").alias("status"),
        F.coalesce(accepted_at, F.max("fetched_at")).alias("fetched_at"),
        F.when(is_rejected, F.max_by("reason", "fetched_at")).alias("reason"),
    )


def retried_responses(validated: DataFrame) -> DataFrame:
    """Return the deduplicated responses of initially rejected ids, up to any ``recovered_at``."""
    initially_rejected = (
        validated.groupBy("log_id")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.min(F.when(is_accepted(), F.col("fetched_at"))).alias("recovered_at"),
        )
        .where(~F.col("first_at").eqNullSafe(F.col("recovered_at")))
    )
    deduplicated = validated.dropDuplicates(["log_id", "fetched_at"])
    retried = skew_safe_join(
        deduplicated, initially_rejected.drop("first_at"), "log_id"
    )
    return retried.where(
        F.col("fetched_at") <= F.coalesce("recovered_at", "fetched_at")
    )


def recovery_report(retried: DataFrame) -> DataFrame:
    """Summarize the reasons, rejection count and recovery time of each initially rejected id."""
    return (
        retried.where(~is_accepted())
        .groupBy("log_id")
        .agg(
            F.min_by("reason", "fetched_at").alias("first_reason"),
            F.max_by("reason", "fetched_at").alias("last_reason"),
            F.count("*").alias("refusals"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Classify each request as ``unanswered``, ``json`` or ``not_json``, and hash the body."""
    outcome = (
        F.when(F.col("body").isNull(), "unanswered")
        .when(is_json("body"), "json")
        .otherwise("not_json")
    )
    return responses.select(
        "log_id", outcome.alias("outcome"), F.sha2("body", 256).alias("body_sha256")
    )
