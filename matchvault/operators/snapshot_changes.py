"""Change data capture between published versions of the snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.operators.joins import union_all
from matchvault.operators.totals import MEDIC_TOTALS

# The whole old_values or new_values array is null if the row is absent from that version.
ROW_CHANGES_SCHEMA = (
    "snapshot string, steam_id string, alias string, fields array<string>, "
    "old_values array<string>, new_values array<string>, refresh bigint"
)

_ROW_KEY = ["snapshot", "steam_id", "alias", "fields"]
_SNAPSHOT_KEYS = {
    "user_names": ("steam_id",),
    "ranked_medic_stats": ("steam_id",),
    "medic_names": ("steam_id", "name"),
    "global_stats": (),
}


def diff_snapshots(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], refresh_id: int
) -> DataFrame:
    """Return the rows inserted, deleted or updated by one refresh, as ``ROW_CHANGES_SCHEMA``.

    Values are cast to strings. Rates are excluded because they are derived from the sums.
    """

    def serialize_rows(snapshot: str, df: DataFrame, values_column: str) -> DataFrame:
        key_columns = _SNAPSHOT_KEYS[snapshot]
        steam_id, alias, *_ = *map(F.col, key_columns), F.lit(""), F.lit("")
        fields = df.drop(
            *key_columns, *[rate.name for rate in MEDIC_TOTALS.rates]
        ).columns
        values = F.array(*[F.col(field).cast("string") for field in fields])
        serialized = df.select(F.lit(snapshot), steam_id, alias, F.lit(fields), values)
        return serialized.toDF(*_ROW_KEY, values_column)

    old = union_all(serialize_rows(*table, "old_values") for table in before.items())
    new = union_all(serialize_rows(*table, "new_values") for table in after.items())
    changed_rows = old.join(new, _ROW_KEY, "full").where(
        "NOT old_values <=> new_values"
    )
    return changed_rows.withColumn("refresh", F.lit(refresh_id).cast("long"))


def net_field_changes(row_changes: DataFrame) -> DataFrame:
    """Collapse the row changes of consecutive refreshes into one row per field with a net change.

    ``change`` is ``inserted`` or ``deleted`` if the row was added or removed, else ``updated``.
    """
    net_changes = row_changes.groupBy(*_ROW_KEY).agg(
        F.min_by("old_values", "refresh").alias("old"),
        F.max_by("new_values", "refresh").alias("new"),
    )
    change_type = F.when(F.col("old").isNull(), "inserted").when(
        F.col("new").isNull(), "deleted"
    )
    fields = net_changes.select(
        "*", F.posexplode("fields").alias("place", "field")
    ).select(
        "snapshot",
        "steam_id",
        "alias",
        "field",
        change_type.otherwise("updated").alias("change"),
        F.get("old", "place").alias("old_value"),
        F.get("new", "place").alias("new_value"),
    )
    return fields.where("NOT old_value <=> new_value")
