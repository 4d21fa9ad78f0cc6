"""Select among text log downloads, using the output of ``zips.inspect_zips``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchvault.functions.arrays import array_sum, size_or_zero
from matchvault.functions.buckets import bucket_folder
from matchvault.operators.joins import latest_per_key

# File system and object store limits, leaving room for a member's parent folders.
_MAX_NAME_BYTES = 255
_MAX_MEMBER_BYTES = 900
_FALLBACK_PATH_PATTERN = r"\A-?[0-9]+-[0-9a-f]{64}\z"


def is_valid_zip() -> Column:
    """Return whether an inspected download is a valid zip."""
    return F.col("error").isNull()


def get_latest_valid_zips(inspected: DataFrame) -> DataFrame:
    """Return each match's latest valid zip, with the destination ``folder`` for its files."""
    valid_zips = inspected.where(is_valid_zip()).select("log_id", "fetched_at", "files")
    latest = latest_per_key(valid_zips, ["log_id"], "fetched_at")
    return latest.withColumn("folder", bucket_folder(F.col("log_id")))


def list_zip_members(zips: DataFrame) -> DataFrame:
    """Explode the output of :func:`get_latest_valid_zips` to one row per file, with its path."""
    path = F.concat_ws("/", "folder", "member").alias("path")
    files = zips.select("log_id", "folder", F.inline("files"))
    return files.select("log_id", "member", path, "size_bytes", "sha256")


def fallback_path() -> Column:
    """Build a unique path for a file within its ``folder``."""
    file_key = F.concat_ws(" ", F.col("fetched_at").cast("string"), "member")
    return F.format_string("%s/%d-%s", "folder", "log_id", F.sha2(file_key, 256))


def resolve_file_paths(zips: DataFrame) -> DataFrame:
    """Assign ``saved_as`` paths, given all :func:`get_latest_valid_zips` rows of some folders.

    On a path collision, a folder that other files need takes precedence, then the file with the
    highest log id. The remaining files, and those with unsupported names, use their
    :func:`fallback_path`. The directory tree thus depends only on the zips, not on arrival order.
    """
    parts = F.col("parts")
    member = F.col("member")
    depth = F.col("depth")
    is_valid_path = (
        F.forall(parts, lambda part: F.octet_length(part) <= _MAX_NAME_BYTES)
        & (F.octet_length(member) <= _MAX_MEMBER_BYTES)
        & ~F.get(parts, 0).rlike(_FALLBACK_PATH_PATTERN)
    )
    # Each file reserves its own path and that of every parent folder.
    depths = F.when(is_valid_path, F.sequence(F.lit(1), F.size(parts)))
    path_prefix = F.when(
        depth > 0, F.concat_ws("/", "folder", F.slice(parts, 1, depth))
    )
    is_file = F.coalesce(depth == F.size(parts), F.lit(True))
    path_window = Window.partitionBy("claimed").orderBy(
        is_file, F.desc("log_id"), member.desc()
    )
    saved_as = F.when(F.col("rank") == 1, F.col("claimed")).otherwise(fallback_path())
    files = zips.select(
        "log_id",
        "fetched_at",
        "folder",
        F.posexplode("files.member").alias("position", "member"),
    )
    return (
        files.withColumn(
            "parts", F.filter(F.split(member, "/"), lambda part: ~part.isin("", "."))
        )
        .withColumn("depth", F.explode_outer(depths))
        .withColumn("claimed", F.coalesce(path_prefix, fallback_path()))
        .withColumn("rank", F.row_number().over(path_window))
        .where(is_file)
        .select(*files.columns, saved_as.alias("saved_as"))
    )


def zip_sizes(zips: DataFrame) -> DataFrame:
    """Return the file count and total file size of each zip from :func:`get_latest_valid_zips`."""
    total_bytes = array_sum(F.col("files.size_bytes"))
    file_count = size_or_zero(F.col("files"))
    return zips.select(
        "log_id",
        "fetched_at",
        "folder",
        file_count.alias("files"),
        total_bytes.alias("size_bytes"),
    )


def missing_text_logs(archive: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return archived or downloaded ids with no valid zip, with their attempts and the cause."""
    attempts = inspected.select(
        "log_id", "fetched_at", "answered", is_valid_zip().alias("good")
    )
    combined = attempts.distinct().unionByName(
        archive.select("log_id"), allowMissingColumns=True
    )
    answered = F.max_by("answered", "fetched_at")
    cause = (
        F.when(answered, "bad_zip")
        .when(~answered, "no_answer")
        .otherwise("never_fetched")
    )
    return (
        combined.groupBy("log_id")
        .agg(
            F.count("fetched_at").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            cause.alias("cause"),
            F.count_if("good").alias("good"),
        )
        .where(F.col("good") == 0)
        .drop("good")
    )
