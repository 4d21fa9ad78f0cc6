"""Id range buckets used to partition documents and text logs."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_BUCKET = 1_000_000
INNER_BUCKET = 1_000


def bucket(log_id: Column, size: int) -> Column:
    """Round the id toward zero to a multiple of ``size``."""
    return log_id - log_id % size


def bucket_column_name(size: int) -> str:
    """Return the column name for buckets of the given size."""
    return "bucket_1m" if size == OUTER_BUCKET else f"bucket_{size}"


def parse_bucket_sizes(columns: Iterable[str]) -> dict[str, int]:
    """Map each column name in the :func:`bucket_column_name` format to its bucket size."""
    matches = filter(
        None, (re.fullmatch("bucket_(1m|[0-9]+)", name) for name in columns)
    )
    return {
        match[0]: OUTER_BUCKET if match[1] == "1m" else int(match[1])
        for match in matches
    }


def bucket_folder(log_id: Column) -> Column:
    """The two-level folder of an id: 3456789 gives ``3000000/3456000``."""
    return F.format_string(
        "%07d/%07d", bucket(log_id, OUTER_BUCKET), bucket(log_id, INNER_BUCKET)
    )
