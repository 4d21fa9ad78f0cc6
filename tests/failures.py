"""Fault injection helpers that fail a job at a chosen table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchvault.storage.table import Table


@contextmanager
def failing_writes(path_end: str) -> Iterator[list[int]]:
    """Fail write tasks for tables whose path ends with ``path_end``. Yield attempted versions."""
    original_write = Table._write
    attempted_versions = []

    def failing_write(table: Table, rows: DataFrame, version: int, kind: str) -> None:
        if table.path.endswith(path_end):
            attempted_versions.append(version)
            rows = table.spark.range(1).where(F.raise_error("staged failure").isNull())
            table = Table(table.spark, table.path)
        original_write(table, rows, version, kind)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", failing_write)
        yield attempted_versions


@contextmanager
def dies_writing(path_end: str) -> Iterator[None]:
    """Inject a write failure for the matching table and assert that the enclosed job raises it."""
    with failing_writes(path_end), pytest.raises(Exception, match="staged failure"):
        yield
