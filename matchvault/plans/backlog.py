"""Split a data folder's recorded responses and revisions into batches for warehouse ingestion."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchvault.operators.totals import Totals
from matchvault.operators.validation import validate_responses
from matchvault.session import materialize, resolve_output_folder, run_concurrently
from matchvault.sources.tables import read_table, table_path
from matchvault.storage.warehouse import Warehouse

NUM_BATCHES = 2


@dataclass(frozen=True)
class Backlog:
    """A ``warehouse`` and its pending batches of validated ``responses`` and of ``revisions``.

    Each batch is committed separately, so an interrupted job loses at most one batch of work.
    """

    warehouse: Warehouse
    responses: list[DataFrame]
    revisions: list[DataFrame]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        out: str | None,
        kept: Sequence[Totals],
        num_batches: int = NUM_BATCHES,
    ) -> Self:
        """Load ``logs_raw`` into the warehouse at ``out`` and split each table into batches."""
        root = resolve_output_folder(spark, out, "warehouse")
        warehouse = Warehouse(spark, root, table_path(data_dir, "logs_raw"), kept)
        _, validated = run_concurrently(
            spark,
            warehouse.archive.load_base,
            lambda: materialize(
                validate_responses(read_table(spark, data_dir, "log_responses"))
            ),
        )

        def to_batches(df: DataFrame, key: str) -> list[DataFrame]:
            return [
                df.where(F.pmod(F.hash(key), num_batches) == i)
                for i in range(num_batches)
            ]

        revisions = read_table(spark, data_dir, "log_revisions")
        return cls(
            warehouse,
            to_batches(validated, "log_id"),
            to_batches(revisions, "revision_id"),
        )

    def append(self) -> None:
        """Ingest all pending response batches."""
        while self.responses:
            self.warehouse.ingest(self.responses.pop(0))

    def revise(self, leaving: int = 0) -> None:
        """Apply the pending revisions, except for the last ``leaving`` batches."""
        while len(self.revisions) > leaving:
            self.warehouse.revise(self.revisions.pop(0))
