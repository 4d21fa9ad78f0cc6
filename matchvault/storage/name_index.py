"""Storage for the player name search index."""

from pyspark.sql import SparkSession

from matchvault.operators import name_index
from matchvault.operators.name_index import NameTables
from matchvault.storage.merged import Clustering, MergedTable


class NameIndex:
    """The tables of :mod:`matchvault.operators.name_index`, each clustered by its first column.

    Each table is updated incrementally from the stored changes of its upstream table, starting with
    the alias totals. A batch therefore processes only the names it changed, and updates postings
    only for names that were added or are no longer used. An interrupted refresh resumes where it
    stopped.
    """

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, columns_ddl: str) -> MergedTable:
            sort_columns = [column.split()[0] for column in columns_ddl.split(", ")]
            schema = f"{columns_ddl}, count bigint"
            clustering = Clustering(sort_columns[0], sort_columns)
            merge = name_index.added_up
            return MergedTable(
                spark, f"{path}/{name}", schema, merge, clustering=clustering
            )

        self._aliases = make_table(
            "aliases", "name_key string, name string, steam_id string"
        )
        self._postings = make_table(
            "postings", "gram string, name_key string, name_grams int"
        )
        self._frequencies = make_table("frequencies", "gram string")
        self.tables = (self._aliases, self._postings, self._frequencies)

    @property
    def version(self) -> int:
        """The archive version that all three tables reflect."""
        return self._frequencies.version

    def read(self) -> NameTables:
        """Read the index tables without merging their deltas."""
        return NameTables(*[table.unmerged() for table in self.tables])

    def catch_up(self, alias_totals: MergedTable) -> None:
        """Refresh the index from the stored alias totals."""
        self._aliases.follow(alias_totals, name_index.aliases_by_name)
        self._postings.follow(
            self._aliases,
            name_index.postings_of,
            lambda changes: name_index.compute_posting_deltas(
                changes, self._aliases.unmerged()
            ),
        )
        self._frequencies.follow(self._postings, name_index.frequencies_of)
