"""A keyed, merge-on-read Parquet table that supports micro-batch upserts without full rewrites."""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.periods import decade
from stationlake.sources import decades
from stationlake.sources.releases import Release, iter_published_releases
from stationlake.sources.tables import create_empty_df

COMPACT_AFTER = 32


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as its latest base snapshot plus the changes published with or after it.

    Each batch writes only its own rows to ``<name>_changes``, and ``merge`` reduces them to one row
    per key on read. Once the table spans ``compact_after`` paths, the next batch also compacts them
    into a new snapshot, ``<name>_base``.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = COMPACT_AFTER

    @property
    def changes_name(self) -> str:
        """The name of the table that holds a batch's changes within its release."""
        return f"{self.name}_changes"

    @property
    def _base_name(self) -> str:
        return f"{self.name}_base"

    def _paths(self) -> list[str]:
        paths = []
        for release in iter_published_releases(self.spark, self.folder):
            if release.holds(self.changes_name):
                paths.append(release.table_path(self.changes_name))
            if release.holds(self._base_name):
                return [*paths, release.table_path(self._base_name)]
        return paths

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def pieces(self) -> DataFrame:
        """Return the unmerged rows so that callers can filter before merging."""
        return self._read(self._paths())

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        paths = self._paths()
        return self.merge(self._read(paths)) if len(paths) > 1 else self._read(paths)

    def upsert(self, rows: DataFrame) -> dict[str, DataFrame]:
        """Return the tables, by name, that a release must write to upsert ``rows``. Rows must be unique per key."""
        paths = self._paths()
        snapshot = (
            {self._base_name: self.merge(self._read(paths))}
            if len(paths) >= self.compact_after
            else {}
        )
        return {self.changes_name: rows, **snapshot}


class DecadeTable(IncrementalTable):
    """An incremental table partitioned by decade of ``year``, so batches read and compact only affected decades."""

    def _partitions(self) -> dict[int, list[str]]:
        paths_by_decade = defaultdict(list)
        for path in self._paths():
            for key, partition_path in decades.list_partitions(
                self.spark, path
            ).items():
                paths_by_decade[key].append(partition_path)
        return paths_by_decade

    def pieces(self, decade_keys: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged rows for ``decade_keys``, or for all decades by default."""
        selected = [
            paths
            for key, paths in self._partitions().items()
            if decade_keys is None or key in decade_keys
        ]
        return self._read([path for paths in selected for path in paths])

    def read(self) -> DataFrame:
        return self.merge(self.pieces())

    def write(self, rows: DataFrame, release: Release) -> tuple[DataFrame, list[int]]:
        """Upsert ``rows``, which must be unique per key, and return the written rows and their decades."""

        def write_table(
            name: str, df: DataFrame, reused_partitions: dict[int, str]
        ) -> None:
            decades.write(
                df.select("*", decade()),
                release.table_path(name),
                ["station"],
                reused_partitions,
            )

        if len(self._paths()) >= self.compact_after:
            partitions = self._partitions()
            unchanged = {
                key: paths[0] for key, paths in partitions.items() if len(paths) == 1
            }
            write_table(
                self._base_name,
                self.merge(self.pieces(partitions.keys() - unchanged.keys())),
                unchanged,
            )
        write_table(self.changes_name, rows, {})
        written_partitions = decades.list_partitions(
            self.spark, release.table_path(self.changes_name)
        )
        return self._read(list(written_partitions.values())), list(written_partitions)
