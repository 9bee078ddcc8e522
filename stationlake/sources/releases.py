"""Atomic publishing of versioned output.

Each job run writes its tables to a new numbered folder, a *release*, and creates a commit marker
once all of them are complete. Readers load each table from the latest committed release that has it.
As a result, an interrupted run is never visible, a job can publish to the folder it reads from, and there
is no need for a rename, which object stores do not support. Earlier releases are never deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.errors import MissingInputError
from stationlake.sources import folders
from stationlake.sources.buckets import Buckets
from stationlake.sources.scratch import new_output_folder, run_concurrently

MARKER = "_PUBLISHED"
SUMMARY = "summary.json"

# Writes tables passed by name and returns DataFrames backed by the written files.
TableWriter = Callable[..., dict[str, DataFrame]]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """The folder containing the output tables of one run."""

    spark: SparkSession
    path: str

    def table_path(self, table: str) -> str:
        """Return the path of a Parquet table in this release."""
        return f"{self.path}/{table}.parquet"

    def holds(self, table: str) -> bool:
        """Return whether this release contains the given Parquet table."""
        return folders.exists(self.spark, self.table_path(table))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table from this release."""
        return self.spark.read.schema(schema).parquet(self.table_path(table))

    def write(
        self,
        bucket_specs: dict[str, Buckets | None] | None = None,
        /,
        **tables: DataFrame,
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently, applying any ``bucket_specs``, and read them back."""

        def write_table(table: str) -> DataFrame:
            df, path = tables[table], self.table_path(table)
            if bucket_specs and (buckets := bucket_specs.get(table)):
                buckets.write(df, path)
                return buckets.read(self.spark, path, df.schema.toNullable().toDDL())
            df.write.parquet(path)
            return self.read(table, df.schema)

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def report(self, **stats) -> None:
        """Log the run's summary statistics and save them as JSON next to its tables."""
        summary_json = json.dumps(stats, ensure_ascii=False)
        log.info("Summary: %s", summary_json)
        folders.write_text(self.spark, f"{self.path}/{SUMMARY}", summary_json + "\n")


def _list_release_attempts(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        folders.list_matching_names(spark, folder, f"release-{'[0-9]' * 10}-*"),
        reverse=True,
    )


def iter_published_releases(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield the published releases in a folder, newest first."""
    for name in _list_release_attempts(spark, folder):
        if folders.exists(spark, f"{folder}/{name}/{MARKER}"):
            yield Release(spark, f"{folder}/{name}")


@contextmanager
def publishing(spark: SparkSession, output: str | None) -> Iterator[Release]:
    """Yield the next release of ``output`` and publish it if the block exits without an error.

    If no output folder is given, a new one is created under the cluster's shared folder.
    """
    output = output or new_output_folder(spark)
    attempts = _list_release_attempts(spark, output)
    version = int(attempts[0].split("-")[1]) + 1 if attempts else 1
    release = Release(spark, f"{output}/release-{version:010d}-{uuid.uuid4().hex[:8]}")
    yield release
    folders.write_text(spark, f"{release.path}/{MARKER}", "")
    log.info("Published %s", release.path)


def publish(df: DataFrame, output: str | None, table: str) -> DataFrame:
    """Publish ``df`` as a single-table release and read it back."""
    with publishing(df.sparkSession, output) as release:
        return release.write(**{table: df})[table]


def resolve_paths(spark: SparkSession, folder: str, *names: str) -> dict[str, str]:
    """Resolve each name to its path in the latest release that has it, falling back to the folder itself.

    Names that are not found are omitted.
    """
    resolved: dict[str, str] = {}

    def resolve_under(base_path: str) -> None:
        candidates = {
            name: f"{base_path}/{name}" for name in names if name not in resolved
        }
        resolved.update(
            {
                name: path
                for name, path in candidates.items()
                if folders.exists(spark, path)
            }
        )

    for release in iter_published_releases(spark, folder):
        resolve_under(release.path)
        if len(resolved) == len(names):
            return resolved
    resolve_under(folder)
    return resolved


def require_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve one name with ``resolve_paths``, raising ``MissingInputError`` if it is not found."""
    path = resolve_paths(spark, folder, name).get(name)
    if path is None:
        raise MissingInputError(f"There is no {name} in {folder}.")
    return path
