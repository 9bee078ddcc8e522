"""Parquet tables bucketed by a join key, so that they can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalogue, so a table is registered under a random name just
long enough to write it or plan a read. The table is external, so dropping it does not delete the
files. Other readers can read them as plain Parquet.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stationlake.sources import folders

log = logging.getLogger(__name__)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stationlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` files, hash-partitioned and sorted by ``key``."""

    key: str
    count: int

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Return the bucket spec recorded by a table's marker file, or None if it is not bucketed."""
        for marker in folders.list_matching_names(spark, path, "_BUCKETS-*"):
            _, key, count = marker.split("-")
            return cls(key, int(count))
        return None

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the rows to a new folder, with a marker file whose name records the bucket spec."""
        spark = rows.sparkSession
        writer = (
            rows.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=folders.qualify_path(spark, path)
            )
        folders.write_text(spark, f"{path}/_BUCKETS-{self.key}-{self.count}", "")

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read a table written with this spec, falling back to plain Parquet if catalogue registration fails."""
        try:
            with _temporary_table_name(spark) as table_name:
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema}) USING parquet "
                    f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :path",
                    args={"path": folders.qualify_path(spark, path)},
                )
                return spark.table(table_name)
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "Reading %s without its buckets, as the catalogue refused them: %s",
                path,
                error,
            )
            return spark.read.schema(schema).parquet(path)
