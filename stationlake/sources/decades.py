"""Parquet tables partitioned by ``decade``, where each release rewrites only the changed partitions.

Unchanged partitions stay in earlier releases of the same output. A manifest next to the new
partitions lists their paths.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from stationlake.sources import folders

_CARRIED_OVER_MANIFEST = "_carried_over.json"


def _get_output_folder(path: str) -> str:
    return path.rsplit("/", 2)[0]


def list_partitions(spark: SparkSession, path: str) -> dict[int, str] | None:
    """Return a table's partition paths by decade, or None if it has no partition manifest."""
    if not folders.exists(spark, f"{path}/{_CARRIED_OVER_MANIFEST}"):
        return None
    carried_paths = [
        f"{_get_output_folder(path)}/{name}"
        for name in json.loads(
            folders.read_text(spark, f"{path}/{_CARRIED_OVER_MANIFEST}")
        )
    ]
    new_paths = [
        f"{path}/{name}"
        for name in folders.list_matching_names(spark, path, "decade=*")
    ]
    return {
        int(folder.rpartition("=")[2]): folder
        for folder in (*carried_paths, *new_paths)
    }


def resolve_read_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths needed to read a full table, whether or not it is partitioned."""
    return list((list_partitions(spark, path) or {}).values()) or [path]


def read(spark: SparkSession, partition_paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given partitions, deriving the ``decade`` column from the file path."""
    decade = regexp_extract("_metadata.file_path", r"=(-?\d+)/[^/]+$", 1).cast("int")
    return (
        spark.read.schema(schema).parquet(*partition_paths).withColumn("decade", decade)
    )


def write(
    rows: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    carried_over: Mapping[int, str],
) -> None:
    """Write a release table partitioned by ``decade``, listing the ``carried_over`` partitions in its manifest."""
    rows.hint("rebalance", "decade").sortWithinPartitions(
        "decade", *sort_keys
    ).write.partitionBy("decade").parquet(path)
    relative_paths = [
        "/".join(folder.split("/")[-3:]) for folder in carried_over.values()
    ]
    folders.write_text(
        rows.sparkSession,
        f"{path}/{_CARRIED_OVER_MANIFEST}",
        json.dumps(sorted(relative_paths)),
    )
