"""Denormalized export of the store, optimized for queries by year or station.

The table is partitioned by decade. Within a partition, each file holds a disjoint, sorted range of
stations, so a station filter can skip all other files using Parquet min/max statistics.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.functions.periods import decade
from stationlake.schema import SCHEMAS, metric_fields
from stationlake.sources.releases import Release, resolve_paths, require_path

WIDE_TABLE = "wide_readings"

_SCHEMA = (
    f"observation_id bigint, {SCHEMAS['locations']}, "
    f"year int, month int, season string, decade int, {metric_fields('boolean')}"
)
_COLUMNS = [field.split()[0] for field in _SCHEMA.split(",")]


def write_wide_table(named_readings: DataFrame, release: Release) -> DataFrame:
    """Write the readings of known stations and return the written table."""
    (
        named_readings.withColumns({"name": col("station"), "decade": decade()})
        .select(*_COLUMNS)
        .repartitionByRange("decade", "location_id")
        .sortWithinPartitions("decade", "location_id", "year", "month")
        .write.partitionBy("decade")
        .parquet(release.table_path(WIDE_TABLE))
    )
    return release.read(WIDE_TABLE, _SCHEMA).select(*_COLUMNS)


def has_wide_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains an exported wide table."""
    return bool(resolve_paths(spark, folder, f"{WIDE_TABLE}.parquet"))


def filter_by_year(readings: DataFrame, year: int) -> DataFrame:
    """Filter readings to one year, pruning decade partitions when reading a wide table."""
    if "decade" in readings.columns:
        readings = readings.filter(col("decade") == year - year % 10)
    return readings.filter(col("year") == year)


def read_wide_table(
    spark: SparkSession,
    folder: str,
    *,
    year: int | None = None,
    location_id: int | None = None,
) -> DataFrame:
    """Read the wide table, pushing down the optional year and station filters."""
    readings = spark.read.schema(_SCHEMA).parquet(
        require_path(spark, folder, f"{WIDE_TABLE}.parquet")
    )
    if year is not None:
        readings = filter_by_year(readings, year)
    if location_id is not None:
        readings = readings.filter(col("location_id") == location_id)
    return readings.select(*_COLUMNS)
