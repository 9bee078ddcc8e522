"""Compaction of a store after merges or other writes, without changing any reading."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit

from stationlake.sources.scratch import staged
from stationlake.sources.store import LARGE_TABLES, Store


def compact_tables(store: Store) -> tuple[Store, dict[str, DataFrame]]:
    """Return the compacted store and the orphaned rows removed from each large table.

    Every reading gets its own metrics row, keyed by its observation id. This makes ``metric_id``
    unique per reading, so bucketing and joining on it are free of skew.
    """
    known_dates = store.date_time.select("date_id", lit(True).alias("has_date"))
    joined = staged(
        store.observations.join(broadcast(known_dates), "date_id", "left").join(
            store.weather_metrics.withColumn("has_values", lit(True)).hint("merge"),
            "metric_id",
            "left",
        )
    )
    is_reading = isnotnull("has_date") & isnotnull("has_values")
    readings = joined.filter(is_reading)
    rekeyed = readings.withColumn("metric_id", col("observation_id"))
    referenced_ids = readings.select("metric_id").distinct().hint("merge")
    orphaned_rows = {
        "observations": joined.filter(~is_reading).select(*store.observations.columns),
        "weather_metrics": store.weather_metrics.join(
            referenced_ids, "metric_id", "left_anti"
        ),
    }
    tables = {
        table: rekeyed.select(*store.tables()[table].columns) for table in LARGE_TABLES
    }
    return replace(store, **tables), orphaned_rows


def row_counts(**states: dict[str, DataFrame]) -> DataFrame:
    """Return one row per large table, with a row count column for each named state."""

    def count_rows(table: str) -> DataFrame:
        first, *others = (
            tables[table].agg(count("*").alias(name)) for name, tables in states.items()
        )
        other_counts = (other.scalar().alias(other.columns[0]) for other in others)
        return first.select(lit(table).alias("table_name"), "*", *other_counts)

    return reduce(DataFrame.unionByName, map(count_rows, LARGE_TABLES))
