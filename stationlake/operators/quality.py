"""Integrity checks for the store and data quality metrics for its readings."""

from collections.abc import Iterator
from functools import reduce
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from stationlake.functions.hashing import group_fingerprint
from stationlake.functions.periods import (
    days_in_month,
    decade,
    is_calendar_month,
    month_index,
    year_and_month,
)
from stationlake.operators import hot_keys
from stationlake.operators.shapes import (
    aggregate_per_metric,
    repartition_by_station,
    filter_calendar_months,
    aggregate_complete_years,
    unpivot_metrics,
)
from stationlake.schema import FLAG_BY_METRIC, METRICS
from stationlake.sources.scratch import checkpoint, staged
from stationlake.sources.store import Store

# Keys of each table, which must be non-null and unique.
STORE_KEYS = (
    ("locations", ("location_id",)),
    ("locations", ("name",)),
    ("date_time", ("date_id",)),
    ("date_time", ("year", "month")),
    ("weather_metrics", ("metric_id",)),
    ("observations", ("observation_id",)),
    ("observations", ("location_id", "date_id")),
)
# Additional columns that must be non-null but need not be unique.
REQUIRED_COLUMNS = (("date_time", "season"), ("observations", "metric_id"))
# Target number of ids per task in the referential integrity check, regardless of store size.
IDS_PER_TASK = 1_000_000

_FINGERPRINT_METRICS = ("tmax_c", "tmin_c", "rain_mm")


def count_key_violations(store: Store) -> DataFrame:
    """Count rows with a null or duplicate key for each of ``STORE_KEYS``, and nulls in ``REQUIRED_COLUMNS``."""

    def check_not_null(table: str, column: str) -> DataFrame:
        null_count = f"count_if({column} IS NULL)"
        return store.tables()[table].selectExpr(
            f"'{table}'", f"'{column}'", "count(*)", null_count, "0"
        )

    def check_unique_key(table: str, key: tuple[str, ...]) -> DataFrame:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in key)
        key_counts = store.tables()[table].groupBy(*key).agg(count("*").alias("n"))
        return key_counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{', '.join(key)}' AS key",
            "coalesce(sum(n), 0) AS n_rows",
            f"coalesce(sum(n) FILTER (WHERE NOT ({is_complete})), 0) AS n_incomplete",
            f"coalesce(sum(n - 1) FILTER (WHERE {is_complete}), 0) AS n_repeated",
        )

    return reduce(
        DataFrame.union,
        [
            *starmap(check_unique_key, STORE_KEYS),
            *starmap(check_not_null, REQUIRED_COLUMNS),
        ],
    )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["metric_id"].value_counts().flatten(), ["metric_id", "n_uses"]
        )


def count_metric_references(
    store: Store, ids_per_task: int = IDS_PER_TASK
) -> DataFrame:
    """Count each ``metric_id`` in observations (``n_uses``) and in weather_metrics (``n_rows``).

    Nearly all ids are distinct, so map-side aggregation would hold them all in memory; counting per batch is
    enough to reduce hot-key skew. Ids compress too well to size partitions by bytes, so row counts are used.
    """
    reference_counts = store.observations.select("metric_id").mapInArrow(
        _count_ids, "metric_id long, n_uses long"
    )
    combined = reference_counts.withColumn("n_rows", lit(0)).union(
        store.weather_metrics.selectExpr("metric_id", "0", "1")
    )
    n_partitions = (
        store.observations.count() + store.weather_metrics.count()
    ) // ids_per_task + 1
    return (
        combined.repartition(
            max(n_partitions, combined.sparkSession.sparkContext.defaultParallelism),
            "metric_id",
        )
        .groupBy("metric_id")
        .agg(F.sum("n_uses").alias("n_uses"), F.sum("n_rows").alias("n_rows"))
    )


def find_referential_violations(store: Store) -> DataFrame:
    """Return rule and row_id for orphaned observations, shared or unused metric rows, and empty stations.

    Invalid ids are found and staged first, which avoids shuffling observations when there are few such ids.
    """
    observations = store.observations
    invalid_ids = staged(
        count_metric_references(store).filter(
            "n_uses != 1 OR n_rows = 0 OR metric_id IS NULL"
        )
    )
    unused_ids = invalid_ids.filter("n_uses = 0 OR metric_id IS NULL")
    observed_locations = staged(observations.select("location_id").distinct())

    def find_orphans(missing_keys: DataFrame, key: str) -> DataFrame:
        missing_keys = staged(missing_keys.select(col(key).alias("unknown")))
        return observations.join(
            missing_keys, col(key).eqNullSafe(col("unknown")), "left_semi"
        ).select("observation_id")

    undated = observations.join(broadcast(store.date_time), "date_id", "left_anti")
    violations = {
        "missing_location": find_orphans(
            observed_locations.join(store.locations, "location_id", "left_anti"),
            "location_id",
        ),
        "missing_date": undated.select("observation_id"),
        "missing_metrics": find_orphans(
            invalid_ids.filter("n_rows = 0 OR metric_id IS NULL"), "metric_id"
        ),
        "shared_metrics": invalid_ids.filter(
            "n_uses > 1 AND n_rows > 0 AND metric_id IS NOT NULL"
        ).select("metric_id"),
        "unused_metrics": unused_ids.selectExpr(
            "explode(array_repeat(metric_id, int(n_rows)))"
        ),
        "empty_station": store.locations.join(
            observed_locations, "location_id", "left_anti"
        ).select("location_id"),
    }
    labelled = (
        ids.toDF("row_id").select(lit(rule).alias("rule"), "row_id")
        for rule, ids in violations.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def find_implausible_readings(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated plausibility rule. Null metric values are not violations."""
    rules = {
        "tmin_above_tmax": "tmin_c > tmax_c",
        "frost_days": "air_frost_days NOT BETWEEN 0 AND n_days",
        "negative_rain": "rain_mm < 0",
        "sun_hours": "sun_hours NOT BETWEEN 0 AND 24 * n_days",
    }
    range_violations = array(
        *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    violations = when(is_calendar_month(), range_violations).otherwise(
        array(lit("bad_month"))
    )
    return (
        readings.withColumn("n_days", days_in_month())
        .select(
            "observation_id",
            explode(violations).alias("rule"),
            "location_id",
            "year",
            "month",
        )
        .filter("rule IS NOT NULL")
    )


def compute_coverage(readings: DataFrame) -> DataFrame:
    """Compute the share of non-null readings and their year range per station and metric."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        year_with_value = expr(f"if({metric} IS NULL, NULL, year)")
        return {
            "n_readings": count("*"),
            "n_values": count(metric),
            "share": count(metric) / count("*"),
            "first_year": F.min(year_with_value),
            "last_year": F.max(year_with_value),
        }

    return aggregate_per_metric(readings, ["location_id"], build_aggregates)


def _value_counts(metric: str) -> dict[str, Column]:
    return {
        "n_values": count(metric),
        "n_estimated": expr(f"count(if({FLAG_BY_METRIC[metric]}, {metric}, NULL))"),
    }


def compute_estimated_shares(readings: DataFrame) -> DataFrame:
    """Compute the share of estimated values and the number of stations with estimates per decade and metric."""
    station_counts = aggregate_per_metric(
        readings.withColumn("decade", decade()),
        ["location_id", "decade"],
        _value_counts,
    )
    return (
        station_counts.filter("n_values > 0")
        .groupBy("decade", "metric")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_estimated").alias("n_estimated"),
            (F.sum("n_estimated") / F.sum("n_values")).alias("share"),
            count_if(col("n_estimated") > 0).alias("n_stations"),
        )
    )


def compare_means_without_estimates(readings: DataFrame) -> DataFrame:
    """Compute means with and without estimates for each station, calendar month and metric that has estimates."""

    def build_aggregates(metric: str) -> dict[str, Column]:
        measured_mean = expr(f"avg(if({FLAG_BY_METRIC[metric]}, NULL, {metric}))")
        return {
            **_value_counts(metric),
            "mean_all": avg(metric),
            "mean_measured": measured_mean,
        }

    months = repartition_by_station(filter_calendar_months(readings))
    return aggregate_per_metric(
        months, ["location_id", "month"], build_aggregates
    ).filter("n_estimated > 0")


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of missing months between two non-null values. All metrics share a single sort."""
    preceding_window = (
        Window.partitionBy("location_id")
        .orderBy("month_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index_if_present = {
        metric: expr(f"if({metric} IS NULL, NULL, month_index)") for metric in METRICS
    }
    months = (
        filter_calendar_months(readings)
        .select("location_id", month_index(), *METRICS)
        .withColumns(
            {
                f"{metric}_before": F.max(index_if_present[metric]).over(
                    preceding_window
                )
                for metric in METRICS
            }
        )
    )
    gaps = unpivot_metrics(
        months,
        ["location_id"],
        lambda metric: {
            "first": col(f"{metric}_before") + 1,
            "last": index_if_present[metric] - 1,
        },
    )
    return gaps.filter("first <= last").select(
        "location_id",
        "metric",
        *year_and_month("first", "start"),
        *year_and_month("last", "end"),
        expr("last - first + 1").alias("n_months"),
    )


def find_duplicate_years(readings: DataFrame) -> DataFrame:
    """Find complete years with identical temperatures and rainfall at multiple stations.

    Years are grouped by a fingerprint of their 36 values to avoid pairwise station comparisons.
    """
    fingerprint = group_fingerprint("month", *_FINGERPRINT_METRICS).alias("content")
    complete_years = checkpoint(
        aggregate_complete_years(
            repartition_by_station(readings), _FINGERPRINT_METRICS, fingerprint
        )
    )
    return hot_keys.find_duplicates(
        complete_years, ["year", "content"], "location_id"
    ).selectExpr(
        "location_id", "year", "first_member AS group_id", "n_members AS n_stations"
    )
