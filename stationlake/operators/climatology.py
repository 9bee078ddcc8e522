"""Station climatology: normals, seasonal aggregates, summaries and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    get,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from stationlake.functions import exact
from stationlake.functions.periods import NORMAL_PERIOD, decade, season
from stationlake.operators.reports import DECADE_MEANS
from stationlake.operators.shapes import (
    aggregate_per_metric,
    repartition_by_station,
    filter_calendar_months,
)
from stationlake.schema import METRICS

SUMMARY_LEVELS = {
    "station_decade": ("location_id", "decade"),
    "station_season": ("location_id", "season"),
    "station": ("location_id",),
    "decade_season": ("decade", "season"),
    "all": (),
}


def with_anomaly(readings: DataFrame, metric: str) -> DataFrame:
    """Add the station's ``normal`` for the calendar month, over all years, and the ``anomaly`` from it.

    The sign of the anomaly is exact, and mathematically equal anomalies produce identical doubles.
    """
    station_month_window = Window.partitionBy("location_id", "month")
    return (
        readings.withColumn(
            "all_years", exact.exact_sum(metric, over=station_month_window)
        )
        .withColumns(
            {
                "normal": exact.mean("all_years"),
                "anomaly": exact.deviation(metric, "all_years"),
            }
        )
        .drop("all_years")
    )


def sunshine_classes_by_station(readings: DataFrame) -> DataFrame:
    """Count the years with sunshine at or above the mean, and below it, per station and calendar month."""
    return (
        with_anomaly(
            filter_calendar_months(readings).filter("sun_hours IS NOT NULL"),
            "sun_hours",
        )
        .groupBy("location_id", "month")
        .agg(
            first("normal").alias("avg_sun"),
            count_if(col("anomaly") >= 0).alias("n_sunnier"),
            count_if(col("anomaly") < 0).alias("n_cloudier"),
        )
    )


def summary_levels(readings: DataFrame) -> DataFrame:
    """Aggregate temperature and rainfall at each of the ``SUMMARY_LEVELS``.

    Grouping sets duplicate their input once per level, so the readings are pre-aggregated by station,
    decade and season.
    """
    keys = ("location_id", "decade", "season")
    level = coalesce(
        *(
            when(
                expr(
                    " AND ".join(
                        f"isnotnull({key}) = {key in level_keys}" for key in keys
                    )
                ),
                name,
            )
            for name, level_keys in SUMMARY_LEVELS.items()
        )
    )
    return (
        readings.groupBy("location_id", decade(), "season")
        .agg(count("*").alias("n_readings"), *exact.exact_sums(*DECADE_MEANS.values()))
        .groupingSets(
            [list(level_keys) for level_keys in SUMMARY_LEVELS.values()], *keys
        )
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *map(exact.merged, DECADE_MEANS.values()),
        )
        .select(
            level.alias("level"),
            *keys,
            "n_readings",
            *(
                exact.rounded_mean(metric).alias(name)
                for name, metric in DECADE_MEANS.items()
            ),
            exact.rounded_total("rain_mm").alias("total_rain"),
        )
    )


def normals(readings: DataFrame, period: tuple[int, int] = NORMAL_PERIOD) -> DataFrame:
    """Return the mean, median, standard deviation, min and max per station, calendar month and metric over ``period``."""

    def median(metric: str) -> Column:
        # Groups span few years, so one collected list shared by all metrics is much cheaper than five percentiles.
        nulls_last = sort_array(collect_list("values")[metric], asc=False)
        lower, upper = (
            get(nulls_last, expr(f"int((count({metric}) - {offset}) / 2)"))
            for offset in (0, 1)
        )
        return (lower + upper) / 2

    def build_aggregates(metric: str) -> dict[str, Column]:
        return {
            "n_years": count(metric).cast("int"),
            "mean": avg(metric),
            "median": median(metric),
            "std_dev": stddev_samp(metric),
            "lowest": F.min(metric),
            "highest": F.max(metric),
        }

    period_readings = repartition_by_station(
        filter_calendar_months(readings).filter(col("year").between(*period))
    )
    period_readings = period_readings.withColumn("values", struct(*METRICS))
    return aggregate_per_metric(
        period_readings, ["location_id", "month"], build_aggregates
    ).filter("n_years > 0")


def seasonal_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate by station, year and season. A metric is null if any month is missing; December counts towards the next year."""

    def aggregate_if_complete(agg_func: str, metric: str) -> Column:
        return expr(f"if(count({metric}) = 3, {agg_func}({metric}), NULL)")

    return (
        filter_calendar_months(readings)
        .groupBy(
            "location_id", expr("year + int(month = 12)").alias("season_year"), season()
        )
        .agg(
            count("*").cast("int").alias("n_months"),
            aggregate_if_complete("avg", "tmax_c").alias("avg_tmax"),
            aggregate_if_complete("avg", "tmin_c").alias("avg_tmin"),
            aggregate_if_complete("sum", "air_frost_days").alias("frost_days"),
            aggregate_if_complete("sum", "rain_mm").alias("total_rain"),
            aggregate_if_complete("sum", "sun_hours").alias("total_sun"),
        )
    )
