"""Aggregated data series for each station's three charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from stationlake.functions import exact
from stationlake.functions.periods import (
    decade,
    decade_label,
    is_calendar_month,
    month_name,
)
from stationlake.operators.shapes import (
    repartition_by_station,
    filter_calendar_months,
    aggregate_complete_years,
)
from stationlake.schema import TEMPERATURES

# A decade is classified as warm if its mean maximum temperature is at or above this threshold.
WARM_FROM_C = 14.5


def monthly_rainfall(readings: DataFrame) -> DataFrame:
    """Return the mean rainfall per station and calendar month."""
    return (
        filter_calendar_months(readings)
        .filter("rain_mm IS NOT NULL")
        .groupBy("location_id", "month")
        .agg(avg("rain_mm").alias("avg_rain"))
        .select("location_id", "month", month_name(), "avg_rain")
    )


def annual_temperatures(readings: DataFrame) -> DataFrame:
    """Return the mean maximum and minimum temperature per station and year, for years that have both in every month."""
    return aggregate_complete_years(
        readings,
        TEMPERATURES,
        avg("tmax_c").alias("avg_tmax"),
        avg("tmin_c").alias("avg_tmin"),
    )


def _temperature_band() -> Column:
    """Return ``band``: "cool" if the mean derived from the exact sum ``tmax_c`` is below ``warm_from``, else "warm"."""
    return (
        when(exact.deviation("warm_from", "tmax_c") > 0, "cool")
        .otherwise("warm")
        .alias("band")
    )


def decade_bands(readings: DataFrame, warm_from: float = WARM_FROM_C) -> DataFrame:
    """Return the mean maximum temperature per station and decade, classified as cool or warm."""
    return (
        readings.filter("tmax_c IS NOT NULL")
        .groupBy("location_id", decade())
        .agg(exact.exact_sum("tmax_c"), lit(float(warm_from)).alias("warm_from"))
        .select(
            "location_id",
            "decade",
            decade_label().alias("label"),
            exact.mean("tmax_c").alias("avg_tmax"),
            _temperature_band(),
        )
    )


def points_by_station(readings: DataFrame) -> DataFrame:
    """Return one row per station with its year range (``years``) and an array of points for each of the three series.

    After a single shuffle by station, each reading is exploded into one row per chart, keyed by that chart's
    period. This avoids both rescanning and caching the readings.
    """
    periods = {
        "monthly_rainfall": when(
            is_calendar_month() & isnotnull("rain_mm"), col("month")
        ),
        "temperature_trend": when(
            is_calendar_month() & isnotnull("tmax_c") & isnotnull("tmin_c"), col("year")
        ),
        "decade_summary": when(isnotnull("tmax_c"), decade()),
    }
    chart_keys = [
        struct(lit(chart).alias("chart"), period.alias("period"))
        for chart, period in periods.items()
    ]
    summaries = (
        repartition_by_station(
            readings.select("location_id", "year", "month", *TEMPERATURES, "rain_mm")
        )
        .select("*", inline(array(*chart_keys)))
        .groupBy("location_id", "chart", "period")
        .agg(
            count("*").alias("n_months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            avg("rain_mm").alias("avg_rain"),
            avg("tmin_c").alias("avg_tmin"),
            exact.exact_sum("tmax_c"),
            lit(WARM_FROM_C).alias("warm_from"),
        )
        .select("*", exact.mean("tmax_c").alias("avg_tmax"), _temperature_band())
    )

    def collect_points(
        chart: str, x_col: str, *value_cols: str, min_months: int = 1
    ) -> Column:
        is_plotted = (
            (col("chart") == chart)
            & isnotnull("period")
            & (col("n_months") >= min_months)
        )
        point = struct(col("period").alias(x_col), *value_cols)
        return sort_array(collect_list(when(is_plotted, point))).alias(chart)

    return summaries.groupBy("location_id").agg(
        expr("min(first_year) || '-' || max(last_year)").alias("years"),
        collect_points("monthly_rainfall", "month", "avg_rain"),
        collect_points(
            "temperature_trend", "year", "avg_tmax", "avg_tmin", min_months=12
        ),
        collect_points("decade_summary", "decade", "avg_tmax", "band"),
    )
