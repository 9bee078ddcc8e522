"""Rainfall time series analysis per station: rolling totals, season rankings, dry spells and return levels."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    percentile_approx,
    rank,
    row_number,
    stddev_samp,
    when,
)

from stationlake.functions.periods import decade, month_index, year_and_month
from stationlake.operators.climatology import with_anomaly
from stationlake.operators.reports import rain_by_season
from stationlake.operators.shapes import (
    repartition_by_station,
    filter_calendar_months,
    aggregate_complete_years,
    filter_valid_rain_months,
)

MIN_SPELL_MONTHS = 6
MIN_ANNUAL_MAXIMA = 20
RETURN_PERIODS = (10, 50, 100)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_EULER_GAMMA = 0.5772156649
# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.0002


def compute_rolling_annual_rainfall(readings: DataFrame) -> DataFrame:
    """Compute rainfall over each gap-free 12-month window, in mm and as a percentage of the station's annual normal."""
    station_window = Window.partitionBy("location_id")
    ordered_window = station_window.orderBy("month_index")
    # Dividing a value by the number of years for its month gives its contribution to that month's mean.
    mean_contribution = col("rain_mm") / count("*").over(
        Window.partitionBy("location_id", "month")
    )
    return (
        repartition_by_station(filter_valid_rain_months(readings))
        .select(
            "location_id",
            "year",
            "month",
            month_index(),
            "rain_mm",
            mean_contribution.alias("share"),
        )
        .withColumns(
            {
                "first_index": lag("month_index", 11).over(ordered_window),
                "rain_12m": F.sum("rain_mm").over(ordered_window.rowsBetween(-11, 0)),
                "usual_year": F.sum("share").over(station_window),
            }
        )
        .filter("first_index = month_index - 11")
        .selectExpr(
            "location_id",
            "year",
            "month",
            "rain_12m",
            "try_divide(100 * rain_12m, usual_year) AS percent_of_normal",
        )
    )


def rank_seasons(readings: DataFrame) -> DataFrame:
    """Rank each station's seasons by rainfall and count the stations where each season ranks first."""
    rank_window = Window.partitionBy("location_id").orderBy(desc("total_rain"))
    seasons = rain_by_season(
        repartition_by_station(readings.filter("rain_mm IS NOT NULL")), "location_id"
    )
    ranked = seasons.withColumn("wet_rank", rank().over(rank_window))
    wettest_counts = ranked.groupBy("season").agg(
        count_if(col("wet_rank") == 1).alias("n_stations_wettest")
    )
    return ranked.join(broadcast(wettest_counts), "season").select(
        *ranked.columns, "n_stations_wettest"
    )


def compare_year_to_normal(readings: DataFrame, year: int) -> DataFrame:
    """Compare one year's monthly rainfall with the mean of all years and rank it among them."""
    is_target_year = col("year") == year
    month_window = Window.partitionBy("location_id", "month")
    return (
        filter_calendar_months(readings)
        .withColumn("rain", expr("if(rain_mm >= 0, rain_mm, NULL)"))
        .withColumn(
            "rain_mm", F.max(when(is_target_year, col("rain"))).over(month_window)
        )
        .groupBy("location_id", "month", "rain_mm")
        .agg(
            bool_or(is_target_year).alias("has_reading"),
            avg("rain").alias("normal_mm"),
            expr("rain_mm - avg(rain)").alias("anomaly_mm"),
            count("rain").cast("int").alias("n_years"),
            expr("int(1 + sum(int(rain > rain_mm)))").alias("wet_rank"),
        )
        .filter("has_reading")
        .drop("has_reading")
    )


def dry_spells(readings: DataFrame, min_months: int = MIN_SPELL_MONTHS) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months with below-normal rainfall."""
    # Gaps and islands: a dry month's index minus its row number is constant within a run.
    spell_id = col("month_index") - row_number().over(
        Window.partitionBy("location_id").orderBy("month_index")
    )
    return (
        with_anomaly(
            repartition_by_station(filter_valid_rain_months(readings)), "rain_mm"
        )
        .filter("anomaly < 0")
        .select("location_id", month_index(), "anomaly")
        .withColumn("spell", spell_id)
        .groupBy("location_id", "spell")
        .agg(
            F.min("month_index").alias("first"),
            F.max("month_index").alias("last"),
            count("*").cast("int").alias("n_months"),
            (-F.sum("anomaly")).alias("deficit_mm"),
        )
        .filter(col("n_months") >= min_months)
        .select(
            "location_id",
            *year_and_month("first", "start"),
            *year_and_month("last", "end"),
            "n_months",
            "deficit_mm",
        )
    )


def compute_approximate_quantiles(readings: DataFrame) -> DataFrame:
    """Approximate the ``QUANTILES`` of monthly rainfall per decade and season using mergeable sketches."""
    quantiles = percentile_approx(
        "rain_mm", list(QUANTILES.values()), round(1 / _RANK_ERROR)
    )
    return (
        filter_valid_rain_months(readings)
        .groupBy(decade(), "season")
        .agg(
            count("*").alias("n_values"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_return_levels(readings: DataFrame) -> DataFrame:
    """Estimate the monthly rainfall return level for each of the ``RETURN_PERIODS``.

    A Gumbel distribution is fitted to each station's annual maxima by the method of moments.
    """
    annual_maxima = aggregate_complete_years(
        repartition_by_station(filter_valid_rain_months(readings)),
        ["rain_mm"],
        F.max("rain_mm").alias("wettest"),
    )
    scale = stddev_samp("wettest") * (math.sqrt(6) / math.pi)
    return_levels = {
        f"level_{years}": col("centre")
        - col("scale") * math.log(-math.log(1 - 1 / years))
        for years in RETURN_PERIODS
    }
    return (
        annual_maxima.groupBy("location_id")
        .agg(
            count("*").cast("int").alias("n_years"),
            (avg("wettest") - _EULER_GAMMA * scale).alias("centre"),
            scale.alias("scale"),
        )
        .filter(col("n_years") >= MIN_ANNUAL_MAXIMA)
        .withColumns(return_levels)
    )
