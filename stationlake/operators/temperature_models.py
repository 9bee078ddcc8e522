"""Least-squares models of the mean maximum temperature, fitted with built-in aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    var_pop,
)

from stationlake.functions.geo import has_valid_coordinates
from stationlake.functions.periods import NORMAL_PERIOD
from stationlake.functions.values import finite_or_null
from stationlake.operators.shapes import filter_calendar_months
from stationlake.sources.scratch import checkpoint

LAST_TRAINING_YEAR = 2020
FORECAST_YEARS = 5
MIN_YEARS = 10
# Hinge fit from Livezey et al. (2007): constant up to this year, with a linear trend after it.
HINGE_YEAR = 1975

# Latitude and elevation are treated as collinear when 1 - r^2 is at or below this threshold.
_COLLINEAR = 1e-12


def _years_since_hinge() -> Column:
    return greatest(col("year") - HINGE_YEAR, lit(0))


def forecast(
    readings: DataFrame,
    last_year: int = LAST_TRAINING_YEAR,
    n_years: int = FORECAST_YEARS,
) -> DataFrame:
    """Forecast monthly ``tmax_c`` for each active station, training on data up to and including ``last_year``.

    ``baseline`` is the calendar month's historical mean. The forecast adds the warming relative to
    the baseline period. One pooled rate is fitted to the whole network, because a few decades from
    a single station give an estimate that is mostly noise.
    """
    monthly_stats = checkpoint(
        filter_calendar_months(readings)
        .filter((col("year") <= last_year) & isnotnull("tmax_c"))
        .withColumn("warming", _years_since_hinge())
        .groupBy("location_id", "month")
        .agg(
            count("*").alias("n"),
            F.max("year").alias("latest"),
            avg("tmax_c").alias("baseline"),
            avg("warming").alias("baseline_warming"),
            regr_sxy("tmax_c", "warming").alias("sxy"),
            regr_sxx("tmax_c", "warming").alias("sxx"),
        )
    )
    warming_rate = monthly_stats.selectExpr(
        "coalesce(try_divide(sum(sxy), sum(sxx)), 0D)"
    ).scalar()
    active_stations = monthly_stats.filter(col("latest") == last_year).select(
        "location_id"
    )
    prediction = col("baseline") + warming_rate * (
        _years_since_hinge() - col("baseline_warming")
    )
    return (
        monthly_stats.filter(col("n") >= MIN_YEARS)
        .join(active_stations, "location_id", "left_semi")
        .withColumn(
            "year", explode(sequence(lit(last_year + 1), lit(last_year + n_years)))
        )
        .select(
            "location_id",
            "year",
            "month",
            "baseline",
            prediction.alias("tmax_forecast"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the baseline over observed months."""
    actuals = readings.filter("tmax_c IS NOT NULL").hint("merge")
    return forecasts.join(actuals, ["location_id", "year", "month"]).selectExpr(
        "count(*) AS n_scored",
        "avg(abs(tmax_forecast - tmax_c)) AS forecast_error",
        "avg(abs(baseline - tmax_c)) AS baseline_error",
    )


def fit_gradients(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Fit a linear regression of station normals on latitude and elevation for each calendar month."""
    stations = locations.filter(has_valid_coordinates()).withColumn(
        "height", finite_or_null("elevation_m") / 100
    )
    normals = checkpoint(
        filter_calendar_months(readings)
        .filter(col("year").between(*NORMAL_PERIOD))
        .groupBy("location_id", "month")
        .agg(count("tmax_c").alias("n"), avg("tmax_c").alias("normal"))
        .filter(col("n") >= MIN_YEARS)
        .join(stations.filter("height IS NOT NULL"), "location_id")
    )
    determinant = "lat_lat * height_height - lat_height * lat_height"
    models = (
        normals.groupBy("month")
        .agg(
            expr("min(latitude) < max(latitude) AND min(height) < max(height)").alias(
                "both_vary"
            ),
            expr(
                "struct(avg(latitude) AS lat, avg(height) AS height, avg(normal) AS normal)"
            ).alias("mean"),
            var_pop("latitude").alias("lat_lat"),
            var_pop("height").alias("height_height"),
            covar_pop("latitude", "height").alias("lat_height"),
            covar_pop("latitude", "normal").alias("lat_normal"),
            covar_pop("height", "normal").alias("height_normal"),
        )
        .filter(f"both_vary AND {determinant} > {_COLLINEAR} * lat_lat * height_height")
        .selectExpr(
            "month",
            f"try_divide(lat_normal * height_height - height_normal * lat_height, {determinant}) AS per_degree",
            f"try_divide(height_normal * lat_lat - lat_normal * lat_height, {determinant}) AS per_100m",
            "mean.normal - per_degree * mean.lat - per_100m * mean.height AS intercept",
        )
    )
    coefficients = ("intercept", "per_degree", "per_100m")
    # Safe to broadcast: there is at most one model per calendar month.
    return (
        normals.join(broadcast(models), "month", "left")
        .groupBy("month")
        .agg(
            count("*").alias("n_stations"),
            *(first(name).alias(name) for name in coefficients),
            expr(
                "sqrt(avg(pow(normal - intercept - per_degree * latitude - per_100m * height, 2)))"
            ).alias("rmse"),
        )
    )
