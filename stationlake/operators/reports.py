"""Standard reports. Unless a station is specified, they aggregate all stations with equal weight per reading."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from stationlake.functions import exact
from stationlake.functions.periods import decade, month_code
from stationlake.operators import shortlists
from stationlake.operators.shapes import with_position, top_n
from stationlake.schema import HEADLINE_METRICS, STATION_ATTRIBUTES
from stationlake.sources.scratch import run_concurrently, staged
from stationlake.sources.store import ReadingsSource, Store
from stationlake.sources.wide import filter_by_year

# Classification labels for the sunshine report.
SUNNIER = "Sunnier than average"
CLOUDIER = "Cloudier than average"

# Default row limits for the reports.
EXTREME_MONTHS = 10
LATEST_MONTHS = 6
VERIFIED_ROWS = 3

TEMPERATURE_MEANS = {"avg_tmax": "tmax_c", "avg_tmin": "tmin_c"}
DECADE_MEANS = {**TEMPERATURE_MEANS, "avg_rain": "rain_mm"}


def _exact_sum(df: DataFrame, metric: str) -> Column:
    """Return the exact sum of a metric from either raw readings or pre-aggregated exact sums."""
    return (
        exact.merged(metric)
        if isinstance(df.schema[metric].dataType, StructType)
        else exact.exact_sum(metric)
    )


def _compute_rounded_means(
    readings: DataFrame, keys: list[str], metric_by_alias: dict[str, str]
) -> DataFrame:
    sums = readings.groupBy(*keys).agg(
        *(_exact_sum(readings, metric) for metric in metric_by_alias.values())
    )
    return sums.select(
        *keys,
        *(
            exact.rounded_mean(metric).alias(name)
            for name, metric in metric_by_alias.items()
        ),
    )


def temperature_by_month(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute mean maximum and minimum temperature by month number and any additional keys."""
    return _compute_rounded_means(readings, [*keys, "month"], TEMPERATURE_MEANS)


def rain_by_season(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute total and mean monthly rainfall by season and any additional keys."""
    return (
        readings.groupBy(*keys, "season")
        .agg(_exact_sum(readings, "rain_mm"))
        .select(
            *keys,
            "season",
            exact.rounded_total("rain_mm").alias("total_rain"),
            exact.rounded_mean("rain_mm").alias("avg_rain_per_month"),
        )
    )


def seasons_by_rain(readings: DataFrame) -> DataFrame:
    """Return ``rain_by_season`` with a ``position`` column that ranks seasons from wettest to driest."""
    seasons = rain_by_season(readings)
    ranked = with_position(seasons, isnull("total_rain"), -col("total_rain"), "season")
    return ranked.select(*seasons.columns, "position")


def rain_in_year(readings: DataFrame, year: int) -> DataFrame:
    """Return each station's monthly rainfall for the given year."""
    return filter_by_year(readings, year).select("location_id", "month", "rain_mm")


def get_highest_months(
    readings: DataFrame, metric: str, n: int = EXTREME_MONTHS
) -> DataFrame:
    """Return the top ``n`` readings by ``metric``, breaking ties by earliest month, then lowest location_id."""
    values = readings.filter(isnotnull(metric)).select(
        "location_id", "year", "month", metric
    )
    return top_n(values, n, -col(metric), "year", "month", "location_id")


def hottest(readings: DataFrame, n: int = EXTREME_MONTHS) -> DataFrame:
    """Return the months with the highest mean daily maximum temperature."""
    return get_highest_months(readings, "tmax_c", n)


def coldest(readings: DataFrame, n: int = EXTREME_MONTHS) -> DataFrame:
    """Return the months with the most days of air frost."""
    return get_highest_months(readings, "air_frost_days", n)


def classify_sunshine(readings: DataFrame) -> DataFrame:
    """Count the months at or above, and those below, the mean sunshine for their month number.

    Readings are pre-aggregated into value counts. Both the means and the classifications use those
    counts, so the readings are scanned only once.
    """
    return _classify_sunshine_counts(readings.groupBy("month", "sun_hours").count())


def _classify_sunshine_counts(counts: DataFrame) -> DataFrame:
    counts = counts.filter("sun_hours IS NOT NULL")
    normals = counts.groupBy("month").agg(
        exact.exact_sum("sun_hours", weight="count").alias("norm")
    )
    classification = when(exact.deviation("sun_hours", "norm") >= 0, SUNNIER).otherwise(
        CLOUDIER
    )
    # Safe to broadcast: month numbers have two digits, so there are at most 100 normals.
    return (
        counts.join(broadcast(normals), "month")
        .groupBy(classification.alias("classification"))
        .agg(F.sum("count").alias("n_months"))
    )


def decade_means(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute mean temperatures and monthly rainfall by decade and any additional keys, including partial decades."""
    return _compute_rounded_means(
        readings.withColumn("decade", decade()), [*keys, "decade"], DECADE_MEANS
    )


def get_latest_months(readings: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` readings across all stations, breaking ties by lowest location_id."""
    return top_n(
        readings.select("location_id", "year", "month", *HEADLINE_METRICS),
        n,
        -month_code(),
        "location_id",
    )


def get_latest_months_by_station(
    readings: DataFrame, locations: DataFrame, n: int = LATEST_MONTHS
) -> DataFrame:
    """Return the latest ``n`` readings for each station, with its name and attributes."""
    recency_window = Window.partitionBy("location_id").orderBy(
        desc("year"), desc("month")
    )
    return (
        readings.withColumn("position", row_number().over(recency_window))
        .filter(col("position") <= n)
        .join(locations, "location_id")
        .select(
            "location_id",
            "position",
            "name",
            *STATION_ATTRIBUTES,
            "year",
            "month",
            *HEADLINE_METRICS,
        )
    )


def summarise_load(store: Store, n: int = VERIFIED_ROWS) -> DataFrame:
    """Return the latest readings, each with the store's observation count and year range."""
    return get_latest_months(shortlists.latest(store, n), n).withColumns(
        {
            "n_observations": store.observations.agg(count("*")).scalar(),
            "first_year": store.date_time.agg(F.min("year")).scalar(),
            "last_year": store.date_time.agg(F.max("year")).scalar(),
        }
    )


# Maps each standard report name to its function, label column and measure columns.
_ANALYSES = {
    "temp_by_month": (
        temperature_by_month,
        "month",
        {"tmax_c": "avg_tmax", "tmin_c": "avg_tmin"},
    ),
    "rain_by_season": (
        seasons_by_rain,
        "season",
        {"total": "total_rain", "mean": "avg_rain_per_month"},
    ),
    "hottest": (hottest, "position", {"tmax_c": "tmax_c"}),
    "coldest": (coldest, "position", {"air_frost_days": "air_frost_days"}),
    "sunshine": (_classify_sunshine_counts, "classification", {"n_months": "n_months"}),
    "decades": (
        decade_means,
        "decade",
        {metric: name for name, metric in DECADE_MEANS.items()},
    ),
}
_RANKED_METRICS = {"hottest": "tmax_c", "coldest": "air_frost_days"}


def _build_summary(source: ReadingsSource) -> DataFrame:
    """Compute sums by decade and month, plus sunshine value counts, in one scan. ``year`` holds the decade start."""
    readings = source(Store.readings).withColumn("year", decade())
    period_keys = ["year", "month", "season"]
    grouped = readings.groupingSets(
        [period_keys, ["month", "sun_hours"]], *period_keys, "sun_hours"
    )
    return staged(
        grouped.agg(
            count("*").alias("count"), *exact.exact_sums(*DECADE_MEANS.values())
        )
    )


def build_standard_reports(
    spark: SparkSession,
    source: ReadingsSource,
    names: Collection[str] = tuple(_ANALYSES),
) -> dict[str, DataFrame]:
    """Build the named standard reports (all six by default). Rankings use shortlists; the rest share one summary."""
    input_builders = {
        name: partial(
            source, partial(shortlists.highest, metric=metric, n=EXTREME_MONTHS)
        )
        for name, metric in _RANKED_METRICS.items()
        if name in names
    }
    if len(input_builders) < len(names):
        input_builders["summary"] = partial(_build_summary, source)
    inputs = run_concurrently(spark, input_builders)

    def build_report(name: str) -> DataFrame:
        report_fn, *_ = _ANALYSES[name]
        if name in _RANKED_METRICS:
            return report_fn(inputs[name])
        return report_fn(
            inputs["summary"].filter(
                isnull("year") if name == "sunshine" else isnotnull("year")
            )
        )

    return run_concurrently(
        spark, {name: partial(build_report, name) for name in names}
    )


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the output of ``build_standard_reports`` into one long table: report, label, measure, value."""

    def unpivot_report(name: str) -> DataFrame:
        _, label_col, measures = _ANALYSES[name]
        wide_df = reports[name].select(
            lit(name).alias("report"),
            col(label_col).cast("string").alias("label"),
            *(
                col(column).cast("double").alias(measure)
                for measure, column in measures.items()
            ),
        )
        return wide_df.unpivot(["report", "label"], list(measures), "measure", "value")

    return reduce(DataFrame.unionByName, map(unpivot_report, reports))
