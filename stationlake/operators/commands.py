"""Batch processing of text report commands, computing each distinct request once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    lit,
    lower,
    regexp_extract,
    substr,
    when,
)

from stationlake.functions.values import trim_whitespace
from stationlake.operators import hot_keys, places, reports, shortlists
from stationlake.schema import HEADLINE_METRICS
from stationlake.sources.releases import TableWriter
from stationlake.sources.scratch import run_concurrently, staged
from stationlake.sources.store import Store

# Command syntax for each report.
USAGE = {
    "weather_in": "weather in <place>",
    "avg_temp": "average temp by month",
    "rainfall_by_season": "rainfall by season",
    "rainfall_trend": "rainfall trend <year>",
    "hottest": "hottest months",
    "coldest": "coldest months",
    "sunny_vs_cloudy": "sunny vs cloudy",
    "decade_trends": "decade trends",
    "help": "help",
}
UNRECOGNISED = "unrecognised"

_PLACE_REQUEST = "weather in "
_YEAR_REQUEST = r"^rainfall trend (\d{4})"

# Maps each report that takes no argument to its standard analysis.
_ANALYSIS_BY_REPORT = {
    "avg_temp": "temp_by_month",
    "rainfall_by_season": "rain_by_season",
    "hottest": "hottest",
    "coldest": "coldest",
    "sunny_vs_cloudy": "sunshine",
    "decade_trends": "decades",
}


def route_commands(commands: DataFrame) -> DataFrame:
    """Parse each command into ``command_id``, ``report`` and ``argument``, using the first matching pattern."""
    text = col("text")
    report = (
        when(text.startswith(_PLACE_REQUEST), "weather_in")
        .when(text.rlike("average temp|avg temp"), "avg_temp")
        .when(text.rlike(_YEAR_REQUEST), "rainfall_trend")
        .when(text.contains("rainfall") & text.contains("season"), "rainfall_by_season")
        .when(text.contains("hottest"), "hottest")
        .when(text.contains("coldest"), "coldest")
        .when(text.rlike("sunny|cloudy"), "sunny_vs_cloudy")
        .when(text.contains("decade"), "decade_trends")
        .when(text.isin("help", "?"), "help")
        .otherwise(UNRECOGNISED)
    )
    place = trim_whitespace(substr(text, lit(len(_PLACE_REQUEST) + 1)))
    year = regexp_extract(text, _YEAR_REQUEST, 1)
    argument = when(col("report") == "weather_in", place).when(
        col("report") == "rainfall_trend", year
    )
    return (
        commands.withColumn("text", lower(trim_whitespace(col("command_text"))))
        .withColumn("report", report)
        .select("command_id", "report", argument.alias("argument"))
    )


def _place_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("report = 'weather_in'").withColumnRenamed(
        "argument", "hint"
    )


def resolve_places(requests: DataFrame, store: Store) -> DataFrame:
    """Return each place request with its match count, matched station and that station's latest month."""
    place_requests = _place_requests(staged(requests))
    matches = staged(places.match_hints(place_requests, store.locations))
    month_columns = ("year", "month", *HEADLINE_METRICS)
    latest = places.get_latest_months_for_stations(store, matches, 1).select(
        "location_id", *month_columns
    )
    resolved = hot_keys.skew_join(
        place_requests,
        hot_keys.skew_join(matches, latest, ["location_id"], "left"),
        ["hint"],
        "left",
    )
    n_matches = coalesce("n_matches", lit(0)).alias("n_matches")
    return resolved.select(
        "command_id", n_matches, "location_id", "name", *month_columns
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Count the commands for each distinct report and argument."""
    return requests.groupBy("report", "argument").agg(count("*").alias("n_commands"))


def _weather_in(requests: DataFrame, store: Store) -> DataFrame:
    matches = places.match_hints(_place_requests(requests), store.locations)
    stations = staged(matches.selectExpr("hint AS argument", "location_id"))
    months = places.get_latest_months_for_stations(
        store, stations, reports.LATEST_MONTHS
    )
    return hot_keys.skew_join(stations, months, ["location_id"]).select(
        "argument", *months.columns
    )


def _rainfall_trend(requests: DataFrame, store: Store) -> DataFrame:
    # Safe to broadcast: there are at most 10,000 distinct four-digit years.
    years = requests.filter("report = 'rainfall_trend'").selectExpr(
        "argument", "try_cast(argument AS int) AS year"
    )
    readings = shortlists.join_metric_values(
        store.dated_observations().join(broadcast(years), "year"), store
    )
    return readings.select("argument", "location_id", "month", "rain_mm")


def _help_report(spark: SparkSession) -> DataFrame:
    usage = create_map(*(lit(text) for entry in USAGE.items() for text in entry))
    return spark.tvf.explode(usage).toDF("report", "command")


def build_reports(
    requests: DataFrame, store: Store, sink: TableWriter = dict
) -> dict[str, DataFrame]:
    """Build each requested report. Reports that take an argument include it as a column.

    Unrecognised commands produce the help report. Reports with no shared input run concurrently, and each
    is passed by name to ``sink`` (for example, a writer) without waiting for the others.
    """
    spark = requests.sparkSession
    # Safe to collect: there are only ten report types, regardless of the number of requests.
    requested_reports = {
        row.report for row in requests.select("report").distinct().collect()
    }
    analysis_names = {
        report: name
        for report, name in _ANALYSIS_BY_REPORT.items()
        if report in requested_reports
    }

    def run_standard_analyses() -> dict[str, DataFrame]:
        analyses = reports.build_standard_reports(
            spark, lambda from_store: from_store(store), analysis_names.values()
        )
        return sink(
            **{report: analyses[name] for report, name in analysis_names.items()}
        )

    steps = {"pooled": run_standard_analyses}
    if "weather_in" in requested_reports:
        steps["weather_in"] = lambda: sink(weather_in=_weather_in(requests, store))
    if "rainfall_trend" in requested_reports:
        steps["rainfall_trend"] = lambda: sink(
            rainfall_trend=_rainfall_trend(requests, store)
        )
    if requested_reports & {"help", UNRECOGNISED}:
        steps["help"] = lambda: sink(help=_help_report(spark))
    return {
        report: df
        for tables in run_concurrently(spark, steps).values()
        for report, df in tables.items()
    }


def with_result_counts(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``n_rows``, the result row count of each request. It is zero for an unknown place or an empty year."""
    counts = requests.withColumn("n_rows", lit(0))
    for name, table in tables.items():
        argument = "argument" if "argument" in table.columns else "NULL AS argument"
        result_rows = table.selectExpr(
            f"'{name}' AS report", argument, "0 AS n_commands", "1 AS n_rows"
        )
        counts = counts.unionByName(result_rows)
    return (
        counts.groupBy("report", "argument")
        .agg(F.sum("n_commands").alias("n_commands"), F.sum("n_rows").alias("n_rows"))
        .filter("n_commands > 0")
    )
