"""Jobs that run the standard reports individually, as a batch, or on request.

A report covers all stations unless ``station`` is set to a full station name. Estimated values are
included unless a report is run with ``exclude_estimated``.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.operators import commands, places, reports, shortlists
from stationlake.sources.releases import Release, publish, publishing
from stationlake.sources.scratch import checkpoint, discarding_staged
from stationlake.sources.store import Store, open_readings, read_readings, read_store
from stationlake.sources.tables import read_table

log = logging.getLogger(__name__)

_NAMES_IN_MESSAGE = 50


def avg_temp_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Return mean maximum and minimum temperatures per calendar month over all years."""
    readings = read_readings(
        spark, data_dir, station=station, exclude_estimated=exclude_estimated
    )
    return reports.temperature_by_month(readings).orderBy("month")


def rainfall_by_season(
    spark: SparkSession,
    data_dir: str,
    *,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Return total and mean monthly rainfall per season, wettest first."""
    readings = read_readings(
        spark, data_dir, station=station, exclude_estimated=exclude_estimated
    )
    return reports.seasons_by_rain(readings)


def rainfall_trend_for_year(
    spark: SparkSession, data_dir: str, *, year: int = 2025, station: str | None = None
) -> DataFrame:
    """Return each station's monthly rainfall for ``year``. Logs a warning if the year has no data."""
    readings = read_readings(
        spark, data_dir, partial(shortlists.of_year, year=year), station=station
    )
    monthly_rainfall = checkpoint(reports.rain_in_year(readings, year))
    if monthly_rainfall.isEmpty():
        log.warning("There are no readings for %d.", year)
    return monthly_rainfall


def hottest_months(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = reports.EXTREME_MONTHS,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Return the ``n`` hottest months on record, by mean daily maximum temperature.

    Ties go to the earlier month, then to the lower station id. Implausible values are not filtered out.
    """
    prefilter = partial(shortlists.highest, metric="tmax_c", n=n)
    readings = read_readings(
        spark, data_dir, prefilter, station=station, exclude_estimated=exclude_estimated
    )
    return reports.hottest(readings, n)


def coldest_months(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = reports.EXTREME_MONTHS,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Return the ``n`` coldest months on record, by days of air frost.

    Ties go to the earlier month, then to the lower station id. Implausible values are not filtered out.
    """
    prefilter = partial(shortlists.highest, metric="air_frost_days", n=n)
    readings = read_readings(
        spark, data_dir, prefilter, station=station, exclude_estimated=exclude_estimated
    )
    return reports.coldest(readings, n)


def sunny_vs_cloudy(
    spark: SparkSession,
    data_dir: str,
    *,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Count the months that were sunnier and cloudier than their calendar-month mean.

    Monthly data does not identify sunny or cloudy days, so each month is compared with its seasonal
    baseline instead. A month exactly at the mean counts as sunnier.
    """
    readings = read_readings(
        spark, data_dir, station=station, exclude_estimated=exclude_estimated
    )
    return reports.classify_sunshine(readings)


def decade_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> DataFrame:
    """Return mean maximum and minimum temperatures and mean monthly rainfall per decade."""
    readings = read_readings(
        spark, data_dir, station=station, exclude_estimated=exclude_estimated
    )
    return reports.decade_means(readings).orderBy("decade")


def weather_in_place(
    spark: SparkSession,
    data_dir: str,
    *,
    hint: str = "haven",
    n: int = reports.LATEST_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return the metadata and latest ``n`` months for the first station whose name contains ``hint``.

    If none matches, publish all names as ``available_stations`` and log a warning listing the first ones.
    """
    store = read_store(spark, data_dir)
    match = places.find_first_match(store.locations, hint)
    if match:
        station = store.locations.filter(col("location_id") == match.location_id)
        readings = store.of_station(match.location_id).readings()
        return reports.get_latest_months_by_station(readings, station, n).drop(
            "location_id"
        )
    names = publish(store.locations.select("name"), output, "available_stations")
    names_preview = "; ".join(
        row.name for row in names.orderBy("name").take(_NAMES_IN_MESSAGE)
    )
    log.warning(
        "No station name contains %r. The available_stations table begins: %s",
        hint,
        names_preview,
    )
    return reports.get_latest_months_by_station(
        store.readings(), store.locations.limit(0), n
    ).drop("location_id")


def latest_readings_by_station(
    spark: SparkSession, data_dir: str, *, n: int = reports.LATEST_MONTHS
) -> DataFrame:
    """Return the metadata and latest ``n`` months for every station."""
    store = read_store(spark, data_dir)
    return reports.get_latest_months_by_station(
        shortlists.shortlist_latest_by_station(store, n), store.locations, n
    )


def lookup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every "weather in" command to a station and its latest month.

    Station names are matched by case-insensitive substring, and the match with the lowest id is used.
    ``n_matches`` shows how ambiguous the request was.
    """
    requests = commands.route_commands(read_table(spark, data_dir, "report_commands"))
    return commands.resolve_places(requests, read_store(spark, data_dir))


@discarding_staged()
def run_analysis_script(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the six standard reports as separate tables, and return them unpivoted into one DataFrame.

    The reports share a single read of the store, so they reflect the same snapshot.
    """
    with publishing(spark, output) as release:
        report_tables = release.write(
            **reports.build_standard_reports(spark, open_readings(spark, data_dir))
        )
    return reports.unpivot_reports(report_tables)


def write_answers(
    requests: DataFrame, store: Store, release: Release
) -> dict[str, DataFrame]:
    """Write a table for each requested report and return the written tables.

    ``questions`` lists every distinct request with its result row count. If a place was not
    found, ``available_stations`` lists all station names.
    """
    distinct_requests = checkpoint(commands.distinct_requests(requests))
    tables = commands.build_reports(distinct_requests, store, release.write)
    tables |= release.write(
        questions=commands.with_result_counts(distinct_requests, tables)
    )
    if not tables["questions"].filter("report = 'weather_in' AND n_rows = 0").isEmpty():
        tables |= release.write(available_stations=store.locations.select("name"))
    return tables


@discarding_staged()
def serve_report_commands(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Process a batch of user commands and return the report and argument parsed from each."""
    store = read_store(spark, data_dir)
    with publishing(spark, output) as release:
        requests = release.write(
            requests=commands.route_commands(
                read_table(spark, data_dir, "report_commands")
            )
        )["requests"]
        write_answers(requests, store, release)
    return requests
