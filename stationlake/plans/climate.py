"""Per-station climate statistics: normals, extremes, rainfall and warming trends."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.periods import NORMAL_PERIOD
from stationlake.operators import (
    climatology,
    extremes,
    network_series,
    rainfall,
    reports,
    warming,
)
from stationlake.sources.releases import publish
from stationlake.sources.store import read_readings


def avg_temp_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean maximum and minimum temperatures per station and calendar month over all years."""
    return reports.temperature_by_month(read_readings(spark, data_dir), "location_id")


def decade_trends_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean maximum and minimum temperatures and mean monthly rainfall per station and decade."""
    return reports.decade_means(read_readings(spark, data_dir), "location_id")


def climate_summary_levels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish temperature and rainfall by station, decade and season, with subtotals.

    ``level`` identifies a row's grouping set, and keys outside that set are null. Subtotals give equal
    weight to each reading rather than to each group.
    """
    return publish(
        climatology.summary_levels(read_readings(spark, data_dir)),
        output,
        "climate_summary",
    )


def station_climate_normals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = NORMAL_PERIOD[0],
    last_year: int = NORMAL_PERIOD[1],
    output: str | None = None,
) -> DataFrame:
    """Publish each station's thirty-year normals per calendar month and metric.

    Each row has the mean, median, sample standard deviation and range, and the number of years in the
    sample.
    """
    normals = climatology.normals(
        read_readings(spark, data_dir), (first_year, last_year)
    )
    return publish(normals, output, "climate_normals")


def season_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by station, year and season, assigning December to the next year's winter.

    Temperatures are averaged and the other metrics are summed. An aggregate is null unless all three
    months have a value.
    """
    return climatology.seasonal_summaries(read_readings(spark, data_dir))


def sunny_vs_cloudy_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each calendar month was sunnier or cloudier than the station's mean."""
    return climatology.sunshine_classes_by_station(read_readings(spark, data_dir))


def extreme_months_by_station(
    spark: SparkSession, data_dir: str, *, n: int = reports.EXTREME_MONTHS
) -> DataFrame:
    """Return each station's ``n`` hottest and ``n`` coldest months.

    Heat is ranked by mean daily maximum and cold by days of air frost. Ties go to the earlier month.
    """
    return extremes.hottest_and_coldest(read_readings(spark, data_dir), n)


def wettest_and_driest_months(
    spark: SparkSession, data_dir: str, *, n: int = extremes.RAIN_EXTREMES
) -> DataFrame:
    """Return each station's ``n`` wettest and ``n`` driest months.

    Negative rainfall is a sentinel for a missing reading and is excluded. Ties go to the earlier month.
    """
    return extremes.wettest_and_driest(read_readings(spark, data_dir), n)


def extreme_month_clusters(
    spark: SparkSession, data_dir: str, *, n: int = extremes.RAIN_EXTREMES
) -> DataFrame:
    """Return the distribution of rainfall extremes by calendar month.

    Each station contributes its ``n`` wettest and ``n`` driest months. The shares sum to one for each
    kind of extreme.
    """
    return extremes.by_calendar_month(wettest_and_driest_months(spark, data_dir, n=n))


def record_breaking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month that set a new high or low temperature record for its station.

    A month is compared with the same calendar month in earlier years, of which at least ten are required.
    Highs use the maximum temperature and lows the minimum. Ties do not count as new records.
    """
    return extremes.broken_records(read_readings(spark, data_dir))


def rolling_annual_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rolling twelve-month rainfall with its annual normal.

    Only windows with rainfall values for all twelve months are returned. The annual normal is the sum of
    the station's calendar-month means.
    """
    return rainfall.compute_rolling_annual_rainfall(read_readings(spark, data_dir))


def season_rank_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's seasons by total rainfall.

    Equal totals share a rank. ``n_stations_wettest`` counts the stations where the season ranks first.
    """
    return rainfall.rank_seasons(read_readings(spark, data_dir))


def rainfall_against_normal(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Compare each station's monthly rainfall in ``year`` with the long-term mean, and rank it.

    The mean and the rank cover all years of that calendar month, including ``year``. Rank 1 is
    the wettest.
    """
    return rainfall.compare_year_to_normal(read_readings(spark, data_dir), year)


def dry_spells(
    spark: SparkSession, data_dir: str, *, min_months: int = rainfall.MIN_SPELL_MONTHS
) -> DataFrame:
    """Return runs of at least ``min_months`` months with below-normal rainfall, and their deficit.

    Normal is the station's mean for the calendar month. A missing rainfall value ends a run.
    """
    return rainfall.dry_spells(read_readings(spark, data_dir), min_months)


def approx_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly rainfall per decade and season across all stations.

    The upper percentiles show whether wet extremes are increasing. The relative rank error is at most
    0.02%.
    """
    return rainfall.compute_approximate_quantiles(read_readings(spark, data_dir))


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-, 50- and 100-year return levels for monthly rainfall.

    A Gumbel distribution is fitted to the wettest month of each complete year, at stations with at least
    twenty complete years.
    """
    return rainfall.estimate_return_levels(read_readings(spark, data_dir))


def warming_first_to_last_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature change from its first decade to its last.

    Maximum and minimum temperature each get a row, which also gives the warmest and coolest decade.
    Incomplete decades are included.
    """
    return warming.compare_first_and_last_decades(read_readings(spark, data_dir))


def warming_acceleration(
    spark: SparkSession, data_dir: str, *, since: int = warming.ACCELERATION_START_YEAR
) -> DataFrame:
    """Compare each station's warming rates before and since a given year.

    The slopes are least-squares fits to the mean maximum temperature of complete years, in degrees per
    decade. Each requires at least ten years.
    """
    return warming.compute_acceleration(read_readings(spark, data_dir), since)


def robust_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Theil-Sen warming trend per station, robust to data entry errors and outlier years.

    The trend is the median slope over all pairs of complete years and requires at least twenty such years.
    ``trend_score`` is the number of warming pairs minus the number of cooling pairs.
    """
    return warming.fit_robust_trends(read_readings(spark, data_dir))


def network_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a network-wide annual temperature series, unbiased by stations opening and closing.

    Each station's annual mean maximum is modelled as a year effect plus a station offset. Years not
    connected to the best-observed year through overlapping station records cannot be compared with it
    and are excluded.
    """
    return network_series.fit_year_levels(read_readings(spark, data_dir))
