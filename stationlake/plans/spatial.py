"""Spatial analysis jobs that compare stations with their neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from stationlake.operators import homogenise, neighbours, proximity, sites, suspects
from stationlake.sources.releases import publish, publishing
from stationlake.sources.scratch import cached, checkpoint, discarding_staged, staged
from stationlake.sources.store import read_store
from stationlake.sources.tables import read_table


def nearest_stations(
    spark: SparkSession, data_dir: str, *, k: int = 5, km: float = 100.0
) -> DataFrame:
    """Find each station's exact ``k`` nearest neighbours within ``km``.

    Neighbours are ranked by great-circle distance in whole metres, then by id. Stations without valid
    coordinates are excluded.
    """
    return proximity.find_nearest_neighbours(
        proximity.placed(read_table(spark, data_dir, "locations")), k, km
    )


def link_resited_stations(
    spark: SparkSession, data_dir: str, *, km: float = sites.SAME_SITE_KM
) -> DataFrame:
    """Cluster co-located stations into sites using connected components.

    Two stations are linked if they are at most ``km`` apart. A site is identified by its lowest station
    id, and an unlinked station forms its own site.
    """
    return sites.cluster_sites(read_table(spark, data_dir, "locations"), km)


def neighbour_correlation(
    spark: SparkSession, data_dir: str, *, km: float = neighbours.CORRELATION_KM
) -> DataFrame:
    """Compute the temperature correlation for each pair of nearby stations.

    Uses the Pearson correlation of maximum temperature anomalies, for pairs with at least sixty
    overlapping months. A station that correlates with none of its neighbours should be reviewed.
    """
    store = read_store(spark, data_dir)
    return neighbours.compute_correlations(store.readings(), store.locations, km)


@discarding_staged()
def check_against_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    margin: float = suspects.USUAL_RANGE_C,
    output: str | None = None,
) -> DataFrame:
    """Publish temperature outliers that no nearby station corroborates, to separate errors from real extremes.

    A value is an outlier if it lies more than ``margin`` degrees from the mean of the station's other years.
    It is reported if at least three stations within 100 km have an anomaly for that month and none is within
    ``margin`` of the outlier's anomaly. Outliers with fewer such neighbours are published as ``unjudged_values``.
    """
    store = read_store(spark, data_dir)
    outliers = checkpoint(
        suspects.find_outliers(store.readings(), store.locations, margin)
    )
    with publishing(spark, output) as release:
        tables = release.write(
            unconfirmed_values=suspects.filter_uncorroborated(outliers, margin),
            unjudged_values=suspects.filter_unverifiable(outliers),
        )
        release.report(**{f"n_{name}": df.count() for name, df in tables.items()})
    return tables["unconfirmed_values"]


@discarding_staged()
def fill_missing_from_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    km: float = neighbours.DONOR_KM,
    output: str | None = None,
) -> DataFrame:
    """Impute missing maximum temperatures from nearby stations, and publish them separately from the store.

    The estimate is the station's normal plus the inverse-distance-weighted mean of its neighbours'
    anomalies for that month. It is null if the station has no neighbours or no normal.
    """
    store = read_store(spark, data_dir)
    estimates = neighbours.impute_from_donors(store.readings(), store.locations, km)
    flagged_estimates = estimates.withColumn(
        "tmax_estimated", isnotnull("tmax_estimate")
    )
    return publish(flagged_estimates, output, "tmax_estimates").select(
        *estimates.columns
    )


def gridded_temperature_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    degrees: int = neighbours.GRID_DEGREES,
    output: str | None = None,
) -> DataFrame:
    """Publish gridded monthly temperature anomalies, so that densely sampled areas are not overweighted.

    An anomaly is the midpoint of maximum and minimum, minus its 1991-2020 mean for that station and calendar
    month. The baseline requires at least fifteen years. A cell is identified by its south-west corner.
    """
    store = read_store(spark, data_dir)
    return publish(
        neighbours.compute_gridded_anomalies(
            store.readings(), store.locations, degrees
        ),
        output,
        "anomaly_grid",
    )


def detect_step_change(
    spark: SparkSession, data_dir: str, *, km: float = neighbours.STEP_CHANGE_RADIUS_KM
) -> DataFrame:
    """Find the year of each station's strongest temperature step change relative to a neighbour.

    The neighbour is the nearest station with at least twenty complete years in common. A high score means
    that one of the two has a step change; ``homogenise_station_records`` determines which.
    """
    store = read_store(spark, data_dir)
    return neighbours.detect_step_changes(store.readings(), store.locations, km)


@discarding_staged()
def homogenise_station_records(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = homogenise.MAX_REFERENCES,
    km: float = homogenise.REFERENCE_RADIUS_KM,
    output: str | None = None,
) -> DataFrame:
    """Remove temperature step changes caused by station relocations; publish the steps and adjusted months.

    For each year and temperature metric, a station is compared with the ``k`` nearest stations within ``km``
    whose records span that year. Months before a step are adjusted to match the current site, and the
    original values are kept alongside the adjusted ones. ``tmax_tested`` and ``tmin_tested`` are false
    for months in which a step could not have been detected.
    """
    store = read_store(spark, data_dir)
    with cached(homogenise.temperature_months(store.readings())) as months, publishing(
        spark, output
    ) as release:
        comparisons = staged(
            homogenise.compare_with_references(months, store.locations, k, km)
        )
        steps = release.write(steps=homogenise.find_steps(comparisons))["steps"]
        adjusted = homogenise.mark_tested(
            homogenise.remove_steps(months, steps), comparisons
        )
        return release.write(homogenised=adjusted)["homogenised"]
