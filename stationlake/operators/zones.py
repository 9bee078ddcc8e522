"""Cluster stations into climate zones by seasonal temperature and rainfall."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, get, lit, rint

from stationlake.functions import exact
from stationlake.functions.periods import SEASONS, season
from stationlake.functions.values import clamp
from stationlake.operators.shapes import repartition_by_station, filter_calendar_months
from stationlake.sources.scratch import checkpoint

N_ZONES = 5

_PROFILE_METRICS = ("tmax_c", "tmin_c", "rain_mm")
PROFILE_FEATURES = {
    f"{name.lower()}_{metric}": (name, metric)
    for metric in _PROFILE_METRICS
    for name in SEASONS
}

# Clamp means to this magnitude so that squaring an extreme value cannot overflow and break the clustering.
_LARGEST_MEAN = 1e100
_STATIONS_PER_TASK = 200_000
_SEEDS = range(1, 6)
_MAX_ITERATIONS = 300

log = logging.getLogger(__name__)


def build_profiles(readings: DataFrame) -> DataFrame:
    """Compute the twelve seasonal means per station, dropping stations that are missing any."""
    return (
        repartition_by_station(filter_calendar_months(readings))
        .groupBy("location_id", season())
        .agg(*exact.exact_sums(*_PROFILE_METRICS))
        .withColumns(
            {
                metric: clamp(exact.mean(metric), -_LARGEST_MEAN, _LARGEST_MEAN)
                for metric in _PROFILE_METRICS
            }
        )
        .groupBy("location_id")
        .agg(
            *(
                expr(f"max(if(season = '{s}', {metric}, NULL))").alias(name)
                for name, (s, metric) in PROFILE_FEATURES.items()
            )
        )
        .dropna()
    )


def _standardise_profiles(profiles: DataFrame) -> tuple[Column, int]:
    """Return an array of features, each scaled to zero mean and unit variance, and the station count."""
    moment_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in PROFILE_FEATURES
    )
    n_stations, *moments = profiles.selectExpr("count(*)", *moment_exprs).first()
    scaled = (
        (col(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(PROFILE_FEATURES, moments)
    )
    # Round off the least significant digits, which depend on floating-point summation order.
    return array(*(rint(value * 2**30) / 2**30 for value in scaled)), n_stations


def assign_zones(profiles: DataFrame, k: int = N_ZONES) -> DataFrame:
    """Add a ``zone`` from 1 to ``k`` to each profile using k-means; zone 1 has the lowest winter ``tmax_c``.

    K-means initialisation samples from each partition. To keep results deterministic, profiles are
    partitioned and sorted by id, with a partition count that depends only on the number of stations.
    """
    profiles = checkpoint(profiles)
    features, n_stations = _standardise_profiles(profiles)
    if n_stations < 2:
        return profiles.withColumn("zone", lit(1))
    points = (
        profiles.repartition(math.ceil(n_stations / _STATIONS_PER_TASK), "location_id")
        .sortWithinPartitions("location_id")
        .withColumn("features", array_to_vector(features))
    )
    for seed in _SEEDS:
        # The block solver fails when there are fewer distinct profiles than zones.
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, solver="row").fit(
            points
        )
        # A poor initialisation can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == min(k, n_stations):
            break
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The zones had not settled after %d iterations.", _MAX_ITERATIONS)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    zone_ids = [sorted(centres).index(centre) + 1 for centre in centres]
    zone = get(lit(zone_ids), col("prediction")).alias("zone")
    return model.transform(points).select(*profiles.columns, zone)


def compute_zone_centres(zoned_profiles: DataFrame) -> DataFrame:
    """Return each zone's station count and mean profile, in degrees and millimetres."""
    return zoned_profiles.groupBy("zone").agg(
        count("*").alias("n_stations"),
        *(avg(name).alias(name) for name in PROFILE_FEATURES),
    )
