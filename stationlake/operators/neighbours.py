"""Validate and impute station temperatures using neighbouring stations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from stationlake.functions.geo import AXES, has_valid_coordinates
from stationlake.functions.periods import NORMAL_PERIOD
from stationlake.operators import hot_keys, proximity
from stationlake.operators.climatology import with_anomaly
from stationlake.operators.shapes import (
    repartition_by_station,
    filter_calendar_months,
    aggregate_complete_years,
    collect_monthly_arrays,
    calendar_month_array,
)
from stationlake.sources.scratch import checkpoint, staged

CORRELATION_KM = 25.0
MIN_SHARED_MONTHS = 60
DONOR_KM = 50.0
GRID_DEGREES = 5
MIN_BASELINE_YEARS = 15
STEP_CHANGE_RADIUS_KM = 50.0
MIN_SHARED_YEARS = 20
MIN_SEGMENT_YEARS = 5

# Values of k to try in the k-nearest-neighbour search before falling back to a full radius search.
_SEARCH_NEIGHBOUR_COUNTS = (16, 256)
_SCORE_TOLERANCE = 1e-9
# Weighting a donor is much cheaper than correlating a full time series, so each task can handle far more of them.
_DONORS_PER_BLOCK = 4096


def compute_correlations(
    readings: DataFrame,
    locations: DataFrame,
    radius_km: float = CORRELATION_KM,
    min_months: int = MIN_SHARED_MONTHS,
) -> DataFrame:
    """Compute the Pearson correlation of temperature anomalies for each station pair within ``radius_km``.

    Each station's time series is packed into one array. A pair's months are exploded and aggregated in
    the task that joins the two arrays, so only one row per pair is shuffled.
    """
    stations = proximity.placed(locations)
    anomalies = with_anomaly(
        repartition_by_station(
            filter_calendar_months(readings).filter("tmax_c IS NOT NULL")
        ),
        "tmax_c",
    )
    series = collect_monthly_arrays(anomalies, ["anomaly"]).filter(
        col("n_months") >= min_months
    )
    series = checkpoint(series.join(stations, "location_id"))
    return (
        proximity.find_unique_pairs(series, radius_km)
        .withColumns(
            {
                "start": greatest("first", "other_first"),
                "end": least("last", "other_last"),
            }
        )
        .filter(f"end - start + 1 >= {max(min_months, 1)}")
        .withColumn("month_index", explode(sequence("start", "end")))
        .selectExpr(
            "least(location_id, other_location_id) AS location_id",
            "greatest(location_id, other_location_id) AS neighbour_id",
            "anomaly[month_index - first] AS own",
            "other_anomaly[month_index - other_first] AS other",
        )
        .filter("own IS NOT NULL AND other IS NOT NULL")
        .groupBy("location_id", "neighbour_id")
        .agg(
            count("*").cast("int").alias("n_months"),
            when(
                expr("min(own) < max(own) AND min(other) < max(other)"),
                expr(
                    "try_divide(covar_pop(own, other), stddev_pop(own) * stddev_pop(other))"
                ),
            ).alias("correlation"),
        )
        .filter(col("n_months") >= min_months)
    )


def impute_from_donors(
    readings: DataFrame, locations: DataFrame, radius_km: float = DONOR_KM
) -> DataFrame:
    """Impute each missing maximum temperature as the station's normal plus its neighbours' mean anomaly.

    Donors are weighted by inverse distance. Co-located stations are pre-aggregated into one donor and
    share one lookup, so many stations at the same coordinates cost no more than a single station.
    """
    stations = proximity.placed(locations)
    join_keys = [*AXES, "year", "month"]
    anomalies = staged(
        with_anomaly(repartition_by_station(filter_calendar_months(readings)), "tmax_c")
        .join(stations, "location_id")
        .select("location_id", *join_keys, "normal", "anomaly")
    )
    missing_months = anomalies.filter("anomaly IS NULL").drop("anomaly")
    donors = anomalies.groupBy(*AXES, "year").agg(
        calendar_month_array("count(anomaly)").alias("counts"),
        calendar_month_array("sum(anomaly)").alias("sums"),
    )
    skewed_cells = proximity.find_skewed_cells(
        stations.select(*AXES).distinct(), radius_km, _DONORS_PER_BLOCK
    )
    donor_anomalies = (
        proximity.find_pairs_within(
            missing_months.select(*join_keys).distinct(),
            donors,
            radius_km,
            on=["year"],
            crowded=skewed_cells,
        )
        .withColumn("weight", 1 / greatest("distance_km", lit(1.0)))
        .groupBy(*join_keys)
        .agg(
            expr("sum(other_counts[month - 1]) AS n_donors"),
            expr(
                "try_divide(sum(weight * other_sums[month - 1]), sum(weight * other_counts[month - 1])) AS anomaly"
            ),
        )
    )
    return hot_keys.skew_join(
        missing_months, donor_anomalies, join_keys, "left"
    ).selectExpr(
        "location_id",
        "year",
        "month",
        "int(coalesce(n_donors, 0)) AS n_donors",
        "normal + anomaly AS tmax_estimate",
    )


def compute_gridded_anomalies(
    readings: DataFrame, locations: DataFrame, cell_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Compute the mean anomaly per grid cell and month, relative to each station's own normals."""
    station_month_window = Window.partitionBy("location_id", "month")
    period_temperature = when(col("year").between(*NORMAL_PERIOD), col("temperature"))
    baseline = when(
        count(period_temperature).over(station_month_window) >= MIN_BASELINE_YEARS,
        avg(period_temperature).over(station_month_window),
    )
    grid_cells = locations.filter(has_valid_coordinates()).select(
        "location_id",
        (floor(col("latitude") / cell_degrees) * cell_degrees)
        .cast("int")
        .alias("cell_lat"),
        (floor(col("longitude") / cell_degrees) * cell_degrees)
        .cast("int")
        .alias("cell_lon"),
    )
    temperatures = filter_calendar_months(readings).withColumn(
        "temperature", expr("(tmax_c + tmin_c) / 2")
    )
    return (
        repartition_by_station(temperatures.filter("temperature IS NOT NULL"))
        .withColumn("anomaly", col("temperature") - baseline)
        .filter("anomaly IS NOT NULL")
        .join(grid_cells, "location_id")
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(
            count("*").cast("int").alias("n_stations"), avg("anomaly").alias("anomaly")
        )
    )


def _find_nearest_with_shared_years(stations: DataFrame, radius_km: float) -> DataFrame:
    """Find each station's nearest neighbour with at least ``MIN_SHARED_YEARS`` overlapping ``years``.

    Nearly every station matches one of its closest neighbours. Only unmatched stations that may have more
    candidates in range are retried, first with a larger k and finally with a full radius search.
    """
    has_min_overlap = size(array_intersect("years", "other_years")) >= MIN_SHARED_YEARS
    neighbour_years = stations.selectExpr(
        "location_id AS neighbour_id", "years AS other_years"
    )
    pending, matches = stations, []
    for k in _SEARCH_NEIGHBOUR_COUNTS:
        search_results = checkpoint(
            proximity.find_nearest_neighbours(
                stations, k, radius_km, None if pending is stations else pending
            )
            .join(neighbour_years, "neighbour_id")
            .join(pending, "location_id")
            .groupBy("location_id")
            .agg(
                min_by("neighbour_id", when(has_min_overlap, col("position"))).alias(
                    "neighbour_id"
                ),
                count("*").alias("n"),
            )
        )
        matches.append(search_results.filter("neighbour_id IS NOT NULL").drop("n"))
        unmatched = search_results.filter(isnull("neighbour_id") & (col("n") == k))
        if unmatched.isEmpty():
            break
        pending = stations.join(unmatched, "location_id", "left_semi")
    else:
        # Among stations with identical coordinates and years, only the two lowest ids can ever be selected.
        candidates = hot_keys.top_n_per_group(
            stations, [*AXES, "years"], ["location_id"], 2
        )
        matches.append(
            proximity.find_pairs_within(
                pending,
                candidates,
                radius_km,
                crowded=proximity.find_skewed_cells(candidates, radius_km),
            )
            .filter((col("location_id") != col("other_location_id")) & has_min_overlap)
            .groupBy("location_id")
            .agg(
                F.min(
                    struct(proximity.distance_metres(), "other_location_id")
                ).other_location_id.alias("neighbour_id")
            )
        )
    return reduce(DataFrame.unionByName, matches)


def detect_step_changes(
    readings: DataFrame, locations: DataFrame, radius_km: float = STEP_CHANGE_RADIUS_KM
) -> DataFrame:
    """Find the highest-scoring change point in each station's series of annual differences from a neighbour."""
    stations = checkpoint(
        aggregate_complete_years(
            repartition_by_station(readings), ["tmax_c"], avg("tmax_c").alias("value")
        )
        .groupBy("location_id")
        .agg(sort_array(collect_list(struct("year", "value"))).alias("series"))
        .filter(size("series") >= MIN_SHARED_YEARS)
        .join(proximity.placed(locations), "location_id")
        .selectExpr(
            "location_id",
            *AXES,
            "series.year AS years",
            "map_from_entries(series) AS values",
        )
    )
    station_window = Window.partitionBy("location_id")
    prior_years_window = station_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        _find_nearest_with_shared_years(stations.drop("values"), radius_km)
        .join(
            stations.selectExpr(
                "location_id AS neighbour_id", "values AS other_values"
            ),
            "neighbour_id",
        )
        .join(stations, "location_id")
        .select(
            "location_id",
            "neighbour_id",
            "other_values",
            explode("values").alias("year", "value"),
        )
        .selectExpr(
            "location_id",
            "neighbour_id",
            "year",
            "value - other_values[year] AS difference",
        )
        .filter("difference IS NOT NULL")
        .withColumns(
            {
                "p": count("*").over(prior_years_window),
                "q": count("*").over(station_window)
                - count("*").over(prior_years_window),
                "before": F.sum("difference").over(prior_years_window),
                "total": F.sum("difference").over(station_window),
            }
        )
        .filter(least("p", "q") >= MIN_SEGMENT_YEARS)
        .withColumn("shift", expr("(total - before) / q - before / p"))
        .withColumn("score", expr("shift * shift * p * q / (p + q)"))
        .withColumn("best", F.max("score").over(station_window))
        .filter(col("score") >= col("best") - _SCORE_TOLERANCE)
        .groupBy("location_id", "neighbour_id")
        .agg(
            F.min(struct(col("year").alias("break_year"), "shift", "score")).alias(
                "split"
            )
        )
        .select("location_id", "neighbour_id", "split.*")
    )
