"""Detect temperatures that are physically possible but probably wrong, and suggest corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from stationlake.operators import proximity
from stationlake.operators.shapes import (
    repartition_by_station,
    filter_calendar_months,
    unpivot_metrics,
)
from stationlake.schema import TEMPERATURES
from stationlake.sources.scratch import staged

# Minimum years of data for a calendar month before its values can be flagged as outliers.
MIN_YEARS = 10
# Weather alone seldom moves a monthly mean further than this from normal, and hardly ever twice as far.
USUAL_RANGE_C = 4.0

NEIGHBOUR_RADIUS_KM = 100.0
MIN_NEIGHBOURS = 3

_STATION_MONTH_KEY = ("location_id", "year", "month")
# Prevents floating-point error from pushing a difference over a threshold that it equals.
_TOLERANCE = 1e-9
# The month in the join key already spreads a grid cell across tasks, so only very dense cells are split into blocks.
_NEIGHBOURS_PER_BLOCK = 16_384


def _exceeds(difference: Column, threshold: float) -> Column:
    return F.abs(difference) > threshold + _TOLERANCE


def _with_normals(readings: DataFrame) -> DataFrame:
    """Return both temperatures, each with a ``<metric>_normal``: the leave-one-out mean of its calendar month."""
    month_window = Window.partitionBy("location_id", "month")

    def compute_normal(metric: str) -> Column:
        n_years = count(metric).over(month_window)
        total = F.sum(metric).over(month_window)
        return when(n_years >= MIN_YEARS, (total - col(metric)) / (n_years - 1)).alias(
            f"{metric}_normal"
        )

    return repartition_by_station(filter_calendar_months(readings)).select(
        *_STATION_MONTH_KEY, *TEMPERATURES, *map(compute_normal, TEMPERATURES)
    )


def _compute_anomalies(months: DataFrame) -> DataFrame:
    def build_fields(metric: str) -> dict[str, Column]:
        return {"value": col(metric), "anomaly": col(metric) - col(f"{metric}_normal")}

    return unpivot_metrics(
        months, _STATION_MONTH_KEY, build_fields, TEMPERATURES
    ).filter("anomaly IS NOT NULL")


def find_outliers(
    readings: DataFrame, locations: DataFrame, threshold: float = USUAL_RANGE_C
) -> DataFrame:
    """Return temperatures more than ``threshold`` from normal, with ``n_witnesses`` and ``smallest_difference``.

    These hold the number of neighbours with an anomaly for that month and the smallest difference from their
    anomalies. Neighbours are looked up only for the few outliers, which avoids a join fan-out on all readings.
    """
    join_keys = ["year", "month", "metric"]
    stations = proximity.placed(locations)
    anomalies = _compute_anomalies(staged(_with_normals(readings)))
    outliers = anomalies.filter(_exceeds(col("anomaly"), threshold))
    queries, candidates = (
        df.drop("value").join(stations, "location_id") for df in (outliers, anomalies)
    )
    skewed_cells = proximity.find_skewed_cells(
        stations, NEIGHBOUR_RADIUS_KM, _NEIGHBOURS_PER_BLOCK
    )
    neighbour_stats = (
        proximity.find_pairs_within(
            queries, candidates, NEIGHBOUR_RADIUS_KM, on=join_keys, crowded=skewed_cells
        )
        .filter("location_id != other_location_id")
        .groupBy("location_id", *join_keys)
        .agg(
            expr("int(count(*)) AS n_witnesses"),
            expr("min(abs(anomaly - other_anomaly)) AS smallest_difference"),
        )
    )
    return outliers.join(neighbour_stats, ["location_id", *join_keys], "left").fillna(
        {"n_witnesses": 0}
    )


def filter_uncorroborated(
    outliers: DataFrame, threshold: float = USUAL_RANGE_C
) -> DataFrame:
    """Keep ``find_outliers`` rows that have enough neighbours but none with an anomaly within ``threshold`` of theirs."""
    return outliers.filter(
        (col("n_witnesses") >= MIN_NEIGHBOURS)
        & _exceeds(col("smallest_difference"), threshold)
    )


def filter_unverifiable(outliers: DataFrame) -> DataFrame:
    """Keep ``find_outliers`` rows that have too few neighbours to validate against."""
    return outliers.filter(col("n_witnesses") < MIN_NEIGHBOURS)


def _correction_candidates(metric: str) -> Column:
    """Build an array of candidate corrections, one for each type of keying error."""
    (other_metric,) = set(TEMPERATURES) - {metric}
    corrections = {
        "swapped": when(col("tmin_c") > col("tmax_c"), col(other_metric)),
        "wrong_sign": -col(metric),
        "tenfold": col(metric) / 10,
    }
    return array(
        *(
            struct(lit(name).alias("mistake"), value.alias("meant"))
            for name, value in corrections.items()
        )
    )


def find_keying_errors(
    readings: DataFrame, usual_range: float = USUAL_RANGE_C
) -> DataFrame:
    """Return suspect temperatures that are within ``usual_range`` of normal once a common keying error is corrected.

    A value is suspect if it lies beyond twice that range or if the month's minimum is above its
    maximum. If several corrections qualify, the one closest to normal is suggested.
    """

    def build_fields(metric: str) -> dict[str, Column]:
        value = col(metric)
        normal = col(f"{metric}_normal")
        is_suspect = _exceeds(value - normal, 2 * usual_range) | (
            col("tmin_c") > col("tmax_c")
        )
        return {
            "value": value,
            "normal": normal,
            "candidates": when(is_suspect, _correction_candidates(metric)),
        }

    residual = F.abs(col("meant") - col("normal"))
    is_improvement = residual < F.abs(col("value") - col("normal")) - _TOLERANCE
    return (
        unpivot_metrics(
            _with_normals(readings), _STATION_MONTH_KEY, build_fields, TEMPERATURES
        )
        .select("*", inline("candidates"))
        .filter(is_improvement & ~_exceeds(residual, usual_range))
        .groupBy(*_STATION_MONTH_KEY, "metric", "value", "normal")
        .agg(
            min_by(struct("mistake", "meant"), struct(residual, "mistake")).alias(
                "best"
            )
        )
        .select(*_STATION_MONTH_KEY, "metric", "value", "normal", "best.*")
    )
