"""Per-station monthly extremes, record-breaking months and sigma-clipped outliers."""

import itertools
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    row_number,
    struct,
    when,
)

from stationlake.functions import exact
from stationlake.operators.reports import EXTREME_MONTHS
from stationlake.operators.shapes import (
    aggregate_per_metric,
    repartition_by_station,
    filter_calendar_months,
    filter_valid_rain_months,
)
from stationlake.schema import TEMPERATURES

RAIN_EXTREMES = 5
# Years of history required for a record high or low to be meaningful.
MIN_YEARS_FOR_RECORD = 10
CLIP_SIGMAS = 3

# For values below this limit divided by group_size**1.5, sums of squared tenths cannot overflow int64.
_MAX_CLIPPED_VALUE = 4e7

_HIGHEST, _LOWEST = -1, 1


def _rank_extremes(
    readings: DataFrame, n: int, kinds: dict[str, tuple[str, int]]
) -> DataFrame:
    """Return the top ``n`` months per station and kind. ``kinds`` maps each kind to (metric, sort direction)."""
    candidates = array(
        *(
            struct(
                lit(kind).alias("kind"),
                col(metric).alias("value"),
                (col(metric) * direction).alias("order"),
            )
            for kind, (metric, direction) in kinds.items()
        )
    )
    position = row_number().over(
        Window.partitionBy("location_id", "kind").orderBy("order", "year", "month")
    )
    return (
        repartition_by_station(readings)
        .select("location_id", "year", "month", inline(candidates))
        .where("value IS NOT NULL")
        .select(
            "location_id", "kind", position.alias("position"), "year", "month", "value"
        )
        .where(col("position") <= n)
    )


def hottest_and_coldest(readings: DataFrame, n: int = EXTREME_MONTHS) -> DataFrame:
    """Return each station's top ``n`` months by mean maximum temperature and by days of air frost."""
    return _rank_extremes(
        readings,
        n,
        {"hottest": ("tmax_c", _HIGHEST), "coldest": ("air_frost_days", _HIGHEST)},
    )


def wettest_and_driest(readings: DataFrame, n: int = RAIN_EXTREMES) -> DataFrame:
    """Return each station's ``n`` wettest and ``n`` driest months."""
    kinds = {"wettest": ("rain_mm", _HIGHEST), "driest": ("rain_mm", _LOWEST)}
    return _rank_extremes(
        filter_valid_rain_months(readings), n, kinds
    ).withColumnRenamed("value", "rain_mm")


def by_calendar_month(extremes: DataFrame) -> DataFrame:
    """Return the distribution of each kind of extreme across calendar months."""
    return (
        extremes.groupBy("location_id", "kind", "month")
        .count()
        .groupBy("kind", "month")
        .agg(F.sum("count").alias("n_extremes"), count("*").alias("n_stations"))
        .withColumn(
            "share",
            col("n_extremes") / F.sum("n_extremes").over(Window.partitionBy("kind")),
        )
    )


def broken_records(readings: DataFrame) -> DataFrame:
    """Return months with a higher ``tmax_c`` or lower ``tmin_c`` than the same month in all prior years."""
    prior_years = (
        Window.partitionBy("location_id", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_candidate(kind: str, metric: str, direction: int) -> Column:
        sort_key = col(metric) * direction
        entry = struct(sort_key.alias("order"), "year", col(metric).alias("value"))
        previous_record = F.min(when(isnotnull(metric), entry)).over(prior_years)
        return struct(
            lit(kind).alias("kind"),
            entry.alias("entry"),
            previous_record.alias("record"),
            count(metric).over(prior_years).alias("n_earlier"),
        )

    return (
        filter_calendar_months(readings)
        .withColumn(
            "attempts",
            array(
                build_candidate("high", "tmax_c", _HIGHEST),
                build_candidate("low", "tmin_c", _LOWEST),
            ),
        )
        .select("location_id", "year", "month", inline("attempts"))
        .where(f"n_earlier >= {MIN_YEARS_FOR_RECORD} AND entry.order < record.order")
        .selectExpr(
            "location_id",
            "year",
            "month",
            "kind",
            "entry.value",
            "record.value AS previous_value",
            "record.year AS previous_year",
        )
    )


def _clipping_passes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sigma-clip contiguous groups of integers, vectorised. Return the pass that removes each value, or 0 if kept."""
    passes = np.zeros(len(values), np.int32)
    offsets = np.cumsum(sizes) - sizes

    def sum_by_group(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(passes == 0, terms, 0), offsets).repeat(sizes)

    for iteration in itertools.count(1):
        n = sum_by_group(np.ones_like(values))
        # Squared deviations from the mean, scaled by n**2 to avoid division.
        squared_deviations = (n * values - sum_by_group(values)) ** 2
        is_outlier = (passes == 0) & (
            squared_deviations * (n - 1)
            > CLIP_SIGMAS**2 * sum_by_group(squared_deviations)
        )
        if not is_outlier.any():
            return passes
        passes[is_outlier] = iteration


def _clip_groups(groups: pd.Series) -> pd.Series:
    """Run ``_clipping_passes`` on int64 tenths, using exact fractions for the rare group they cannot represent."""
    values = np.concatenate(groups.tolist())
    sizes = groups.map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    is_in_range = np.abs(values) < (_MAX_CLIPPED_VALUE / sizes**1.5).repeat(sizes)
    tenths = np.rint(np.where(is_in_range, values, 0) * 10)
    passes = np.split(_clipping_passes(tenths.astype(np.int64), sizes), offsets[1:])
    for group_index in np.flatnonzero(
        np.logical_or.reduceat(tenths / 10 != values, offsets)
    ):
        exact_values = np.array(
            [Fraction(repr(value)) for value in groups.iloc[group_index].tolist()]
        )
        passes[group_index] = _clipping_passes(exact_values, sizes[[group_index]])
    return pd.Series(passes)


def clipped_outliers(readings: DataFrame) -> DataFrame:
    """Return temperature outliers found by iterative three-sigma clipping per station and calendar month.

    A group has only one value per year, so all its passes run in one task without further shuffles.
    Only groups that start with a value near or beyond the threshold are sent to the pandas UDF.
    """

    def build_aggregates(metric: str) -> dict[str, Column]:
        max_deviation = (
            f"greatest(max({metric}) - avg({metric}), avg({metric}) - min({metric}))"
        )
        # The tolerances allow for rounding error. Groups whose standard deviation overflows are also flagged.
        threshold = (
            f"{CLIP_SIGMAS} * stddev_samp({metric}) * 0.999 - abs(avg({metric})) * 1e-9"
        )
        return {
            "series": expr(
                f"collect_list(if({metric} IS NULL, NULL, struct(year, {metric} AS value)))"
            ),
            "is_suspect": expr(
                f"min({metric}) < max({metric}) AND ({threshold} NOT BETWEEN {max_deviation} AND 1e300)"
            ),
        }

    passes = pandas_udf(_clip_groups, "array<int>")("series.value")
    inliers = "filter(series, (entry, n) -> passes[n] = 0).value"
    return (
        aggregate_per_metric(
            repartition_by_station(filter_calendar_months(readings)),
            ["location_id", "month"],
            build_aggregates,
            TEMPERATURES,
        )
        .where("is_suspect")
        .withColumn("passes", passes)
        .withColumn("clean_sum", exact.exact_array_sum(inliers))
        .withColumn(
            "removed",
            expr(
                "explode(filter(arrays_zip(series, passes), entry -> entry.passes > 0))"
            ),
        )
        .select(
            "location_id",
            "removed.series.year",
            "month",
            "metric",
            "removed.series.value",
            col("removed.passes").alias("removed_in"),
            exact.mean("clean_sum").alias("clean_mean"),
        )
    )
