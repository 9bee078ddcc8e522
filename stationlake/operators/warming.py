"""Long-term temperature change at each station."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    max_by,
    min_by,
    pandas_udf,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
)

from stationlake.functions import exact
from stationlake.functions.periods import decade
from stationlake.operators.shapes import (
    aggregate_per_metric,
    repartition_by_station,
    aggregate_complete_years,
)
from stationlake.schema import TEMPERATURES

ACCELERATION_START_YEAR = 1990
MIN_YEARS_FOR_SLOPE = 10
MIN_YEARS_FOR_ROBUST_TREND = 20

_YEARS_PER_BLOCK = 256


def compute_annual_means(readings: DataFrame) -> DataFrame:
    """Return each complete station-year's mean maximum temperature as ``value`` and its exact sum as ``tmax_c``."""
    annual_sums = aggregate_complete_years(
        repartition_by_station(readings), TEMPERATURES, exact.exact_sum("tmax_c")
    )
    return annual_sums.withColumn("value", exact.mean("tmax_c"))


def compare_first_and_last_decades(readings: DataFrame) -> DataFrame:
    """Return the first-to-last decade temperature change and the warmest and coolest decades per station and metric."""
    decade_sums = aggregate_per_metric(
        repartition_by_station(readings).withColumn("decade", decade()),
        ["location_id", "decade"],
        lambda metric: {"total": exact.exact_sum(metric)},
        TEMPERATURES,
    )
    return (
        decade_sums.where("total.n > 0")
        .withColumns(
            {"mean": exact.mean("total"), "warmth": exact.mean_sort_key("total")}
        )
        .groupBy("location_id", "metric")
        .agg(
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
            min_by("mean", "decade").alias("first_mean"),
            max_by("mean", "decade").alias("last_mean"),
            (max_by("mean", "decade") - min_by("mean", "decade")).alias("rise"),
            max_by("decade", struct("warmth", -col("decade"))).alias("warmest_decade"),
            min_by("decade", struct("warmth", "decade")).alias("coolest_decade"),
        )
        .where("first_decade < last_decade")
    )


def compute_acceleration(
    readings: DataFrame, split_year: int = ACCELERATION_START_YEAR
) -> DataFrame:
    """Return each station's least-squares slopes per decade before and since ``split_year``, and their difference."""
    periods = {"before": col("year") < split_year, "since": col("year") >= split_year}

    def fit_slope(period: str) -> Column:
        return when(
            count(period) >= MIN_YEARS_FOR_SLOPE, 10 * regr_slope(period, "year")
        )

    return (
        compute_annual_means(readings)
        .withColumns(
            {
                period: when(in_period, col("value"))
                for period, in_period in periods.items()
            }
        )
        .groupBy("location_id")
        .agg(
            *(count(period).cast("int").alias(f"n_{period}") for period in periods),
            *(fit_slope(period).alias(f"slope_{period}") for period in periods),
        )
        .where("slope_before IS NOT NULL OR slope_since IS NOT NULL")
        .withColumn("speed_up", expr("slope_since - slope_before"))
    )


def _iter_pair_blocks(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays for all pairs ``i < j < n``, in blocks of bounded size."""
    for start in range(0, n, _YEARS_PER_BLOCK):
        earlier, later = np.triu_indices(min(_YEARS_PER_BLOCK, n - start), 1, n - start)
        yield start + earlier, start + later


def _theil_sen(years: pd.Series, values: pd.Series, ranks: pd.Series) -> pd.DataFrame:
    trends = []
    for year, value, rank in zip(years, values, ranks):
        slopes = np.empty(math.comb(len(year), 2))
        offset = 0
        score = 0
        for earlier, later in _iter_pair_blocks(len(year)):
            slopes[offset : offset + len(later)] = (value[later] - value[earlier]) / (
                year[later] - year[earlier]
            )
            offset += len(later)
            score += np.sign(rank[later] - rank[earlier]).sum()
        trends.append((10 * np.median(slopes, overwrite_input=True), score))
    return pd.DataFrame(trends, columns=["slope_per_decade", "trend_score"])


def fit_robust_trends(readings: DataFrame) -> DataFrame:
    """Compute each station's Theil-Sen slope per decade and its Mann-Kendall score.

    Both compare all pairs of a station's years. The pairs are built as NumPy arrays in the task
    that holds the station's annual series, so they are never materialised as rows or shuffled.
    """
    temperature_rank = dense_rank().over(
        Window.partitionBy("location_id").orderBy(exact.sort_key("tmax_c"))
    )
    trend_udf = pandas_udf(_theil_sen, "slope_per_decade double, trend_score bigint")
    return (
        compute_annual_means(readings)
        .withColumn("rank", temperature_rank)
        .groupBy("location_id")
        .agg(sort_array(collect_list(struct("year", "value", "rank"))).alias("series"))
        .withColumn("n_years", size("series"))
        .where(col("n_years") >= MIN_YEARS_FOR_ROBUST_TREND)
        .withColumn("trend", trend_udf("series.year", "series.value", "series.rank"))
        .select("location_id", "n_years", "trend.*")
    )
