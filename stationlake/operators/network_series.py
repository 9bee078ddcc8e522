"""Fit a single temperature series for a network whose stations open and close over time.

The model is annual value = year level + station offset, fitted by least squares. A station's optimal
offset is its mean residual, so the offsets can be eliminated, leaving one equation per year.
Years with an identical set of stations form an *era* and share an equation. Spark aggregates the
equations over all stations and only the result is collected to the driver, so its size is bounded
by the number of years regardless of network size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    size,
    struct,
)

from stationlake.functions.hashing import group_fingerprint
from stationlake.operators.warming import compute_annual_means
from stationlake.sources.scratch import cached
from stationlake.sources.tables import create_empty_df

_SCHEMA = "year int, n_stations bigint, level double"


def _aggregate_by_year(station_series: DataFrame) -> pd.DataFrame:
    """Aggregate station values by year and assign each year an ``era``, identified by the era's first year."""
    return (
        station_series.select(
            "location_id", inline("series"), "mean", size("series").alias("n_years")
        )
        .groupBy("year")
        .agg(
            count("*").alias("n_stations"),
            expr("sum(value - mean)").alias("centred"),
            expr("sum(value / n_years)").alias("weighted"),
            expr("sum(1 / n_years)").alias("share"),
            group_fingerprint("location_id").alias("stations"),
        )
        .withColumn("era", F.min("year").over(Window.partitionBy("stations")))
        .drop("stations")
        .toPandas()
    )


def _compute_batch_weights(
    batches: Iterator[pd.DataFrame], eras: pd.Index
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        year_counts = batch["years"].map(len).to_numpy()
        station_idx = np.repeat(np.arange(len(batch)), year_counts)
        era_idx = eras.get_indexer(np.concatenate(batch["years"].to_numpy()))
        incidence_matrix = np.zeros((len(batch), len(eras)))
        incidence_matrix[station_idx[era_idx >= 0], era_idx[era_idx >= 0]] = 1
        weights = incidence_matrix.T @ (incidence_matrix / year_counts[:, None])
        row_idx, col_idx = np.nonzero(weights)
        yield pd.DataFrame(
            {"one": row_idx, "other": col_idx, "weight": weights[row_idx, col_idx]}
        )


def _compute_shared_weights(station_series: DataFrame, eras: pd.Index) -> np.ndarray:
    """For each pair of eras, sum 1/n over the stations present in both, where n is the station's year count."""
    matrix_entries = (
        station_series.select(col("series.year").alias("years"))
        .mapInPandas(
            partial(_compute_batch_weights, eras=eras),
            "one bigint, other bigint, weight double",
        )
        .groupBy("one", "other")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    weights = np.zeros((len(eras), len(eras)))
    weights[matrix_entries["one"], matrix_entries["other"]] = matrix_entries["weight"]
    return weights


def _solve_era_levels(
    eras: pd.DataFrame, weights: np.ndarray, reference_era: int
) -> pd.Series:
    """Solve for the mean level, up to a constant, of each era connected to ``reference_era`` through shared stations."""
    connected = eras.index == reference_era
    while (reachable := weights[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    eras = eras[connected]
    weights = weights[np.ix_(connected, connected)]
    coefficients = np.diag(eras["n_stations"]) - weights * eras["n_years"].to_numpy()
    # Levels are only identifiable up to an additive constant, so fix the first at zero.
    return pd.Series(
        np.r_[
            0.0, np.linalg.solve(coefficients[1:, 1:], eras["centred"].to_numpy()[1:])
        ],
        eras.index,
    )


def fit_year_levels(readings: DataFrame) -> DataFrame:
    """Return year, n_stations and fitted level for the years connected to the year with the most stations.

    Levels are normalised so that the station offsets have zero mean.
    """
    station_series = (
        compute_annual_means(readings)
        .groupBy("location_id")
        .agg(
            collect_list(struct("year", "value")).alias("series"),
            avg("value").alias("mean"),
        )
    )
    with cached(station_series):
        year_stats = _aggregate_by_year(station_series).sort_values(
            ["n_stations", "year"]
        )
        if year_stats.empty:
            return create_empty_df(readings.sparkSession, _SCHEMA)
        era_stats = year_stats.groupby("era").agg(
            n_stations=("n_stations", "first"),
            n_years=("year", "size"),
            centred=("centred", "mean"),
        )
        era_levels = _solve_era_levels(
            era_stats,
            _compute_shared_weights(station_series, era_stats.index),
            year_stats["era"].iloc[-1],
        )

    year_stats = year_stats[year_stats["era"].isin(era_levels.index)].sort_values(
        "year"
    )
    within_era_deviation = (
        year_stats["centred"] - year_stats["era"].map(era_stats["centred"])
    ) / year_stats["n_stations"]
    level = year_stats["era"].map(era_levels) + within_era_deviation
    mean_offset = (
        year_stats["weighted"].sum() - year_stats["share"] @ level
    ) / year_stats["share"].sum()
    series = pa.table(
        {
            "year": year_stats["year"],
            "n_stations": year_stats["n_stations"],
            "level": level + mean_offset,
        }
    )
    return readings.sparkSession.createDataFrame(series, _SCHEMA)
