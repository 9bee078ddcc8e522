"""Compare jobs that have no SQL equivalent with brute-force reference results on the same readings."""

import statistics
from fractions import Fraction

import numpy as np
import pytest

from stationlake.operators.rainfall import QUANTILES
from stationlake.plans import catalog, climate, quality, raw_files
from tests.builders import MONTHS, make_reading, write_store
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, query):
    return to_sorted_rows(run_sql(data_dir, catalog.prepend_ctes(query)))


def compute_expected_clipping(data_dir):
    groups_sql = """
        SELECT location_id, month, metric, list(year), list(value) FROM metric_values
        WHERE value IS NOT NULL AND month BETWEEN 1 AND 12 AND metric IN ('tmax_c', 'tmin_c') GROUP BY ALL
    """
    for location_id, month, metric, years, values in select(data_dir, groups_sql):
        remaining, outliers_by_iteration = {
            year: Fraction(repr(value)) for year, value in zip(years, values)
        }, []
        while len(remaining) > 1:
            mean, variance = statistics.mean(remaining.values()), statistics.variance(
                remaining.values()
            )
            outliers_by_iteration.append(
                {
                    year: remaining.pop(year)
                    for year in list(remaining)
                    if (remaining[year] - mean) ** 2 > 9 * variance
                }
            )
            if not outliers_by_iteration[-1]:
                break
        for iteration, outliers in enumerate(outliers_by_iteration, start=1):
            for year, value in outliers.items():
                yield location_id, year, month, metric, float(value), iteration, float(
                    statistics.mean(remaining.values())
                )


def test_clipping_matches_exact_arithmetic(spark, data_dir):
    assert_same_rows(
        quality.clip_outlier_months(spark, data_dir),
        list(compute_expected_clipping(data_dir)),
    )


def test_clipping_runs_to_convergence_and_keeps_values_at_threshold(spark, tmp_path):
    tmin_by_month = {
        1: [0.1, 0.2] * 10 + [10.0**power for power in range(1, 13)],
        2: [0.7] * 17 + [0.4, 1.0],
        3: [0.7] * 18 + [0.4, 1.0],
        4: [5.0],
    }
    readings = [
        make_reading(1, year, m, tmin_c=value)
        for m in tmin_by_month
        for year, value in enumerate(tmin_by_month[m], start=1950)
    ]
    outliers = quality.clip_outlier_months(spark, write_store(tmp_path, readings))
    expected_january = [(1, 10.0**power, 13 - power, 0.15) for power in range(1, 13)]
    assert_same_rows(
        outliers.select("month", "value", "removed_in", "clean_mean"),
        [*expected_january, (3, 0.4, 1, 0.7), (3, 1.0, 1, 0.7)],
    )


def test_network_levels_match_least_squares_fit(spark, data_dir):
    annual_means = select(
        data_dir, "SELECT location_id, year, avg_tmax FROM annual_values"
    )
    stations, years = (sorted({row[index] for row in annual_means}) for index in (0, 1))
    design_matrix = [
        [year == y for y in years] + [station == s for s in stations]
        for station, year, _ in annual_means
    ]
    zero_sum_constraint = [False] * len(years) + [True] * len(stations)
    solution, _, rank, _ = np.linalg.lstsq(
        np.array([*design_matrix, zero_sum_constraint], float),
        [r[2] for r in annual_means] + [0],
    )
    assert rank == len(solution)
    expected = [
        (year, sum(row[1] == year for row in annual_means), float(level))
        for year, level in zip(years, solution)
    ]
    assert_same_rows(climate.network_temperature_series(spark, data_dir), expected)


def test_network_levels_keep_only_years_connected_to_best_observed_year(
    spark, tmp_path
):
    annual_means = {
        1: {1900: 30.0, 1901: 31.0},
        2: {1901: 40.0},
        3: {2000: 10.0, 2001: 11.0},
        4: {2001: 15.0, 2002: 17.0},
    }
    readings = [
        make_reading(station, year, month, tmax_c=value, tmin_c=0.0)
        for station in annual_means
        for year, value in annual_means[station].items()
        for month in MONTHS
    ]
    levels = climate.network_temperature_series(spark, write_store(tmp_path, readings))
    assert_same_rows(levels, [(2000, 1, 12.0), (2001, 2, 13.0), (2002, 1, 15.0)])


def test_rain_quantiles_are_within_rank_error(spark, data_dir):
    groups = select(
        data_dir, "SELECT decade, season, list(rain_mm) FROM rain_readings GROUP BY ALL"
    )
    results = {
        (row.decade, row.season): row
        for row in climate.approx_rain_quantiles(spark, data_dir).collect()
    }
    assert len(results) == len(groups)
    for decade, season, values in groups:
        assert results[decade, season].n_values == len(values)
        for name, probability in QUANTILES.items():
            low, high = np.quantile(
                values,
                [probability - 0.002, probability + 0.002],
                method="inverted_cdf",
            )
            assert low <= results[decade, season][name] <= high


def test_feed_coverage_approximates_exact_counts(spark, data_dir):
    counts_sql = """
        SELECT coalesce(period, 'all'), count(DISTINCT station), count(DISTINCT (station, year, month))
        FROM (SELECT *, (year // 10 * 10) || 's' AS period FROM records) GROUP BY ROLLUP (period)
    """
    estimates = {
        period: counts
        for period, *counts in raw_files.approx_feed_coverage(spark, data_dir).collect()
    }
    assert estimates == {
        period: pytest.approx(exact, rel=0.03, abs=1)
        for period, *exact in select(data_dir, counts_sql)
    }
