import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window

from stationlake.functions import exact


def as_printed(value):
    return Fraction(repr(value))


def round_to_one_decimal(value):
    return math.copysign(math.floor(abs(value) * 10 + Fraction(1, 2)), value) / 10


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    edge_cases = [
        [0.7] * 97,
        [-0.2, -0.3],
        [0.05],
        [-0.05],
        [0.1] * 10_000 + [0.0] * 10_001,
        [0.25, 0.25 - 1e-15],
        [0.1, 0.2, 0.30000000000000004, 0.2],
        [1e12 + 0.1, -1e12, 0.2],
        [1e17, 0.3, -1e17],
        [0.0, 1e-20],
        [0.0012345678901234567] * 97,
        [10.0],
        [10.0, 10.0, 10.0, 10.000000000000002],
        [10.0, 10.0, 10.0, 10.0, 9.999999999999998],
    ]
    random_cases = [
        [round(rng.uniform(-3, 3), decimals) for _ in range(rng.choice((1, 2, 4, 20)))]
        for decimals in (1, 1, 2, 3, 12)
        for _ in range(300)
    ]
    return edge_cases + random_cases


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (group_id, value)
        for group_id, group in enumerate(groups)
        for value in (*group, None)
    ]
    return spark.createDataFrame(rows, "number int, value double").repartition(5)


def test_totals_and_means_round_half_away_from_zero(values, groups):
    sums_df = values.groupBy("number").agg(exact.exact_sum("value"))
    result_df = sums_df.select(
        "number",
        exact.rounded_total("value"),
        exact.rounded_mean("value"),
        exact.mean("value"),
    )
    for group_id, total, rounded_mean, mean in result_df.collect():
        expected_total = sum(map(as_printed, groups[group_id]))
        expected_mean = expected_total / len(groups[group_id])
        assert (total, rounded_mean) == (
            round_to_one_decimal(expected_total),
            round_to_one_decimal(expected_mean),
        )
        assert mean == pytest.approx(float(expected_mean), abs=1e-14)


def test_deviation_sign_is_exact(values, groups):
    means = [sum(map(as_printed, group)) / len(group) for group in groups]
    with_totals_df = values.dropna().withColumn(
        "total", exact.exact_sum("value", over=Window.partitionBy("number"))
    )
    for group_id, value, deviation in with_totals_df.select(
        "number", "value", exact.deviation("value", "total")
    ).collect():
        expected = as_printed(value) - means[group_id]
        assert (deviation > 0, deviation < 0) == (expected > 0, expected < 0)


def test_sums_sort_by_exact_value(values, groups):
    sums_df = (
        values.groupBy("number")
        .agg(exact.exact_sum("value"))
        .orderBy(exact.sort_key("value"))
    )
    totals = [sum(map(as_printed, groups[row.number])) for row in sums_df.collect()]
    assert totals == sorted(totals)


def test_means_sort_by_exact_value_and_preserve_ties(values, groups):
    sums_df = (
        values.groupBy("number")
        .agg(exact.exact_sum("value"))
        .orderBy(exact.mean_sort_key("value"), "number")
    )
    means = [
        (sum(map(as_printed, groups[row.number])) / len(groups[row.number]), row.number)
        for row in sums_df.collect()
    ]
    assert means == sorted(means)


def test_all_null_group_has_null_total_and_mean(values):
    null_sum_df = values.filter("value IS NULL").agg(exact.exact_sum("value"))
    result_df = null_sum_df.select(
        exact.rounded_total("value"), exact.rounded_mean("value"), exact.mean("value")
    )
    assert tuple(result_df.first()) == (None, None, None)


@pytest.mark.parametrize("size", [1e30, 1e300, 4e307])
def test_aggregates_preserve_magnitude_of_extreme_values(spark, size):
    sums_df = spark.createDataFrame([(size,), (3 * size,)], "value double").agg(
        exact.exact_sum("value")
    )
    result_df = sums_df.select(
        exact.rounded_total("value"), exact.rounded_mean("value"), exact.mean("value")
    )
    assert tuple(result_df.first()) == pytest.approx((4 * size, 2 * size, 2 * size))
    assert sums_df.select(exact.mean_sort_key("value")).first()[0][0] > size
