"""Detection and correction of step changes in temperature series caused by site moves and new instruments.

Uses pairwise homogenisation, following Menne and Williams (2009). Neighbouring stations share weather
and warming trends, which cancel in their difference series, while a step change in either one remains.
A step is attributed to a station only if most of its comparisons show it at the same time and in the
same direction, so a neighbour's move is not misattributed to it. Periods with fewer than two reference
stations are left unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    lit,
    percentile,
    sign,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.functions.periods import month_index, year_and_month
from stationlake.operators import proximity, yearly_neighbours
from stationlake.operators.shapes import (
    aggregate_per_metric,
    repartition_by_station,
    filter_calendar_months,
    collect_monthly_arrays,
    repartition_for_parallelism,
)
from stationlake.schema import TEMPERATURES
from stationlake.sources.scratch import staged

# In each year, a station is compared with its nearest eligible neighbours, whose weather is most similar.
MAX_REFERENCES = 10
REFERENCE_RADIUS_KM = 100.0
MIN_SEGMENT_MONTHS = 24
# Smaller steps are within the normal drift between homogeneous neighbours.
MIN_STEP_C = 0.3

# Breakpoints up to this many months apart are treated as the same step.
_DATING_MONTHS = 9
# Critical squared t statistic: the best split of a homogeneous series exceeds it about 1% of the time.
_CRITICAL_SCORE = 14.0
# Clip each month to this many standard deviations to limit the effect of data entry errors.
_CLIP_SIGMAS = 3.0
# Noise floor for a difference series, since readings are rounded to tenths.
_MIN_NOISE_C = 0.05
# The median absolute difference of two independent normal values, in standard deviations.
_MEDIAN_DIFFERENCE = 0.954

_BREAKPOINT_TYPE = pa.struct({"month_index": pa.int32(), "shift": pa.float64()})
_COMPARISON_TYPE = pa.struct(
    {"since": pa.int32(), "until": pa.int32(), "cuts": pa.list_(_BREAKPOINT_TYPE)}
)
_COMPARISONS_SCHEMA = pa.schema(
    {
        "location_id": pa.int64(),
        "metric": pa.string(),
        "testimonies": pa.list_(_COMPARISON_TYPE),
    }
)


def _find_breakpoints(
    differences: np.ndarray, noise: float, offset: int = 0
) -> list[int]:
    """Find breakpoints by binary segmentation, splitting recursively at the strongest significant mean shift."""
    n = len(differences)
    left_sizes = np.arange(MIN_SEGMENT_MONTHS, n - MIN_SEGMENT_MONTHS + 1)
    if not len(left_sizes):
        return []
    z_scores = np.clip(
        (differences - np.median(differences)) / noise, -_CLIP_SIGMAS, _CLIP_SIGMAS
    )
    scores = (
        np.cumsum(z_scores - z_scores.mean())[left_sizes - 1] ** 2
        * n
        / (left_sizes * (n - left_sizes))
    )
    if not scores.max() > _CRITICAL_SCORE:
        return []
    split = int(left_sizes[scores.argmax()])
    left = differences[:split]
    right = differences[split:]
    return [
        *_find_breakpoints(left, noise, offset),
        offset + split,
        *_find_breakpoints(right, noise, offset + split),
    ]


def _analyse_differences(start_month: int, differences: np.ndarray) -> tuple:
    """Return the first and last testable months and the steps in a difference series spanning whole years."""
    valid_indices = np.flatnonzero(np.isfinite(differences))
    if len(valid_indices) < 2 * MIN_SEGMENT_MONTHS:
        return None, None, []
    # Remove the seasonal difference between sites. NaNs sort last, so each month's median is at half its valid count.
    by_month = np.sort(differences.reshape(-1, 12), axis=0)
    monthly_medians = by_month[np.isfinite(by_month).sum(axis=0) // 2, np.arange(12)]
    differences, months = (
        differences[valid_indices] - monthly_medians[valid_indices % 12],
        start_month + valid_indices,
    )
    noise = max(
        np.median(np.abs(np.diff(differences))) / _MEDIAN_DIFFERENCE, _MIN_NOISE_C
    )
    breakpoints = _find_breakpoints(differences, noise)
    shifts = (
        np.diff([np.median(segment) for segment in np.split(differences, breakpoints)])
        if breakpoints
        else []
    )
    steps = [
        {"month_index": months[index], "shift": float(shift)}
        for index, shift in zip(breakpoints, shifts)
    ]
    return months[MIN_SEGMENT_MONTHS], months[-MIN_SEGMENT_MONTHS], steps


def _compare_block(summoned: pa.Table, records: pa.Table) -> pa.Table:
    """Compare each station in a block with its references over their overlapping years.

    ``summoned`` lists the reference ids per station and metric; ``records`` holds the monthly series.
    """
    index_by_id = {
        location_id: index
        for index, location_id in enumerate(records["location_id"].to_pylist())
    }
    starts = records["first"].to_pylist()
    ends = records["last"].to_pylist()
    series = {metric: records[metric].to_numpy() for metric in TEMPERATURES}

    def compare_pair(metric: str, *pair: int) -> tuple:
        start = max(starts[index] for index in pair)
        end = min(ends[index] for index in pair)
        target, reference = (
            series[metric][index][start - starts[index] : end - starts[index] + 1]
            for index in pair
        )
        return _analyse_differences(start, target - reference)

    rows = summoned.to_pylist()
    for row in rows:
        row["testimonies"] = [
            compare_pair(row["metric"], index_by_id[row["location_id"]], index_by_id[i])
            for i in row["witnesses"]
        ]
    return pa.Table.from_pylist(rows, _COMPARISONS_SCHEMA)


def _select_references(
    months: DataFrame, locations: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Return the reference ids (``witnesses``) per station and metric: those among its ``k`` nearest in any year.

    A station is eligible in a year only if it has data for that year and a full segment on both sides of its start.
    New, closed and non-reporting stations therefore never displace a reference that could detect a step.
    """
    series_window = Window.partitionBy("location_id", "metric")
    n_prior_months = F.sum("n").over(series_window.orderBy("year")) - col("n")
    eligible = staged(
        aggregate_per_metric(
            months,
            ["location_id", "year"],
            lambda metric: {"n": count(metric)},
            TEMPERATURES,
        )
        .withColumns(
            {
                "before": n_prior_months,
                "after": F.sum("n").over(series_window) - n_prior_months,
            }
        )
        .where(
            f"n > 0 AND before >= {MIN_SEGMENT_MONTHS} AND after >= {MIN_SEGMENT_MONTHS}"
        )
        .select("location_id", "metric", "year")
        .join(proximity.placed(locations), "location_id")
    )
    nearest = yearly_neighbours.find_nearest_in_any_year(
        eligible, k, radius_km, on=["metric"]
    )
    return nearest.withColumnRenamed("neighbour_ids", "witnesses")


def temperature_months(readings: DataFrame) -> DataFrame:
    """Return calendar-month readings with at least one temperature, partitioned by station."""
    months = filter_calendar_months(readings).dropna(how="all", subset=TEMPERATURES)
    return repartition_by_station(
        months.select("location_id", "year", "month", *TEMPERATURES)
    )


def compare_with_references(
    months: DataFrame,
    locations: DataFrame,
    k: int = MAX_REFERENCES,
    radius_km: float = REFERENCE_RADIUS_KM,
) -> DataFrame:
    """Return the reference comparisons (``testimonies``) for each station and metric in ``temperature_months``.

    Nearby stations share most of their references, so each series is shuffled once per block that needs it.
    """
    downcast = months.withColumns(
        {metric: col(metric).cast("float") for metric in TEMPERATURES}
    )
    blocks = proximity.assign_z_order_blocks(
        proximity.placed(locations).dropDuplicates(["location_id"])
    )
    references = staged(
        _select_references(months, locations, k, radius_km).join(blocks, "location_id")
    )
    required_ids = references.selectExpr(
        "block AS bound_for",
        "explode(array_append(witnesses, location_id)) AS location_id",
    )
    series = required_ids.distinct().join(
        collect_monthly_arrays(downcast, TEMPERATURES).hint("merge"), "location_id"
    )
    return (
        repartition_for_parallelism(references, "block")
        .groupBy("block")
        .cogroup(repartition_for_parallelism(series, "bound_for").groupBy("bound_for"))
        .applyInArrow(_compare_block, from_arrow_schema(_COMPARISONS_SCHEMA))
    )


def _count_references(comparisons_column: str, month: Column) -> Column:
    return array_size(
        F.filter(comparisons_column, lambda span: month.between(span.since, span.until))
    )


def find_steps(comparisons: DataFrame) -> DataFrame:
    """Return the steps confirmed by ``compare_with_references``, with metric, first month, size and support."""
    same_direction = Window.partitionBy("location_id", "metric", sign("shift")).orderBy(
        "month_index"
    )
    agreement_window = same_direction.rangeBetween(-_DATING_MONTHS, _DATING_MONTHS)
    suppression_window = same_direction.rangeBetween(
        -2 * _DATING_MONTHS, 2 * _DATING_MONTHS
    )
    support = struct("n_agreeing", "month_index")
    return (
        comparisons.select("location_id", "metric", inline(flatten("testimonies.cuts")))
        .withColumns(
            {
                "n_agreeing": count("*").over(agreement_window),
                "dated": percentile("month_index", 0.5)
                .over(agreement_window)
                .cast("int"),
                "size": F.round(percentile("shift", 0.5).over(agreement_window), 2),
            }
        )
        .withColumn("is_best", support == F.max(support).over(suppression_window))
        .where(f"is_best AND n_agreeing >= 2 AND abs(size) >= {MIN_STEP_C}")
        .join(comparisons.hint("merge"), ["location_id", "metric"])
        .withColumn("n_witnesses", _count_references("testimonies", col("dated")))
        .where("2 * n_agreeing > n_witnesses")
        .select(
            "location_id",
            "metric",
            *year_and_month("dated", "break"),
            col("size").alias("shift"),
            "n_agreeing",
            "n_witnesses",
        )
        .distinct()
    )


def remove_steps(months: DataFrame, steps: DataFrame) -> DataFrame:
    """Extend ``temperature_months`` with values adjusted to the station's current site and instruments."""
    step = struct("metric", month_index("break_year", "break_month"), "shift")
    steps_by_station = steps.groupBy("location_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )

    def compute_adjustment(metric: str) -> Column:
        later_steps = F.filter(
            "steps",
            lambda step: (step.metric == metric) & (step.month_index > month_index()),
        )
        return coalesce(
            aggregate(later_steps.shift, lit(0.0), lambda total, shift: total + shift),
            lit(0.0),
        )

    return (
        months.join(steps_by_station, "location_id", "left")
        .withColumns(
            {
                "tmax_adjustment": compute_adjustment("tmax_c"),
                "tmin_adjustment": compute_adjustment("tmin_c"),
            }
        )
        .drop("steps")
        .selectExpr(
            "*",
            "tmax_c + tmax_adjustment AS tmax_homogenised",
            "tmin_c + tmin_adjustment AS tmin_homogenised",
        )
    )


def mark_tested(months: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Add ``tmax_tested`` and ``tmin_tested``: whether at least two references could detect a step in the month."""
    spans = expr(
        "transform(testimonies, t -> named_struct('since', t.since, 'until', t.until))"
    )
    names = {metric: f"{metric.removesuffix('_c')}_tested" for metric in TEMPERATURES}
    spans_by_station = comparisons.groupBy("location_id").agg(
        *(
            flatten(collect_list(when(col("metric") == m, spans))).alias(name)
            for m, name in names.items()
        )
    )
    tested_flags = {
        name: coalesce(_count_references(name, month_index()), lit(0)) >= 2
        for name in names.values()
    }
    return months.join(spans_by_station, "location_id", "left").withColumns(
        tested_flags
    )
