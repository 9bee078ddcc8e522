"""Current versions and revision history of station-month records. Later files supersede earlier ones.

The number of files per station is unbounded, so versions are reduced map-side before the
shuffle. Lines are shuffled as raw text, which is smaller than their parsed form.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stationlake.functions import exact
from stationlake.functions.periods import month_index, year_and_month
from stationlake.operators import hot_keys, parsing
from stationlake.operators.shapes import filter_calendar_months, unpivot_metrics
from stationlake.schema import FILE_KEY, METRICS, METRICS_AND_FLAGS, MONTH_KEY
from stationlake.sources.scratch import checkpoint

RECORD_COLUMNS = (*MONTH_KEY, *METRICS_AND_FLAGS, "is_provisional", "dropped_at")

# A station is a hot key if its file count, or its line count in any one file, exceeds this.
HOT_KEY_THRESHOLD = 5000


def _version_order() -> Column:
    return struct("dropped_at", "line_no")


def latest_lines(data_lines: DataFrame, by: Sequence[str] = MONTH_KEY) -> DataFrame:
    """Deduplicate data lines, keeping the last line of the latest file in each group."""
    return hot_keys.top_n_per_group(
        data_lines, by, [desc("dropped_at"), desc("line_no")]
    ).drop("place")


def get_current_versions(lines: DataFrame) -> DataFrame:
    """Return the latest parsed record for each station-month."""
    return parsing.with_parsed_values(latest_lines(parsing.data_lines(lines)))


def merge_month_versions(lines: DataFrame) -> DataFrame:
    """Return the current version of each station-month with its number of data lines across all files."""
    latest = (
        parsing.get_distinct_data_lines(lines)
        .groupBy(*MONTH_KEY)
        .agg(
            max_by("line_text", _version_order()).alias("line_text"),
            F.max("dropped_at").alias("dropped_at"),
            count("*").alias("n_versions"),
        )
    )
    return parsing.with_parsed_values(latest).select(*RECORD_COLUMNS, "n_versions")


def newest_file_months(lines: DataFrame) -> DataFrame:
    """Return the records from each station's latest file that contains data.

    That file supersedes all others for the months it covers, so its records are a subset of the
    current versions, which are bounded at one per station-month.
    """
    latest_files = (
        lines.filter(parsing.is_data_line())
        .groupBy("station")
        .agg(F.max("dropped_at").alias("dropped_at"))
    )
    candidates, _ = hot_keys.bloom_split(lines, latest_files)
    latest_dropped_at = F.max("dropped_at").over(Window.partitionBy("station"))
    current = latest_lines(parsing.data_lines(candidates)).withColumn(
        "newest", latest_dropped_at
    )
    return parsing.with_parsed_values(current.filter("dropped_at = newest"))


def _detect_changes(data_lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one version per file that changes a record, numbered within each station-month and ``extra_keys``."""
    window = Window.partitionBy(*MONTH_KEY, *extra_keys).orderBy(
        "valid_from", "line_no"
    )

    def deduplicate_adjacent(
        df: DataFrame, column: str, offset_fn: Callable[[str], Column]
    ) -> DataFrame:
        df = df.withColumn("neighbour", offset_fn(column).over(window))
        return df.filter(f"NOT {column} <=> neighbour").drop("neighbour")

    last_in_file = deduplicate_adjacent(
        data_lines.withColumnRenamed("dropped_at", "valid_from"), "valid_from", lead
    )
    # Most lines are unchanged from the previous file, so drop them before parsing.
    parsed = parsing.with_parsed_values(
        deduplicate_adjacent(last_in_file, "line_text", lag)
    )
    changes = deduplicate_adjacent(
        parsed.withColumn("content", struct(*METRICS, "is_provisional")), "content", lag
    )
    version = row_number().over(window)
    valid_to = lead("valid_from").over(window)
    return changes.select(
        *MONTH_KEY,
        *extra_keys,
        version.alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        "content",
    )


def _detect_changes_in_slices(data_lines: DataFrame) -> DataFrame:
    """Run ``_detect_changes`` on skewed station-months that have too many lines for one task.

    The files are range-partitioned into evenly sized slices, and changes are detected per slice.
    The partial histories are then merged, which only requires comparing slice boundaries.
    """
    version_key = [*MONTH_KEY, "dropped_at"]
    partitioned = latest_lines(data_lines, version_key).repartitionByRange(*version_key)
    changes = checkpoint(
        _detect_changes(partitioned.withColumn("slice", spark_partition_id()), "slice")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(MONTH_KEY)} ORDER BY slice)"
    slice_offsets = (
        changes.groupBy(*MONTH_KEY, "slice")
        .agg(
            count("*").alias("n"),
            min_by(struct("content", "valid_from", "valid_to"), "version").alias(
                "opening"
            ),
            max_by("content", "version").alias("closing"),
        )
        .withColumn(
            "carried_over", expr(f"int(opening.content <=> lag(closing) {over_clause})")
        )
        .withColumn(
            "first_change",
            expr("if(carried_over = 1, opening.valid_to, opening.valid_from)"),
        )
        .selectExpr(
            *MONTH_KEY,
            "slice",
            "carried_over",
            f"sum(n - carried_over) {over_clause} - n AS offset",
            f"lead(first_change) IGNORE NULLS {over_clause} AS next_change",
        )
    )
    return (
        changes.join(slice_offsets, [*MONTH_KEY, "slice"])
        .filter("version > carried_over")
        .withColumns(
            {
                "version": expr("int(offset + version)"),
                "valid_to": coalesce("valid_to", "next_change"),
            }
        )
    )


def revision_history(lines: DataFrame, busy_from: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Build an SCD Type 2 history with one row per station-month version and its validity interval.

    A new version begins whenever a value or the provisional flag differs from the previous file.
    """
    hot_stations = (
        lines.groupBy(*FILE_KEY)
        .agg(count("*").alias("n_lines"))
        .groupBy("station")
        .agg(greatest(count("*"), F.max("n_lines")).alias("n"))
        .filter(col("n") > busy_from)
        .select("station")
    )
    hot_lines, regular_lines = map(
        parsing.data_lines, hot_keys.bloom_split(lines, hot_stations)
    )
    history = _detect_changes(regular_lines)
    if not hot_lines.isEmpty():
        history = history.unionByName(
            _detect_changes_in_slices(hot_lines).select(*history.columns)
        )
    return history.select(*MONTH_KEY, "version", "valid_from", "valid_to", "content.*")


def _prefilter_by_provisional_keys(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the small, recent subset of data lines sharing ``keys`` with a provisional line, plus any false positives."""
    provisional = parsing.data_lines(lines.filter(parsing.is_provisional()))
    candidates, _ = hot_keys.bloom_split(
        parsing.data_lines(lines), provisional.select(*keys)
    )
    return candidates


def provisional_effect(lines: DataFrame) -> DataFrame:
    """Compute annual aggregates with and without provisional months, for station-years that have any."""
    final_columns = {
        f"final_{metric}": expr(f"if(is_provisional, NULL, {metric})")
        for metric in ("tmax_c", "rain_mm")
    }
    current = parsing.with_parsed_values(
        latest_lines(_prefilter_by_provisional_keys(lines, ["station", "year"]))
    )
    return (
        filter_calendar_months(current)
        .withColumns(final_columns)
        .groupBy("station", "year")
        .agg(
            count("*").alias("n_months"),
            count_if("is_provisional").alias("n_provisional"),
            *exact.exact_sums("tmax_c", "rain_mm", *final_columns),
        )
        .filter("n_provisional > 0")
        .select(
            "station",
            "year",
            "n_months",
            "n_provisional",
            exact.rounded_mean("tmax_c").alias("avg_tmax"),
            exact.rounded_total("rain_mm").alias("total_rain"),
            exact.rounded_mean("final_tmax_c").alias("avg_tmax_final"),
            exact.rounded_total("final_rain_mm").alias("total_rain_final"),
        )
    )


def revision_sizes(lines: DataFrame) -> DataFrame:
    """Summarise, per metric, the differences between each month's first provisional value and its final value."""
    months = (
        _prefilter_by_provisional_keys(lines, MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            max_by("line_text", _version_order()).alias("line_text"),
            min_by("line_text", when(parsing.is_provisional(), _version_order())).alias(
                "provisional_text"
            ),
        )
    )
    finalised = parsing.with_parsed_values(
        months.filter(isnotnull("provisional_text") & ~parsing.is_provisional())
    )
    version_pairs = finalised.select(
        struct(*METRICS).alias("final"), col("provisional_text").alias("line_text")
    )
    changes = unpivot_metrics(
        parsing.with_parsed_values(version_pairs),
        [],
        lambda metric: {"change": col(f"final.{metric}") - col(metric)},
    )
    return (
        changes.filter("change IS NOT NULL")
        .groupBy("metric")
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("change") != 0).alias("n_changed"),
            avg("change").alias("mean_change"),
            avg(F.abs("change")).alias("mean_abs_change"),
            F.max(F.abs("change")).alias("max_abs_change"),
        )
    )


def detect_sensor_changes(lines: DataFrame) -> DataFrame:
    """Return each station's first month with an automatic sunshine sensor and its automatic-to-manual ratio.

    To avoid seasonal bias, the ratio uses only calendar months that have both kinds of reading.
    """
    is_automatic = parsing.get_raw_cell("sun_hours").endswith(parsing.AUTOMATIC_SENSOR)
    monthly_stats = (
        filter_calendar_months(get_current_versions(lines))
        .withColumns(
            {
                "automatic": when(is_automatic, col("sun_hours")),
                "manual": when(~is_automatic, col("sun_hours")),
            }
        )
        .groupBy("station", "month")
        .agg(
            F.min(when(isnotnull("automatic"), month_index())).alias("change"),
            count("manual").alias("n_manual"),
            count("automatic").alias("n_automatic"),
            avg("manual").alias("manual"),
            avg("automatic").alias("automatic"),
        )
    )
    return (
        monthly_stats.groupBy("station")
        .agg(
            F.min("change").alias("change"),
            F.sum("n_manual").alias("n_manual"),
            F.sum("n_automatic").alias("n_automatic"),
            expr("sum(manual) FILTER (WHERE n_automatic > 0)").alias("manual"),
            expr("sum(automatic) FILTER (WHERE n_manual > 0)").alias("automatic"),
        )
        .filter("n_manual > 0 AND n_automatic > 0")
        .select(
            "station",
            *year_and_month("change", "change"),
            "n_manual",
            "n_automatic",
            expr("if(round(manual, 12) = 0, NULL, automatic / manual)").alias("ratio"),
        )
    )
