"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
)

from stationlake.functions.periods import is_calendar_month
from stationlake.schema import METRICS


def filter_calendar_months(df: DataFrame) -> DataFrame:
    """Keep rows whose month is between 1 and 12."""
    return df.filter(is_calendar_month())


def filter_valid_rain_months(readings: DataFrame) -> DataFrame:
    """Keep calendar months with valid rainfall; observers enter -99.9 as a missing-value sentinel."""
    return filter_calendar_months(readings).filter("rain_mm >= 0")


def repartition_by_station(readings: DataFrame) -> DataFrame:
    """Repartition by station so that downstream per-station aggregations and windows avoid further shuffles."""
    return readings.repartition("location_id")


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, compute-heavy data into too few tasks."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def aggregate_complete_years(
    readings: DataFrame, required_metrics: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each station-year in which ``required_metrics`` are non-null for all twelve months."""
    return (
        filter_calendar_months(readings)
        .filter(" AND ".join(f"{metric} IS NOT NULL" for metric in required_metrics))
        .groupBy("location_id", "year")
        .agg(count("*").alias("n_months"), *aggregates)
        .filter("n_months = 12")
        .drop("n_months")
    )


def calendar_month_array(agg_expr: str) -> Column:
    """Evaluate a SQL aggregate for each calendar month and return an array ordered from January."""
    return expr(
        f"array({', '.join(f'{agg_expr} FILTER (WHERE month = {month})' for month in range(1, 13))})"
    )


def collect_monthly_arrays(months: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collect each of ``columns`` into one array per station, with nulls for missing months.

    The arrays cover whole years, from month index ``first`` to ``last``; ``n_months`` counts the input rows.
    """
    previous_year = lag("year").over(Window.partitionBy("location_id").orderBy("year"))
    return (
        months.groupBy("location_id", "year")
        .agg(
            count("*").alias("n_months"),
            *(calendar_month_array(f"max({name})").alias(name) for name in columns),
        )
        .withColumn("years_skipped", coalesce(col("year") - previous_year - 1, lit(0)))
        .withColumns(
            {
                name: expr(f"concat(array_repeat(NULL, 12 * years_skipped), {name})")
                for name in columns
            }
        )
        .groupBy("location_id")
        .agg(
            F.sum("n_months").alias("n_months"),
            expr("min(year) * 12").alias("first"),
            expr("max(year) * 12 + 11").alias("last"),
            *(
                expr(
                    f"flatten(sort_array(collect_list(struct(year, {name}))).{name})"
                ).alias(name)
                for name in columns
            ),
        )
    )


def unpivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    build_fields: Callable[[str], dict[str, Column]],
    metrics: Iterable[str] = METRICS,
) -> DataFrame:
    """Unpivot each row into one row per metric, with the keys, ``metric`` and the columns from ``build_fields``."""
    structs = (
        struct(
            lit(metric).alias("metric"),
            *(field.alias(name) for name, field in build_fields(metric).items()),
        )
        for metric in metrics
    )
    return df.select(*keys, inline(array(*structs)))


def aggregate_per_metric(
    df: DataFrame,
    keys: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Group by the keys and the metric, unpivoting after the shuffle instead of before it."""
    aggs_by_metric = {metric: build_aggregates(metric) for metric in metrics}
    wide_df = df.groupBy(*keys).agg(
        *(
            column.alias(f"{metric}_{name}")
            for metric in metrics
            for name, column in aggs_by_metric[metric].items()
        )
    )
    return unpivot_metrics(
        wide_df,
        keys,
        lambda metric: {
            name: col(f"{metric}_{name}") for name in aggs_by_metric[metric]
        },
        metrics,
    )


def with_position(small_df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a 1-based ``position`` in ascending order. Only for bounded results, such as one row per season."""
    ranked = sort_array(
        collect_list(struct(*sort_cols, struct(*small_df.columns).alias("row")))
    )
    return (
        small_df.agg(ranked.alias("ranked"))
        .select(posexplode("ranked.row").alias("offset", "row"))
        .select((col("offset") + 1).alias("position"), "row.*")
    )


def top_n(df: DataFrame, n: int, *sort_cols: Column | str) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with ``position``. Each task keeps only its local top ``n``."""
    return with_position(df.orderBy(*sort_cols).limit(n), *sort_cols)
