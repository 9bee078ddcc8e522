"""Tests that physical plans contain the optimisations the jobs need to scale."""

import re
from dataclasses import replace

import pytest

from stationlake.operators import (
    chart_series,
    commands,
    parsing,
    places,
    proximity,
    rainfall,
    reports,
    versions,
)
from stationlake.plans import catalog
from stationlake.schema import SCHEMAS
from stationlake.sources.store import open_readings, read_readings, read_store
from stationlake.sources.tables import read_station_lines, read_table
from tests.compare import get_query_plan

# Joining the store's large tables takes two shuffles; all per-station processing needs only one more.
PER_STATION_JOBS = (
    "clip_outlier_months",
    "dry_spells",
    "extreme_months_by_station",
    "measured_only_means",
    "metric_coverage",
    "rain_return_levels",
    "rainfall_against_normal",
    "record_breaking_months",
    "record_gaps",
    "robust_warming_trend",
    "rolling_annual_rainfall",
    "season_series",
    "sunny_vs_cloudy_by_station",
    "warming_acceleration",
    "warming_first_to_last_decade",
)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_plan_operators(df):
    """Return the physical plan's operator names in execution order."""
    return [
        line.split()[1]
        for line in get_query_plan(df).splitlines()
        if line.startswith("(")
    ]


@pytest.mark.parametrize("job", PER_STATION_JOBS)
def test_per_station_processing_adds_one_shuffle(spark, sample_dir, job):
    operators = get_plan_operators(catalog.discover_jobs()[job](spark, sample_dir))
    assert operators.count("Exchange") == 3
    assert operators.count("BroadcastExchange") == 1
    assert "BatchEvalPython" not in operators


def test_chart_series_scan_readings_once(spark, sample_dir):
    operators = get_plan_operators(
        chart_series.points_by_station(read_readings(spark, sample_dir))
    )
    assert operators.count("Scan") == operators.count("Exchange") == 3


def test_report_prunes_columns_and_pushes_down_year_filter(spark, sample_dir):
    plan = get_query_plan(reports.rain_in_year(read_readings(spark, sample_dir), 2001))
    assert "ReadSchema: struct<metric_id:bigint,rain_mm:double>" in plan
    assert "EqualTo(year,2001)" in plan


@pytest.mark.parametrize("report", [reports.decade_means, rainfall.dry_spells])
def test_hot_metric_id_triggers_adaptive_skew_join(spark, sample_dir, settings, report):
    settings(
        {
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    store = read_store(spark, sample_dir)
    skewed_id_expr = f"if(observation_id % 3 = 0, {store.weather_metrics.first().metric_id}, metric_id) AS metric_id"
    observations_df = store.observations.repartition(4).selectExpr(
        "location_id", "date_id", skewed_id_expr
    )
    result_df = report(replace(store, observations=observations_df).readings())
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_parsing_uses_no_python_udfs(spark, sample_dir):
    operators = get_plan_operators(
        parsing.records(read_station_lines(spark, sample_dir))
    )
    assert operators.count("Exchange") == 1
    assert not [
        op for op in operators if "Python" in op or "Arrow" in op or "Pandas" in op
    ]


def test_versions_are_deduplicated_map_side_before_shuffle(spark, sample_dir):
    operators = get_plan_operators(
        versions.get_current_versions(read_station_lines(spark, sample_dir))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "operator",
    [
        versions.newest_file_months,
        versions.provisional_effect,
        versions.revision_sizes,
        versions.revision_history,
    ],
)
def test_raw_lines_are_partitioned_by_station_year_and_month(
    spark, sample_dir, operator
):
    plan = get_query_plan(operator(read_station_lines(spark, sample_dir)))
    first_shuffle = next(
        line
        for line in plan.splitlines()
        if line.startswith("Arguments: hashpartitioning")
    )
    assert all(key in first_shuffle for key in ("station", "year", "month"))


def test_top_n_ranking_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_plan_operators(
        reports.hottest(read_readings(spark, sample_dir))
    )


def test_name_and_position_matching_use_equi_joins(spark, sample_dir):
    locations_df = read_table(spark, sample_dir, "locations")
    stations_df = proximity.placed(locations_df)
    for matched_df in (
        places.match_hints(locations_df.selectExpr("name AS hint"), locations_df),
        proximity.find_nearest_neighbours(stations_df, 5, 100.0),
        proximity.find_pairs_within(stations_df, stations_df, 25.0),
    ):
        assert not {
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BroadcastExchange",
        } & set(get_plan_operators(matched_df))


def test_not_null_filter_is_pushed_down(spark, sample_dir):
    assert "IsNotNull(rain_mm)" in get_query_plan(
        chart_series.monthly_rainfall(read_readings(spark, sample_dir))
    )


def test_single_station_id_filters_are_pushed_down(spark, sample_dir):
    store = read_store(spark, sample_dir)
    plan = get_query_plan(
        store.of_station(store.observations.first().location_id).readings()
    )
    assert "GreaterThanOrEqual(metric_id" in plan and "EqualTo(location_id" in plan


@pytest.mark.parametrize("request_text", ["weather in haven", "rainfall trend 2001"])
def test_single_request_filters_metrics_before_shuffle(spark, sample_dir, request_text):
    commands_df = spark.createDataFrame([(1, request_text)], SCHEMAS["report_commands"])
    (report_df,) = commands.build_reports(
        commands.route_commands(commands_df), read_store(spark, sample_dir)
    ).values()
    plan = get_query_plan(report_df)
    pre_shuffle_plan = re.search(
        r"(?s)weather_metrics\.parquet.*?hashpartitioning\(metric_id", plan
    )[0]
    assert "filter_word" in pre_shuffle_plan and "InMemoryRelation" not in plan


def test_standard_reports_do_not_cache_or_rejoin_store(spark, sample_dir):
    for report_df in reports.build_standard_reports(
        spark, open_readings(spark, sample_dir)
    ).values():
        assert not re.search(
            "InMemoryRelation|weather_metrics", get_query_plan(report_df)
        )
