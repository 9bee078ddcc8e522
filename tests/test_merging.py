"""Tests for merge scan volume and handling of key constraint violations. All rows are synthetic."""

import pytest

from stationlake.operators import ids, merging, versions
from stationlake.plans import store
from stationlake.sources.store import read_store
from stationlake.sources.tables import read_station_lines
from tests.builders import (
    timestamp_at_day,
    make_reading,
    make_station_lines,
    make_store_tables,
    write_tables,
)
from tests.compare import assert_same_rows, count_input_rows

N_READINGS = 50_000


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write a large store of monthly readings and one small incoming file."""
    readings = [
        make_reading(n // 500, 1900 + n % 500 // 12, n % 500 % 12 + 1, rain_mm=1.0)
        for n in range(N_READINGS)
    ]
    lines = make_station_lines("Station 1", 0, "1900 1 2 0 0 0 0", "1900 3 2 0 0 0 0")
    return write_tables(
        tmp_path_factory.mktemp("large"),
        **make_store_tables(readings),
        station_lines=lines,
    )


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    """Write stations that each have five stored months and a data integrity issue.

    Their incoming files repeat February, omit March and update April.
    """
    tables = make_store_tables(
        [
            make_reading(i, 2000, month, rain_mm=1.0)
            for i in range(1, 8)
            for month in range(1, 6)
        ]
    )
    observations = tables["observations"]
    metrics = tables["weather_metrics"]
    march_indices = {i: 5 * i - 3 for i in range(1, 8)}
    observations += [
        observations[march_indices[1]],
        (90, None, 1, metrics[0][0]),
        (91, 1, None, metrics[0][0]),
    ]
    metrics.append(metrics[march_indices[2]])
    observations[march_indices[3]] = (*observations[march_indices[3]][:3], None)
    tables["locations"][6] = (7, None)
    tables["locations"] += [(4, "Station 4"), (5, "Second name"), (8, "Station 6")]
    texts = ("2000 2 --- --- --- 1 ---", None, "", "2000 4 --- --- --- 20 ---")
    lines = [
        row
        for name in (None, *(f"Station {i}" for i in range(1, 7)))
        for row in make_station_lines(name, 0, *texts)
    ]
    lines += make_station_lines("Second name", 0, "2000 6 --- --- --- 300 ---")
    lines += [
        ("Undated", None, 1, texts[0]),
        ("Unnumbered", timestamp_at_day(0), None, texts[0]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("broken"), **tables, station_lines=lines * 2
    )


def test_reload_joins_only_replaced_ranges(spark, large_dir):
    n_rows = count_input_rows(
        spark, lambda: store.reload_from_newest_file(spark, large_dir).collect()
    )
    # Both large tables are scanned for the join, id allocation, copy and summary; one is also scanned for shared values.
    assert 0 < n_rows < 9.5 * N_READINGS


def test_reload_handles_null_and_duplicate_keys(spark, broken_dir, output):
    summaries_df = store.reload_from_newest_file(spark, broken_dir, output=output)
    expected = [
        ("Station 1", 2, 0, 2, 4, 23.0),
        ("Station 2", 2, 0, 2, 4, 23.0),
        ("Station 3", 2, 0, 0, 4, 23.0),
        ("Station 4", 6, 0, 1, 7, 83.0),
        ("Station 5", 2, 0, 2, 4, 322.0),
        ("Second name", 0, 1, 2, 4, 322.0),
        ("Station 6", 2, 0, 1, 4, 23.0),
        ("Station 6", 1, 0, 0, 1, 20.0),
        ("Unnumbered", 0, 1, 0, 1, 1.0),
    ]
    assert_same_rows(summaries_df.drop("dropped_at"), expected)
    remaining_march_df = (
        read_store(spark, output).dated_observations().filter("month = 3")
    )
    assert_same_rows(remaining_march_df.select("location_id"), [(3,), (7,)])


def test_upsert_scans_joined_months_only_twice(spark, large_dir):
    months_df = versions.get_current_versions(read_station_lines(spark, large_dir))
    target_store = read_store(spark, large_dir)
    n_rows = count_input_rows(
        spark,
        lambda: merging.months_with_actions(
            merging.plan_merge(target_store, months_df)
        ).collect(),
    )
    # Both large tables are scanned for the join and id allocation. Joined months are read for the changes and the result.
    assert 0 < n_rows < 6.5 * N_READINGS


def test_upsert_handles_null_and_duplicate_keys(spark, broken_dir):
    months_df = store.upsert_files_into_store(spark, broken_dir)
    counts_df = (
        months_df.groupBy("station")
        .pivot("action", ["kept", "unchanged", "updated", "inserted"])
        .count()
    )
    expected = [
        ("Station 1", 4, 1, 1, 0),
        ("Station 2", 4, 1, 1, 0),
        ("Station 3", 2, 1, 1, 0),
        ("Station 4", 6, 2, 4, 0),
        ("Station 5", 3, 1, 1, 0),
        ("Second name", 5, 0, 0, 1),
        ("Station 6", 3, 1, 2, 0),
        (None, 5, 0, 0, 0),
        ("Undated", 0, 0, 0, 1),
        ("Unnumbered", 0, 0, 0, 1),
    ]
    assert_same_rows(counts_df.fillna(0), expected)


def test_id_allocation_does_not_scan_metric_values(spark, large_dir):
    tables = list(read_store(spark, large_dir).tables().values())
    assert (
        count_input_rows(
            spark,
            lambda: ids.free_id_bases(tables, ["location_id", "date_id", "metric_id"]),
        )
        == N_READINGS
    )


@pytest.mark.parametrize(
    ("listed", "referred_to", "base"),
    [([5, 9], [5], 9), ([5], [9, 9, None], 9), ([None, 7], [], 7), ([-3], [None], 0)],
)
def test_new_ids_start_above_unreferenced_and_dangling_ids(
    spark, listed, referred_to, base
):
    tables = [
        spark.createDataFrame([(i,) for i in used_ids], "id bigint")
        for used_ids in (listed, referred_to)
    ]
    assert ids.free_id_bases(tables, ["id"]) == {"id": base}


def test_withdrawn_observations_requires_replacing_merge(spark, empty_dir):
    months_df = versions.get_current_versions(read_station_lines(spark, empty_dir))
    merge_plan = merging.plan_merge(read_store(spark, empty_dir), months_df)
    with pytest.raises(ValueError, match="replacing"):
        merging.withdrawn_observations(merge_plan)
