"""Tests that job results stay correct when the input is skewed by station, file, month or position."""

import random

import pytest

from stationlake.operators import (
    hot_keys,
    network_series,
    proximity,
    versions,
    yearly_neighbours,
)
from stationlake.operators.components import connected_components
from stationlake.plans import catalog, spatial
from stationlake.sources.tables import read_station_lines, read_table
from tests.builders import (
    MONTHS,
    make_reading,
    make_station_lines,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql


def assert_job_equals_sql(spark, data_dir, job):
    assert_same_rows(
        catalog.discover_jobs()[job](spark, data_dir),
        run_sql(data_dir, catalog.get_job_sql(job)),
    )


def make_location_rows(positions):
    """Build ``locations`` rows for the positions, with ids randomised to be independent of input order."""
    location_ids = random.Random(4).sample(range(len(positions)), len(positions))
    return [
        (i, str(i), float(lat), (lon + 180.0) % 360 - 180, 0.0)
        for i, (lat, lon) in zip(location_ids, positions)
    ]


def test_find_duplicates_aggregates_across_salt_buckets(spark):
    df = spark.range(5, 9000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    assert_same_rows(
        hot_keys.find_duplicates(df, ["key"], "id"),
        [(-1, row_id, 6, 2998) for row_id in range(6, 9000, 3)],
    )


@pytest.mark.parametrize(
    "job",
    [
        "provisional_effect_on_years",
        "provisional_revision_size",
        "reload_from_newest_file",
    ],
)
def test_saturated_key_filter_does_not_change_results(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(hot_keys, "FILTER_WORDS", 1)
    assert_job_equals_sql(spark, awkward_dir, job)


def test_skewed_station_revision_history_is_merged_across_partitions(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    lines = make_station_lines("Quiet", 0, "2026 1 1 0 0 0 0") + make_station_lines(
        "Quiet", 1, "2026 1 2 0 0 0 0"
    )
    for minute in rng.sample(range(5000), 400):
        volatile_tmax = rng.choice(("1", "1.0*", "2", "---"))
        stable_tmax = rng.choice("1" * 40 + "2")
        lines += (
            make_station_lines(
                "Busy",
                minute / 1440,
                f"2026 1 {volatile_tmax} 0 0 0 0",
                f"2026 2 {stable_tmax} 0 0 0 0",
            )
            * 2
        )
    data_dir = write_tables(tmp_path, station_lines=lines)
    history_df = versions.revision_history(
        read_station_lines(spark, data_dir), busy_from=10
    )
    assert_same_rows(
        history_df, run_sql(data_dir, catalog.get_job_sql("month_revision_history"))
    )


@pytest.mark.parametrize(
    "job",
    ["find_redelivered_files", "summarise_station_files", "month_revision_history"],
)
def test_handles_files_spanning_multiple_blocks(spark, tmp_path, job):
    data = [f"{2000 + i % 7} 1 {i} 0 0 0 0" for i in range(9000)]
    swapped_blocks = [*data[4096:8192], *data[:4096], *data[8192:]]
    files = [data, ["a note"] * 777 + data, swapped_blocks, data[:-1]]
    lines = [
        row
        for delivery_day, texts in enumerate(files)
        for row in make_station_lines("A", delivery_day, *texts)
    ]
    assert_job_equals_sql(
        spark, write_tables(tmp_path, station_lines=lines + lines[:1] * 9000), job
    )


def test_robust_trend_uses_all_pairs_across_blocks(spark, tmp_path):
    rng = random.Random(6)
    years = rng.sample(range(1000, 2000), 600)
    readings = [
        make_reading(1, y, m, tmax_c=rng.randrange(30) / 10, tmin_c=0.0)
        for y in years
        for m in MONTHS
    ]
    assert_job_equals_sql(
        spark, write_store(tmp_path, readings), "robust_warming_trend"
    )


def test_network_series_handles_station_spanning_full_year_range(spark):
    months_df = spark.range(120_000).selectExpr(
        "int(id div 12) AS year", "int(id % 12 + 1) AS month"
    )
    readings_df = (
        months_df.selectExpr("*", "explode(array(0L, 1L, 2L)) AS location_id")
        .filter("location_id = 0 OR year div 100 = 18 + location_id")
        .selectExpr(
            "*", "double(year % 7 + 10 * location_id) AS tmax_c", "0D AS tmin_c"
        )
    )
    expected = [
        (year, 1 + (1900 <= year < 2100), year % 7 + 10.0) for year in range(10_000)
    ]
    assert_same_rows(network_series.fit_year_levels(readings_df), expected)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed locations: identical positions, clusters about 2 km apart, a long chain, polar and sparse points."""
    rng = random.Random(7)

    def make_cluster(lat, lon, spread, n):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(n)
        ]

    positions = (
        [(50.0, 10.0)] * 400
        + make_cluster(50, 10, 0.00002, 60)
        + make_cluster(50, 10, 1.5, 200)
        + make_cluster(0, 0, 60, 100)
    )
    positions += [
        point
        for step in range(8)
        for point in make_cluster(20 + step * (0.0205 + step / 6000), 30, 0.002, 40)
    ]
    positions += [(0.0, 179 + 0.0179 * step) for step in range(120)]
    positions += [(rng.uniform(89.95, 90), rng.uniform(-180, 180)) for _ in range(40)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), locations=make_location_rows(positions)
    )


@pytest.mark.parametrize("job", ["nearest_stations", "link_resited_stations"])
def test_spatial_grid_join_matches_brute_force(spark, crowded_dir, job):
    assert_job_equals_sql(spark, crowded_dir, job)


def test_splitting_skewed_cells_preserves_all_pairs(spark, crowded_dir):
    stations_df = proximity.placed(
        read_table(spark, crowded_dir, "locations").filter("latitude != 50")
    )
    skewed_cells_df = proximity.find_skewed_cells(stations_df, 3.0, block_size=16)
    assert not skewed_cells_df.isEmpty()
    pairs_df = proximity.find_pairs_within(
        stations_df, stations_df, 3.0, crowded=skewed_cells_df
    ).filter("location_id != other_location_id")
    reference_sql = catalog.prepend_ctes(
        "SELECT d.* FROM distances d JOIN locations a USING (location_id) JOIN locations b "
        "ON b.location_id = d.neighbour_id WHERE distance_km <= 3 AND 50 NOT IN (a.latitude, b.latitude)"
    )
    assert_same_rows(
        pairs_df.select("location_id", "other_location_id", "distance_km"),
        run_sql(crowded_dir, reference_sql),
    )


def test_multi_year_neighbour_search_matches_per_year_search(spark, crowded_dir):
    stations_df = (
        proximity.placed(read_table(spark, crowded_dir, "locations"))
        .selectExpr(
            "*",
            "explode(map(0, 200, 1919, 40, 1920, 9, 1950, 2, 1983, 1)) AS (year, one_in)",
        )
        .selectExpr("*", "explode(array('a', 'b')) AS metric")
        .filter("pmod(xxhash64(location_id, year, metric), one_in) = 0")
    )
    result_df = yearly_neighbours.find_nearest_in_any_year(
        stations_df, 3, 100.0, on=["metric"], block_size=50
    )
    expected_df = proximity.find_nearest_neighbours(
        stations_df, 3, 100.0, on=["metric", "year"]
    )
    assert_same_rows(
        result_df.selectExpr("location_id", "metric", "explode(neighbour_ids)"),
        expected_df.select("location_id", "metric", "neighbour_id").distinct(),
    )


def test_finds_eligible_neighbour_despite_closer_ineligible_stations(spark, tmp_path):
    rng = random.Random(9)
    # Three old stations; one has 30 and one has 300 recent stations closer to it than the other old ones.
    positions = (
        [(50.0, 10.0), (50.1, 10.0), (50.3, 10.0)]
        + [(50.0, 10.001)] * 30
        + [(50.3, 10.001)] * 300
    )
    locations = make_location_rows(positions)
    readings = [
        make_reading(
            location[0],
            year + (1900 if index < 3 else 2000),
            month,
            tmax_c=rng.randrange(200) / 10,
        )
        for index, location in enumerate(locations)
        for year in range(20)
        for month in MONTHS
    ]
    assert_job_equals_sql(
        spark, write_store(tmp_path, readings, locations), "detect_step_change"
    )


def test_neighbour_count_and_radius_are_configurable(spark, tmp_path):
    locations = [(i, str(i), 0.0, 10.0 * i * i, 0.0) for i in range(4)]
    nearest_df = spatial.nearest_stations(
        spark, write_tables(tmp_path, locations=locations), k=1, km=4000.0
    )
    assert_same_rows(
        nearest_df.select("location_id", "neighbour_id"), [(0, 1), (1, 0), (2, 1)]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(150)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    nodes_by_component = {}
    for row in connected_components(
        spark.createDataFrame(edges, "node bigint, other_node bigint")
    ).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(151)),
        list(range(1000, 1300)),
    ]
