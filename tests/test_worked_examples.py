"""Edge-case tests that run jobs on synthetic inputs and check hand-calculated results."""

import math

import pytest

from stationlake.errors import MissingInputError
from stationlake.plans import charts, climate, quality, raw_files, reports, spatial
from tests.builders import (
    MONTHS,
    timestamp_at_day,
    make_reading,
    make_station_lines,
    make_store_tables,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows


def make_equator_station(location_id, offset_km, longitude=0.0):
    """Build a location row for a station on the equator, `offset_km` kilometres east of `longitude`."""
    return (
        location_id,
        f"Station {location_id}",
        0.0,
        (longitude + math.degrees(offset_km / 6371) + 180) % 360 - 180,
        0.0,
    )


def test_neighbour_correlation_requires_max_25_km_and_min_60_months(spark, tmp_path):
    series = {
        1: [1, 2, 3] * 20,
        2: [1, 3, 2] * 20,
        3: [5] * 60,
        4: ([1, 2, 3] * 20)[1:],
        5: [3, 2, 1] * 20,
    }
    readings = [
        make_reading(i, 1950 + n, 1, tmax_c=float(value))
        for i in series
        for n, value in enumerate(series[i])
    ]
    locations = [
        make_equator_station(i, km, 179.9)
        for i, km in {1: 0, 2: 24.99, 3: 25.01, 4: 1, 5: -10}.items()
    ]
    pairs_df = spatial.neighbour_correlation(
        spark, write_store(tmp_path, readings, locations)
    )
    assert_same_rows(pairs_df, [(1, 2, 60, 0.5), (1, 5, 60, -1.0), (2, 3, 60, None)])


def test_imputation_uses_inverse_distance_weights_capped_at_one(spark, tmp_path):
    values = {
        1: (10.0, None),
        2: (0.0, 4.0),
        3: (0.0, 14.0),
        4: (0.0, 99.0),
        5: (None, None),
    }
    readings = [
        make_reading(i, 2000 + n, 1, tmax_c=value)
        for i in values
        for n, value in enumerate(values[i])
    ]
    locations = [
        make_equator_station(i, km)
        for i, km in {1: 0, 2: 0.5, 3: 4, 4: 50.01, 5: 100}.items()
    ]
    imputed_df = spatial.fill_missing_from_neighbours(
        spark, write_store(tmp_path, readings, locations)
    )
    assert_same_rows(
        imputed_df,
        [
            (1, 2001, 1, 2, 10 + (2 + 7 / 4) / 1.25),
            (5, 2000, 1, 1, None),
            (5, 2001, 1, 1, None),
        ],
    )


def test_grid_cells_round_down_and_baselines_need_15_years(spark, tmp_path):
    years = {
        1: range(1991, 2006),
        2: range(2006, 2021),
        3: range(1990, 2005),
        4: range(2007, 2022),
    }
    readings = [
        make_reading(i, year, 6, tmax_c=20.0, tmin_c=10.0)
        for i in years
        for year in years[i]
    ]
    readings += [
        make_reading(i, 2025, 6, tmax_c=20.0 + 2 * i, tmin_c=10.0) for i in years
    ]
    readings += [make_reading(1, 2024, 6, tmax_c=9.0)]
    locations = [(i, str(i), -0.1 * i, 5.0, 0.0) for i in years]
    grid_df = spatial.gridded_temperature_anomalies(
        spark, write_store(tmp_path, readings, locations)
    )
    assert_same_rows(
        grid_df,
        [(-5, 5, year, 6, 1, 0.0) for year in range(1991, 2021)]
        + [(-5, 5, 2025, 6, 2, 1.5)],
    )


def test_place_lookup_matches_literal_substrings_and_returns_lowest_id(spark, tmp_path):
    locations = [(7, "Old Haven"), (3, "HAVENBY"), (5, "100% Éby")]
    readings = [
        make_reading(3, 2000, 13, tmax_c=1.0, rain_mm=math.nan),
        make_reading(3, 2000, 12, tmax_c=2.0),
    ]
    commands = [
        "\tWeather in  haven ",
        "weather in %",
        "weather in eby",
        "weather in old  haven",
        "weather in ",
        None,
    ]
    matches_df = reports.lookup_places(
        spark,
        write_store(tmp_path, readings, locations, report_commands=enumerate(commands)),
    )
    expected = [
        (0, 2, 3, "HAVENBY", 2000, 13, 1.0),
        (1, 1, 5, "100% Éby"),
        (2, 0),
        (3, 0),
    ]
    assert_same_rows(
        matches_df, [(*row, *[None] * (10 - len(row))) for row in expected]
    )


def test_header_check_compares_latest_coordinates_with_store(spark, tmp_path):
    lines = [
        *make_station_lines("A", 0, "Lat 9.0 Lon 9.0, 9m"),
        *make_station_lines(
            "A",
            1,
            "Lat 8.0 Lon 8.0",
            "Site: Lat 51.5 Lon -1.25, -3 metres; Lat 7.0 Lon 7.0",
        ),
        *make_station_lines("A", 2, "lat 6.0 lon 6.0", "Lat 6 Lon 6"),
        *make_station_lines("B", 0, "Lat 1.0 Lon 2.0, 31m"),
        *make_station_lines("b", 0, "Lat 1.0 Lon 2.0, 30.5m"),
    ]
    locations = [(1, "A", 51.5, math.nan, -3.0), (2, "B", 1.0, 2.0, 30.0)]
    assert_same_rows(
        raw_files.check_file_headers(
            spark, write_tables(tmp_path, station_lines=lines, locations=locations)
        ),
        [
            ("A", 51.5, -1.25, -3.0, 1, "agrees"),
            ("B", 1.0, 2.0, 31.0, 2, "differs"),
            ("b", 1.0, 2.0, None, None, "unknown"),
        ],
    )


def test_sensor_comparison_uses_overlapping_calendar_months(spark, tmp_path):
    sunshine_by_month = {
        "1999 1": "40",
        "2000 1": "60",
        "2000 2": "70",
        "2001 3": "90#",
        "2002 1": "75*#",
        "1990 13": "5#",
    }
    lines = make_station_lines("A", 0, "1999 1 0 0 0 0 1#") + make_station_lines(
        "B", 0, "2000 1 0 0 0 0 1", "2000 2 0 0 0 0 ---#"
    )
    lines += make_station_lines(
        "A",
        1,
        *(
            f"{month} 0 0 0 0 {raw_value}"
            for month, raw_value in sunshine_by_month.items()
        ),
    )
    lines += make_station_lines(
        "C", 0, "2000 1 0 0 0 0 0", "2001 1 0 0 0 0 5#", "2002 1 0 0 0 0 5#"
    )
    changes_df = raw_files.sunshine_sensor_change(
        spark, write_tables(tmp_path, station_lines=lines)
    )
    assert_same_rows(
        changes_df, [("A", 2001, 3, 3, 2, 1.5), ("C", 2001, 1, 1, 2, None)]
    )


def test_duplicate_station_years_require_complete_matching_data_in_same_year(
    spark, tmp_path
):
    def make_year_readings(location_id, year, december_rain=5.0):
        rain_by_month = {
            month: december_rain if month == 12 else 5.0 for month in MONTHS
        }
        constant_metrics = {"tmin_c": 0.0, "sun_hours": float(location_id)}
        return [
            make_reading(
                location_id,
                year,
                m,
                tmax_c=float(m),
                rain_mm=rain_by_month[m],
                **constant_metrics,
            )
            for m in MONTHS
        ]

    station_years = [
        (9, 2000),
        (4, 2000),
        (6, 2000),
        (1, 2001),
        (2, 2000, 5.1),
        (7, 2002, None),
        (8, 2002, None),
    ]
    readings = [
        row
        for station_year in station_years
        for row in make_year_readings(*station_year)
    ]
    duplicates_df = quality.copied_station_years(spark, write_store(tmp_path, readings))
    assert_same_rows(
        duplicates_df, [(location_id, 2000, 4, 3) for location_id in (4, 6, 9)]
    )


def test_climate_normals_use_1991_to_2020_baseline(spark, tmp_path):
    values = {
        1990: 99.0,
        1991: 1.0,
        2000: 2.0,
        2001: math.inf,
        2010: 3.0,
        2020: 10.0,
        2021: 99.0,
    }
    readings = [
        make_reading(1, year, 5, tmax_c=value) for year, value in values.items()
    ]
    readings += [
        make_reading(1, 2000, 6, rain_mm=7.0, rain_estimated=1),
        make_reading(1, 2000, 13, rain_mm=7.0),
    ]
    assert_same_rows(
        climate.station_climate_normals(spark, write_store(tmp_path, readings)),
        [
            (1, 5, "tmax_c", 4, 4.0, 2.5, math.sqrt(50 / 3), 1.0, 10.0),
            (1, 6, "rain_mm", 1, 7.0, 7.0, None, 7.0, 7.0),
        ],
    )


def test_reconciliation_reports_mismatches_from_latest_files_only(spark, tmp_path):
    stored_readings = [
        make_reading(
            1,
            2000,
            1,
            tmax_c=1.0,
            tmin_c=2.0,
            air_frost_days=math.nan,
            rain_mm=4.0,
            sun_hours=5.0,
        )
    ]
    lines = make_station_lines("Station 1", 0, "2000 1 9 9 9 9 9")
    lines += make_station_lines(
        "Station 1", 1, "2000 1 1.00 2* --- 4.1 ---", "2000 2 9 9 9 9 9"
    )
    mismatches_df = quality.reconcile_files_with_store(
        spark, write_store(tmp_path, stored_readings, station_lines=lines)
    )
    assert_same_rows(
        mismatches_df.filter(mismatches_df.dropped_at == timestamp_at_day(1)).drop(
            "station", "year", "month", "dropped_at"
        ),
        [
            ("tmin_c", 2, False, 2, True),
            ("rain_mm", 4, False, 4.1, False),
            ("sun_hours", 5, False, None, False),
        ],
    )
    assert mismatches_df.count() == 3


@pytest.mark.parametrize("unit", [0.1, 0.007, 1e15])
def test_outlier_clipping_keeps_values_at_exactly_three_sigma(spark, tmp_path, unit):
    # Nineteen values with mean 0 and a sum of squares of 18 have a sample standard deviation of 1 (scaled by `unit`).
    groups = {1: [3, -3, *[0] * 17], 2: [3, -3, *[0] * 18], 3: [1000, 1, *[0] * 20]}
    readings = [
        make_reading(i, 1900 + n, 1, tmax_c=round(v * unit, 3))
        for i in groups
        for n, v in enumerate(groups[i])
    ]
    outliers_df = quality.clip_outlier_months(spark, write_store(tmp_path, readings))
    assert_same_rows(
        outliers_df.select("location_id", "year", "removed_in", "clean_mean"),
        [(2, 1900, 1, 0.0), (2, 1901, 1, 0.0), (3, 1900, 1, 0.0), (3, 1901, 2, 0.0)],
    )


def test_aggregations_handle_double_precision_limits(spark, tmp_path):
    readings = [
        make_reading(1, 1990, 1, tmin_c=10.0),
        make_reading(2, 2000, 2, tmax_c=1e300),
        make_reading(2, 2001, 2, tmax_c=1e300),
    ]
    readings += [
        make_reading(1, 2000 + n, 1, tmin_c=value)
        for n, value in enumerate([*[10.0] * 3, 10.000000000000002])
    ]
    readings += [
        make_reading(3, 2000 + n, 3, tmax_c=value)
        for n, value in enumerate([1e17, 0.3, -1e17])
    ]
    readings += [
        make_reading(4, 2000 + n, 4, sun_hours=value)
        for n, value in enumerate([0.0, 1e-20])
    ]
    data_dir = write_store(tmp_path, readings)
    warming_df = climate.warming_first_to_last_decade(spark, data_dir)
    assert_same_rows(
        warming_df.select("warmest_decade", "coolest_decade"), [(2000, 1990)]
    )
    sunshine_df = reports.sunny_vs_cloudy(spark, data_dir)
    assert_same_rows(
        sunshine_df, [("Sunnier than average", 1), ("Cloudier than average", 1)]
    )
    assert_same_rows(
        reports.avg_temp_by_month(spark, data_dir).filter("month = 3"), [(3, 0.1, None)]
    )
    decades_df = charts.chart_decade_summary(spark, data_dir)
    assert_same_rows(
        decades_df.select("avg_tmax", "band"), [(1e300, "warm"), (0.1, "cool")]
    )


def test_reports_filter_by_exact_station_name(spark, tmp_path):
    readings = [
        make_reading(i, 2000 + n, 1, tmax_c=i + n % 2.0, rain_mm=float(i))
        for n in range(20)
        for i in (1, 12)
    ]
    data_dir = write_store(
        tmp_path, readings, [make_equator_station(i, 0) for i in (1, 12, 13)]
    )
    assert_same_rows(
        reports.avg_temp_by_month(spark, data_dir, station="Station 1"),
        [(1, 1.5, None)],
    )
    assert_same_rows(
        reports.hottest_months(spark, data_dir, n=1, station="Station 1"),
        [(1, 1, 2001, 1, 2.0)],
    )
    assert_same_rows(
        reports.rainfall_trend_for_year(
            spark, data_dir, year=2003, station="Station 12"
        ),
        [(12, 1, 12.0)],
    )
    assert reports.decade_trends(spark, data_dir, station="Station 13").isEmpty()
    with pytest.raises(MissingInputError, match="no station named"):
        reports.decade_trends(spark, data_dir, station="Station")


def test_latest_readings_skip_any_number_of_observations_without_metrics(
    spark, tmp_path
):
    tables = make_store_tables(
        [
            make_reading(i, year, 1, tmax_c=float(i))
            for i in (1, 2)
            for year in range(1700, 2001)
        ]
    )
    del tables["weather_metrics"][-299:-1]
    latest_df = reports.latest_readings_by_station(
        spark, write_tables(tmp_path, **tables), n=2
    )
    expected = [(1, 1, 2000), (1, 2, 1999), (2, 1, 2000), (2, 2, 1701)]
    assert_same_rows(latest_df.select("location_id", "position", "year"), expected)


def test_key_check_counts_null_season_as_incomplete(spark, tmp_path):
    tables = make_store_tables([make_reading(1, 2000, 1)])
    tables["date_time"].append((9, 2000, 2, None))
    violations_df = quality.check_store_keys(
        spark, write_tables(tmp_path, **tables)
    ).filter("n_incomplete + n_repeated > 0")
    assert_same_rows(violations_df, [("date_time", "season", 2, 1, 0)])


def test_empty_file_has_no_data_status(spark, tmp_path):
    drop_folder = tmp_path / "station_files" / "march"
    drop_folder.mkdir(parents=True)
    for name, text in {
        "100% É+by.txt": "",
        "Full.txt": "2000 1 1 1 1 1 1",
        "_hidden.txt": "",
        "Other.csv": "",
    }.items():
        (drop_folder / name).write_text(text)
    files_df = raw_files.summarise_station_files(spark, str(tmp_path))
    assert_same_rows(
        files_df.selectExpr("station", "status = 'no_data'"),
        [("100% É+by", True), ("Full", False)],
    )
