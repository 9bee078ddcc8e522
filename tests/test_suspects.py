"""Tests for detecting injected data errors. Names and readings are synthetic, and some are deliberately corrupted."""

import random

from stationlake.plans import quality, spatial
from stationlake.sources.tables import read_table
from tests.builders import (
    timestamp_at_day,
    make_reading,
    make_station_lines,
    summary,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows

YEARS = range(2000, 2020)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_fuzzy_name_matching_agrees_with_brute_force(spark, tmp_path):
    rng = random.Random(5)

    def generate_names(n):
        return sorted(
            {
                "".join(rng.choices("abcAÉé \t\N{CLOUD WITH RAIN}", k=rng.randrange(7)))
                for _ in range(n)
            }
        )

    def normalise(name):
        return " ".join(name.lower().split())

    stored_names = generate_names(150)
    file_names = generate_names(200)
    register_names = generate_names(200)
    data_dir = write_tables(
        tmp_path,
        locations=list(enumerate(stored_names)),
        station_lines=[
            row
            for name in file_names
            for row in make_station_lines(name, 0, "header", "note")
        ],
        station_register=[
            (i, name, None, None, None, timestamp_at_day(0))
            for i, name in enumerate([*register_names, None])
        ],
    )

    expected = []
    for name in filter(str.strip, {*file_names, *register_names} - {*stored_names}):
        n_edits, location_id = min(
            (edit_distance(normalise(name), normalise(candidate)), i)
            for i, candidate in enumerate(stored_names)
        )
        match = (
            (location_id, stored_names[location_id], n_edits)
            if n_edits <= 1
            else (None, None, None)
        )
        expected.append((name, name in file_names, name in register_names, *match))
    assert {row[-1] for row in expected} == {0, 1, None}
    assert_same_rows(quality.match_unknown_names(spark, data_dir), expected)


def test_proposes_corrections_for_common_data_entry_errors(spark, tmp_path):
    injected_errors = {
        2001: (9.0, 16.0),
        2002: (-15.5, 8.0),
        2003: (15.0, 82.0),
        2004: (40.0, 8.0),
        2005: (20.0, 3.0),
    }
    temperatures = dict.fromkeys(range(1960, 2020), (15.0, 8.0)) | injected_errors
    readings = [
        make_reading(1, year, 5, tmax_c=tmax, tmin_c=tmin)
        for year, (tmax, tmin) in temperatures.items()
    ]
    corrections_df = quality.propose_keying_corrections(
        spark, write_store(tmp_path, readings)
    )
    assert_same_rows(
        corrections_df.select("year", "metric", "mistake", "meant"),
        [
            (2001, "tmax_c", "swapped", 16.0),
            (2001, "tmin_c", "swapped", 9.0),
            (2002, "tmax_c", "wrong_sign", 15.5),
            (2003, "tmin_c", "tenfold", 8.2),
        ],
    )


def test_neighbour_check_flags_isolated_spike_but_not_regional_heatwave(
    spark, tmp_path
):
    def get_tmax(location_id, year):
        return 20.0 + 7 * (year == 2003 or (year == 2010 and location_id in (0, 9)))

    locations = [(i, str(i), 50.0, i / 10, 0.0) for i in range(4)] + [
        (9, "Remote", -50.0, 0.0, 0.0)
    ]
    readings = [
        make_reading(i, year, 7, tmax_c=get_tmax(i, year))
        for i, *_ in locations
        for year in YEARS
    ]
    flagged_df = spatial.check_against_neighbours(
        spark, write_store(tmp_path, readings, locations)
    )
    assert_same_rows(
        flagged_df.select("location_id", "year", "n_witnesses"), [(0, 2010, 3)]
    )


def test_neighbour_check_skips_stations_without_data_and_reports_unverifiable_values(
    spark, tmp_path, output
):
    near_locations = [(i, str(i), 50.0, i / 1000, 0.0) for i in range(12)]
    far_locations = [(i, str(i), 50.0 + i / 25, 0.0, 0.0) for i in (20, 21, 22, 23)]
    locations = [*near_locations, *far_locations, (30, "Remote", 0.0, 0.0, 0.0)]
    readings = [
        make_reading(i, year, 7, tmax_c=20.0)
        for i in range(1, 12)
        for year in range(1980, 2000)
    ]
    readings += [
        make_reading(i, year, 7, tmax_c=20.0)
        for i in (20, 21, 22, 23)
        for year in YEARS
    ]
    readings += [
        make_reading(i, year, 7, tmax_c=20.0 + 7 * (year == 2010))
        for i in (0, 30, 99)
        for year in YEARS
    ]
    flagged_df = spatial.check_against_neighbours(
        spark, write_store(tmp_path, readings, locations), output=output
    )
    # Station 23 is 102 km away, and station 99 is missing from the locations table.
    assert_same_rows(flagged_df, [(0, 2010, 7, "tmax_c", 27.0, 7.0, 3, 7.0)])
    unverifiable_df = read_table(spark, output, "unjudged_values")
    assert_same_rows(
        unverifiable_df.select("location_id", "n_witnesses"), [(30, 0), (99, 0)]
    )
    assert summary(output) == {"n_unconfirmed_values": 1, "n_unjudged_values": 2}
