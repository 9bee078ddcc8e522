"""Tests for station file parsing. All lines and cells are synthetic, and many are deliberately malformed."""

import random

import pytest

from stationlake.operators import parsing
from stationlake.schema import SCHEMAS
from tests.builders import make_station_lines

MISSING = (None, False)

CELL_CASES = {
    "12.3": (12.3, False),
    "-1.5*": (-1.5, True),
    "+1.5": (1.5, False),
    ".5": (0.5, False),
    "5.": (5.0, False),
    "1e3*": (1000.0, True),
    "60.5Provisional": (60.5, False),
    **dict.fromkeys(
        (
            "---",
            "---*",
            "*",
            ".",
            "12.3**",
            "*12",
            "abc",
            "1.5d",
            "0x1p3",
            "1_0",
            "1,5",
        ),
        MISSING,
    ),
    **dict.fromkeys(
        ("-", "--1", "1-", "1.2.3", "-.", "1*2", "1.5f", "\x011", "1\x00"), MISSING
    ),
    **dict.fromkeys(
        (
            "nan",
            "NaN*",
            "Infinity",
            "1e999*",
            "\N{FULLWIDTH DIGIT ONE}",
            "9" * 50_000 + "x",
        ),
        MISSING,
    ),
}
SUNSHINE_CELL_CASES = {
    "45.1#": (45.1, False),
    "45.1##": (45.1, False),
    "45.1*#": (45.1, True),
    "45.1#*": MISSING,
}

DATA_LINE_CASES = {
    "   1853    1    8.4     2.7*      4    62.8     ---": (1853, 1, 8.4, None, False),
    " 2026  1  9.0  3.0  2  70.1  60.5#  Provisional": (2026, 1, 9.0, 60.5, True),
    "2026 1 Provisional 1 2 3 4 5": (2026, 1, 1.0, 5.0, True),
    "2026 1 1 2 3 4 5 provisional": (2026, 1, 1.0, 5.0, False),
    "1999\t02\t1\v2\f3\t4\t5\r": (1999, 2, 1.0, 5.0, False),
    "0007 99 1 2 3 4 5 6 7": (7, 99, 1.0, 5.0, False),
}
NON_DATA_LINE_CASES = {
    "": "blank",
    " \t\r": "blank",
    "   yyyy  mm   tmax    tmin      af    rain     sun": "not_data",
    "19990 1 1 2 3 4 5": "not_data",
    "1999 123 1 2 3 4 5": "not_data",
    "1999,1,1,2,3,4,5": "not_data",
    "1999\N{NO-BREAK SPACE}1 1 2 3 4 5": "not_data",
    "1999 2": "too_few_cells",
    "1999 2 1 2 3 4 Provisional": "too_few_cells",
}


@pytest.fixture
def lines_of(spark):
    return lambda texts: spark.createDataFrame(
        make_station_lines("A", 0, *texts), SCHEMAS["station_lines"]
    )


def collect_in_line_order(df):
    return sorted(df.collect(), key=lambda row: row.line_no)


def test_parses_cell_value_and_estimated_flag(lines_of):
    records = collect_in_line_order(
        parsing.records(lines_of(f"2000 1 {cell} 0 0 0 {cell}" for cell in CELL_CASES))
    )
    assert [(row.tmax_c, row.tmax_estimated) for row in records] == list(
        CELL_CASES.values()
    )
    assert [(row.sun_hours, row.sun_estimated) for row in records] == list(
        CELL_CASES.values()
    )


def test_sensor_marker_is_valid_only_for_sunshine(lines_of):
    records = collect_in_line_order(
        parsing.records(
            lines_of(f"2000 1 0 0 0 {cell} {cell}" for cell in SUNSHINE_CELL_CASES)
        )
    )
    assert [(row.sun_hours, row.sun_estimated) for row in records] == list(
        SUNSHINE_CELL_CASES.values()
    )
    assert {(row.rain_mm, row.rain_estimated) for row in records} == {MISSING}


def test_lines_are_deduplicated_and_either_parsed_or_rejected(lines_of):
    lines_df = lines_of([*DATA_LINE_CASES, *NON_DATA_LINE_CASES])
    duplicated_df = lines_df.union(lines_df)
    records = collect_in_line_order(parsing.records(duplicated_df))
    rejected = collect_in_line_order(parsing.get_rejected_lines(duplicated_df))
    assert [
        (r.year, r.month, r.tmax_c, r.sun_hours, r.is_provisional) for r in records
    ] == list(DATA_LINE_CASES.values())
    assert [(row.line_text, row.reason) for row in rejected] == list(
        NON_DATA_LINE_CASES.items()
    )


def test_is_plain_line_excludes_unparseable_cells(lines_of):
    rng = random.Random(3)

    def generate_line():
        cells = ["1.0"] * 5
        cells[rng.randrange(5)] = "".join(rng.choices("-.*#0011", k=rng.randint(1, 5)))
        return " ".join(["2000 1", *cells])

    plain_rows = parsing.with_parsed_values(
        lines_of(generate_line() for _ in range(5000)).filter(parsing.is_plain_line())
    ).collect()
    assert len(plain_rows) > 1000
    for row in plain_rows:
        values = [
            row.tmax_c,
            row.tmin_c,
            row.air_frost_days,
            row.rain_mm,
            row.sun_hours,
        ]
        assert [value is None for value in values] == [
            cell == "---" for cell in row.line_text.split()[2:]
        ]
