"""Test data for a small station network that covers as many edge cases as possible.

All data is synthetic, including the deliberately corrupted names, lines and cells.
"""

import math
import random

from stationlake.schema import FLAGS
from tests.builders import (
    MONTHS,
    timestamp_at_day,
    make_reading,
    make_station_lines,
    make_store_tables,
    make_tidy_lines,
)

NAN, INF = math.nan, math.inf

LOCATIONS = [
    (-7, "Northhaven", 54.0, -0.01, 10.0),
    (0, "northhaven", 54.0, 0.01, 25.0),
    (1, 'The "Old" Haven, East', 54.0, 0.01, -3.0),
    (2, "100% auto_log", 54.0, 0.01, None),
    (3, "Île Størm", 54.01, 0.03, 410.0),
    (4, " padded ", 54.1, 0.1, NAN),
    (5, "", 54.3, 0.4, 77.0),
    (6, "back\\slash\r\nbreak", -41.0, 179.995, 120.0),
    (7, "#aaaa aaaa", -41.0, -179.995, 340.0),
    (8, "Dateline", -41.1, 180.0, 5.0),
    (9, "Pole", 90.0, 0.0, 1.0),
    (10, "Pole too", 90.0, 77.0, 2.0),
    (11, "Near the pole", 89.9, -100.0, INF),
    (12, "Swapped", 120.0, 45.0, 60.0),
    (13, "Nowhere", None, None, None),
    (14, "Not a number", NAN, 0.01, 60.0),
    (15, "Steady", 54.05, 0.0, 33.0),
    (16, "Copy cat", 53.9, -0.1, 200.0),
    (17, "Rain only", 54.02, 0.02, 90.0),
    (18, "Long " + "very " * 60 + "name", -0.1, -0.1, 0.0),
    (2**62, "Huge id \N{SNOWMAN}\N{CLOUD WITH RAIN}", 54.2, 0.2, 800.0),
    (99, "Never observed", 54.0, 0.0, 12.0),
]
NAMES = [name for _, name, *_ in LOCATIONS]

_EDGE_CASE_CELLS = (
    "--- ---* ---# ---- 12.3** 45.1*# 45.1#* 45.1## 4# * # +1.5 .5 5. . - 1e2 1E-2* 1e 1e999 -0.0 0.25 -0.25 007 "
    "nan NaN inf Infinity 1_0 1.5d 2f 0x1p3 1,5 1.2.3 n/a \N{ARABIC-INDIC DIGIT THREE} 3\N{REPLACEMENT CHARACTER} "
    "1\N{NO-BREAK SPACE}2 \x011 7Provisional Provisional8 1Provisional2 provisional ProvProvisionalisional"
).split(" ")
_EDGE_CASE_LINES = (
    "",
    " \t\r",
    "2026 1",
    "2026 1 1 2 3 4",
    "2026 1 1 2 3 4 Provisional",
    "2026 1 ProvisionalProvisional 1 2 3 4",
    "2026 1Provisional 1 2 3 4 5",
    "Provisional 2026 1 1 2 3 4 5",
    "2026 123 1 2 3 4 5",
    "20261 1 1 2 3 4 5",
    "026 1 1 2 3 4 5",
    "2026,1,1,2,3,4,5",
    "\N{ZERO WIDTH NO-BREAK SPACE}2026 1 1 2 3 4 5",
    "0000 00 1 2 3 4 5 6 7",
    "9999 99 Provisional 1 2 3 4 5",
    "<html>" + "error " * 500,
    "Site: Lat 54.000 Lon 0.010, 25 metres above sea level",
    "Lat 54.0 Lon -0.01, -3m and then Lat 1.0 Lon 2.0, 3m",
    "Lat 54.01 Lon 0.03",
    "Lat 54 Lon 0.03, 1m",
)
_COMMANDS = (
    *(
        f"weather in {term}"
        for term in (
            "HAVEN",
            "a",
            "aa",
            "aaaa a",
            "%",
            "_",
            ".*",
            "ÎLE",
            "ile",
            "k\\s",
            "?",
        )
    ),
    *(f"\tWeather In  {name}\r\n" for name in NAMES),
    "weather in " + "very " * 40,
    "weather in " + "very " * 70,
    "weather in hottest decade",
    "weather in",
    "weather  in pole",
    "AVG TEMP rainfall trend 2025",
    "rainfall trend 2025",
    "rainfall trend 20251 season",
    "rainfall trend 0000",
    "rainfall trend 1066",
    "rainfall trend 202 season",
    "coldest or hottest",
    "coldest decade",
    "cloudy decade",
    "decades",
    " ? ",
    "help me",
    "",
    None,
)


def _generate_weather(rng, year, month):
    seasonality = -math.cos((month - 1) * math.pi / 6)
    tmax = 14 + 7 * seasonality + (year - 2000) % 100 * 0.01 + rng.gauss(0, 1.2)
    values = {
        "tmax_c": tmax,
        "tmin_c": tmax - 14 + rng.gauss(0, 1),
        "air_frost_days": float(max(round(rng.gauss(-9 * seasonality, 3)), 0)),
        "rain_mm": rng.gammavariate(3, 20),
        "sun_hours": 120 + 70 * seasonality + rng.gauss(0, 15),
    }
    return {
        metric: round(value, rng.choice((1, 1, 1, 1, 2, 5)))
        for metric, value in values.items()
    }


def _generate_station_readings(rng, location_id):
    readings = []
    for year in range(rng.choice((1968, 1975, 1993)), rng.choice((2019, 2025, 2026))):
        for month in (*MONTHS, *rng.choice([(0, 13, 99), *[()] * 20])):
            values = _generate_weather(rng, year, month)
            if rng.random() < 0.05:
                values[rng.choice(list(values))] = rng.choice(
                    (None, NAN, INF, -INF, -99.9, -0.0, 29.0, 999.95)
                )
            flags = {flag: rng.choice((0, 0, 0, 0, 0, 1, 2, None)) for flag in FLAGS}
            if rng.random() > 0.005:
                readings.append(
                    make_reading(location_id, year, month, **values, **flags)
                )
    return readings


def _generate_store_tables(rng):
    regular_ids = [
        location_id
        for location_id, *_ in LOCATIONS
        if location_id not in (15, 16, 17, 99)
    ]
    readings = [
        row
        for location_id in (*regular_ids, 404)
        for row in _generate_station_readings(rng, location_id)
    ]
    constant_values = {
        "tmax_c": 14.5,
        "tmin_c": 0.7,
        "air_frost_days": 0.0,
        "rain_mm": 0.0,
        "sun_hours": 45.3,
    }
    readings += [
        make_reading(15, year, month, **constant_values)
        for year in range(1975, 2026)
        for month in MONTHS
    ]
    readings += [
        {**row, "location_id": 16} for row in readings if row["location_id"] == 3
    ]
    readings += [
        make_reading(17, year, month, rain_mm=0.7)
        for year in (0, 1900, 2000, 2025, 9999)
        for month in MONTHS
    ]
    tables = make_store_tables(readings, LOCATIONS)
    tables["date_time"] += [
        (-1, 1700, 2, "Winter"),
        (-2, 2026, 1, "Winter"),
        (-3, 1701, 7, "Summer"),
    ]
    tables["weather_metrics"] += [(-5, 5000.0, 0, 1.0, 0, 5000.0, 0, 1.0, 0, 1.0, 0)]
    tables["observations"] += [
        (-1, 0, -1, 500_001),
        (-2, 1, -2, 500_001),
        (-3, 2, -2, -404),
        (-4, 3, -404, 500_002),
    ]
    return tables


def _generate_raw_line(rng, year, month):
    # Seed by month so that different files mostly report the same values for it.
    values = _generate_weather(random.Random(month), year, month).values()
    cells = [f"{value * 1.25 if year > 2025 else value:.2f}" for value in values]
    cells[4] += "#" * (year > 2024)
    if rng.random() < 0.4:
        index = rng.randrange(5)
        cells[index] = rng.choice((*_EDGE_CASE_CELLS, *[cells[index] + "*"] * 10))
    tokens = [str(year), str(month), *cells, *["Provisional"] * (rng.random() < 0.2)]
    return (
        rng.choice(("", "   ", "\t"))
        + rng.choice(("  ", " ", "\t", "\v\f")).join(tokens)
        + rng.choice(("", "\r"))
    )


def _generate_station_lines(rng):
    rows = make_station_lines("Only a header", 3, "Only a header") + make_station_lines(
        "Late noise", 400.99999, "404"
    )
    for station in (*NAMES[:9], "Steady", "Brand new", "NORTHHAVEN"):
        for day_offset in rng.sample(
            (0, 0.00001, 0.99999, 1, 62, 62.00002, 130, 200, 300), 4
        ):
            first_year = rng.choice((2022, 2024, 2026))
            months = [
                (year, month)
                for year in range(first_year, 2027)
                for month in range(14)
                if rng.random() < 0.9
            ]
            lines = [
                _generate_raw_line(rng, *month)
                for month in months + rng.sample(months, 2)
            ]
            lines = [*rng.sample(_EDGE_CASE_LINES, 4), *lines]
            rows += make_station_lines(station, day_offset, *lines)
        rows += make_station_lines(
            station,
            310,
            "sent again",
            *(" " + line.replace("\t", "  ") for line in lines),
        )
        rows += make_station_lines(station, 311, *reversed(lines))
        rows += make_station_lines(station, 312, "the source is down")
    return rows + rng.sample(rows, 300)


def _generate_tidy_lines():
    valid = "2000,1,8.4,True,-2.7,False,4.0,true,62.8,1,,True"
    invalid_lines = (
        "2000,2,8.4,True",
        valid.replace("2000,1", "2000,2") + ",",
        valid.replace("2000", "20000"),
        valid.replace("2000,1", "2000, 2"),
        valid.replace("2000,1", "2000,01"),
        valid.replace("2000,1", "2000,3").replace("8.4", "NaN"),
        valid.replace("2000,1", "2000,3").replace("8.4", "1e999"),
        valid.replace("2000,1", "2000,3").replace("8.4", '"8.4"'),
        valid.replace("8.4", "8.4*"),
    )
    rows = [
        row
        for i, line in enumerate(invalid_lines)
        for row in make_tidy_lines(f"Faulty {i}", valid, line, line)
    ]
    for station in NAMES[:9]:
        rows += make_tidy_lines(
            station,
            valid + "\r",
            " \r",
            "7,13,nan,True,.5,,5.,TRUE,1e2,True ,-0.0,True\r\r",
            "",
        )
    return (
        rows
        + make_tidy_lines("Only a header")
        + make_tidy_lines("Twice 13", *[valid.replace("2000,1", "2000,13")] * 2)
    )


def _generate_register_rows(rng):
    names = [
        *NAMES[:8],
        *NAMES[:4],
        "Brand new",
        "Brand new",
        "brand new",
        None,
        None,
        "\t",
        "Not a number",
    ]
    entries = [
        (name, rng.choice((54.0, None, NAN)), 0.01, rng.choice((25.0, INF)))
        for name in names
    ]
    entries += [location[1:] for location in LOCATIONS[10:16]]
    return [
        (50 - i, *entry, timestamp_at_day(rng.randrange(2)))
        for i, entry in enumerate(entries)
    ]


def tables(seed=1):
    """Generate the rows of all input tables in random order."""
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_store_tables(rng),
        "station_lines": _generate_station_lines(rng),
        "tidy_lines": _generate_tidy_lines(),
        "station_register": _generate_register_rows(rng),
        "report_commands": list(enumerate(_COMMANDS * 2)),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()}
