"""Builders for small test datasets. All stations, files and values in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stationlake.schema import METRICS_AND_FLAGS, SCHEMAS

TIDY_HEADER = ",".join(("year", "month", *METRICS_AND_FLAGS))
MONTHS = range(1, 13)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_day(day_offset):
    """Return the UTC timestamp ``day_offset`` days after 2026-03-01."""
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def get_season(month):
    return (
        ("Winter", "Spring", "Summer", "Autumn")[month % 12 // 3]
        if month in MONTHS
        else "Autumn"
    )


def to_arrow_table(table, rows):
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir, **tables):
    """Write each input table as Parquet and return the directory as a string to pass to a job."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), Path(data_dir, f"{table}.parquet"))
    return str(data_dir)


def make_station_lines(station, day_offset, *lines):
    """Build the ``station_lines`` rows for one raw file."""
    return [
        (station, timestamp_at_day(day_offset), line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]


def make_tidy_lines(station, *lines):
    """Build the ``tidy_lines`` rows for one station's CSV file, prepending the header."""
    return [
        (station, line_no, text)
        for line_no, text in enumerate((TIDY_HEADER, *lines), start=1)
    ]


def make_reading(location_id, year, month, **values):
    return {"location_id": location_id, "year": year, "month": month, **values}


def make_store_tables(readings, locations=None):
    """Normalize readings into the four store tables. ``locations`` defaults to generated names and null attributes."""
    if locations is None:
        locations = [
            (i, f"Station {i}", None, None, None)
            for i in sorted({r["location_id"] for r in readings})
        ]
    dates = sorted({(r["year"], r["month"]) for r in readings}, reverse=True)
    date_ids = {date: date_id for date_id, date in enumerate(dates, start=1)}
    indexed = list(enumerate(readings, start=1))
    return {
        "locations": list(locations),
        "date_time": [
            (date_id, year, month, get_season(month))
            for (year, month), date_id in date_ids.items()
        ],
        "weather_metrics": [
            (500_000 + i, *map(r.get, METRICS_AND_FLAGS)) for i, r in indexed
        ],
        "observations": [
            (i, r["location_id"], date_ids[r["year"], r["month"]], 500_000 + i)
            for i, r in indexed
        ],
    }


def write_store(data_dir, readings, locations=None, **other_tables):
    return write_tables(
        data_dir, **make_store_tables(readings, locations), **other_tables
    )


def summary(output):
    """Load the summary metrics of the latest run."""
    return json.loads(max(Path(output).glob("release-*/summary.json")).read_text())
