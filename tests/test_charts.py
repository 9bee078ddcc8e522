import struct
import zlib
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql.functions import inline

from stationlake.operators import chart_images, chart_series
from stationlake.operators.canvas import PALETTE
from stationlake.plans import catalog, charts
from stationlake.sources.binary_files import save_atomically
from stationlake.sources.store import read_readings
from tests import awkward
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def decode_png(png):
    """Return a PNG's title and the palette colour name of each pixel."""
    assert png.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, rest = {}, png[8:]
    while rest:
        (size,) = struct.unpack(">I", rest[:4])
        chunk = rest[4 : size + 8]
        checksum = rest[size + 8 : size + 12]
        rest = rest[size + 12 :]
        assert zlib.crc32(chunk) == int.from_bytes(checksum, "big")
        chunks[chunk[:4]] = chunk[4:]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    return (
        chunks[b"iTXt"].split(b"\0")[-1].decode(),
        np.array(list(PALETTE))[scanlines[:, 1:]],
    )


def get_plot_area_pixels(chart, points):
    """Render a chart and return the pixels below the headings and legend."""
    return decode_png(chart_images.render_chart(chart, "Station", points))[1][95:]


def test_writes_three_chart_files_per_station(spark, awkward_dir, output):
    files_df = charts.render_station_charts(spark, awkward_dir, output=output)
    (release_dir,) = Path(output).iterdir()
    rows = files_df.collect()

    stations_sql = """SELECT location_id, name, min(year) || '-' || max(year)
                  FROM locations FULL JOIN readings USING (location_id) GROUP BY 1, 2"""
    year_ranges = {
        row[:2]: row[2]
        for row in to_sorted_rows(
            run_sql(awkward_dir, catalog.prepend_ctes(stations_sql))
        )
    }
    assert {name for _, name in year_ranges} == {None, *awkward.NAMES}
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, chart) for key in year_ranges for chart in chart_images.CHARTS],
    )
    assert {path for path in (release_dir / "charts").rglob("*") if path.is_file()} == {
        release_dir / row.file for row in rows
    }
    for row in rows:
        title, pixels = decode_png((release_dir / row.file).read_bytes())
        assert title.startswith(
            f"Station {row.location_id}"
            + (": " if row.name is None else f" - {row.name}: ")
        )
        assert (year_ranges[row[:2]] or "") in title
        assert np.isin(pixels, ["blue", "orange"]).any() == (row.n_points > 0)
    complete_years_sql = "SELECT location_id, count(*) FROM annual_values GROUP BY 1"
    assert_same_rows(
        files_df.filter("chart = 'temperature_trend' AND n_points > 0").select(
            "location_id", "n_points"
        ),
        run_sql(awkward_dir, catalog.prepend_ctes(complete_years_sql)),
    )


@pytest.mark.parametrize(
    "chart, series_of",
    [
        ("monthly_rainfall", chart_series.monthly_rainfall),
        ("temperature_trend", chart_series.annual_temperatures),
        ("decade_summary", chart_series.decade_bands),
    ],
)
def test_chart_points_match_published_series(spark, awkward_dir, chart, series_of):
    readings_df = read_readings(spark, awkward_dir)
    points_df = chart_series.points_by_station(readings_df).select(
        "location_id", inline(chart)
    )
    assert_same_rows(points_df, series_of(readings_df).select(*points_df.columns))


@pytest.mark.parametrize(
    "kind, is_renamed", [("local", True), ("hdfs", True), ("s3", False), ("gcs", False)]
)
def test_atomic_save_renames_only_when_partial_writes_are_visible(
    tmp_path, kind, is_renamed
):
    file_system = Mock(wraps=fs.LocalFileSystem(), type_name=kind)
    path = tmp_path / "chart.png"
    for content in (b"a first attempt", b"the second"):
        save_atomically(file_system, {str(path): content})
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == {
        path: b"the second"
    }
    assert file_system.move.called == is_renamed


def test_bar_height_is_proportional_to_rainfall():
    pixels = get_plot_area_pixels(
        "monthly_rainfall",
        [{"month": 1, "avg_rain": 25.0}, {"month": 12, "avg_rain": 100.0}],
    )
    heights = (pixels == "blue").sum(axis=0)
    january, *_, december = heights[heights > 0]
    assert december / january == pytest.approx(4, rel=0.03)


def test_plots_tmax_above_tmin_with_gap_for_missing_years():
    points = [
        {"year": year, "avg_tmax": 15.0, "avg_tmin": 5.0}
        for year in (1990, 1991, 1999, 2000)
    ]
    pixels = get_plot_area_pixels("temperature_trend", points)
    (tmax_rows, tmax_columns), (tmin_rows, _) = np.nonzero(
        pixels == "orange"
    ), np.nonzero(pixels == "blue")
    assert tmax_rows.max() < tmin_rows.min()
    assert np.diff(np.unique(tmax_columns)).max() > chart_images.WIDTH / 2


def test_decade_bars_are_coloured_by_band():
    points = [
        {"decade": 1990, "avg_tmax": 14.0, "band": "cool"},
        {"decade": 2000, "avg_tmax": 15.0, "band": "warm"},
    ]
    pixels = get_plot_area_pixels("decade_summary", points)
    (cool_rows, cool_columns), (warm_rows, warm_columns) = np.nonzero(
        pixels == "blue"
    ), np.nonzero(pixels == "orange")
    assert cool_columns.max() < warm_columns.min()
    assert warm_rows.max() == cool_rows.max()
    assert np.ptp(warm_rows) / np.ptp(cool_rows) == pytest.approx(15 / 14, rel=0.01)


@pytest.mark.parametrize("chart", chart_images.CHARTS)
@pytest.mark.parametrize("value", [0.0, -99.9, 1e-300, 1e30, 1e308, float("inf")])
def test_rendering_handles_extreme_values_and_flags_off_scale(chart, value):
    point = dict(
        month=1,
        year=0,
        decade=0,
        band="warm",
        avg_rain=value,
        avg_tmax=value,
        avg_tmin=-value,
    )
    title, _ = decode_png(
        chart_images.render_chart(chart, "\N{COMBINING ACUTE ACCENT}" * 999, [point])
    )
    assert title.endswith("off scale") == (value > 1e9)
