"""Render each station's three charts as PNG images.

Spark aggregates a station's readings to at most one point per month, year or decade and distributes
the stations across partitions. Python only renders those points.
"""

import math
import textwrap
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from stationlake.functions.periods import MONTH_NAMES
from stationlake.operators import chart_series
from stationlake.operators.canvas import CHARACTER_WIDTH, Canvas

WIDTH, HEIGHT = 900, 450
_LEFT, _TOP, _RIGHT, _BOTTOM = 80, 105, 860, 410
_MARGIN = 20
# Maximum axis magnitude. Values beyond it are clipped to the edge of the plot, and the chart shows a notice.
_LARGEST_VALUE = 1e9
_OFF_SCALE_NOTE = "Some values off scale"
_MAX_BAR_WIDTH = 28
# Rendering is slow relative to its input size, so partitions are sized by station count: this many take about a minute.
_STATIONS_PER_TASK = 5000


def _ticks(low: float, high: float, max_intervals: int, min_step: float) -> np.ndarray:
    """Return tick values between the limits, spaced by 1, 2 or 5 times a power of ten."""
    raw_step = max((high - low) / max_intervals, min_step)
    step = next(
        s
        for s in np.array([1, 2, 5, 10]) * 10.0 ** math.floor(math.log10(raw_step))
        if s >= raw_step
    )
    return np.arange(math.ceil(low / step), math.floor(high / step) + 1) * step


class _Plot(Canvas):
    """A canvas with a title, subtitle and legend. Calling ``scale`` adds the y-axis."""

    def __init__(self, station: str, subtitle: str, legend: dict[str, str]):
        super().__init__(WIDTH, HEIGHT)
        self.title = f"{station}: {subtitle}"
        max_chars = (WIDTH - 2 * _MARGIN) // CHARACTER_WIDTH
        size = min(max(max_chars // max(len(station), 1), 1), 3)
        for i, line in enumerate(
            textwrap.wrap(station, max_chars, max_lines=3, placeholder=" (name cut)")
        ):
            self.text(_MARGIN, _MARGIN + 9 * i, line, "title", size)
        self.text(_MARGIN, 54, subtitle)
        for i, (name, colour) in enumerate(legend.items()):
            left = _LEFT + 240 * i
            self.box(left, 77, left + 11, 88, colour)
            self.text(left + 20, 83, name)

    def scale(
        self, x_range: tuple[float, float], values: Sequence[float], padding: float
    ) -> None:
        """Fit the axes to the data and draw the grid."""
        if np.abs(values).max() > _LARGEST_VALUE:
            self.text(_RIGHT, 83, _OFF_SCALE_NOTE, "title", align=1)
            self.title += f". {_OFF_SCALE_NOTE}"
        values = np.clip(values, -_LARGEST_VALUE, _LARGEST_VALUE)
        self.x_range, self.y_range = x_range, (
            min(values) - padding,
            max(values) + padding,
        )
        for tick in _ticks(*self.y_range, 7, 0.1):
            self.box(_LEFT, self.y(tick), _RIGHT, self.y(tick), "grid")
            self.text(_LEFT - 8, self.y(tick), f"{tick:g}", align=1)

    def x(self, value):
        """Convert a month, year or decade to a pixel column."""
        return np.interp(value, self.x_range, (_LEFT, _RIGHT))

    def y(self, value):
        """Convert a data value to a pixel row."""
        return np.interp(value, self.y_range, (_BOTTOM, _TOP))

    def bar(
        self, position: float, slot_width: float, value: float, colour: str, places: int
    ) -> None:
        """Draw a bar from zero within ``slot_width`` x-axis units, with a value label above it if the label fits."""
        centre = self.x(position)
        width = (_RIGHT - _LEFT) * slot_width / (self.x_range[1] - self.x_range[0])
        top, bottom = sorted(self.y([0, value]))
        half_width = min(max(width - 3, 0), _MAX_BAR_WIDTH) / 2
        self.box(centre - half_width, top, centre + half_width, bottom, colour)
        value_label = f"{value:.{places}f}"
        if size := min(int(width / ((len(value_label) + 0.5) * CHARACTER_WIDTH)), 2):
            self.text(centre, top - 10, value_label, size=size, align=0.5)

    def label(self, value: float, text: str) -> None:
        """Draw an x-axis tick label."""
        self.text(self.x(value), _BOTTOM + 18, text, align=0.5)


def _plot_rainfall(plot: _Plot, points: list[dict]) -> None:
    plot.scale((0.5, 12.5), [0, 1, *(point["avg_rain"] for point in points)], 0)
    for month, name in enumerate(MONTH_NAMES, start=1):
        plot.label(month, name)
    for point in points:
        plot.bar(point["month"], 1, point["avg_rain"], "blue", places=0)


def _plot_temperatures(plot: _Plot, points: list[dict]) -> None:
    years, highs, lows = (
        np.array([point[name] for point in points])
        for name in ("year", "avg_tmax", "avg_tmin")
    )
    plot.scale((years[0] - 1, years[-1] + 1), [*highs, *lows], 0.5)
    for year in _ticks(*plot.x_range, 10, 1):
        plot.label(year, f"{year:.0f}")
    # Split the line at missing years, and draw an isolated year as a dot.
    for segment in np.split(
        np.arange(len(years)), np.flatnonzero(np.diff(years) > 1) + 1
    ):
        for values, colour in ((highs, "orange"), (lows, "blue")):
            xs = plot.x(years[segment])
            ys = plot.y(values[segment])
            if len(segment) > 1:
                plot.line(xs, ys, colour)
            else:
                plot.box(xs[0] - 1, ys[0] - 1, xs[0] + 2, ys[0] + 2, colour)


def _plot_decades(plot: _Plot, points: list[dict]) -> None:
    plot.scale(
        (points[0]["decade"] - 5, points[-1]["decade"] + 5),
        [0, 1, *(point["avg_tmax"] for point in points)],
        0,
    )
    for decade in _ticks(*plot.x_range, 11, 10):
        plot.label(decade, f"{decade:.0f}s")
    for point in points:
        plot.bar(
            point["decade"],
            10,
            point["avg_tmax"],
            "orange" if point["band"] == "warm" else "blue",
            places=1,
        )


_BAND_LEGEND = {
    f"Below {chart_series.WARM_FROM_C}": "blue",
    f"{chart_series.WARM_FROM_C} or more": "orange",
}

# Maps each chart's series name to its plot function, subtitle and legend.
CHARTS = {
    "monthly_rainfall": (_plot_rainfall, "Mean rainfall by month (mm)", {}),
    "temperature_trend": (
        _plot_temperatures,
        "Annual mean temperature, complete years (deg C)",
        {"Daily maximum": "orange", "Daily minimum": "blue"},
    ),
    "decade_summary": (
        _plot_decades,
        "Mean daily maximum by decade (deg C)",
        _BAND_LEGEND,
    ),
}


def render_chart(
    chart: str, station: str, points: list[dict], year_range: str | None = None
) -> bytes:
    """Render one chart as a PNG from ``points`` in ascending order. ``year_range`` is appended to the subtitle."""
    plot_series, subtitle, legend = CHARTS[chart]
    plot = _Plot(
        station,
        f"{subtitle}, {year_range}" if year_range else subtitle,
        legend if points else {},
    )
    if points:
        plot_series(plot, points)
    else:
        plot.text(WIDTH / 2, HEIGHT / 2, "No data", align=0.5)
    return plot.png(plot.title)


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        titles, year_ranges = batch["title"].to_pylist(), batch["years"].to_pylist()
        for chart in CHARTS:
            pngs = [
                render_chart(chart, titles[i], points.as_py() or [], year_ranges[i])
                for i, points in enumerate(batch[chart])
            ]
            n_points = batch[chart].value_lengths().fill_null(0)
            columns = {
                "chart": [chart] * len(titles),
                "n_points": n_points,
                "png": pngs,
            }
            yield pa.record_batch(
                {"location_id": batch["location_id"], "name": batch["name"], **columns}
            )


def images(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Return location_id, name, chart, n_points and png for each chart of every station that has a name or a reading.

    Titles start with the id, which identifies the station even if the font lacks glyphs for its name.
    """
    points = chart_series.points_by_station(readings)
    title = expr("concat_ws(' - ', 'Station ' || location_id, name)")
    stations = (
        locations.select("location_id", "name")
        .join(points, "location_id", "full")
        .withColumn("title", title)
    )
    n_cores = stations.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, locations.count() // _STATIONS_PER_TASK)
    return stations.repartition(n_partitions, xxhash64("location_id")).mapInArrow(
        _render_batches,
        "location_id bigint, name string, chart string, n_points int, png binary",
    )
