"""Build rainfall, temperature and decade charts per station, as data series and PNG images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, format_string, length

from stationlake.operators import chart_images, chart_series
from stationlake.sources.binary_files import save_files_lazily
from stationlake.sources.releases import publish, publishing
from stationlake.sources.store import read_readings, read_store

_STATIONS_PER_FOLDER = 1000


def chart_monthly_rainfall(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each station's mean rainfall per calendar month."""
    return publish(
        chart_series.monthly_rainfall(read_readings(spark, data_dir)),
        output,
        "monthly_rainfall",
    )


def chart_temperature_trend(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each station's annual mean maximum and minimum temperatures, for complete years only.

    A year is complete if all twelve months have both temperatures. A missing season would otherwise
    bias the annual mean.
    """
    return publish(
        chart_series.annual_temperatures(read_readings(spark, data_dir)),
        output,
        "temperature_trend",
    )


def chart_decade_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warm_from: float = chart_series.WARM_FROM_C,
    output: str | None = None,
) -> DataFrame:
    """Publish each station's mean maximum temperature per decade, classified as cool or warm."""
    return publish(
        chart_series.decade_bands(read_readings(spark, data_dir), warm_from),
        output,
        "decade_summary",
    )


def render_station_charts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Render each station's three charts as PNG files and return the file manifest.

    The executors write the files to the release directory; ``file`` is the path relative to it.
    """
    store = read_store(spark, data_dir)
    folder = expr(f"location_id div {_STATIONS_PER_FOLDER}")
    images = chart_images.images(store.readings(), store.locations).withColumns(
        {
            "file": format_string(
                "charts/%d/%d_%s.png", folder, "location_id", "chart"
            ),
            "n_bytes": length("png"),
        }
    )
    with publishing(spark, output) as release:
        return release.write(
            chart_files=save_files_lazily(images, release.path, "file", "png")
        )["chart_files"]
