"""Structured Streaming jobs over the raw station files.

Each run processes the files that have arrived since the last run with the same ``output`` and returns
the cumulative result. ``files_per_batch`` limits the size of a micro-batch. If ``every`` is set to a
trigger interval, such as ``"5 minutes"``, the job runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.store import read_store
from stationlake.sources.tables import stream_station_lines
from stationlake.streaming.alerts import RecordAlerts
from stationlake.streaming.monitoring import FeedHealth, SilentStations
from stationlake.streaming.records import DecadeTrends, MonthlyRecords


def stream_ingest_station_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert monthly records into a table and route non-data lines to a separate one.

    The more recent file takes precedence, regardless of arrival order. Use
    ``streaming.records.MonthlyRecords`` to read both tables.
    """
    lines = stream_station_lines(spark, data_dir, files_per_batch)
    return MonthlyRecords(spark, output).follow(lines, every)


def stream_decade_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the decade report incrementally, replacing earlier values with their corrections."""
    lines = stream_station_lines(spark, data_dir, files_per_batch)
    return DecadeTrends(spark, output).follow(lines, every)


def stream_record_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert for each new month that breaks a stored heat, frost or rainfall record.

    A month is new if it is later than the station's latest stored month. Records are tracked per calendar
    month and require at least ten stored values. Each batch publishes its ``new_alerts``.
    """
    lines = stream_station_lines(spark, data_dir, files_per_batch)
    return RecordAlerts(spark, read_store(spark, data_dir), output).follow(lines, every)


def stream_daily_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count files, records and skipped lines per day to detect upstream changes or failures.

    Each line is counted once, on the UTC date of its file drop, even if it arrives late or is redelivered.
    """
    lines = stream_station_lines(spark, data_dir, files_per_batch)
    return FeedHealth(spark, output).follow(lines, every)


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Report gaps in each station's deliveries and when deliveries resume.

    A gap is more than 62 days without a file that contains data. An ongoing gap is measured up
    to the latest file drop in the stream and has no ``resumed_at``.
    """
    lines = stream_station_lines(spark, data_dir, files_per_batch)
    return SilentStations(spark, output).follow(lines, every)
