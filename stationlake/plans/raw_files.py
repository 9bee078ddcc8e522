"""Jobs that parse raw station files, merge their versions and audit them."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stationlake.operators import feed_audit, parsing, versions
from stationlake.sources import tidy_csv
from stationlake.sources.releases import publish, publishing
from stationlake.sources.tables import read_station_lines, read_table


def land_station_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the raw file lines and publish them as the Parquet table ``station_lines``.

    Listing and opening millions of small text files takes longer than processing their content. Downstream
    jobs can use the output as their data directory to read a few large files instead.
    """
    return publish(
        parsing.deduplicate_lines(read_station_lines(spark, data_dir)),
        output,
        "station_lines",
    )


def parse_station_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw station files into one tidy record per data line and publish them as CSV.

    Fails before writing anything if no file contains a record. Reports the record count and year range.
    """
    lines = read_station_lines(spark, data_dir)
    parsing.require_records(lines)
    record_stats = Observation()
    records = parsing.records(lines).observe(
        record_stats,
        count("*").alias("n_records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    with publishing(spark, output) as release:
        path = f"{release.path}/{tidy_csv.TIDY_RECORDS}"
        tidy_csv.write_records(records, path)
        release.report(**record_stats.get)
    return tidy_csv.read_records(spark, path)


def summarise_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and records in each delivered file, and flag files with no data.

    A file is identified by station and delivery time. Its first and last year come from its first and last
    data lines, so out-of-order files can be spotted.
    """
    return feed_audit.file_summaries(read_station_lines(spark, data_dir))


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every line that the parser rejects, with the reason, so that missing months can be traced.

    The reason is ``blank``, ``too_few_cells`` for a line that has a date but fewer than five cells, or
    ``not_data``.
    """
    return publish(
        parsing.get_rejected_lines(read_station_lines(spark, data_dir)),
        output,
        "quarantine",
    )


def audit_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw cell values that parse to null, with their cell and station counts.

    The missing-value marker is expected and not listed. A value used by many stations suggests a
    notation that the parser should support.
    """
    return feed_audit.unparseable_cells(read_station_lines(spark, data_dir))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coordinates and elevation in each station's file header with the stored station.

    Uses the last site line of the latest file. The status is ``agrees``, ``differs``, or ``unknown``
    if no stored station has exactly that name.
    """
    return feed_audit.compare_headers(
        read_station_lines(spark, data_dir), read_table(spark, data_dir, "locations")
    )


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file from the same station.

    Compares the tokens of the data lines in order, ignoring headers and whitespace. Each duplicate is
    returned with the time its content was first delivered.
    """
    return feed_audit.redelivered_files(read_station_lines(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct station and station-month counts in the files, per decade and overall.

    Scans the data once and shuffles only sketches. The error is typically within 1%.
    """
    return feed_audit.approximate_coverage(read_station_lines(spark, data_dir))


def merge_corrected_months(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the latest record for each station and month.

    The month's last line in the latest file replaces the whole record, even where it lacks a value that
    an earlier version had. Months omitted from later files are retained.
    """
    return publish(
        versions.merge_month_versions(read_station_lines(spark, data_dir)),
        output,
        "merged_months",
    )


def month_revision_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every version of each station-month with its validity interval (SCD Type 2).

    A change to a value or the provisional flag starts a new version; a change to an estimate flag does
    not. The current version has a null ``valid_to``.
    """
    return publish(
        versions.revision_history(read_station_lines(spark, data_dir)),
        output,
        "revision_history",
    )


def records_as_of(
    spark: SparkSession, data_dir: str, *, instant: str = "2026-07-01T00:00:00Z"
) -> DataFrame:
    """Return a snapshot of the monthly records as of ``instant``, to reproduce a past report."""
    lines_as_of = read_station_lines(spark, data_dir).filter(
        col("dropped_at") <= lit(instant).cast("timestamp")
    )
    return versions.get_current_versions(lines_as_of).select(*versions.RECORD_COLUMNS)


def provisional_effect_on_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's annual aggregates with and without its provisional months.

    There is a row for each year in which the current version of a month is still provisional. The
    ``_final`` columns exclude those months.
    """
    return versions.provisional_effect(read_station_lines(spark, data_dir))


def provisional_revision_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much provisional values change before they become final.

    For each metric, the first provisional line of a month is compared with its current version, if that
    is final and both values are non-null.
    """
    return versions.revision_sizes(read_station_lines(spark, data_dir))


def sunshine_sensor_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each station switched to an automatic sunshine sensor, and compare the readings.

    ``ratio`` is automatic divided by manual sunshine, summed over the calendar months measured by both.
    Stations with only one sensor type are excluded.
    """
    return versions.detect_sensor_changes(read_station_lines(spark, data_dir))
