"""Data quality jobs for the loader's input and the store. None of them modifies the data it checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.errors import ConstraintError
from stationlake.operators import (
    extremes,
    loading,
    merging,
    quality,
    register,
    spelling,
    suspects,
    versions,
)
from stationlake.sources.releases import publish
from stationlake.sources.scratch import discarding_staged, staged
from stationlake.sources.store import read_readings, read_store
from stationlake.sources.tables import (
    read_register,
    read_station_lines,
    read_table,
    read_tidy_lines,
)


def check_load_constraints(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Publish all violations of the store's constraints in the tidy files and the register.

    With ``strict``, raise ``ConstraintError`` after publishing unless all violations are warnings.
    """
    file_violations = loading.find_violations(
        loading.parse_body_lines(read_tidy_lines(spark, data_dir))
    )
    register_violations = register.violations(
        read_register(spark, data_dir, required=False)
    )
    violations = publish(
        file_violations.unionByName(register_violations), output, "load_violations"
    )
    if strict and (
        n_errors := violations.filter(~col("rule").isin(*loading.WARNINGS)).count()
    ):
        raise ConstraintError(
            f"The input breaks the store's rules {n_errors} times; see the load_violations table."
        )
    return violations


def match_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown names in the raw files and the register to stored stations.

    Merges match names exactly, so a misspelling creates a duplicate station. ``n_edits`` is the edit
    distance (0 or 1), ignoring case and spacing. Ties go to the lowest station id; a name with no match
    is probably a new station.
    """
    locations = read_table(spark, data_dir, "locations")
    entries = read_register(spark, data_dir, required=False)
    unknown_names = staged(
        spelling.find_unknown_names(
            read_station_lines(spark, data_dir), entries, locations
        )
    )
    return spelling.with_suggested_station(unknown_names, locations)


def reconcile_files_with_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish stored values that differ from the raw files, for review before an upsert overwrites them.

    There is a row for each metric whose value or estimate flag differs from the month's current version.
    Months present on only one side are not reported.
    """
    months = versions.get_current_versions(read_station_lines(spark, data_dir))
    return publish(
        merging.diff_metrics(read_store(spark, store_dir or data_dir), months),
        output,
        "contradictions",
    )


def check_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a duplicate key, null key or null required column. Other jobs assume there are none."""
    return quality.count_key_violations(read_store(spark, data_dir))


@discarding_staged()
def check_store_references(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish referential integrity violations: orphaned observations and unreferenced or shared rows.

    ``row_id`` is an observation id for the ``missing_`` rules, a metrics row id for ``shared_metrics``
    and ``unused_metrics``, and a station id for ``empty_station``.
    """
    return publish(
        quality.find_referential_violations(read_store(spark, data_dir)),
        output,
        "broken_links",
    )


def check_value_plausibility(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish physically impossible readings, with the rule that each one violates.

    The rules cover an invalid month, a minimum above the maximum, negative rainfall, and frost days
    or sunshine hours that are negative or exceed the limit for the month.
    """
    return publish(
        quality.find_implausible_readings(read_readings(spark, data_dir)),
        output,
        "implausible_readings",
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and completeness of each metric per station."""
    return quality.compute_coverage(read_readings(spark, data_dir))


def estimated_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of estimated values per metric and decade."""
    return quality.compute_estimated_shares(read_readings(spark, data_dir))


def measured_only_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's calendar-month means with and without estimated values."""
    return quality.compare_means_without_estimates(read_readings(spark, data_dir))


def record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each station's time series, per metric.

    A gap is a run of months without a value between two months that have one, whether the rows
    are missing or the values are null.
    """
    return quality.find_gaps(read_readings(spark, data_dir))


def copied_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years of data that are duplicated across stations.

    A year is a duplicate if its twelve maxima, minima and rainfall values all match. ``group_id`` is the
    lowest station id in the duplicate group.
    """
    return quality.find_duplicate_years(read_readings(spark, data_dir))


def clip_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers by repeating three-sigma clipping until convergence.

    Each station, calendar month and temperature metric is clipped independently. Each outlier is returned
    with the iteration that removed it and the final mean of the remaining values.
    """
    return extremes.clipped_outliers(read_readings(spark, data_dir))


def propose_keying_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    usual_range: float = suspects.USUAL_RANGE_C,
    output: str | None = None,
) -> DataFrame:
    """Publish suggested corrections for swapped temperatures, sign errors and factor-of-ten errors.

    A value is a candidate if it lies more than twice ``usual_range`` from the ``normal`` of the station's other
    years, or if its month's minimum is above the maximum. It is reported if reversing one ``mistake`` brings it
    closer to normal and within ``usual_range``. Each calendar month requires at least ten years of values.
    """
    return publish(
        suspects.find_keying_errors(read_readings(spark, data_dir), usual_range),
        output,
        "proposed_corrections",
    )
