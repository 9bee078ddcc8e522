"""Load tidy CSV lines into a new store.

A tidy file has a header followed by twelve unquoted fields per line: year, month, and each metric
followed by its flag. Fields are parsed by position regardless of the header. Malformed lines are
kept and tagged with a ``fault`` code instead of being dropped or failing the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    when,
)

from stationlake.functions import exact
from stationlake.functions.periods import is_calendar_month, month_code, season
from stationlake.functions.values import parse_number, finite_columns, is_blank
from stationlake.operators import hot_keys, ids
from stationlake.operators.register import get_latest_entries
from stationlake.schema import (
    FLAGS,
    METRICS,
    METRICS_AND_FLAGS,
    MONTH_KEY,
    STATION_ATTRIBUTES,
)
from stationlake.sources.releases import TableWriter
from stationlake.sources.scratch import checkpoint
from stationlake.sources.store import Store

TIDY_FIELDS = ("year", "month", *METRICS_AND_FLAGS)
# Literals used in tidy files for missing values and true flags.
_MISSING_TEXTS = ("", "nan")
_TRUE_FLAG = "True"
# Matches the common case: a well-formed date and metric values with only numeric characters.
_PLAIN_LINE = r"^\d{1,4},\d{1,2}" + ",[-.0123456789]*,[^,]*" * len(METRICS)

# Validation rules that are reported but do not block a station from loading.
WARNINGS = ("month_range",)

_MONTH_CODES = 1_000_000


def _field(name: str) -> Column:
    return get("fields", TIDY_FIELDS.index(name))


def _parse_date_part(name: str, max_digits: int) -> Column:
    return when(
        col("is_plain") | _field(name).rlike(rf"^\d{{1,{max_digits}}}\z"),
        _field(name).try_cast("int"),
    )


def _parse_metric(metric: str) -> Column:
    return when(
        ~_field(metric).isin(*_MISSING_TEXTS),
        parse_number(_field(metric), col("is_plain")),
    )


def parse_body_lines(tidy_lines: DataFrame) -> DataFrame:
    """Parse each non-blank line after the header into typed columns and a ``fault`` code (null if well-formed)."""
    text = col("line_text")
    without_line_end = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    parse_failures = array(
        *(isnull(metric) & ~_field(metric).isin(*_MISSING_TEXTS) for metric in METRICS)
    )
    fault = (
        when(size("fields") != len(TIDY_FIELDS), "field_count")
        .when(isnull("year") | isnull("month"), "bad_date")
        .when(array_contains(parse_failures, True), "bad_value")
    )
    return (
        tidy_lines.filter((col("line_no") > 1) & ~is_blank("line_text"))
        .withColumns(
            {
                "fields": split(without_line_end, ","),
                "is_plain": text.rlike(_PLAIN_LINE),
            }
        )
        .withColumns(
            {
                "year": _parse_date_part("year", 4),
                "month": _parse_date_part("month", 2),
                **{metric: _parse_metric(metric) for metric in METRICS},
                **{flag: _field(flag) == _TRUE_FLAG for flag in FLAGS},
            }
        )
        .withColumns(finite_columns(METRICS))
        .select("station", "line_no", *TIDY_FIELDS, fault.alias("fault"))
    )


def find_violations(parsed_lines: DataFrame) -> DataFrame:
    """Return the rule, station and position of each invalid line, reporting only the first matching rule."""
    lines = checkpoint(parsed_lines.select(*MONTH_KEY, "line_no", "fault"))
    duplicates = (
        hot_keys.find_duplicates(lines.filter("fault IS NULL"), MONTH_KEY, "line_no")
        .filter("line_no > first_member")
        .select("station", "line_no", lit("repeated_month").alias("repeat"))
    )
    line_fault = coalesce("fault", when(~is_calendar_month(), "month_range"))
    invalid_lines = lines.select(
        "station", "line_no", line_fault.alias("fault")
    ).filter("fault IS NOT NULL")
    return invalid_lines.join(duplicates, ["station", "line_no"], "full").selectExpr(
        "coalesce(repeat, fault) AS rule", "station", "bigint(line_no) AS position"
    )


def failed_stations(parsed_lines: DataFrame) -> DataFrame:
    """Return the stations that cannot be loaded, with the line count and first line number per failure reason."""
    return (
        parsed_lines.groupBy(*MONTH_KEY, "fault")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .filter("fault IS NOT NULL OR n_lines > 1")
        .groupBy("station", coalesce("fault", lit("repeated_month")).alias("reason"))
        .agg(F.sum("n_lines").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def stored_values() -> list[Column]:
    """Return the metric and flag columns in their storage types, with flags cast to 0 or 1."""
    return [
        col(name).cast("int") if name in FLAGS else col(name)
        for name in METRICS_AND_FLAGS
    ]


def create_store(
    stations: DataFrame,
    monthly_records: DataFrame,
    register: DataFrame,
    write: TableWriter,
) -> Store:
    """Write the given stations' records (one per month) to the four tables and return the written store.

    Only stations get a generated surrogate key. A date id is its ``yyyymm``, and an observation id is
    the station id followed by ``yyyymm``. Records are therefore keyed and written once, and the
    ``observations`` and ``date_time`` tables are derived from their ids.
    """
    station_metadata = (
        stations.select(col("station").alias("name"))
        .distinct()
        .join(get_latest_entries(register), "name", "left")
    )
    tables = write(
        locations=station_metadata.select(
            ids.surrogate_id(["name"]).alias("location_id"), "name", *STATION_ATTRIBUTES
        )
    )
    station_ids = tables["locations"].select(
        "location_id", col("name").alias("station")
    )
    # Excluded stations are not limited to one row per month and could skew the join, so prefilter their rows.
    keyed_records = hot_keys.bloom_prefilter(
        monthly_records, station_ids.select("station")
    ).join(station_ids, "station")
    metric_id = (col("location_id") * _MONTH_CODES + month_code()).alias("metric_id")
    tables |= write(weather_metrics=keyed_records.select(metric_id, *stored_values()))
    observations = tables["weather_metrics"].selectExpr(
        "metric_id AS observation_id",
        f"metric_id div {_MONTH_CODES} AS location_id",
        f"metric_id % {_MONTH_CODES} AS date_id",
        "metric_id",
    )
    date_ids = observations.select("date_id").distinct()
    dates = date_ids.selectExpr(
        "date_id", "int(date_id div 100) AS year", "int(date_id % 100) AS month"
    )
    return Store(
        **tables,
        **write(observations=observations, date_time=dates.select("*", season())),
    )


def store_content(store: Store) -> DataFrame:
    """Return every monthly record in the store with its station attributes and season."""
    return store.named_readings().select(
        "station", *STATION_ATTRIBUTES, "year", "month", "season", *stored_values()
    )


def station_summaries(store: Store) -> DataFrame:
    """Return each station's attributes, year range and summary statistics."""
    return (
        store.readings()
        .groupBy("location_id")
        .agg(
            count("*").alias("n_observations"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count_if(greatest(*FLAGS)).alias("n_estimated"),
            *exact.exact_sums("tmax_c", "tmin_c", "rain_mm"),
        )
        .join(store.locations, "location_id")
        .select(
            col("name").alias("station"),
            *STATION_ATTRIBUTES,
            "n_observations",
            "first_year",
            "last_year",
            "n_estimated",
            exact.rounded_mean("tmax_c").alias("avg_tmax"),
            exact.rounded_mean("tmin_c").alias("avg_tmin"),
            exact.rounded_total("rain_mm").alias("total_rain"),
        )
    )
