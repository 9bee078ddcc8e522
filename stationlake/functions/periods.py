"""Seasons, decades and month arithmetic over the ``year`` and ``month`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, get, lit, when

# Meteorological seasons and short month names.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# First and last year of the standard thirty-year climate normal.
NORMAL_PERIOD = (1991, 2020)


def season() -> Column:
    """Return the month's season. Months outside 1 to 12 default to Autumn."""
    cases = " ".join(
        f"WHEN month IN {months} THEN '{name}'" for name, months in SEASONS.items()
    )
    return expr(f"CASE {cases} ELSE 'Autumn' END").alias("season")


def decade() -> Column:
    """Round the year down to a multiple of ten."""
    return expr("year - pmod(year, 10)").alias("decade")


def decade_label() -> Column:
    """Format the ``decade`` column as a label such as ``1990s``."""
    return concat(col("decade").cast("string"), lit("s"))


def month_name() -> Column:
    """Return the abbreviated name of a calendar month."""
    return get(lit(list(MONTH_NAMES)), col("month") - 1).alias("month_name")


def is_calendar_month() -> Column:
    """Check that the month is 1 to 12. Input files and the store also contain values such as 0 and 13."""
    return col("month").between(1, 12)


def days_in_month() -> Column:
    """Return the number of days in the Gregorian month, or null for months outside 1 to 12."""
    return when(is_calendar_month(), expr("day(last_day(make_date(year, month, 1)))"))


def month_code() -> Column:
    """Return ``yyyymm`` as a number. It sorts correctly for any two-digit month, even outside 1 to 12."""
    return expr("year * 100 + month")


def month_index(year: str = "year", month: str = "month") -> Column:
    """Return the number of calendar months since year 0, so that consecutive months differ by one."""
    return expr(f"{year} * 12 + {month} - 1").alias("month_index")


def year_and_month(index: str, prefix: str) -> list[Column]:
    """Convert a month index back to the columns ``<prefix>_year`` and ``<prefix>_month``."""
    return [
        expr(f"int({index} div 12)").alias(f"{prefix}_year"),
        expr(f"int({index} % 12 + 1)").alias(f"{prefix}_month"),
    ]


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
