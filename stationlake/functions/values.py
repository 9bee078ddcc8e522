"""Column expressions for parsing numbers and handling missing values and blank strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, expr, isnull, lit, when

WHITE_SPACE = " \t\n\v\f\r"

# An ASCII decimal with optional sign and exponent. Spark's cast alone would also accept "1.5d" or "NaN".
_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_number(text: Column, is_prevalidated: Column) -> Column:
    """Parse a string as a double, returning null if it is not a valid number.

    The regex match is slower than the cast. ``is_prevalidated`` skips it for rows known to
    contain no letters or control characters, for which the cast alone is strict enough.
    """
    return when(is_prevalidated | text.rlike(_NUMBER), text.try_cast("double"))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity.

    Written as a multiplication so that a not-null filter on the result is still pushed down to the scan.
    """
    return expr(f"{name} * if(abs({name}) < double('inf'), 1D, NULL)")


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Apply ``finite_or_null`` to several columns, returning a mapping for ``withColumns``."""
    return {name: finite_or_null(name) for name in names}


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the given range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace. Spark's ``trim`` strips spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(name: str) -> Column:
    """Check whether a string is null, empty or only ASCII whitespace."""
    return isnull(name) | ~col(name).rlike(r"\S")
