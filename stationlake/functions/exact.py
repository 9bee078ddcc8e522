"""Exact sums, means and comparisons based on the printed decimal representation of a double.

Floating-point addition accumulates error: the mean of 97 copies of 0.7 is not 0.7, and a mean of exactly
11.75 may round up or down depending on partitioning. Casting every value to a decimal
fixes this but makes an aggregation about ten times slower.

Instead, each value is split into integer parts: tenths, the remaining billionths (nanos), the next
nine decimal places (attos) and nine more (rontos). Integer addition in a double is exact and order-independent
up to 2**53; beyond that a sum loses precision instead of failing the job. Values with one
decimal place, which is nearly all of them, are never cast to a decimal. Values of 1e14 or more are
summed separately in floating point, so they neither overflow nor reduce the precision of the other parts.

An *exact sum* is a struct of those five sums and the value count ``n``. The functions take
column names and expect finite values or nulls.
"""

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

_PARTS = ("huge", "tenths", "nanos", "attos", "rontos")
# Scale factor for summing huge values. Dividing by a power of two is lossless.
_HUGE_UNIT = f"{2**64}D"


def _split_into_parts(value: str) -> tuple[str, ...]:
    is_huge = f"abs({value}) >= 1e14"
    needs_decimal = f"rint({value} * 10) / 10 != {value} AND NOT {is_huge}"
    decimal_value = f"try_cast({value} AS decimal(33, 18))"
    # Only values with magnitude below one can print with more than 18 decimal places.
    residual = (
        f"try_cast({value} AS decimal(28, 27)) - try_cast({value} AS decimal(19, 18))"
    )
    return (
        f"if({is_huge}, {value} / {_HUGE_UNIT}, 0D)",
        f"if({needs_decimal}, {decimal_value} div 0.1BD, if({is_huge}, 0D, rint({value} * 10)))",
        f"if({needs_decimal}, {decimal_value} % 0.1BD div 1e-9BD, 0D)",
        f"if({needs_decimal}, {decimal_value} % 1e-9BD div 1e-18BD, 0D)",
        f"if({needs_decimal} AND abs({value}) < 1, ({residual}) div 1e-27BD, 0D)",
    )


def _to_nanos(tenths: str, nanos: str, attos: str, rontos: str) -> str:
    return f"(({tenths}) * 1e8 + ({nanos}) + ({attos}) / 1e9 + ({rontos}) / 1e18)"


def _divide_parts(parts: Iterable[str], divisor: str) -> Column:
    huge, *integer_parts = parts
    return expr(
        f"({huge}) / {divisor} * {_HUGE_UNIT} + {_to_nanos(*integer_parts)} / ({divisor} * 1e9)"
    )


def _part_fields(total: str) -> list[str]:
    return [f"{total}.{part}" for part in _PARTS]


def exact_sum(
    value: str, *, weight: str | None = None, over: WindowSpec | None = None
) -> Column:
    """Aggregate ``value`` into an exact sum with the same name, counting each row ``weight`` times."""
    if weight:
        terms = [
            f"sum(if({value} IS NULL, 0, {weight}))",
            *(f"sum({p} * {weight})" for p in _split_into_parts(value)),
        ]
    else:
        terms = [
            f"count({value})",
            *(f"sum({part})" for part in _split_into_parts(value)),
        ]
    fields = [expr(term).over(over) if over else expr(term) for term in terms]
    return struct(
        *(field.alias(name) for field, name in zip(fields, ("n", *_PARTS)))
    ).alias(value)


def exact_sums(*columns: str) -> list[Column]:
    """Return one exact sum per column, aliased to the column's name."""
    return [exact_sum(column) for column in columns]


def exact_array_sum(values: str) -> Column:
    """Return the exact sum of an array column or SQL expression. The array must not contain nulls."""
    sums = (
        expr(f"aggregate({values}, 0D, (so_far, item) -> so_far + {part})")
        for part in _split_into_parts("item")
    )
    return struct(
        expr(f"size({values}) AS n"),
        *(total.alias(name) for total, name in zip(sums, _PARTS)),
    )


def merged(total: str) -> Column:
    """Merge partial exact sums into one exact sum per group."""
    return struct(
        *(F.sum(f"{total}.{name}").alias(name) for name in ("n", *_PARTS))
    ).alias(total)


def mean(total: str) -> Column:
    """Return the unrounded mean. Means that are equal as decimals produce the same double."""
    return _divide_parts(_part_fields(total), f"nullif({total}.n, 0)")


def deviation(value: str, total: str) -> Column:
    """Return ``value`` minus the mean of ``total``. The sign is exact: zero only if the two are equal."""
    diffs = (
        f"{part} * {total}.n - {summed}"
        for part, summed in zip(_split_into_parts(value), _part_fields(total))
    )
    return _divide_parts(diffs, f"nullif({total}.n, 0)")


def _long_divide(total: str, divisor: str) -> Column:
    """Divide an exact sum, returning a struct of the quotient's whole tenths and its remaining part as a decimal."""
    huge, tenths, *low_parts = _part_fields(total)
    nanos, attos, rontos = (f"cast({part} AS decimal(18, 0))" for part in low_parts)
    low_sum = f"({nanos} * {10**18}BD + {attos} * {10**9}BD + {rontos})"
    tenth = f"{10**26}BD"
    dividend = f"({huge} * {_HUGE_UNIT} * 10 + {tenths} + ({low_sum} - pmod({low_sum}, {tenth})) div {tenth})"
    remainder = f"try_cast(pmod({dividend}, {divisor}) AS decimal(10, 0)) * {tenth} + pmod({low_sum}, {tenth})"
    divisible = f"nanvl({dividend} - pmod({dividend}, {divisor}), {dividend})"
    return expr(f"struct({divisible} / {divisor}, ({remainder}) / {divisor})")


def sort_key(total: str) -> Column:
    """Return a struct that sorts exact sums by value at full precision."""
    return _long_divide(total, "1")


def mean_sort_key(total: str) -> Column:
    """Return a struct that sorts exact sums by mean, even when two means round to the same double."""
    return _long_divide(total, f"nullif({total}.n, 0)")


def _divide_and_round(total: str, divisor: str) -> Column:
    # Find the nearest rounding midpoint in floating point, then compare against it using the exact integer parts.
    huge, tenths, nanos, attos, rontos = _part_fields(total)
    midpoint = (
        f"(rint(({tenths} + {nanos} / 1e8 + {attos} / 1e17) / {divisor} - 0.5D) + 0.5D)"
    )
    offset = _to_nanos(f"{tenths} - {midpoint} * {divisor}", nanos, attos, rontos)
    rounded = expr(
        f"({midpoint} + sign(2 * sign({offset}) + sign({midpoint})) / 2) / 10"
    )
    return when(
        col(huge) != 0, F.round(_divide_parts(_part_fields(total), divisor), 1)
    ).otherwise(rounded)


def rounded_total(total: str) -> Column:
    """Round the sum to one decimal place, with ties away from zero. Return null if there are no values."""
    return _divide_and_round(total, "1")


def rounded_mean(total: str) -> Column:
    """Round the mean to one decimal place, with ties away from zero. Return null if there are no values."""
    return _divide_and_round(total, f"nullif({total}.n, 0)")
