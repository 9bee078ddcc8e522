"""Text and array column expressions that use only built-in Spark functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    inline_outer,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes aliased to ``data``, treating nulls as empty."""
    return text_or_empty().cast("binary").alias("data")


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def digest(value: Column) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, used as a compact shuffle key for long values."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns, preventing downstream filters and projections from re-evaluating it."""
    return inline_outer(array(struct_col))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column, element_type: str = "long") -> Column:
    """Return the inclusive cumulative sums of an array.

    Appending to an array copies it, so the sums are computed in blocks of about sqrt(n) elements.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast(f"array<{element_type}>"),
            lambda sums, value: concat(sums, array(element_at(sums, -1) + value)),
        )

    def split_blocks(values: Column) -> Column:
        block_size = (sqrt(size(values)) + 1).cast("int")
        return transform(
            sequence(lit(1), size(values) + 1, block_size),
            lambda pos: F.slice(values, pos, block_size),
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(
            transform(blocks, lambda sums: element_at(sums, -1)), lit(0)
        )
        shifted = zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda sums, offset: transform(
                F.slice(sums, 2, size(sums)), lambda value: value + offset
            ),
        )
        return flatten(shifted)

    return let(
        transform(let(numbers, split_blocks), lambda block: prefix_sums(block, lit(0))),
        merge_blocks,
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. Spans are structs of ``start`` and exclusive ``end``."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)[
        "covered"
    ]
