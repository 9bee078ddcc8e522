"""Raw station lines to monthly records.

A data line is a four-digit year, a month of one or two digits and at least five cells, one per
metric::

    2026   2    6.9*    2.3       6     ---    47.5#  Provisional

A trailing ``*`` marks an estimate, ``#`` after sunshine an automatic sensor, and ``---`` a missing
value. Any cell that is not a finite number is missing too, and then never counts as estimated.

Finding a line's month is cheap and reading its cells is not, so these are separate steps: a job
that keeps few of the lines reads only their cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    ltrim,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    when,
)

from stationlake.errors import NoRecordsError
from stationlake.functions.values import (
    WHITE_SPACE,
    parse_number,
    finite_columns,
    is_blank,
    trim_whitespace,
)
from stationlake.schema import (
    FILE_KEY,
    FLAG_BY_METRIC,
    LINE_KEY,
    METRICS,
    METRICS_AND_FLAGS,
)

# The marks of the station file format.
PROVISIONAL = "Provisional"
MISSING = "---"
ESTIMATED = "*"
AUTOMATIC_SENSOR = "#"

_YEAR_AND_MONTH = r"^\s*\d{4}\s+\d\d?"
# A word is a cell if anything is left of it without the provisional mark.
_DATA_LINE = _YEAR_AND_MONTH + rf"\s+(?:{PROVISIONAL}\s*)*+\S+" * len(METRICS)
_NUMERIC_CHARS_ONLY = rf"^[-.0123456789{ESTIMATED}{AUTOMATIC_SENSOR}{WHITE_SPACE}]*\z"

_PLAIN_VALUE = rf"-?\d{{1,4}}\.?\d?[{ESTIMATED}]?"
_PLAIN_LINE = (
    _YEAR_AND_MONTH
    + rf"\s+(?:{_PLAIN_VALUE}|{MISSING})" * (len(METRICS) - 1)
    + rf"\s+(?:{_PLAIN_VALUE}{AUTOMATIC_SENSOR}?|{MISSING})(?!\S)"
)

_LINES_PER_BLOCK = 256


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Every line once, however often it was landed.

    Consecutive lines of a file travel as one block, which is cheaper than shuffling them singly and
    keeps them in order. Blocks have a fixed size, so even a huge file is spread over all tasks.
    """
    return (
        lines.groupBy(*FILE_KEY, expr(f"line_no div {_LINES_PER_BLOCK}"))
        .agg(collect_set(struct("line_no", "line_text")).alias("lines"))
        .select(*FILE_KEY, inline(sort_array("lines")))
    )


def is_data_line() -> Column:
    """Whether ``line_text`` holds a month's record."""
    return col("line_text").rlike(_DATA_LINE)


def is_plain_line() -> Column:
    """Whether every cell is an everyday value or the missing mark, which is true of nearly all data lines."""
    return col("line_text").rlike(_PLAIN_LINE)


def is_provisional() -> Column:
    """Whether ``line_text`` carries the provisional mark."""
    return col("line_text").contains(PROVISIONAL)


def _strip_leading_whitespace(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE))


def _parse_leading_integer(text: Column, width: int) -> Column:
    # A join tests a nullable key for null first, which would work it out a second time.
    return coalesce(
        substring(_strip_leading_whitespace(text), 1, width).try_cast("int"), lit(0)
    )


def parse_year() -> Column:
    """The year of a data line."""
    return _parse_leading_integer(col("line_text"), 4)


def parse_month() -> Column:
    """The month number of a data line, which need not be a calendar month."""
    after_year = substr(_strip_leading_whitespace(col("line_text")), lit(5))
    return _parse_leading_integer(after_year, 2)


def data_lines(lines: DataFrame) -> DataFrame:
    """Only the data lines, with their ``year`` and ``month``. Repeated rows stay repeated."""
    return lines.filter(is_data_line()).withColumns(
        {"year": parse_year(), "month": parse_month()}
    )


def get_distinct_data_lines(lines: DataFrame) -> DataFrame:
    """``data_lines`` with every line once.

    A glance at a line's start keeps notes and error pages out of the shuffle. Its cells are counted afterwards.
    """
    return data_lines(
        deduplicate_lines(lines.filter(col("line_text").rlike(_YEAR_AND_MONTH)))
    )


def split_on_whitespace(text: Column) -> Column:
    """A text that is not blank, split at ASCII white space."""
    return split(trim_whitespace(text), r"\s+")


def get_raw_cell(metric: str) -> Column:
    """The metric's cell with its marks, in the result of ``with_values``."""
    return col(f"{metric}_cell")


def _strip_markers(metric: str) -> Column:
    cell = (
        f"trim(TRAILING '{AUTOMATIC_SENSOR}' FROM {metric}_cell)"
        if metric == "sun_hours"
        else f"{metric}_cell"
    )
    # A failing cast is slow, so the missing mark is turned into null here.
    return expr(
        f"CASE WHEN startswith({cell}, '{MISSING}') THEN NULL "
        f"WHEN endswith({cell}, '{ESTIMATED}') THEN left({cell}, length({cell}) - 1) ELSE {cell} END"
    )


def with_parsed_values(rows: DataFrame) -> DataFrame:
    """Add the metrics, their flags and ``is_provisional`` of the data line in ``line_text``."""
    text = replace("line_text", lit(PROVISIONAL))
    flags = {
        flag: isnotnull(metric) & get_raw_cell(metric).contains(ESTIMATED)
        for metric, flag in FLAG_BY_METRIC.items()
    }
    return (
        rows.withColumns(
            {
                "words": split_on_whitespace(text),
                "has_only_figures": text.rlike(_NUMERIC_CHARS_ONLY),
            }
        )
        .withColumns(
            {
                f"{metric}_cell": get("words", place)
                for place, metric in enumerate(METRICS, start=2)
            }
        )
        .withColumns(
            {
                metric: parse_number(_strip_markers(metric), col("has_only_figures"))
                for metric in METRICS
            }
        )
        .withColumns(finite_columns(METRICS))
        .withColumns({**flags, "is_provisional": is_provisional()})
    )


def records(lines: DataFrame) -> DataFrame:
    """One record per data line, however often the line was landed."""
    parsed = with_parsed_values(get_distinct_data_lines(lines))
    return parsed.select(
        *LINE_KEY, "year", "month", *METRICS_AND_FLAGS, "is_provisional"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every other line, once, with the reason why it is no data line."""
    reason = (
        when(is_blank("line_text"), "blank")
        .when(col("line_text").rlike(rf"{_YEAR_AND_MONTH}(?!\S)"), "too_few_cells")
        .otherwise("not_data")
    )
    return (
        lines.filter(~is_data_line())
        .distinct()
        .select(*LINE_KEY, reason.alias("reason"), "line_text")
    )


def require_records(lines: DataFrame) -> None:
    """Fail unless there is a data line. The search ends at the first one."""
    if lines.filter(is_data_line()).isEmpty():
        raise NoRecordsError(
            "The station files hold no monthly record; check their layout."
        )
