"""Per-file profiling and data quality checks for the raw feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationlake.functions.hashing import group_fingerprint, row_fingerprint
from stationlake.functions.periods import decade, decade_label
from stationlake.functions.values import finite_or_null
from stationlake.operators import hot_keys, parsing
from stationlake.operators.shapes import unpivot_metrics
from stationlake.schema import FILE_KEY, LINE_KEY, STATION_ATTRIBUTES
from stationlake.sources.scratch import checkpoint

# Matches the latitude, longitude and optional elevation in a header.
_SITE_PATTERN = r"Lat (-?\d+\.\d+) Lon (-?\d+\.\d+)(?:, (-?\d+) ?m)?"

_LINES_PER_BLOCK = 4096
_YEARS = 10_000
# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def line_masks(lines: DataFrame) -> DataFrame:
    """Encode each 64-line chunk of a file as ``seen``, ``data`` and ``provisional`` bitmasks.

    Bitwise OR is idempotent, so duplicate rows count once without shuffling every line.
    ``first`` and ``last`` pack the line number and year of the chunk's first and last data lines.
    """
    flagged = lines.select(
        *FILE_KEY,
        shiftright("line_no", 6).alias("run"),
        expr("shiftleft(1L, line_no & 63)").alias("bit"),
        when(
            parsing.is_data_line(),
            col("line_no").cast("long") * _YEARS + parsing.parse_year(),
        ).alias("dated"),
        parsing.is_provisional().alias("is_provisional"),
    )
    return flagged.groupBy(*FILE_KEY, "run").agg(
        bit_or("bit").alias("seen"),
        expr("bit_or(if(dated IS NOT NULL, bit, 0))").alias("data"),
        expr("bit_or(if(dated IS NOT NULL AND is_provisional, bit, 0))").alias(
            "provisional"
        ),
        F.min("dated").alias("first"),
        F.max("dated").alias("last"),
    )


def file_summaries(lines: DataFrame) -> DataFrame:
    """Return each file's line and record counts and the years of its first and last data lines."""
    return (
        line_masks(lines)
        .groupBy(*FILE_KEY)
        .agg(
            F.sum(bit_count("seen")).alias("n_lines"),
            F.sum(bit_count("data")).alias("n_records"),
            F.sum(bit_count("provisional")).alias("n_provisional"),
            pmod(F.min("first"), _YEARS).cast("int").alias("first_year"),
            pmod(F.max("last"), _YEARS).cast("int").alias("last_year"),
        )
        .withColumn("status", when(col("n_records") == 0, "no_data").otherwise("ok"))
    )


def unparseable_cells(lines: DataFrame) -> DataFrame:
    """Count cells and stations per metric and unparseable value, excluding the missing-value marker."""
    cells = unpivot_metrics(
        parsing.with_parsed_values(
            lines.filter(~parsing.is_plain_line() & parsing.is_data_line())
        ),
        LINE_KEY,
        lambda metric: {
            "cell_text": when(isnull(metric), parsing.get_raw_cell(metric))
        },
    )
    return (
        cells.filter(col("cell_text") != parsing.MISSING)
        .distinct()
        .groupBy("metric", "cell_text")
        .agg(count("*").alias("n_cells"), count_distinct("station").alias("n_stations"))
    )


def header_sites(lines: DataFrame) -> DataFrame:
    """Extract each station's coordinates and elevation from the latest site line in its files."""
    latest = (
        lines.filter(
            col("line_text").contains("Lat ") & col("line_text").rlike(_SITE_PATTERN)
        )
        .groupBy("station")
        .agg(max_by("line_text", struct("dropped_at", "line_no")).alias("line_text"))
    )
    attributes = (
        regexp_extract("line_text", _SITE_PATTERN, group).try_cast("double").alias(attr)
        for group, attr in enumerate(STATION_ATTRIBUTES, start=1)
    )
    return latest.select("station", *attributes)


def compare_headers(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Compare each header with the stored station. An attribute missing on either side is not a conflict."""
    stored = locations.select(
        col("name").alias("station"),
        "location_id",
        struct(*STATION_ATTRIBUTES).alias("stored"),
    )
    conflicts = array(
        *(
            finite_or_null(attr) != finite_or_null(f"stored.{attr}")
            for attr in STATION_ATTRIBUTES
        )
    )
    status = (
        when(isnull("location_id"), "unknown")
        .when(array_contains(conflicts, True), "differs")
        .otherwise("agrees")
    )
    joined = header_sites(lines).join(stored, "station", "left")
    return joined.select(
        "station", *STATION_ATTRIBUTES, "location_id", status.alias("status")
    )


def _file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return ``n_records`` and an order-sensitive ``content`` fingerprint for each file with data lines.

    Each line is hashed with its position among the data lines. Lines are sorted within fixed-size blocks
    and offsets are computed from block sizes alone, so a large file is never shuffled to a single task.
    """
    block_key = [*FILE_KEY, "block"]
    blocks = checkpoint(
        lines.filter(parsing.is_data_line())
        .withColumn("words", parsing.split_on_whitespace(col("line_text")))
        .withColumn("line", struct("line_no", *row_fingerprint("words")))
        .groupBy(*FILE_KEY, expr(f"line_no div {_LINES_PER_BLOCK}").alias("block"))
        .agg(collect_set("line").alias("lines"))
    )
    running_total = F.sum("n").over(Window.partitionBy(*FILE_KEY).orderBy("block"))
    sizes = blocks.select(*block_key, size("lines").alias("n"))
    offsets = sizes.select(*block_key, (running_total - col("n")).alias("offset"))
    fingerprint = group_fingerprint(
        col("offset") + col("place"), col("line").dropFields("line_no")
    )
    return (
        blocks.join(offsets, block_key)
        .select(
            *FILE_KEY, "offset", posexplode(sort_array("lines")).alias("place", "line")
        )
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("n_records"), fingerprint.alias("content"))
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Return files whose tokenised data lines match, in order, an earlier file from the same station."""
    return (
        hot_keys.find_duplicates(
            checkpoint(_file_fingerprints(lines)),
            ["station", "n_records", "content"],
            "dropped_at",
        )
        .filter("dropped_at > first_member")
        .select(*FILE_KEY, col("first_member").alias("first_dropped_at"), "n_records")
    )


def approximate_coverage(lines: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-months per decade and overall in a single scan.

    Only HyperLogLog sketches are shuffled, and the total is the union of the per-decade sketches.
    """
    sketch_keys = {
        "n_stations": xxhash64("station"),
        "n_station_months": xxhash64("station", "year", "month"),
    }
    return (
        parsing.data_lines(lines)
        .groupBy(decade())
        .agg(
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            )
        )
        .withColumn("period", explode(array(decade_label(), lit("all"))))
        .groupBy("period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_keys
            )
        )
    )
