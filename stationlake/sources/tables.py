"""Readers for the tables in a data folder.

Raw and tidy files may be stored as delivered, under ``station_files`` and ``tidy_files``,
or already landed with one row per line, as ``station_lines.parquet`` and ``tidy_lines.parquet``.
Likewise, the register may be ``station_register.csv`` or ``station_register.parquet``. If a folder
has both formats, they are unioned.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationlake.errors import MissingInputError
from stationlake.schema import SCHEMAS
from stationlake.sources import decades, text_files, tidy_csv
from stationlake.sources.releases import resolve_paths, require_path

STATION_FILES = "station_files"
TIDY_FILES = "tidy_files"

# Fail on a header mismatch or a malformed number instead of producing nulls.
_MANUAL_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser detect that it is empty and eliminate joins."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the latest version of an input table or a table that a job published to the folder."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(
        *decades.resolve_read_paths(
            spark, require_path(spark, folder, f"{table}.parquet")
        )
    )


def _read_and_union_formats(
    spark: SparkSession, folder: str, readers: dict[str, Callable[[str], DataFrame]]
) -> DataFrame:
    paths = resolve_paths(spark, folder, *readers)
    if not paths:
        raise MissingInputError(f"There is no {' and no '.join(readers)} in {folder}.")
    return reduce(
        DataFrame.unionByName, (readers[name](paths[name]) for name in sorted(paths))
    )


def read_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw files with one row per line: station, dropped_at, line_no, line_text."""
    readers = {
        "station_lines.parquet": spark.read.schema(SCHEMAS["station_lines"]).parquet,
        STATION_FILES: lambda path: text_files.read_lines(spark, path, "txt"),
    }
    return _read_and_union_formats(spark, folder, readers)


def read_tidy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every station's tidy CSV file with one row per line: station, line_no, line_text."""
    readers = {
        "tidy_lines.parquet": spark.read.schema(SCHEMAS["tidy_lines"]).parquet,
        TIDY_FILES: lambda path: text_files.read_lines(spark, path, "csv").drop(
            "dropped_at"
        ),
    }
    return _read_and_union_formats(spark, folder, readers)


def read_parsed_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the folder's published parsed records. Return None if there are none or it has its own tidy input."""
    paths = resolve_paths(
        spark, folder, "tidy_lines.parquet", TIDY_FILES, tidy_csv.TIDY_RECORDS
    )
    if set(paths) != {tidy_csv.TIDY_RECORDS}:
        return None
    return tidy_csv.read_records(spark, paths[tidy_csv.TIDY_RECORDS])


def read_register(
    spark: SparkSession, folder: str, *, required: bool = True
) -> DataFrame:
    """Read the manually entered station metadata. The result is empty if it is missing and not ``required``."""
    schema = SCHEMAS["station_register"]
    readers = {
        "station_register.parquet": spark.read.schema(schema).parquet,
        "station_register.csv": spark.read.schema(schema)
        .options(**_MANUAL_CSV_OPTIONS)
        .csv,
    }
    if not required and not resolve_paths(spark, folder, *readers):
        return create_empty_df(spark, schema)
    return _read_and_union_formats(spark, folder, readers)


def stream_station_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_station_lines`` that processes each new file once.

    See ``text_files.assign_line_numbers``.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def stream_parquet(path: str) -> DataFrame:
        # The streaming file source rejects a single file path, but accepts a glob that matches one file.
        parent, _, name = path.rpartition("/")
        reader = spark.readStream.schema(SCHEMAS["station_lines"]).options(**options)
        return reader.parquet(f"{parent}/{{{name}}}")

    readers = {
        "station_lines.parquet": stream_parquet,
        STATION_FILES: lambda path: text_files.stream_lines(
            spark, path, "txt", **options
        ),
    }
    return _read_and_union_formats(spark, folder, readers)
