"""Read directories of text files as numbered lines.

Each file is named after its station, e.g. ``Quillhaven.txt``. ``dropped_at`` is its modification time,
unless the name includes a timestamp, as in ``Quillhaven@20260301T014905Z.txt``. Directories are searched
recursively. Text is decoded as UTF-8; invalid bytes become U+FFFD and carriage returns are preserved.
"""

import re
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    try_to_timestamp,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from stationlake.schema import LINE_KEY
from stationlake.sources import folders

# A station's full history is about 120 kB, so only abnormally large files exceed this threshold.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_FILE_NAME = r"(?s)^(.*?)(?:@(\d{8}T\d{6}(?:\.\d{6})?Z))?\.\w+\z"
_HIDDEN = "/[._]"
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # Spark URL-encodes file names but leaves plus signs literal, so escape them before decoding.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    name_timestamp = try_to_timestamp(
        regexp_extract(file_name, _FILE_NAME, 2), lit(_TIMESTAMP_FORMAT)
    )
    return text_df.select(
        regexp_extract(file_name, _FILE_NAME, 1).alias("station"),
        coalesce(name_timestamp, col("_metadata.file_modification_time")).alias(
            "dropped_at"
        ),
        make_valid_utf8("value").alias("text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )


def _number_whole_file_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file rows into numbered lines without a shuffle."""
    body = regexp_replace("text", r"\A\x{FEFF}|\n\z", "")
    return (
        _with_file_metadata(files)
        .select(
            "station",
            "dropped_at",
            posexplode(split(body, "\n")).alias("offset", "line_text"),
        )
        .select(
            "station", "dropped_at", (col("offset") + 1).alias("line_no"), "line_text"
        )
    )


def _number_lines_across_splits(lines: DataFrame) -> DataFrame:
    """Number lines within each input split, then add the line count of the file's preceding splits."""
    split_key = ["file_path", "file_block_start"]
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets = lines.groupBy(*split_key).count()
    offsets = offsets.select(
        *split_key, (F.sum("count").over(file_window) - col("count")).alias("offset")
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn(
            "in_split",
            row_number().over(Window.partitionBy(*split_key).orderBy("read_order")),
        )
        .join(offsets, split_key)
        .selectExpr(
            "station",
            "dropped_at",
            "int(offset + in_split) AS line_no",
            "text AS line_text",
        )
    )


def _read_by_file_size(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    extension: str,
    whole_file_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return numbered lines from small files and unnumbered lines from large files."""
    read_options = {"pathGlobFilter": f"*.{extension}", "recursiveFileLookup": "true"}
    is_small = col("_metadata.file_size") <= whole_file_bytes
    small_df = (
        reader_factory().text(folder, wholetext=True, **read_options).filter(is_small)
    )
    large_df = (
        reader_factory().text(folder, lineSep="\n", **read_options).filter(~is_small)
    )
    return _number_whole_file_lines(small_df), _with_file_metadata(large_df)


def _read_empty_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return one row per zero-byte file in the text reader's format, since Spark skips these files."""
    empty_files = [
        ((path, quote(path.rpartition("/")[2]), modified_at, 0), "")
        for path, modified_at in folders.find_empty_files(spark, folder)
        if path.endswith(f".{extension}") and not re.search(_HIDDEN, path)
    ]
    meta_fields = "file_path: string, file_name: string, file_modification_time: timestamp, file_block_start: long"
    return spark.createDataFrame(
        empty_files, f"_metadata struct<{meta_fields}>, value string"
    ).limit(len(empty_files))


def read_lines(
    spark: SparkSession,
    folder: str,
    extension: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read matching files as (station, dropped_at, line_no, line_text). An empty file yields one blank line."""
    small_df, large_df = _read_by_file_size(
        lambda: spark.read, folder, extension, whole_file_bytes
    )
    empty_files_df = _number_whole_file_lines(
        _read_empty_files(spark, folder, extension)
    )
    return small_df.unionByName(empty_files_df).unionByName(
        _number_lines_across_splits(large_df)
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    extension: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    **options,
) -> DataFrame:
    """Streaming version of ``read_lines``. Apply ``assign_line_numbers`` to each micro-batch.

    Files should be fully written before they are moved into the directory.
    """
    small, large = _read_by_file_size(
        lambda: spark.readStream.options(**options), folder, extension, whole_file_bytes
    )
    return small.unionByName(large, allowMissingColumns=True)


def assign_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Fill in line numbers for large files in a micro-batch, which the streaming query cannot compute."""
    if "file_path" not in batch_df.columns:
        return batch_df
    small_df = batch_df.filter("file_path IS NULL").select(*LINE_KEY, "line_text")
    large_df = batch_df.filter("file_path IS NOT NULL")
    return (
        small_df
        if large_df.isEmpty()
        else small_df.unionByName(_number_lines_across_splits(large_df))
    )
