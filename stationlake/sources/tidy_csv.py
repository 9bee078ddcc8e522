"""Read and write parsed monthly records in a CSV dialect that round-trips all names and values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stationlake.schema import FLAGS, LINE_KEY, METRICS_AND_FLAGS, metric_fields

TIDY_RECORDS = "tidy_records.csv"

_COLUMNS = (*LINE_KEY, "year", "month", *METRICS_AND_FLAGS, "is_provisional")
_SCHEMA = (
    "station string, dropped_at timestamp, line_no int, year int, month int, "
    f"{metric_fields('boolean')}, is_provisional boolean"
)
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_records(records: DataFrame, path: str) -> None:
    """Write one CSV file per task, each with a header. Flags are serialized as True and False."""
    flag_strings = {
        flag: when(col(flag), "True").otherwise("False")
        for flag in (*FLAGS, "is_provisional")
    }
    writer = (
        records.select(*_COLUMNS)
        .withColumns(flag_strings)
        .write.options(**_CSV_OPTIONS)
    )
    writer.csv(path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_records`` with an explicit schema."""
    records = (
        spark.read.schema(_SCHEMA)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
    )
    # The CSV reader parses empty strings as null. Station names are never null, so restore them.
    return records.fillna({"station": ""})
