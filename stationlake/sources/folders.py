"""File system operations that Spark's reader and writer APIs do not provide."""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def _get_file_system_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_file_system_and_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def find_empty_files(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, datetime]]:
    """Yield the relative path and modification time of each non-hidden, zero-byte file, searching recursively.

    Spark lists empty files but does not scan them, so only files missing from the scan need a status lookup.
    """
    jvm = spark._jvm
    root = qualify_path(spark, folder)
    scanned = spark.read.format("binaryFile").load(folder, recursiveFileLookup="true")
    # Keep the listing in the JVM: fetching it into Python would take one Py4J call per file.
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scanned._jdf.inputFiles()
    )
    listed = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Normalise the join keys: the listing uses "file:///" while the scan uses "file:/".
    listed_key, scan_key = (
        regexp_replace(column, ":/+", ":/") for column in ("value", "file_path")
    )
    unscanned = DataFrame(listed, spark).join(
        scanned.select("_metadata.file_path"), listed_key == scan_key, "left_anti"
    )
    file_system, _ = _get_file_system_and_path(spark, folder)
    for row in unscanned.collect():
        status = file_system.getFileStatus(
            jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.value))
        )
        if status.getLen() == 0:
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, timezone.utc
            )
            yield status.getPath().toString().removeprefix(root), modified_at


class SessionFolder:
    """A new temporary folder with a random name. Only this folder, not its parent, is deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_file_system_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of when Spark exits."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_file_system_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
