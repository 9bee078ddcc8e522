"""A Spark session tuned for these jobs. None of these settings affect the results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show that one side's partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Station files are small; the default would pack only a few dozen into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the legacy INT96 default, this encoding has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch uses more generated classes than the default cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``cores`` local threads, or on the spark-submit master if omitted."""
    builder = SparkSession.builder.appName("stationlake").config(map=SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()
