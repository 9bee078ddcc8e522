"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stationlake.errors import StationLakeError
from stationlake.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Must be enabled when persist() is called, or AQE will not coalesce the cached plan's small shuffle partitions.
_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

Result = TypeVar("Result")

_settings_lock = threading.Lock()
_staged_in_block: ContextVar[list[folders.SessionFolder]] = ContextVar(
    "staged_in_block"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint folder.

    Falls back to a temporary folder only in local mode.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise StationLakeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder for a job that was given no output folder."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to allow column pruning and size estimates for join planning."""
    spark = rows.sparkSession
    folder = folders.SessionFolder(spark, get_shared_folder(spark), "staged")
    _staged_in_block.get([]).append(folder)
    rows.write.parquet(f"{folder.path}/rows.parquet")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows.parquet")


@contextmanager
def discarding_staged(*, keep_last: bool = False) -> Iterator[None]:
    """Delete the tables staged in a block or decorated job when it exits, instead of when Spark exits.

    They must not be read afterwards. With ``keep_last``, cleanup of the last one is left to the enclosing block.
    """
    staged_folders = []
    token = _staged_in_block.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        if keep_last and staged_folders:
            _staged_in_block.get([]).append(staged_folders.pop())
        for folder in staged_folders:
            folder.remove()


def run_concurrently(
    spark: SparkSession, steps: dict[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently, so that small steps can use the capacity that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    conf = rows.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_ADAPTIVE_CACHE_SETTING)
        conf.set(_ADAPTIVE_CACHE_SETTING, "true")
        try:
            rows.persist()
        finally:
            conf.set(_ADAPTIVE_CACHE_SETTING, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()
