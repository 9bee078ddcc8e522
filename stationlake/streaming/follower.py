"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.releases import Release, iter_published_releases, publishing
from stationlake.sources.scratch import discarding_staged, new_output_folder
from stationlake.sources.tables import create_empty_df
from stationlake.sources.text_files import assign_line_numbers
from stationlake.streaming.running_table import COMPACT_AFTER, IncrementalTable


class StreamConsumer(ABC):
    """Consumes a stream of station lines and maintains the tables in ``<output>/<name>``."""

    name: str

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        self.spark = spark
        self.folder = f"{output or new_output_folder(spark)}/{self.name}"
        self._compact_after = compact_after

    def running_table(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> IncrementalTable:
        """Return an incremental table for large state that each batch upserts into."""
        return IncrementalTable(
            self.spark, self.folder, name, schema, merge, self._compact_after
        )

    def latest(self, name: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a small table that each batch rewrites. Empty before the first batch."""
        release = next(iter_published_releases(self.spark, self.folder), None)
        return (
            release.read(name, schema)
            if release
            else create_empty_df(self.spark, schema)
        )

    @abstractmethod
    def write_batch(self, lines: DataFrame, release: Release) -> None:
        """Write all table updates for one micro-batch to the release."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest published batch."""

    def apply_batch(self, lines: DataFrame) -> None:
        """Process one micro-batch and publish it atomically."""
        with discarding_staged(), publishing(self.spark, self.folder) as release:
            self.write_batch(lines, release)

    def follow(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run and return the result.

        If ``trigger_interval`` is set, e.g. ``"5 minutes"``, poll at that interval until stopped.
        """
        (
            lines.writeStream.foreachBatch(
                lambda batch_df, _: self.apply_batch(assign_line_numbers(batch_df))
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
            .awaitTermination()
        )
        return self.result()
