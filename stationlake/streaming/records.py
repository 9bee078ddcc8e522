"""Incrementally maintain the monthly records and the decade report as files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stationlake.functions import exact
from stationlake.functions.periods import decade
from stationlake.operators import parsing
from stationlake.operators.reports import DECADE_MEANS
from stationlake.operators.shapes import unpivot_metrics
from stationlake.operators.versions import RECORD_COLUMNS, latest_lines
from stationlake.schema import MONTH_KEY, metric_fields
from stationlake.sources.releases import Release
from stationlake.streaming.follower import StreamConsumer
from stationlake.streaming.running_table import DecadeTable, IncrementalTable

_VERSION_FIELDS = (
    "station string, year int, month int, dropped_at timestamp, line_no int"
)


class MonthlyRecords(StreamConsumer):
    """Maintains the latest version of each station-month and quarantines non-data lines."""

    name = "monthly_records"

    @property
    def records(self) -> IncrementalTable:
        """The latest records by drop time rather than batch order, so late data never overwrites newer data."""
        schema = (
            f"{_VERSION_FIELDS}, {metric_fields('boolean')}, is_provisional boolean"
        )
        return self.running_table("records", schema, latest_lines)

    @property
    def rejected(self) -> IncrementalTable:
        """Non-data lines with their rejection reason."""
        schema = "station string, dropped_at timestamp, line_no int, reason string, line_text string"
        return self.running_table("rejected_lines", schema, DataFrame.distinct)

    def write_batch(self, lines: DataFrame, release: Release) -> None:
        records = parsing.with_parsed_values(
            latest_lines(parsing.data_lines(lines))
        ).select(*RECORD_COLUMNS, "line_no")
        release.write(
            **self.records.upsert(records),
            **self.rejected.upsert(parsing.get_rejected_lines(lines)),
        )

    def result(self) -> DataFrame:
        return self.records.read().select(*RECORD_COLUMNS)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("decade", "metric", "value")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def _build_decade_report(counts: DataFrame) -> DataFrame:
    means = (
        expr(f"max(if(metric = '{metric}', mean, NULL))").alias(name)
        for name, metric in DECADE_MEANS.items()
    )
    return (
        counts.groupBy("decade", "metric")
        .agg(F.sum("n").alias("n_months"), exact.exact_sum("value", weight="n"))
        .withColumn("mean", exact.rounded_mean("value"))
        .groupBy("decade")
        .agg(F.max("n_months").alias("n_months"), *means)
    )


class DecadeTrends(StreamConsumer):
    """Maintains the decade report over current versions, publishing ``decade_trends`` after each batch.

    The report is derived from value counts per decade. Each batch increments the counts for new
    versions and decrements them for superseded ones, so corrections fully retract the old value and
    historical months are never re-aggregated.
    """

    name = "decade_trends"

    @property
    def versions(self) -> DecadeTable:
        """The current data line for each station-month."""
        schema = f"{_VERSION_FIELDS}, line_text string"
        return DecadeTable(
            self.spark,
            self.folder,
            "current_lines",
            schema,
            latest_lines,
            self._compact_after,
        )

    @property
    def counts(self) -> DataFrame:
        """Counts of current versions by decade, metric and value, including null values."""
        return self.latest(
            "value_counts", "decade int, metric string, value double, n bigint"
        )

    def _signed_lines(self, incoming: DataFrame, decades: list[int]) -> DataFrame:
        """Return a changelog with ``n`` = 1 for newly current lines and ``n`` = -1 for the lines they supersede."""
        existing = latest_lines(
            self.versions.pieces(decades).join(incoming, list(MONTH_KEY), "left_semi")
        )
        existing = existing.selectExpr(
            *MONTH_KEY,
            "struct(dropped_at, line_no) AS stored",
            "line_text AS replaced_text",
        )
        return (
            incoming.join(existing, list(MONTH_KEY), "left")
            .filter("stored IS NULL OR struct(dropped_at, line_no) > stored")
            .select(
                decade(),
                expr("stack(2, 1L, line_text, -1L, replaced_text) AS (n, line_text)"),
            )
            .filter("line_text IS NOT NULL")
        )

    def write_batch(self, lines: DataFrame, release: Release) -> None:
        # Write the batch first so Spark knows its size and can broadcast a small one, avoiding a shuffle join.
        incoming, decades = self.versions.write(
            latest_lines(parsing.data_lines(lines)), release
        )
        count_deltas = unpivot_metrics(
            parsing.with_parsed_values(self._signed_lines(incoming, decades)),
            ["decade", "n"],
            lambda metric: {"value": col(metric)},
            DECADE_MEANS.values(),
        )
        written = release.write(
            value_counts=_merge_counts(self.counts.unionByName(count_deltas))
        )
        release.write(decade_trends=_build_decade_report(written["value_counts"]))

    def result(self) -> DataFrame:
        return _build_decade_report(self.counts)
