"""Alerts for newly reported months that exceed a station's stored record high."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, struct, when

from stationlake.functions.periods import month_code
from stationlake.operators import parsing
from stationlake.operators.extremes import MIN_YEARS_FOR_RECORD
from stationlake.operators.shapes import (
    repartition_by_station,
    filter_calendar_months,
    unpivot_metrics,
    calendar_month_array,
)
from stationlake.schema import MONTH_KEY
from stationlake.sources.releases import Release
from stationlake.sources.scratch import checkpoint, staged
from stationlake.sources.store import Store
from stationlake.streaming.follower import StreamConsumer
from stationlake.streaming.running_table import COMPACT_AFTER, IncrementalTable

ALERT_METRICS = ("tmax_c", "air_frost_days", "rain_mm")

_ALERT_KEY = [*MONTH_KEY, "metric"]
_ALERT_SCHEMA = (
    "station string, year int, month int, metric string, "
    "highest_value double, stored_record double, first_dropped_at timestamp"
)


def get_stored_record_highs(store: Store) -> DataFrame:
    """Return each station's latest stored month and its record highs per metric and calendar month.

    A record high is null if it is based on fewer than ``MIN_YEARS_FOR_RECORD`` values.
    """
    highs = (
        when(count(metric) >= MIN_YEARS_FOR_RECORD, F.max(metric)).alias(metric)
        for metric in ALERT_METRICS
    )
    highs_by_month = (
        calendar_month_array(f"max({metric})").alias(metric) for metric in ALERT_METRICS
    )
    return (
        repartition_by_station(filter_calendar_months(store.readings()))
        .groupBy("location_id", "month")
        .agg(*highs, F.max(month_code()).alias("latest"))
        .groupBy("location_id")
        .agg(
            struct(*highs_by_month).alias("records"),
            F.max("latest").alias("stored_until"),
        )
        .join(store.locations, "location_id")
        .selectExpr("name AS station", "records", "stored_until")
    )


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_ALERT_KEY).agg(
        F.max("highest_value").alias("highest_value"),
        F.max("stored_record").alias("stored_record"),
        F.min("first_dropped_at").alias("first_dropped_at"),
    )


class RecordAlerts(StreamConsumer):
    """Compares incoming months with a snapshot of the store's record highs taken at startup.

    In each release, ``new_alerts`` contains only the alerts first raised by that batch. These are
    the alerts a notifier should send.
    """

    name = "record_alerts"

    def __init__(
        self,
        spark: SparkSession,
        store: Store,
        output: str | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, output, compact_after)
        self._records = staged(get_stored_record_highs(store))

    @property
    def alerts(self) -> IncrementalTable:
        """All alerts raised so far, each with its highest value and earliest drop time."""
        return self.running_table("alerts", _ALERT_SCHEMA, _deduplicate_alerts)

    def unstored_lines(self, lines: DataFrame) -> DataFrame:
        """Return data lines after each station's latest stored month, joined with its record highs.

        To limit skew, only distinct months, whose count is bounded, are joined on the station key alone.
        """
        data_lines = parsing.data_lines(lines)
        station_months = (
            data_lines.select(*MONTH_KEY).distinct().join(self._records, "station")
        )
        return data_lines.join(
            station_months.filter(month_code() > col("stored_until")), list(MONTH_KEY)
        )

    def write_batch(self, lines: DataFrame, release: Release) -> None:
        new_months = self.unstored_lines(lines).withColumnRenamed(
            "dropped_at", "first_dropped_at"
        )
        candidates = unpivot_metrics(
            parsing.with_parsed_values(new_months),
            [*MONTH_KEY, "first_dropped_at"],
            lambda metric: {
                "highest_value": col(metric),
                "stored_record": get(f"records.{metric}", col("month") - 1),
            },
            ALERT_METRICS,
        )
        # Rebalance first: aggregating directly after the join would stop Spark from splitting skewed partitions.
        alerts = checkpoint(
            _deduplicate_alerts(
                candidates.filter("highest_value > stored_record").hint("rebalance")
            )
        )
        new_alerts = alerts.join(self.alerts.pieces(), _ALERT_KEY, "left_anti")
        release.write(**self.alerts.upsert(alerts), new_alerts=new_alerts)

    def result(self) -> DataFrame:
        return self.alerts.read()
