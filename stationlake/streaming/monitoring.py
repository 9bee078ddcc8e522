"""Feed monitoring: daily ingestion counts and gaps in station deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    lit,
    unix_date,
    unix_micros,
)

from stationlake.functions.periods import utc_day
from stationlake.operators import parsing
from stationlake.operators.feed_audit import line_masks
from stationlake.schema import FILE_KEY
from stationlake.sources.releases import Release
from stationlake.sources.scratch import checkpoint
from stationlake.streaming.follower import StreamConsumer
from stationlake.streaming.running_table import IncrementalTable

# A station is considered silent only after missing two consecutive monthly deliveries.
SILENCE_DAYS = 62

_DAY_MICROS = 86_400_000_000


def _merge_bitmasks(masks: DataFrame) -> DataFrame:
    return masks.groupBy("day", *FILE_KEY, "run").agg(
        bit_or("seen").alias("seen"), bit_or("data").alias("data")
    )


def _compute_daily_counts(masks: DataFrame) -> DataFrame:
    return (
        masks.groupBy("day", *FILE_KEY)
        .agg(
            expr("sum(bit_count(data)) AS n_records"),
            expr("sum(bit_count(seen ^ data)) AS n_skipped"),
        )
        .groupBy("day")
        .agg(
            count("*").alias("n_files"),
            count_distinct("station").alias("n_stations"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_skipped").alias("n_skipped"),
            count_if(col("n_records") == 0).alias("n_empty_files"),
        )
    )


def _build_day_filter(df: DataFrame) -> Column:
    """Build a predicate matching the distinct ``day`` values in ``df``.

    The number of days is small enough to collect, and literals enable Parquet predicate pushdown.
    """
    day_literals = [
        f"date_from_unix_date({day})"
        for (day,) in df.select(unix_date("day")).distinct().collect()
    ]
    return expr(f"day IN ({', '.join(day_literals)})") if day_literals else lit(False)


class FeedHealth(StreamConsumer):
    """Counts files, stations and lines per UTC day, publishing ``daily_counts`` after each batch.

    State is stored as one bit per line instead of one row, and counts are recomputed only for the
    days present in a batch.
    """

    name = "feed_health"

    @property
    def masks(self) -> IncrementalTable:
        """Bitmasks tracking which lines of each file have been seen and which contained data."""
        schema = "day date, station string, dropped_at timestamp, run int, seen bigint, data bigint"
        return self.running_table("line_masks", schema, _merge_bitmasks)

    def write_batch(self, lines: DataFrame, release: Release) -> None:
        incoming = line_masks(lines).select(
            utc_day("dropped_at").alias("day"), *FILE_KEY, "run", "seen", "data"
        )
        incoming = checkpoint(incoming)
        day_filter = _build_day_filter(incoming)
        new_counts = _compute_daily_counts(
            _merge_bitmasks(
                self.masks.pieces().filter(day_filter).unionByName(incoming)
            )
        )
        release.write(
            **{
                name: df.sortWithinPartitions("day")
                for name, df in self.masks.upsert(incoming).items()
            },
            daily_counts=self.result().filter(~day_filter).unionByName(new_counts),
        )

    def result(self) -> DataFrame:
        schema = "day date, n_files bigint, n_stations bigint, n_records bigint, n_skipped bigint, n_empty_files bigint"
        return self.latest("daily_counts", schema)


def _merge_active_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each station's delivery intervals that are at most ``SILENCE_DAYS`` apart."""
    station_window = Window.partitionBy("station").orderBy("since", "until")
    prev_max_end = F.max("until").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = (
        unix_micros("since") - unix_micros(prev_max_end) > SILENCE_DAYS * _DAY_MICROS
    )
    return (
        intervals.withColumn("follows_silence", is_after_gap)
        .withColumn("spell", count_if("follows_silence").over(station_window))
        .groupBy("station", "spell")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("spell")
    )


def _find_silences(intervals: DataFrame, clock: DataFrame) -> DataFrame:
    resumed_at = lead("since").over(Window.partitionBy("station").orderBy("since"))
    return (
        intervals.select(
            "station", col("until").alias("silent_from"), resumed_at.alias("resumed_at")
        )
        .withColumn(
            "micros",
            unix_micros(coalesce("resumed_at", clock.scalar()))
            - unix_micros("silent_from"),
        )
        .filter(col("micros") > SILENCE_DAYS * _DAY_MICROS)
        .selectExpr(
            "station",
            "silent_from",
            "resumed_at",
            f"int(micros div {_DAY_MICROS}) AS n_days",
        )
    )


class SilentStations(StreamConsumer):
    """Detects long gaps between a station's deliveries, publishing ``silences`` after each batch.

    State holds only each station's active intervals, usually one regardless of the number of files.
    A late file can extend an interval, merge two, or start a new one within a gap.
    """

    name = "silent_stations"

    @property
    def spells(self) -> DataFrame:
        """The first and last delivery time of each active interval."""
        return self.latest(
            "active_spells", "station string, since timestamp, until timestamp"
        )

    @property
    def clock(self) -> DataFrame:
        """The latest drop time across all lines, used as the end time for ongoing gaps."""
        return self.latest("clock", "now timestamp")

    def write_batch(self, lines: DataFrame, release: Release) -> None:
        # Pre-aggregate to one interval per station-day to bound the window size. No reportable gap fits in a day.
        daily_intervals = (
            lines.filter(parsing.is_data_line())
            .groupBy("station", utc_day("dropped_at").alias("day"))
            .agg(F.min("dropped_at").alias("since"), F.max("dropped_at").alias("until"))
        )
        written = release.write(
            active_spells=_merge_active_intervals(
                self.spells.unionByName(daily_intervals.drop("day"))
            ),
            clock=self.clock.union(lines.select("dropped_at")).agg(
                F.max("now").alias("now")
            ),
        )
        release.write(
            silences=_find_silences(written["active_spells"], written["clock"])
        )

    def result(self) -> DataFrame:
        return _find_silences(self.spells, self.clock)
