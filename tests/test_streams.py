"""Test that streaming results match SQL over the full input, regardless of batching, duplicates or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake.plans import catalog, streams
from stationlake.schema import SCHEMAS
from stationlake.sources import text_files
from stationlake.sources.releases import iter_published_releases
from stationlake.sources.store import read_store
from stationlake.sources.tables import read_table, stream_station_lines
from stationlake.streaming.alerts import RecordAlerts
from stationlake.streaming.monitoring import FeedHealth, SilentStations
from stationlake.streaming.records import DecadeTrends, MonthlyRecords
from tests import awkward
from tests.builders import (
    to_arrow_table,
    timestamp_at_day,
    make_reading,
    make_station_lines,
    write_store,
)
from tests.compare import assert_same_rows, run_sql

STREAM_PROCESSORS = {
    "stream_ingest_station_files": MonthlyRecords,
    "stream_decade_trends": DecadeTrends,
    "stream_record_alerts": RecordAlerts,
    "stream_daily_feed_health": FeedHealth,
    "stream_silent_stations": SilentStations,
}


def inject_failure_after(method):
    def call_then_fail(*args):
        method(*args)
        raise InterruptedError("stopped by the test")

    return call_then_fail


def run_stream_with_restarts(spark, processor_factory, data_dir):
    """Stream the edge-case lines in four random batches, failing once before and once after a batch is published."""
    lines = awkward.tables()["station_lines"]
    random.Random(2).shuffle(lines)
    (data_dir / "station_lines.parquet").mkdir()
    for batch_index, fail_after in enumerate(
        (None, "write_batch", "apply_batch", None)
    ):
        batch = to_arrow_table("station_lines", lines[batch_index::4] + lines[:50])
        pq.write_table(
            batch, data_dir / "station_lines.parquet" / f"{batch_index}.parquet"
        )
        processor = processor_factory()
        stream = stream_station_lines(spark, str(data_dir), files_per_batch=1)
        if fail_after:
            setattr(
                processor,
                fail_after,
                inject_failure_after(getattr(processor, fail_after)),
            )
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                processor.follow(stream)
        else:
            processor.follow(stream)
    return processor


@pytest.fixture(scope="module")
def followed(spark, awkward_dir, tmp_path_factory):
    def run_processor(processor_cls, data_dir):
        options = (
            {"store": read_store(spark, awkward_dir)}
            if processor_cls is RecordAlerts
            else {}
        )
        options |= {"output": str(data_dir / "output"), "compact_after": 2}
        return run_stream_with_restarts(
            spark, lambda: processor_cls(spark, **options), data_dir
        )

    with ThreadPoolExecutor() as pool:
        return {
            job: pool.submit(run_processor, cls, tmp_path_factory.mktemp(job))
            for job, cls in STREAM_PROCESSORS.items()
        }


@pytest.mark.parametrize("job", STREAM_PROCESSORS)
def test_batching_and_restarts_do_not_change_result(followed, awkward_dir, job):
    assert_same_rows(
        followed[job].result().result(), run_sql(awkward_dir, catalog.get_job_sql(job))
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_decade_trends", "decade_trends"),
        ("stream_daily_feed_health", "daily_counts"),
        ("stream_silent_stations", "silences"),
    ],
)
def test_report_is_published_after_each_batch(spark, followed, awkward_dir, job, table):
    output_dir = followed[job].result().folder
    assert [
        release.holds(table) for release in iter_published_releases(spark, output_dir)
    ] == [True] * 5
    assert_same_rows(
        read_table(spark, output_dir, table),
        run_sql(awkward_dir, catalog.get_job_sql(job)),
    )


def test_non_data_lines_are_quarantined(followed, awkward_dir):
    rejected = followed["stream_ingest_station_files"].result().rejected.read()
    assert_same_rows(
        rejected, run_sql(awkward_dir, catalog.get_job_sql("quarantine_rejected_lines"))
    )


def test_alerts_are_emitted_exactly_once(spark, followed):
    processor = followed["stream_record_alerts"].result()
    emitted_alerts = spark.read.parquet(
        *(
            release.table_path("new_alerts")
            for release in iter_published_releases(spark, processor.folder)
        )
    )
    key_columns = ("station", "year", "month", "metric")
    assert_same_rows(
        emitted_alerts.select(*key_columns), processor.result().select(*key_columns)
    )


def test_late_arriving_files_split_then_close_feed_gap(spark, output):
    processor = SilentStations(spark, output)

    def ingest_and_get_gap_days(*drop_days):
        lines = [
            row
            for drop_day in drop_days
            for row in make_station_lines("A", drop_day, "2026 1 1 2 3 4 5")
        ]
        processor.apply_batch(spark.createDataFrame(lines, SCHEMAS["station_lines"]))
        return sorted(row.n_days for row in processor.result().collect())

    assert ingest_and_get_gap_days(0, 200) == [200]
    assert ingest_and_get_gap_days(76) == [76, 124]
    assert ingest_and_get_gap_days(138, 14) == []


def test_daily_counts_handle_empty_batches_and_extreme_timestamps(spark, output):
    processor = FeedHealth(spark, output)
    backdated_lines = make_station_lines("A", -739_600, "header", "2026 1 1 2 3 4 5")
    for lines in (backdated_lines[:1], [], backdated_lines, []):
        processor.apply_batch(
            spark.createDataFrame(to_arrow_table("station_lines", lines))
        )
    assert_same_rows(
        processor.result(), [(timestamp_at_day(-739_600).date(), 1, 1, 1, 1, 0)]
    )


def test_restart_reads_only_new_files(spark, tmp_path, output):
    landing_dir = tmp_path / "station_files"
    landing_dir.mkdir()
    (landing_dir / "A@20260401T000000Z.txt").write_text("header\n2026 1 1 0 0 0 0\n")
    streams.stream_ingest_station_files(spark, str(tmp_path), output=output)

    (landing_dir / "A@20260401T000000Z.txt").write_text(
        "1999 1 would show if read again\n"
    )
    (landing_dir / "A@20260301T000000Z.txt").write_text(
        "2026 1 8 0 0 0 0\n2026 2 2 0 0 0 0\n"
    )
    records = streams.stream_ingest_station_files(spark, str(tmp_path), output=output)

    assert_same_rows(
        records.select("year", "month", "tmax_c"), [(2026, 1, 1.0), (2026, 2, 2.0)]
    )


def test_large_file_is_streamed_in_splits(spark, settings, tmp_path, output):
    landing_dir = tmp_path / "station_files"
    landing_dir.mkdir()
    long_file_lines = [
        f"2026 1 {line_no} 0 0 0 0" if line_no % 7 else f"note {line_no}"
        for line_no in range(1, 301)
    ]
    (landing_dir / "Long.txt").write_text("\n".join(long_file_lines))
    (landing_dir / "Short.txt").write_text("note 1\n2026 1 8 0 0 0 0\n")
    settings({"spark.sql.files.maxPartitionBytes": "500"})

    processor = MonthlyRecords(spark, output)
    records = processor.follow(
        text_files.stream_lines(spark, str(landing_dir), "txt", whole_file_bytes=100)
    )

    assert_same_rows(
        records.select("station", "tmax_c"), [("Long", 300.0), ("Short", 8.0)]
    )
    expected_rejected = [
        (line_no, f"note {line_no}") for line_no in (1, *range(7, 301, 7))
    ]
    assert_same_rows(
        processor.rejected.read().select("line_no", "line_text"), expected_rejected
    )


def test_batch_reads_and_compacts_only_affected_state_partitions(spark, tmp_path):
    def ingest_batch(drop_day, *lines):
        processor.apply_batch(
            spark.createDataFrame(
                to_arrow_table(
                    "station_lines", make_station_lines("Aby", drop_day, *lines)
                )
            )
        )

    processor = DecadeTrends(spark, str(tmp_path), compact_after=2)
    ingest_batch(0, "1995 1 1 0 0 0 0", "2005 1 2 0 0 0 0")
    (other_decade_file,) = tmp_path.glob(
        "*/*/current_lines_changes.parquet/decade=1990/part-*"
    )
    original_bytes = other_decade_file.read_bytes()
    other_decade_file.write_bytes(b"unreadable on purpose")
    for drop_day in (1, 2, 3):
        ingest_batch(drop_day, f"2005 1 {10 + drop_day} 0 0 0 0")
    assert_same_rows(
        processor.result().select("decade", "n_months", "avg_tmax"),
        [(1990, 1, 1.0), (2000, 1, 13.0)],
    )
    other_decade_file.write_bytes(original_bytes)
    assert_same_rows(
        processor.versions.read().select("line_text"),
        [("1995 1 1 0 0 0 0",), ("2005 1 13 0 0 0 0",)],
    )


def test_skewed_station_is_distributed_across_partitions(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    processor = RecordAlerts(
        spark,
        read_store(
            spark, write_store(tmp_path, [make_reading(1, 2000, 1, tmax_c=1.0)])
        ),
    )
    lines = make_station_lines(
        "Station 1",
        0,
        *(f"{2001 + n % 25} {1 + n % 12} {n} 0 0 0 0" for n in range(900)),
    )
    joined = processor.unstored_lines(
        spark.createDataFrame(to_arrow_table("station_lines", lines))
    )
    partition_sizes = [
        n
        for _, n in joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 400
