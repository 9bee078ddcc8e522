"""Tests for the store's referential integrity check, using synthetic data."""

from pyspark.sql.functions import spark_partition_id

from stationlake.operators.quality import count_metric_references
from stationlake.plans import quality
from stationlake.sources.store import read_store
from tests.builders import (
    MONTHS,
    make_reading,
    make_store_tables,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows, get_shuffle_write_metrics


def write_large_store(data_dir):
    return write_store(
        data_dir,
        [
            make_reading(i, 1900 + n // 12, n % 12 + 1)
            for i in range(10)
            for n in range(1000)
        ],
    )


def test_each_large_table_is_shuffled_once(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    data_dir = write_large_store(tmp_path)
    n_rows, _ = get_shuffle_write_metrics(
        spark, lambda: quality.check_store_references(spark, data_dir)
    )
    assert 20_000 <= n_rows < 21_000


def test_reference_count_limits_ids_per_task(spark, tmp_path):
    reference_counts = count_metric_references(
        read_store(spark, write_large_store(tmp_path)), ids_per_task=500
    )
    partition_sizes = [
        n for _, n in reference_counts.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 500


def test_missing_metrics_are_not_reported_as_shared(spark, tmp_path):
    tables = make_store_tables([make_reading(1, 2000, month) for month in MONTHS[:4]])
    referenced_ids = (7, 7, 500_003, 500_003)
    tables["observations"] = [
        (*row[:3], metric_id)
        for row, metric_id in zip(tables["observations"], referenced_ids)
    ]
    expected = [
        ("missing_metrics", 1),
        ("missing_metrics", 2),
        ("shared_metrics", 500_003),
    ]
    expected += [
        ("unused_metrics", metric_id) for metric_id in (500_001, 500_002, 500_004)
    ]
    assert_same_rows(
        quality.check_store_references(spark, write_tables(tmp_path, **tables)),
        expected,
    )
