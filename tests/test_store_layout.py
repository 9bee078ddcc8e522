"""Test that a bucketed store has the same readings as an unbucketed one and joins without a shuffle."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from stationlake.plans import catalog, quality, store
from stationlake.sources.buckets import Buckets
from stationlake.sources.store import read_store
from stationlake.sources.tables import read_table
from tests.compare import assert_same_rows, get_query_plan, run_sql


def load_readings(spark, store_dir):
    return read_store(spark, store_dir).readings().drop("metric_id")


@pytest.fixture(scope="module")
def compacted(spark, awkward_dir, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("compacted") / "it's 100% odd")
    store.compact_store(spark, awkward_dir, buckets=5, output=output)
    return output


def test_compaction_quarantines_orphaned_rows(spark, awkward_dir, compacted):
    violated_rules = (
        quality.check_store_references(spark, compacted).select("rule").distinct()
    )
    assert_same_rows(violated_rules, [("missing_location",), ("empty_station",)])
    orphans_sql = "SELECT * FROM observations ANTI JOIN (SELECT observation_id FROM readings) USING (observation_id)"
    assert_same_rows(
        read_table(spark, compacted, "set_aside_observations"),
        run_sql(awkward_dir, catalog.prepend_ctes(orphans_sql)),
    )


def test_bucketed_tables_join_without_shuffle(spark, compacted):
    plan = get_query_plan(read_store(spark, compacted).readings())
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
    assert len(list(Path(compacted).glob("*/observations.parquet/part-*"))) == 5


def test_read_leaves_no_persistent_tables_in_catalog(spark, compacted):
    read_store(spark, compacted)
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []


def test_upsert_preserves_bucketing(spark, awkward_dir, compacted, output):
    merged = store.upsert_files_into_store(
        spark, awkward_dir, store_dir=compacted, output=output
    )
    assert_same_rows(
        merged, run_sql(awkward_dir, catalog.get_job_sql("upsert_files_into_store"))
    )
    output_store = read_store(spark, output)
    assert output_store.buckets == Buckets("metric_id", 5)
    assert output_store.named_readings().count() == merged.count()


def test_load_uses_bucketing_only_when_requested(spark, awkward_dir, output):
    for n_buckets, expected_buckets in ((3, Buckets("metric_id", 3)), (None, None)):
        loaded = store.load_star_schema(
            spark, awkward_dir, buckets=n_buckets, output=output
        )
        assert_same_rows(
            loaded, run_sql(awkward_dir, catalog.get_job_sql("load_star_schema"))
        )
        assert read_store(spark, output).buckets == expected_buckets


def test_read_does_not_require_create_table_permission(
    spark, awkward_dir, compacted, monkeypatch
):
    def raise_permission_denied(*args, **kwargs):
        raise AnalysisException("Permission denied")

    monkeypatch.setattr(spark, "sql", raise_permission_denied)
    assert_same_rows(load_readings(spark, compacted), load_readings(spark, awkward_dir))
