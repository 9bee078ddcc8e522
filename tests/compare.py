"""Test helpers for order-insensitive row comparison, reference SQL, query plans and stage metrics."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from stationlake.schema import SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir, query):
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(query).to_arrow_table()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _collect_stages(spark, action):
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        {sid for job in jobs for sid in job.stageIds},
    )
    return [sc.statusStore().lastStageAttempt(sid) for sid in stage_ids]


def count_input_rows(spark, action):
    """Return the number of rows read from files by the Spark jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def get_shuffle_write_metrics(spark, action):
    """Return the shuffle write (records, bytes) of the Spark jobs that ``action`` triggers."""
    stages = _collect_stages(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to a sorted list of tuples."""
    if not isinstance(result, list | pa.Table):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            c.cast("int64") if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=TOLERANCE) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
