"""Tests for reading and publishing. File contents are synthetic, and some are deliberately corrupted."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME

from stationlake.errors import MissingInputError, NoRecordsError, StationLakeError
from stationlake.operators.reports import rain_in_year
from stationlake.plans import raw_files, reports, store
from stationlake.sources import folders, scratch, text_files
from stationlake.sources.releases import publish, publishing
from stationlake.sources.store import read_readings
from stationlake.sources.tables import read_register, read_station_lines, read_table
from stationlake.sources.wide import read_wide_table
from tests.builders import (
    MONTHS,
    to_arrow_table,
    timestamp_at_day,
    make_reading,
    make_station_lines,
    summary,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows, get_query_plan


@pytest.mark.parametrize("whole_file_bytes", [text_files.WHOLE_FILE_BYTES, 0])
def test_reads_text_files_as_numbered_lines(
    spark, settings, tmp_path, whole_file_bytes
):
    long_file_lines = [f"line {i}" for i in range(300)]
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "Île 5%+A@20260303T000000Z.txt").write_text(
        "\n".join(long_file_lines)
    )
    (tmp_path / "Quill.haven.txt").write_bytes(b"\xef\xbb\xbfhead\r\n\nbad \xff byte\n")
    (tmp_path / "notes.md").write_text("not a station file")
    os.utime(tmp_path / "Quill.haven.txt", (0, timestamp_at_day(1).timestamp()))
    settings({"spark.sql.files.maxPartitionBytes": "500"})

    lines = text_files.read_lines(spark, str(tmp_path), "txt", whole_file_bytes)

    expected = make_station_lines(
        "Quill.haven", 1, "head\r", "", "bad \N{REPLACEMENT CHARACTER} byte"
    )
    assert_same_rows(
        lines,
        to_arrow_table(
            "station_lines",
            expected + make_station_lines("Île 5%+A", 2, *long_file_lines),
        ),
    )


def test_find_empty_files_avoids_py4j_call_per_file(spark, tmp_path, monkeypatch):
    subdir, n_files = tmp_path / "later 5%+é", 1000
    subdir.mkdir()
    for i in range(n_files):
        (subdir / f"Full {i}.txt").write_text("line")
    (subdir / "Île 5%+A.txt").touch()
    os.utime(subdir / "Île 5%+A.txt", (0, timestamp_at_day(1).timestamp()))
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda text, **kwargs: commands.append(text) or original_send(text, **kwargs),
    )

    empty_files = [
        (path, modified.timestamp())
        for path, modified in folders.find_empty_files(spark, str(tmp_path))
    ]

    assert empty_files == [
        ("/later 5%+é/Île 5%+A.txt", timestamp_at_day(1).timestamp())
    ]
    assert sum(command.startswith(CALL_COMMAND_NAME) for command in commands) < n_files


def test_read_station_lines_unions_table_and_text_files(spark, tmp_path):
    write_tables(tmp_path, station_lines=make_station_lines("Landed", 0, "one"))
    (tmp_path / "station_files").mkdir()
    (tmp_path / "station_files" / "Dropped.txt").write_text("two\n")
    assert_same_rows(
        read_station_lines(spark, str(tmp_path)).select("station"),
        [("Landed",), ("Dropped",)],
    )


def test_reads_register_from_csv(spark, tmp_path):
    assert read_register(spark, str(tmp_path), required=False).isEmpty()
    (tmp_path / "station_register.csv").write_text(
        'entry_id,name,latitude,longitude,elevation_m,entered_at\n1,"A, ""B""",54.2,,47,2026-03-01T00:00:00Z\n'
    )
    expected = to_arrow_table(
        "station_register", [(1, 'A, "B"', 54.2, None, 47.0, timestamp_at_day(0))]
    )
    assert_same_rows(read_register(spark, str(tmp_path)), expected)


def test_parsed_records_are_published_as_csv_with_summary(spark, tmp_path, output):
    lines = make_station_lines(
        "A", 0, "header", "2001 2 1.5* --- 3 4 5#", "1999 1 1 2 3 4 5 Provisional"
    )
    raw_files.parse_station_files(
        spark, write_tables(tmp_path, station_lines=lines), output=output
    )
    files = [
        path.read_text().splitlines()
        for path in Path(output).glob("release-*/tidy_records.csv/*.csv")
    ]
    assert all(
        file[0].startswith(
            "station,dropped_at,line_no,year,month,tmax_c,tmax_estimated,"
        )
        for file in files
    )
    assert sorted(line.split(",", 3)[3] for file in files for line in file[1:]) == [
        "1999,1,1.0,False,2.0,False,3.0,False,4.0,False,5.0,False,True",
        "2001,2,1.5,True,,False,3.0,False,4.0,False,5.0,False,False",
    ]
    assert summary(output) == {"n_records": 2, "first_year": 1999, "last_year": 2001}


def test_parse_without_records_raises_and_writes_nothing(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, station_lines=make_station_lines("A", 0, "header", "2001,2,1,2,3,4,5")
    )
    with pytest.raises(NoRecordsError):
        raw_files.parse_station_files(spark, data_dir, output=output)
    assert not Path(output).exists()


def test_release_supersedes_previous_only_on_commit(spark, output):
    first_df = publish(spark.range(1), output, "numbers")
    with pytest.raises(InterruptedError), publishing(spark, output) as release:
        release.write(numbers=spark.range(2))
        raise InterruptedError
    assert read_table(spark, output, "numbers").count() == 1
    publish(spark.range(3), output, "numbers")
    assert read_table(spark, output, "numbers").count() == 3
    assert first_df.count() == 1


def test_failed_table_write_aborts_release(spark, output):
    with pytest.raises(Exception, match="broken"), publishing(spark, output) as release:
        release.write(
            sound=spark.range(1),
            failing=spark.range(1).selectExpr("int(raise_error('broken')) AS id"),
        )
    with pytest.raises(MissingInputError):
        read_table(spark, output, "sound")


def test_staging_and_checkpoints_use_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert any(Path(shared_dir).glob("*/rdd-*/part-*"))


def test_caching_coalesces_small_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    original_setting = spark.conf.get(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    )
    with scratch.cached(spark.range(1000).repartition("id")) as df:
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == original_setting
    )


def test_staging_on_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(StationLakeError, match="every executor can reach"):
        scratch.staged(spark.range(3))


class TestWideTable:
    @pytest.fixture(scope="class")
    @staticmethod
    def exported(spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("wide")
        years = (1989, 1990, 1991, 2005)
        readings = [
            make_reading(i, y, m, tmax_c=i + m / 10)
            for i in (3, 1, 2, 404)
            for y in years
            for m in MONTHS
        ]
        locations = [(i, str(i), None, None, None) for i in (1, 2, 3)]
        store.export_wide_readings(
            spark,
            write_store(data_dir, readings, locations),
            output=str(data_dir / "output"),
        )
        return str(data_dir / "output")

    def test_observations_of_unknown_stations_are_reported(self, exported):
        assert summary(exported) == {"n_exported": 144, "n_left_out": 48}

    def test_year_filter_prunes_partitions(self, spark, exported):
        for year_df in (
            read_wide_table(spark, exported, year=1991),
            rain_in_year(read_readings(spark, exported), 1991),
        ):
            assert year_df.count() == 36
            assert "= 1990)" in next(
                line
                for line in get_query_plan(year_df).splitlines()
                if "PartitionFilters" in line
            )

    def test_station_filter_is_pushed_down_to_sorted_files(self, spark, exported):
        assert "EqualTo(location_id,2)" in get_query_plan(
            read_wide_table(spark, exported, location_id=2)
        )
        for path in Path(exported).rglob("part-*.parquet"):
            ids = pq.ParquetFile(path).read()["location_id"].to_pylist()
            assert ids == sorted(ids)

    def test_reports_run_without_joins(self, spark, exported):
        report = reports.avg_temp_by_month(spark, exported)
        assert "Join" not in get_query_plan(report)
        assert_same_rows(report, [(month, 2 + month / 10, None) for month in MONTHS])
        assert_same_rows(
            reports.hottest_months(spark, exported, n=1), [(1, 3, 1989, 12, 4.2)]
        )


def test_staging_context_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df):
        return folders.exists(spark, df.inputFiles()[0])

    existing_df = scratch.staged(spark.range(1))
    with scratch.discarding_staged():
        with scratch.discarding_staged(keep_last=True):
            intermediate_df = scratch.run_concurrently(
                spark, {"step": lambda: scratch.staged(existing_df)}
            )["step"]
            result_df = scratch.staged(intermediate_df)
        assert exists_on_disk(result_df) and not exists_on_disk(intermediate_df)
    assert exists_on_disk(existing_df) and not exists_on_disk(result_df)
