"""Tests for the store contents after loads and merges. The jobs' returned rows are compared with SQL elsewhere."""

import math

import pytest

from stationlake.errors import ConcurrentUpdateError, ConstraintError, NoRecordsError
from stationlake.operators import ids, loading
from stationlake.plans import quality, raw_files, store
from stationlake.schema import METRICS_AND_FLAGS, MONTH_KEY, STATION_ATTRIBUTES
from stationlake.sources.releases import Release, publish
from stationlake.sources.store import read_store, updating
from stationlake.sources.tables import read_table
from tests import awkward
from tests.builders import (
    TIDY_HEADER,
    timestamp_at_day,
    make_reading,
    make_station_lines,
    make_store_tables,
    summary,
    make_tidy_lines,
    write_tables,
)
from tests.compare import assert_same_rows, to_sorted_rows, get_shuffle_write_metrics


def make_tidy_line(year, month, tmax="1.0"):
    return f"{year},{month},{tmax},True,,False,nan,False,4.0,False,5.0,False"


def collect_store_tables(spark, store_dir):
    return {
        name: to_sorted_rows(df)
        for name, df in read_store(spark, store_dir).tables().items()
    }


def assert_same_tables(actual, expected):
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def assert_valid_keys(spark, store_dir):
    assert (
        quality.check_store_keys(spark, store_dir)
        .filter("n_incomplete + n_repeated > 0")
        .collect()
        == []
    )


def test_load_is_atomic_per_station_and_reports_failure_reasons(
    spark, tmp_path, output
):
    lines_by_station = {
        "Sound": [
            make_tidy_line(2001, 13),
            "",
            make_tidy_line(1999, 1),
            make_tidy_line(2000, 5),
        ],
        "Also sound": [make_tidy_line(1999, 1)],
        "Typo": [make_tidy_line(2005, 1), make_tidy_line(2005, 2, tmax="1.0.0")],
        "Twice": [make_tidy_line(2006, 1), make_tidy_line(2006, "01")],
    }
    (tmp_path / "tidy_files").mkdir()
    for station, lines in lines_by_station.items():
        (tmp_path / "tidy_files" / f"{station}.csv").write_text(
            "\r\n".join([TIDY_HEADER, *lines, ""])
        )

    store.load_star_schema(spark, str(tmp_path), output=output)

    assert_valid_keys(spark, output)
    assert quality.check_store_references(spark, output).collect() == []
    assert_same_rows(
        read_table(spark, output, "locations").select("name"),
        [("Sound",), ("Also sound",)],
    )
    failures = read_table(spark, output, "failed_stations").select("station", "reason")
    assert_same_rows(failures, [("Typo", "bad_value"), ("Twice", "repeated_month")])
    load_summary = summary(output)
    assert [(row["year"], row["month"]) for row in load_summary.pop("latest_rows")] == [
        (2001, 13),
        (2000, 5),
        (1999, 1),
    ]
    assert load_summary == {
        "n_observations": 4,
        "first_year": 1999,
        "last_year": 2001,
        "n_failed_stations": 2,
    }


def test_parse_then_load_matches_rebuild(spark, awkward_dir, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "data", station_register=awkward.tables()["station_register"]
    )
    raw_files.parse_station_files(spark, awkward_dir, output=data_dir)
    store.load_star_schema(spark, data_dir, output=data_dir)
    store.rebuild_from_raw_files(spark, awkward_dir, output=output)
    assert_same_tables(
        collect_store_tables(spark, data_dir), collect_store_tables(spark, output)
    )


def test_strict_validation_allows_warnings_and_raises_on_errors(spark, tmp_path):
    warning_dir = write_tables(
        tmp_path / "warned", tidy_lines=make_tidy_lines("A", make_tidy_line(2000, 13))
    )
    assert_same_rows(
        quality.check_load_constraints(spark, warning_dir, strict=True),
        [("month_range", "A", 2)],
    )
    error_dir = write_tables(
        tmp_path / "broken", tidy_lines=make_tidy_lines("A", "2000,1")
    )
    with pytest.raises(ConstraintError):
        quality.check_load_constraints(spark, error_dir, strict=True)


def test_counts_null_and_duplicate_keys(spark, tmp_path):
    tables = make_store_tables([make_reading(1, 2000, 1)])
    tables["locations"] += [(2, "Station 1"), (3, "Station 1"), (4, None), (5, None)]
    tables["observations"] += [(2, 1, 1, 0), (3, None, 1, 0)]
    counts = quality.check_store_keys(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        counts.filter("n_incomplete + n_repeated > 0"),
        [
            ("locations", "name", 5, 2, 2),
            ("observations", "location_id, date_id", 3, 1, 1),
        ],
    )


def test_rebuild_is_atomic_and_idempotent(spark, tmp_path, output, monkeypatch):
    def write_input(name, *lines):
        return write_tables(
            tmp_path / name,
            station_lines=[r for s in "ABC" for r in make_station_lines(s, 0, *lines)],
        )

    valid_dir = write_input("sound", "2000 1 1 2 3 4 5", "2000 2 1 2 3 4 5")
    store.rebuild_from_raw_files(spark, valid_dir, output=output)
    initial_tables = collect_store_tables(spark, output)

    with pytest.raises(NoRecordsError):
        store.rebuild_from_raw_files(
            spark, write_input("no data", "header"), output=output
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Make the job fail after it has written all four tables.
        patch.setattr(Release, "report", None)
        store.rebuild_from_raw_files(
            spark, write_input("other", "1900 1 1 2 3 4 5"), output=output
        )
    assert collect_store_tables(spark, output) == initial_tables

    store.rebuild_from_raw_files(spark, valid_dir, output=output)
    assert collect_store_tables(spark, output) == initial_tables
    assert summary(output)["n_observations"] == 6


def test_rebuild_can_exclude_provisional_lines(spark, tmp_path):
    lines = [
        *make_station_lines("A", 0, "2026 1 4 0 0 0 0"),
        *make_station_lines(
            "A", 1, "2026 1 5 0 0 0 0 Provisional", "2026 2 6 0 0 0 0 Provisional"
        ),
    ]
    result = store.rebuild_from_raw_files(
        spark, write_tables(tmp_path, station_lines=lines), exclude_provisional=True
    )
    assert_same_rows(result.select("n_observations", "avg_tmax"), [(1, 4.0)])


def test_rebuild_can_fall_back_to_headers_for_unregistered_stations(spark, tmp_path):
    lines = ("Site: Lat 54.2 Lon -0.1, 47 metres", "2026 1 4 0 0 0 0")
    data_dir = write_tables(
        tmp_path,
        station_lines=make_station_lines("Entered", 0, *lines)
        + make_station_lines("Not entered", 0, *lines),
        station_register=[(1, "Entered", 50.0, 1.0, None, timestamp_at_day(-100))],
    )
    result = store.rebuild_from_raw_files(spark, data_dir, facts_from_headers=True)
    expected = [("Entered", 50.0, 1.0, None), ("Not entered", 54.2, -0.1, 47.0)]
    assert_same_rows(result.select("station", *STATION_ATTRIBUTES), expected)


class TestUpsert:
    @pytest.fixture(scope="class")
    @staticmethod
    def merged(spark, awkward_dir, tmp_path_factory):
        output = str(tmp_path_factory.mktemp("merged"))
        return output, store.upsert_files_into_store(spark, awkward_dir, output=output)

    def test_written_store_matches_returned_rows(self, spark, merged):
        output, result = merged
        content = loading.store_content(read_store(spark, output))
        assert_same_rows(
            content.select(*MONTH_KEY, *METRICS_AND_FLAGS), result.drop("action")
        )
        assert_valid_keys(spark, output)

    def test_existing_rows_keep_their_ids(self, spark, awkward_dir, merged):
        before = collect_store_tables(spark, awkward_dir)
        after = collect_store_tables(spark, merged[0])
        for table, n_columns in {
            "locations": 2,
            "date_time": 4,
            "observations": 3,
        }.items():
            assert {row[:n_columns] for row in before[table]} < {
                row[:n_columns] for row in after[table]
            }

    def test_upsert_is_idempotent(self, spark, awkward_dir, merged):
        output, _ = merged
        before = collect_store_tables(spark, output)
        rerun_result = store.upsert_files_into_store(
            spark, awkward_dir, store_dir=output, output=output
        )
        assert_same_rows(
            rerun_result.select("action").distinct(), [("kept",), ("unchanged",)]
        )
        assert_same_tables(collect_store_tables(spark, output), before)


@pytest.mark.parametrize(
    ("job", "months_of_first"),
    [
        (store.upsert_files_into_store, {1: 9.0, 2: 20.0, 3: 9.0, 4: 40.0, 5: 9.0}),
        (store.reload_from_newest_file, {1: 9.0, 2: 20.0, 4: 40.0, 5: 9.0}),
    ],
)
def test_update_preserves_other_months_sharing_metrics_row(
    spark, tmp_path, output, job, months_of_first
):
    tables = make_store_tables(
        [
            make_reading(i, 2000, month, tmax_c=9.0)
            for i in (1, 2)
            for month in range(1, 6)
        ]
    )
    tables["weather_metrics"] = tables["weather_metrics"][:1]
    tables["observations"] = [
        (*row[:3], tables["weather_metrics"][0][0]) for row in tables["observations"]
    ]
    lines = [
        *make_station_lines("Station 1", 1, "2000 2 20 0 0 0 0", "2000 4 40 0 0 0 0"),
        *make_station_lines("Station 1", 2, "a later file without data"),
        *make_station_lines("Station 2", 2, "no data either"),
    ]

    job(spark, write_tables(tmp_path, **tables, station_lines=lines), output=output)

    expected = [(1, *month) for month in months_of_first.items()] + [
        (2, month, 9.0) for month in range(1, 6)
    ]
    assert_same_rows(
        read_store(spark, output).readings().select("location_id", "month", "tmax_c"),
        expected,
    )


def test_late_arriving_file_with_old_timestamp_is_merged(spark, tmp_path):
    on_time_lines = make_station_lines("Station 1", 20, "2000 2 2 0 0 0 0")
    late_lines = make_station_lines("Station 1", 0, "2000 1 1 0 0 0 0")
    data_dir = write_tables(
        tmp_path,
        **make_store_tables([make_reading(1, 2000, 1, tmax_c=9.0)]),
        station_lines=on_time_lines,
    )
    store.upsert_files_into_store(spark, data_dir, output=data_dir)
    write_tables(tmp_path, station_lines=on_time_lines + late_lines)
    merged = store.upsert_files_into_store(spark, data_dir, output=data_dir)
    assert_same_rows(
        merged.select("month", "tmax_c", "action"),
        [(1, 1.0, "updated"), (2, 2.0, "unchanged")],
    )


def test_in_place_merge_writes_only_changed_decade_partitions(spark, tmp_path):
    def run_merge(job, *lines):
        write_tables(tmp_path, station_lines=make_station_lines("Station 1", 0, *lines))
        job(spark, str(tmp_path), output=str(tmp_path))
        release = max(tmp_path.glob("release-*"))
        tmax_by_year = {
            row.year: row.tmax_c
            for row in read_store(spark, str(tmp_path)).readings().collect()
        }
        assert read_table(spark, str(tmp_path), "weather_metrics").count() == len(
            tmax_by_year
        )
        return {
            path.parent.name for path in release.glob("[ow]*.parquet/**/part-*")
        }, tmax_by_year

    write_tables(
        tmp_path,
        **make_store_tables(
            [make_reading(1, year, 1, tmax_c=9.0) for year in (1985, 1995, 2005)]
        ),
    )
    assert len(run_merge(store.upsert_files_into_store, "2015 1 1 0 0 0 0")[0]) == 4
    expected = {1985: 9.0, 1995: 2.0, 2005: 9.0, 2015: 1.0}
    assert run_merge(store.upsert_files_into_store, "1995 1 2 0 0 0 0") == (
        {"decade=1990"},
        expected,
    )
    assert run_merge(store.upsert_files_into_store, "1995 1 2 0 0 0 0") == (
        set(),
        expected,
    )
    del expected[2005]
    assert run_merge(
        store.reload_from_newest_file, "1995 1 2 0 0 0 0", "2015 1 1 0 0 0 0"
    ) == (set(), expected)
    assert run_merge(store.upsert_files_into_store, "2025 1 3 0 0 0 0") == (
        {"decade=2020"},
        expected | {2025: 3.0},
    )


def test_in_place_merges_match_full_rewrites(spark, tmp_path):
    in_place_dir = source_dir = write_tables(tmp_path / "home", **awkward.tables())
    for job in (store.upsert_files_into_store, store.reload_from_newest_file):
        copy_dir = str(tmp_path / job.__name__)
        job(spark, in_place_dir, store_dir=source_dir, output=copy_dir)
        job(spark, in_place_dir, output=in_place_dir)
        source_dir = copy_dir
    for table, df in read_store(spark, in_place_dir).tables().items():
        assert_same_rows(df, read_table(spark, source_dir, table))


def test_register_upsert_uses_latest_entry_per_station(spark, awkward_dir, output):
    tables = awkward.tables()

    def nullify_non_finite(values):
        return tuple(
            value if value is not None and math.isfinite(value) else None
            for value in values
        )

    unnamed_entries = [
        entry for entry in tables["station_register"] if not (entry[1] or "").strip()
    ]
    sorted_entries = sorted(
        tables["station_register"], key=lambda entry: (entry[5], entry[0])
    )
    incoming = {
        entry[1]: nullify_non_finite(entry[2:5])
        for entry in sorted_entries
        if entry not in unnamed_entries
    }
    existing = {
        name: nullify_non_finite(attributes)
        for _, name, *attributes in tables["locations"]
    }
    actions = dict.fromkeys(existing, "kept") | dict.fromkeys(incoming, "inserted")
    actions |= {
        name: "unchanged" if incoming[name] == existing[name] else "updated"
        for name in existing.keys() & incoming
    }
    assert len(set(actions.values())) == 4

    merged = store.upsert_station_register(spark, awkward_dir, output=output)

    assert_same_rows(
        merged.drop("location_id"),
        [
            (n, *attributes, actions[n])
            for n, attributes in (existing | incoming).items()
        ],
    )
    assert_same_rows(
        read_table(spark, output, "rejected_entries").select("entry_id"),
        [e[:1] for e in unnamed_entries],
    )
    written_rows = to_sorted_rows(read_table(spark, output, "locations"))
    assert len({row[0] for row in written_rows}) == len(actions)
    assert {row[:2] for row in tables["locations"]} < {row[:2] for row in written_rows}
    store.upsert_station_register(spark, awkward_dir, store_dir=output, output=output)
    assert to_sorted_rows(read_table(spark, output, "locations")) == written_rows


def test_update_is_rejected_after_concurrent_commit(spark, tmp_path):
    store_dir = write_tables(tmp_path, **make_store_tables([make_reading(1, 2000, 1)]))

    def rename_station(name):
        return read_store(spark, store_dir).locations.replace("Station 1", name)

    with pytest.raises(ConcurrentUpdateError), updating(
        spark, store_dir, store_dir
    ) as release:
        release.write(locations=rename_station("Slow"))
        with updating(spark, store_dir, store_dir) as concurrent_release:
            concurrent_release.write(locations=rename_station("Quick"))
            publish(spark.range(1), store_dir, "unrelated")
    assert_same_rows(
        read_store(spark, store_dir).locations.select("name"), [("Quick",)]
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    def generate_ids(n_partitions):
        return to_sorted_rows(
            spark.range(20_000)
            .repartition(n_partitions)
            .select(ids.surrogate_id(["id"]), "id")
        )

    id_pairs = generate_ids(2)
    assert id_pairs == generate_ids(7)
    assert (
        len({surrogate_id for surrogate_id, _ in id_pairs if surrogate_id > 0})
        == 20_000
    )


@pytest.mark.parametrize("used", [[], [-5], [3, 70], [0, 2**52 + 1, 2**63 - 1]])
def test_new_ids_do_not_collide_with_existing_ids(spark, used):
    base = ids.free_id_bases(
        [spark.createDataFrame([(i,) for i in used], "id bigint")], ["id"]
    )["id"]
    assert base + 2**50 < 2**63
    assert not any(base < i <= base + 2**50 for i in used)


def test_upsert_joins_stored_months_only_once(spark, tmp_path):
    readings = [
        make_reading(i, 1900 + n // 12, n % 12 + 1, tmax_c=1.0)
        for i in range(10)
        for n in range(1000)
    ]
    lines = make_station_lines("Station 1", 0, "1900 1 2 0 0 0 0", "2020 1 2 0 0 0 0")
    data_dir = write_tables(
        tmp_path, **make_store_tables(readings), station_lines=lines
    )
    n_rows, _ = get_shuffle_write_metrics(
        spark, lambda: store.upsert_files_into_store(spark, data_dir).collect()
    )
    # Each observation is shuffled twice (by month, then for the metrics join) and each metrics row once.
    assert 0 < n_rows < 3.1 * len(readings)
