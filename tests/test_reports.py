import pytest

from stationlake.errors import MissingInputError
from stationlake.operators import shortlists
from stationlake.plans import catalog, charts, climate, reports, store
from stationlake.schema import FLAGS, METRICS
from stationlake.sources.tables import read_table
from tests import awkward
from tests.builders import (
    MONTHS,
    make_reading,
    make_store_tables,
    write_store,
    write_tables,
)
from tests.compare import assert_same_rows


def test_ranking_considers_ties_beyond_candidate_limit(spark, tmp_path):
    years = range(2000, 2000 - shortlists.SPARE_ROWS, -1)
    readings = [
        make_reading(i, year, month, air_frost_days=31.0)
        for i in (2, 1)
        for year in years
        for month in (12, 1)
    ]
    coldest = reports.coldest_months(spark, write_store(tmp_path, readings), n=3)
    assert_same_rows(
        coldest,
        [
            (1, 1, years[-1], 1, 31.0),
            (2, 2, years[-1], 1, 31.0),
            (3, 1, years[-1], 12, 31.0),
        ],
    )


def test_rankings_skip_unmatched_rows_beyond_candidate_limit(spark, tmp_path):
    tables = make_store_tables(
        [make_reading(1000, 2000, month, tmax_c=float(month)) for month in MONTHS]
    )
    unmatched_ids = range(2 * shortlists.SPARE_ROWS)
    tables["weather_metrics"] += [(-i, 50.0 + i) for i in unmatched_ids]
    tables["observations"] += [(-i, i, 1, 404) for i in unmatched_ids]
    del tables["locations"]
    data_dir = write_tables(tmp_path, **tables)
    assert [
        row.tmax_c for row in reports.hottest_months(spark, data_dir, n=2).collect()
    ] == [12.0, 11.0]
    assert [row.month for row in store.verify_load(spark, data_dir).collect()] == [
        12,
        11,
        10,
    ]


def test_rainfall_reports_filter_by_year_and_log_empty_year(spark, tmp_path, caplog):
    data_dir = write_store(
        tmp_path,
        [
            make_reading(1, 1990, 3, rain_mm=30.0),
            make_reading(1, 1991, 3, rain_mm=10.0),
        ],
    )
    assert_same_rows(
        reports.rainfall_trend_for_year(spark, data_dir, year=1990), [(1, 3, 30.0)]
    )
    assert_same_rows(
        climate.rainfall_against_normal(spark, data_dir, year=1991),
        [(1, 3, 10.0, 20.0, -10.0, 2, 2)],
    )
    assert "no readings" not in caplog.text
    assert reports.rainfall_trend_for_year(spark, data_dir, year=1066).isEmpty()
    assert "no readings for 1066" in caplog.text


def test_pooled_reports_can_exclude_estimated_values(spark, tmp_path, output):
    def make_january_reading(year, value, flag):
        return make_reading(
            1, year, 1, **dict.fromkeys(METRICS, value), **dict.fromkeys(FLAGS, flag)
        )

    data_dir = write_store(
        tmp_path,
        [
            make_january_reading(1990, 1.0, 0),
            make_january_reading(1991, 3.0, None),
            make_january_reading(1992, 20.0, 1),
        ],
    )
    store.export_wide_readings(spark, data_dir, output=output)
    ranking = [(1, 1, 1991, 1, 3.0), (2, 1, 1990, 1, 1.0)]
    expected = {
        reports.avg_temp_by_month: [(1, 2.0, 2.0)],
        reports.rainfall_by_season: [("Winter", 4.0, 2.0, 1)],
        reports.hottest_months: ranking,
        reports.coldest_months: ranking,
        reports.sunny_vs_cloudy: [
            ("Cloudier than average", 1),
            ("Sunnier than average", 1),
        ],
        reports.decade_trends: [(1990, 2.0, 2.0, 2.0)],
    }
    for job, rows in expected.items():
        for input_dir in (data_dir, output):
            assert_same_rows(job(spark, input_dir, exclude_estimated=True), rows)


def test_place_search_is_literal_and_case_insensitive(spark, awkward_dir):
    for hint, name in {"%": "100% auto_log", "îLE ST": "Île Størm"}.items():
        assert_same_rows(
            reports.weather_in_place(spark, awkward_dir, hint=hint).select("name"),
            [(name,)] * 6,
        )


def test_unknown_place_lists_available_stations(spark, awkward_dir, output, caplog):
    assert reports.weather_in_place(
        spark, awkward_dir, hint="p_le", output=output
    ).isEmpty()
    assert "Near the pole" in caplog.text
    assert_same_rows(
        read_table(spark, output, "available_stations"),
        [(name,) for name in awkward.NAMES],
    )


def test_warm_decade_threshold_is_inclusive(spark, tmp_path):
    tmax_by_year = {1990: (14.1, 14.7, 14.7), 2000: (14.5, 14.5, 14.499999999999)}
    readings = [
        make_reading(1, year, m, tmax_c=tmax)
        for year in tmax_by_year
        for m, tmax in zip(MONTHS, tmax_by_year[year])
    ]
    bands = charts.chart_decade_summary(spark, write_store(tmp_path, readings))
    assert_same_rows(
        bands.select("label", "band"), [("1990s", "warm"), ("2000s", "cool")]
    )


class TestTypedCommands:
    @pytest.fixture(scope="class")
    @staticmethod
    def answer(spark, awkward_dir, tmp_path_factory):
        output = str(tmp_path_factory.mktemp("answers"))
        reports.serve_report_commands(spark, awkward_dir, output=output)
        return lambda table: read_table(spark, output, table)

    def test_lists_unanswered_questions_and_publishes_help(self, answer):
        unanswered = {
            (row.report, row.argument)
            for row in answer("questions").filter("n_rows = 0").collect()
        }
        assert {
            ("weather_in", ".*"),
            ("rainfall_trend", "1066"),
            ("unrecognised", None),
        } <= unanswered
        assert answer("available_stations").count() == len(awkward.NAMES)
        assert "decade trends" in [row.command for row in answer("help").collect()]

    def test_missing_store_raises_descriptive_error(self, spark, tmp_path):
        with pytest.raises(MissingInputError, match="There is no store"):
            reports.serve_report_commands(
                spark, write_tables(tmp_path, report_commands=[(1, "help")])
            )
