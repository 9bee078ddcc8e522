"""Tests that evaluate models on held-out data or synthetic data with known ground truth."""

import math
import random

import pytest
from stationlake.plans import catalog, spatial
from stationlake.sources.tables import read_table
from tests.builders import MONTHS, make_reading, summary, write_store
from tests.compare import assert_same_rows, run_sql, get_shuffle_write_metrics

STATION_MONTH_KEY = ["location_id", "year", "month"]


def load_calendar_readings(data_dir):
    columns = "location_id, year, month, season, tmax_c, tmin_c, rain_mm, sun_hours"
    return run_sql(
        data_dir, catalog.prepend_ctes(f"SELECT {columns} FROM calendar_readings")
    ).to_pandas()


def generate_readings(transform=lambda row: row):
    rng = random.Random(8)
    metrics = ("tmax_c", "tmin_c", "rain_mm", "sun_hours")
    return [
        transform(
            make_reading(
                i,
                year,
                month,
                **{metric: rng.randrange(300) / 10 for metric in metrics},
            )
        )
        for i in (1, 2)
        for year in range(2005, 2026)
        for month in MONTHS
    ]


class TestHomogenising:
    # Station id, first (year, month) at the new site, and step change in degrees. Station 20 has no neighbours.
    MOVES = (
        (1, (1975, 7), 1.2),
        (4, (1965, 1), -0.9),
        (4, (1995, 10), 4.0),
        (7, (2016, 5), -0.7),
        (20, (1980, 3), 2.0),
    )

    @pytest.fixture(scope="class")
    @classmethod
    def homogenised(cls, spark, tmp_path_factory):
        rng = random.Random(6)
        locations = [
            (i, str(i), 50 + i / 50, 179.9 + i / 100, 0.0) for i in range(10)
        ] + [(20, "20", 0.0, 0.0, 0.0)]
        readings = []
        for year in range(1950, 2020):
            for month in MONTHS:
                base_temp = (
                    12
                    - 6 * math.cos(month * math.pi / 6)
                    + 0.02 * (year - 1950)
                    + rng.gauss(0, 1.5)
                )
                for i, *_ in rng.sample(locations, 10):
                    site_offset = sum(
                        step
                        for station, since, step in cls.MOVES
                        if station == i and (year, month) >= since
                    )
                    tmax = base_temp + site_offset + rng.gauss(0, 0.3)
                    tmin = base_temp - 8 + rng.gauss(0, 0.3)
                    tmax *= 10 if rng.random() < 0.002 else 1
                    readings.append(
                        make_reading(
                            i, year, month, tmax_c=round(tmax, 1), tmin_c=round(tmin, 1)
                        )
                    )
        tmp_dir = tmp_path_factory.mktemp("moves")
        output = str(tmp_dir / "output")
        months_df = spatial.homogenise_station_records(
            spark, write_store(tmp_dir, readings, locations), output=output
        )
        return readings, months_df.toPandas(), read_table(spark, output, "steps")

    def test_detects_injected_step_changes_without_false_positives(self, homogenised):
        steps_df = homogenised[2].selectExpr(
            "location_id", "break_year * 12 + break_month", "shift", "metric"
        )
        assert sorted(map(tuple, steps_df.collect())) == [
            (
                station,
                pytest.approx(year * 12 + month, abs=2),
                pytest.approx(step, abs=0.15),
                "tmax_c",
            )
            for station, (year, month), step in self.MOVES[:-1]
        ]

    def test_relocated_stations_match_reference_trend(self, homogenised):
        readings, months_pdf, _ = homogenised
        assert len(months_pdf) == len(readings)
        tmax_pdf = months_pdf.pivot(
            index=["year", "month"], columns="location_id", values="tmax_homogenised"
        )
        for station in (1, 4, 7):
            decade_offsets = (
                (tmax_pdf[station] - tmax_pdf[0])
                .groupby(lambda year_month: year_month[0] // 10)
                .median()
            )
            assert decade_offsets.max() - decade_offsets.min() < 0.3

    def test_current_sites_and_isolated_stations_are_not_adjusted(self, homogenised):
        unadjusted_pdf = homogenised[1].query(
            "year > 2016 or location_id not in (1, 4, 7)"
        )
        assert (unadjusted_pdf["tmax_homogenised"] == unadjusted_pdf["tmax_c"]).all()

    def test_months_without_reference_stations_are_marked_untested(self, homogenised):
        months_pdf = homogenised[1]
        assert months_pdf.query("location_id != 20 and 1954 <= year <= 2015")[
            "tmax_tested"
        ].all()
        assert not months_pdf.query("location_id == 20 or year < 1952 or year > 2018")[
            "tmin_tested"
        ].any()

    def test_closer_stations_from_other_years_do_not_mask_step_change(
        self, spark, tmp_path
    ):
        year_ranges = dict.fromkeys(range(1, 13), (2019, 2026)) | dict.fromkeys(
            range(13, 25), (1960, 1975)
        )
        year_ranges |= dict.fromkeys((0, *range(50, 55)), (1960, 2026))
        readings = [
            make_reading(
                i, year, month, tmax_c=10.0 + month + 3 * (i == 0 and year >= 1975)
            )
            for i, year_range in year_ranges.items()
            for year in range(*year_range)
            for month in MONTHS
        ]
        data_dir = write_store(
            tmp_path,
            readings,
            [(i, str(i), 50 + i / 100, 0.0, 0.0) for i in year_ranges],
        )
        months_df = spatial.homogenise_station_records(spark, data_dir)
        assert months_df.where(
            "tmax_homogenised != 10 + month + if(location_id = 0, 3, 0)"
        ).isEmpty()

    def test_station_is_not_reshuffled_per_year_or_reference_station(
        self, spark, tmp_path
    ):
        rng = random.Random(2)
        locations = [
            (i, str(i), 50 + rng.random() / 2, rng.random() / 2, 0.0) for i in range(40)
        ]
        readings = [
            make_reading(
                i,
                year,
                month,
                tmax_c=rng.randrange(300) / 10,
                tmin_c=rng.randrange(100) / 10,
            )
            for i, *_ in locations
            for year in range(1950, 2000)
            for month in MONTHS
        ]
        data_dir = write_store(tmp_path, readings, locations)
        _, shuffle_bytes = get_shuffle_write_metrics(
            spark, lambda: spatial.homogenise_station_records(spark, data_dir)
        )
        assert 0 < shuffle_bytes < 120 * len(readings)

    def test_preserves_all_months_in_edge_case_data(self, spark, awkward_dir):
        months_df = spatial.homogenise_station_records(spark, awkward_dir).select(
            *STATION_MONTH_KEY, "tmax_c", "tmin_c"
        )
        reference_sql = f"SELECT {', '.join(months_df.columns)} FROM calendar_readings WHERE coalesce(tmax_c, tmin_c) IS NOT NULL"
        assert_same_rows(
            months_df, run_sql(awkward_dir, catalog.prepend_ctes(reference_sql))
        )
