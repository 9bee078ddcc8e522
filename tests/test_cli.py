import pytest

from stationlake import cli
from stationlake.plans import catalog
from stationlake.sources.tables import read_table
from tests.compare import assert_same_rows

# A synthetic station file.
SAMPLE_STATION_FILE = """Quillhaven
Site: Lat 54.208 Lon 0.114, 47 metres above sea level
   yyyy  mm   tmax    tmin      af    rain     sun
   2025   7   21.5    12.0       0    31.0   210.0
   2025  12    7.0*    1.0       9    80.5    40.1#
   2026   1    6.9     2.3       6     ---    47.5#  Provisional
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit status and captured output."""
    monkeypatch.setattr(cli, "get_session", lambda cores: spark)

    def run_command(*arguments):
        status = cli.main([str(argument) for argument in arguments])
        return status, "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_ingests_and_queries_raw_file_end_to_end(spark, run, tmp_path, output):
    (tmp_path / "station_files").mkdir()
    (tmp_path / "station_files" / "Quillhaven.txt").write_text(SAMPLE_STATION_FILE)
    assert run("rebuild_from_raw_files", tmp_path, "--output", tmp_path)[0] == 0

    _, cli_output = run("ask", tmp_path, "Weather in QUILL", "rainfall by season")
    assert "|Quillhaven|NULL|NULL|NULL|2026|1|6.9|2.3|NULL|47.5|" in cli_output
    assert "|Winter|80.5|80.5|1|\n|Summer|31.0|31.0|2|" in cli_output
    assert (
        "|7.0|"
        in run("sql", tmp_path, "SELECT tmax_c FROM readings WHERE tmax_estimated")[1]
    )

    run("hottest_months", tmp_path, "--n", 1, "--output", output)
    assert_same_rows(
        read_table(spark, output, "hottest_months").select("month", "tmax_c"),
        [(7, 21.5)],
    )


def test_missing_input_prints_error_instead_of_raising(run, tmp_path):
    status, cli_output = run("decade_trends", tmp_path)
    assert status == 1
    assert "rebuild_from_raw_files" in cli_output


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(catalog.discover_jobs()) <= set(capsys.readouterr().out.split())
