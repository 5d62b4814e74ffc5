import pytest

from fiscalpanel.__main__ import job_names, main
from tests.conftest import data_dir


def test_cli_runs_a_job_and_publishes(spark, capsys):
    assert "adjusted_panel_sales_run" in job_names() and "roll_calendar" in job_names()
    assert main(["roll_calendar", data_dir("sf0.001"), "--set", "as_of=2025-01-10", "--publish"]) == 0
    out = capsys.readouterr().out
    assert out.startswith("roll_calendar: ") and "rows published to" in out


def test_a_run_without_its_date_is_refused(spark, capsys):
    spark.conf.unset("spark.fiscalpanel.as_of")
    with pytest.raises(SystemExit):
        main(["roll_calendar", "/nowhere"])
    assert "set the run's date" in capsys.readouterr().err
