"""End-to-end CLI tests, from ride file ingestion to reports and forecasts."""

import inspect
from datetime import timedelta

import pytest

from kerbflow import cli
from kerbflow.schemas import RIDE_FEED, RIDE_UPDATES
from tests.builders import (
    START,
    make_csv_lines,
    make_ride,
    update,
    write_files,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a command on a temporary store and returns stdout without spaces."""

    def run_command(*args) -> str:
        cli.main([*map(str, args), "--store", str(tmp_path / "store")])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_end_to_end_workflow(run, tmp_path):
    rides = [
        make_ride(hour, request_ts=START + timedelta(hours=hour)) for hour in range(240)
    ]
    input_dir = write_files(tmp_path / "inbox", {"rides.csv": make_csv_lines(rides)})
    expected_revenue = "|Avon|32400.00|"

    assert "|rides.csv|240|||false|true|0|" in run("check", input_dir)
    assert expected_revenue in run("report", "revenue_by_city", "--files", input_dir)
    assert "|Avon|240|240|" in run("daily", input_dir)
    assert expected_revenue in run("report", "revenue_by_city")
    assert "|Driver_1|Avon|240|" in run("report", "driver_performance", "--top-n", 1)
    assert "|Avon|6|2026-01-1105:00:00|1.0|" in run(
        "forecast", tmp_path / "out", "--hours", 6
    )
    assert "|Avon|hour_of_day|1|0.0|" in run("evaluate", "importances")
    assert "|1|Avon|240|240|72|trained|400|0.03|19|14|" in run("evaluate", "history")
    demand_output = run(
        "report", "demand_by_hour", "--days=all", "--week-start=monday", "--show=168"
    )
    assert "|Avon|0|3|2|" in demand_output

    updates = [update(1, "2026-02-01 00:00:00", 0, city="Bree")]
    updates_path = write_parquet(tmp_path / "updates.parquet", updates, RIDE_UPDATES)
    assert "|updated|1|" in run("correct", updates_path)
    statement = "SELECT sum(ride_requests) FROM hourly_demand WHERE city = :city"
    assert "|239|" in run("sql", statement, "--value", "city=Avon")

    write_parquet(
        tmp_path / "feed" / "1.parquet", [make_ride(1), make_ride(500)], RIDE_FEED
    )
    run("stream", "demand_monitor", tmp_path / "feed")
    run("stream", "feed_ingest", tmp_path / "feed")
    run("export", "rides", tmp_path / "out")
    exported = [
        part_file.read_text().splitlines()[1:]
        for part_file in tmp_path.glob("out/rides/*/*.csv")
    ]
    assert sum(map(len, exported)) == 241


def test_forecast_is_not_published_without_model(run, tmp_path):
    with pytest.raises(SystemExit, match="no model"):
        run("forecast", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_rejects_unsupported_report_option(run):
    with pytest.raises(SystemExit, match="revenue_by_city takes no --top-n"):
        run("report", "revenue_by_city", "--top-n", 3)


@pytest.mark.parametrize("report", cli.catalog.REPORTS.values())
def test_report_requires_only_tables_available_to_cli(report):
    parameters = inspect.signature(report).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= {"rides", "drivers", "riders", "cities"}
