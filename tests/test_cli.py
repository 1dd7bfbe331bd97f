"""Tests for the command-line interface."""

import json
import re

import pytest

from spokewise import cli
from spokewise.plans.catalog import QUERIES


@pytest.fixture(autouse=True)
def shared_session(monkeypatch, spark):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_run_prints_result(capsys, odd_tables):
    assert cli.main(["run", "quality_report", "--data-dir", odd_tables]) == 0
    assert "percent_removed" in capsys.readouterr().out


def test_run_saves_result_without_overwriting_existing_directory(
    spark, odd_tables, tmp_path
):
    output_path = str(tmp_path / "saved")
    assert (
        cli.main(
            ["run", "weekly_usage", "--data-dir", odd_tables, "--save", output_path]
        )
        == 0
    )
    assert (
        cli.main(["run", "trip_clean", "--data-dir", odd_tables, "--save", output_path])
        == 1
    )
    assert spark.read.parquet(output_path).select("rides_per_day").count() > 0


def test_analyse_applies_thresholds_and_previews_and_reconciles_reports(
    delivered_files, tmp_path, capsys, caplog
):
    trips_path, weather_path = delivered_files
    path_args = [
        "--trips",
        trips_path,
        "--weather",
        weather_path,
        "--output-dir",
        str(tmp_path),
    ]
    threshold_args = ["--min-station-rides", "501", "--min-route-rides", "601"]
    assert cli.main(["analyse", *path_args, *threshold_args, "--reconcile"]) == 0
    reconciliation_output = capsys.readouterr().out.replace(" ", "")
    assert "|station_profile_analysis|1100|0|500|0|0|0|1|600|" in reconciliation_output
    assert "|route_analysis|1100|0|1100|0|0|0|0|0|" in reconciliation_output
    assert (
        "struct<ride_id:string" in caplog.text
        and "B Street | 600 | 1.0 | 0.0" in caplog.text
    )


def test_analyse_writes_json_for_given_month(delivered_files, tmp_path):
    trips_path, weather_path = delivered_files
    path_args = [
        "--trips",
        trips_path,
        "--weather",
        weather_path,
        "--output-dir",
        str(tmp_path),
    ]
    assert (
        cli.main(["analyse", *path_args, "--format", "json", "--month", "2024-09"]) == 0
    )

    def read_json_rows(result_set: str) -> list[dict]:
        (path,) = (tmp_path / result_set).glob("*.json")
        return [json.loads(line) for line in path.read_text().splitlines()]

    assert [row["rt_count"] for row in read_json_rows("round_trip_analysis")] == [
        500,
        0,
    ]
    assert read_json_rows("rain_impact_analysis") == []


def test_analyse_removes_trips_outside_given_area(capsys, delivered_files, tmp_path):
    trips_path, weather_path = delivered_files
    path_args = [
        "--trips",
        trips_path,
        "--weather",
        weather_path,
        "--output-dir",
        str(tmp_path),
    ]
    assert (
        cli.main(["analyse", *path_args, "--area", "51.3", "51.7", "-0.5", "0.3"]) == 0
    )
    assert re.search(r"cleaned_sample +\|0 ", capsys.readouterr().out)


@pytest.mark.parametrize("option", [["--zone", "Mars/Base"], ["--month", "2024-13"]])
def test_rejects_invalid_option_before_reading_input(capsys, option):
    with pytest.raises(SystemExit):
        cli.main(
            ["analyse", "--trips", "a", "--weather", "b", "--output-dir", "c", *option]
        )
    assert f"'{option[1]}' is not a" in capsys.readouterr().err


def test_missing_input_logs_error_and_returns_exit_code_one(caplog, tmp_path):
    assert cli.main(["run", "trip_clean", "--data-dir", str(tmp_path)]) == 1
    assert "trips.parquet does not exist" in caplog.text


def test_rejects_output_dir_for_read_only_query(caplog, odd_tables, tmp_path):
    path_args = ["--data-dir", odd_tables, "--output-dir", str(tmp_path)]
    assert cli.main(["run", "trip_clean", *path_args]) == 1
    assert "--save" in caplog.text
