"""End-to-end tests for the analysis job, from CSV input to the published result sets."""

import csv
from pathlib import Path

import pytest

from spokewise.errors import EmptyInputError, IntegrityError, MissingColumnError
from spokewise.functions.labels import TEMPERATURE_LABELS
from spokewise.jobs.full_analysis import run_analysis
from spokewise.jobs.reconciliation import reconcile
from spokewise.jobs.result_sets import ReportThresholds
from spokewise.operators import usage
from spokewise.operators.weather import DEFAULT_MONTH
from spokewise.sources import schemas
from tests.made_up import (
    make_df,
    time_after_start,
    collect_sorted,
    make_rides_df,
    make_trip,
    write_lines,
    write_trip_file,
)


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("results")


@pytest.fixture(scope="module")
def analysis(spark, delivered_files, output):
    # Simulate stale output from an interrupted run.
    write_lines(
        output / "route_analysis" / "part-00000-stale.csv", ["route_name", "stale"]
    )
    write_lines(
        output / "weather_prepared" / "_temporary" / "0" / "task_0" / "part.csv",
        ["stale"],
    )
    return run_analysis(spark, *delivered_files, str(output))


def read_result_set(output: Path, result_set: str) -> list[dict[str, str]]:
    """Read the rows of a result set, which must consist of a single CSV file."""
    (path,) = (output / result_set).rglob("*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_manifest_describes_all_nine_result_sets(analysis, output):
    manifest = collect_sorted(analysis.manifest())
    assert manifest == [
        ("cleaned_sample", 100, None),
        ("cleaned_with_features", 100, None),
        ("hourly_usage_analysis", 6, 1100),
        ("rain_impact_analysis", 3, 1100),
        ("round_trip_analysis", 2, 1100),
        ("route_analysis", 2, 1100),
        ("station_profile_analysis", 2, 1100),
        ("temperature_analysis", 6, 1100),
        ("weather_prepared", 6, None),
    ]
    assert all(
        len(read_result_set(output, name)) == row_count
        for name, row_count, _ in manifest
    )


def test_quality_and_top_stations_are_reported(analysis):
    assert list(analysis.quality.values()) == [1200, 1100, 100, 8.33]
    assert [row.start_station_name for row in analysis.busiest_stations] == [
        "B Street",
        "A Street",
    ]
    assert [row.round_trip_ratio for row in analysis.round_trip_stations] == [1.0, 0.0]


def test_hourly_usage_lists_weekdays_first_and_hours_in_order(analysis, output):
    rows = read_result_set(output, "hourly_usage_analysis")
    assert [(row["day_type"], int(row["start_hour"])) for row in rows] == [
        *(("Radni dan", hour) for hour in range(8, 13)),
        ("Vikend", 8),
    ]


def test_routes_are_named_and_sorted_by_ride_count_descending(analysis, output):
    assert [
        list(row.values()) for row in read_result_set(output, "route_analysis")
    ] == [
        ["B Street -> A Street", "600", "10.0", "0.0"],
        ["A Street -> A Street", "500", "10.0", "0.0"],
    ]


def test_temperature_bands_are_sorted_hottest_first_then_by_label(analysis, output):
    categories = [
        row["temp_category"] for row in read_result_set(output, "temperature_analysis")
    ]
    *other_labels, hottest_label = TEMPERATURE_LABELS
    assert list(dict.fromkeys(categories)) == [hottest_label, *sorted(other_labels)]


def test_only_feature_sample_has_derived_columns(analysis, output):
    assert tuple(read_result_set(output, "cleaned_sample")[0]) == schemas.TRIP_COLUMNS
    assert len(read_result_set(output, "cleaned_with_features")[0]) == 21


def test_prepared_weather_is_keyed_by_local_hour(analysis):
    assert (
        collect_sorted(analysis.written["weather_prepared"], "ts_join_key")[0]
        == time_after_start()
    )


@pytest.mark.parametrize("files", [[], ["header only.csv"]])
def test_nothing_is_written_without_trips(spark, delivered_files, tmp_path, files):
    for name in files:
        write_trip_file(tmp_path / name, [])
    with pytest.raises(EmptyInputError):
        run_analysis(
            spark, str(tmp_path), delivered_files[1], str(tmp_path / "results")
        )
    assert not (tmp_path / "results").exists()


def test_nothing_is_written_when_weather_columns_are_missing(
    spark, delivered_files, tmp_path
):
    weather_file = write_lines(tmp_path / "site.csv", ["time,temp"])
    with pytest.raises(MissingColumnError):
        run_analysis(spark, delivered_files[0], weather_file, str(tmp_path / "results"))
    assert not (tmp_path / "results").exists()


def test_reconciliation_fails_on_ride_count_mismatch(spark):
    reports = {
        "hourly_usage_analysis": usage.aggregate_by_hour_of_day(
            make_rides_df(spark, [make_trip()])
        )
    }
    rides = make_rides_df(spark, [make_trip()] * 2)
    weather = make_df(spark, [], schemas.WEATHER)
    with pytest.raises(
        IntegrityError, match="hourly_usage_analysis should report 2 rides"
    ):
        reconcile(rides, weather, reports, DEFAULT_MONTH, ReportThresholds())
