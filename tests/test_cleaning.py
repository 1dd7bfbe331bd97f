"""Tests for the cleaning rules at their boundary values and for the reports on rejected trips."""

from datetime import date

import pytest

from spokewise.errors import EmptyInputError
from spokewise.functions.geo import BoundingBox
from spokewise.jobs.loading import split_by_quality
from spokewise.operators import cleaning, repair
from spokewise.plans.inputs import read_trips
from spokewise.sources.schemas import TRIP_COLUMNS
from tests.made_up import (
    collect_row_counts,
    make_df,
    time_after_start,
    collect_sorted,
    make_trip,
)

VALIDATION_CASES = [
    ({}, ""),
    ({"ride_id": None}, "ride_id"),
    ({"started_at": None}, "started_at"),
    ({"ended_at": None}, "ended_at"),
    ({"start": None}, "start_station_id"),
    ({"end": None}, "end_station_id"),
    ({"ride_id": "", "start": "", "end": ""}, ""),
    ({"seconds": -600}, "min_duration"),
    ({"seconds": 60}, "min_duration"),
    ({"seconds": 60.999}, "min_duration"),
    ({"at": time_after_start(seconds=0.999), "seconds": 60.001}, ""),
    ({"seconds": 61}, ""),
    ({"seconds": 86399}, ""),
    ({"seconds": 86400}, "max_duration"),
    ({"start_lat": 40.4, "start_lng": -74.5}, ""),
    ({"start_lat": 41.0, "start_lng": -73.5}, ""),
    ({"start_lat": 40.39999}, "start_lat"),
    ({"start_lng": -73.49999}, "start_lng"),
    ({"start_lat": None}, "start_lat"),
    ({"start_lng": float("nan")}, "start_lng"),
    (
        {
            "end_lat": 0.0,
            "end_lng": None,
            "member_casual": None,
            "start_station_name": None,
        },
        "",
    ),
    (
        {"ride_id": None, "seconds": 5, "start_lng": 0.0},
        "ride_id,min_duration,start_lng",
    ),
]


@pytest.mark.parametrize(("changes", "failed_rules"), VALIDATION_CASES)
def test_trip_is_valid_or_rejected_with_failed_rules(spark, changes, failed_rules):
    trips_df = make_df(spark, [make_trip(**changes)])
    assert len(cleaning.clean(trips_df).collect()) == (0 if failed_rules else 1)
    reasons = collect_sorted(cleaning.get_rejected_trips(trips_df), "failed_rules")
    assert reasons == ([failed_rules] if failed_rules else [])


def test_cleaning_rules_are_configurable(spark):
    rules = cleaning.CleaningRules(
        min_seconds=10, max_seconds=100, area=BoundingBox(48, 49, 2, 3)
    )
    in_area_coords = {"start_lat": 48.85, "start_lng": 2.35}
    trips_df = make_df(
        spark,
        [
            make_trip(seconds=30),
            make_trip(seconds=30, **in_area_coords),
            make_trip(**in_area_coords),
        ],
    )
    assert collect_sorted(
        cleaning.clean(trips_df, rules), "start_lat", "trip_duration_seconds"
    ) == [(48.85, 30)]


def test_cleaning_is_idempotent(spark, odd_tables):
    cleaned_df = cleaning.clean(read_trips(spark, odd_tables))
    assert collect_row_counts(cleaning.clean(cleaned_df)) == collect_row_counts(
        cleaned_df
    )


def test_quality_report_counts_duplicates_and_rounds_half_up(spark):
    trips_df = make_df(spark, [make_trip()] * 31 + [make_trip(seconds=1)])
    assert collect_sorted(cleaning.quality_report(trips_df)) == [(32, 31, 1, 3.13)]


def test_quality_report_rejects_empty_input(spark):
    with pytest.raises(EmptyInputError):
        cleaning.quality_report(make_df(spark, []))


def test_daily_rule_failures_distinguish_single_and_multiple_causes(spark):
    trips = [
        make_trip(),
        make_trip(seconds=5),
        make_trip(seconds=5, ride_id=None),
        make_trip(started_at=None),
    ]
    assert collect_sorted(cleaning.daily_rule_failures(make_df(spark, trips))) == [
        (None, "started_at", 1, 1, 1),
        (date(2024, 10, 2), "min_duration", 2, 1, 3),
        (date(2024, 10, 2), "ride_id", 1, 0, 3),
    ]


def test_valid_and_quarantined_rows_reconcile_with_latest_input(
    spark, odd_tables, tmp_path
):
    split_by_quality(make_df(spark, [make_trip(), make_trip(seconds=1)]), str(tmp_path))
    trips_df = read_trips(spark, odd_tables)
    valid_df, quarantined_df = split_by_quality(trips_df, str(tmp_path))
    assert collect_row_counts(valid_df, *TRIP_COLUMNS) + collect_row_counts(
        quarantined_df, *TRIP_COLUMNS
    ) == collect_row_counts(trips_df)


def test_repair_recovers_only_trips_with_unambiguous_corrections(spark):
    valid_trips = [
        make_trip("A", "B"),
        make_trip("C", "D"),
        make_trip("C2", "D", start_station_name="C Street"),
    ]
    repairable_trips = [
        make_trip(ride_id="1", start_station_id=None, start_lat=0.0, start_lng=0.0),
        make_trip(ride_id="2", end_station_id=None, start_lat=-74.0, start_lng=40.7),
    ]
    unrepairable_trips = [
        make_trip("C", start_station_id=None),
        make_trip("B", start_lat=None),
        make_trip(start_lat=39.0),
        make_trip(start_lat=None, seconds=5),
    ]
    assert collect_sorted(
        repair.repair_trips(
            make_df(spark, valid_trips + repairable_trips + unrepairable_trips)
        )
    ) == [
        (*make_trip(ride_id="1").values(), "start_id,position"),
        (*make_trip(ride_id="2").values(), "end_id,swapped"),
    ]
