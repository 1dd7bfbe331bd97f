"""Tests for per-trip derived features."""

from datetime import datetime

import pytest

from spokewise.operators import features
from tests.made_up import (
    make_df,
    time_after_start,
    collect_sorted,
    make_rides_df,
    make_trip,
)


def test_derives_features_for_typical_ride(spark):
    ride = make_rides_df(spark, [make_trip(seconds=754)]).first().asDict()
    assert ride == make_trip(seconds=754) | {
        "trip_duration_seconds": 754,
        "duration_seconds": 754,
        "duration_minutes": 12.57,
        "start_hour": 8,
        "day_of_week": 4,
        "is_weekend": False,
        "is_round_trip": False,
        "distance_km": 1.112,
    }


def test_day_of_week_runs_from_sunday_to_saturday(spark):
    rides = make_rides_df(
        spark, [make_trip(at=datetime(2024, 10, day)) for day in range(6, 13)]
    )
    actual = rides.orderBy("started_at").select("day_of_week", "is_weekend").collect()
    assert actual == [(day, day in (1, 7)) for day in range(1, 8)]


def test_round_trip_is_detected_by_station_id_not_name(spark):
    trips = [
        make_trip("A", "A", end_station_name="Other"),
        make_trip("A", "B", end_station_name="A Street"),
    ]
    assert collect_sorted(
        make_rides_df(spark, trips), "end_station_id", "is_round_trip"
    ) == [
        ("A", True),
        ("B", False),
    ]


def test_ride_produces_departure_and_arrival_events(spark):
    assert collect_sorted(
        features.station_events(make_rides_df(spark, [make_trip()]))
    ) == [
        ("A", "A Street", time_after_start(), -1),
        ("B", "B Street", time_after_start(minutes=10), 1),
    ]


@pytest.mark.parametrize(
    ("start", "end", "start_utc", "elapsed"),
    [
        ("2024-07-01 12:00:00.750", "2024-07-01 12:10", "2024-07-01 16:00:00.750", 600),
        ("2024-11-03 00:50", "2024-11-03 02:10", "2024-11-03 04:50", 8400),
        ("2024-11-03 01:10", "2024-11-03 01:50", "2024-11-03 05:10", 2400),
        ("2024-11-03 01:50", "2024-11-03 01:10", "2024-11-03 05:50", 1200),
        ("2024-11-03 00:50", "2024-11-03 00:10", "2024-11-03 04:50", -2400),
        ("2024-03-10 01:50", "2024-03-10 03:10", "2024-03-10 06:50", 1200),
        ("2024-03-10 02:30", "2024-03-10 04:00", "2024-03-10 07:30", 1800),
    ],
)
def test_elapsed_time_across_dst_transitions(spark, start, end, start_utc, elapsed):
    start, end, start_utc = map(datetime.fromisoformat, (start, end, start_utc))
    times = features.utc_times(
        make_df(spark, [make_trip(started_at=start, ended_at=end)])
    )
    assert collect_sorted(times, "started_utc", "elapsed_seconds") == [
        (start_utc, elapsed)
    ]


def test_elapsed_time_across_half_hour_dst_transition(spark):
    ride = make_trip(
        started_at=datetime(2024, 4, 7, 1, 55), ended_at=datetime(2024, 4, 7, 1, 35)
    )
    times = features.utc_times(make_df(spark, [ride]), "Australia/Lord_Howe")
    assert collect_sorted(times, "clock_seconds", "elapsed_seconds") == [(-1200, 600)]
