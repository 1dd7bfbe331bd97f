"""Closures are detected from daily aggregates, with exact event counts at their boundaries."""

import random
from datetime import datetime, timedelta

import pytest

from spokewise.operators.station_capacity import outage_diversion
from spokewise.plans.inputs import read_rides
from spokewise.plans.stations import (
    STATION_OUTAGE_DIVERSION_SQL,
    station_outage_diversion,
)
from spokewise.sources.schemas import TRIPS
from tests.made_up import (
    time_after_start,
    collect_sorted,
    make_rides_df,
    make_trip,
    write_parquet,
)
from tests.sql_comparison import assert_same_rows, run_sql
from tests.work_done import work_done

CLOSED_HOURS = {"A": (30, 70), "B": (20, 100), "C": (60, 85), "": (0, 0)}


def make_round_trips(count: int, start_time: datetime) -> list[dict]:
    """Generate five days of synthetic round trips at stations with overlapping closures."""
    rng, trips = random.Random(1), []
    while len(trips) < count:
        station = rng.choice(list(CLOSED_HOURS))
        hour = rng.uniform(0, 120)
        closed_from, closed_to = CLOSED_HOURS[station]
        if not closed_from < hour < closed_to:
            trips.append(
                make_trip(station, station, start_time + timedelta(hours=hour))
            )
    return trips


def test_scans_rides_at_most_three_times_without_shuffling_events(spark, tmp_path):
    trips = make_round_trips(100_000, time_after_start())
    write_parquet(tmp_path / "trips.parquet", trips, TRIPS)
    with work_done() as metrics:
        actual = station_outage_diversion(spark, str(tmp_path))
    assert_same_rows(actual, run_sql(STATION_OUTAGE_DIVERSION_SQL, str(tmp_path)))
    assert len(trips) <= metrics.rows_read < 4 * len(trips)
    assert metrics.rows_shuffled < len(trips)


@pytest.mark.parametrize("min_seconds", [1000, 86400, 130_000])
def test_matches_sql_on_dirty_data_for_any_gap_threshold_without_broadcast(
    shuffling_spark, tmp_path, min_seconds
):
    trips = make_round_trips(3000, datetime(1969, 12, 29, 18))
    trips += trips[:300] + [
        ride | {column: None} for ride, column in zip(trips, TRIPS.names)
    ]
    write_parquet(tmp_path / "trips.parquet", trips, TRIPS)
    statement = STATION_OUTAGE_DIVERSION_SQL.replace(
        "closed_from + INTERVAL 1 DAY", f"closed_from + INTERVAL {min_seconds} SECOND"
    )
    expected = run_sql(statement, str(tmp_path))
    assert expected.num_rows > 0
    rides = read_rides(shuffling_spark, str(tmp_path))
    assert_same_rows(outage_diversion(rides, min_seconds), expected)


def test_excludes_events_in_boundary_seconds_and_includes_idle_neighbours(spark):
    closed_from = time_after_start(seconds=630)
    closed_to = time_after_start(days=2, seconds=30)
    trips = [
        make_trip("A", "A", time_after_start(seconds=30)),
        make_trip("A", "A", closed_to),
    ]
    trips += [make_trip("idle", "idle", time_after_start(days=9))]
    for boundary in (closed_from, closed_to):
        trips += [
            make_trip("N", "far", boundary + timedelta(seconds=offset))
            for offset in (-0.1, 0, 0.9, 1)
        ]
    actual = outage_diversion(make_rides_df(spark, trips), min_lost=1).filter(
        "station_id = 'A'"
    )
    assert collect_sorted(
        actual, "neighbour_id", "lost_rides", "actual_rides", "expected_rides"
    ) == [
        ("N", 4 * 6 / 16, 2, 6 * 6 / 16),
        ("idle", 4 * 6 / 16, 0, 2 * 6 / 16),
    ]


def test_empty_input_returns_no_closures(spark):
    assert collect_sorted(outage_diversion(make_rides_df(spark, []))) == []
