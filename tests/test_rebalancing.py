"""Tests for overnight rebalancing moves, with a greedy nearest-pair reference implementation."""

from datetime import date
from itertools import product

import pytest

from spokewise.operators import rebalancing
from spokewise.plans.stations import station_rebalancing_moves
from tests import brute_force
from tests.made_up import make_df, collect_sorted

DAY = date(2024, 10, 2)
SURPLUS_SCHEMA = (
    "station_id string, flow_date date, surplus long, lat double, lng double"
)


def compute_greedy_bike_km(surplus: dict, positions: dict) -> float:
    sources, targets = (
        [s for s in positions if sign * surplus.get(s, 0) > 0] for sign in (1, -1)
    )
    pairs = [
        (brute_force.distance_km(*map(positions.get, p)), *p)
        for p in product(sources, targets)
    ]
    total_bike_km = 0.0
    for distance, source, target in sorted(pairs):
        bikes = min(surplus[source], -surplus[target])
        surplus[source], surplus[target] = (
            surplus[source] - bikes,
            surplus[target] + bikes,
        )
        total_bike_km += bikes * distance
    return total_bike_km


def test_serves_nearest_station_first_and_station_without_coordinates_last(spark):
    rows = [
        ("A", DAY, -2, 40.9, -74.0),
        ("B", DAY, 6, 40.7, -74.0),
        ("C", DAY, -3, 40.701, -74.0),
    ]
    rows += [("0", DAY, -9, None, None), ("B", date(2024, 10, 3), 1, 40.7, -74.0)]
    assert collect_sorted(
        rebalancing.plan_rebalancing_moves(make_df(spark, rows, SURPLUS_SCHEMA))
    ) == [
        (DAY, "B", "0", 1, None),
        (DAY, "B", "A", 2, 22.239),
        (DAY, "B", "C", 3, 0.111),
    ]


def test_matches_nearby_stations_across_whole_degree_longitude(spark):
    rows = [("A", DAY, 1, 40.7, -74.0001), ("B", DAY, -1, 40.7, -73.9999)]
    rows += [("C", DAY, -1, 40.7, -74.11), ("D", DAY, 1, 40.7, -73.89)]
    assert collect_sorted(
        rebalancing.plan_rebalancing_moves(make_df(spark, rows, SURPLUS_SCHEMA))
    )[0] == (DAY, "A", "B", 1, 0.017)
