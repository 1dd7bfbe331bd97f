"""Compare dock sizing with a second-by-second reference simulation."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest

from spokewise.operators.station_capacity import simulate_dock_sizes
from tests.made_up import collect_sorted, make_rides_df, make_trip

MIDNIGHT, DAYS = datetime(2024, 11, 2), 3


def simulate_station(net_arrivals: Counter, docks: int) -> tuple[int, int, int, int]:
    missed_departures = missed_arrivals = empty_seconds = full_seconds = 0
    for second in range(DAYS * 86400):
        if second % 86400 == 0:
            stock = docks // 2
        stock += net_arrivals[second]
        missed_departures += max(-stock, 0)
        missed_arrivals += max(stock - docks, 0)
        stock = min(max(stock, 0), docks)
        empty_seconds = empty_seconds + (stock == 0)
        full_seconds = full_seconds + (stock == docks)
    return missed_departures, missed_arrivals, empty_seconds, full_seconds


def test_shortages_match_simulation_with_ties_and_midnight_events(spark):
    rng = random.Random(1)
    trips = []
    net_arrivals = {"A": Counter(), "B": Counter()}
    for _ in range(300):
        start, end = rng.choices("AB", k=2)
        start_second = rng.randrange(0, 2 * 86400, 1800)
        duration = rng.choice([1799, 1800, 3600])
        trips.append(
            make_trip(
                start,
                end,
                MIDNIGHT + timedelta(seconds=start_second + rng.random()),
                duration,
            )
        )
        net_arrivals[start][start_second] -= 1
        net_arrivals[end][start_second + duration] += 1
    assert collect_sorted(
        simulate_dock_sizes(make_rides_df(spark, trips), sizes=[2, 6])
    ) == [
        (station, docks, *simulate_station(net_arrivals[station], docks))
        for station, docks in product("AB", [2, 6])
    ]


def test_rejects_fewer_than_two_docks(spark):
    with pytest.raises(ValueError, match="two docks"):
        simulate_dock_sizes(make_rides_df(spark, []), sizes=[1])
