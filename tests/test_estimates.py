"""Sketches and samples match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from spokewise.plans.inputs import read_rides
from spokewise.plans.routes import approx_distinct_routes
from spokewise.plans.trips import stratified_trip_sample
from spokewise.plans.usage import approx_duration_quantiles
from spokewise.sources.schemas import TRIP_COLUMNS


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "barren_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rides(spark, tables) -> list[dict]:
    return read_rides(spark, tables).toArrow().to_pylist()


def test_approx_quantiles_are_observed_durations_within_rank_error(
    spark, tables, rides
):
    durations = defaultdict(list)
    for ride in sorted(rides, key=lambda ride: ride["duration_seconds"]):
        for group in (ride["start_station_id"], None):
            durations[group].append(ride["duration_seconds"])

    actual = approx_duration_quantiles(spark, tables).collect()
    assert Counter(row.start_station_id for row in actual) == Counter(durations.keys())
    for station, count, *estimates in actual:
        sorted_durations = durations[station]
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            assert (
                estimate
                in sorted_durations[
                    min_rank - 1 : math.ceil((quantile + 0.002) * count)
                ]
            )


def test_approx_distinct_routes_per_period_are_within_five_percent(
    spark, tables, rides
):
    route_counts_by_period = defaultdict(Counter)
    for ride in rides:
        day = ride["started_at"].date()
        periods = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in periods.items():
            route_counts_by_period[period][
                ride["start_station_id"], ride["end_station_id"]
            ] += 1

    actual = approx_distinct_routes(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == sorted(route_counts_by_period)
    for row in actual:
        route_counts = route_counts_by_period[row[:2]]
        assert row.total_rides == route_counts.total()
        assert row.distinct_routes == pytest.approx(len(route_counts), rel=0.05, abs=2)


def test_stratified_sample_preserves_proportions_and_time_distribution(
    spark, tables, rides
):
    sample = stratified_trip_sample(spark, tables).toArrow().to_pylist()

    def count_records(rows: list[dict]) -> Counter:
        return Counter(tuple(row[name] for name in TRIP_COLUMNS) for row in rows)

    def group_starts_by_stratum(rows: list[dict]) -> dict[tuple, np.ndarray]:
        starts = defaultdict(list)
        for row in rows:
            month = f"{row['started_at']:%Y-%m}"
            starts[row["member_casual"], row["rideable_type"], month].append(
                row["started_at"]
            )
        return {
            key: np.sort(np.array(times, "datetime64[us]"))
            for key, times in starts.items()
        }

    assert count_records(sample) <= count_records(rides)
    sampled_starts = group_starts_by_stratum(sample)
    for stratum, starts in group_starts_by_stratum(rides).items():
        sample_size = len(sampled_starts[stratum])
        assert sample_size == math.ceil(len(starts) / 100)
        cdfs = [
            np.searchsorted(times, starts) / len(times)
            for times in (starts, sampled_starts[stratum])
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 3 / math.sqrt(sample_size)
