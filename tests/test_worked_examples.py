"""Test queries on small synthetic edge-case datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

import pytest

from spokewise.plans.catalog import QUERIES
from spokewise.sources import schemas
from tests.made_up import (
    time_after_start,
    collect_sorted,
    reading,
    make_trip,
    write_parquet,
)

OCTOBER_START = date(2024, 10, 1)
CLASSIC = "classic_bike"
ELECTRIC = "electric_bike"


@dataclass(frozen=True)
class Example:
    """A query's input data and its expected ``rows``, filtered by ``where`` and sorted."""

    trips: list[dict]
    rows: list[tuple]
    weather: list[dict] = field(default_factory=list)
    where: str = "true"


def hour(offset_hours: int, **measurements) -> dict:
    """Build a weather reading for the local hour starting ``offset_hours`` after the default trip."""
    return reading(time_after_start(hours=4 + offset_hours), **measurements)


def starts(offset_hours: float, count: int = 1, station_id: str = "A") -> list[dict]:
    return [make_trip(station_id, at=time_after_start(hours=offset_hours))] * count


def make_trip_with_start_offset(
    station_id: str, metres_north: float, **overrides
) -> dict:
    return make_trip(station_id, start_lat=40.7 + metres_north / 111_195, **overrides)


def make_trip_without_end_station(lat: float, lng: float = -74.0) -> dict:
    return make_trip(end=None, end_lat=lat, end_lng=lng)


EXAMPLES = {
    "weekly_usage": Example(
        [
            make_trip(),
            make_trip(seconds=300),
            make_trip(at=time_after_start(days=7), member_casual=None),
            *starts(96),
        ],
        [
            (1, "member", 1, 600, 1 / 3, 1),
            (4, None, 1, 600, 1, 0.5),
            (4, "member", 2, 450, 2 / 3, 1),
        ],
    ),
    "rider_type_comparison": Example(
        [make_trip(seconds=100 * n, rideable_type=None) for n in range(1, 10)]
        + [
            make_trip("C", "C", time_after_start(days=3), 1000, rideable_type=ELECTRIC),
            make_trip(member_casual=None),
        ],
        [
            (OCTOBER_START, None, 1, 600, 600, 0, 0, 0, 1),
            (OCTOBER_START, "member", 10, 500, 900, 0.1, 0.1, 0.1, 2),
        ],
    ),
    "usage_cube": Example(
        [
            make_trip(),
            make_trip(rideable_type=None),
            make_trip("C", rideable_type=None, seconds=100),
        ],
        [
            (14, None, None, None, None, 2, 700, 2),
            (14, None, None, None, CLASSIC, 1, 600, 1),
            (15, None, None, None, None, 3, 1300, 2),
        ],
        where="rolled_up >= 14",
    ),
    "duration_histogram": Example(
        [
            make_trip(seconds=seconds, member_casual=None)
            for seconds in (299, 300, 599, 86399)
        ],
        [
            (None, CLASSIC, 0, 1, 0.25, 0.25),
            (None, CLASSIC, 5, 2, 0.5, 0.75),
            (None, CLASSIC, 1435, 1, 0.25, 1),
        ],
    ),
    "distance_speed_profile": Example(
        [
            make_trip(seconds=seconds, end_lat=40.7 + 1200 / 111_195)
            for seconds in (99, 100, 161)
        ]
        + [make_trip("A", "A"), make_trip(end_lat=None), make_trip(end_lat=41.01)],
        [(CLASSIC, "member", 1, 3, 3.6, 36, 1)],
    ),
    "station_directory": Example(
        [
            make_trip(
                start_station_name="Zed",
                end_station_name=None,
                start_lat=40.8,
                start_lng=-74.1,
            ),
            make_trip(
                start_station_name="Abe",
                end_station_name=None,
                at=time_after_start(hours=1),
            ),
        ],
        [
            (
                "A",
                "Abe",
                2,
                40.7,
                -74.1,
                2,
                0,
                time_after_start(),
                time_after_start(hours=1),
            ),
            (
                "B",
                None,
                0,
                None,
                None,
                0,
                2,
                time_after_start(minutes=10),
                time_after_start(minutes=70),
            ),
        ],
    ),
    "station_daily_trend": Example(
        starts(0, 7) + starts(7 * 24, 14),
        [
            ("A", date(2024, 10, 7), 0, None, None, 7),
            ("A", date(2024, 10, 8), 0, 1, None, 7),
            ("A", date(2024, 10, 9), 14, 2, 7, 21),
        ],
        where="ride_date >= '2024-10-07'",
    ),
    "station_day_anomalies": Example(
        starts(0, 12) + starts(24, 36, "C"), [("A", date(2024, 10, 2), 12, 3, 4.5)]
    ),
    "station_hourly_flow": Example(
        [make_trip("A", "A"), make_trip(at=time_after_start(minutes=50))],
        [
            ("A", time_after_start(), 2, 1, -1),
            ("B", time_after_start(hours=1), 0, 1, 1),
        ],
    ),
    "station_dock_sizing": Example(
        starts(0, 7) + [make_trip("B", "A", time_after_start(hours=1))] + starts(24, 5),
        [("A", 10, 2, 0, 4200 + 57600, 0), ("B", 10, 0, 2, 0, 3000 + 57000)],
        where="docks = 10 or missed_departures + empty_seconds + full_seconds > 0",
    ),
    "station_outage_diversion": Example(
        [make_trip("A", "A")] * 10
        + [make_trip("N", "N", time_after_start(hours=5))] * 30
        + [make_trip("N", "N", time_after_start(minutes=-10))] * 20
        + [make_trip("A", "A", time_after_start(days=1, minutes=10))] * 10,
        [
            (
                "A",
                time_after_start(minutes=10),
                time_after_start(days=1, minutes=10),
                30,
                "N",
                0,
                60,
                30,
                30,
            )
        ],
    ),
    "top_destinations": Example(
        [make_trip("A", destination) for destination in "AAAEEDCB"],
        [("A", 1, "E", 2, 0.4), ("A", 2, "B", 1, 0.2), ("A", 3, "C", 1, 0.2)],
    ),
    "route_asymmetry": Example(
        [make_trip(seconds=seconds) for seconds in (100, 200, 600)]
        + [make_trip("B", "A"), make_trip("a", "B"), make_trip("A", "A")],
        [("A", "B", 3, 1, 0.5, 300, 600), ("B", "a", 0, 1, -1, None, 600)],
    ),
    "route_bike_type_gap": Example(
        [make_trip(seconds=570), make_trip(seconds=630)] * 5
        + [make_trip(seconds=500, rideable_type=ELECTRIC), make_trip("C")] * 10
        + [make_trip("C", rideable_type=ELECTRIC), make_trip(rideable_type=None)] * 9,
        [("A", "B", 10, 10, 100, 10)],
    ),
    "approx_heavy_routes": Example(
        [make_trip("A", "A")] * 2996 + [make_trip("C")] * 3 + [make_trip("D")],
        [("A", "A", 2996), ("C", "B", 3)],
    ),
    "wind_impact": Example(
        [
            *starts(0),
            make_trip(at=time_after_start(hours=1), seconds=300),
            *starts(2),
            *starts(3),
        ],
        [("Calm", CLASSIC, "member", 2, 7.5), ("Windy", CLASSIC, "member", 2, 10)],
        [
            hour(0, wspd=20.0),
            hour(1, wspd=None),
            hour(2, wspd=20.1),
            hour(2, wspd=30.0),
        ],
    ),
    "monthly_weather_impact": Example(
        [make_trip(), make_trip(at=time_after_start(hours=1), seconds=300)],
        [
            (OCTOBER_START, "rain", None, "member", 1, 300),
            (OCTOBER_START, "rain", "Rainy", "member", 1, 600),
            (OCTOBER_START, "temperature", None, "member", 1, 300),
            (OCTOBER_START, "temperature", "Hladno (5-10°C)", "member", 1, 600),
            (OCTOBER_START, "wind", None, "member", 2, 450),
        ],
        [hour(0, temp=5.0, prcp=0.1, wspd=None), hour(0, temp=6.0)],
    ),
    "weather_ride_rates": Example(
        starts(0.5, 3) + starts(2),
        [(False, None, "Rainy", 1, 1, 1), (False, 2, "Dry", 2, 3, 1.5)],
        [
            hour(-1),
            hour(0, temp=10.0),
            hour(1, prcp=None),
            hour(2, temp=None, prcp=1.0),
            hour(3),
        ],
    ),
    "station_rain_sensitivity": Example(
        starts(0, 8) + starts(48) + starts(48, 5, "C") + starts(49, 9),
        [("A", 1, 4, 0.25)],
        [hour(0), hour(24), hour(48, prcp=1.0), hour(49, prcp=1.0)],
    ),
    "rain_spells": Example(
        starts(-4, 16) + starts(-3) + starts(1, 2) + starts(4.9, 4) + starts(5, 8),
        [
            (time_after_start(), 2, 1.5, 1, 2, 4),
            (time_after_start(hours=3), 1, 2, 2, 0, 12),
        ],
        [
            hour(0, prcp=0.5),
            hour(1, prcp=1.0),
            hour(3, prcp=2.0),
            hour(4),
            hour(20, prcp=1.0),
        ],
    ),
    "rain_duration_interval": Example(
        [make_trip(seconds=seconds) for seconds in [100] * 45 + [200] * 10 + [300] * 45]
        + [make_trip(at=time_after_start(hours=1), member_casual=None), *starts(2)],
        [(None, "Rainy", 1, 600, 600, 600), ("member", "Dry", 100, 200, 100, 300)],
        [hour(0, prcp=None), hour(1, prcp=0.1)],
    ),
    "grid_flows": Example(
        [
            make_trip(at=time_after_start(hours=h), start_lat=40.705, end_lat=41.0)
            for h in (-2.01, -2, 3.99, 10)
        ]
        + [make_trip(end_lat=41.001), make_trip(end_lng=None)],
        [(4070, -7400, 4100, -7400, 1, 2, 0, 1, 4, 600)],
    ),
    "trip_column_profile": Example(
        [
            make_trip(ride_id=ride_id, end_lat=None)
            for ride_id in (None, "", "", "a", "A")
        ],
        [("end_lat", 5, 5, 0, 0, 0), ("ride_id", 5, 1, 2, 3, 2)],
        where="column_name in ('ride_id', 'end_lat')",
    ),
    "station_neighbours": Example(
        [
            make_trip_with_start_offset("A", 0),
            make_trip_with_start_offset("B", 500),
            make_trip_with_start_offset("C", 500),
            make_trip_with_start_offset("D", -501),
        ],
        [("A", "B", 0.5, 1), ("A", "C", 0.5, 2), ("B", "A", 0.5, 2), ("B", "C", 0, 1)],
        where="station_id != 'C'",
    ),
    "station_id_resolution": Example(
        [
            make_trip_with_start_offset("A", 0, start_station_name="Café"),
            make_trip_with_start_offset("B", 100, start_station_name="CAFÉ "),
            make_trip_with_start_offset("C", 200, start_station_name="café"),
            make_trip_with_start_offset("D", 301, start_station_name="café"),
            make_trip_with_start_offset("E", 0),
        ],
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    ),
    "undocked_nearest_station": Example(
        [
            make_trip_with_start_offset("B", 0),
            make_trip_with_start_offset("A", 0),
            make_trip_without_end_station(40.70225),
            make_trip_without_end_station(40.70226),
            make_trip_without_end_station(41.1),
        ],
        [
            ("R1", time_after_start(minutes=10), 40.70225, -74, "A", 0.25),
            ("R1", time_after_start(minutes=10), 40.70226, -74, None, None),
        ],
    ),
    "undocked_hotspots": Example(
        [
            make_trip_without_end_station(40.7005, -73.9985),
            make_trip_without_end_station(40.7015, -73.9995),
        ]
        * 3
        + [make_trip_without_end_station(40.7025)] * 2,
        [(40700, -73999, 2, 6, 40.701, -73.999)],
    ),
    "station_catchments": Example(
        [make_trip(*route) for route in ("BD", "BC", "CA", "DD", "DD", "DE", "FF")],
        [
            ("A", None, "A", 3),
            ("B", "C", "A", 3),
            ("C", "A", "A", 3),
            ("D", "E", "D", 2),
            ("E", None, "D", 2),
            ("F", None, "F", 1),
        ],
    ),
    "station_travel_times": Example(
        [
            make_trip(seconds=100),
            make_trip("B", "C", seconds=100),
            make_trip("A", "C", seconds=200),
        ]
        * 3
        + [make_trip("C", "D"), make_trip("F", "A")] * 3
        + [make_trip("A", "E")] * 2,
        [("A", 0, 0), ("B", 100, 1), ("C", 200, 1), ("D", 800, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, because a single small query leaves most cores idle."""

    def run_query(name: str, data_dir) -> list[tuple]:
        example = EXAMPLES[name]
        write_parquet(data_dir / "trips.parquet", example.trips, schemas.TRIPS)
        write_parquet(data_dir / "weather.parquet", example.weather, schemas.WEATHER)
        return collect_sorted(
            QUERIES[name](spark.newSession(), str(data_dir)).filter(example.where)
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in results[name].result()
    ]
    assert actual_rows == EXAMPLES[name].rows
