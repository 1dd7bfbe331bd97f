"""Small synthetic input tables that combine many edge cases.

They cover skew (one route has a third of the rides), a heavily duplicated row, many versions of
one ride, timestamp ties, boundary values for every threshold, both daylight saving time
transitions and nulls in every column.
"""

import csv
import random
from datetime import datetime, timedelta
from pathlib import Path

from spokewise.sources import schemas
from spokewise.sources.tables import INPUT_SCHEMAS
from tests.made_up import (
    TRIP_HEADER,
    Record,
    format_csv_line,
    reading,
    make_trip,
    write_parquet,
)

# Station id, name variants, latitude and longitude.
_STATIONS = [
    ("10.10", ['Harbour, Pier "9"'], 40.7000, -74.0000),
    ("10.1", ['harbour, pier "9" '], 40.7006, -74.0000),
    ("10.2", ['HARBOUR, PIER "9"', "Café"], 40.7014, -74.0000),
    ("11", ["Cafe\u0301"], 40.7014, -74.0011),
    ("12", ["Café", " Old Mill"], 40.7500, -73.9800),
    ("", [""], 40.7014, -74.0011),
    ("\uff5e", ["東駅"], 40.7030, -74.0040),
    ("\U0001f6b2", ["\U0001f6b2 Depot\\"], 40.7040, -74.0010),
    ("corner", ["#1 " + "Very " * 90 + "Long Road"], 40.4, -74.5),
    ("edge", ["null"], 41.0, -73.5),
]
_BUSY_TIMES = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 9, 30, 19, 30),
    datetime(2024, 9, 30, 23, 30),
    datetime(2024, 10, 5, 10),
    datetime(2024, 10, 6, 10),
    datetime(2024, 10, 8, 19),
    datetime(2024, 10, 31, 19),
    datetime(2024, 11, 3, 0, 45),
]
_EDGE_CASE_DURATIONS = [
    -3000,
    -0.5,
    0,
    60,
    60.999,
    61,
    300,
    3600,
    7200,
    86399,
    86400,
    90000,
]
_EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-74.0, 40.7),
    (40.39999, -74.0),
    (40.7, -73.49999),
    (41.0, -74.5),
]


def _inject_nulls(row: Record, rng: random.Random, null_rate: float) -> Record:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _random_position(station: tuple, rng: random.Random) -> tuple[float, float]:
    *_, lat, lng = station
    jittered_position = (lat + rng.gauss(0, 0.0006), lng + rng.gauss(0, 0.0006))
    return rng.choices(
        [(lat, lng), jittered_position, rng.choice(_EDGE_CASE_POSITIONS)], [60, 37, 3]
    )[0]


def _generate_trip(index: int, rng: random.Random) -> Record:
    start, end = (
        (_STATIONS[0], _STATIONS[4]) if index % 3 == 0 else rng.choices(_STATIONS, k=2)
    )
    minute_offset = timedelta(minutes=rng.randrange(180))
    microsecond_offset = timedelta(microseconds=rng.randrange(3 * 3600 * 10**6))
    started_at = rng.choice(_BUSY_TIMES) + rng.choice(
        [minute_offset, microsecond_offset]
    )
    seconds = (
        rng.choice(_EDGE_CASE_DURATIONS)
        if rng.random() < 0.1
        else rng.lognormvariate(6.5, 0.7)
    )
    row = make_trip(
        at=started_at,
        seconds=seconds,
        ride_id=rng.choices([f"{index:X}", "FEED", ""], [95, 4, 1])[0],
        rideable_type=rng.choices(
            ["classic_bike", "electric_bike", "docked_bike"], [9, 9, 1]
        )[0],
        member_casual=rng.choice(["member", "casual"] * 7 + ["Member", "casual ", ""]),
    )
    for endpoint, station in (("start", start), ("end", end)):
        row[f"{endpoint}_station_id"], row[f"{endpoint}_station_name"] = station[
            0
        ], rng.choice(station[1])
        row[f"{endpoint}_lat"], row[f"{endpoint}_lng"] = _random_position(station, rng)
    if rng.random() < 0.1:
        row["end_station_id"] = None
    return _inject_nulls(row, rng, 0.015)


def _generate_trips(rng: random.Random) -> list[Record]:
    rows = [_generate_trip(index, rng) for index in range(3000)]
    rows += rng.choices(rows, k=100) + [make_trip("11", "11", ride_id="COPY")] * 500
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random) -> list[Record]:
    rows = []
    for update_id in range(400):
        received_at = rng.choice(_BUSY_TIMES) + timedelta(hours=rng.randrange(5))
        row = _generate_trip(rng.randrange(2900, 3100), rng)
        rows.append(row | {"update_id": update_id, "received_at": received_at})
    rows += rng.choices(rows, k=40) + [rows[7]] * 150
    rng.shuffle(rows)
    return rows


def _generate_weather(rng: random.Random) -> list[Record]:
    rows = []
    for base_time in _BUSY_TIMES:
        for hour_offset in range(-6, 36):
            for _ in range(rng.choices([0, 1, 2], [15, 75, 10])[0]):
                record = reading(
                    base_time + timedelta(hours=hour_offset),
                    temp=rng.choice([-3.5, 4.9, 5.0, 10.0, 12.3, 15.0, 19.9, 20.0]),
                    prcp=rng.choice([0.0, 0.0, 0.1, 2.5]),
                    wspd=rng.choice([0.0, 11.2, 20.0, 20.1]),
                )
                rows.append(_inject_nulls(record, rng, 0.04))
    invalid_time_parts = [
        {"hour": 24},
        {"hour": -1},
        {"day": 32},
        {"month": 11, "day": 31},
        {"month": 13},
    ]
    rows += rng.choices(rows, k=20) + [
        reading(_BUSY_TIMES[3], **parts) for parts in invalid_time_parts
    ]
    rng.shuffle(rows)
    return rows


def _build_trip_lines(trips: list[Record]) -> list[tuple]:
    def to_csv_lines(rows: list[Record], quoting: int = csv.QUOTE_MINIMAL) -> list[str]:
        return [format_csv_line(row.values(), quoting) for row in rows]

    # Deliberately malformed synthetic lines.
    malformed_lines = [
        *to_csv_lines(
            [
                make_trip(started_at="yesterday"),
                make_trip(ended_at="2024-02-30 10:00:00"),
            ]
        ),
        *to_csv_lines(
            [make_trip(start_lat="north"), make_trip(started_at="2024-10-02T08:00:00")]
        ),
        "",
        TRIP_HEADER,
        "too,few",
        format_csv_line([*make_trip().values(), *["extra"] * 500]),
    ]
    swapped_header = TRIP_HEADER.replace("start_lat,start_lng", "start_lng,start_lat")
    files = {
        "rides.csv": [TRIP_HEADER, *to_csv_lines(trips[:2000]), *malformed_lines],
        "_quoted [1] 100%+é.csv": [
            "\ufeff" + TRIP_HEADER,
            *to_csv_lines(trips[2000:], csv.QUOTE_ALL),
        ],
        "swapped.csv": [swapped_header, *to_csv_lines(trips[:5])],
        "blank first line.csv": ["", *to_csv_lines(trips[:3])],
        "header only.csv": [TRIP_HEADER],
        "upper.CSV": [TRIP_HEADER, *malformed_lines],
        "partial.csv.tmp": [TRIP_HEADER, *malformed_lines],
        "archive/year=2023/old.csv": [TRIP_HEADER, *malformed_lines],
    }
    return [
        (path, *line)
        for path, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def _build_weather_lines(weather: list[Record]) -> list[tuple]:
    columns = ["wspd", "note", *schemas.WEATHER.names[:-1]]
    lines = [
        format_csv_line(columns),
        *(format_csv_line(map(row.get, columns)) for row in weather),
    ]
    # Deliberately malformed synthetic lines.
    return list(
        enumerate([*lines, "", "calm,,2024,10", "1.5,,2024,10,5,noon,warm,0,extra"], 1)
    )


def _write_tables(
    data_dir: Path, trips: list[Record], updates: list[Record], weather: list[Record]
) -> str:
    tables = {
        "trips": trips,
        "trip_updates": updates,
        "weather": weather,
        "trip_lines": _build_trip_lines(trips),
        "weather_lines": _build_weather_lines(weather),
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, INPUT_SCHEMAS[name])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all five input tables to ``data_dir`` and return its path."""
    rng = random.Random(20241001)
    return _write_tables(
        data_dir, _generate_trips(rng), _generate_updates(rng), _generate_weather(rng)
    )


def write_invalid_tables(data_dir: Path) -> str:
    """Write input tables with no valid trips, no updates and no valid weather records."""
    return _write_tables(
        data_dir,
        [dict.fromkeys(make_trip())],
        [],
        [dict.fromkeys(schemas.WEATHER.names)],
    )
