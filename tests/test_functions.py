"""Compare column expressions with plain Python reference values."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array

from spokewise.functions import clock, geo, labels, numeric
from tests.made_up import make_df


def evaluate(spark, expression, schema: str, rows: list) -> list:
    """Evaluate the expression on each row and return the values in input order."""
    df = make_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in df.select(expression).collect()]


def divide_half_up(numerator: int, denominator: int) -> float:
    return float(
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def test_minutes_are_rounded_half_up_for_every_duration_up_to_a_day(spark):
    actual = (
        spark.range(clock.DAY).select(numeric.minutes("id")).toArrow()[0].to_pylist()
    )
    assert actual == [divide_half_up(seconds, 60) for seconds in range(clock.DAY)]


def test_ratios_round_half_up_even_with_large_operands(spark):
    pairs = [
        (29, 200),
        (1, 8),
        (2, 3),
        (145 * 10**13 - 10**4, 10**16),
        (201 * 10**15, 2 * 10**17),
    ]
    actual = evaluate(
        spark, numeric.rounded_ratio("a", "b"), "a long, b long", [*pairs, (1, 0)]
    )
    assert actual == [*(divide_half_up(*pair) for pair in pairs), None]


TIMES = [
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
    datetime(2024, 11, 3, 1, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1900, 1, 1, 12),
]


def test_clock_seconds_ignore_session_time_zone_and_round_down(spark):
    expected = [(time - datetime(1970, 1, 1)) // timedelta(seconds=1) for time in TIMES]
    assert (
        evaluate(spark, clock.to_clock_second("t"), "t timestamp_ntz", TIMES)
        == expected
    )


def test_clock_hour_converts_back_to_truncated_timestamp(spark):
    hour = clock.from_clock_hour(clock.clock_hour("t"))
    expected = [time.replace(minute=0, second=0, microsecond=0) for time in TIMES]
    assert evaluate(spark, hour, "t timestamp_ntz", TIMES) == expected


def test_hour_slots_order_weekend_hours_after_weekday_hours(spark):
    times = [datetime(2024, 10, day, 23) for day in (4, 5, 6, 7)]
    assert evaluate(spark, clock.hour_slot("t"), "t timestamp_ntz", times) == [
        23,
        47,
        47,
        23,
    ]


@pytest.mark.parametrize(
    ("here", "there", "km"),
    [
        ((40.7, -74.0), (40.7, -74.0), 0.0),
        ((40.0, -74.0), (41.0, -74.0), round(math.radians(6371), 3)),
        ((0.0, 179.5), (0.0, -179.5), round(math.radians(6371), 3)),
        ((45.0, 0.0), (45.0, 90.0), round(6371 * math.pi / 3, 3)),
        ((40.7, -74.0), (-40.7, 106.0), round(6371 * math.pi, 3)),
        ((40.7, -74.0), (40.7, None), None),
    ],
)
def test_haversine_distance_is_symmetric(spark, here, there, km):
    distance = geo.haversine_km(*"abcd")
    schema = "a double, b double, c double, d double"
    assert evaluate(spark, distance, schema, [here + there, there + here]) == [km, km]


def test_grid_cell_floors_positive_and_negative_coordinates(spark):
    cells = evaluate(
        spark, geo.grid_cell("x", 100), "x double", [40.709, -73.991, None]
    )
    assert cells == [4070, -7400, None]


def test_temperature_bands_include_lower_bound(spark):
    temperatures = [-10.0, 4.9, 5.0, 9.9, 10.0, 15.0, 19.9, 20.0, None]
    actual = evaluate(spark, labels.temperature_category("x"), "x double", temperatures)
    assert actual == [
        labels.TEMPERATURE_LABELS[band] for band in (0, 0, 1, 1, 2, 3, 3, 4, 4)
    ]


def test_null_temperature_supports_custom_label(spark):
    category = labels.temperature_category("x", unknown="Unknown")
    assert evaluate(spark, category, "x double", [None]) == ["Unknown"]


def test_null_readings_default_to_dry_and_calm(spark):
    conditions = array(labels.rain_condition("x"), labels.wind_condition("x"))
    assert evaluate(spark, conditions, "x double", [None, 0.0, 20.0, 20.1]) == [
        ["Dry", "Calm"],
        ["Dry", "Calm"],
        ["Rainy", "Calm"],
        ["Rainy", "Windy"],
    ]
