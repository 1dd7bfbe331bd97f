"""Tests for weather record preparation, local time conversion, and joins with rides."""

from datetime import date, datetime, timedelta

from spokewise.operators import weather, weather_impact, weather_response
from spokewise.sources.schemas import WEATHER
from tests.made_up import (
    make_df,
    time_after_start,
    collect_sorted,
    reading,
    make_rides_df,
    make_trip,
)


def make_local_weather_record(hour_offset: int, **overrides):
    """Create a weather record `hour_offset` hours after the default local trip start (UTC-4)."""
    return reading(time_after_start(hours=hour_offset + 4), **overrides)


def test_month_filter_uses_utc_and_join_key_uses_local_time(spark):
    records = [
        reading(datetime(2024, 9, 30, 23)),
        reading(datetime(2024, 10, 1, 0)),
        reading(datetime(2024, 10, 31, 23)),
        reading(datetime(2024, 10, 5), hour=24),
        reading(datetime(2023, 10, 5)),
    ]
    join_keys = collect_sorted(
        weather.prepare_month(make_df(spark, records, WEATHER)), "ts_join_key"
    )
    assert join_keys == [None, datetime(2024, 9, 30, 20), datetime(2024, 10, 31, 19)]


def test_rides_match_first_and_last_hour_of_configured_month_and_time_zone(spark):
    records = [reading(datetime(2023, 12, 1, 0)), reading(datetime(2023, 12, 31, 23))]
    start_times = [datetime(2023, 12, 1, 13), datetime(2024, 1, 1, 12, 59)]
    rides = make_rides_df(
        spark,
        [make_trip(at=start) for start in [*start_times, datetime(2023, 12, 1, 0)]],
    )
    month = weather.WeatherMonth(2023, 12, "Pacific/Auckland")
    joined = weather_impact.with_weather(rides, make_df(spark, records, WEATHER), month)
    assert collect_sorted(joined, "started_at") == start_times


def test_deduplication_keeps_first_record_of_repeated_dst_hour(spark):
    records = [
        reading(datetime(2024, 11, 3, 6), temp=1.0),
        reading(datetime(2024, 11, 3, 5), temp=None),
        reading(datetime(2024, 11, 3, 5), temp=9.0),
    ]
    hourly_weather = weather.deduplicate_by_hour(make_df(spark, records, WEATHER))
    assert collect_sorted(hourly_weather, "local_hour", "temp", "source_rows") == [
        (datetime(2024, 11, 3, 1), 9, 3)
    ]


def test_duplicate_weather_records_cause_join_fan_out_reported_in_coverage(spark):
    records = make_df(
        spark,
        [make_local_weather_record(0)] * 2 + [make_local_weather_record(0, prcp=0.1)],
        WEATHER,
    )
    rides = make_rides_df(spark, [make_trip(), make_trip(at=time_after_start(hours=1))])
    assert collect_sorted(weather_impact.compute_rain_impact(rides, records)) == [
        ("Radni dan", "member", "Dry", 2, 10.0),
        ("Radni dan", "member", "Rainy", 1, 10.0),
    ]
    coverage = weather_impact.compute_match_coverage(rides, records)
    assert collect_sorted(coverage) == [(date(2024, 10, 2), 2, 1, 3, 0, 1)]


def test_asof_join_matches_weather_less_than_three_hours_old(spark):
    hourly_weather = weather.deduplicate_by_hour(
        make_df(spark, [make_local_weather_record(0)], WEATHER)
    )
    offsets = [-0.001, 0, 3 * 3600 - 0.001, 3 * 3600]
    rides = make_rides_df(
        spark, [make_trip(at=time_after_start(seconds=offset)) for offset in offsets]
    )
    joined = weather_response.with_latest_weather(rides, hourly_weather).orderBy(
        "started_at"
    )
    assert [row.weather_hour for row in joined.collect()] == [
        None,
        time_after_start(),
        time_after_start(),
        None,
    ]


def test_only_short_temperature_gaps_are_interpolated(spark):
    records = [
        make_local_weather_record(0, temp=0.0),
        make_local_weather_record(6, temp=3.0),
        make_local_weather_record(13, temp=9.0),
    ]
    series = weather.fill_temperature_gaps(make_df(spark, records, WEATHER)).orderBy(
        "utc_hour"
    )
    assert series.select("temp", "origin").collect() == [
        (0.0, "observed"),
        *((step / 2, "filled") for step in range(1, 6)),
        (3.0, "observed"),
        *[(None, "missing")] * 6,
        (9.0, "observed"),
    ]


def test_rain_spell_spans_months_and_ends_at_missing_hour(spark):
    rainy_hours = [
        datetime(2024, 4, 1) + timedelta(hours=hour)
        for hour in range(2003)
        if hour != 2000
    ]
    records = make_df(spark, [reading(hour, prcp=0.5) for hour in rainy_hours], WEATHER)
    spells = weather.rain_spells(weather.deduplicate_by_hour(records))
    assert collect_sorted(spells, "spell_hours", "total_prcp") == [
        (2, 1.0),
        (2000, 1000.0),
    ]


def test_rain_exposure_sums_overlap_with_all_rainy_hours(spark):
    records = [make_local_weather_record(hour, prcp=1.0) for hour in (1, 3, 24)]
    hourly_weather = weather.deduplicate_by_hour(make_df(spark, records, WEATHER))
    trips = [
        make_trip(seconds=3600),
        make_trip(at=time_after_start(hours=1)),
        make_trip(at=time_after_start(minutes=30), seconds=86399),
    ]
    exposure = weather_response.compute_rain_exposure(
        make_rides_df(spark, trips), hourly_weather
    )
    assert collect_sorted(exposure, "rainy_seconds", "caught_by_rain") == [
        (600, False),
        (8999, True),
    ]
