"""Models beat their baselines on held-out rides, handle edge cases, and avoid data leakage."""

import json
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel

from spokewise.errors import EmptyInputError, InputError
from spokewise.models import demand_forecast, duration, station_kinds
from spokewise.models.destination import DestinationModel
from spokewise.models.rider_type import RiderTypeModel
from spokewise.models.weather_effects import weather_effects
from spokewise.operators.weather import deduplicate_by_hour
from spokewise.plans import models
from spokewise.plans.inputs import read_rides, read_weather_hours
from spokewise.sources.schemas import WEATHER
from tests.made_up import (
    collect_row_counts,
    make_df,
    time_after_start,
    collect_sorted,
    reading,
    make_rides_df,
    make_trip,
)

CUTOFF = datetime(2024, 11, 1)
EDGE_CASE_TRIPS = [
    make_trip("unseen", "unheard of", rideable_type=None, end_lat=None),
    make_trip(end_lat=0.0, end_lng=0.0, seconds=86399),
    make_trip(end_lat=float("nan"), end_lng=float("inf")),
    make_trip(end_lat=40.7, at=datetime(2031, 1, 1), seconds=61),
]


@pytest.fixture(scope="module")
def rides(spark, sample_tables) -> pd.DataFrame:
    return read_rides(spark, sample_tables).toArrow().to_pandas()


def read_metrics(output_dir) -> dict:
    return json.loads((output_dir / "metrics.json").read_text())


def test_duration_model_beats_median_baseline(spark, sample_tables, rides, tmp_path):
    predictions = (
        models.trip_duration_model(spark, sample_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert Counter(predictions.ride_id) == Counter(
        rides.ride_id[rides.started_at >= CUTOFF]
    )

    median = rides.duration_seconds[rides.started_at < CUTOFF].median()
    error, baseline_error = (
        np.log(predicted / predictions.actual_seconds).abs().mean()
        for predicted in (predictions.predicted_seconds, median)
    )
    assert error <= 0.6 * baseline_error
    assert read_metrics(tmp_path) == pytest.approx(
        {
            "held_out_rides": len(predictions),
            "log_error": error,
            "baseline_log_error": baseline_error,
        }
    )

    model = LinearRegressionModel.load(str(tmp_path / "model"))
    invalid_readings = [
        reading(time_after_start(hours=4), temp=float("nan"), wspd=1e300)
    ]
    hourly_weather = deduplicate_by_hour(make_df(spark, invalid_readings, WEATHER))

    def predict(trips: list[dict]) -> list[float]:
        return collect_sorted(
            duration.predict(model, make_rides_df(spark, trips), hourly_weather),
            "predicted_seconds",
        )

    assert [60 < seconds < 86400 for seconds in predict(EDGE_CASE_TRIPS)] == [True] * 4
    assert (
        len(
            set(
                predict(
                    [make_trip(seconds=100), make_trip(seconds=9000, ride_id="other")]
                )
            )
        )
        == 1
    )


def test_rider_type_model_separates_casual_riders_from_members(
    spark, sample_tables, rides, tmp_path
):
    predictions = (
        models.rider_type_model(spark, sample_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    labeled_rides = rides[
        (rides.started_at >= CUTOFF) & rides.member_casual.isin(["member", "casual"])
    ]
    assert Counter(predictions.ride_id) == Counter(labeled_rides.ride_id)

    ranks = predictions.casual_probability.rank()[predictions.member_casual == "casual"]
    area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
        len(predictions) - len(ranks)
    )
    assert area_under_roc >= 0.72
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        area_under_roc, abs=1e-3
    )

    model = RiderTypeModel.load(spark, str(tmp_path / "model"))

    def predict(trips: list[dict]) -> list[float]:
        return collect_sorted(
            model.predict(make_rides_df(spark, trips)), "casual_probability"
        )

    assert [0 < probability < 1 for probability in predict(EDGE_CASE_TRIPS)] == [
        True
    ] * 4
    assert (
        len(
            set(
                predict(
                    [make_trip(), make_trip(member_casual="casual", ride_id="other")]
                )
            )
        )
        == 1
    )


def test_rider_type_training_requires_both_classes(spark):
    with pytest.raises(InputError, match="both"):
        RiderTypeModel.train(
            make_rides_df(spark, [make_trip(), make_trip(member_casual="casual ")])
        )


def test_destination_model_doubles_hit_rate_of_popularity_baseline(
    spark, sample_tables, rides, tmp_path
):
    predictions = (
        models.destination_model(spark, sample_tables, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert Counter(predictions.ride_id) == Counter(
        rides.ride_id[rides.started_at >= CUTOFF]
    )

    destinations = rides.end_station_id[rides.started_at < CUTOFF].value_counts().index
    known_ids = set(destinations)
    assert all(
        len(ids) == len(known_ids.intersection(ids)) == 5
        for ids in predictions.predicted_ids
    )
    hit_rate = np.mean(
        [
            end_id in ids
            for end_id, ids in zip(
                predictions.end_station_id, predictions.predicted_ids
            )
        ]
    )
    assert hit_rate >= 2 * predictions.end_station_id.isin(destinations[:5]).mean()
    assert read_metrics(tmp_path)["hit_rate"] == pytest.approx(hit_rate)


def test_destination_model_falls_back_to_nearby_then_global_destinations(spark):
    train_trips = [
        make_trip("A", "own"),
        *[make_trip("N", "near")] * 2,
        *[make_trip("F", "far", start_lat=40.9)] * 3,
    ]
    test_trips = [
        make_trip("A"),
        make_trip("new here"),
        make_trip("new elsewhere", start_lat=40.5),
    ]
    predictions = DestinationModel.train(make_rides_df(spark, train_trips)).predict(
        make_rides_df(spark, test_trips)
    )
    assert dict(predictions.select("start_station_id", "predicted_ids").collect()) == {
        "A": ["own", "near", "far"],
        "new here": ["near", "own", "far"],
        "new elsewhere": ["far", "near", "own"],
    }


def test_forecast_covers_one_week_and_beats_hourly_mean_baseline(
    spark, sample_tables, rides, tmp_path
):
    forecast = models.station_demand_forecast(spark, sample_tables, str(tmp_path))
    predictions = forecast.toArrow().to_pandas()
    history = rides[rides.started_at < CUTOFF]
    assert Counter(predictions.start_station_id) == dict.fromkeys(
        history.start_station_id, 168
    )
    in_forecast_week = rides.started_at.between(
        CUTOFF, CUTOFF + timedelta(days=7), inclusive="left"
    )
    is_known_station = rides.start_station_id.isin(history.start_station_id)
    assert predictions.actual_rides.sum() == (in_forecast_week & is_known_station).sum()
    assert predictions.predicted_rides.between(0, len(rides)).all()

    history_hours = (CUTOFF - history.started_at.min()) / timedelta(hours=1)
    hourly_means = predictions.start_station_id.map(
        history.start_station_id.value_counts() / history_hours
    )
    error, baseline_error = (
        ((predicted - predictions.actual_rides) ** 2).sum()
        for predicted in (predictions.predicted_rides, hourly_means)
    )
    assert error <= 0.93 * baseline_error
    assert read_metrics(tmp_path)["squared_error"] == pytest.approx(error)


def test_forecast_runs_without_weather_and_ignores_held_out_rides(spark, tmp_path):
    def predict(trips: list[dict]):
        rides = make_rides_df(spark, trips)
        hourly_weather = deduplicate_by_hour(make_df(spark, [], WEATHER))
        evaluation = demand_forecast.publish_and_evaluate(
            rides, hourly_weather, str(tmp_path)
        )
        return dict(
            collect_sorted(evaluation.predictions, "hour_start", "predicted_rides")
        )

    history = [make_trip(at=CUTOFF - timedelta(hours=3))]
    forecast = predict(history)
    assert len(forecast) == 168 and min(forecast.values()) >= 0
    assert (
        predict([*history, make_trip(at=CUTOFF), make_trip("new", at=CUTOFF)])
        == forecast
    )


def test_forecast_responds_to_rain_and_temperature_and_handles_nan(spark):
    weeks = [
        ({"temp": 20.0}, 90),
        ({"temp": 10.0}, 60),
        ({"temp": 15.0, "prcp": 2.0}, 15),
    ]
    trips, records = [], []
    for week, (measurements, ride_count) in enumerate(weeks):
        for day in range(7 * week + 9, 7 * week + 16):
            trips += [make_trip(at=time_after_start(days=day))] * ride_count
            records.append(reading(time_after_start(days=day, hours=4), **measurements))
    future_weather = [measurements for measurements, _ in weeks] + [
        {"temp": float("nan")}
    ]
    for day, measurements in enumerate(future_weather, start=4):
        records.append(reading(datetime(2024, 11, day, 13), **measurements))

    hourly_weather = deduplicate_by_hour(make_df(spark, records, WEATHER))
    forecast = demand_forecast.forecast(
        make_rides_df(spark, trips), hourly_weather, CUTOFF.date()
    )
    morning_predictions = collect_sorted(forecast, "clock_hour", "predicted_rides")[
        3 * 24 + 8 :: 24
    ]
    warm, cold, rainy, unknown = (ride_count for _, ride_count in morning_predictions)
    assert warm > unknown > cold > rainy


@pytest.mark.parametrize(
    "query",
    [
        models.trip_duration_model,
        models.rider_type_model,
        models.destination_model,
        models.station_demand_forecast,
    ],
)
def test_training_raises_on_empty_input(spark, barren_tables, query):
    with pytest.raises(EmptyInputError):
        query(spark, barren_tables)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_weather_effects_match_least_squares_with_fixed_effects(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rides = read_rides(spark, data_dir).toArrow().to_pandas()
    start_hours = rides.started_at.dt.floor("h")
    hourly_weather = (
        read_weather_hours(spark, data_dir)
        .toArrow()
        .to_pandas()
        .dropna(subset=["temp", "wspd"])
    )
    hourly_weather = hourly_weather[
        hourly_weather.local_hour.between(start_hours.min(), start_hours.max())
    ]
    hour_dummies = pd.get_dummies(
        hourly_weather.local_hour.dt.hour
        + 24 * (hourly_weather.local_hour.dt.weekday >= 5)
    )
    design_matrix = np.column_stack(
        [
            hourly_weather.temp,
            hourly_weather.prcp.fillna(0) != 0,
            hourly_weather.wspd,
            hour_dummies,
        ]
    )

    actual = collect_sorted(models.weather_demand_regression(spark, data_dir))
    assert [row[:2] for row in actual] == [
        ("casual", len(hourly_weather)),
        ("member", len(hourly_weather)),
    ]
    for rider_type, _, *effects in actual:
        demand = hourly_weather.local_hour.map(
            start_hours[rides.member_casual == rider_type].value_counts()
        )
        coefficients, *_ = np.linalg.lstsq(design_matrix, np.log1p(demand.fillna(0)))
        assert effects == pytest.approx(coefficients[:3].tolist(), rel=1e-8)


@pytest.mark.parametrize("dependent", ["prcp", "wspd"])
def test_weather_effects_are_null_for_collinear_features(spark, dependent):
    def make_record(hour: int) -> dict:
        measurements = {"temp": hour % 7 / 10, "prcp": hour % 5, "wspd": hour % 11}
        measurements[dependent] = 3 * measurements["temp"] + 0.1
        return reading(time_after_start(hours=hour + 4), **measurements)

    hourly_weather = deduplicate_by_hour(
        make_df(spark, map(make_record, range(200)), WEATHER)
    )
    effects = weather_effects(
        make_rides_df(spark, [make_trip(), make_trip(at=time_after_start(hours=199))]),
        hourly_weather,
    )
    assert collect_sorted(effects) == [
        (rider_type, 200, None, None, None) for rider_type in ("casual", "member")
    ]


def test_four_station_clusters_explain_usage_profile_variance(
    spark, sample_tables, rides, tmp_path
):
    clustered = models.station_usage_clusters(spark, sample_tables, str(tmp_path))
    actual = clustered.toArrow().to_pandas().set_index("start_station_id").sort_index()
    counts = pd.crosstab(
        rides.start_station_id, rides.start_hour + 24 * rides.is_weekend
    )
    counts = counts[counts.sum(axis=1) >= 50]
    assert actual.total_rides.to_dict() == counts.sum(axis=1).to_dict()
    assert list(actual.cluster_id.unique()) == [0, 1, 2, 3]

    profiles = counts.div(actual.total_rides, axis=0)
    by_cluster = profiles.groupby(actual.cluster_id)
    distances = np.linalg.norm(profiles - by_cluster.transform("mean"), axis=1)
    np.testing.assert_allclose(actual.distance, distances, atol=1e-12)
    assert (distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    saved_profiles = (
        spark.read.parquet(str(tmp_path / "cluster_profiles"))
        .orderBy("cluster_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.mean_profile for row in saved_profiles], by_cluster.mean(), atol=1e-12
    )
    assert collect_row_counts(
        models.station_usage_clusters(spark, sample_tables)
    ) == collect_row_counts(clustered)


@pytest.mark.parametrize(
    ("busy_hours", "cluster_ids"),
    [([], []), ([8, 9, 8], [0, 1, 0]), ([9, 8, 8, 9, 8, 8], [0, 1, 1, 0, 1, 1])],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, busy_hours, cluster_ids):
    trips = [
        make_trip(f"S{index}", at=time_after_start(hours=hour))
        for index, hour in enumerate(busy_hours)
    ]
    profiles = station_kinds.build_usage_profiles(
        make_rides_df(spark, trips), min_rides=1
    )
    actual = collect_sorted(station_kinds.cluster_stations(profiles).stations)
    assert [row[2:] for row in actual] == [
        (cluster_id, 0.0) for cluster_id in cluster_ids
    ]
