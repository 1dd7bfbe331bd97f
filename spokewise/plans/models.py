"""Model queries. Predictive models are trained on rides before November 2024."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.models import (
    demand_forecast,
    destination,
    duration,
    rider_type,
    station_kinds,
)
from spokewise.models.weather_effects import weather_effects
from spokewise.plans.inputs import resolve_output_dir, read_rides, read_weather_hours
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table


def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a model that predicts ride duration."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    return duration.train_and_assess(
        rides, hourly_weather, resolve_output_dir(spark, output_dir)
    ).predictions


def rider_type_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a model that classifies riders as casual or member."""
    rides = read_rides(spark, data_dir)
    return rider_type.train_and_assess(
        rides, resolve_output_dir(spark, output_dir)
    ).predictions


def destination_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a model that predicts a ride's five most likely end stations."""
    rides = read_rides(spark, data_dir)
    return destination.train_and_evaluate(
        rides, resolve_output_dir(spark, output_dir)
    ).predictions


def station_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and evaluate a one-week forecast of hourly departures per station."""
    rides = read_rides(spark, data_dir)
    hourly_weather = read_weather_hours(spark, data_dir)
    forecast_dir = resolve_output_dir(spark, output_dir)
    return demand_forecast.publish_and_evaluate(
        rides, hourly_weather, forecast_dir
    ).predictions


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate temperature, rain and wind effects on hourly demand per rider type."""
    return weather_effects(
        read_rides(spark, data_dir), read_weather_hours(spark, data_dir)
    )


def station_usage_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group stations into four clusters by daily usage and write each cluster's mean profile."""
    profiles = station_kinds.build_usage_profiles(read_rides(spark, data_dir))
    clustering = station_kinds.cluster_stations(profiles)
    write_table(
        clustering.clusters,
        join(resolve_output_dir(spark, output_dir), "cluster_profiles"),
    )
    return clustering.stations
