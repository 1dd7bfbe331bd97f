"""Forecast hourly departures per station for the week ahead.

A forecast is the station's average rate for that weekday or weekend hour, multiplied by a
system-wide factor for rain and temperature anomaly. Most stations have too few rides to estimate
their own daily profile, so each profile is smoothed towards the system-wide one.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    sequence,
    tanh,
    zeroifnull,
)

from spokewise.functions import clock, labels
from spokewise.models.holdout import DEFAULT_CUTOFF, Assessment, split
from spokewise.models.predictors import plausible_reading
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table
from spokewise.sources.workspace import materialize, materialize_and_measure

# Prior weight, in rides, for smoothing station profiles and weather factors towards the average.
_PRIOR_RIDES = 150


def _build_hourly_calendar(
    hourly_weather: DataFrame, first_hour: int, end_hour: int
) -> DataFrame:
    """Build one row per ``clock_hour`` with its ``slot``, and ``weather`` and ``temp`` if known."""
    weather = hourly_weather.select(
        "clock_hour",
        labels.rain_condition("prcp").alias("weather"),
        plausible_reading("temp").alias("temp"),
    )
    return (
        hourly_weather.sparkSession.range(first_hour, end_hour)
        .toDF("clock_hour")
        .withColumn("slot", clock.hour_slot(clock.from_clock_hour("clock_hour")))
        .join(weather, "clock_hour", "left")
    )


def _count_rides_by_station_hour(rides: DataFrame) -> DataFrame:
    hour = clock.clock_hour("started_at").alias("clock_hour")
    return rides.groupBy("start_station_id", hour).agg(count("*").alias("rides"))


def _fit_weather_response(past_hours: DataFrame) -> DataFrame:
    """Fit a demand multiplier (``factor``) and temperature slope (``per_degree``) by ``weather``."""
    slot_window = Window.partitionBy("slot")
    rides = col("rides")
    expected = col("usual")
    temp_anomaly = zeroifnull("warmth")
    factor = (F.sum(rides) + _PRIOR_RIDES) / (F.sum(expected) + _PRIOR_RIDES)
    # The first Newton step of a Poisson regression, which is close enough for small slopes.
    gradient = F.sum(rides * temp_anomaly) - factor * F.sum(expected * temp_anomaly)
    temp_slope = gradient / (
        factor * F.sum(expected * temp_anomaly * temp_anomaly) + _PRIOR_RIDES
    )
    return (
        past_hours.withColumns(
            {
                "usual": avg(rides).over(slot_window),
                "warmth": col("temp") - avg("temp").over(slot_window),
            }
        )
        .groupBy("weather")
        .agg(factor.alias("factor"), temp_slope.alias("per_degree"))
    )


def forecast(
    history: DataFrame, hourly_weather: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Forecast ``predicted_rides`` per station in ``history`` and ``clock_hour`` for ``days`` days.

    ``history`` holds the rides before ``start_date``, and ``hourly_weather`` has one row per hour.
    ``mean_rides`` is the station's unadjusted hourly mean, included as a baseline.
    """
    start_hour = (start_date - clock.EPOCH).days * 24
    departures, stats = materialize_and_measure(
        _count_rides_by_station_hour(history),
        first_hour=F.min("clock_hour"),
        rides=F.sum("rides"),
    )
    system_totals = departures.groupBy("clock_hour").agg(F.sum("rides").alias("rides"))
    past_hours = materialize(
        _build_hourly_calendar(hourly_weather, stats["first_hour"], start_hour)
        .join(system_totals, "clock_hour", "left")
        .fillna({"rides": 0})
    )

    slot_stats = past_hours.groupBy("slot").agg(
        count("*").alias("slot_hours"),
        (F.sum("rides") / stats["rides"]).alias("usual_share"),
        avg("temp").alias("usual_temp"),
    )
    # tanh saturates the effect at temperatures far outside the historical range.
    temp_effect = tanh(col("per_degree") * (col("temp") - col("usual_temp")))
    future_hours = materialize(
        _build_hourly_calendar(hourly_weather, start_hour, start_hour + days * 24)
        .join(slot_stats, "slot", "left")
        .join(_fit_weather_response(past_hours), "weather", "left")
        .fillna({"factor": 1.0})
        .withColumn("factor", col("factor") * exp(zeroifnull(temp_effect)))
    )

    slot = clock.hour_slot(clock.from_clock_hour("clock_hour")).alias("slot")
    station_slot_counts = departures.groupBy("start_station_id", slot).agg(
        F.sum("rides").alias("slot_rides")
    )
    total = col("station_rides")
    mean = col("station_rides") / (start_hour - stats["first_hour"])
    smoothed_rides = zeroifnull("slot_rides") + col("usual_share") * _PRIOR_RIDES
    rate = smoothed_rides * (total / (total + _PRIOR_RIDES)) / col("slot_hours")
    return (
        departures.groupBy("start_station_id")
        .agg(F.sum("rides").alias("station_rides"))
        .withColumn(
            "clock_hour",
            explode(sequence(lit(start_hour), lit(start_hour + days * 24 - 1))),
        )
        .join(future_hours, "clock_hour")
        .join(station_slot_counts, ["start_station_id", "slot"], "left")
        .select(
            "start_station_id",
            "clock_hour",
            (coalesce(rate, mean) * col("factor")).alias("predicted_rides"),
            mean.alias("mean_rides"),
        )
    )


def publish_and_evaluate(
    rides: DataFrame,
    hourly_weather: DataFrame,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    days: int = 7,
) -> Assessment:
    """Write forecast and actual departures for ``days`` days from the cutoff, and report metrics.

    The metric is the sum of squared errors. The baseline predicts each station's hourly mean.
    """
    history, holdout = split(rides, cutoff)
    horizon_rides = holdout.filter(
        col("started_at") < clock.midnight(cutoff + timedelta(days))
    )
    predictions = write_table(
        forecast(history, hourly_weather, cutoff, days)
        .join(
            _count_rides_by_station_hour(horizon_rides),
            ["start_station_id", "clock_hour"],
            "left",
        )
        .select(
            "start_station_id",
            clock.from_clock_hour("clock_hour").alias("hour_start"),
            zeroifnull("rides").alias("actual_rides"),
            "predicted_rides",
            "mean_rides",
        ),
        join(output_dir, "forecast"),
    )
    metrics = predictions.agg(
        *(
            F.sum(F.pow(col(prediction_col) - col("actual_rides"), 2)).alias(name)
            for name, prediction_col in (
                ("squared_error", "predicted_rides"),
                ("baseline_squared_error", "mean_rides"),
            )
        )
    )
    return Assessment(predictions.drop("mean_rides"), metrics.first().asDict()).report(
        output_dir
    )
