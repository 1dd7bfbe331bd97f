"""Predict ride duration with a linear regression on log-transformed seconds.

Distance, bike type and rider type have multiplicative effects on duration, which the log transform
makes additive. Training solves the normal equations, avoiding repeated passes over the rides.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
)

from spokewise.functions.labels import is_rainy
from spokewise.models import predictors
from spokewise.models.holdout import DEFAULT_CUTOFF, Assessment, split
from spokewise.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokewise.operators.weather_response import join_on_start_hour, build_asof_lookup
from spokewise.primitives.quantiles import build_histogram
from spokewise.sources.filesystem import join
from spokewise.sources.tables import write_table

# Missing temperatures are imputed with this value, in °C.
_TYPICAL_TEMP = 15


def _with_features(rides: DataFrame) -> DataFrame:
    is_casual = col("member_casual").eqNullSafe("casual")
    return predictors.with_model_features(rides).withColumn("is_casual", is_casual)


def _predictors() -> list[Column]:
    return [
        *predictors.route_and_bike_features(),
        *predictors.start_time_features(harmonics=2),
        col("is_casual"),
        col("is_casual") & col("is_round_trip"),
        is_rainy("prcp"),
        predictors.plausible_reading("temp") - _TYPICAL_TEMP,
        predictors.plausible_reading("wspd"),
    ]


def train(rides: DataFrame, hourly_weather: DataFrame) -> LinearRegressionModel:
    """Fit the model to rides and a weather table with one row per hour."""
    examples = join_on_start_hour(
        _with_features(rides), build_asof_lookup(hourly_weather), "left"
    ).withColumn("label", log("duration_seconds"))
    regression = LinearRegression(solver="normal", regParam=1e-4)
    return regression.fit(predictors.build_training_set(examples, _predictors()))


def predict(
    model: LinearRegressionModel,
    rides: DataFrame,
    hourly_weather: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the duration range allowed by the cleaning rules."""
    lower = lit(rules.min_seconds + 1.0)
    upper = lit(rules.max_seconds - 1.0)
    seconds = exp(predictors.linear_score(model, _predictors()))
    return join_on_start_hour(
        _with_features(rides), build_asof_lookup(hourly_weather), "left"
    ).select(
        *rides.columns,
        least(greatest(seconds, lower), upper).alias("predicted_seconds")
    )


def train_and_assess(
    rides: DataFrame,
    hourly_weather: DataFrame,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> Assessment:
    """Train and save a model, then reload it and evaluate it on the holdout rides.

    The metric is the mean absolute error of log duration. The baseline always predicts the
    median duration of the training rides.
    """
    training, holdout = split(rides, cutoff)
    model_path = join(output_dir, "model")
    train(training, hourly_weather).write().overwrite().save(model_path)

    scored = predict(LinearRegressionModel.load(model_path), holdout, hourly_weather)
    actual = col("duration_seconds").alias("actual_seconds")
    predictions = write_table(
        scored.select("ride_id", "started_at", actual, "predicted_seconds"),
        join(output_dir, "predictions"),
    )

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log(prediction_col) - log("actual_seconds")))

    histogram = build_histogram(training, [], "duration_seconds")
    median = histogram.agg(
        percentile("duration_seconds", 0.5, col("frequency"))
    ).scalar()
    metrics = predictions.withColumn("median", median).agg(
        count("*").alias("held_out_rides"),
        mean_absolute_log_error("predicted_seconds").alias("log_error"),
        mean_absolute_log_error("median").alias("baseline_log_error"),
    )
    return Assessment(predictions, metrics.first().asDict()).report(output_dir)
