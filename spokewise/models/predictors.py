"""Shared feature engineering, training set assembly and scoring for the linear models."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, lit, log, sin, when, zeroifnull

# Longer distances come from invalid GPS coordinates, such as (0, 0), and are treated as missing.
_MAX_PLAUSIBLE_KM = 100
# Added to distances so that rides between adjacent docks do not dominate on a log scale.
_DOCKING_KM = 0.05
# Readings of at least this magnitude, as well as NaNs, indicate a faulty sensor.
_WEATHER_READING_LIMIT = 1000


def plausible_reading(col_name: str) -> Column:
    """Return the weather reading, or null if it is out of range or NaN."""
    return when(F.abs(col_name) < _WEATHER_READING_LIMIT, col(col_name))


def with_model_features(rides: DataFrame) -> DataFrame:
    """Add ``is_electric`` and ``log_distance`` (null for round trips and implausible distances)."""
    distance = col("distance_km")
    has_valid_distance = ~col("is_round_trip") & (distance < _MAX_PLAUSIBLE_KM)
    return rides.withColumns(
        {
            "is_electric": col("rideable_type").eqNullSafe("electric_bike"),
            "log_distance": when(has_valid_distance, log(distance + _DOCKING_KM)),
        }
    )


def route_and_bike_features() -> list[Column]:
    """Return log distance, its square, and missing-distance, round-trip and electric-bike flags."""
    log_distance = col("log_distance")
    flags = [log_distance.isNull(), col("is_round_trip"), col("is_electric")]
    return [log_distance, log_distance * log_distance, *flags]


def start_time_features(harmonics: int) -> list[Column]:
    """Return the weekend flag, hour-of-day Fourier terms and their weekend interactions."""
    is_weekend = col("is_weekend")
    features = [is_weekend]
    for harmonic in range(1, harmonics + 1):
        angle = col("start_hour") * (harmonic * math.tau / 24)
        for term in (sin(angle), cos(angle)):
            features += [term, when(is_weekend, term)]
    return features


def _numbers(features: Sequence[Column]) -> list[Column]:
    """Cast features to double, mapping booleans to 1 or 0 and nulls to 0."""
    return [zeroifnull(feature.cast("double")) for feature in features]


def build_training_set(rides: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Select each ride's ``label`` and assemble its ``features`` vector."""
    return rides.select(
        "label", array_to_vector(array(*_numbers(features))).alias("features")
    )


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Compute the linear predictor as a column expression to avoid building a vector per ride."""
    terms = zip(_numbers(features), model.coefficients.toArray().tolist(), strict=True)
    return sum((value * weight for value, weight in terms), lit(model.intercept))
