"""Estimate the separate effects of temperature, rain and wind on hourly demand.

The model is ordinary least squares on ``ln(1 + rides)``, with a fixed effect for each weekday and
weekend hour. Computing covariances within each hour slot eliminates those 48 intercepts, leaving
three normal equations per rider type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    log1p,
    regr_sxy,
    when,
    zeroifnull,
)

from spokewise.functions.clock import hour_slot
from spokewise.functions.columns import explode_rows
from spokewise.functions.labels import is_rainy
from spokewise.operators.weather_response import compute_hourly_demand

_EFFECT_COLUMNS = {"temp": "temp_effect", "rain": "rain_effect", "wspd": "wind_effect"}
# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-10


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _within_slot_products(
    observations: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Sum the slot-demeaned cross products into one row of ``<predictor>_<variable>`` columns."""

    def sum_cross_products(predictor: str, variable: str) -> Column:
        # Prevent rounding error from giving a constant predictor a nonzero variance.
        has_variance = F.min(predictor) < F.max(predictor)
        return when(has_variance, regr_sxy(predictor, variable)).otherwise(0.0)

    aggregates = {
        f"{x}_{y}": sum_cross_products(x, y) for x in _EFFECT_COLUMNS for y in variables
    }
    aggregates["weather_hours"] = count("*")
    return (
        observations.groupBy(hour_slot("local_hour"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in aggregates))
    )


def weather_effects(
    rides: DataFrame,
    hourly_weather: DataFrame,
    rider_types: Sequence[str] = ("member", "casual"),
) -> DataFrame:
    """Estimate the three weather coefficients per rider type; null if they are not identifiable."""
    responses = {f"demand{i}": rider_type for i, rider_type in enumerate(rider_types)}
    counts = {
        name: count_if(col("member_casual") == rider_type)
        for name, rider_type in responses.items()
    }
    observations = (
        compute_hourly_demand(rides, hourly_weather, **counts)
        .dropna(subset=["temp", "wspd"])
        .withColumn("rain", is_rainy("prcp").cast("double"))
        .withColumns({name: log1p(name) for name in responses})
    )
    rider_type_rows = explode_rows(
        *(
            {"member_casual": lit(rider_type)}
            | {x: f"{x}_{name}" for x in _EFFECT_COLUMNS}
            for name, rider_type in responses.items()
        )
    )
    equations = _within_slot_products(
        observations, [*_EFFECT_COLUMNS, *responses]
    ).select("*", rider_type_rows)

    # Cramer's rule; the matrix is symmetric, so rows can be replaced instead of columns.
    matrix = {x: [col(f"{x}_{y}") for y in _EFFECT_COLUMNS] for x in _EFFECT_COLUMNS}
    rhs = [col(x) for x in _EFFECT_COLUMNS]
    determinant = _determinant(list(matrix.values()))
    scale = col("temp_temp") * col("rain_rain") * col("wspd_wspd")
    divisor = when(
        (scale > 0) & (determinant > scale * _SINGULARITY_TOLERANCE), determinant
    )
    return equations.select(
        "member_casual",
        "weather_hours",
        *(
            (_determinant(list((matrix | {x: rhs}).values())) / divisor).alias(
                effect_col
            )
            for x, effect_col in _EFFECT_COLUMNS.items()
        ),
    )
