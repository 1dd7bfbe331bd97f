"""Weekly distribution drift, used to detect a broken feed that still passes cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from spokewise.functions.clock import MINUTE, week_start
from spokewise.functions.columns import explode_rows


def _monitored_features() -> dict[str, Column]:
    return {
        "member_casual": col("member_casual"),
        "rideable_type": col("rideable_type"),
        "start_hour": col("start_hour"),
        "is_round_trip": col("is_round_trip"),
        "band_start_minutes": floor(col("duration_seconds") / (5 * MINUTE)) * 5,
    }


def compute_weekly_drift(rides: DataFrame) -> DataFrame:
    """Compare the weekly distribution of each ``feature`` with that of the previous week.

    ``shift`` is the total variation distance: 0 for identical distributions, 1 if they have no
    value in common. ``rising_value`` is the value with the largest increase in share.
    """
    features = _monitored_features()
    weekly_counts = rides.groupBy(
        week_start("started_at").alias("week"),
        *(expr.alias(name) for name, expr in features.items()),
    ).count()
    feature_values = explode_rows(
        *(
            {"feature": lit(name), "value": col(name).cast("string")}
            for name in features
        )
    )
    comparison_rows = explode_rows(
        {"week_start": "week", "now": "count", "before": lit(0)},
        {"week_start": date_add("week", 7), "now": lit(0), "before": "count"},
    )

    def share(count_col: str) -> Column:
        return try_divide(
            count_col,
            F.sum(count_col).over(Window.partitionBy("week_start", "feature")),
        )

    return (
        weekly_counts.select("week", "count", feature_values)
        .select("feature", "value", comparison_rows)
        .groupBy("week_start", "feature", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("gain", share("now") - share("before"))
        .filter(isnotnull("gain"))
        .groupBy("week_start", "feature")
        .agg(
            F.sum("now").alias("total_rides"),
            F.sum("before").alias("previous_rides"),
            (F.sum(F.abs("gain")) / 2).alias("shift"),
            F.min(struct(-col("gain"), "value"))["value"].alias("rising_value"),
        )
    )
