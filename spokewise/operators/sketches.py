"""Approximate aggregates from bounded-size sketches that merge without rescanning the rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from spokewise.functions.clock import month_start, week_start
from spokewise.functions.columns import explode_rows
from spokewise.operators.routes import ROUTE_ID_COLUMNS

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_duration_quantiles(rides: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 durations per start station and overall (null station id).

    Each estimate is an observed duration with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        "duration_seconds", list(_QUANTILES.values()), accuracy
    )
    return rides.rollup("start_station_id").agg(
        count("*").alias("total_rides"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def build_daily_route_sketches(rides: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the ride count and a HyperLogLog sketch of routes for each start date.

    At 14 bits a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return rides.groupBy(to_date("started_at").alias("start_date")).agg(
        count("*").alias("total_rides"),
        hll_sketch_agg(xxhash64(*ROUTE_ID_COLUMNS), precision_bits).alias("routes"),
    )


def distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Compute ride counts and approximate distinct route counts per day, week and month."""
    periods = explode_rows(
        {"period": lit("day"), "period_start": "start_date"},
        {"period": lit("week"), "period_start": week_start("start_date")},
        {"period": lit("month"), "period_start": month_start("start_date")},
    )
    return (
        daily_sketches.select(periods, "total_rides", "routes")
        .groupBy("period", "period_start")
        .agg(
            F.sum("total_rides").alias("total_rides"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )
