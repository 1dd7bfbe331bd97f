"""Route analytics, where a route is a pair of start and end stations."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from spokewise.functions.clock import MINUTE
from spokewise.functions.numeric import minutes, stddev_minutes
from spokewise.primitives import runs
from spokewise.primitives.joins import lookup_join
from spokewise.primitives.quantiles import quantile, build_ranked_histogram
from spokewise.sources.workspace import (
    materialize,
    materialize_and_measure,
    stores_result,
)

ROUTE_ID_COLUMNS = ("start_station_id", "end_station_id")
ROUTE_NAME_COLUMNS = ("start_station_name", "end_station_name")


def filter_one_way_rides(rides: DataFrame) -> DataFrame:
    """Return the rides whose start and end stations differ."""
    return rides.filter(~col("is_round_trip"))


def count_rides_by_route(rides: DataFrame) -> DataFrame:
    """Count ``total_rides`` per route, keyed by station ids."""
    return rides.groupBy(*ROUTE_ID_COLUMNS).agg(F.count("*").alias("total_rides"))


def compute_route_stats(rides: DataFrame, min_rides: int = 100) -> DataFrame:
    """Compute the ride count and the median and standard deviation of minutes per route.

    Routes are keyed by station names and must have at least ``min_rides`` rides.
    """
    return (
        build_ranked_histogram(
            rides.dropna(subset=ROUTE_NAME_COLUMNS),
            ROUTE_NAME_COLUMNS,
            "duration_seconds",
        )
        .filter(col("ranked") >= min_rides)
        .groupBy(*ROUTE_NAME_COLUMNS)
        .agg(
            concat_ws(" -> ", *ROUTE_NAME_COLUMNS).alias("route_name"),
            F.sum("frequency").alias("total_rides"),
            minutes(quantile("duration_seconds")).alias("median_duration_min"),
            stddev_minutes("duration_seconds", "frequency").alias(
                "stddev_duration_min"
            ),
        )
    )


def most_ridden_first() -> list[Column]:
    """Return the sort order for ranking routes: ride count descending, then station names."""
    return [desc("total_rides"), *map(asc, ROUTE_NAME_COLUMNS)]


def count_rides_by_route_name(rides: DataFrame) -> DataFrame:
    """Count ``total_rides`` per route, keyed by station names."""
    rides_with_names = rides.dropna(subset=ROUTE_NAME_COLUMNS)
    return rides_with_names.groupBy(*ROUTE_NAME_COLUMNS).agg(
        F.count("*").alias("total_rides")
    )


def get_top_routes(
    rides: DataFrame, count: int = 100, min_rides: int = 100
) -> DataFrame:
    """Return :func:`compute_route_stats` for the routes with the most rides.

    Rides are filtered first to avoid ranking the durations of other routes.
    """
    eligible_routes = count_rides_by_route_name(rides).filter(
        col("total_rides") >= min_rides
    )
    top_routes = eligible_routes.orderBy(*most_ridden_first()).limit(count)
    return compute_route_stats(
        rides.join(broadcast(top_routes), list(ROUTE_NAME_COLUMNS), "left_semi"),
        min_rides,
    )


def get_high_volume_routes(rides: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes with at least ``1 / one_in`` of all rides, and their ``total_rides``."""
    routes, metrics = materialize_and_measure(
        count_rides_by_route(rides), rides=F.sum("total_rides")
    )
    return routes.filter(col("total_rides") * one_in >= lit(metrics["rides"]))


def top_destinations(rides: DataFrame, count: int = 3) -> DataFrame:
    """Return each station's most frequent destinations, with their share of its one-way rides."""
    routes = materialize(count_rides_by_route(filter_one_way_rides(rides)))
    outbound = routes.groupBy("start_station_id").agg(
        F.sum("total_rides").alias("outbound")
    )
    rank_window = Window.partitionBy("start_station_id").orderBy(
        desc("total_rides"), "end_station_id"
    )
    share = col("total_rides") / col("outbound")
    return (
        routes.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .join(outbound, "start_station_id")
        .select(
            "start_station_id",
            "place",
            "end_station_id",
            "total_rides",
            share.alias("share"),
        )
    )


def compute_route_asymmetry(rides: DataFrame) -> DataFrame:
    """Compute the ride count and mean duration in each direction for every station pair."""
    is_forward = col("start_station_id") < col("end_station_id")
    seconds = col("duration_seconds")
    return (
        filter_one_way_rides(rides)
        .groupBy(
            least(*ROUTE_ID_COLUMNS).alias("station_a"),
            greatest(*ROUTE_ID_COLUMNS).alias("station_b"),
        )
        .agg(
            count_if(is_forward).alias("rides_ab"),
            count_if(~is_forward).alias("rides_ba"),
            ((count_if(is_forward) - count_if(~is_forward)) / F.count("*")).alias(
                "imbalance"
            ),
            avg(when(is_forward, seconds)).alias("avg_seconds_ab"),
            avg(when(~is_forward, seconds)).alias("avg_seconds_ba"),
        )
    )


def compute_duration_quantiles(
    rides: DataFrame, min_rides: int, **quantiles: Fraction
) -> DataFrame:
    """Compute named duration quantiles for each one-way route with at least ``min_rides`` rides."""
    return (
        build_ranked_histogram(
            filter_one_way_rides(rides), ROUTE_ID_COLUMNS, "duration_seconds"
        )
        .filter(col("ranked") >= min_rides)
        .groupBy(*ROUTE_ID_COLUMNS)
        .agg(
            *(
                quantile("duration_seconds", q).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def find_duration_outliers(
    rides: DataFrame, min_rides: int = 100, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find rides with a duration over ``iqr_multiplier`` IQRs outside their route's quartiles."""
    quartiles = compute_duration_quantiles(
        rides, min_rides, q1_seconds=Fraction(1, 4), q3_seconds=Fraction(3, 4)
    )
    q1, q3 = col("q1_seconds"), col("q3_seconds")
    margin = (q3 - q1) * iqr_multiplier
    columns = ["ride_id", "started_at", *ROUTE_ID_COLUMNS, "duration_seconds"]
    return (
        lookup_join(
            filter_one_way_rides(rides).select(*columns), quartiles, ROUTE_ID_COLUMNS
        )
        .filter(~col("duration_seconds").between(q1 - margin, q3 + margin))
        .select(*columns, q1, q3)
    )


def compare_bike_type_durations(rides: DataFrame, min_rides: int = 10) -> DataFrame:
    """Compute mean seconds saved by electric over classic bikes per route, with standard error."""
    classic, electric = (
        when(col("rideable_type") == bike_type, col("duration_seconds"))
        for bike_type in ("classic_bike", "electric_bike")
    )

    def variance_of_mean(seconds: Column) -> Column:
        return try_divide(var_samp(seconds), F.count(seconds))

    return (
        filter_one_way_rides(rides)
        .groupBy(*ROUTE_ID_COLUMNS)
        .agg(
            F.count(classic).alias("classic_rides"),
            F.count(electric).alias("electric_rides"),
            (avg(classic) - avg(electric)).alias("seconds_saved"),
            sqrt(variance_of_mean(classic) + variance_of_mean(electric)).alias(
                "standard_error"
            ),
        )
        .filter(least("classic_rides", "electric_rides") >= min_rides)
    )


@stores_result
def parties(rides: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Find group rides by sessionizing the departures on each route.

    A group has two or more rides, each starting within ``gap_seconds`` of the previous one.
    """
    time_bounds = F.min("first_start").alias("first_start"), F.max("last_start").alias(
        "last_start"
    )
    departures = materialize(
        runs.with_time_slice(rides, gap_seconds)
        .groupBy(*ROUTE_ID_COLUMNS, "slice", "ride_id")
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            bool_or(col("member_casual") == "casual").alias("is_casual"),
        )
    )
    spans = departures.groupBy(*ROUTE_ID_COLUMNS, "slice").agg(
        *time_bounds, F.count("*").alias("riders")
    )
    run_id = col("run")
    route_window = Window.partitionBy(*ROUTE_ID_COLUMNS).orderBy("first_start")
    is_multi_slice_run = run_id.isin(
        lag(run_id).over(route_window), lead(run_id).over(route_window)
    )
    candidate_slices = (
        runs.with_run_id(spans, ROUTE_ID_COLUMNS, gap_seconds)
        .withColumn("is_shared", is_multi_slice_run | (col("riders") > 1))
        .filter("is_shared")
        .select(*ROUTE_ID_COLUMNS, "slice", "run")
    )
    group_rides = (
        departures.join(candidate_slices, [*ROUTE_ID_COLUMNS, "slice"])
        .groupBy(*ROUTE_ID_COLUMNS, "run", "ride_id")
        .agg(*time_bounds, bool_or("is_casual").alias("is_casual"))
    )
    return (
        group_rides.groupBy(*ROUTE_ID_COLUMNS, "run")
        .agg(
            *time_bounds,
            F.count("*").alias("riders"),
            count_if("is_casual").alias("casual_riders")
        )
        .filter(col("riders") > 1)
        .drop("run")
    )
