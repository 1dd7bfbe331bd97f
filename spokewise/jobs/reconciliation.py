"""Reconcile published reports with the clean rides, accounting for exclusions and double counts.

Expected counts are derived only from the rides and the weather, then compared with the reports as
read back from their files. A report that unexpectedly lost or gained rides fails reconciliation.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, zeroifnull

from spokewise.errors import IntegrityError
from spokewise.jobs import result_sets
from spokewise.jobs.result_sets import ReportThresholds
from spokewise.operators import routes, weather_impact
from spokewise.operators.weather import WeatherMonth
from spokewise.sources.workspace import materialize, temporary_tables

_EXCLUSION_COLUMNS = (
    "unnamed_rides",
    "below_threshold_rides",
    "beyond_top_rides",
    "no_weather_rides",
)
_COUNT_COLUMNS = (
    "clean_rides",
    *_EXCLUSION_COLUMNS,
    "recounted_rides",
    "row_count",
    "reported_rides",
)


def _build_count_entries(
    df: DataFrame, folders: list[str], **counts: Column
) -> DataFrame:
    """Emit one count entry per input row and result set, defaulting missing counts to zero."""
    return df.select(
        explode(lit(folders)).alias("result_set"),
        *(zeroifnull(counts.get(name, lit(0))).alias(name) for name in _COUNT_COLUMNS),
    )


def _build_exclusion_entries(
    rides: DataFrame, thresholds: ReportThresholds
) -> list[DataFrame]:
    """Build count entries for the rides excluded from the station and route reports."""
    total = col("total_rides")
    route_folders = [result_sets.TOP_ROUTES.folder]
    route_counts = materialize(
        rides.groupBy(*routes.ROUTE_NAME_COLUMNS).agg(count("*").alias("total_rides"))
    )
    station_counts = route_counts.groupBy("start_station_name").agg(
        F.sum(total).alias("total_rides")
    )
    low_volume_stations = station_counts.filter(total < thresholds.station_rides)

    is_named = isnotnull("start_station_name") & isnotnull("end_station_name")
    eligible_routes = route_counts.filter(is_named & (total >= thresholds.route_rides))
    top_routes = eligible_routes.orderBy(total.desc()).limit(thresholds.top_routes)
    low_volume_routes = route_counts.filter(is_named & (total < thresholds.route_rides))
    return [
        _build_count_entries(
            low_volume_stations,
            [result_sets.STATION_PROFILE.folder],
            below_threshold_rides=total,
        ),
        _build_count_entries(
            route_counts.filter(~is_named), route_folders, unnamed_rides=total
        ),
        _build_count_entries(
            low_volume_routes, route_folders, below_threshold_rides=total
        ),
        _build_count_entries(eligible_routes, route_folders, beyond_top_rides=total),
        _build_count_entries(top_routes, route_folders, beyond_top_rides=-total),
    ]


def reconcile(
    rides: DataFrame,
    weather: DataFrame,
    outputs: Mapping[str, DataFrame],
    month: WeatherMonth,
    thresholds: ReportThresholds,
) -> DataFrame:
    """Return a reconciliation row per ``result_set`` that counts rides; raise on any mismatch."""
    spark = rides.sparkSession
    reports = {
        folder: df for folder, df in outputs.items() if "total_rides" in df.columns
    }
    with temporary_tables(spark):
        coverage = materialize(
            weather_impact.compute_match_coverage(rides, weather, month)
        )
        entries = [
            _build_count_entries(spark.range(1), list(reports)),
            _build_count_entries(
                coverage, list(reports), clean_rides=col("total_rides")
            ),
            _build_count_entries(
                coverage,
                [result_sets.RAIN_IMPACT.folder, result_sets.TEMPERATURE_IMPACT.folder],
                no_weather_rides=col("total_rides") - col("matched_rides"),
                recounted_rides=col("joined_rows") - col("matched_rides"),
            ),
            *_build_exclusion_entries(rides, thresholds),
            *(
                _build_count_entries(
                    df, [folder], row_count=lit(1), reported_rides=col("total_rides")
                )
                for folder, df in reports.items()
            ),
        ]
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        summary = (
            reduce(DataFrame.union, entries)
            .groupBy("result_set")
            .agg(*totals)
            .toArrow()
        )

    for row in summary.to_pylist():
        expected = (
            row["clean_rides"]
            - sum(map(row.get, _EXCLUSION_COLUMNS))
            + row["recounted_rides"]
        )
        if row["reported_rides"] != expected:
            raise IntegrityError(
                f"{row['result_set']} should report {expected} rides: {row}"
            )
    return spark.createDataFrame(summary)
