"""The nine published result sets: their folder names, sort order and columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spokewise.functions import labels
from spokewise.functions.columns import ColumnOrName
from spokewise.operators import routes
from spokewise.sources.exports import write_export
from spokewise.sources.filesystem import join


@dataclass(frozen=True)
class ReportThresholds:
    """Minimum ride counts for reported stations and routes, and the maximum number of routes."""

    station_rides: int = 500
    route_rides: int = 100
    top_routes: int = 100


@dataclass(frozen=True)
class ResultSet:
    """A small result published as a single sorted file in its own folder."""

    folder: str
    order: Callable[[], Sequence[ColumnOrName]]
    omitted_columns: Sequence[str] = ()

    def write(
        self, df: DataFrame, output_dir: str, file_format: str = "csv"
    ) -> DataFrame:
        """Overwrite the folder with ``df`` and return the data as read back."""
        # Use repartition rather than coalesce so the upstream aggregation stays parallel.
        sorted_df = df.repartition(1).sortWithinPartitions(*self.order())
        path = join(output_dir, self.folder)
        return write_export(sorted_df.drop(*self.omitted_columns), path, file_format)


CLEAN_SAMPLE = ResultSet("cleaned_sample", lambda: ["ride_id", "started_at"])
FEATURE_SAMPLE = ResultSet("cleaned_with_features", lambda: ["ride_id", "started_at"])
HOURLY_USAGE = ResultSet(
    "hourly_usage_analysis",
    lambda: [col("day_type") != labels.WEEKDAY, "member_casual", "start_hour"],
)
STATION_PROFILE = ResultSet(
    "station_profile_analysis", lambda: [desc("total_rides"), "start_station_name"]
)
TOP_ROUTES = ResultSet(
    "route_analysis", routes.most_ridden_first, routes.ROUTE_NAME_COLUMNS
)
ROUND_TRIPS = ResultSet(
    "round_trip_analysis", lambda: ["member_casual", "rideable_type"]
)
WEATHER = ResultSet("weather_prepared", lambda: ["ts_join_key", "temp", "prcp", "wspd"])
RAIN_IMPACT = ResultSet(
    "rain_impact_analysis", lambda: ["day_type", "member_casual", "rain_condition"]
)
TEMPERATURE_IMPACT = ResultSet(
    "temperature_analysis",
    lambda: [
        col("temp_category") != labels.HOTTEST_LABEL,
        "temp_category",
        "member_casual",
    ],
)
