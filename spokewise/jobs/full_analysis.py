"""End-to-end analysis: build the nine published result sets from trip and weather CSV files."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokewise.errors import EmptyInputError
from spokewise.jobs import reconciliation, result_sets
from spokewise.jobs.result_sets import ResultSet, ReportThresholds
from spokewise.operators import routes, stations, usage, weather_impact
from spokewise.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean,
    quality_counts,
)
from spokewise.operators.features import add_features
from spokewise.operators.inspection import first_trips
from spokewise.operators.weather import DEFAULT_MONTH, WeatherMonth, prepare_month
from spokewise.sources.csv_files import read_trip_csv, read_weather_csv
from spokewise.sources.schemas import TRIP_COLUMNS
from spokewise.sources.workspace import materialize, temporary_tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """A run's summary metrics and its result sets, read back from storage and keyed by folder."""

    quality: dict[str, int | float]
    busiest_stations: list[Row]
    round_trip_stations: list[Row]
    written: dict[str, DataFrame]
    accounts: DataFrame | None = None

    def manifest(self) -> DataFrame:
        """Return each result set's row count and sum of ``total_rides``, if it has that column."""

        def select_counts(folder: str, df: DataFrame) -> DataFrame:
            rides = col("total_rides") if "total_rides" in df.columns else lit(None)
            return df.select(lit(folder), lit(1), rides)

        spark = next(iter(self.written.values())).sparkSession
        folders = spark.tvf.explode(lit(list(self.written))).toDF("result_set")
        defaults = folders.withColumns(
            {"rows": lit(0), "rides": lit(None).cast("bigint")}
        )
        return (
            reduce(
                DataFrame.union,
                (select_counts(*entry) for entry in self.written.items()),
                defaults,
            )
            .groupBy("result_set")
            .agg(F.sum("rows").alias("row_count"), F.sum("rides").alias("total_rides"))
        )


def _build_results(
    clean_trips: DataFrame,
    weather: DataFrame,
    month: WeatherMonth,
    thresholds: ReportThresholds,
) -> dict[ResultSet, DataFrame]:
    rides = add_features(clean_trips)
    sample = materialize(first_trips(clean_trips))
    top_routes = routes.get_top_routes(
        rides, thresholds.top_routes, thresholds.route_rides
    )
    return {
        result_sets.CLEAN_SAMPLE: sample.select(*TRIP_COLUMNS),
        result_sets.FEATURE_SAMPLE: add_features(sample),
        result_sets.HOURLY_USAGE: usage.aggregate_by_hour_of_day(rides),
        result_sets.STATION_PROFILE: stations.profile(rides, thresholds.station_rides),
        result_sets.TOP_ROUTES: top_routes,
        result_sets.ROUND_TRIPS: usage.summarize_round_trips(rides),
        result_sets.WEATHER: prepare_month(weather, month),
        result_sets.RAIN_IMPACT: weather_impact.compute_rain_impact(
            rides, weather, month
        ),
        result_sets.TEMPERATURE_IMPACT: weather_impact.compute_temperature_impact(
            rides, weather, month
        ),
    }


def _write_all(
    spark: SparkSession,
    results: dict[ResultSet, DataFrame],
    output_dir: str,
    file_format: str,
) -> dict[str, DataFrame]:
    """Write the result sets concurrently so their short final stages don't leave executors idle."""
    with ThreadPoolExecutor(len(results)) as pool:
        futures = {
            result_set.folder: pool.submit(
                inheritable_thread_target(spark)(result_set.write),
                df,
                output_dir,
                file_format,
            )
            for result_set, df in results.items()
        }
        return {folder: future.result() for folder, future in futures.items()}


def _get_top_stations(profiles: DataFrame, metric: str) -> list[Row]:
    top_stations = stations.top_by(profiles, metric).collect()
    entries = "".join(
        f"\n  {row.start_station_name}: {row[metric]}" for row in top_stations
    )
    logger.info("Top stations by %s:%s", metric, entries or " none has enough rides")
    return top_stations


def _log_preview(folder: str, df: DataFrame, num_rows: int) -> None:
    lines = [" | ".join(map(str, cells)) for cells in (df.columns, *df.head(num_rows))]
    logger.info("First rows of %s:\n  %s", folder, "\n  ".join(lines))


def run_analysis(
    spark: SparkSession,
    trip_folder: str,
    weather_file: str,
    output_dir: str,
    *,
    month: WeatherMonth = DEFAULT_MONTH,
    rules: CleaningRules = DEFAULT_RULES,
    thresholds: ReportThresholds = ReportThresholds(),
    file_format: str = "csv",
    preview_rows: int = 0,
    reconcile: bool = False,
) -> AnalysisResult:
    """Write the nine result sets to ``output_dir``, overwriting existing or partial output.

    The trip files are parsed once; the same pass counts the trips and stages the clean ones as
    Parquet, from which each result reads only the columns it needs. Nothing is written to
    ``output_dir`` if there are no trips or the weather file is missing a column.

    The first ``preview_rows`` of each result set are logged. With ``reconcile``, the written
    reports are reconciled against the clean trips, and the result is returned as ``accounts``.
    """
    weather = read_weather_csv(spark, weather_file)
    observation = Observation()
    trips = read_trip_csv(spark, trip_folder).observe(
        observation, *quality_counts(rules)
    )
    logger.info(
        "Reading the trips in %s as %s", trip_folder, trips.schema.simpleString()
    )
    reconciliation_df = None
    with temporary_tables(spark):
        clean_trips = materialize(clean(trips, rules))
        quality = observation.get
        if not quality["original_count"]:
            raise EmptyInputError(
                f"No trips were found in the *.csv files in {trip_folder}"
            )
        logger.info(
            "Loaded %(original_count)d trips: %(cleaned_count)d clean, "
            "%(removed_count)d removed (%(percent_removed).2f%%)",
            quality,
        )
        results = _build_results(clean_trips, weather, month, thresholds)
        written = _write_all(spark, results, output_dir, file_format)
        if reconcile:
            rides = add_features(clean_trips)
            reconciliation_df = reconciliation.reconcile(
                rides, weather, written, month, thresholds
            )

    if preview_rows:
        for folder, df in written.items():
            _log_preview(folder, df, preview_rows)
    profiles = written[result_sets.STATION_PROFILE.folder]
    return AnalysisResult(
        quality=quality,
        busiest_stations=_get_top_stations(profiles, "total_rides"),
        round_trip_stations=_get_top_stations(profiles, "round_trip_ratio"),
        written=written,
        accounts=reconciliation_df,
    )
