"""Jobs that run on CSV files restored from their line-level archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokewise.jobs import loading
from spokewise.jobs.full_analysis import run_analysis
from spokewise.jobs.result_sets import ReportThresholds
from spokewise.operators import weather_impact
from spokewise.operators.inspection import audit_trip_lines
from spokewise.plans import sql
from spokewise.plans.inputs import resolve_output_dir, read_rides, read_weather
from spokewise.sources import csv_files, line_archive
from spokewise.sources.filesystem import join
from spokewise.sources.schemas import TRIP_COLUMNS, WEATHER
from spokewise.sources.tables import read_input, write_table


def _read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trip_lines")


def _read_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_lines").withColumn(
        "file_path", lit("hourly.csv")
    )


_CELLS = """list_transform(
    regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))"""

_IS_INPUT = "file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'"

_READABLE = {
    "timestamp": r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "int": r"[+-]?\d+",
}


def _cast_field_sql(position: int | str, kind: str) -> str:
    field_expr = f"cells[{position}]"
    return f"try_cast(if(regexp_full_match({field_expr}, '{_READABLE[kind]}'), {field_expr}, NULL) AS {kind})"


_LOADED_TRIPS = f"""(
    SELECT file_path, cells[1] AS ride_id, cells[2] AS rideable_type,
        {_cast_field_sql(3, "timestamp")} AS started_at, {_cast_field_sql(4, "timestamp")} AS ended_at,
        cells[5] AS start_station_name, cells[6] AS start_station_id,
        cells[7] AS end_station_name, cells[8] AS end_station_id,
        {_cast_field_sql(9, "double")} AS start_lat, {_cast_field_sql(10, "double")} AS start_lng,
        {_cast_field_sql(11, "double")} AS end_lat, {_cast_field_sql(12, "double")} AS end_lng,
        cells[13] AS member_casual
    FROM (SELECT *, {_CELLS} AS cells FROM trip_lines)
    WHERE {_IS_INPUT} AND line_no <> 1 AND line_text <> '')"""


def trip_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of trip CSV files into the 13-column schema, tolerating malformed values."""
    csv_dir = line_archive.restore_files(_read_trip_lines(spark, data_dir))
    return csv_files.load_trip_csv(spark, csv_dir)


TRIP_CSV_LOAD_SQL = f"SELECT {sql.TRIP_COLUMNS} FROM {_LOADED_TRIPS}"


def weather_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an hourly weather CSV file into typed columns, matched by header name."""
    csv_dir = line_archive.restore_files(_read_weather_lines(spark, data_dir))
    return csv_files.read_weather_csv(spark, csv_dir)


_WEATHER_CELLS = ", ".join(
    _cast_field_sql(
        f"list_position(header, '{field.name}')", field.dataType.simpleString()
    )
    + f" AS {field.name}"
    for field in WEATHER
)

WEATHER_CSV_LOAD_SQL = f"""
    SELECT {_WEATHER_CELLS}
    FROM (
        SELECT {_CELLS} AS cells, (SELECT {_CELLS} FROM weather_lines WHERE line_no = 1) AS header
        FROM weather_lines WHERE line_no <> 1 AND line_text <> '')"""


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all nine result sets from the trip and weather CSV files and return the manifest."""
    archives = _read_trip_lines(spark, data_dir), _read_weather_lines(spark, data_dir)
    trips_dir, weather_dir = line_archive.restore_archives(*archives)
    return run_analysis(
        spark, trips_dir, weather_dir, resolve_output_dir(spark, output_dir)
    ).manifest()


FULL_ANALYSIS_RUN_SQL = sql.with_views(
    " UNION ALL ".join(
        f"""
        SELECT '{result_set}' AS result_set, count(*) AS row_count, sum(rides)::BIGINT AS total_rides
        FROM ({query}) AS written(rides)"""
        for result_set, query in {
            "cleaned_sample": "SELECT NULL FROM rides LIMIT 100",
            "cleaned_with_features": "SELECT NULL FROM rides LIMIT 100",
            "hourly_usage_analysis": """
                SELECT count(*) FROM rides GROUP BY day_type, member_casual, start_hour""",
            "station_profile_analysis": """
                SELECT count(*) FROM rides GROUP BY start_station_name HAVING count(*) >= 500""",
            "route_analysis": """
                SELECT count(*) FROM rides WHERE (start_station_name || end_station_name) NOTNULL
                GROUP BY start_station_name, end_station_name HAVING count(*) >= 100
                ORDER BY 1 DESC LIMIT 100""",
            "round_trip_analysis": """
                SELECT count(*) FROM rides GROUP BY member_casual, rideable_type""",
            "weather_prepared": "SELECT NULL FROM records WHERE in_october",
            "rain_impact_analysis": """
                SELECT count(*) FROM october_pairs
                GROUP BY day_type, member_casual, rain_condition""",
            "temperature_analysis": """
                SELECT count(*) FROM october_pairs GROUP BY temp_category, member_casual""",
        }.items()
    ),
    trips=_LOADED_TRIPS,
    weather=f"({WEATHER_CSV_LOAD_SQL})",
)


def report_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis with small-system thresholds and reconcile the rides each report omits."""
    archives = _read_trip_lines(spark, data_dir), _read_weather_lines(spark, data_dir)
    analysis = run_analysis(
        spark,
        *line_archive.restore_archives(*archives),
        resolve_output_dir(spark, output_dir),
        thresholds=ReportThresholds(station_rides=50, route_rides=10),
        preview_rows=5,
        reconcile=True,
    )
    return analysis.accounts


REPORT_RECONCILIATION_SQL = sql.with_views(
    """
    WITH matches AS (
        SELECT (SELECT count(*) FROM records WHERE in_october AND local_hour = r.local_hour) AS n
        FROM rides AS r),
    entries(result_set, fate, n) AS (
        SELECT 'hourly_usage_analysis', 'reported', count(*)
        FROM rides GROUP BY day_type, member_casual, start_hour
        UNION ALL
        SELECT 'round_trip_analysis', 'reported', count(*)
        FROM rides GROUP BY member_casual, rideable_type
        UNION ALL
        SELECT 'station_profile_analysis', if(count(*) < 50, 'below', 'reported'), count(*)
        FROM rides GROUP BY start_station_name
        UNION ALL
        SELECT 'route_analysis', CASE WHEN route ISNULL THEN 'unnamed' WHEN n < 10 THEN 'below'
            WHEN row_number() OVER (ORDER BY route ISNULL, n DESC) > 100 THEN 'beyond'
            ELSE 'reported' END, n
        FROM (
            SELECT start_station_name || end_station_name AS route, count(*) AS n
            FROM rides GROUP BY start_station_name, end_station_name)
        UNION ALL
        SELECT 'rain_impact_analysis', 'reported', count(*)
        FROM october_pairs GROUP BY day_type, member_casual, rain_condition
        UNION ALL
        SELECT 'temperature_analysis', 'reported', count(*)
        FROM october_pairs GROUP BY temp_category, member_casual
        UNION ALL
        SELECT unnest(['rain_impact_analysis', 'temperature_analysis']),
            if(n = 0, 'no_weather', 'recounted'), abs(n - 1)
        FROM matches)
    SELECT result_set, (SELECT count(*) FROM rides) AS clean_rides,
        sum(if(fate = 'unnamed', n, 0))::BIGINT AS unnamed_rides,
        sum(if(fate = 'below', n, 0))::BIGINT AS below_threshold_rides,
        sum(if(fate = 'beyond', n, 0))::BIGINT AS beyond_top_rides,
        sum(if(fate = 'no_weather', n, 0))::BIGINT AS no_weather_rides,
        sum(if(fate = 'recounted', n, 0))::BIGINT AS recounted_rides,
        count(*) FILTER (fate = 'reported') AS row_count,
        sum(if(fate = 'reported', n, 0))::BIGINT AS reported_rides
    FROM (
        SELECT unnest(['hourly_usage', 'round_trip', 'station_profile', 'route', 'rain_impact',
            'temperature']) || '_analysis' AS result_set)
    LEFT JOIN entries USING (result_set) GROUP BY result_set""",
    trips=_LOADED_TRIPS,
    weather=f"({WEATHER_CSV_LOAD_SQL})",
)


def weather_site_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weather labels from the default and CSV sites, counting hours and rides per pair."""
    site_dfs = read_weather(spark, data_dir), weather_csv_load(spark, data_dir)
    return weather_impact.compute_site_agreement(read_rides(spark, data_dir), *site_dfs)


_LABELLED_HOURS = """
    SELECT local_hour, [temp, prcp, wspd] AS readings,
        [temp_category, rain_condition, wind_condition] AS labels
    FROM weather_hours"""

WEATHER_SITE_AGREEMENT_SQL = f"""
    SELECT measure, coalesce(one.labels[place], 'Missing') AS first_label,
        coalesce(other.labels[place], 'Missing') AS second_label, count(*) AS hours,
        coalesce(sum(starts), 0)::BIGINT AS total_rides,
        avg(abs(one.readings[place] - other.readings[place])) AS mean_abs_difference
    FROM ({sql.with_views(_LABELLED_HOURS)}) AS one
    FULL JOIN ({sql.with_views(_LABELLED_HOURS, weather=f"({WEATHER_CSV_LOAD_SQL})")}) AS other
        USING (local_hour)
    FULL JOIN ({sql.with_views("SELECT local_hour, count(*) AS starts FROM rides GROUP BY 1")})
        USING (local_hour),
        (VALUES (1, 'temp'), (2, 'prcp'), (3, 'wspd')) AS measures(place, measure)
    GROUP BY ALL"""


def trip_csv_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each file in the landing directory and quarantine its malformed lines."""
    audit_df, malformed_df = audit_trip_lines(_read_trip_lines(spark, data_dir))
    write_table(
        malformed_df, join(resolve_output_dir(spark, output_dir), "malformed_lines")
    )
    return audit_df


TRIP_CSV_AUDIT_SQL = f"""
    SELECT file_path, {_IS_INPUT} AS is_input,
        count(*) FILTER (line_no = 1 AND cells = {list(TRIP_COLUMNS)}) > 0 AS header_ok,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND len(cells) <> 13) AS wrong_width_lines,
        count(*) FILTER (is_data AND len(cells) = 13 AND len(bad_times || bad_numbers) > 0)
            AS bad_value_lines
    FROM (
        SELECT *, line_no <> 1 AND line_text <> '' AS is_data,
            list_filter(cells[3:4], lambda cell: cell IS NOT NULL AND (
                try_cast(cell AS TIMESTAMP) IS NULL
                OR NOT regexp_full_match(cell, '{_READABLE["timestamp"]}'))) AS bad_times,
            list_filter(cells[9:12], lambda cell: NOT regexp_full_match(
                cell, '{_READABLE["double"]}')) AS bad_numbers
        FROM (SELECT *, {_CELLS} AS cells FROM trip_lines))
    GROUP BY ALL"""


def incremental_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each new trip file in a landing directory exactly once and return per-file totals.

    The archive is restored in two batches, with an incremental load after each.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    landing_dir = join(base_dir, "drop")
    chunks = line_archive.write_chunks(_read_trip_lines(spark, data_dir))
    file_paths = sorted({chunk.file_path for chunk in chunks})
    for batch_paths in (set(file_paths[0::2]), set(file_paths[1::2])):
        batch_chunks = [chunk for chunk in chunks if chunk.file_path in batch_paths]
        line_archive.deliver(spark, batch_chunks, landing_dir)
        loaded_df = loading.load_new_files(
            spark, landing_dir, base_dir, stored_name=line_archive.archived_name
        )
    return loading.summarize_files(loaded_df)


INCREMENTAL_FILE_LOAD_SQL = f"""
    SELECT file_path, count(*) AS loaded_rows, count(*) FILTER ({sql.IS_CLEAN}) AS clean_rows,
        min(started_at) AS first_start, max(started_at) AS last_start
    FROM {_LOADED_TRIPS} GROUP BY ALL"""
