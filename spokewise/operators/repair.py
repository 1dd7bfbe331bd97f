"""Repair of rejected trips whose errors can be corrected unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    when,
)

from spokewise.functions.geo import BoundingBox
from spokewise.operators import stations
from spokewise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from spokewise.operators.features import station_events
from spokewise.primitives.joins import lookup_join
from spokewise.sources.workspace import materialize

_REPAIR_FLAGS = ("start_id", "end_id", "swapped", "position")


def _impute_station_ids(trips: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Impute missing station ids from station names and set the ``start_id``/``end_id`` flags."""
    id_lookup = materialize(
        station_events(clean_trips)
        .select("station_name", "station_id")
        .filter(col("station_name") != "")
        .distinct()
        .groupBy("station_name")
        .agg(when(count("*") == 1, F.min("station_id")).alias("only_id"))
    )
    for side in ("start", "end"):
        name_col = f"{side}_station_name"
        id_col = f"{side}_station_id"
        trips = (
            lookup_join(trips, id_lookup.toDF(name_col, "only_id"), [name_col], "left")
            .withColumn(f"{side}_id", isnull(id_col) & isnotnull("only_id"))
            .withColumn(id_col, coalesce(id_col, "only_id"))
            .drop("only_id")
        )
    return trips


def _repair_start_coordinates(
    trips: DataFrame, clean_trips: DataFrame, area: BoundingBox
) -> DataFrame:
    """Fix swapped or missing start coordinates and set the ``swapped``/``position`` flags."""
    positions = stations.positions(clean_trips).withColumnRenamed(
        "station_id", "start_station_id"
    )
    lat, lng = col("start_lat"), col("start_lng")
    is_swapped = area.contains(lng, lat) & ~area.contains(lat, lng)
    is_missing = lat.isNull() | lng.isNull() | ((lat == 0) & (lng == 0))

    def repair_coordinate(
        original: Column, swapped: Column, station_col: str
    ) -> Column:
        return (
            when(is_missing, col(station_col))
            .when(is_swapped, swapped)
            .otherwise(original)
        )

    return lookup_join(trips, positions, ["start_station_id"], "left").withColumns(
        {
            "swapped": is_swapped,
            "position": is_missing,
            "start_lat": repair_coordinate(lat, lng, "lat"),
            "start_lng": repair_coordinate(lng, lat, "lng"),
        }
    )


def repair_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rejected trips that pass all rules after repair, with comma-separated ``repairs``.

    - ``start_id``, ``end_id``: the station id was missing and was imputed from the station name,
      which maps to exactly one id in the clean trips.
    - ``swapped``: the start latitude and longitude were swapped.
    - ``position``: the start coordinates were null or (0, 0) and now use the start station's.
    """
    clean_trips = clean(trips, rules)
    imputed = _impute_station_ids(trips.filter(~rules.is_clean()), clean_trips)
    repaired = _repair_start_coordinates(imputed, clean_trips, rules.area)
    repairs = concat_ws(",", *(when(col(flag), flag) for flag in _REPAIR_FLAGS))
    return repaired.filter(rules.is_clean()).select(
        *trips.columns, repairs.alias("repairs")
    )
