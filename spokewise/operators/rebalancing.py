"""Overnight rebalancing moves from stations with a bike surplus to those with a deficit.

Matching is greedy: the closest surplus/deficit pair is always matched first. Rides are aggregated
to one row per station and date, and each date is planned independently by following a
nearest-neighbour chain to a pair of mutual nearest neighbours. This avoids a station cross join.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, lit, nullif, to_date

from spokewise.functions.geo import EARTH_RADIUS_KM
from spokewise.operators import stations
from spokewise.operators.features import station_events

_MOVES_SCHEMA = "flow_date date, from_station_id string, to_station_id string, bikes long, chord double"
# Longer than any chord of the unit sphere, so that stations without coordinates are matched last.
_UNKNOWN_CHORD_DISTANCE = 3.0


def compute_daily_surplus(rides: DataFrame) -> DataFrame:
    """Compute nonzero surplus (arrivals - departures) per station and date, with coordinates."""
    return (
        station_events(rides)
        .groupBy("station_id", to_date("event_time").alias("flow_date"))
        .agg(F.sum("bikes").alias("surplus"))
        .where(col("surplus") != 0)
        .join(stations.positions(rides), "station_id", "left")
    )


def plan_rebalancing_moves(surpluses: DataFrame) -> DataFrame:
    """Plan bike moves between stations at the end of each date, breaking ties by lowest id.

    Rides in progress at midnight make a day's total surplus and deficit unequal; the remainder
    is left unmatched. ``distance_km`` is null if either station has no known coordinates.
    """

    def match_nearest_stations(day_pdf: pd.DataFrame) -> Iterator[tuple]:
        lat, lng = np.radians(day_pdf[["lat", "lng"]].to_numpy(float)).T
        points = np.array(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )
        ids = day_pdf["station_id"].tolist()
        surplus = day_pdf["surplus"].to_numpy(copy=True)
        chain = []
        while surplus.max() > 0 > surplus.min():
            chain = chain or [surplus.argmax()]
            current = chain[-1]
            candidates = np.flatnonzero(np.sign(surplus) == -np.sign(surplus[current]))
            chords = np.linalg.norm(
                points[:, candidates] - points[:, [current]], axis=0
            )
            chords = np.fmin(chords, _UNKNOWN_CHORD_DISTANCE)
            nearest = candidates[chords.argmin()]
            if chain[-2:-1] != [nearest]:
                chain.append(nearest)
                continue
            src, dst = (
                (current, nearest) if surplus[current] > 0 else (nearest, current)
            )
            bikes = min(surplus[src], -surplus[dst])
            surplus[[src, dst]] += [-bikes, bikes]
            del chain[-2:]
            yield ids[src], ids[dst], bikes, chords.min()

    def plan_daily_moves(group_key: tuple, day_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_moves = match_nearest_stations(day_pdf.sort_values("station_id"))
        return pd.DataFrame([(*group_key, *move) for move in daily_moves])

    distance = asin(nullif("chord", lit(_UNKNOWN_CHORD_DISTANCE)) / 2) * (
        2 * EARTH_RADIUS_KM
    )
    moves = surpluses.groupBy("flow_date").applyInPandas(
        plan_daily_moves, _MOVES_SCHEMA
    )
    return moves.withColumn("distance_km", F.round(distance, 3)).drop("chord")
