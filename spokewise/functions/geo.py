"""Geospatial helpers: the service area bounding box, distances and grid cells."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, floor, isnotnull, radians, sin, sqrt

from spokewise.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def spans_lat(self, lat: ColumnOrName) -> Column:
        """Check whether the latitude is within bounds; false if it is null."""
        return isnotnull(lat) & as_column(lat).between(self.south, self.north)

    def spans_lng(self, lng: ColumnOrName) -> Column:
        """Check whether the longitude is within bounds; false if it is null."""
        return isnotnull(lng) & as_column(lng).between(self.west, self.east)

    def contains(self, lat: ColumnOrName, lng: ColumnOrName) -> Column:
        """Check whether the point is inside the box; false if a coordinate is null."""
        return self.spans_lat(lat) & self.spans_lng(lng)


# New York City and its surroundings.
SERVICE_AREA = BoundingBox(south=40.4, north=41.0, west=-74.5, east=-73.5)


def haversine_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the great-circle distance in km, rounded to the metre; null if any input is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine(from_lat, to_lat) + cos_product * haversine(from_lng, to_lng)
    # Unlike asin, this stays defined when floating-point error pushes the value outside [0, 1].
    half_angle = atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    return F.round(half_angle * (2 * EARTH_RADIUS_KM), 3)


def grid_cell(degrees: ColumnOrName, cells_per_degree: float) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(as_column(degrees) * cells_per_degree).try_cast("int")
