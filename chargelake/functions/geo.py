"""Coordinate parsing, bounding boxes and great-circle distances."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelake.functions.casts import to_double

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Area:
    """A lon/lat bounding box in degrees. Must be clear of the poles and the antimeridian."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        """Return whether a position is within the bounds (inclusive); false for null or NaN."""
        in_bounds = lon.between(self.west, self.east) & lat.between(
            self.south, self.north
        )
        return in_bounds.eqNullSafe(True)

    def degrees_within(self, distance_km: float) -> tuple[float, float]:
        """Return the maximum (lon, lat) degrees ``distance_km`` spans from any point in the box."""
        angle = distance_km / EARTH_RADIUS_KM
        min_cos_lat = math.cos(math.radians(max(abs(self.south), abs(self.north))))
        return math.degrees(math.asin(math.sin(angle) / min_cos_lat)), math.degrees(
            angle
        )


def parse_coordinates(text: Column) -> tuple[Column, Column]:
    """The first two comma-separated numbers of text such as ``[2.35, 48.85]``.

    Square brackets are ignored wherever they stand. Each number is null on its own if its piece
    is absent or unreadable. There is no range check.
    """
    stripped = F.replace(F.replace(text, F.lit("[")), F.lit("]"))
    parts = F.split(stripped, ",", 3)
    return to_double(F.get(parts, 0)), to_double(F.get(parts, 1))


def is_finite(number: Column) -> Column:
    """Return whether a number is not null, NaN or infinite."""
    return (F.abs(number) < math.inf).eqNullSafe(True)


def distance_km(position_a: Column, position_b: Column) -> Column:
    """Return the great-circle distance between two structs with ``lon`` and ``lat`` fields."""
    lat_a = position_a["lat"]
    lat_b = position_b["lat"]
    delta_lon = position_b["lon"] - position_a["lon"]
    return _haversine_km(delta_lon, lat_b - lat_a, lat_a, lat_b)


def bounding_box(lon: Column, lat: Column) -> Column:
    """Aggregate positions into a bounding box struct with the same fields as ``Area``."""
    return _box_struct(F.min(lon), F.max(lon), F.min(lat), F.max(lat))


def point_bounding_box(position: Column) -> Column:
    """Return the zero-area bounding box of a single position."""
    lon, lat = position["lon"], position["lat"]
    return _box_struct(lon, lon, lat, lat)


def min_box_distance_km(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance from any point in one box to any point in the other."""

    def axis_gap(low: str, high: str) -> Column:
        return F.greatest(
            box_a[low] - box_b[high], box_b[low] - box_a[high], F.lit(0.0)
        )

    def max_abs_lat(box: Column) -> Column:
        return F.greatest(F.abs(box["south"]), F.abs(box["north"]))

    return _haversine_km(
        axis_gap("west", "east"),
        axis_gap("south", "north"),
        max_abs_lat(box_a),
        max_abs_lat(box_b),
    )


def _box_struct(west: Column, east: Column, south: Column, north: Column) -> Column:
    return F.struct(
        west.alias("west"),
        east.alias("east"),
        south.alias("south"),
        north.alias("north"),
    )


def _haversine_km(
    delta_lon: Column, delta_lat: Column, lat_a: Column, lat_b: Column
) -> Column:
    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(delta_lat) + cos_lat_product * haversine(delta_lon)
    # For antipodal points, rounding can push the haversine above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(hav_angle)), F.lit(math.pi / 2))
