"""Planar distances and spherical Mercator coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in degrees on the plane x = longitude, y = latitude."""
    return F.sqrt((lat1 - lat2) * (lat1 - lat2) + (lon1 - lon2) * (lon1 - lon2))


def mercator_x(lon: Column, true_scale_lat_deg: float = 0.0) -> Column:
    """Spherical Mercator easting in metres, origin at 0 N 0 E."""
    k = EARTH_RADIUS_M * math.cos(math.radians(true_scale_lat_deg))
    return F.lit(k) * F.radians(lon)


def mercator_y(lat: Column, true_scale_lat_deg: float = 0.0) -> Column:
    """Spherical Mercator northing in metres: R cos(lat_ts) ln tan(pi/4 + lat/2)."""
    k = EARTH_RADIUS_M * math.cos(math.radians(true_scale_lat_deg))
    return F.lit(k) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance of two equal-length double arrays, summed in order."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v))
