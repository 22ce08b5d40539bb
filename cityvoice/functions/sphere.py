"""Places on earth as points in space, where distances need no care at the poles or the date line."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Are both coordinates within their limits? False for NULL."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def place_in_space(latitude: Column, longitude: Column) -> list[Column]:
    """A place on the sphere as x, y and z in metres from its middle."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [
        (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS * F.sin(lat)).alias("z"),
    ]


def straight_line(metres: float) -> float:
    """Length of the straight line between two places that are ``metres`` apart on the sphere."""
    return 2 * EARTH_RADIUS * math.sin(min(metres / (2 * EARTH_RADIUS), math.pi / 2))


def along_the_sphere(straight: Column) -> Column:
    """Great-circle distance of two places whose straight line is ``straight`` metres long."""
    return 2 * EARTH_RADIUS * F.asin(F.least(straight / (2 * EARTH_RADIUS), F.lit(1.0)))


def squared_distance(a: Column, b: Column) -> Column:
    """Square of the straight line between two structs with x, y and z."""
    return sum(((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES), F.lit(0.0))
