"""Geospatial distances and a grid index for finding nearby points with an equi-join."""

import math
from collections.abc import Sequence
from itertools import product
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from venuepulse.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
# Three 21-bit axis indexes fit into one 64-bit cell ID.
_CELLS_PER_AXIS = 2**21

# The x, y and z columns returned by ``to_cartesian``.
Point = Sequence[ColumnOrName]
Index = TypeVar("Index", Column, int)


def location(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return a ``(latitude, longitude)`` struct in degrees, or null if either is missing or out of range."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return when(
        latitude.between(-90, 90) & longitude.between(-180, 180),
        struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def haversine_metres(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Compute the great-circle distance between two locations using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = _radians(origin), _radians(destination)
    lat_term = sin((lat2 - lat1) / 2) ** 2
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(lat_term + lon_term, lit(1.0))))


def to_cartesian(coordinates: ColumnOrName) -> list[Column]:
    """Convert a location to Earth-centred x, y and z coordinates in metres."""
    latitude, longitude = _radians(coordinates)
    unit_vector = [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]
    return [axis * EARTH_RADIUS_METRES for axis in unit_vector]


def chord_metres(origin: Point, destination: Point) -> Column:
    """Compute the Euclidean distance, which ranks points like ``haversine_metres`` without trigonometry."""
    dx, dy, dz = (
        as_column(a) - as_column(b) for a, b in zip(origin, destination, strict=True)
    )
    return sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance to the equivalent ``chord_metres`` distance."""
    return (
        2
        * EARTH_RADIUS_METRES
        * math.sin(min(metres / EARTH_RADIUS_METRES, math.pi) / 2)
    )


def grid_cell(point: Point, radius_metres: float) -> Column:
    """Return a point's cell ID in a grid sized for searches up to ``radius_metres``.

    Cells are cubes twice as wide as the radius, so the poles and the date line need no special handling.
    """
    return _cell_id(
        *(floor(axis) for axis in _to_grid_coordinates(point, radius_metres))
    )


def explode_neighbour_cells(point: Point, radius_metres: float) -> Column:
    """Generate one row for each of the eight cells that together cover the search radius around a point."""
    min_cell_id = _cell_id(
        *(floor(axis - 0.5) for axis in _to_grid_coordinates(point, radius_metres))
    )
    return explode(
        array(
            *(min_cell_id + _cell_id(*offset) for offset in product((0, 1), repeat=3))
        )
    )


def _to_grid_coordinates(point: Point, radius_metres: float) -> list[Column]:
    min_cell_width = 2 * EARTH_RADIUS_METRES / _CELLS_PER_AXIS
    return [as_column(axis) / max(2 * radius_metres, min_cell_width) for axis in point]


def _cell_id(x: Index, y: Index, z: Index) -> Index:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def _radians(coordinates: ColumnOrName) -> tuple[Column, Column]:
    coordinates = as_column(coordinates)
    return radians(coordinates["latitude"]), radians(coordinates["longitude"])
