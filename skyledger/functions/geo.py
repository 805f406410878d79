"""Coordinate and distance calculations on a spherical Earth."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are both non-null and in range."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute great-circle distance using the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which need no special cases at the poles or antimeridian."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert coordinates to Earth-centred unit vectors for vectorized comparison within a task."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def within_km(
    vectors_a: np.ndarray, vectors_b: np.ndarray, radius_km: float
) -> np.ndarray:
    """Return a pairwise boolean matrix marking which ``unit_vectors`` are at most ``radius_km`` apart."""
    return vectors_a @ vectors_b.T >= math.cos(
        min(radius_km / EARTH_RADIUS_KM, math.pi)
    )
