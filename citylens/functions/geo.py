"""Coordinates as unit vectors on a spherical Earth, avoiding discontinuities at the poles and the antimeridian."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_vector(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a 3D unit vector."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.array(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    )


def chord_to_km(chord: np.ndarray) -> np.ndarray:
    """Convert the chord length between unit vectors to great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1.0))
