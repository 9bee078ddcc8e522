"""Earth-centred Cartesian coordinates and great-circle distances.

A station's position is represented as ``x``, ``y`` and ``z``, in kilometres from the centre of the Earth. A cubic
grid over these axes has no discontinuity at the antimeridian, and its cells do not shrink towards the poles.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range. Null and NaN are not valid."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_cartesian() -> list[Column]:
    """Convert ``latitude`` and ``longitude`` to ``x``, ``y`` and ``z``."""
    return [
        expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * cos(radians(longitude))"
        ).alias("x"),
        expr(
            f"{EARTH_RADIUS_KM} * cos(radians(latitude)) * sin(radians(longitude))"
        ).alias("y"),
        expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))").alias("z"),
    ]


def arc_km(*offsets: str) -> Column:
    """Return the great-circle distance between two points, given their per-axis offsets as SQL expressions."""
    chord = f"sqrt({' + '.join(f'({offset}) * ({offset})' for offset in offsets)})"
    diameter = 2 * EARTH_RADIUS_KM
    return expr(f"{diameter} * asin(least({chord} / {diameter}, 1D))")


def distance_km(left_prefix: str = "", right_prefix: str = "other_") -> Column:
    """Return the great-circle distance between two positions identified by their column prefixes."""
    return arc_km(*(f"{left_prefix}{axis} - {right_prefix}{axis}" for axis in AXES))


def pairwise_distances_km(
    left_points: np.ndarray, right_points: np.ndarray
) -> np.ndarray:
    """Compute the pairwise ``distance_km`` matrix in NumPy, for use inside tasks. Inputs have one row per axis."""
    chords = np.sqrt(
        sum(
            np.subtract.outer(left, right) ** 2
            for left, right in zip(left_points, right_points)
        )
    )
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * np.arcsin(np.minimum(chords / diameter, 1))
