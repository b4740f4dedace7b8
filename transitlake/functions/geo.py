"""Map grid and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for leg lengths.
EARTH_RADIUS_M = 6371008.8


def cell_index(coord: Column | str, size: float = 0.01) -> Column:
    """Integer index of the grid cell: ``floor(coord / size)`` in double arithmetic.

    Grouping by the integer keeps cell membership exact while the label is
    rounded separately; a coordinate of exactly -19.92 lands in cell -19.93
    because -19.92 / 0.01 is slightly below -1992 in binary.
    """
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(c.cast("double") / F.lit(float(size)))


def cell_label(index: Column | str, size: float = 0.01) -> Column:
    """South-west corner of a cell in degrees, rounded to 6 decimals."""
    i = F.col(index) if isinstance(index, str) else index
    return F.round(i.cast("double") * F.lit(float(size)), 6)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding overshoot above 1 with CASE, not least(): least() skips
    # NULLs, which would turn a missing point into half the Earth's circumference.
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_m) * F.asin(clamped)
