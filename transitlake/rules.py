"""Thresholds of the quality rules and the map grid, with the feed's defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Parameters shared by the Silver rules and the Gold grid.

    The city box is closed: a coordinate equal to an edge is inside.  The
    speed limit is inclusive and has no lower bound.
    """

    lat_min: float = -20.05
    lat_max: float = -19.75
    lon_min: float = -44.05
    lon_max: float = -43.85
    max_speed: float = 100.0
    grid_size: float = 0.01
    time_format: str = "yyyy-MM-dd HH:mm:ss"


DEFAULT_RULES = Rules()
