"""Scalar and aggregate column expressions built from Spark built-ins."""

from transitlake.functions.geo import cell_index, cell_label, haversine_m
from transitlake.functions.measures import exact_mean, round_half_away, share
from transitlake.functions.parsing import day_key, parse_fix_time, strict_double

__all__ = [
    "cell_index",
    "cell_label",
    "day_key",
    "exact_mean",
    "haversine_m",
    "parse_fix_time",
    "round_half_away",
    "share",
    "strict_double",
]
