"""Spark-native cleaning and analytics for bus GPS telemetry.

Raw feed pages land as text in Bronze, become one trusted row per fix in
Silver, and feed speed and activity tables (Gold) by map cell, line and
vehicle.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark built-ins; only the functions in :mod:`transitlake.plans` and
:mod:`transitlake.streaming` write tables.
"""

from transitlake.rules import Rules

__all__ = ["Rules"]
