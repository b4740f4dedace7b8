"""Sketch-based estimates for very large histories.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): they hold
exact coupon lists while a group is small and switch to a fixed-size sketch
as it grows, so many small groups stay cheap and large ones stay bounded.
The sketches are mergeable, so per-day results can be rolled up later.
Quantiles use Spark's Greenwald-Khanna summary through ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators.marts import _labels, with_cell_index, _ILAT, _ILON
from transitlake.rules import DEFAULT_RULES, Rules

# log2 of the sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14
# Rank error of the quantile summary is about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: str, lg_k: int = HLL_LG_K):
    """Estimated distinct non-NULL values of a string column.

    The sketch library skips empty strings, which are valid distinct ids
    here, so every value is prefixed before sketching (NULL stays NULL).
    """
    keyed = F.concat(F.lit("k:"), F.col(c))
    return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)).cast("bigint")


def approx_vehicles_per_line_day(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per line id, name and day: exact fixes and estimated distinct vehicles."""
    return silver.groupBy(S.LINE, S.LINE_NAME, S.FIX_DAY).agg(
        F.count(F.lit(1)).alias("total_registros"),
        approx_distinct(S.VEHICLE, lg_k).alias("total_veiculos_aprox"),
    )


def approx_vehicles_by_zone_day(silver: DataFrame, lg_k: int = HLL_LG_K,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell and day: exact fixes and estimated distinct vehicles."""
    return (
        with_cell_index(silver, rules)
        .groupBy(_ILAT, _ILON, S.FIX_DAY)
        .agg(F.count(F.lit(1)).alias("total_registros"),
             approx_distinct(S.VEHICLE, lg_k).alias("veiculos_aprox"))
        .select(*_labels(rules), S.FIX_DAY, "total_registros", "veiculos_aprox")
    )


def approx_speed_quantiles_by_zone(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell: exact fixes and approximate median and 85th-percentile speed."""
    return (
        with_cell_index(silver, rules)
        .groupBy(_ILAT, _ILON)
        .agg(
            F.count(F.lit(1)).alias("total_registros"),
            F.percentile_approx(S.SPEED, [0.5, 0.85], accuracy).alias("__q"),
        )
        .select(*_labels(rules), "total_registros", F.col("__q")[0].alias("p50"),
                F.col("__q")[1].alias("p85"))
    )
