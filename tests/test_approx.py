"""Sketch answers stay within their stated bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from transitlake import jobs
from transitlake import schema as S
from transitlake.operators import approx, marts


@pytest.fixture(scope="module")
def silver(spark, medium):
    return jobs.silver(spark, medium).cache()


def _within(est, exact):
    if exact <= 10:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_vehicles_per_line_day(silver):
    est = approx.approx_vehicles_per_line_day(silver)
    exact = marts.speed_by_line_day(silver)
    keys = [S.LINE, S.LINE_NAME, S.FIX_DAY]
    j = est.alias("e").join(exact.alias("x"), [
        F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys])
    rows = j.select("e.total_veiculos_aprox", "x.total_veiculos", "e.total_registros",
                    F.col("x.total_registros").alias("n")).collect()
    assert len(rows) == exact.count() == est.count()
    assert all(_within(r[0], r[1]) and r[2] == r[3] for r in rows)


def test_vehicles_by_zone_day(silver):
    est = approx.approx_vehicles_by_zone_day(silver)
    exact = marts.zone_day_speed(silver)
    rows = est.join(exact, ["zone_lat", "zone_lon", S.FIX_DAY]).select(
        "veiculos_aprox", "total_veiculos").collect()
    assert len(rows) == exact.count()
    assert all(_within(a, b) for a, b in rows)


def test_quantiles_fall_in_the_allowed_rank_range(silver):
    q = {(r[0], r[1]): (r[2], r[3], r[4]) for r in
         approx.approx_speed_quantiles_by_zone(silver).collect()}
    speeds = (marts.fix_grid_cell(silver).join(silver.select(S.VEHICLE, S.FIX_TIME, S.SPEED),
                                              [S.VEHICLE, S.FIX_TIME])
              .groupBy("zone_lat", "zone_lon").agg(F.sort_array(F.collect_list(S.SPEED))))
    for lat, lon, values in speeds.collect():
        n, p50, p85 = q[(lat, lon)]
        assert n == len(values)
        e = max(1, math.ceil(0.01 * n))
        for quant, got in ((0.5, p50), (0.85, p85)):
            rank = math.ceil(quant * n)
            lo, hi = rank - e, rank + e
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and ranks[0] <= hi and ranks[-1] >= lo, (lat, lon, quant)
