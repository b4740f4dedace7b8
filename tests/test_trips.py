"""Vehicle-day sequences on hand-made Silver rows.  The fixes are made up for the test."""

import datetime as dt

import pytest

from transitlake import schema as S
from transitlake.operators import quality, trips
from transitlake.operators.conform import conform_schema

from helpers import bronze_rows
from landed import ROWS


def _fix(veh, ts, lat, lon, speed, line):
    t = dt.datetime(2025, 7, 1, 9, 0, 0)
    return (0, veh, ts, lat, lon, speed, "0", line, f"Line {line}", t, t.date())


FIXES = [
    _fix("A", "2025-07-01 08:00:00", "-19.9000", "-43.9", "0", "L1"),
    _fix("A", "2025-07-01 08:01:00", "-19.9090", "-43.9", "0", "L1"),
    _fix("A", "2025-07-01 08:02:00", "-19.9180", "-43.9", "30", "L2"),
    _fix("A", "2025-07-01 08:20:00", "-19.9270", "-43.9", "0", "L2"),
    _fix("A", "2025-07-01 08:21:00", "-19.9270", "-43.9", "0", "L2"),
    _fix("A", "2025-07-01 08:22:00", "-19.8000", "-43.9", "0", "L2"),
    _fix("B", "2025-07-01 10:00:00", "-19.9000", "-43.9", "10", "L1"),
]


@pytest.fixture(scope="module")
def silver(spark):
    rows = [(i + 1, *r[1:]) for i, r in enumerate(FIXES)]
    return quality.silver_from_typed(conform_schema(bronze_rows(spark, rows)))


def test_line_day_distance_skips_switching_legs(silver):
    got = {r[S.LINE]: (r["distance_m"], r["legs"], r["total_veiculos"])
           for r in trips.line_day_distance(silver).collect()}
    # 0.009 degrees of latitude is 1,000.8 m on the mean-radius sphere.
    assert got == {"L1": (1001, 1, 1), "L2": (1001 + 0 + 14122, 3, 1)}


def test_vehicle_distance_sums_all_legs(silver):
    got = {r[S.VEHICLE]: r["distance_m"] for r in trips.vehicle_distance(silver).collect()}
    assert got == {"A": 1001 * 3 + 14122, "B": 0}


def test_gaps_dwells_and_jumps(silver):
    gaps = [(r["gap_start"].minute, r["gap_s"]) for r in trips.gps_gaps(silver).collect()]
    assert gaps == [(2, 1080)]
    dwells = sorted((r["dwell_start"].minute, r["fixes"], r["dwell_s"])
                    for r in trips.dwell_periods(silver).collect())
    assert dwells == [(0, 2, 60), (20, 3, 120)]
    jumps = [(r["fix"].minute, r["leg_m"], r["implied_kmh"])
             for r in trips.implied_speed_jumps(silver).collect()]
    assert jumps == [(22, 14122, 847.3)]


def test_exact_copies_get_one_silver_status(spark):
    typed = conform_schema(bronze_rows(spark, ROWS))
    statuses = [(r[S.RECORD_ID], r[S.STATUS]) for r in quality.classify_status(typed).collect()]
    for rid in (16, 17):
        assert sorted(s for i, s in statuses if i == rid) == ["silver", "superseded"]
    counts = {}
    for _, s in statuses:
        counts[s] = counts.get(s, 0) + 1
    assert counts == dict(quality.funnel_rows(spark, typed).filter("rows > 0").collect())


def test_vehicle_day_report_distance_and_span(silver):
    got = {r[S.VEHICLE]: (r["distance_m"], r["horas_ativas"], r["span_s"], r["total_registros"])
           for r in trips.vehicle_day_report(silver).collect()}
    assert got == {"A": (1001 * 3 + 14122, 1, 1320, 6), "B": (0, 1, 0, 1)}


def test_stale_vehicles_are_older_than_the_limit_at_the_last_landing(spark, silver):
    landed = bronze_rows(spark, FIXES)
    row, = trips.stale_vehicles(silver, landed).collect()
    assert tuple(row) == ("A", dt.datetime(2025, 7, 1, 8, 22), "L2", -19.8, -43.9, 2280)
    assert trips.stale_vehicles(silver, landed, minutes=38).count() == 0
