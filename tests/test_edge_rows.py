"""Fifteen hand-made landed rows covering every rule edge, with literal results.

The vehicles, lines and times are made up for the test.
"""

import datetime as dt

import pytest

from transitlake import schema as S
from transitlake.operators import marts, quality
from transitlake.operators.conform import conform_schema

from helpers import bronze_rows


def _row(rid, veh, ts, lat, lon, speed, line, ingest):
    t = dt.datetime.fromisoformat(ingest)
    name = None if line is None else f"Line {line}"
    return (rid, veh, ts, lat, lon, speed, "0", line, name, t, t.date())


EDGE_ROWS = [
    _row(1, "A", "2024-01-01 08:00:00", "-19.915", "-43.935", "10", "L1", "2024-01-01 09:00:00"),
    _row(2, "A", "2024-01-01 08:00:00", "-19.915", "-43.935", "20", "L1", "2024-01-01 10:00:00"),
    _row(3, "A", "2024-01-01 08:00:00", "-19.915", "-43.935", "150", "L1", "2024-01-01 11:00:00"),
    _row(4, "A", "2024-01-01 23:59:59", "-19.915", "-43.935", "100", "L2", "2024-01-02 01:00:00"),
    _row(5, "A", "2024-01-02 00:00:00", "-20.05", "-44.05", "0", "L1", "2024-01-02 01:00:00"),
    _row(6, "B", "2024-01-01 08:00:00", "-19.75", "-43.85", "-5", None, "2024-01-01 09:00:00"),
    _row(7, "B", "2024-01-01 08:01:00", "-19.7499", "-43.9", "150", "L1", "2024-01-01 09:00:00"),
    _row(8, "B", "2024-01-01 08:02:00", "NaN", "-43.9", "30", "L1", "2024-01-01 09:00:00"),
    _row(9, "B", "2024-01-01 08:03:00", "-19.9", "-43.9", None, "L1", "2024-01-01 09:00:00"),
    _row(10, "B", "2024-01-01 08:04:00", "-19.9", "-43.9", "NaN", "L1", "2024-01-01 09:00:00"),
    _row(11, None, "2024-01-01 08:05:00", "-19.9", "-43.9", "30", "L1", "2024-01-01 09:00:00"),
    _row(12, "B", "2024-01-01T08:06:00", "-19.9", "-43.9", "30", "L1", "2024-01-01 09:00:00"),
    _row(13, "B", "2024-01-01 08:07:00", None, "-43.9", "30", "L1", "2024-01-01 09:00:00"),
    _row(14, "C", "2024-01-01 08:00:00", "-19.92", "-43.935", "30", "L1", "2024-01-01 09:00:00"),
    _row(15, "C", "2024-01-01 08:00:00", "-19.92", "-43.935", "40", "L1", "2024-01-01 09:00:00"),
]

EXPECTED_STATUS = {
    1: "superseded", 2: "silver", 3: "speed_outlier", 4: "silver", 5: "silver", 6: "silver",
    7: "off_grid", 8: "off_grid", 9: "missing_speed", 10: "speed_outlier", 11: "missing_field",
    12: "missing_field", 13: "missing_field", 14: "superseded", 15: "silver",
}


@pytest.fixture(scope="module")
def typed(spark):
    return conform_schema(bronze_rows(spark, EDGE_ROWS))


@pytest.fixture(scope="module")
def silver(typed):
    return quality.silver_from_typed(typed)


def test_statuses(typed):
    got = {r[S.RECORD_ID]: r[S.STATUS] for r in quality.classify_status(typed).collect()}
    assert got == EXPECTED_STATUS


def test_funnel_counts_every_status(spark, typed):
    got = dict(quality.funnel_rows(spark, typed).collect())
    assert got == {"missing_field": 3, "off_grid": 2, "speed_outlier": 2, "missing_speed": 1,
                   "superseded": 2, "silver": 5}


def test_rule_branches_split_complete_rows(typed):
    complete = quality.require_fields(typed)
    inside = quality.geofence_inside(complete)
    outside = quality.geofence_outside(complete)
    assert complete.count() == inside.count() + outside.count() == 12
    def ids(df):
        return sorted(r[0] for r in df.select(S.RECORD_ID).collect())
    assert ids(outside) == [7, 8]
    assert ids(quality.speed_outliers(inside)) == [3, 10]
    assert ids(quality.speed_valid(inside)) == [1, 2, 4, 5, 6, 14, 15]


def test_silver_rows(silver):
    assert sorted(r[0] for r in silver.select(S.RECORD_ID).collect()) == [2, 4, 5, 6, 15]


def test_speed_by_zone(silver):
    got = sorted(tuple(r) for r in marts.speed_by_zone(silver).collect())
    assert got == [(-20.05, -44.05, 0.0, 0.0, 0.0, 1), (-19.93, -43.94, 40.0, 40.0, 40.0, 1),
                   (-19.92, -43.94, 60.0, 100.0, 20.0, 2), (-19.75, -43.85, -5.0, -5.0, -5.0, 1)]


def test_speed_by_line_day(silver):
    got = sorted(marts.speed_by_line_day(silver).collect(), key=lambda r: (r[0] or "", r[2]))
    assert [tuple(r) for r in got] == [
        (None, None, "2024-01-01", -5.0, 1, 1), ("L1", "Line L1", "2024-01-01", 30.0, 2, 2),
        ("L1", "Line L1", "2024-01-02", 0.0, 1, 1), ("L2", "Line L2", "2024-01-01", 100.0, 1, 1)]


def test_vehicle_daily_stats(silver):
    got = sorted(tuple(r) for r in marts.vehicle_daily_stats(silver).collect())
    assert got == [("A", "2024-01-01", 60.0, 2, 2, 100.0), ("A", "2024-01-02", 0.0, 1, 1, 0.0),
                   ("B", "2024-01-01", -5.0, 1, 0, -5.0), ("C", "2024-01-01", 40.0, 1, 1, 40.0)]
