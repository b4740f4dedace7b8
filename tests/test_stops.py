"""Stops, trips, detours and feed gaps on a few rows made up for the test, with literal results."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import changes, journeys, stops
from transitlake.operators.conform import conform_schema

from helpers import bronze_rows
from landed import ROWS

CALLS = ("call_id long, schedule_id long, stop_seq int, stop_id string, stop_lat double, stop_lon double, "
         "planned_time timestamp")
PLAN = "schedule_id long, id_veiculo string, id_linha string, data_posicao string, scheduled_start timestamp"
LAT, LON = -19.9, -43.95


def at(text):
    return dt.datetime.fromisoformat(f"2025-05-{text}")


def fixes(spark, rows):
    """Silver of ``vehicle, time, metres north of the stop, line``."""
    full = [(i, v, at(t), LAT + north / 111_195, LON, 10.0, 0.0, line, None, at("20 00:00"), f"2025-05-{t[:2]}")
            for i, (v, t, north, line) in enumerate(rows)]
    return spark.createDataFrame(full, S.SILVER_SCHEMA)


def _arrivals(spark, rows, calls):
    plan = spark.createDataFrame([(1, "A", "L", "2025-05-01", at("01 23:50")), (2, "B", "L", "2025-05-01", None)], PLAN)
    return plan, stops.stop_arrivals(spark.createDataFrame(calls, CALLS), plan, fixes(spark, rows))


def test_arrival_ends_with_the_first_fix_elsewhere(spark):
    rows = [("A", "01 23:58:00", 900, "L"), ("A", "01 23:59:30", 100, "L"), ("A", "02 00:01:00", -140, "L"),
            ("A", "02 00:02:00", 160, "L"), ("A", "02 00:03:00", 10, "L"), ("B", "01 23:59:59", 0, "L")]
    calls = [(10, 1, 1, "s", LAT, LON, at("02 00:00")), (11, 1, 2, "s", None, LON, at("02 00:00")),
             (12, 1, 3, "s", float("nan"), LON, at("02 00:00")), (13, 1, 4, "s", LAT, LON, None),
             (14, 1, 5, "s", LAT, LON, at("02 00:33:00.5")), (15, 9, 1, "s", LAT, LON, at("02 00:00"))]
    plan, found = _arrivals(spark, rows, calls)
    got = {r["call_id"]: tuple(r)[6:] for r in found.collect()}
    none = (None,) * 4
    assert got == {10: (at("01 23:59:30"), at("02 00:01"), 90, -30), 11: none, 12: none, 13: none, 14: none}
    trips = {r["schedule_id"]: tuple(r)[4:] for r in stops.trip_completion(plan, found).collect()}
    assert trips == {1: (5, 1, 0.2, False, None), 2: (0, 0, None, None, None)}


def test_headways_follow_the_order_driven(spark):
    calls = [(1, 1, 1, "s", LAT, LON, at("01 10:10")), (2, 2, 1, "s", LAT, LON, at("01 10:00"))]
    plan, found = _arrivals(spark, [("A", "01 10:05", 0, "L"), ("B", "01 10:08", 0, "L")], calls)
    assert [tuple(r)[3:] for r in stops.line_headways(plan, found).collect()] == [("B", "A", 180, None)]


def test_distance_to_the_way_is_that_to_its_nearest_leg(spark):
    plan = spark.createDataFrame([(1, "A", "L", "2025-05-01", None)], PLAN)
    calls = [(1, 1, 1, "s", LAT, LON, at("01 10:00")), (2, 1, 2, "s", None, None, None),
             (3, 1, 3, "s", LAT + 1000 / 111_195, LON, at("01 12:30")), (4, 1, 4, "s", LAT, LON, at("01 11:00"))]
    rows = [("A", "01 10:00", -299, None), ("A", "01 11:00", 500, None), ("A", "01 12:30", 1301, None),
            ("A", "01 12:31", 5000, None), ("B", "01 11:00", 5000, None)]
    far = stops.off_route_fixes(spark.createDataFrame(calls, CALLS), plan, fixes(spark, rows)).collect()
    assert [(r[S.FIX_TIME], round(r["distance_m"], 3)) for r in far] == [(at("01 12:30"), 301.0)]


def test_distance_to_the_way_keeps_its_last_digits(spark):
    plan = spark.createDataFrame([(1, "A", "L", "2025-05-01", None)], PLAN)
    calls = [(1, 1, 1, "s", LAT - 0.01, LON, at("01 10:00")), (2, 1, 2, "s", LAT, LON, at("01 11:00"))]
    near = fixes(spark, [("A", f"01 10:{i}", 301 + 7.3 * i, None) for i in range(10, 40)])
    far = stops.off_route_fixes(spark.createDataFrame(calls, CALLS), plan, near).collect()
    exact = [float((Fraction(r[S.LAT]) - Fraction(LAT)) * 111_195) for r in far]
    assert len(far) == 30 and max(abs(r["distance_m"] - e) for r, e in zip(far, exact)) < 1e-11


def test_trips_are_stitched_across_midnight(spark):
    rows = [("A", "01 23:40", 0, "X"), ("A", "01 23:55", 100, None), ("A", "02 00:10", 200, None),
            ("A", "02 00:20", 300, "X"), ("A", "02 00:30", 400, "Y"), ("A", "02 00:40", 400, None),
            ("A", "02 23:50", 400, None), ("A", "03 00:05", 500, "Z"), ("A", "03 00:35:01", 500, None),
            ("B", "01 23:50", 0, "X"), ("B", "02 00:05", 0, None), ("B", "02 00:15", 0, "Y")]
    got = sorted(tuple(r) for r in journeys.vehicle_trips(fixes(spark, rows)).collect())
    assert got == [
        ("A", at("01 23:40"), at("02 00:20"), "X", 4, 300), ("A", at("02 00:30"), at("02 00:40"), "Y", 2, 0),
        ("A", at("02 23:50"), at("03 00:05"), "Z", 2, 100), ("A", at("03 00:35:01"), at("03 00:35:01"), None, 1, 0),
        ("B", at("01 23:50"), at("02 00:05"), "X", 2, 0), ("B", at("02 00:15"), at("02 00:15"), "Y", 1, 0)]


def test_changes_put_into_the_old_silver_give_the_new(spark):
    from transitlake.operators.quality import silver_from_typed

    typed = conform_schema(bronze_rows(spark, ROWS))
    for since, until in (("2025-05-01", "2025-05-03"), ("2025-05-02", "2025-05-03"), ("2025-04-01", "2025-05-02")):
        def keyed(df):
            return {(r[S.VEHICLE], r[S.FIX_TIME]): r[S.RECORD_ID] for r in df.collect()}

        old, new = (keyed(silver_from_typed(typed.where(F.col(S.INGEST_DATE) <= F.lit(d)))) for d in (since, until))
        feed = changes.silver_change_feed(typed, since, until)
        assert {k: v for k, v in new.items() if old.get(k) != v} == keyed(feed)
        assert old | keyed(feed) == new
