"""What buses did at their planned stops: arrivals, completed trips, headways, detours.

Fixes meet stop calls and trips by vehicle and time slot, so that even a vehicle with a large
share of all fixes is spread over its slots, and no call meets fixes of other hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import haversine_m
from transitlake.functions.measures import share
from transitlake.operators.quality import SILVER_WITH

_SECOND = 1_000_000
#: Metres per degree on the plane on which distances to a planned way are taken.
_DEGREE_M = 111_195
_PLANE_LAT = 19.9
_PLANE_ORIGIN = (-20, -44)


def _micros(time: Column | str) -> Column:
    return F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))


def _whole_seconds(later: Column, earlier: Column) -> Column:
    """Seconds between two times, rounded down."""
    return F.floor((_micros(later) - _micros(earlier)) / _SECOND).cast("bigint")


def _known(lat: str, lon: str) -> Column:
    """True where both coordinates are numbers."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def _fixes_by_slot(silver: DataFrame, slot_s: int) -> DataFrame:
    return silver.select(S.VEHICLE, S.FIX_TIME, S.LAT, S.LON,
                         F.floor(_micros(S.FIX_TIME) / (slot_s * _SECOND)).alias("slot"))


def _slots(first: Column, last: Column, slot_s: int) -> Column:
    """One row per time slot from one moment to another."""
    width = slot_s * _SECOND
    return F.explode(F.sequence(F.floor(first / width), F.floor(last / width)))


def stop_arrivals(calls: DataFrame, schedule: DataFrame, silver: DataFrame, radius_m: float = 150,
                  window_min: int = 30) -> DataFrame:
    """When each planned call's bus reached and left the stop.

    A fix is at the stop within ``radius_m`` of it and ``window_min`` of the planned time. The bus
    arrives with the first such fix, and leaves with the last before a fix elsewhere. A call meets
    at most one fix a second of its window, so its list of fixes stays short.
    """
    planned = (calls.withColumn("planned_time", F.col("planned_time").cast("timestamp"))
               .join(schedule.select("schedule_id", S.VEHICLE), "schedule_id"))
    reach, slot_s = window_min * 60 * _SECOND, window_min * 120
    due = _micros("planned_time")
    asked = planned.where(_known("stop_lat", "stop_lon") & F.col("planned_time").isNotNull()).select(
        "call_id", S.VEHICLE, "stop_lat", "stop_lon", due.alias("due"),
        _slots(due - reach, due + reach, slot_s).alias("slot"))
    near = haversine_m(F.col("stop_lat"), F.col("stop_lon"), F.col(S.LAT), F.col(S.LON)) <= radius_m
    met = (asked.join(_fixes_by_slot(silver, slot_s), [S.VEHICLE, "slot"])
           .where(F.abs(_micros(S.FIX_TIME) - F.col("due")) <= reach)
           .select("call_id", F.col(S.FIX_TIME).alias("t"), near.alias("here")))
    here = F.min(F.when(F.col("here"), F.col("t")))
    seen = met.groupBy("call_id").agg(here.alias("arrival"), F.collect_list(F.struct("t", "here")).alias("seen"))
    left = F.array_min(F.transform(
        F.filter("seen", lambda x: ~x["here"] & (x["t"] > F.col("arrival"))), lambda x: x["t"]))
    stood = F.filter("seen", lambda x: x["here"] & (F.col("left").isNull() | (x["t"] < F.col("left"))))
    visits = seen.where("arrival IS NOT NULL").withColumn("left", left).select(
        "call_id", "arrival", F.array_max(F.transform(stood, lambda x: x["t"])).alias("departure"))
    return planned.join(visits, "call_id", "left").select(
        "call_id", "schedule_id", "stop_seq", "stop_id", S.VEHICLE, "planned_time", "arrival", "departure",
        _whole_seconds(F.col("departure"), F.col("arrival")).alias("dwell_s"),
        _whole_seconds(F.col("arrival"), F.col("planned_time")).alias("delay_s"))


def trip_completion(schedule: DataFrame, arrivals: DataFrame) -> DataFrame:
    """How many of its stops each planned trip served, and whether it reached the last one."""
    at_stop = arrivals.groupBy("schedule_id", "stop_seq").agg(
        F.count(F.lit(1)).alias("planned"), F.count("arrival").alias("served"), F.min("delay_s").alias("delay_s"))
    end = F.max_by(F.struct((F.col("served") > 0).alias("reached"), "delay_s"), "stop_seq")
    trips = at_stop.groupBy("schedule_id").agg(
        F.sum("planned").alias("planned_stops"), F.sum("served").alias("served_stops"), end.alias("end"))
    return schedule.join(trips, "schedule_id", "left").select(
        "schedule_id", S.VEHICLE, S.LINE, S.FIX_DAY,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("planned_stops", "served_stops")],
        F.when(F.col("planned_stops") > 0, share(F.col("served_stops"), F.col("planned_stops")))
        .alias("share_served"),
        F.col("end.reached").alias("reached_end"), F.col("end.delay_s").alias("end_delay_s"))


def line_headways(schedule: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Seconds between successive buses of a line on a day, as driven and as planned."""
    began = arrivals.groupBy("schedule_id").agg(F.min("arrival").alias("departure_time"))
    trips = (schedule.where(F.col(S.LINE).isNotNull()).join(began.where("departure_time IS NOT NULL"), "schedule_id")
             .groupBy(S.LINE, S.FIX_DAY, S.VEHICLE, "departure_time")
             .agg(F.min("scheduled_start").alias("start")))
    order = Window.partitionBy(S.LINE, S.FIX_DAY).orderBy("departure_time", S.VEHICLE)
    before = {c: F.lag(c).over(order) for c in (S.VEHICLE, "departure_time", "start")}
    return trips.select(
        S.LINE, S.FIX_DAY, "departure_time", S.VEHICLE, before[S.VEHICLE].alias("previous_vehicle"),
        _whole_seconds(F.col("departure_time"), before["departure_time"]).alias("headway_s"),
        _whole_seconds(F.col("start"), before["start"]).alias("planned_headway_s"),
    ).where("previous_vehicle IS NOT NULL")


def _plane(lat: str, lon: str) -> tuple[Column, Column]:
    """Metres east and north of a point near the city, so that distances lose no digits to large numbers."""
    east, north = F.col(lon) - _PLANE_ORIGIN[1], F.col(lat) - _PLANE_ORIGIN[0]
    return F.lit(_DEGREE_M) * F.cos(F.radians(F.lit(_PLANE_LAT))) * east, F.lit(_DEGREE_M) * north


def _to_way(x: Column, y: Column, way: str) -> Column:
    """Distance from a point to the nearest point of any straight leg of a way.

    The place along each leg is found first and then used for both axes, not worked out twice.
    """
    def place(leg: Column) -> Column:
        along = F.when(leg["square"] > 0, ((x - leg["x"]) * leg["dx"] + (y - leg["y"]) * leg["dy"]) / leg["square"])
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
        return F.struct(leg.alias("leg"), part.alias("part"))

    def square(at: Column) -> Column:
        east = x - at["leg"]["x"] - at["part"] * at["leg"]["dx"]
        north = y - at["leg"]["y"] - at["part"] * at["leg"]["dy"]
        return F.pow(east, F.lit(2.0)) + F.pow(north, F.lit(2.0))

    return F.sqrt(F.array_min(F.transform(F.transform(way, place), square)))


def off_route_fixes(calls: DataFrame, schedule: DataFrame, silver: DataFrame, limit_m: float = 300,
                    slot_min: int = 60) -> DataFrame:
    """Fixes more than ``limit_m`` from the planned way of a trip that the bus was on.

    The way joins the trip's stops by straight legs; a fix belongs to every trip of its vehicle
    that is planned to be under way at its time.
    """
    order = Window.partitionBy("schedule_id").orderBy("stop_seq", "call_id")
    x, y = _plane("stop_lat", "stop_lon")
    legs = calls.where(_known("stop_lat", "stop_lon")).select(
        "schedule_id", x.alias("x"), y.alias("y"), (F.lead(x).over(order) - x).alias("dx"),
        (F.lead(y).over(order) - y).alias("dy")).where("dx IS NOT NULL")
    ways = legs.groupBy("schedule_id").agg(
        F.collect_list(F.struct("x", "y", "dx", "dy", F.expr("dx * dx + dy * dy").alias("square"))).alias("way"))
    spans = calls.groupBy("schedule_id").agg(F.min("planned_time").alias("first"), F.max("planned_time").alias("last"))
    trips = (schedule.select("schedule_id", S.VEHICLE).distinct().join(spans.where("first IS NOT NULL"), "schedule_id")
             .join(ways, "schedule_id")
             .select("*", _slots(_micros("first"), _micros("last"), slot_min * 60).alias("slot")))
    px, py = _plane(S.LAT, S.LON)
    far = _to_way(F.col("px"), F.col("py"), "way")
    return (_fixes_by_slot(silver, slot_min * 60).withColumns({"px": px, "py": py})
            .join(trips, [S.VEHICLE, "slot"]).where(F.col(S.FIX_TIME).between(F.col("first"), F.col("last")))
            .select("schedule_id", S.VEHICLE, S.FIX_TIME, S.LAT, S.LON, far.alias("distance_m"))
            .where(F.col("distance_m") > limit_m))


# Check SQL (DuckDB dialect): the expected result over the landed tables, built on Silver.

_ARRIVALS_WITH = SILVER_WITH + """, calls AS (
  SELECT c.*, s.id_veiculo FROM trip_stops c JOIN trip_schedule s USING (schedule_id)),
met AS (
  SELECT c.call_id, f.timestamp_posicao AS t,
    2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(f.latitude - c.stop_lat) / 2), 2)
      + cos(radians(c.stop_lat)) * cos(radians(f.latitude))
        * pow(sin(radians(f.longitude - c.stop_lon) / 2), 2)))) <= 150 AS here
  FROM calls c JOIN silver f ON f.id_veiculo = c.id_veiculo
    AND f.timestamp_posicao BETWEEN c.planned_time - INTERVAL 30 MINUTE AND c.planned_time + INTERVAL 30 MINUTE
  WHERE NOT isnan(c.stop_lat) AND NOT isnan(c.stop_lon)),
came AS (SELECT call_id, min(t) AS arrival FROM met WHERE here GROUP BY call_id),
went AS (
  SELECT m.call_id, min(m.t) AS away FROM met m JOIN came USING (call_id)
  WHERE NOT here AND m.t > arrival GROUP BY m.call_id),
visits AS (
  SELECT m.call_id, any_value(arrival) AS arrival, max(m.t) AS departure
  FROM met m JOIN came USING (call_id) LEFT JOIN went USING (call_id)
  WHERE here AND (away IS NULL OR m.t < away) GROUP BY m.call_id),
arrivals AS (
  SELECT c.call_id, schedule_id, stop_seq, stop_id, id_veiculo, planned_time, arrival, departure,
    CAST(floor((epoch_us(departure) - epoch_us(arrival)) / 1e6) AS BIGINT) AS dwell_s,
    CAST(floor((epoch_us(arrival) - epoch_us(planned_time)) / 1e6) AS BIGINT) AS delay_s
  FROM calls c LEFT JOIN visits USING (call_id))
"""

STOP_ARRIVALS_SQL = _ARRIVALS_WITH + "SELECT * FROM arrivals"

TRIP_COMPLETION_SQL = _ARRIVALS_WITH + """, ends AS (
  SELECT schedule_id, count(arrival) > 0 AS reached, min(delay_s) AS delay_s FROM arrivals a
  WHERE stop_seq = (SELECT max(stop_seq) FROM arrivals b WHERE b.schedule_id = a.schedule_id)
  GROUP BY schedule_id),
counts AS (SELECT schedule_id, count(*) AS n, count(arrival) AS served FROM arrivals GROUP BY schedule_id)
SELECT schedule_id, id_veiculo, id_linha, data_posicao, coalesce(n, 0) AS planned_stops,
  coalesce(served, 0) AS served_stops, CAST((served * 20000 + n) // (2 * n) AS DOUBLE) / 10000 AS share_served,
  reached AS reached_end, e.delay_s AS end_delay_s
FROM trip_schedule LEFT JOIN counts USING (schedule_id) LEFT JOIN ends e USING (schedule_id)"""

LINE_HEADWAYS_SQL = _ARRIVALS_WITH + """, began AS (
  SELECT schedule_id, min(arrival) AS departure_time FROM arrivals GROUP BY schedule_id),
trips AS (
  SELECT id_linha, data_posicao, id_veiculo, departure_time, min(scheduled_start) AS start
  FROM trip_schedule JOIN began USING (schedule_id)
  WHERE departure_time IS NOT NULL AND id_linha IS NOT NULL GROUP BY ALL),
ordered AS (
  SELECT *, lag(id_veiculo) OVER w AS previous_vehicle, lag(departure_time) OVER w AS t0, lag(start) OVER w AS s0
  FROM trips WINDOW w AS (PARTITION BY id_linha, data_posicao ORDER BY departure_time, id_veiculo))
SELECT id_linha, data_posicao, departure_time, id_veiculo, previous_vehicle,
  CAST(floor((epoch_us(departure_time) - epoch_us(t0)) / 1e6) AS BIGINT) AS headway_s,
  CAST(floor((epoch_us(start) - epoch_us(s0)) / 1e6) AS BIGINT) AS planned_headway_s
FROM ordered WHERE previous_vehicle IS NOT NULL"""

OFF_ROUTE_FIXES_SQL = SILVER_WITH + """, places AS (
  SELECT schedule_id, stop_seq, call_id, 111195 * (stop_lat + 20) AS y,
    111195 * cos(radians(19.9)) * (stop_lon + 44) AS x
  FROM trip_stops WHERE NOT isnan(stop_lat) AND NOT isnan(stop_lon)),
legs AS (
  SELECT schedule_id, x, y, lead(x) OVER w - x AS dx, lead(y) OVER w - y AS dy
  FROM places WINDOW w AS (PARTITION BY schedule_id ORDER BY stop_seq, call_id)),
spans AS (
  SELECT schedule_id, min(planned_time) AS t1, max(planned_time) AS t2 FROM trip_stops GROUP BY schedule_id),
fixes AS (
  SELECT schedule_id, f.*, 111195 * (latitude + 20) AS py, 111195 * cos(radians(19.9)) * (longitude + 44) AS px
  FROM trip_schedule s JOIN spans USING (schedule_id) JOIN silver f ON f.id_veiculo = s.id_veiculo
    AND f.timestamp_posicao BETWEEN t1 AND t2),
along AS (
  SELECT f.*, x, y, dx, dy, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0, least(1,
    ((px - x) * dx + (py - y) * dy) / (dx * dx + dy * dy))) ELSE 0 END AS part
  FROM fixes f JOIN legs USING (schedule_id) WHERE dx IS NOT NULL)
SELECT schedule_id, id_veiculo, timestamp_posicao, latitude, longitude,
  min(sqrt(pow(px - x - part * dx, 2) + pow(py - y - part * dy, 2))) AS distance_m
FROM along GROUP BY ALL HAVING distance_m > 300"""
