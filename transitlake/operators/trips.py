"""Per vehicle-day sequences: legs, distance, gaps, jumps, dwells, activity.

All windows are partitioned by (vehicle, fix day).  Silver keys are unique on
(vehicle, whole-second fix time), so one vehicle-day holds at most 86,400
rows however large the fleet or history grows; the windows stay small and
the hot vehicle's rows spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import EARTH_RADIUS_M, cell_index, cell_label, haversine_m
from transitlake.functions.measures import exact_mean, round_half_away
from transitlake.operators.quality import SILVER_WITH, duck_mean
from transitlake.rules import DEFAULT_RULES, Rules

VEHICLE_DAY = (S.VEHICLE, S.FIX_DAY)


def _seq() -> Window:
    return Window.partitionBy(*VEHICLE_DAY).orderBy(S.FIX_TIME)


def _secs(ts: Column) -> Column:
    return F.unix_seconds(ts.cast("timestamp"))


def with_legs(silver: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Each fix with its previous fix of the same vehicle-day and the leg between.

    ``leg_m`` is the haversine length rounded half away from zero to whole
    metres; NULL on the first fix of a vehicle-day.
    """
    w = _seq()
    prev_lat, prev_lon = F.lag(S.LAT).over(w), F.lag(S.LON).over(w)
    return (
        silver.withColumn("prev_fix", F.lag(S.FIX_TIME).over(w))
        .withColumn(
            "leg_m",
            F.round(haversine_m(prev_lat, prev_lon, F.col(S.LAT), F.col(S.LON), radius_m), 0)
            .cast("bigint"),
        )
    )


def vehicle_distance(silver: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Metres driven per vehicle-day: the sum of its rounded legs (0 for one fix)."""
    return with_legs(silver, radius_m).groupBy(*VEHICLE_DAY).agg(
        F.coalesce(F.sum("leg_m"), F.lit(0)).cast("bigint").alias("distance_m"),
        F.count(F.lit(1)).alias("total_registros"),
    )


def active_hours(ts: Column | str) -> Column:
    """Aggregate: number of distinct clock hours, as a 24-bit mask popcount.

    A fixed-width OR keeps the aggregation hash-based and map-side combined,
    where a distinct count would need a second shuffle.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    bit = F.call_function("shiftleft", F.lit(1), F.hour(t))
    return F.bit_count(F.bit_or(bit)).cast("bigint")


def line_day_distance(silver: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Metres driven per line and fix day.

    A leg between consecutive fixes of a vehicle-day counts for a line when
    both fixes carry that line id, so a bus switching lines adds nothing to
    either for the switching leg.  The lag shares the leg window, and the
    line-day aggregation is combined map-side, so a busy line costs no more
    than a quiet one per row.
    """
    w = _seq()
    legs = with_legs(silver, radius_m).withColumn("__prev_line", F.lag(S.LINE).over(w))
    same = legs.filter(F.col("prev_fix").isNotNull() & (F.col(S.LINE) == F.col("__prev_line")))
    return same.groupBy(S.LINE, S.FIX_DAY).agg(
        F.sum("leg_m").cast("bigint").alias("distance_m"),
        F.count(F.lit(1)).alias("legs"),
        F.countDistinct(S.VEHICLE).alias("total_veiculos"),
    )


def vehicle_active_hours(silver: DataFrame) -> DataFrame:
    """Clock hours with at least one fix, per vehicle-day."""
    return silver.groupBy(*VEHICLE_DAY).agg(active_hours(S.FIX_TIME).alias("horas_ativas"))


def lead_time(silver: DataFrame) -> DataFrame:
    """Seconds from first to last fix per vehicle, line and fix day."""
    return (
        silver.groupBy(S.VEHICLE, S.LINE, S.FIX_DAY)
        .agg(F.min(S.FIX_TIME).alias("first_fix"), F.max(S.FIX_TIME).alias("last_fix"),
             F.count(F.lit(1)).alias("total_registros"))
        .select(S.VEHICLE, S.LINE, S.FIX_DAY, "first_fix", "last_fix",
                (_secs(F.col("last_fix")) - _secs(F.col("first_fix"))).alias("lead_time_s"),
                "total_registros")
    )


def gps_gaps(silver: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Consecutive fixes of a vehicle-day more than ``max_gap_s`` seconds apart."""
    w = _seq()
    g = silver.select(
        S.VEHICLE, S.FIX_DAY,
        F.lag(S.FIX_TIME).over(w).alias("gap_start"),
        F.col(S.FIX_TIME).alias("gap_end"),
    ).withColumn("gap_s", _secs(F.col("gap_end")) - _secs(F.col("gap_start")))
    return g.filter(F.col("gap_s") > max_gap_s)


def implied_speed_jumps(silver: DataFrame, limit_kmh: float = 120.0,
                        radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Legs whose length over elapsed time exceeds ``limit_kmh``.

    The implied speed is computed as a decimal (``leg_m * 36 / seconds`` in
    tenths of km/h), so the comparison and the rounding to one decimal are
    exact.
    """
    legs = with_legs(silver, radius_m).filter(F.col("prev_fix").isNotNull())
    secs = _secs(F.col(S.FIX_TIME)) - _secs(F.col("prev_fix"))
    tenths = F.col("leg_m").cast("decimal(30,0)") * F.lit(36) / secs.cast("decimal(20,0)")
    return (
        legs.withColumn("__tenths", tenths)
        .filter(F.col("__tenths") > F.lit(limit_kmh * 10).cast("decimal(30,6)"))
        .select(
            S.VEHICLE, S.FIX_DAY, "prev_fix", F.col(S.FIX_TIME).alias("fix"), "leg_m",
            (F.round(F.col("__tenths"), 0) / F.lit(10)).cast("double").alias("implied_kmh"),
        )
    )


def dwell_periods(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of two or more consecutive zero-speed fixes per vehicle-day.

    A run starts where a stopped fix follows a moving one (or opens the day);
    a running sum of starts numbers the runs, and one aggregation per run
    gives its span, length and the cell of its first fix.
    """
    w = _seq()
    stopped = F.col(S.SPEED) == 0
    flagged = silver.select(
        S.VEHICLE, S.FIX_DAY, S.FIX_TIME, S.LAT, S.LON, stopped.alias("__stop"),
        F.lag(stopped).over(w).alias("__prev_stop"),
    ).withColumn(
        "__start",
        (F.col("__stop") & ~F.coalesce(F.col("__prev_stop"), F.lit(False))).cast("int"),
    )
    runs = flagged.withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).filter(F.col("__stop"))
    first = F.min_by(F.struct(S.LAT, S.LON), F.col(S.FIX_TIME))
    agg = runs.groupBy(S.VEHICLE, S.FIX_DAY, "__run").agg(
        F.min(S.FIX_TIME).alias("dwell_start"),
        F.max(S.FIX_TIME).alias("dwell_end"),
        F.count(F.lit(1)).alias("fixes"),
        first.alias("__first"),
    )
    return agg.filter(F.col("fixes") >= 2).select(
        S.VEHICLE, S.FIX_DAY, "dwell_start", "dwell_end", "fixes",
        (_secs(F.col("dwell_end")) - _secs(F.col("dwell_start"))).alias("dwell_s"),
        cell_label(cell_index(F.col("__first").getField(S.LAT), rules.grid_size),
                   rules.grid_size).alias("zone_lat"),
        cell_label(cell_index(F.col("__first").getField(S.LON), rules.grid_size),
                   rules.grid_size).alias("zone_lon"),
    )


def vehicle_day_report(silver: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """One row per vehicle-day: speed, distance, active hours, first and last fix.

    Computed as one window and one aggregation on the same keys, so the whole
    report costs a single shuffle.
    """
    return (
        with_legs(silver, radius_m)
        .groupBy(*VEHICLE_DAY)
        .agg(
            F.count(F.lit(1)).alias("total_registros"),
            exact_mean(S.SPEED).alias("velocidade_media"),
            round_half_away(F.max(S.SPEED)).alias("velocidade_max"),
            F.coalesce(F.sum("leg_m"), F.lit(0)).cast("bigint").alias("distance_m"),
            active_hours(S.FIX_TIME).alias("horas_ativas"),
            F.min(S.FIX_TIME).alias("first_fix"),
            F.max(S.FIX_TIME).alias("last_fix"),
        )
        .withColumn("span_s", _secs(F.col("last_fix")) - _secs(F.col("first_fix")))
    )


def stale_vehicles(silver: DataFrame, bronze: DataFrame, minutes: int = 30) -> DataFrame:
    """Vehicles whose latest fix is over ``minutes`` older than the latest landing.

    The moment of reference is one number, so it enters the plan as a literal and the
    fixes are only reduced to one row per vehicle.
    """
    micros = 1_000_000
    now = bronze.agg(F.unix_micros(F.max(S.INGEST_TIME).cast("timestamp"))).first()[0]
    latest = F.max_by(F.struct(S.LINE, S.LAT, S.LON), S.FIX_TIME)
    age = F.lit(now).cast("bigint") - F.unix_micros(F.col("last_fix").cast("timestamp"))
    return (silver.groupBy(S.VEHICLE).agg(F.max(S.FIX_TIME).alias("last_fix"), latest.alias("at"))
            .where(age > minutes * 60 * micros)
            .select(S.VEHICLE, "last_fix", "at.*", F.floor(age / micros).cast("bigint").alias("age_s")))


# Check SQL (DuckDB dialect): the expected result over ``bronze_positions``, built on Silver.

_EPOCH = "(epoch_us({0}) // 1000000)"
LEGS_WITH = SILVER_WITH + """, seq AS (
  SELECT *, lag(timestamp_posicao) OVER w AS prev_fix, lag(latitude) OVER w AS plat,
         lag(longitude) OVER w AS plon, lag(id_linha) OVER w AS pline
  FROM silver WINDOW w AS (PARTITION BY id_veiculo, data_posicao ORDER BY timestamp_posicao)),
legs AS (
  SELECT *, CAST(round(2 * 6371008.8 * asin(CASE WHEN r > 1 THEN 1 ELSE r END)) AS BIGINT)
    AS leg_m
  FROM (SELECT *, sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2)
          + cos(radians(plat)) * cos(radians(latitude))
            * pow(sin((radians(longitude) - radians(plon)) / 2), 2)) AS r
        FROM seq))
"""

VEHICLE_DISTANCE_SQL = LEGS_WITH + """SELECT id_veiculo, data_posicao,
  CAST(coalesce(sum(leg_m), 0) AS BIGINT) AS distance_m, count(*) AS total_registros
FROM legs GROUP BY id_veiculo, data_posicao"""

VEHICLE_ACTIVE_HOURS_SQL = SILVER_WITH + """SELECT id_veiculo, data_posicao,
  count(DISTINCT hour(timestamp_posicao)) AS horas_ativas
FROM silver GROUP BY id_veiculo, data_posicao"""

LEAD_TIME_SQL = SILVER_WITH + f"""SELECT id_veiculo, id_linha, data_posicao,
  min(timestamp_posicao) AS first_fix, max(timestamp_posicao) AS last_fix,
  {_EPOCH.format('max(timestamp_posicao)')} - {_EPOCH.format('min(timestamp_posicao)')} AS lead_time_s,
  count(*) AS total_registros
FROM silver GROUP BY id_veiculo, id_linha, data_posicao"""

STALE_VEHICLES_SQL = SILVER_WITH + """, moment AS (
  SELECT max(CAST(data_ingestao AS TIMESTAMP)) AS t FROM bronze_positions)
SELECT id_veiculo, max(timestamp_posicao) AS last_fix,
  arg_max({'line': id_linha}, timestamp_posicao).line AS id_linha,
  arg_max(latitude, timestamp_posicao) AS latitude,
  arg_max(longitude, timestamp_posicao) AS longitude,
  CAST(floor((epoch_us(any_value(t)) - epoch_us(max(timestamp_posicao))) / 1e6) AS BIGINT) AS age_s
FROM silver, moment GROUP BY id_veiculo
HAVING max(timestamp_posicao) < any_value(t) - INTERVAL 30 MINUTE"""

GPS_GAPS_SQL = LEGS_WITH + f"""SELECT id_veiculo, data_posicao, prev_fix AS gap_start,
  timestamp_posicao AS gap_end,
  {_EPOCH.format('timestamp_posicao')} - {_EPOCH.format('prev_fix')} AS gap_s
FROM legs WHERE {_EPOCH.format('timestamp_posicao')} - {_EPOCH.format('prev_fix')} > 600"""

IMPLIED_SPEED_JUMPS_SQL = LEGS_WITH + f""", j AS (
  SELECT *, {_EPOCH.format('timestamp_posicao')} - {_EPOCH.format('prev_fix')} AS secs FROM legs
  WHERE prev_fix IS NOT NULL)
SELECT id_veiculo, data_posicao, prev_fix, timestamp_posicao AS fix, leg_m,
  CAST((2 * leg_m * 36 + secs) // (2 * secs) AS DOUBLE) / 10 AS implied_kmh
FROM j WHERE leg_m * 36 > 1200 * secs"""

DWELL_PERIODS_SQL = SILVER_WITH + f""", f AS (
  SELECT *, velocidade = 0 AS stop,
    coalesce(lag(velocidade = 0) OVER w, false) AS prev_stop
  FROM silver WINDOW w AS (PARTITION BY id_veiculo, data_posicao ORDER BY timestamp_posicao)),
g AS (
  SELECT *, sum(CASE WHEN stop AND NOT prev_stop THEN 1 ELSE 0 END) OVER (
    PARTITION BY id_veiculo, data_posicao ORDER BY timestamp_posicao
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f),
d AS (
  SELECT id_veiculo, data_posicao, run, min(timestamp_posicao) AS dwell_start,
    max(timestamp_posicao) AS dwell_end, count(*) AS fixes,
    arg_min(latitude, timestamp_posicao) AS lat0, arg_min(longitude, timestamp_posicao) AS lon0
  FROM g WHERE stop GROUP BY id_veiculo, data_posicao, run HAVING count(*) >= 2)
SELECT id_veiculo, data_posicao, dwell_start, dwell_end, fixes,
  {_EPOCH.format('dwell_end')} - {_EPOCH.format('dwell_start')} AS dwell_s,
  round(floor(lat0 / 0.01::DOUBLE) * 0.01::DOUBLE, 6) AS zone_lat,
  round(floor(lon0 / 0.01::DOUBLE) * 0.01::DOUBLE, 6) AS zone_lon
FROM d"""

VEHICLE_DAY_REPORT_SQL = LEGS_WITH + f"""SELECT id_veiculo, data_posicao, count(*) AS total_registros,
  {duck_mean('velocidade')} AS velocidade_media, round(max(velocidade), 2) AS velocidade_max,
  CAST(coalesce(sum(leg_m), 0) AS BIGINT) AS distance_m,
  count(DISTINCT hour(timestamp_posicao)) AS horas_ativas,
  min(timestamp_posicao) AS first_fix, max(timestamp_posicao) AS last_fix,
  {_EPOCH.format('max(timestamp_posicao)')} - {_EPOCH.format('min(timestamp_posicao)')} AS span_s
FROM legs GROUP BY id_veiculo, data_posicao"""

LINE_DAY_DISTANCE_SQL = LEGS_WITH + """SELECT id_linha, data_posicao,
  CAST(sum(leg_m) AS BIGINT) AS distance_m, count(*) AS legs,
  count(DISTINCT id_veiculo) AS total_veiculos
FROM legs WHERE prev_fix IS NOT NULL AND id_linha = pline
GROUP BY id_linha, data_posicao"""
