"""The trips that buses really drove, rebuilt from their fixes across midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import haversine_m
from transitlake.operators.quality import SILVER_WITH


def _leg_m(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    return F.round(haversine_m(lat, lon, to_lat, to_lon), 0).cast("bigint")


def _known_line(line: str, order: WindowSpec) -> Column:
    """The last line seen before a row in its stretch.

    It takes the order that the stretches were numbered in, so rows are sorted once for both.
    """
    seen = F.last(F.when(F.col(line).isNotNull(), F.struct("stretch", line)), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    return F.when(seen["stretch"] == F.col("stretch"), seen[line])


def _pieces(silver: DataFrame, max_gap_s: int) -> DataFrame:
    """Parts of trips that lie within one fix day.

    A day's first fixes without a line form a piece of their own: whether they belong to what
    follows depends on the day before.
    """
    day = Window.partitionBy(S.VEHICLE, S.FIX_DAY).orderBy(S.FIX_TIME)
    gap = F.unix_seconds(S.FIX_TIME) - F.unix_seconds(F.lag(S.FIX_TIME).over(day))
    stretches = (silver.select(S.VEHICLE, S.FIX_DAY, S.FIX_TIME, S.LAT, S.LON, S.LINE,
                               F.coalesce((gap > max_gap_s).cast("int"), F.lit(0)).alias("gap"),
                               _leg_m(F.lag(S.LAT).over(day), F.lag(S.LON).over(day), F.col(S.LAT), F.col(S.LON))
                               .alias("leg_m"))
                 .withColumn("stretch", F.sum("gap").over(day)))
    # Line known so far; a first stretch may carry on the line of the day before.
    other = F.when(F.col("line").isNull(), (F.col("stretch") == 0) & (F.col("row") > 1)).otherwise(
        F.col(S.LINE) != F.col("line"))
    begins = (F.col("gap") == 1) | (F.col(S.LINE).isNotNull() & other)
    return (stretches.withColumns({"line": _known_line(S.LINE, day), "row": F.row_number().over(day)})
            .withColumn("begins", begins.cast("int"))
            .withColumn("piece", F.sum("begins").over(day))
            .groupBy(S.VEHICLE, S.FIX_DAY, "piece").agg(
                F.min(S.FIX_TIME).alias("start"), F.max(S.FIX_TIME).alias("end"), F.max(S.LINE).alias("line"),
                F.count(F.lit(1)).alias("fixes"),
                F.coalesce(F.sum(F.when(F.col("begins") == 0, F.col("leg_m"))), F.lit(0)).alias("distance_m"),
                F.min_by(F.struct(S.LAT, S.LON), S.FIX_TIME).alias("from"),
                F.max_by(F.struct(S.LAT, S.LON), S.FIX_TIME).alias("to")))


def vehicle_trips(silver: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """One row per trip: its vehicle, line, first and last fix, number of fixes and metres.

    A trip ends before a pause of more than ``max_gap_s`` seconds and before a fix with another
    line; fixes without a line stay in it. Fixes are cut into pieces per vehicle-day. Only the
    pieces, a few rows a day, are put in order over a vehicle's whole history and stitched.
    """
    life = Window.partitionBy(S.VEHICLE).orderBy("start")
    gap = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(life))
    link = _leg_m(F.lag("to").over(life)[S.LAT], F.lag("to").over(life)[S.LON],
                  F.col("from")[S.LAT], F.col("from")[S.LON])
    pieces = (_pieces(silver, max_gap_s)
              .withColumns({"gap": F.coalesce((gap > max_gap_s).cast("int"), F.lit(1)), "link_m": link})
              .withColumn("stretch", F.sum("gap").over(life)))
    begins = (F.col("gap") == 1) | F.coalesce(F.col("line") != F.col("known"), F.lit(False))
    return (pieces.withColumn("known", _known_line("line", life)).withColumn("begins", begins.cast("int"))
            .withColumn("trip", F.sum("begins").over(life))
            .groupBy(S.VEHICLE, "trip").agg(
                F.min("start").alias("trip_start"), F.max("end").alias("trip_end"), F.max("line").alias(S.LINE),
                F.sum("fixes").alias("fixes"),
                F.sum(F.col("distance_m") + F.when(F.col("begins") == 0, F.col("link_m")).otherwise(0))
                .alias("distance_m"))
            .drop("trip"))


# Check SQL (DuckDB dialect): each vehicle's fixes in one sequence.
VEHICLE_TRIPS_SQL = SILVER_WITH + """, s AS (
  SELECT *, lag(timestamp_posicao) OVER w AS t0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM silver WINDOW w AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)),
g AS (
  SELECT *, coalesce(epoch_us(timestamp_posicao) - epoch_us(t0) > 1800000000, true) AS gap,
    sum(CASE WHEN coalesce(epoch_us(timestamp_posicao) - epoch_us(t0) > 1800000000, true) THEN 1 ELSE 0 END)
      OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS stretch,
    CAST(round(2 * 6371008.8 * asin(least(1, sqrt(pow(sin((radians(latitude) - radians(lat0)) / 2), 2)
      + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon0)) / 2), 2)))))
      AS BIGINT) AS leg
  FROM s),
k AS (
  SELECT *, last_value(id_linha IGNORE NULLS) OVER (PARTITION BY id_veiculo, stretch
    ORDER BY timestamp_posicao ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known FROM g),
b AS (SELECT *, gap OR coalesce(id_linha <> known, false) AS begins FROM k),
t AS (SELECT *, sum(begins::INT) OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS trip FROM b)
SELECT id_veiculo, min(timestamp_posicao) AS trip_start, max(timestamp_posicao) AS trip_end,
  max(id_linha) AS id_linha, count(*) AS fixes,
  CAST(coalesce(sum(leg) FILTER (NOT begins), 0) AS BIGINT) AS distance_m
FROM t GROUP BY id_veiculo, trip"""
