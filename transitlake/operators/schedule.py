"""Punctuality of planned trips against the first Silver fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators.quality import SILVER_WITH
from transitlake.functions.measures import share

TRIP_KEY = (S.VEHICLE, S.LINE, S.FIX_DAY)


def first_fixes(silver: DataFrame) -> DataFrame:
    """Earliest Silver fix per vehicle, line and fix day (NULL lines dropped)."""
    return (
        silver.filter(F.col(S.LINE).isNotNull())
        .groupBy(*TRIP_KEY)
        .agg(F.min(S.FIX_TIME).alias("first_fix"))
    )


def punctuality(schedule: DataFrame, silver: DataFrame, early_s: int = 60,
                late_s: int = 300) -> DataFrame:
    """Every schedule row scored: first fix, delay in seconds, on-time flag.

    The first fixes are one aggregation of Silver, then a left equi-join on
    the exact vehicle, line and day text (NULL matches nothing).  Repeated
    schedule entries are scored separately.
    """
    sched = schedule.select(
        "schedule_id", S.VEHICLE, S.LINE, S.FIX_DAY,
        F.col("scheduled_start").cast("timestamp").alias("scheduled_start"),
    )
    j = sched.join(first_fixes(silver), list(TRIP_KEY), "left")
    delay = F.unix_seconds("first_fix") - F.unix_seconds("scheduled_start")
    return j.select(
        "schedule_id", S.VEHICLE, S.LINE, S.FIX_DAY, "scheduled_start", "first_fix",
        delay.alias("delay_s"),
        F.coalesce(delay.between(-early_s, late_s), F.lit(False)).alias("on_time"),
    )


def punctuality_by_line_day(scored: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """On-time performance per line and service day of the schedule."""
    return (
        scored.groupBy(S.LINE, S.FIX_DAY)
        .agg(
            F.count(F.lit(1)).alias("viagens"),
            F.count_if(F.col("on_time")).alias("no_horario"),
            F.count_if(F.col("delay_s") > late_s).alias("atrasadas"),
            F.count_if(F.col("delay_s") < -early_s).alias("adiantadas"),
            F.count_if(F.col("first_fix").isNull()).alias("sem_registro"),
        )
        .withColumn("share_no_horario", share(F.col("no_horario"), F.col("viagens")))
    )


def missed_trips(scored: DataFrame, silver: DataFrame) -> DataFrame:
    """Planned trips with no Silver fix, and whether the bus ran that day at all."""
    ran = silver.select(S.VEHICLE, S.FIX_DAY).distinct().withColumn("__ran", F.lit(True))
    missed = scored.filter(F.col("first_fix").isNull()).select(
        "schedule_id", S.VEHICLE, S.LINE, S.FIX_DAY)
    return missed.join(ran, [S.VEHICLE, S.FIX_DAY], "left").select(
        "schedule_id", S.VEHICLE, S.LINE, S.FIX_DAY,
        F.coalesce(F.col("__ran"), F.lit(False)).alias("ran_other_line"),
    )


def outcome_counts(scored: DataFrame, late_s: int = 300) -> DataFrame:
    """Trips per outcome: on time, late (delay above ``late_s``), or no fix."""
    outcome = (
        F.when(F.col("first_fix").isNull(), F.lit("no_fix"))
        .when(F.col("on_time"), F.lit("on_time"))
        .when(F.col("delay_s") > late_s, F.lit("late"))
        .otherwise(F.lit("early"))
    )
    return scored.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("trips"))


# Check SQL (DuckDB dialect): the expected result over ``trip_schedule`` and ``bronze_positions``.

PUNCTUALITY_WITH = SILVER_WITH + """, ff AS (
  SELECT id_veiculo, id_linha, data_posicao, min(timestamp_posicao) AS first_fix
  FROM silver WHERE id_linha IS NOT NULL GROUP BY id_veiculo, id_linha, data_posicao),
scored AS (
  SELECT s.schedule_id, s.id_veiculo, s.id_linha, s.data_posicao,
    CAST(s.scheduled_start AS TIMESTAMP) AS scheduled_start, ff.first_fix,
    epoch_us(ff.first_fix) // 1000000 - epoch_us(CAST(s.scheduled_start AS TIMESTAMP)) // 1000000
      AS delay_s
  FROM trip_schedule s LEFT JOIN ff ON s.id_veiculo = ff.id_veiculo
    AND s.id_linha = ff.id_linha AND s.data_posicao = ff.data_posicao),
punct AS (SELECT *, coalesce(delay_s BETWEEN -60 AND 300, false) AS on_time FROM scored)
"""

PUNCTUALITY_SQL = PUNCTUALITY_WITH + "SELECT * FROM punct"

PUNCTUALITY_BY_LINE_DAY_SQL = PUNCTUALITY_WITH + """SELECT id_linha, data_posicao,
  count(*) AS viagens, count(*) FILTER (WHERE on_time) AS no_horario,
  count(*) FILTER (WHERE delay_s > 300) AS atrasadas,
  count(*) FILTER (WHERE delay_s < -60) AS adiantadas,
  count(*) FILTER (WHERE first_fix IS NULL) AS sem_registro,
  CAST(round(CAST(count(*) FILTER (WHERE on_time) AS DECIMAL(38, 0))
             / CAST(count(*) AS DECIMAL(38, 0)), 4) AS DOUBLE) AS share_no_horario
FROM punct GROUP BY id_linha, data_posicao"""

MISSED_TRIPS_SQL = PUNCTUALITY_WITH + """SELECT p.schedule_id, p.id_veiculo, p.id_linha, p.data_posicao,
  EXISTS (SELECT 1 FROM silver s WHERE s.id_veiculo = p.id_veiculo
          AND s.data_posicao = p.data_posicao) AS ran_other_line
FROM punct p WHERE p.first_fix IS NULL"""
