"""Gold aggregates and map-cell analytics over Silver.

Cells are grouped by their integer grid index, so membership is exact, and
labelled afterwards with the south-west corner rounded to 6 decimals.  Means
are exact (decimal) means rounded half away from zero; every aggregation is a
partial-then-final hash aggregation on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import cell_index, cell_label
from transitlake.functions.measures import exact_mean, round_half_away, share
from transitlake.operators.quality import SILVER_WITH, duck_mean
from transitlake.rules import DEFAULT_RULES, Rules

ZONE_LAT = "zone_lat"
ZONE_LON = "zone_lon"
_ILAT = "__cell_lat"
_ILON = "__cell_lon"


def with_cell_index(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return silver.withColumn(_ILAT, cell_index(S.LAT, rules.grid_size)).withColumn(
        _ILON, cell_index(S.LON, rules.grid_size)
    )


def _labels(rules: Rules):
    return [
        cell_label(_ILAT, rules.grid_size).alias(ZONE_LAT),
        cell_label(_ILON, rules.grid_size).alias(ZONE_LON),
    ]


def fix_grid_cell(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every Silver fix with the label of its map cell."""
    return with_cell_index(silver, rules).select(
        S.VEHICLE, S.FIX_TIME, S.LAT, S.LON, *_labels(rules)
    )


def speed_by_zone(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell over all history: mean, max and min speed and fix count."""
    return (
        with_cell_index(silver, rules)
        .groupBy(_ILAT, _ILON)
        .agg(
            exact_mean(S.SPEED).alias("velocidade_media"),
            round_half_away(F.max(S.SPEED)).alias("velocidade_max"),
            round_half_away(F.min(S.SPEED)).alias("velocidade_min"),
            F.count(S.VEHICLE).alias("total_registros"),
        )
        .select(*_labels(rules), "velocidade_media", "velocidade_max", "velocidade_min",
                "total_registros")
    )


def speed_by_line_day(silver: DataFrame) -> DataFrame:
    """Per line id, line name and fix day: mean speed, fixes, distinct vehicles."""
    return silver.groupBy(S.LINE, S.LINE_NAME, S.FIX_DAY).agg(
        exact_mean(S.SPEED).alias("velocidade_media"),
        F.count(F.lit(1)).alias("total_registros"),
        F.countDistinct(S.VEHICLE).alias("total_veiculos"),
    )


def vehicle_daily_stats(silver: DataFrame) -> DataFrame:
    """Per vehicle and fix day: mean and top speed, fixes and distinct lines."""
    return silver.groupBy(S.VEHICLE, S.FIX_DAY).agg(
        exact_mean(S.SPEED).alias("velocidade_media"),
        F.count(F.lit(1)).alias("total_registros"),
        F.countDistinct(S.LINE).alias("total_linhas"),
        round_half_away(F.max(S.SPEED)).alias("velocidade_max"),
    )


def zone_day_speed(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell and fix day: speed mean, min and max, fixes and vehicles."""
    return (
        with_cell_index(silver, rules)
        .groupBy(_ILAT, _ILON, S.FIX_DAY)
        .agg(
            exact_mean(S.SPEED).alias("velocidade_media"),
            round_half_away(F.min(S.SPEED)).alias("velocidade_min"),
            round_half_away(F.max(S.SPEED)).alias("velocidade_max"),
            F.count(F.lit(1)).alias("total_registros"),
            F.countDistinct(S.VEHICLE).alias("total_veiculos"),
        )
        .select(*_labels(rules), S.FIX_DAY, "velocidade_media", "velocidade_min",
                "velocidade_max", "total_registros", "total_veiculos")
    )


def zone_hour_profile(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell and clock hour across all days: mean speed, fixes, days seen."""
    return (
        with_cell_index(silver, rules)
        .withColumn("hora", F.hour(S.FIX_TIME).cast("int"))
        .groupBy(_ILAT, _ILON, "hora")
        .agg(
            exact_mean(S.SPEED).alias("velocidade_media"),
            F.count(F.lit(1)).alias("total_registros"),
            F.countDistinct(S.FIX_DAY).alias("dias"),
        )
        .select(*_labels(rules), "hora", "velocidade_media", "total_registros", "dias")
    )


def line_hour_speed(silver: DataFrame) -> DataFrame:
    """Per line id, fix day and clock hour: mean speed, fixes, distinct vehicles."""
    return (
        silver.withColumn("hora", F.hour(S.FIX_TIME).cast("int"))
        .groupBy(S.LINE, S.FIX_DAY, "hora")
        .agg(
            exact_mean(S.SPEED).alias("velocidade_media"),
            F.count(F.lit(1)).alias("total_registros"),
            F.countDistinct(S.VEHICLE).alias("total_veiculos"),
        )
    )


def stopped_share_by_zone(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell: fixes, fixes standing still (speed exactly 0) and their share."""
    return (
        with_cell_index(silver, rules)
        .groupBy(_ILAT, _ILON)
        .agg(
            F.count(F.lit(1)).alias("total_registros"),
            F.count_if(F.col(S.SPEED) == 0).alias("parados"),
        )
        .select(*_labels(rules), "total_registros", "parados",
                share(F.col("parados"), F.col("total_registros")).alias("share_parados"))
    )


def fleet_activity_by_day(silver: DataFrame) -> DataFrame:
    """Per fix day: fixes, active vehicles, lines served and mean speed."""
    return silver.groupBy(S.FIX_DAY).agg(
        F.count(F.lit(1)).alias("total_registros"),
        F.countDistinct(S.VEHICLE).alias("total_veiculos"),
        F.countDistinct(S.LINE).alias("total_linhas"),
        exact_mean(S.SPEED).alias("velocidade_media"),
    )


def vehicle_line_changes(silver: DataFrame) -> DataFrame:
    """Vehicle-days that served two or more lines, with the sorted line ids.

    The set per vehicle-day is bounded by the number of lines in service.
    """
    return (
        silver.groupBy(S.VEHICLE, S.FIX_DAY)
        .agg(
            F.array_sort(F.collect_set(S.LINE)).alias("linhas"),
            F.count(F.lit(1)).alias("total_registros"),
        )
        .withColumn("total_linhas", F.size("linhas").cast("bigint"))
        .filter(F.col("total_linhas") >= 2)
        .select(S.VEHICLE, S.FIX_DAY, "total_linhas", "linhas", "total_registros")
    )


def line_name_variants(silver: DataFrame) -> DataFrame:
    """Line ids seen under two or more exact names, with the names sorted."""
    named = silver.filter(F.col(S.LINE).isNotNull() & F.col(S.LINE_NAME).isNotNull())
    return (
        named.groupBy(S.LINE)
        .agg(F.array_sort(F.collect_set(S.LINE_NAME)).alias("names"),
             F.count(F.lit(1)).alias("rows"))
        .withColumn("name_count", F.size("names").cast("bigint"))
        .filter(F.col("name_count") >= 2)
        .select(S.LINE, "name_count", "names", "rows")
    )


# Check SQL (DuckDB dialect): the expected result over ``bronze_positions``, built on Silver.

CELL_SQL = ("CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS ilat, "
            "CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS ilon")
LABEL_SQL = "round(ilat * 0.01::DOUBLE, 6) AS zone_lat, round(ilon * 0.01::DOUBLE, 6) AS zone_lon"
CELLS_CTE = f", cells AS (SELECT *, {CELL_SQL} FROM silver)\n"
CELLS_WITH = SILVER_WITH + CELLS_CTE

FIX_GRID_CELL_SQL = CELLS_WITH + (
    f"SELECT id_veiculo, timestamp_posicao, latitude, longitude, {LABEL_SQL} FROM cells")

SPEED_BY_ZONE_SELECT = f"""SELECT {LABEL_SQL}, {duck_mean('velocidade')} AS velocidade_media,
  round(max(velocidade), 2) AS velocidade_max, round(min(velocidade), 2) AS velocidade_min,
  count(id_veiculo) AS total_registros
FROM cells GROUP BY ilat, ilon"""

SPEED_BY_ZONE_SQL = CELLS_WITH + SPEED_BY_ZONE_SELECT

SPEED_BY_LINE_DAY_SQL = SILVER_WITH + f"""SELECT id_linha, nome_linha, data_posicao,
  {duck_mean('velocidade')} AS velocidade_media, count(*) AS total_registros,
  count(DISTINCT id_veiculo) AS total_veiculos
FROM silver GROUP BY id_linha, nome_linha, data_posicao"""

VEHICLE_DAILY_STATS_SQL = SILVER_WITH + f"""SELECT id_veiculo, data_posicao,
  {duck_mean('velocidade')} AS velocidade_media, count(*) AS total_registros,
  count(DISTINCT id_linha) AS total_linhas, round(max(velocidade), 2) AS velocidade_max
FROM silver GROUP BY id_veiculo, data_posicao"""

ZONE_DAY_SPEED_SQL = CELLS_WITH + f"""SELECT {LABEL_SQL}, data_posicao,
  {duck_mean('velocidade')} AS velocidade_media, round(min(velocidade), 2) AS velocidade_min,
  round(max(velocidade), 2) AS velocidade_max, count(*) AS total_registros,
  count(DISTINCT id_veiculo) AS total_veiculos
FROM cells GROUP BY ilat, ilon, data_posicao"""

ZONE_HOUR_PROFILE_SQL = CELLS_WITH + f"""SELECT {LABEL_SQL}, CAST(hour(timestamp_posicao) AS INTEGER) AS hora,
  {duck_mean('velocidade')} AS velocidade_media, count(*) AS total_registros,
  count(DISTINCT data_posicao) AS dias
FROM cells GROUP BY ilat, ilon, hour(timestamp_posicao)"""

LINE_HOUR_SPEED_SQL = SILVER_WITH + f"""SELECT id_linha, data_posicao,
  CAST(hour(timestamp_posicao) AS INTEGER) AS hora, {duck_mean('velocidade')} AS velocidade_media,
  count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
FROM silver GROUP BY id_linha, data_posicao, hour(timestamp_posicao)"""

STOPPED_SHARE_BY_ZONE_SQL = CELLS_WITH + f"""SELECT {LABEL_SQL}, count(*) AS total_registros,
  count(*) FILTER (WHERE velocidade = 0) AS parados,
  CAST(round(CAST(count(*) FILTER (WHERE velocidade = 0) AS DECIMAL(38, 0))
             / CAST(count(*) AS DECIMAL(38, 0)), 4) AS DOUBLE) AS share_parados
FROM cells GROUP BY ilat, ilon"""

FLEET_ACTIVITY_BY_DAY_SQL = SILVER_WITH + f"""SELECT data_posicao, count(*) AS total_registros,
  count(DISTINCT id_veiculo) AS total_veiculos, count(DISTINCT id_linha) AS total_linhas,
  {duck_mean('velocidade')} AS velocidade_media
FROM silver GROUP BY data_posicao"""

VEHICLE_LINE_CHANGES_SQL = SILVER_WITH + """SELECT id_veiculo, data_posicao,
  CAST(count(DISTINCT id_linha) AS BIGINT) AS total_linhas,
  list_sort(list(DISTINCT id_linha) FILTER (WHERE id_linha IS NOT NULL)) AS linhas,
  count(*) AS total_registros
FROM silver GROUP BY id_veiculo, data_posicao HAVING count(DISTINCT id_linha) >= 2"""

LINE_NAME_VARIANTS_SQL = SILVER_WITH + """SELECT id_linha, CAST(count(DISTINCT nome_linha) AS BIGINT) AS name_count,
  list_sort(list(DISTINCT nome_linha)) AS names, count(*) AS rows
FROM silver WHERE id_linha IS NOT NULL AND nome_linha IS NOT NULL
GROUP BY id_linha HAVING count(DISTINCT nome_linha) >= 2"""
