"""Per-day rankings.  Each day's candidates are bounded by the cells of the city
box or the lines in service, so the per-day window stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import cell_label
from transitlake.operators.marts import _ILAT, _ILON, ZONE_LAT, ZONE_LON, with_cell_index
from transitlake.operators.marts import CELLS_WITH, LABEL_SQL
from transitlake.operators.quality import SILVER_WITH
from transitlake.rules import DEFAULT_RULES, Rules


def slowest_zones_per_day(silver: DataFrame, k: int = 10, min_fixes: int = 20,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The k slowest map cells of each day among cell-days with ``min_fixes`` rows.

    Ranked by exact mean speed, ties by cell label; ``row_number() <= k`` lets
    Catalyst cut each day to k rows before the shuffle.
    """
    cells = (
        with_cell_index(silver, rules)
        .groupBy(S.FIX_DAY, _ILAT, _ILON)
        .agg(
            (F.sum(F.col(S.SPEED).cast("decimal(28,12)")) / F.count(S.SPEED)).alias("__mean"),
            F.count(F.lit(1)).alias("total_registros"),
        )
        .filter(F.col("total_registros") >= min_fixes)
        .select(S.FIX_DAY, cell_label(_ILAT, rules.grid_size).alias(ZONE_LAT),
                cell_label(_ILON, rules.grid_size).alias(ZONE_LON), "__mean", "total_registros")
    )
    w = Window.partitionBy(S.FIX_DAY).orderBy(F.col("__mean").asc(), F.col(ZONE_LAT).asc(),
                                               F.col(ZONE_LON).asc())
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(S.FIX_DAY, F.col("rank").cast("int"), ZONE_LAT, ZONE_LON,
                F.round(F.col("__mean"), 2).cast("double").alias("velocidade_media"),
                "total_registros")
    )


def busiest_lines_per_day(silver: DataFrame, k: int = 5) -> DataFrame:
    """Top-k line ids of each day by Silver fixes, ties by line id."""
    lines = (
        silver.filter(F.col(S.LINE).isNotNull())
        .groupBy(S.FIX_DAY, S.LINE)
        .agg(F.count(F.lit(1)).alias("total_registros"),
             F.countDistinct(S.VEHICLE).alias("total_veiculos"))
    )
    w = Window.partitionBy(S.FIX_DAY).orderBy(F.col("total_registros").desc(), F.col(S.LINE).asc())
    return (
        lines.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(S.FIX_DAY, F.col("rank").cast("int"), S.LINE, "total_registros", "total_veiculos")
    )


# Check SQL (DuckDB dialect): the expected result over ``bronze_positions``, built on Silver.

SLOWEST_ZONES_PER_DAY_SQL = CELLS_WITH + f""", cd AS (
  SELECT data_posicao, {LABEL_SQL}, sum(CAST(round(velocidade * 100) AS HUGEINT)) AS s,
         count(*) AS total_registros
  FROM cells GROUP BY data_posicao, ilat, ilon HAVING count(*) >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY data_posicao
        ORDER BY CAST(s AS DOUBLE) / total_registros, zone_lat, zone_lon) AS rk FROM cd)
SELECT data_posicao, CAST(rk AS INTEGER) AS rank, zone_lat, zone_lon,
  CAST(sign(s) * ((2 * abs(s) + total_registros) // (2 * total_registros)) AS DOUBLE) / 100
    AS velocidade_media, total_registros
FROM r WHERE rk <= 10"""

BUSIEST_LINES_PER_DAY_SQL = SILVER_WITH + """, ld AS (
  SELECT data_posicao, id_linha, count(*) AS total_registros,
         count(DISTINCT id_veiculo) AS total_veiculos
  FROM silver WHERE id_linha IS NOT NULL GROUP BY data_posicao, id_linha),
r AS (SELECT *, row_number() OVER (PARTITION BY data_posicao
        ORDER BY total_registros DESC, id_linha) AS rk FROM ld)
SELECT data_posicao, CAST(rk AS INTEGER) AS rank, id_linha, total_registros, total_veiculos
FROM r WHERE rk <= 5"""
