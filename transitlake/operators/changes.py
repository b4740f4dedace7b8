"""What changes in the published data: between two dates, without one day of ingests, in slower cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.geo import cell_label
from transitlake.functions.parsing import day_key
from transitlake.operators.marts import _ILAT, _ILON, CELLS_WITH, LABEL_SQL, with_cell_index
from transitlake.operators.quality import SILVER_CHAIN, TYPED_CTE, valid_rows
from transitlake.rules import DEFAULT_RULES, Rules


def silver_change_feed(typed: DataFrame, since, until, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows to put into Silver as of ingest date ``since`` to get Silver as of ``until``.

    One aggregation finds each fix key's kept copy as of both dates. Keys whose copy stayed the
    same give no row, and no key ever disappears.
    """
    landed = F.col(S.INGEST_DATE)
    payload = [c for c in S.TYPED_COLUMNS if c not in (*S.FIX_KEY, S.INGEST_DATE, S.INGEST_TIME, S.RECORD_ID)]
    copy = F.struct(S.INGEST_TIME, S.RECORD_ID, *payload)
    early = F.when(landed <= F.lit(since).cast("date"), F.struct(S.INGEST_TIME, S.RECORD_ID))
    kept = (valid_rows(typed.where(landed <= F.lit(until).cast("date")), rules).groupBy(*S.FIX_KEY)
            .agg(F.max(copy).alias("new"), F.max(early).alias("old")))
    old_id = F.col("old")[S.RECORD_ID]
    columns = [c for c in S.SILVER_COLUMNS if c not in (*S.FIX_KEY, S.FIX_DAY)]
    return (kept.where(F.col("old").isNull() | (old_id != F.col("new")[S.RECORD_ID]))
            .select(F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
                    old_id.alias("old_record_id"), *S.FIX_KEY, *[F.col("new")[c].alias(c) for c in columns],
                    day_key(S.FIX_TIME).alias(S.FIX_DAY))
            .select("change", "old_record_id", *S.SILVER_COLUMNS))


def withdrawal_changes(typed: DataFrame, ingest_date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What Silver loses when the rows landed on ``ingest_date`` are taken out of it.

    One row per fix key whose kept copy landed on that date: ``replace`` names the copy that takes
    its place, ``delete`` has none and leaves the other columns NULL.  One aggregation finds both
    copies, so a key landed over and over is combined before the shuffle.
    """
    taken = F.col(S.INGEST_DATE).eqNullSafe(F.lit(ingest_date).cast("date"))
    payload = [c for c in S.TYPED_COLUMNS if c not in (*S.FIX_KEY, S.INGEST_DATE, S.INGEST_TIME, S.RECORD_ID)]
    kept = (valid_rows(typed, rules).groupBy(*S.FIX_KEY)
            .agg(F.max(F.struct(S.INGEST_TIME, S.RECORD_ID, taken.alias("taken"))).alias("old"),
                 F.max(F.when(~taken, F.struct(S.INGEST_TIME, S.RECORD_ID, *payload))).alias("new")))
    old_id, new_id = F.col("old")[S.RECORD_ID], F.col("new")[S.RECORD_ID]
    columns = [c for c in S.SILVER_COLUMNS if c not in (*S.FIX_KEY, S.FIX_DAY)]
    return (kept.where(F.col("old")["taken"] & ~old_id.eqNullSafe(new_id))
            .select(F.when(F.col("new").isNull(), "delete").otherwise("replace").alias("change"),
                    old_id.alias("old_record_id"), *S.FIX_KEY, *[F.col("new")[c].alias(c) for c in columns],
                    day_key(S.FIX_TIME).alias(S.FIX_DAY))
            .select("change", "old_record_id", *S.SILVER_COLUMNS))


def zone_speed_drop(silver: DataFrame, drop: float = 0.3, min_fixes: int = 20,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cell-days whose mean speed lies ``drop`` or more below the cell's usual level.

    The usual level of a fix is the mean speed of its cell at the same weekday and hour on other
    days: totals over all days less the day's own, so fixes are aggregated once and never joined.
    """
    hours = (with_cell_index(silver, rules)
             .groupBy(_ILAT, _ILON, S.FIX_DAY, F.weekday(S.FIX_TIME).alias("weekday"), F.hour(S.FIX_TIME).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(S.SPEED).alias("speed")))
    alike = Window.partitionBy(_ILAT, _ILON, "weekday", "hour")
    others = (hours.withColumns({"others": F.sum("n").over(alike) - F.col("n"),
                                 "their_speed": F.sum("speed").over(alike) - F.col("speed")})
              .where("others > 0"))
    fixes = F.sum("n")
    days = others.groupBy(_ILAT, _ILON, S.FIX_DAY).agg(
        fixes.alias("fixes"), (F.sum("speed") / fixes).alias("velocidade_media"),
        (F.sum(F.col("n") * F.col("their_speed") / F.col("others")) / fixes).alias("velocidade_usual"))
    return (days.where((F.col("fixes") >= min_fixes) & (F.col("velocidade_usual") > 0)
                       & (F.col("velocidade_media") <= (1 - drop) * F.col("velocidade_usual")))
            .select(cell_label(_ILAT, rules.grid_size).alias("zone_lat"),
                    cell_label(_ILON, rules.grid_size).alias("zone_lon"),
                    S.FIX_DAY, "fixes", "velocidade_media", "velocidade_usual"))


# Check SQL (DuckDB dialect): two whole builds of Silver compared, and every fix beside its own usual level.

def _silver_where(landed: str) -> str:
    return (f"(WITH {TYPED_CTE.replace('FROM bronze_positions', f'FROM bronze_positions WHERE {landed}')},"
            f"\n{SILVER_CHAIN} SELECT * FROM silver)")


def _silver_as_of(date: str) -> str:
    return _silver_where(f"ingest_date <= {date}")


_LATEST = "(SELECT max(ingest_date) FROM bronze_positions)"

SILVER_CHANGE_FEED_SQL = f"""SELECT CASE WHEN o.record_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  o.record_id AS old_record_id, n.*
FROM {_silver_as_of(_LATEST)} n
LEFT JOIN {_silver_as_of(_LATEST + ' - 7')} o USING (id_veiculo, timestamp_posicao)
WHERE o.record_id IS DISTINCT FROM n.record_id"""

_LARGEST = ("(SELECT ingest_date FROM bronze_positions GROUP BY ingest_date "
            "ORDER BY count(*) DESC, ingest_date DESC LIMIT 1)")

WITHDRAW_BATCH_SQL = f"""SELECT CASE WHEN n.record_id IS NULL THEN 'delete' ELSE 'replace' END AS change,
  o.record_id AS old_record_id, n.record_id, o.id_veiculo, o.timestamp_posicao,
  n.latitude, n.longitude, n.velocidade, n.direcao, n.id_linha, n.nome_linha, n.data_ingestao, o.data_posicao
FROM {_silver_where('true')} o
LEFT JOIN {_silver_where(f'ingest_date <> {_LARGEST}')} n
  ON n.id_veiculo = o.id_veiculo AND n.timestamp_posicao = o.timestamp_posicao
WHERE o.record_id IS DISTINCT FROM n.record_id"""

SILVER_AS_OF_90_DAYS_AGO_SQL = f"SELECT * FROM {_silver_as_of(_LATEST + ' - 90')}"

ZONE_SPEED_DROP_SQL = CELLS_WITH + f""", h AS (
  SELECT ilat, ilon, data_posicao, dayofweek(timestamp_posicao) AS w, hour(timestamp_posicao) AS h,
    count(*) AS n, sum(velocidade) AS s FROM cells GROUP BY ALL),
u AS (
  SELECT a.ilat, a.ilon, a.data_posicao, a.n, a.s, sum(b.s) / sum(b.n) AS usual
  FROM h a JOIN h b ON a.ilat = b.ilat AND a.ilon = b.ilon AND a.w = b.w AND a.h = b.h
    AND a.data_posicao <> b.data_posicao
  GROUP BY a.ilat, a.ilon, a.data_posicao, a.w, a.h, a.n, a.s)
SELECT {LABEL_SQL}, data_posicao, CAST(sum(n) AS BIGINT) AS fixes, sum(s) / sum(n) AS velocidade_media,
  sum(n * usual) / sum(n) AS velocidade_usual
FROM u GROUP BY ilat, ilon, data_posicao
HAVING fixes >= 20 AND velocidade_usual > 0 AND velocidade_media <= 0.7 * velocidade_usual"""
