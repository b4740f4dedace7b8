"""Keep Silver and the Gold tables current while landed positions stream in.

Bronze is read as a file stream with a checkpoint, so a restarted query
resumes after its last committed micro-batch.  Each micro-batch is merged in
``foreachBatch``:

* its reject rows and status counts have partitions of their own, so replaying a
  batch after a failure replaces, never doubles, them;
* its valid rows are merged into the Silver partitions of the days they fall
  on, keeping each fix key's winner (later ingest time, then larger record
  id), which is idempotent and independent of arrival order, so late rows are
  never dropped however late;
* the day-keyed Gold tables and the 15-minute cell windows are recomputed for
  the touched days from Silver (the window table, the largest Gold table, is
  partitioned by day and replaced per day).

No watermark is used: a fix may arrive days late and must still count, so
state lives in the Silver table rather than in the streaming state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.functions.geo import cell_index, cell_label
from transitlake.functions.measures import exact_mean
from transitlake.functions.parsing import day_key
from transitlake.operators import marts
from transitlake.operators.conform import conform_schema
from transitlake.operators.quality import (
    duck_mean,
    latest_copy_by_day,
    precheck_status,
    status_counts_frame,
)
from transitlake.plans import layers
from transitlake.plans.layers import TablePaths
from transitlake.rules import DEFAULT_RULES, Rules
from transitlake.sources import versions
from transitlake.sources.tables import read_silver, read_table

BATCH = "stream_batch"
WINDOW_TABLE = "speed_by_zone_window"
#: A day with more new rows than this is merged in several tasks.
DAY_PART_ROWS = 1_000_000


@dataclass(frozen=True)
class StreamPaths(TablePaths):
    """Table roots of a streaming Silver, plus its checkpoint and counters."""

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/silver"

    @property
    def counts(self) -> str:
        return f"{self.root}/status_counts"


def zone_windows(silver: DataFrame, minutes: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per map cell and fix-time window (aligned to the hour): speed, fixes, vehicles."""
    w = F.window(S.FIX_TIME, f"{minutes} minutes")
    return (
        marts.with_cell_index(silver, rules)
        .groupBy(marts._ILAT, marts._ILON, w.alias("w"))
        .agg(exact_mean(S.SPEED).alias("velocidade_media"),
             F.count(F.lit(1)).alias("total_registros"),
             F.countDistinct(S.VEHICLE).alias("total_veiculos"))
        .select(cell_label(marts._ILAT, rules.grid_size).alias("zone_lat"),
                cell_label(marts._ILON, rules.grid_size).alias("zone_lon"),
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "velocidade_media", "total_registros", "total_veiculos",
                F.date_format(F.col("w.start"), "yyyy-MM-dd").alias(S.FIX_DAY))
    )


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths,
                rules: Rules = DEFAULT_RULES, gold: bool = True) -> None:
    """Merge one micro-batch of landed rows into Silver, rejects, counters and Gold."""
    typed = conform_schema(batch, rules).withColumn(S.STATUS, precheck_status(rules)).persist()
    try:
        counts = typed.groupBy(F.coalesce(F.col(S.STATUS), F.lit("valid")).alias(S.STATUS)).agg(
            F.count(F.lit(1)).alias("rows")).withColumn(BATCH, F.lit(batch_id))
        rejects = typed.filter(F.col(S.STATUS).isin(*layers.REJECT_STATUSES)).withColumn(
            BATCH, F.lit(batch_id))
        versions.replace_parts(rejects, paths.rejects, (BATCH, S.STATUS))
        versions.replace_parts(counts, paths.counts, (BATCH,))
        valid = typed.filter(F.col(S.STATUS).isNull()).withColumn(S.FIX_DAY, day_key(S.FIX_TIME)).select(
            *S.SILVER_COLUMNS)
        sizes = dict(valid.groupBy(S.FIX_DAY).count().collect())
        if not sizes:
            return
        days = sorted(sizes)
        current = read_silver(spark, paths.silver).filter(F.col(S.FIX_DAY).isin(*days))
        merged = latest_copy_by_day(current.unionByName(valid), 1 + max(sizes.values()) // DAY_PART_ROWS)
        versions.replace_parts(merged, paths.silver, (S.FIX_DAY,), as_dealt=True)
    finally:
        typed.unpersist()
    if gold:
        touched = read_silver(spark, paths.silver).filter(F.col(S.FIX_DAY).isin(*days))
        layers.replace_gold_days(spark, paths, touched, days, rules)
        versions.replace_parts(zone_windows(touched, rules=rules), paths.gold(WINDOW_TABLE), (S.FIX_DAY,))


def stream_silver(spark: SparkSession, bronze_root: str, paths: StreamPaths,
                  files_per_batch: int = 64, rules: Rules = DEFAULT_RULES,
                  gold: bool = True) -> None:
    """Run the Silver upkeep over everything landed so far, then stop.

    ``bronze_root`` is a folder to which landed rows are added as plain Parquet files.
    ``availableNow`` processes all files present at start in micro-batches of
    ``files_per_batch`` files; run it on a schedule, or swap the trigger for a
    processing-time one to run continuously.  Progress lives in the
    checkpoint, so the next run starts after the last committed batch.
    """
    stream = (spark.readStream.schema(S.BRONZE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(bronze_root))
    q = (stream.writeStream
         .foreachBatch(lambda df, i: merge_batch(spark, df, i, paths, rules, gold))
         .option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def stream_funnel(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Status counts so far: row-local statuses summed over batches, Silver from the table.

    A row first kept and later displaced by a winning copy ends up counted
    as superseded, since ``superseded`` is the valid rows seen minus the
    rows Silver holds.
    """
    counts = read_table(spark, paths.counts, _COUNTS_SCHEMA).select(S.STATUS, "rows")
    kept = read_silver(spark, paths.silver).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("__kept").alias(S.STATUS), "rows")
    both = counts.unionByName(kept)
    totals = both.agg(
        F.coalesce(F.sum(F.when(F.col(S.STATUS) == "valid", F.col("rows"))), F.lit(0)).alias("valid"),
        F.coalesce(F.sum(F.when(F.col(S.STATUS) == "__kept", F.col("rows"))), F.lit(0)).alias("kept"),
    )
    derived = totals.select(F.explode(F.array(
        F.struct(F.lit(S.SILVER).alias(S.STATUS), F.col("kept").alias("rows")),
        F.struct(F.lit(S.SUPERSEDED).alias(S.STATUS), (F.col("valid") - F.col("kept")).alias("rows")),
    )).alias("x")).select("x.status", "x.rows")
    local = counts.filter(~F.col(S.STATUS).isin("valid")).groupBy(S.STATUS).agg(
        F.sum("rows").alias("rows"))
    return status_counts_frame(spark, local.unionByName(derived))


_COUNTS_SCHEMA = (T.StructType().add(S.STATUS, T.StringType()).add("rows", T.LongType())
                  .add(BATCH, T.IntegerType()))


def read_windows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = ("zone_lat double, zone_lon double, window_start timestamp, window_end timestamp, "
              "velocidade_media double, total_registros bigint, total_veiculos bigint, "
              "data_posicao string")
    return read_table(spark, paths.gold(WINDOW_TABLE), spark.createDataFrame([], schema).schema
                      ).drop(S.FIX_DAY)


# Check SQL (DuckDB dialect): the expected result of the window table once every landed row streamed in.
ZONE_SPEED_WINDOWS_SQL = marts.CELLS_WITH + f"""SELECT {marts.LABEL_SQL},
  time_bucket(INTERVAL 15 MINUTE, timestamp_posicao) AS window_start,
  time_bucket(INTERVAL 15 MINUTE, timestamp_posicao) + INTERVAL 15 MINUTE AS window_end,
  {duck_mean('velocidade')} AS velocidade_media, count(*) AS total_registros,
  count(DISTINCT id_veiculo) AS total_veiculos
FROM cells GROUP BY ilat, ilon, time_bucket(INTERVAL 15 MINUTE, timestamp_posicao)"""
