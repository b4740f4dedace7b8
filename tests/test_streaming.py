"""Streaming upkeep ends where the batch build ends, and restarts resume cleanly."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import marts, quality
from transitlake.operators.conform import conform_schema
from transitlake.plans import fs, layers
from transitlake.sources.tables import read_silver
from transitlake.streaming import positions

from helpers import bronze_rows, multiset
from landed import ROWS


@pytest.fixture(scope="module")
def streamed(spark):
    paths = positions.StreamPaths(tempfile.mkdtemp(prefix="stream-"))
    b = bronze_rows(spark, ROWS)
    for d in sorted({r[-1] for r in ROWS}):
        b.filter(F.col(S.INGEST_DATE) == F.lit(d)).write.mode("append").parquet(f"{paths.root}/landed")
    positions.stream_silver(spark, f"{paths.root}/landed", paths, files_per_batch=1)
    return paths, b


def test_stream_silver_equals_batch(spark, streamed):
    paths, b = streamed
    want = quality.silver_from_typed(conform_schema(b))
    assert multiset(read_silver(spark, paths.silver).collect()) == multiset(want.collect())


def test_stream_funnel_and_gold(spark, streamed):
    paths, b = streamed
    assert dict(positions.stream_funnel(spark, paths).collect()) == dict(
        quality.funnel_rows(spark, conform_schema(b)).collect())
    silver = quality.silver_from_typed(conform_schema(b))
    got = layers.read_gold(spark, paths, "vehicle_daily_stats")
    assert multiset(got.collect()) == multiset(marts.vehicle_daily_stats(silver).collect())


def test_restart_processes_nothing_twice(spark, streamed):
    paths, b = streamed
    before = multiset(positions.stream_funnel(spark, paths).collect())
    positions.stream_silver(spark, f"{paths.root}/landed", paths, files_per_batch=1)
    assert multiset(positions.stream_funnel(spark, paths).collect()) == before


@pytest.mark.parametrize("parts", [1, 3])
def test_days_are_merged_with_one_shuffle(spark, parts):
    typed = conform_schema(bronze_rows(spark, ROWS))
    valid = quality.valid_rows(typed).withColumn(S.FIX_DAY, F.date_format(S.FIX_TIME, "yyyy-MM-dd")).select(
        *S.SILVER_COLUMNS)
    merged = quality.latest_copy_by_day(valid, parts)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange") == 1
    tasks = merged.select(S.FIX_DAY, F.spark_partition_id()).distinct().groupBy(S.FIX_DAY).count()
    assert tasks.where(F.col("count") > parts).isEmpty()
    assert multiset(merged.collect()) == multiset(quality.silver_from_typed(typed).collect())
