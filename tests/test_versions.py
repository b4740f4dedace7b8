"""Tables change all at once: a stop at any moment leaves the old rows, and a retry gives the new."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.plans import layers
from transitlake.sources import versions
from transitlake.sources.tables import read_bronze, read_silver
from transitlake.streaming import positions

from helpers import bronze_rows, multiset
from landed import ROWS

LAST = dt.date(2025, 5, 3)


class Stopped(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stopped


def _rows(df):
    return multiset(df.collect())


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_rows(spark, ROWS).persist()


def _earlier(spark, bronze):
    """Tables built from the batches before the last one."""
    paths = positions.StreamPaths(tempfile.mkdtemp(prefix="versions-"))
    before = bronze.where(F.col(S.INGEST_DATE) < F.lit(LAST))
    layers.land_bronze(spark, before, paths)
    layers.build_silver(spark, before, paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    return paths


JOBS = {
    "merge": lambda spark, b, paths: layers.upsert_batch(
        spark, b.where(F.col(S.INGEST_DATE) == F.lit(LAST)), paths),
    "refresh": lambda spark, b, paths: layers.refresh_touched_days(spark, b, paths, LAST),
    "stream": lambda spark, b, paths: positions.merge_batch(
        spark, b.where(F.col(S.INGEST_DATE) == F.lit(LAST)), 7, paths),
    "build": lambda spark, b, paths: layers.build_silver(spark, b, paths),
}


@pytest.mark.parametrize("step", ["_stored", "_switch"])
@pytest.mark.parametrize("name", JOBS)
def test_stopped_job_leaves_the_old_table_and_a_retry_the_new(spark, bronze, monkeypatch, name, step):
    paths = _earlier(spark, bronze)
    old = _rows(read_silver(spark, paths.silver))
    real = getattr(versions, step)

    def in_silver(*args, **kwargs):
        if paths.silver in args:
            # The write itself may have ended; only the switch is missing.
            if step == "_stored":
                real(*args, **kwargs)
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(versions, step, in_silver)
    with pytest.raises(Stopped):
        JOBS[name](spark, bronze, paths)
    assert _rows(read_silver(spark, paths.silver)) == old
    monkeypatch.setattr(versions, step, real)
    JOBS[name](spark, bronze, paths)
    whole = layers.TablePaths(tempfile.mkdtemp(prefix="whole-"))
    layers.build_silver(spark, bronze, whole)
    assert _rows(read_silver(spark, paths.silver)) == _rows(read_silver(spark, whole.silver)) != old


def test_stopped_compaction_keeps_every_row(spark, bronze, monkeypatch):
    paths = _earlier(spark, bronze)
    old = _rows(read_bronze(spark, paths.bronze))
    monkeypatch.setattr(versions, "_switch", _stop)
    with pytest.raises(Stopped):
        layers.compact_bronze(spark, paths)
    assert _rows(read_bronze(spark, paths.bronze)) == old


def test_readers_keep_the_version_they_opened(spark, bronze):
    paths = _earlier(spark, bronze)
    opened = read_silver(spark, paths.silver)
    old = _rows(opened)
    JOBS["build"](spark, bronze, paths)
    assert _rows(opened) == old != _rows(read_silver(spark, paths.silver))


def test_gold_refresh_leaves_files_of_other_months(spark, bronze):
    paths = _earlier(spark, bronze)
    root = paths.gold("vehicle_daily_stats")
    june = bronze_rows(spark, [(90, "Z", "2025-06-02 10:00:00", "-19.9", "-43.9", "5", "1", "L", "N",
                                dt.datetime(2025, 6, 3), dt.date(2025, 6, 3))])
    positions.merge_batch(spark, june, 1, paths)
    before = {p: w.folder for w in versions.load(spark, root).writes for p in w.parts}
    JOBS["stream"](spark, june.withColumn(S.RECORD_ID, F.lit(91)).withColumn(S.INGEST_DATE, F.lit(LAST)), paths)
    after = {p: w.folder for w in versions.load(spark, root).writes for p in w.parts}
    assert before["mes_posicao=2025-05"] == after["mes_posicao=2025-05"]
    assert before["mes_posicao=2025-06"] != after["mes_posicao=2025-06"]


def test_refresh_reads_only_the_ingest_dates_it_needs(spark, bronze):
    paths = _earlier(spark, bronze)
    layers.land_bronze(spark, bronze.where(F.col(S.INGEST_DATE) == F.lit(LAST)), paths)
    june = bronze_rows(spark, [(90, "Z", "2025-06-02 10:00:00", "-19.9", "-43.9", "5", "1", "L", "N",
                                dt.datetime(2025, 6, 3), dt.date(2025, 6, 3))])
    layers.land_bronze(spark, june, paths)
    facts = versions.load(spark, paths.bronze).notes
    assert facts["last_id"] == 90 and facts["fix_days"]["2025-06-03"] == ["2025-06-02"]
    df = layers.bronze_of_days(spark, paths, ["2025-06-02"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and df.count() == 1
    layers.refresh_stored_days(spark, paths, dt.date(2025, 6, 3))
    layers.refresh_stored_days(spark, paths, LAST)
    whole = layers.TablePaths(tempfile.mkdtemp(prefix="whole-"))
    layers.build_silver(spark, bronze.union(june), whole)
    assert _rows(read_silver(spark, paths.silver)) == _rows(read_silver(spark, whole.silver))


def test_stopped_roll_back_can_be_finished(spark, bronze, monkeypatch):
    paths = _earlier(spark, bronze)
    mark = layers.table_versions(spark, paths)
    tables = {root: _rows(versions.read(spark, root, spark.read.parquet(f"{root}/data").schema))
              for root in mark}
    layers.build_silver(spark, bronze, paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    newer = layers.table_versions(spark, paths)
    real, done = versions.go_to, []

    def two(*args):
        if len(done) == 2:
            raise Stopped
        done.append(real(*args))

    monkeypatch.setattr(versions, "go_to", two)
    with pytest.raises(Stopped):
        layers.roll_back(spark, paths, mark)
    monkeypatch.setattr(versions, "go_to", real)
    layers.finish_roll_back(spark, paths)
    for root, rows in tables.items():
        assert _rows(versions.read(spark, root, spark.read.parquet(f"{root}/data").schema)) == rows
    layers.roll_back(spark, paths, newer)
    whole = layers.TablePaths(tempfile.mkdtemp(prefix="whole-"))
    layers.build_silver(spark, bronze, whole)
    assert _rows(read_silver(spark, paths.silver)) == _rows(read_silver(spark, whole.silver))


def test_second_writer_fails_and_unused_folders_are_named(spark):
    root = tempfile.mkdtemp(prefix="writers-")
    df = spark.range(3)
    first = versions.replace_table(df, root)
    with pytest.raises(RuntimeError, match="another writer"):
        versions._switch(spark, root, first)
    versions.append(df, root)
    versions.replace_table(df, root)
    assert versions.read(spark, root, df.schema).count() == 3
    assert len(versions.unused_folders(spark, root, versions=1)) == 2
    assert len(os.listdir(f"{root}/data")) == 3
