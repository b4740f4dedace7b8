"""Layer jobs: full build, refresh, merge, replay, restart, Gold and compaction."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import quality
from transitlake.operators.conform import conform_schema
from transitlake.plans import layers
from transitlake.sources.tables import read_bronze, read_silver

from helpers import bronze_rows, multiset
from landed import ROWS


def _paths():
    return layers.TablePaths(tempfile.mkdtemp(prefix="layers-"))


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_rows(spark, ROWS)


@pytest.fixture(scope="module")
def expected(bronze):
    return multiset(quality.silver_from_typed(conform_schema(bronze)).collect())


@pytest.fixture(scope="module")
def built(spark, bronze):
    paths = _paths()
    report = layers.build_silver(spark, bronze, paths)
    return paths, report


def test_build_counts_and_tables(spark, bronze, built, expected):
    paths, report = built
    counts = dict(report.rows())
    assert sum(counts.values()) == len(ROWS)
    assert counts == {"missing_field": 2, "off_grid": 1, "speed_outlier": 3, "missing_speed": 1,
                      "superseded": 4, "silver": 8}
    silver = read_silver(spark, paths.silver)
    assert multiset(silver.collect()) == expected
    assert silver.select(*S.FIX_KEY).distinct().count() == silver.count()
    assert layers.read_quarantine(spark, paths).count() == 1
    assert sorted(r[0] for r in layers.read_outliers(spark, paths).select(S.RECORD_ID).collect()) \
        == [5, 11, 15]


def test_rerun_leaves_the_same_tables(spark, bronze, built, expected):
    paths, _ = built
    layers.build_silver(spark, bronze, paths)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    assert layers.read_quarantine(spark, paths).count() == 1


def test_refresh_of_latest_batch_equals_full_build(spark, bronze, expected):
    paths = _paths()
    d = dt.date(2025, 5, 3)
    layers.build_silver(spark, bronze.filter(F.col(S.INGEST_DATE) < F.lit(d)), paths)
    refreshed = layers.refresh_touched_days(spark, bronze, paths, d)
    assert sorted({r[S.FIX_DAY] for r in refreshed.collect()}) == [
        "2025-05-01", "2025-05-02", "2025-05-03"]
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    layers.refresh_touched_days(spark, bronze, paths, d)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    outliers = [r[0] for r in layers.read_outliers(spark, paths).select(S.RECORD_ID).collect()]
    assert sorted(outliers) == [5, 11, 15]


def test_upsert_of_latest_batch_equals_full_build(spark, bronze, expected):
    paths = _paths()
    d = dt.date(2025, 5, 3)
    layers.build_silver(spark, bronze.filter(F.col(S.INGEST_DATE) < F.lit(d)), paths)
    batch = bronze.filter(F.col(S.INGEST_DATE) == F.lit(d))
    layers.upsert_batch(spark, batch, paths)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    layers.upsert_batch(spark, batch, paths)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected


def test_replay_by_ingest_day_equals_full_build(spark, bronze, expected):
    paths = _paths()
    assert multiset(layers.rebuild_by_ingest_day(spark, bronze, paths).collect()) == expected


def test_restart_after_a_stop_equals_one_run(spark, bronze, built, expected):
    paths, _ = built
    with pytest.raises(layers.StopRequested):
        layers.build_silver(spark, bronze, paths, stop_after="rejects")
    layers.resume_silver_build(spark, bronze, paths)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    paths = _paths()
    with pytest.raises(layers.StopRequested):
        layers.build_silver(spark, bronze, paths, stop_after="rejects")
    with open(os.path.join(paths.root, "_silver_build.json")) as fh:
        assert '"running"' in fh.read()
    layers.resume_silver_build(spark, bronze, paths)
    assert multiset(read_silver(spark, paths.silver).collect()) == expected
    clean, _ = built
    for read in (layers.read_quarantine, layers.read_outliers):
        assert multiset(read(spark, paths).collect()) == multiset(read(spark, clean).collect())


def test_gold_totals_match_silver(spark, built):
    paths, report = built
    summary = {r[0]: (r[1], r[2]) for r in
               layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths).collect()}
    n = report.counts[S.SILVER]
    assert {k: v[1] for k, v in summary.items()} == {t: n for t in layers.GOLD_TABLES}
    for t in layers.GOLD_TABLES:
        assert layers.read_gold(spark, paths, t).count() == summary[t][0]
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    assert layers.read_gold(spark, paths, "speed_by_zone").count() == summary["speed_by_zone"][0]


def test_compaction_keeps_every_row_in_its_partition(spark, bronze):
    paths = _paths()
    layers.land_bronze(spark, bronze.filter(F.col(S.RECORD_ID) % 2 == 0), paths)
    layers.land_bronze(spark, bronze.filter(F.col(S.RECORD_ID) % 2 == 1), paths)
    before = multiset(read_bronze(spark, paths.bronze).collect())
    swapped = layers.compact_bronze(spark, paths)
    assert len(swapped) == 3
    assert multiset(read_bronze(spark, paths.bronze).collect()) == before == multiset(
        bronze.collect())
    files = read_bronze(spark, paths.bronze).select(F.input_file_name()).distinct()
    assert files.count() == len(swapped)
    assert layers.compact_bronze(spark, paths, "2025-05-02", "2025-05-02") == [
        dt.date(2025, 5, 2)]
    assert multiset(read_bronze(spark, paths.bronze).collect()) == before


def test_bronze_window_prunes_partitions(spark, bronze):
    paths = _paths()
    layers.land_bronze(spark, bronze, paths)
    df = read_bronze(spark, paths.bronze, "2025-05-02", "2025-05-02")
    assert df.count() == 5
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
