"""Plan shape: no Python in the hot path, one shuffle to deduplicate, pruned scans."""

from transitlake import jobs
from transitlake.operators import journeys, quality, trips
from transitlake.operators.conform import conform_schema


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small):
    silver = jobs.silver(spark, small)
    for df in (silver, trips.vehicle_day_report(silver), quality.classify_status(
            conform_schema(jobs.bronze(spark, small)))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_copy_shuffles_once_with_map_side_limit(spark, small):
    plan = _plan(jobs.silver(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("WindowGroupLimit") == 2


def test_scan_reads_only_needed_columns(spark, small):
    df = trips.vehicle_active_hours(jobs.silver(spark, small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "direcao" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_touched_day_reads_prune_silver_partitions(spark):
    import tempfile

    from pyspark.sql import functions as F

    from transitlake import schema as S
    from transitlake.plans import layers
    from transitlake.sources.tables import read_silver

    from helpers import bronze_rows
    from landed import ROWS

    paths = layers.TablePaths(tempfile.mkdtemp(prefix="prune-"))
    layers.build_silver(spark, bronze_rows(spark, ROWS), paths)
    df = read_silver(spark, paths.silver).filter(F.col(S.FIX_DAY).isin("2025-05-02"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(data_posicao" in plan and "2025-05-02" in plan
    assert {r[S.FIX_DAY] for r in df.collect()} == {"2025-05-02"}


def test_trips_sort_fixes_once_for_all_windows(spark, small):
    plan = _plan(journeys.vehicle_trips(jobs.silver(spark, small)))
    assert sum(line.lstrip(" :+-*()0123456789").startswith("Sort [") for line in plan.splitlines()) == 6
