"""A replay ranks the copies of every fix once and its rounds pick the winners of their date."""

import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import quality
from transitlake.operators.conform import conform_schema
from transitlake.plans import layers
from transitlake.sources import versions

from helpers import bronze_rows, multiset
from landed import ROWS


@pytest.mark.parametrize("parts", [1, 3])
def test_copies_tell_the_winners_of_every_date(spark, parts):
    typed = conform_schema(bronze_rows(spark, ROWS))
    valid = quality.valid_rows(typed).withColumn(S.FIX_DAY, F.date_format(S.FIX_TIME, "yyyy-MM-dd"))
    copies = quality.copies_over_time(valid, parts).persist()
    for date in sorted({r[-1] for r in ROWS}):
        now = copies.where((F.col(S.INGEST_DATE) <= F.lit(date)) & (
            F.col(quality.REPLACED_ON).isNull() | (F.col(quality.REPLACED_ON) > F.lit(date))))
        want = quality.silver_from_typed(typed.where(F.col(S.INGEST_DATE) <= F.lit(date)))
        assert multiset(now.select(*S.SILVER_COLUMNS).collect()) == multiset(want.collect())


def test_rounds_move_no_rows_between_tasks(spark, monkeypatch):
    plans, replace = [], versions.replace_parts

    def seen(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(df, *args, **kwargs)

    monkeypatch.setattr(versions, "replace_parts", seen)
    paths = layers.TablePaths(tempfile.mkdtemp(prefix="replay-"))
    layers.rebuild_by_ingest_day(spark, bronze_rows(spark, ROWS), paths)
    assert len(plans) == len({r[-1] for r in ROWS})
    assert not any("Exchange" in p or "Window" in p for p in plans)


def test_status_filters_parse_each_field_once(spark):
    rejects = layers.reject_rows(conform_schema(bronze_rows(spark, ROWS)))
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(timestamp_posicao") == 1
