"""Withdrawn ingest dates, held days and repaired texts. All rows are made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import repairs
from transitlake.operators.conform import conform_schema
from transitlake.operators.quality import silver_from_typed
from transitlake.plans import layers
from transitlake.sources.tables import read_bronze, read_silver

from helpers import bronze_rows, multiset
from landed import ROWS

FAULTY = dt.date(2025, 5, 2)


def _rows(df):
    return multiset(df.collect())


def test_withdrawn_date_leaves_every_layer_as_if_it_never_landed(spark):
    bronze = bronze_rows(spark, ROWS).persist()
    paths = layers.TablePaths(tempfile.mkdtemp(prefix="withdraw-"))
    layers.land_bronze(spark, bronze, paths)
    layers.build_silver(spark, bronze, paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    changed = layers.withdraw_ingest_date(spark, paths, FAULTY).collect()
    assert sorted((r.change, r.old_record_id, r.record_id) for r in changed) == [
        ("delete", 10, None), ("replace", 9, 1)]

    rest = bronze.where(F.col(S.INGEST_DATE) != F.lit(FAULTY))
    clean = layers.TablePaths(tempfile.mkdtemp(prefix="clean-"))
    layers.build_silver(spark, rest, clean)

    def all_as_clean():
        silver = silver_from_typed(conform_schema(rest))
        assert _rows(read_silver(spark, paths.silver)) == _rows(silver)
        assert _rows(layers.read_outliers(spark, paths)) == _rows(layers.read_outliers(spark, clean))
        assert _rows(layers.read_quarantine(spark, paths)) == _rows(layers.read_quarantine(spark, clean))
        for name, frame in layers.gold_frames(silver).items():
            assert _rows(layers.read_gold(spark, paths, name)) == _rows(frame)

    all_as_clean()
    assert _rows(read_bronze(spark, paths.bronze)) == _rows(bronze)
    # Again, and after a later batch for the same fix days: the date stays out.
    assert len(layers.withdraw_ingest_date(spark, paths, FAULTY).collect()) == 2
    layers.refresh_stored_days(spark, paths, dt.date(2025, 5, 3))
    all_as_clean()
    assert layers.trusted_bronze(spark, paths).where(F.col(S.INGEST_DATE) == F.lit(FAULTY)).isEmpty()


def _day(number, records, rejected=0):
    at = dt.datetime(2025, 6, 1) + dt.timedelta(days=number)
    return [(number * 1000 + i, f"v{i}", f"{at:%Y-%m-%d} 05:00:00", "-19.9", "-43.9",
             "150" if i < rejected else "20", None, "L", "Line", at, at.date()) for i in range(records)]


@pytest.mark.parametrize("text,want", [
    ("2025-05-01T05:00:00", "2025-05-01 05:00:00"), ("01/02/2025 05:00:00.123", "2025-02-01 05:00:00"),
    ("2025-05-01 05:00:00.5", "2025-05-01 05:00:00"), ("31/02/2025 05:00:00", None), ("2025-05-01 05:00:00.", None),
    (" 2025-05-01T05:00:00", None), ("2025-05-01T05:00:00\n", None), ("1/2/2025 05:00:00", None), (None, None)])
def test_lenient_fix_time(spark, text, want):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(repairs.lenient_fix_time(F.col("t")).cast("string")).first()[0] == want


def test_recovered_fixes_are_those_that_silver_lacks(spark):
    def row(i, vehicle, time, lat, speed="20", landed=1):
        at = dt.datetime(2025, 5, landed)
        return i, vehicle, time, lat, "-43,9", speed, "9,5", "L", "Line", at, at.date()

    rows = [row(1, "A", "2025-05-01T05:00:00", "-19,9"), row(2, "A", "01/05/2025 05:00:00", "-19.9", landed=2),
            row(3, "B", "2025-05-01 05:00:00", "-1,9,9"), row(4, "B", "2025-05-01 06:00:00", "-19,9", "101"),
            # Silver has this fix already, from an older copy.
            row(5, "C", "2025-05-01 05:00:00", "-19,9", landed=3),
            (6, "C", "2025-05-01 05:00:00", "-19.9", "-43.9", "1", None, "L", "Line", dt.datetime(2025, 5, 1),
             dt.date(2025, 5, 1))]
    found = repairs.recover_rejected_fixes(bronze_rows(spark, rows)).collect()
    assert [(r.record_id, r.longitude, r.repaired) for r in found] == [
        (2, -43.9, ["timestamp_posicao", "longitude", "direcao"])]
