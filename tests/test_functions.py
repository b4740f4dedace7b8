import datetime as dt
import math

from pyspark.sql import functions as F

from transitlake.functions import (
    cell_index, cell_label, exact_mean, haversine_m, parse_fix_time, strict_double)


def test_parse_fix_time_accepts_only_the_feed_format(spark):
    df = spark.createDataFrame(
        [("2025-01-01 08:00:00",), ("2025-1-01 08:00:00",), ("2025-02-30 08:00:00",),
         ("2025-01-01T08:00:00",), ("2025-01-01 08:00:00.5",), ("01/02/2025 08:00:00",),
         ("",), (None,), (" 2025-01-01 08:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_fix_time("s")).collect()]
    assert got[0] == dt.datetime(2025, 1, 1, 8, 0, 0)
    assert got[1:] == [None] * 8


def test_strict_double_reads_plain_decimals_and_nan(spark):
    df = spark.createDataFrame(
        [(" 12.1  ",), ("NaN",), ("-19,9",), ("",), ("12d",), ("1e5",), ("-19.876274",),
         ("abc",), (None,), ("-1",)], "s string")
    got = [r[0] for r in df.select(strict_double("s")).collect()]
    assert got[0] == 12.1 and math.isnan(got[1])
    assert got[2:6] == [None, None, None, None]
    assert got[6] == -19.876274 and got[7] is None and got[8] is None and got[9] == -1.0


def test_cells_floor_in_binary_and_label_rounds(spark):
    df = spark.createDataFrame([(-19.92,), (-19.915,), (-20.05,), (-19.75,)], "x double")
    got = [r[0] for r in df.select(cell_label(cell_index("x"))).collect()]
    assert got == [-19.93, -19.92, -20.05, -19.75]


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 10.07), (1, 10.08), (2, -0.07), (2, -0.08), (3, 0.1),
                                (3, 0.2), (3, 0.3)], "g int, x double")
    got = dict(df.groupBy("g").agg(exact_mean("x")).collect())
    assert got == {1: 10.08, 2: -0.08, 3: 0.2}


def test_haversine_of_a_known_distance(spark):
    df = spark.createDataFrame([(-19.9, -43.9, -19.91, -43.9)], "a double, b double, c double, d double")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 1111.95) < 0.1


def test_haversine_of_a_missing_point_is_null(spark):
    df = spark.createDataFrame([(None, None, -19.91, -43.9)],
                               "a double, b double, c double, d double")
    assert df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] \
        is None


def test_share_rounds_once(spark):
    from transitlake.functions.measures import share
    df = spark.createDataFrame([(62, 329), (1, 8), (1, 20000), (0, 5)], "part long, whole long")
    got = [r[0] for r in df.select(share(df["part"], df["whole"])).collect()]
    assert got == [0.1884, 0.125, 0.0001, 0.0]


def test_mean_accepts_very_large_values(spark):
    from transitlake.functions.measures import exact_mean
    df = spark.createDataFrame([(1, 10.0), (1, 10.15), (2, -1e20), (2, 0.0), (3, -1e40), (3, None)],
                               "g int, x double")
    got = dict(df.groupBy("g").agg(exact_mean("x")).collect())
    assert got == {1: 10.08, 2: -5e19, 3: -1e40}


def test_fix_times_of_odd_shape_are_null_and_need_no_parse_by_format(spark):
    # Made-up texts: one good time, then lengths, places and dates that don't fit.
    texts = ["2025-06-01 10:00:00", "20255-1-01 10:00:00", "2025-6-001 10:00:00", "2025-02-30 10:00:00",
             "2025-06-01 24:00:00", "2025-06-01T10:00:00", " 2025-06-01 10:00:0", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_fix_time("t").cast("string"))
    assert [r[0] for r in parsed.collect()] == [texts[0]] + [None] * 7
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()
