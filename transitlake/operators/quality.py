"""The ordered Silver rules: required fields, geofence, speed limit, latest copy.

A typed row gets the first status that matches:

1. ``missing_field``: vehicle, fix time, latitude or longitude is NULL;
2. ``off_grid``: the position is outside the closed city box (NaN is outside);
3. ``speed_outlier``: speed above the limit, or NaN;
4. ``missing_speed``: speed is NULL;
5. ``superseded``: another valid row of the same fix key wins;
6. ``silver``: the kept row.

Filtering comes before deduplication, so a newer invalid copy never displaces
an older valid one.  The winner of a fix key has the latest ``data_ingestao``
and then the larger ``record_id``; rows equal in both are exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.parsing import day_key
from transitlake.rules import DEFAULT_RULES, Rules

# Helper column names that cannot collide with feed fields.
_RANK = "__transitlake_rank"
_PRE = "__transitlake_prestatus"
_PART = "__transitlake_part"

REPLACED_ON = "replaced_on"


def has_required(df_cols: Sequence[str] | None = None) -> Column:
    """True when vehicle, fix time and both coordinates are non-NULL."""
    return (
        F.col(S.VEHICLE).isNotNull()
        & F.col(S.FIX_TIME).isNotNull()
        & F.col(S.LAT).isNotNull()
        & F.col(S.LON).isNotNull()
    )


def inside_box(rules: Rules = DEFAULT_RULES) -> Column:
    """Closed box test; NaN compares above every number, so it is outside."""
    return F.col(S.LAT).between(rules.lat_min, rules.lat_max) & F.col(S.LON).between(
        rules.lon_min, rules.lon_max
    )


def over_limit(rules: Rules = DEFAULT_RULES) -> Column:
    """Speed above the limit; NaN is above every number in Spark."""
    return F.col(S.SPEED) > F.lit(float(rules.max_speed))


def require_fields(typed: DataFrame) -> DataFrame:
    """Typed rows with a vehicle, a parsed time and both coordinates."""
    return typed.filter(has_required())


def geofence_inside(complete: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Complete rows inside the city box, edges included."""
    return complete.filter(inside_box(rules))


def geofence_outside(complete: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Complete rows outside the box: the exact complement of :func:`geofence_inside`."""
    return complete.filter(~inside_box(rules))


def speed_valid(in_box: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-box rows with a known speed at most the limit; negative speeds pass."""
    return in_box.filter(F.col(S.SPEED) <= F.lit(float(rules.max_speed)))


def speed_outliers(in_box: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-box rows above the limit or NaN; NULL speed is in neither branch."""
    return in_box.filter(over_limit(rules))


def precheck_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Status of the four row-local rules, NULL for a row that passes them all."""
    return (
        F.when(~has_required(), F.lit(S.MISSING_FIELD))
        .when(~inside_box(rules), F.lit(S.OFF_GRID))
        .when(over_limit(rules), F.lit(S.SPEED_OUTLIER))
        .when(F.col(S.SPEED).isNull(), F.lit(S.MISSING_SPEED))
    )


def winner_order() -> list[Column]:
    """Order that puts a fix key's winning copy first."""
    return [F.col(S.INGEST_TIME).desc_nulls_last(), F.col(S.RECORD_ID).desc_nulls_last()]


def latest_copy(df: DataFrame, keys: Sequence[str] = S.FIX_KEY) -> DataFrame:
    """Keep one row per key: the latest ingest time, then the larger record id.

    ``row_number() == 1`` lets Catalyst insert a partial per-key limit before
    the shuffle, so repeated copies are cut down on the map side and a key's
    group reaching a reducer holds at most one row per map task.  NULL keys
    group together, as in SQL grouping.
    """
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_copy_by_day(silver: DataFrame, parts_per_day: int = 1) -> DataFrame:
    """As :func:`latest_copy` for rows with their fix day, each day left in ``parts_per_day`` parts.

    Copies of a fix share its day, so rows move once, and a day can be written as it lies.
    """
    part = F.pmod(F.hash(*S.FIX_KEY), F.lit(parts_per_day))
    dealt = silver.withColumn(_PART, part).repartition(S.FIX_DAY, _PART)
    return latest_copy(dealt, (S.FIX_DAY, _PART, *S.FIX_KEY)).drop(_PART)


def copies_over_time(valid: DataFrame, parts_per_day: int = 1) -> DataFrame:
    """Each ingest date's best copy of a fix, with the date that brought a better one.

    ``valid`` has its fix day.  On any date, a fix's winner among the rows landed so far is the one
    row landed by then whose ``replaced_on`` is later or NULL.  Each day is left in ``parts_per_day``
    parts.  Copies landed on the same date are cut down before rows move.
    """
    part = F.pmod(F.hash(*S.FIX_KEY), F.lit(parts_per_day))
    best = latest_copy(valid, (*S.FIX_KEY, S.INGEST_DATE))
    better = (Window.partitionBy(S.FIX_DAY, _PART, *S.FIX_KEY).orderBy(*winner_order())
              .rowsBetween(Window.unboundedPreceding, -1))
    return (best.withColumn(_PART, part).repartition(S.FIX_DAY, _PART)
            .withColumn(REPLACED_ON, F.min(S.INGEST_DATE).over(better)).drop(_PART))


def with_status_once(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed rows with their row-local status, for filters on it.

    Rows are counted on the way, which keeps Catalyst from moving such a filter below the typing and
    parsing every field again for each comparison.
    """
    return typed.withColumn(S.STATUS, precheck_status(rules)).observe(
        Observation(), F.count(F.lit(1)).alias("rows"))


def with_prestatus(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return typed.withColumn(_PRE, precheck_status(rules))


def valid_rows(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows passing the first four rules (candidates for Silver)."""
    return typed.filter(precheck_status(rules).isNull())


def silver_from_typed(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Silver rows: the winning valid copy of each fix key, with its fix day.

    Valid rows rank first within their key, so the top row of a key is its
    winning valid copy whenever it has one, and the validity test stays
    above the window.  Filtering before the window instead would let
    Catalyst push the test into the scan projection and evaluate every
    parse once for the test and again for the output.
    """
    pre = with_prestatus(typed, rules)
    w = Window.partitionBy(*S.FIX_KEY).orderBy(F.col(_PRE).isNull().desc(), *winner_order())
    kept = (pre.withColumn(_RANK, F.row_number().over(w))
            .filter((F.col(_RANK) == 1) & F.col(_PRE).isNull())
            .drop(_RANK, _PRE))
    return kept.select(
        *[c for c in S.SILVER_COLUMNS if c != S.FIX_DAY],
        day_key(S.FIX_TIME).alias(S.FIX_DAY),
    )


_UID = "__transitlake_row"


def classify_status(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every typed row with its status under the ordered rules.

    Rows failing a row-local rule keep that status and never reach a shuffle.
    For the valid rows, each fix key's winner is found by a map-side-combined
    aggregation over (ingest time, record id, row id), then joined back on the
    key: only the winning row is ``silver``.  A key holding a huge share of
    the rows (one fix landed over and over) is split across tasks by the
    adaptive skew-join handling instead of landing in one window partition.
    The row id comes from the scan, so exact copies stay distinguishable and
    of two identical winning copies exactly one is ``silver``.
    """
    pre = with_prestatus(typed, rules).withColumn(_UID, F.monotonically_increasing_id())
    rejected = pre.filter(F.col(_PRE).isNotNull()).withColumn(S.STATUS, F.col(_PRE))
    valid = pre.filter(F.col(_PRE).isNull())
    rank = F.struct(F.col(S.INGEST_TIME), F.col(S.RECORD_ID), F.col(_UID))
    winners = valid.groupBy(*S.FIX_KEY).agg(F.max(rank).getField(_UID).alias("__winner"))
    ranked = valid.join(winners, list(S.FIX_KEY)).withColumn(
        S.STATUS,
        F.when(F.col(_UID) == F.col("__winner"), F.lit(S.SILVER)).otherwise(F.lit(S.SUPERSEDED)),
    ).drop("__winner")
    return rejected.unionByName(ranked).drop(_PRE, _UID)


def status_counts_frame(spark, counts: DataFrame, status_col: str = S.STATUS,
                        rows_col: str = "rows") -> DataFrame:
    """All six statuses in rule order, 0 where ``counts`` has none."""
    names = spark.createDataFrame([(s, i) for i, s in enumerate(S.STATUSES)],
                                  "status string, __order int")
    return (
        names.join(F.broadcast(counts.withColumnRenamed(status_col, "status")), "status", "left")
        .select("status", F.coalesce(F.col(rows_col), F.lit(0)).cast("bigint").alias("rows"),
                "__order")
        .orderBy("__order")
        .drop("__order")
    )


def quality_funnel(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Row counts per status over all landed rows, as one aggregation.

    ``superseded`` is the number of valid rows minus the number of distinct
    valid fix keys, so no per-row ranking is needed: the distinct count is a
    map-side-combined aggregation that stays balanced even when one key or
    one group of copies is very large.
    """
    pre = precheck_status(rules)
    key = F.struct(F.col(S.VEHICLE), F.col(S.FIX_TIME))
    agg = typed.select(pre.alias("pre"), key.alias("k")).groupBy("pre").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("k").alias("keys")
    )
    return agg


def funnel_rows(spark, typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The six status counts of :func:`quality_funnel` as ``(status, rows)``."""
    agg = quality_funnel(typed, rules)
    flat = agg.select(
        F.explode(
            F.when(
                F.col("pre").isNull(),
                F.array(
                    F.struct(F.lit(S.SILVER).alias("status"), F.col("keys").alias("rows")),
                    F.struct(F.lit(S.SUPERSEDED).alias("status"),
                             (F.col("n") - F.col("keys")).alias("rows")),
                ),
            ).otherwise(F.array(F.struct(F.col("pre").alias("status"), F.col("n").alias("rows"))))
        ).alias("s")
    ).select("s.status", "s.rows")
    return status_counts_frame(spark, flat)


def funnel_by_ingest_day(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Status counts per ingest date, statuses decided over the whole table.

    Winners are found with the map-side-limited top-1 of :func:`latest_copy`;
    ``superseded`` per date is the valid rows of that date minus its winners.
    """
    pre = with_prestatus(typed, rules)
    local = (
        pre.groupBy(S.INGEST_DATE, F.coalesce(F.col(_PRE), F.lit("__valid")).alias("s"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    winners = (
        latest_copy(pre.filter(F.col(_PRE).isNull()).select(S.RECORD_ID, S.VEHICLE, S.FIX_TIME,
                                                             S.INGEST_TIME, S.INGEST_DATE))
        .groupBy(S.INGEST_DATE).agg(F.count(F.lit(1)).alias("silver"))
    )
    valid = local.filter(F.col("s") == "__valid").select(S.INGEST_DATE, F.col("rows").alias("valid"))
    dedup = valid.join(winners, S.INGEST_DATE, "left").select(
        S.INGEST_DATE,
        F.explode(F.array(
            F.struct(F.lit(S.SUPERSEDED).alias("status"),
                     (F.col("valid") - F.coalesce(F.col("silver"), F.lit(0))).alias("rows")),
            F.struct(F.lit(S.SILVER).alias("status"),
                     F.coalesce(F.col("silver"), F.lit(0)).alias("rows")),
        )).alias("x"),
    ).select(S.INGEST_DATE, "x.status", "x.rows")
    rejected = local.filter(F.col("s") != "__valid").select(
        S.INGEST_DATE, F.col("s").alias("status"), "rows")
    return rejected.unionByName(dedup).filter(F.col("rows") > 0).select(
        S.INGEST_DATE, "status", F.col("rows").cast("bigint"))


# Check SQL (DuckDB dialect): the expected result over the landed table ``bronze_positions``.
# The fragments compose the typed rows, the valid rows and Silver as CTEs.

def duck_double(col: str) -> str:
    """DuckDB text of :func:`strict_double`."""
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"OR {t} = 'NaN' THEN TRY_CAST({t} AS DOUBLE) END")


def duck_fix_time(col: str) -> str:
    """DuckDB text of :func:`parse_fix_time` for the default format."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def duck_mean(col: str) -> str:
    """DuckDB exact mean rounded half away from zero to 2 decimals (cents arithmetic)."""
    s = f"sum(CAST(round({col} * 100) AS HUGEINT))"
    n = f"count({col})"
    return f"(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100)"


def typed_cte(source: str = "bronze_positions") -> str:
    """DuckDB CTE ``typed``: :func:`conform_schema` over a landed table."""
    return f"""typed AS (
  SELECT record_id, id_veiculo, {duck_fix_time('timestamp_posicao')} AS timestamp_posicao,
    {duck_double('latitude')} AS latitude, {duck_double('longitude')} AS longitude,
    {duck_double('velocidade')} AS velocidade, {duck_double('direcao')} AS direcao,
    id_linha, nome_linha, CAST(data_ingestao AS TIMESTAMP) AS data_ingestao, ingest_date
  FROM {source})"""


TYPED_CTE = typed_cte()

STATUS_CTE = """statused AS (
  SELECT *, CASE
      WHEN id_veiculo IS NULL OR timestamp_posicao IS NULL OR latitude IS NULL
           OR longitude IS NULL THEN 'missing_field'
      WHEN NOT (latitude BETWEEN -20.05::DOUBLE AND -19.75::DOUBLE
                AND longitude BETWEEN -44.05::DOUBLE AND -43.85::DOUBLE) THEN 'off_grid'
      WHEN velocidade > 100::DOUBLE THEN 'speed_outlier'
      WHEN velocidade IS NULL THEN 'missing_speed' END AS pre
  FROM typed)"""

RANKED_CTE = """ranked AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
      WHEN row_number() OVER (PARTITION BY pre, id_veiculo, timestamp_posicao
                              ORDER BY data_ingestao DESC NULLS LAST, record_id DESC) = 1
      THEN 'silver' ELSE 'superseded' END AS status
  FROM statused)"""

SILVER_CTE = """silver AS (
  SELECT record_id, id_veiculo, timestamp_posicao, latitude, longitude, velocidade, direcao,
         id_linha, nome_linha, data_ingestao, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao
  FROM ranked WHERE status = 'silver')"""

SILVER_CHAIN = f"{STATUS_CTE},\n{RANKED_CTE},\n{SILVER_CTE}\n"
SILVER_WITH = f"WITH {TYPED_CTE},\n{SILVER_CHAIN}"

CONFORM_SCHEMA_SQL = f"WITH {TYPED_CTE}\nSELECT * FROM typed"

PARSE_FIX_TIME_SQL = (
    f"SELECT record_id, timestamp_posicao AS fix_text, "
    f"{duck_fix_time('timestamp_posicao')} AS fix_time FROM bronze_positions")

REQUIRE_FIELDS_SQL = (
    f"WITH {TYPED_CTE}\nSELECT * FROM typed WHERE id_veiculo IS NOT NULL "
    "AND timestamp_posicao IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")

GEOFENCE_INSIDE_SQL = (
    f"WITH {TYPED_CTE},\n{STATUS_CTE}\nSELECT * EXCLUDE (pre) FROM statused "
    "WHERE pre IS NULL OR pre IN ('speed_outlier', 'missing_speed')")

QUARANTINE_OFF_GRID_SQL = (
    f"WITH {TYPED_CTE},\n{STATUS_CTE}\nSELECT * EXCLUDE (pre) FROM statused WHERE pre = 'off_grid'")

SPEED_VALID_SQL = (
    f"WITH {TYPED_CTE},\n{STATUS_CTE}\nSELECT * EXCLUDE (pre) FROM statused WHERE pre IS NULL")

SPEED_OUTLIER_ROWS_SQL = (
    f"WITH {TYPED_CTE},\n{STATUS_CTE}\nSELECT * EXCLUDE (pre) FROM statused "
    "WHERE pre = 'speed_outlier'")

SILVER_ROWS_SQL = SILVER_WITH + "SELECT * FROM silver"

CLASSIFY_FIX_STATUS_SQL = SILVER_WITH + "SELECT record_id, data_ingestao, status FROM ranked"

LATEST_COPY_PER_FIX_SQL = f"""WITH {TYPED_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_veiculo, timestamp_posicao
                               ORDER BY data_ingestao DESC NULLS LAST, record_id DESC) AS rn
  FROM typed) WHERE rn = 1"""

FUNNEL_TAIL = """, names AS (
  SELECT * FROM (VALUES ('missing_field', 1), ('off_grid', 2), ('speed_outlier', 3),
                        ('missing_speed', 4), ('superseded', 5), ('silver', 6)) AS t(status, o))
SELECT n.status, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM names n LEFT JOIN (SELECT status, count(*) AS rows FROM ranked GROUP BY status) c
  ON n.status = c.status
ORDER BY n.o"""

QUALITY_FUNNEL_SQL = SILVER_WITH + FUNNEL_TAIL

FUNNEL_BY_INGEST_DAY_SQL = SILVER_WITH + (
    "SELECT ingest_date, status, count(*) AS rows FROM ranked GROUP BY ingest_date, status")
