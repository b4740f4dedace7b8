"""Bronze -> Silver -> Gold jobs: full builds, refreshes, merges and compaction.

Table layout under one root (any Hadoop URI):

``bronze/ingest_date=D/``
    landed feed records, text payload, appended per batch;
``rejects/status=S/ingest_date=D/``
    the quarantine (complete rows outside the city box) and the outliers (in-box
    rows above the speed limit);
``silver/data_posicao=YYYY-MM-DD/``
    one winning row per fix key;
``gold/<table>/``
    the Gold tables; those with a day are partitioned by month.

Every table changes all at once (:mod:`transitlake.sources.versions`): a stop at any
moment leaves its old or its new rows, never a mix, and a job may read the table that
it replaces.  Refreshes replace only the partitions they recompute.  Bronze keeps, with
its rows, which fix days each ingest date holds and the largest id, so that a refresh
reads no other ingest dates.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake import schema as S
from transitlake.operators import marts
from transitlake.operators.conform import conform_schema
from transitlake.operators.changes import withdrawal_changes
from transitlake.operators.profiles import ingest_day_gate, touched_days
from transitlake.operators.marts import CELLS_WITH, VEHICLE_DAILY_STATS_SQL
from transitlake.operators.quality import (
    FUNNEL_TAIL,
    REPLACED_ON,
    SILVER_CHAIN,
    SILVER_WITH,
    copies_over_time,
    duck_fix_time,
    typed_cte,
    funnel_rows,
    latest_copy,
    precheck_status,
    silver_from_typed,
    with_status_once,
)
from transitlake.functions.parsing import day_key, parse_fix_time
from transitlake.plans import fs
from transitlake.rules import DEFAULT_RULES, Rules
from transitlake.sources import feed, versions
from transitlake.sources.feed import LANDED_PAGES_CTE
from transitlake.sources.tables import read_bronze, read_silver, read_table

log = logging.getLogger(__name__)

GOLD_TABLES = ("speed_by_zone", "speed_by_line_day", "vehicle_daily_stats")
DAY_KEYED_GOLD = ("speed_by_line_day", "vehicle_daily_stats")
GOLD_MONTH = "mes_posicao"
REJECT_STATUSES = (S.OFF_GRID, S.SPEED_OUTLIER)
#: Landed rows for each part of a day in a replay: the most in one task if all fell on one day.
HISTORY_PART_ROWS = 25_000_000


@dataclass(frozen=True)
class TablePaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def fetched(self) -> str:
        return f"{self.root}/fetched_pages"


class StopRequested(RuntimeError):
    """Raised by a build asked to stop after a given step (used to test restarts)."""


def reject_rows(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Off-grid and over-limit rows with their status, for the reject tables."""
    return with_status_once(typed, rules).filter(F.col(S.STATUS).isin(*REJECT_STATUSES))


def _read_rejects(spark: SparkSession, paths: TablePaths, status: str) -> DataFrame:
    schema = T.StructType([*S.TYPED_SCHEMA.fields, T.StructField(S.STATUS, T.StringType())])
    rows = read_table(spark, paths.rejects, schema).where(F.col(S.STATUS) == status)
    return rows.select(*S.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, paths: TablePaths) -> DataFrame:
    return _read_rejects(spark, paths, S.OFF_GRID)


def read_outliers(spark: SparkSession, paths: TablePaths) -> DataFrame:
    return _read_rejects(spark, paths, S.SPEED_OUTLIER)


def write_rejects(bronze: DataFrame, paths: TablePaths, rules: Rules = DEFAULT_RULES) -> None:
    """Replace the quarantine and the outliers by those of the given landed rows."""
    versions.replace_table(reject_rows(conform_schema(bronze, rules), rules), paths.rejects,
                           (S.STATUS, S.INGEST_DATE))


def replace_rejects_of(batch: DataFrame, paths: TablePaths, ingest_date, rules: Rules = DEFAULT_RULES) -> None:
    """Replace the rejects of one ingest date by those among its typed rows."""
    gone = [f"{S.STATUS}={s}/{S.INGEST_DATE}={ingest_date}" for s in REJECT_STATUSES]
    versions.replace_parts(reject_rows(batch, rules), paths.rejects, (S.STATUS, S.INGEST_DATE), gone)


# --- Bronze -------------------------------------------------------------------------------


def _landing_facts(known: dict, landed: DataFrame) -> dict:
    """The largest id, and the fix days of each ingest date: a few short lists a date."""
    day = day_key(parse_fix_time(S.FIX_TIME))
    rows = landed.groupBy(F.col(S.INGEST_DATE).cast("string")).agg(
        F.max(S.RECORD_ID), F.collect_set(day)).collect()
    days = {d: set(v) for d, v in known.get("fix_days", {}).items()}
    for date, _, found in rows:
        days.setdefault(str(date), set()).update(found)
    ids = [known.get("last_id"), *(top for _, top, _ in rows)]
    return {**known, "last_id": max((i for i in ids if i is not None), default=None),
            "fix_days": {d: sorted(v) for d, v in days.items()}}


def land_bronze(spark: SparkSession, batch: DataFrame, paths: TablePaths) -> None:
    """Append landed rows to Bronze, one folder per ingest date; readers see all or none."""
    versions.append(batch.select(*S.BRONZE_COLUMNS), paths.bronze, (S.INGEST_DATE,), _landing_facts)


def trusted_bronze(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """All landed rows but those of withdrawn ingest dates."""
    withdrawn = versions.load(spark, paths.bronze).notes.get("withdrawn", [])
    rows = read_bronze(spark, paths.bronze)
    return rows.where(~F.col(S.INGEST_DATE).isin([_dt.date.fromisoformat(d) for d in withdrawn])) if withdrawn else rows


def bronze_of_days(spark: SparkSession, paths: TablePaths, days: Iterable[str],
                   also: str | None = None) -> DataFrame:
    """Landed rows of the ingest dates on which fixes of the given days landed.

    Withdrawn dates are left out, except ``also``.
    """
    days = set(days)
    notes = versions.load(spark, paths.bronze).notes
    out = set(notes.get("withdrawn", [])) - {also}
    dates = [_dt.date.fromisoformat(d) for d, found in notes.get("fix_days", {}).items()
             if d not in out and not days.isdisjoint(found)]
    return read_bronze(spark, paths.bronze).where(F.col(S.INGEST_DATE).isin(dates))


def next_record_id(bronze: DataFrame) -> int:
    """One above the largest landed ``record_id`` (0 for an empty Bronze)."""
    top = bronze.agg(F.max(S.RECORD_ID)).first()[0]
    return 0 if top is None else int(top) + 1


def _next_id_of(spark: SparkSession, paths: TablePaths) -> int:
    """As :func:`next_record_id` for the stored Bronze, whose largest id is on record."""
    top = versions.load(spark, paths.bronze).notes.get("last_id")
    return next_record_id(read_bronze(spark, paths.bronze)) if top is None else top + 1


class IncompleteFeed(RuntimeError):
    """Some requests of the feed got no usable answer; what did arrive has been landed."""


@dataclass
class IngestReport:
    batch_time: _dt.datetime
    pages: int
    unusable_pages: int
    records: int
    #: Requests without any usable answer: their records are missing from the batch.
    missing_requests: int

    @property
    def failed(self) -> bool:
        return self.missing_requests > 0


def store_pages(spark: SparkSession, pages: DataFrame, paths: TablePaths) -> DataFrame:
    """Write fetched pages down and read them back, so that a live feed is asked only once."""
    folder = f"{paths.fetched}/{uuid.uuid4().hex}"
    pages.write.parquet(folder)
    return spark.read.schema(pages.schema).parquet(folder)


def ingest_pages(spark: SparkSession, pages: DataFrame, paths: TablePaths,
                 batch_time: _dt.datetime, history: DataFrame | None = None,
                 strict: bool = False) -> tuple[DataFrame, IngestReport]:
    """Land the records of fetched pages as one Bronze batch stamped ``batch_time``.

    The pages are stored first. An empty batch writes nothing. Requests that got no usable
    answer make the report ``failed``; ``last_ingest`` in the tables' root says so too, and with
    ``strict`` the job ends in :class:`IncompleteFeed` after landing the rest. Ids continue above
    ``history``, by default the stored Bronze.
    """
    pages = store_pages(spark, pages, paths)
    counted = pages.withColumn("n", feed.usable_records(pages))
    requests = counted.groupBy("resource_id", "request_offset").agg(
        F.count(F.lit(1)).alias("pages"), F.count("n").alias("usable"), F.sum("n").alias("records"),
        F.max("n").alias("most"), F.min(F.when(F.col("n").isNotNull(), F.col("page_id"))).alias("first"))
    total = requests.agg(
        F.sum("pages").alias("pages"), F.sum("usable").alias("usable"),
        F.sum("records").alias("records"), F.max("most").alias("most"),
        F.min("first").alias("first"), F.count_if(F.col("usable") == 0).alias("missing")).first()
    n_pages, records = total["pages"] or 0, total["records"] or 0
    report = IngestReport(batch_time, n_pages, n_pages - (total["usable"] or 0), records,
                          total["missing"])
    if report.failed:
        log.warning("%d feed requests got no usable answer", report.missing_requests)
    first = _next_id_of(spark, paths) if history is None else next_record_id(history)
    stride = (total["most"] or 0) + 1
    batch = feed.records_to_bronze(feed.page_records(pages, keep_extra=False), batch_time,
                                   first - (total["first"] or 0) * stride, stride)
    if records:
        land_bronze(spark, batch, paths)
    fs.write_text(spark, f"{paths.root}/last_ingest.json", json.dumps(
        {"state": "failed" if report.failed else "done", "batch_time": str(batch_time),
         "records": int(records), "missing_requests": int(report.missing_requests)}))
    if strict and report.failed:
        raise IncompleteFeed(f"{report.missing_requests} feed requests got no usable answer")
    return batch, report


def compact_bronze(spark: SparkSession, paths: TablePaths, start=None, end=None) -> list:
    """Rewrite Bronze ingest-date partitions into fewer, larger files, rows unchanged.

    Only the partitions in ``[start, end]`` (all by default) are read.  Readers see their old
    files until all new ones are there.  Returns the rewritten dates.
    """
    src = read_bronze(spark, paths.bronze, start, end)
    dates = sorted(r[0] for r in src.select(S.INGEST_DATE).distinct().collect())
    if dates:
        versions.replace_parts(src, paths.bronze, (S.INGEST_DATE,))
    return dates


# --- Silver -------------------------------------------------------------------------------


@dataclass
class BuildReport:
    counts: dict

    def rows(self):
        return [(s, int(self.counts.get(s, 0))) for s in S.STATUSES]


def build_silver(spark: SparkSession, bronze: DataFrame, paths: TablePaths,
                 rules: Rules = DEFAULT_RULES, stop_after: str | None = None) -> BuildReport:
    """Full Bronze -> Silver build: rejects, then Silver, each replacing its table.

    Two passes over Bronze: the reject write observes the counts of every
    row-local status on the way, and the Silver write observes the kept rows;
    ``superseded`` is the valid rows minus the kept ones.  Each write replaces
    its whole table, so rerunning after a stop at any point (``stop_after``
    simulates one) leaves exactly one clean run's tables.
    """
    marker = f"{paths.root}/_silver_build.json"
    fs.write_text(spark, marker, json.dumps({"state": "running"}))
    typed = conform_schema(bronze, rules)
    pre = precheck_status(rules)
    obs = Observation("transitlake_statuses")
    counted = typed.withColumn(S.STATUS, pre).observe(
        obs,
        *[F.count_if(F.col(S.STATUS) == s).alias(s) for s in
          (S.MISSING_FIELD, S.OFF_GRID, S.SPEED_OUTLIER, S.MISSING_SPEED)],
        F.count_if(F.col(S.STATUS).isNull()).alias("valid"),
    )
    versions.replace_table(counted.filter(F.col(S.STATUS).isin(*REJECT_STATUSES)), paths.rejects,
                           (S.STATUS, S.INGEST_DATE))
    if stop_after == "rejects":
        raise StopRequested("stopped after the reject tables")
    kept = Observation("transitlake_silver")
    silver = silver_from_typed(typed, rules).observe(kept, F.count(F.lit(1)).alias("silver"))
    versions.replace_table(silver, paths.silver, (S.FIX_DAY,))
    counts = dict(obs.get)
    counts[S.SILVER] = kept.get["silver"]
    counts[S.SUPERSEDED] = counts.pop("valid") - counts[S.SILVER]
    fs.write_text(spark, marker, json.dumps(
        {"state": "done", "counts": {k: int(v) for k, v in counts.items()}}))
    return BuildReport(counts)


def write_silver(bronze: DataFrame, paths: TablePaths, rules: Rules = DEFAULT_RULES) -> None:
    """Replace Silver alone, for jobs that need it stored but not the rejects."""
    versions.replace_table(silver_from_typed(conform_schema(bronze, rules), rules), paths.silver,
                           (S.FIX_DAY,))


def resume_silver_build(spark: SparkSession, bronze: DataFrame, paths: TablePaths,
                        rules: Rules = DEFAULT_RULES) -> BuildReport:
    """Finish a Silver build that may have stopped part-way.

    Each build marks itself running when it starts and done after its last
    table.  Unless the marker says done, the partial output of the stopped
    run is overwritten by a full build.
    """
    text = fs.read_text(spark, f"{paths.root}/_silver_build.json")
    state = json.loads(text) if text else {}
    if state.get("state") == "done":
        return BuildReport(state["counts"])
    return build_silver(spark, bronze, paths, rules)


def batch_touched_days(bronze: DataFrame, ingest_date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    batch = bronze.filter(F.col(S.INGEST_DATE) == F.lit(ingest_date).cast("date"))
    return touched_days(batch, rules)


def fix_days_of_batch(bronze: DataFrame, ingest_date, rules: Rules = DEFAULT_RULES) -> list[str]:
    """Fix days touched by one ingest batch, as a sorted list.

    The list holds distinct calendar days, so it stays small for any history
    (a few thousand at most) and can be used as a literal partition filter.
    """
    days = batch_touched_days(bronze, ingest_date, rules).select(S.FIX_DAY).collect()
    return sorted(r[0] for r in days)


def refresh_touched_days(spark: SparkSession, bronze: DataFrame, paths: TablePaths, ingest_date,
                         rules: Rules = DEFAULT_RULES, days: list[str] | None = None,
                         rejects: bool = True) -> DataFrame:
    """Rebuild only the Silver days that one ingest batch touches.

    The touched days are the fix days of the batch's parsable rows.  Those
    days are recomputed from every landed row whose fix falls on them,
    whatever its ingest date, and their Silver partitions are replaced; the
    batch's reject partitions are replaced too.  Other days are left alone,
    and running it twice leaves the same tables as once.
    """
    if days is None:
        days = fix_days_of_batch(bronze, ingest_date, rules)
    typed = conform_schema(bronze, rules)
    if rejects:
        batch = typed.filter(F.col(S.INGEST_DATE) == F.lit(ingest_date).cast("date"))
        replace_rejects_of(batch, paths, ingest_date, rules)
    if days:
        on_days = typed.filter(day_key(F.col(S.FIX_TIME)).isin(*days))
        versions.replace_parts(silver_from_typed(on_days, rules), paths.silver, (S.FIX_DAY,),
                               [f"{S.FIX_DAY}={d}" for d in days])
    return read_silver(spark, paths.silver).filter(F.col(S.FIX_DAY).isin(*days))


def refresh_stored_days(spark: SparkSession, paths: TablePaths, ingest_date,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As :func:`refresh_touched_days` over the stored Bronze, reading only the ingest dates needed."""
    days = versions.load(spark, paths.bronze).notes.get("fix_days", {}).get(str(ingest_date), [])
    return refresh_touched_days(spark, bronze_of_days(spark, paths, days), paths, ingest_date, rules, days)


def upsert_batch(spark: SparkSession, batch_bronze: DataFrame, paths: TablePaths,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge one ingest batch into Silver by fix key, keeping each key's winner.

    Only the Silver partitions of the days that the batch's valid rows fall on are read,
    merged with the batch and replaced; the batch's rejects replace those of its ingest
    dates.  Merging the same batch again changes nothing.
    """
    typed = conform_schema(batch_bronze, rules)
    valid = silver_from_typed(typed, rules)
    days = [r[0] for r in valid.select(S.FIX_DAY).distinct().collect()]
    current = read_silver(spark, paths.silver).filter(F.col(S.FIX_DAY).isin(days))
    versions.replace_parts(reject_rows(typed, rules), paths.rejects, (S.STATUS, S.INGEST_DATE))
    versions.replace_parts(latest_copy(current.unionByName(valid)), paths.silver, (S.FIX_DAY,))
    return read_silver(spark, paths.silver)


def rebuild_by_ingest_day(spark: SparkSession, bronze: DataFrame, paths: TablePaths,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replay landed history one ingest date at a time.

    Round ``d`` rebuilds the Silver days that the rows landed on ``d`` touch, from
    all rows landed up to ``d``; the end state equals a full build.  Valid rows are
    typed and ranked once, into a table by fix day that tells when each copy was replaced,
    so a round reads only its own days and picks their winners without a shuffle.
    """
    write_rejects(bronze, paths, rules)
    history = f"{paths.root}/_valid_by_day/{uuid.uuid4().hex}"
    valid = (with_status_once(conform_schema(bronze, rules), rules).where(F.col(S.STATUS).isNull())
             .drop(S.STATUS).withColumn(S.FIX_DAY, day_key(S.FIX_TIME)))
    copies = copies_over_time(valid, 1 + bronze.count() // HISTORY_PART_ROWS)
    copies.write.partitionBy(S.FIX_DAY).parquet(history)
    copies = spark.read.schema(copies.schema).parquet(history)
    rounds = (copies.groupBy(S.INGEST_DATE).agg(F.collect_set(S.FIX_DAY).alias("days"))
              .orderBy(S.INGEST_DATE).collect())
    for landed_on, days in rounds:
        date = F.lit(landed_on).cast("date")
        winners = copies.where(F.col(S.FIX_DAY).isin(days) & (F.col(S.INGEST_DATE) <= date)
                               & (F.col(REPLACED_ON).isNull() | (F.col(REPLACED_ON) > date)))
        versions.replace_parts(winners.select(*S.SILVER_COLUMNS), paths.silver, (S.FIX_DAY,), as_dealt=True)
    return read_silver(spark, paths.silver)


# --- Gold ---------------------------------------------------------------------------------


def gold_frames(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    return {
        "speed_by_zone": marts.speed_by_zone(silver, rules),
        "speed_by_line_day": marts.speed_by_line_day(silver),
        "vehicle_daily_stats": marts.vehicle_daily_stats(silver),
    }


_GOLD_COLUMNS = {
    "speed_by_zone": ("zone_lat", "zone_lon", "velocidade_media", "velocidade_max",
                      "velocidade_min", "total_registros"),
    "speed_by_line_day": (S.LINE, S.LINE_NAME, S.FIX_DAY, "velocidade_media", "total_registros",
                          "total_veiculos"),
    "vehicle_daily_stats": (S.VEHICLE, S.FIX_DAY, "velocidade_media", "total_registros",
                            "total_linhas", "velocidade_max"),
}


_GOLD_SCHEMAS = {
    "speed_by_zone": "zone_lat double, zone_lon double, velocidade_media double, "
                     "velocidade_max double, velocidade_min double, total_registros bigint",
    "speed_by_line_day": "id_linha string, nome_linha string, data_posicao string, "
                         "velocidade_media double, total_registros bigint, total_veiculos bigint",
    "vehicle_daily_stats": "id_veiculo string, data_posicao string, velocidade_media double, "
                           "total_registros bigint, total_linhas bigint, velocidade_max double",
}


def read_gold(spark: SparkSession, paths: TablePaths, table: str) -> DataFrame:
    schema = spark.createDataFrame([], _GOLD_SCHEMAS[table]).schema
    return read_table(spark, paths.gold(table), schema).select(*_GOLD_COLUMNS[table])


def _by_month(frame: DataFrame, table: str) -> tuple[DataFrame, tuple[str, ...]]:
    if table not in DAY_KEYED_GOLD:
        return frame, ()
    return frame.withColumn(GOLD_MONTH, F.substring(S.FIX_DAY, 1, 7)), (GOLD_MONTH,)


def write_gold(spark: SparkSession, silver: DataFrame, paths: TablePaths, table: str,
               rules: Rules = DEFAULT_RULES) -> None:
    """Write one Gold table from Silver, replacing its earlier content."""
    frame, partition_by = _by_month(gold_frames(silver, rules)[table], table)
    versions.replace_table(frame, paths.gold(table), partition_by)


def replace_gold_days(spark: SparkSession, paths: TablePaths, silver_of_days: DataFrame,
                      days: list[str], rules: Rules = DEFAULT_RULES) -> None:
    """Replace the rows of ``days`` in the day-keyed Gold tables.

    Only the months of these days are rewritten; files of other months stay as they are.
    """
    if not days:
        return
    months = sorted({d[:7] for d in days})
    frames = gold_frames(silver_of_days, rules)
    for name in DAY_KEYED_GOLD:
        schema = spark.createDataFrame([], f"{_GOLD_SCHEMAS[name]}, {GOLD_MONTH} string").schema
        kept = read_table(spark, paths.gold(name), schema).filter(
            F.col(GOLD_MONTH).isin(months) & ~F.col(S.FIX_DAY).isin(*days))
        frame, partition_by = _by_month(frames[name], name)
        versions.replace_parts(kept.unionByName(frame), paths.gold(name), partition_by,
                               [f"{GOLD_MONTH}={m}" for m in months])


def silver_to_gold(spark: SparkSession, silver: DataFrame, paths: TablePaths,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write the three Gold tables, each replacing its earlier content.

    Returns one row per table with the rows written and the sum of its
    ``total_registros``, both observed during the write itself.
    """
    out = []
    for name, frame in gold_frames(silver, rules).items():
        obs = Observation(f"transitlake_{name}")
        frame = frame.observe(obs, F.count(F.lit(1)).alias("n"),
                              F.sum("total_registros").alias("total"))
        frame, partition_by = _by_month(frame, name)
        versions.replace_table(frame, paths.gold(name), partition_by)
        m = obs.get
        out.append((name, int(m["n"]), int(m["total"] or 0)))
    return spark.createDataFrame(out, "table_name string, row_count bigint, total_registros bigint")


def refresh_gold_touched_days(spark: SparkSession, paths: TablePaths, days: list[str],
                              rules: Rules = DEFAULT_RULES) -> None:
    """Recompute the day-keyed Gold rows of the touched days; rebuild zones whole.

    The touched Silver partitions are read through a literal partition
    filter.  The cell table has no day key and rounded means cannot be
    merged, so it is recomputed from all of Silver.
    """
    silver = read_silver(spark, paths.silver)
    replace_gold_days(spark, paths, silver.filter(F.col(S.FIX_DAY).isin(*days)), days, rules)
    write_gold(spark, silver, paths, "speed_by_zone", rules)


# --- Daily entry point --------------------------------------------------------------------


def daily_run(spark: SparkSession, pages: DataFrame, paths: TablePaths,
              batch_time: _dt.datetime, rules: Rules = DEFAULT_RULES, strict: bool = False) -> DataFrame:
    """Land new pages, refresh touched Silver days and Gold, return the funnel.

    The funnel counts every combined landed row under the ordered rules in
    one aggregation over Bronze.  With ``strict``, a feed with missing pages ends in
    :class:`IncompleteFeed`, once all layers hold what did arrive.
    """
    _, report = ingest_pages(spark, pages, paths, batch_time)
    if report.records > 0:
        refresh_stored_days(spark, paths, batch_time.date(), rules)
    silver_to_gold(spark, read_silver(spark, paths.silver), paths, rules)
    if strict and report.failed:
        raise IncompleteFeed(f"{report.missing_requests} feed requests got no usable answer")
    return funnel_rows(spark, conform_schema(trusted_bronze(spark, paths), rules), rules)


# --- Faulty ingests -----------------------------------------------------------------------


def withdraw_ingest_date(spark: SparkSession, paths: TablePaths, ingest_date: _dt.date,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Take what landed on one date out of Silver, the rejects and Gold; list what Silver loses.

    Bronze keeps the rows and notes the date as withdrawn first, so every later refresh leaves it
    out, and running this again after a stop finishes the work.  Rows that land on a withdrawn date
    later stay out too.  Only ingest dates that share fix days with this one are read.
    """
    date = str(ingest_date)
    notes = versions.load(spark, paths.bronze).notes
    withdrawn = {*notes.get("withdrawn", []), date}
    versions.set_notes(spark, paths.bronze, {**notes, "withdrawn": sorted(withdrawn)})
    days = notes.get("fix_days", {}).get(date, [])
    refresh_stored_days(spark, paths, ingest_date, rules)
    refresh_gold_touched_days(spark, paths, days, rules)
    concerned = conform_schema(bronze_of_days(spark, paths, days, also=date), rules)
    return withdrawal_changes(concerned.where(day_key(S.FIX_TIME).isin(days)), ingest_date, rules)


def publish_gated_gold(spark: SparkSession, bronze: DataFrame, paths: TablePaths,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build Gold without the rows landed on held days; return the days with their verdicts.

    Silver stays as it is: Gold comes from a copy without those days, stored beside it.
    """
    typed = conform_schema(bronze, rules)
    gate = ingest_day_gate(typed, rules)
    folder = f"{paths.root}/gate/{uuid.uuid4().hex}"
    gate.coalesce(1).write.parquet(f"{folder}/days")
    gate = spark.read.schema(gate.schema).parquet(f"{folder}/days")
    held = [r[0] for r in gate.where("held").select(S.INGEST_DATE).collect()]
    passed = typed.where(~F.col(S.INGEST_DATE).isin(held)) if held else typed
    silver = silver_from_typed(passed, rules)
    silver.write.parquet(f"{folder}/silver")
    silver_to_gold(spark, spark.read.schema(silver.schema).parquet(f"{folder}/silver"), paths, rules)
    return gate


# --- Going back ---------------------------------------------------------------------------


def table_versions(spark: SparkSession, paths: TablePaths) -> dict[str, int]:
    """The newest version of Silver and of each Gold table, to go back to later."""
    roots = (paths.silver, *map(paths.gold, GOLD_TABLES))
    return {root: versions.load(spark, root).number for root in roots}


def roll_back(spark: SparkSession, paths: TablePaths, to: dict[str, int]) -> None:
    """Set Silver and the Gold tables to the versions that :func:`table_versions` gave.

    The aim is on record before the first table changes, so :func:`finish_roll_back` can end what a
    stop interrupted.  The versions set aside stay readable.
    """
    aim = {"rows": {root: _rows_of(versions.load(spark, root, n)) for root, n in to.items()}, "to": to}
    fs.write_text(spark, f"{paths.root}/roll_back.json", json.dumps(aim))
    finish_roll_back(spark, paths)


def _rows_of(version: versions.Version) -> list[str]:
    return sorted(f"{w.folder}/{part}" for w in version.writes for part in w.parts)


def finish_roll_back(spark: SparkSession, paths: TablePaths) -> None:
    """Switch the tables that a roll-back has not reached yet."""
    file = f"{paths.root}/roll_back.json"
    aim = json.loads(fs.read_text(spark, file) or "{}")
    for root, number in aim.get("to", {}).items():
        if _rows_of(versions.load(spark, root)) != aim["rows"][root]:
            versions.go_to(spark, root, number)
    fs.write_text(spark, file, "{}")


# Check SQL (DuckDB dialect): the expected result of what the layer jobs leave behind.

_LATEST_DAYS = f"""touched AS (
  SELECT DISTINCT strftime({duck_fix_time('timestamp_posicao')}, '%Y-%m-%d') AS day
  FROM bronze_positions WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_positions)
    AND {duck_fix_time('timestamp_posicao')} IS NOT NULL)"""

REFRESH_TOUCHED_DAYS_SQL = (
    SILVER_WITH + ", " + _LATEST_DAYS
    + "\nSELECT * FROM silver WHERE data_posicao IN (SELECT day FROM touched)")

REFRESH_GOLD_TOUCHED_DAYS_SQL = (
    "WITH v AS (" + VEHICLE_DAILY_STATS_SQL + "),\n" + _LATEST_DAYS
    + "\nSELECT * FROM v WHERE data_posicao IN (SELECT day FROM touched)")

SILVER_TO_GOLD_SQL = CELLS_WITH + """SELECT 'speed_by_zone' AS table_name,
  (SELECT count(*) FROM (SELECT DISTINCT ilat, ilon FROM cells)) AS row_count,
  (SELECT count(*) FROM silver) AS total_registros
UNION ALL SELECT 'speed_by_line_day',
  (SELECT count(*) FROM (SELECT DISTINCT id_linha, nome_linha, data_posicao FROM silver)),
  (SELECT count(*) FROM silver)
UNION ALL SELECT 'vehicle_daily_stats',
  (SELECT count(*) FROM (SELECT DISTINCT id_veiculo, data_posicao FROM silver)),
  (SELECT count(*) FROM silver)"""

DAILY_RUN_SQL = (
    "WITH " + LANDED_PAGES_CTE + """,
combined AS (
  SELECT record_id, id_veiculo, timestamp_posicao, latitude, longitude, velocidade, direcao,
         id_linha, nome_linha, CAST(data_ingestao AS TIMESTAMP) AS data_ingestao, ingest_date
  FROM bronze_positions
  UNION ALL
  SELECT record_id, id_veiculo, timestamp_posicao, latitude, longitude, velocidade, direcao,
         id_linha, nome_linha, data_ingestao, ingest_date FROM landed),
""" + typed_cte("combined") + ",\n" + SILVER_CHAIN + FUNNEL_TAIL)
