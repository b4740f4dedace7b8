"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder holding ``bronze_positions``,
``feed_pages`` and ``trip_schedule`` (one Parquet file or folder each), runs
one operator or layer job over the whole tables and returns its result.
Jobs that write tables do so under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.operators import (
    approx,
    changes,
    journeys,
    marts,
    profiles,
    quality,
    repairs,
    schedule,
    stops,
    topk,
    trips,
)
from transitlake.operators.conform import conform_schema, parse_fix_times
from transitlake.plans import fs, layers
from transitlake.plans.workspace import fresh_root, utc_session
from transitlake.sources import coverage, feed
from transitlake.sources.tables import bronze_scan, read_landed, read_silver, silver_scan

BRONZE_TABLE = "bronze_positions"
PAGES_TABLE = "feed_pages"
SCHEDULE_TABLE = "trip_schedule"
STOPS_TABLE = "trip_stops"
FETCHES_TABLE = "feed_fetches"


# --- inputs -------------------------------------------------------------------------------


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The landed position records, with Bronze column types."""
    return read_landed(utc_session(spark), f"{folder}/{BRONZE_TABLE}.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The fetched feed pages, with their declared column types."""
    from transitlake.streaming.pages import PAGE_SCHEMA

    df = utc_session(spark).read.parquet(f"{folder}/{PAGES_TABLE}.parquet")
    return df.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in PAGE_SCHEMA.split(", ")])


def trip_plan(spark: SparkSession, folder: str) -> DataFrame:
    return utc_session(spark).read.parquet(f"{folder}/{SCHEDULE_TABLE}.parquet")


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return conform_schema(bronze(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver computed from the landed rows, without writing it."""
    return quality.silver_from_typed(typed(spark, folder))


def latest_ingest_date(df: DataFrame):
    return df.agg(F.max(S.INGEST_DATE)).first()[0]


def ingest_range(df: DataFrame):
    r = df.agg(F.min(S.INGEST_DATE), F.max(S.INGEST_DATE)).first()
    return r[0], r[1]


def feed_batch_time(spark: SparkSession, folder: str) -> _dt.datetime:
    """Stamp for landing the fetched pages: one second after the last fetch or landing."""
    last_fetch = pages(spark, folder).agg(F.max("fetched_at")).first()[0]
    last_land = bronze(spark, folder).agg(F.max(S.INGEST_TIME)).first()[0]
    stamps = [t for t in (last_fetch, last_land) if t is not None]
    top = max(stamps) if stamps else _dt.datetime(1970, 1, 1)
    return top.replace(microsecond=0) + _dt.timedelta(seconds=1)


# --- typing and rules ---------------------------------------------------------------------


def conform_schema_job(spark, folder):
    return typed(spark, folder)


def parse_fix_time_job(spark, folder):
    return parse_fix_times(bronze(spark, folder))


def require_fields_job(spark, folder):
    return quality.require_fields(typed(spark, folder))


def geofence_inside_job(spark, folder):
    return quality.geofence_inside(quality.require_fields(typed(spark, folder)))


def speed_valid_job(spark, folder):
    return quality.speed_valid(quality.geofence_inside(quality.require_fields(typed(spark, folder))))


def _built(spark, folder, name):
    paths = layers.TablePaths(fresh_root(spark, name))
    layers.build_silver(spark, bronze(spark, folder), paths)
    return paths


def _rejected(spark, folder, name):
    paths = layers.TablePaths(fresh_root(spark, name))
    layers.write_rejects(bronze(spark, folder), paths)
    return paths


def quarantine_off_grid_job(spark, folder):
    """The quarantine table as written, read back."""
    paths = _rejected(spark, folder, "quarantine")
    return layers.read_quarantine(spark, paths)


def speed_outlier_rows_job(spark, folder):
    """The outliers table as written, read back."""
    paths = _rejected(spark, folder, "outliers")
    return layers.read_outliers(spark, paths)


def classify_fix_status_job(spark, folder):
    return quality.classify_status(typed(spark, folder)).select(S.RECORD_ID, S.INGEST_TIME, S.STATUS)


def latest_copy_per_fix_job(spark, folder):
    return quality.latest_copy(typed(spark, folder))


def quality_funnel_job(spark, folder):
    return quality.funnel_rows(spark, typed(spark, folder))


def funnel_by_ingest_day_job(spark, folder):
    return quality.funnel_by_ingest_day(typed(spark, folder))


# --- feed health --------------------------------------------------------------------------


def field_defect_profile_job(spark, folder):
    return profiles.field_defect_profile(bronze(spark, folder))


def resend_conflicts_job(spark, folder):
    return profiles.resend_conflicts(quality.require_fields(typed(spark, folder)))


def replayed_landing_rows_job(spark, folder):
    return profiles.replayed_landing_rows(bronze(spark, folder))


def ingest_latency_by_day_job(spark, folder):
    return profiles.ingest_latency_by_day(bronze(spark, folder))


def days_touched_by_batch_job(spark, folder):
    """Fix days touched by the latest ingest batch."""
    b = bronze(spark, folder)
    return layers.batch_touched_days(b, latest_ingest_date(b))


def bronze_scan_window_job(spark, folder):
    """All landed rows between the first and last ingest date."""
    b = bronze(spark, folder)
    start, end = ingest_range(b)
    return bronze_scan(b, start, end)


def silver_day_scan_job(spark, folder):
    """Stored Silver rows between the first and last fix day."""
    s = _stored_silver(spark, folder, "silver_scan")
    r = s.agg(F.min(S.FIX_DAY), F.max(S.FIX_DAY)).first()
    return silver_scan(s, r[0], r[1])


def _stored_silver(spark, folder, name):
    paths = layers.TablePaths(fresh_root(spark, name))
    layers.write_silver(bronze(spark, folder), paths)
    return read_silver(spark, paths.silver)


# --- feed pages ---------------------------------------------------------------------------


def feed_page_audit_job(spark, folder):
    return feed.page_audit(pages(spark, folder))


def feed_page_records_job(spark, folder):
    return feed.page_records(pages(spark, folder))


def feed_extra_fields_job(spark, folder):
    return feed.extra_field_counts(feed.page_records(pages(spark, folder)))


def feed_resends_of_landed_job(spark, folder):
    return feed.resends_of_landed(feed.page_records(pages(spark, folder), keep_extra=False),
                                  bronze(spark, folder))


def ingest_feed_to_bronze_job(spark, folder):
    """Land all fetched pages as one batch above the landed history.

    Returns the landed batch with each row's page and record position; the
    ids are a function of the pages, so this equals what was written.
    """
    paths = layers.TablePaths(fresh_root(spark, "ingest"))
    t = feed_batch_time(spark, folder)
    batch, _ = layers.ingest_pages(spark, pages(spark, folder), paths, t,
                                   history=bronze(spark, folder))
    return batch


# --- layers -------------------------------------------------------------------------------


def bronze_to_silver_job(spark, folder):
    """Full Silver build into a fresh root; Silver read back."""
    paths = _built(spark, folder, "silver")
    return read_silver(spark, paths.silver)


def silver_to_gold_job(spark, folder):
    """Store Silver once and publish the three Gold tables from it."""
    paths = layers.TablePaths(fresh_root(spark, "gold"))
    return layers.silver_to_gold(spark, _stored_silver(spark, folder, "gold_silver"), paths)


def _gold_table(spark, folder, table):
    paths = layers.TablePaths(fresh_root(spark, table))
    layers.write_gold(spark, silver(spark, folder), paths, table)
    return layers.read_gold(spark, paths, table)


def speed_by_zone_job(spark, folder):
    return _gold_table(spark, folder, "speed_by_zone")


def speed_by_line_day_job(spark, folder):
    return _gold_table(spark, folder, "speed_by_line_day")


def vehicle_daily_stats_job(spark, folder):
    return _gold_table(spark, folder, "vehicle_daily_stats")


def _before_latest(spark, folder, name):
    """Silver built from every batch before the latest one, and that latest date."""
    b = bronze(spark, folder)
    d = latest_ingest_date(b)
    paths = layers.TablePaths(fresh_root(spark, name))
    layers.build_silver(spark, b.filter(F.col(S.INGEST_DATE) < F.lit(d)), paths)
    return b, d, paths


def refresh_touched_days_job(spark, folder):
    """Refresh the Silver days touched by the latest batch on top of the earlier build."""
    b, d, paths = _before_latest(spark, folder, "refresh")
    return layers.refresh_touched_days(spark, b, paths, d)


def upsert_batch_into_silver_job(spark, folder):
    """Merge the latest batch into the Silver built from the earlier ones."""
    b, d, paths = _before_latest(spark, folder, "upsert")
    return layers.upsert_batch(spark, b.filter(F.col(S.INGEST_DATE) == F.lit(d)), paths)


def refresh_gold_touched_days_job(spark, folder):
    """Refresh Silver and the day-keyed Gold rows for the latest batch's days."""
    b, d, paths = _before_latest(spark, folder, "gold_refresh")
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    layers.refresh_touched_days(spark, b, paths, d)
    days = layers.fix_days_of_batch(b, d)
    layers.refresh_gold_touched_days(spark, paths, days)
    gold = layers.read_gold(spark, paths, "vehicle_daily_stats")
    return gold.filter(F.col(S.FIX_DAY).isin(*days))


def resume_after_stop_job(spark, folder):
    """Stop a Silver build after its reject tables, restart it, return Silver."""
    b = bronze(spark, folder)
    paths = layers.TablePaths(fresh_root(spark, "resume"))
    try:
        layers.build_silver(spark, b, paths, stop_after="rejects")
    except layers.StopRequested:
        pass
    layers.resume_silver_build(spark, b, paths)
    return read_silver(spark, paths.silver)


def rebuild_silver_by_ingest_day_job(spark, folder):
    paths = layers.TablePaths(fresh_root(spark, "replay"))
    return layers.rebuild_by_ingest_day(spark, bronze(spark, folder), paths)


def compact_bronze_partitions_job(spark, folder):
    """Land Bronze in two appends (many small files), compact it, read it back."""
    paths = layers.TablePaths(fresh_root(spark, "compact"))
    b = bronze(spark, folder)
    half = F.col(S.RECORD_ID) % 2 == 0
    layers.land_bronze(spark, b.filter(half), paths)
    layers.land_bronze(spark, b.filter(~half), paths)
    layers.compact_bronze(spark, paths)
    return layers.read_bronze(spark, paths.bronze)


def daily_run_job(spark, folder):
    """Land the fetched pages onto the landed history and refresh every layer."""
    paths = layers.TablePaths(fresh_root(spark, "daily"))
    layers.land_bronze(spark, bronze(spark, folder), paths)
    layers.build_silver(spark, layers.read_bronze(spark, paths.bronze), paths)
    return layers.daily_run(spark, pages(spark, folder), paths, feed_batch_time(spark, folder))


# --- Gold analytics -----------------------------------------------------------------------


def fix_grid_cell_job(spark, folder):
    return marts.fix_grid_cell(silver(spark, folder))


def zone_day_speed_job(spark, folder):
    return marts.zone_day_speed(silver(spark, folder))


def zone_hour_profile_job(spark, folder):
    return marts.zone_hour_profile(silver(spark, folder))


def line_hour_speed_job(spark, folder):
    return marts.line_hour_speed(silver(spark, folder))


def stopped_share_by_zone_job(spark, folder):
    return marts.stopped_share_by_zone(silver(spark, folder))


def fleet_activity_by_day_job(spark, folder):
    return marts.fleet_activity_by_day(silver(spark, folder))


def vehicle_line_changes_job(spark, folder):
    return marts.vehicle_line_changes(silver(spark, folder))


def line_name_variants_job(spark, folder):
    return marts.line_name_variants(silver(spark, folder))


def slowest_zones_per_day_job(spark, folder):
    return topk.slowest_zones_per_day(silver(spark, folder))


def busiest_lines_per_day_job(spark, folder):
    return topk.busiest_lines_per_day(silver(spark, folder))


def approx_vehicles_per_line_day_job(spark, folder):
    return approx.approx_vehicles_per_line_day(silver(spark, folder))


def approx_vehicles_by_zone_day_job(spark, folder):
    return approx.approx_vehicles_by_zone_day(silver(spark, folder))


def approx_speed_quantiles_by_zone_job(spark, folder):
    return approx.approx_speed_quantiles_by_zone(silver(spark, folder))


# --- trips --------------------------------------------------------------------------------


def vehicle_distance_job(spark, folder):
    return trips.vehicle_distance(silver(spark, folder))


def line_day_distance_job(spark, folder):
    return trips.line_day_distance(silver(spark, folder))


def vehicle_active_hours_job(spark, folder):
    return trips.vehicle_active_hours(silver(spark, folder))


def stale_vehicles_job(spark, folder):
    return trips.stale_vehicles(silver(spark, folder), bronze(spark, folder))


def lead_time_job(spark, folder):
    return trips.lead_time(silver(spark, folder))


def gps_gaps_job(spark, folder):
    return trips.gps_gaps(silver(spark, folder))


def implied_speed_jumps_job(spark, folder):
    return trips.implied_speed_jumps(silver(spark, folder))


def dwell_periods_job(spark, folder):
    return trips.dwell_periods(silver(spark, folder))


def vehicle_day_report_job(spark, folder):
    return trips.vehicle_day_report(silver(spark, folder))


def punctuality_job(spark, folder):
    return schedule.punctuality(trip_plan(spark, folder), silver(spark, folder))


def punctuality_by_line_day_job(spark, folder):
    return schedule.punctuality_by_line_day(
        schedule.punctuality(trip_plan(spark, folder), silver(spark, folder)))


def missed_trips_job(spark, folder):
    s = silver(spark, folder)
    return schedule.missed_trips(schedule.punctuality(trip_plan(spark, folder), s), s)


def vehicle_trips_job(spark, folder):
    return journeys.vehicle_trips(silver(spark, folder))


def stop_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The planned stop calls of the scheduled trips."""
    return utc_session(spark).read.parquet(f"{folder}/{STOPS_TABLE}.parquet")


def stop_arrivals_job(spark, folder):
    return stops.stop_arrivals(stop_calls(spark, folder), trip_plan(spark, folder), silver(spark, folder))


def trip_completion_job(spark, folder):
    return stops.trip_completion(trip_plan(spark, folder), stop_arrivals_job(spark, folder))


def line_headways_job(spark, folder):
    return stops.line_headways(trip_plan(spark, folder), stop_arrivals_job(spark, folder))


def off_route_fixes_job(spark, folder):
    return stops.off_route_fixes(stop_calls(spark, folder), trip_plan(spark, folder), silver(spark, folder))


# --- changes ------------------------------------------------------------------------------


def silver_change_feed_job(spark, folder):
    """What the last seven days of ingests changed in Silver."""
    until = latest_ingest_date(bronze(spark, folder))
    since = until - _dt.timedelta(days=7) if until else None
    return changes.silver_change_feed(typed(spark, folder), since, until)


def zone_speed_drop_job(spark, folder):
    return changes.zone_speed_drop(silver(spark, folder))


def page_offset_gaps_job(spark, folder):
    return coverage.page_offset_gaps(utc_session(spark).read.parquet(f"{folder}/{FETCHES_TABLE}.parquet"))


def roll_back_silver_job(spark, folder):
    """Publish Silver and Gold as of 90 days ago, replace them by today's, and set them back."""
    b = bronze(spark, folder)
    latest = latest_ingest_date(b)
    earlier = b.where(F.col(S.INGEST_DATE) <= F.lit(latest and latest - _dt.timedelta(days=90)).cast("date"))
    paths = layers.TablePaths(fresh_root(spark, "roll_back"))
    layers.write_silver(earlier, paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    good = layers.table_versions(spark, paths)
    layers.write_silver(b, paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    layers.roll_back(spark, paths, good)
    return read_silver(spark, paths.silver)


def withdraw_batch_job(spark, folder):
    """Build every layer, take the ingest date with the most rows back out, list what Silver loses."""
    b = bronze(spark, folder)
    largest = b.groupBy(S.INGEST_DATE).count().orderBy(F.desc("count"), F.desc(S.INGEST_DATE)).first()
    if largest is None:
        return changes.withdrawal_changes(conform_schema(b), None)
    paths = layers.TablePaths(fresh_root(spark, "withdraw"))
    layers.land_bronze(spark, b, paths)
    layers.build_silver(spark, layers.trusted_bronze(spark, paths), paths)
    layers.silver_to_gold(spark, read_silver(spark, paths.silver), paths)
    return layers.withdraw_ingest_date(spark, paths, largest[0])


def ingest_day_gate_job(spark, folder):
    """Publish Gold without suspicious days of ingests; return every day with its verdict."""
    return layers.publish_gated_gold(spark, bronze(spark, folder), layers.TablePaths(fresh_root(spark, "gate")))


def recover_rejected_fixes_job(spark, folder):
    return repairs.recover_rejected_fixes(bronze(spark, folder))


# --- streams ------------------------------------------------------------------------------


def _streamed(spark, folder, name, gold):
    from transitlake.streaming import positions

    paths = positions.StreamPaths(fresh_root(spark, name))
    landed = f"{paths.root}/landed"
    rows = bronze(spark, folder)
    # A few dates a task, written in landing order as a feed's files arrive: a micro-batch then
    # holds neighbouring dates and touches few fix days that another one touches too.
    tasks = 1 + rows.select(S.INGEST_DATE).distinct().count() // 4
    (rows.repartitionByRange(tasks, S.INGEST_DATE, S.RECORD_ID)
     .write.partitionBy(S.INGEST_DATE).parquet(landed))
    positions.stream_silver(spark, landed, paths, gold=gold)
    return paths


def stream_bronze_to_silver_job(spark, folder):
    """Silver kept by the streaming upkeep after all landed rows streamed in."""
    paths = _streamed(spark, folder, "stream_silver", gold=False)
    return read_silver(spark, paths.silver)


def stream_quality_funnel_job(spark, folder):
    from transitlake.streaming import positions

    paths = _streamed(spark, folder, "stream_funnel", gold=False)
    return positions.stream_funnel(spark, paths)


def stream_speed_by_line_day_job(spark, folder):
    paths = _streamed(spark, folder, "stream_line_day", gold=True)
    return layers.read_gold(spark, paths, "speed_by_line_day")


def stream_vehicle_daily_stats_job(spark, folder):
    paths = _streamed(spark, folder, "stream_vehicle_day", gold=True)
    return layers.read_gold(spark, paths, "vehicle_daily_stats")


def stream_zone_speed_windows_job(spark, folder):
    from transitlake.streaming import positions

    paths = _streamed(spark, folder, "stream_windows", gold=True)
    return positions.read_windows(spark, paths)


def stream_pages_to_bronze_job(spark, folder):
    """Spool the fetched pages in fetch order and land them with the page stream."""
    from transitlake.streaming import pages as page_stream

    root = fresh_root(spark, "stream_pages")
    first = layers.next_record_id(bronze(spark, folder))
    unusable = page_stream.stream_pages(spark, pages(spark, folder), f"{root}/spool", f"{root}/landing",
                                        f"{root}/_checkpoints/landing", first)
    fs.write_text(spark, f"{root}/unusable_pages.txt", str(unusable))
    return page_stream.read_landing(spark, f"{root}/landing")


# --- live feed ----------------------------------------------------------------------------


def live_feed_scan_job(spark, folder):
    """Every saved response of the feed as a raw page, one partition per offset range.

    A live feed is read with ``spark.read.format("ckan_positions")``; its rows look the same.
    """
    return pages(spark, folder).repartitionByRange("request_offset")


def ingest_whole_feed_job(spark, folder):
    """Land all saved responses beside the landed history; tell what became of each request."""
    paths = layers.TablePaths(fresh_root(spark, "whole_feed"))
    layers.land_bronze(spark, bronze(spark, folder), paths)
    fetched = pages(spark, folder)
    layers.ingest_pages(spark, fetched, paths, feed_batch_time(spark, folder))
    return feed.fetch_report(fetched)


# --- single rule branches and sinks -------------------------------------------------------


def geofence_outside_job(spark, folder):
    """Complete rows outside the city box, computed without writing."""
    return quality.geofence_outside(quality.require_fields(typed(spark, folder)))


def speed_outliers_job(spark, folder):
    """In-box complete rows above the speed limit, computed without writing."""
    return quality.speed_outliers(quality.geofence_inside(quality.require_fields(
        typed(spark, folder))))


def bronze_append_job(spark, folder):
    """Append the landed rows to a fresh Bronze and read them back."""
    paths = layers.TablePaths(fresh_root(spark, "bronze_append"))
    layers.land_bronze(spark, bronze(spark, folder), paths)
    return layers.read_bronze(spark, paths.bronze)
