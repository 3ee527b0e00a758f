"""Jobs that maintain the stored tables: landing raw events, refreshing and
backfilling the hourly and daily rollups, and appending alerts.

Library jobs take DataFrames and table paths; the functions of
``(spark, tables_dir)`` below them start a stored table from the snapshot in
``tables_dir`` (in a fresh folder of the shared checkpoint root), run the job on
it and return the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from adfunnel.functions.time import ts_lit, utc_date
from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import rollups, validation
from adfunnel.plans import defaults
from adfunnel.schemas import (
    ALERT_COLUMNS, ALERTS, DAILY_COLUMNS, DAILY_METRICS, DELIVERED_EVENTS, HOURLY_COLUMNS,
    HOURLY_METRICS, KEY, RAW_EVENT_COLUMNS, RAW_EVENTS,
)
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import compaction, sinks, tables, versions

EVENT_DATE = StructField("event_date", DateType(), True)
HOUR_DATE = StructField("date", DateType(), True)
DAY = StructField("day", DateType(), True)
ALERT_DATE = StructField("date", DateType(), True)

# The note by which a table tells how far it follows the raw events table.
RAW_VERSION = "raw_events_version"

QUARANTINE = StructType([*DELIVERED_EVENTS.fields, StructField("reject_reason", StringType(), True)])


# The note of the raw events table that lists the intervals whose deliveries were taken back.
WITHDRAWN = "withdrawn_intervals"


# ---------------------------------------------------------------- library jobs

def not_withdrawn(delivered: DataFrame, intervals: list[list[str]]) -> DataFrame:
    """The deliveries that arrived outside of the intervals (start included, end not)."""
    for start, end in intervals:
        delivered = delivered.where((F.col("received_at") < ts_lit(start)) | (F.col("received_at") >= ts_lit(end)))
    return delivered


def land_delivered_events(spark: SparkSession, delivered: DataFrame, raw_path: str,
                          quarantine_path: str, return_rows: bool = False) -> DataFrame | None:
    """Validate delivered events, quarantine the rejects, append new accepted events.

    Rejected rows go to the quarantine table with their reason (skipping
    delivery_ids already quarantined).  The first valid delivery of each event_id
    is appended to the raw events table, partitioned by event_date, unless the
    event_id is already stored: a stored row never changes, and re-running after a
    stop adds nothing twice.  With ``return_rows`` the rows appended to the raw
    table are returned.
    """
    delivered = not_withdrawn(delivered, versions.newest(spark, raw_path).notes.get(WITHDRAWN, []))
    rejected = validation.rejected_rows(delivered).select(*QUARANTINE.fieldNames())
    sinks.append_new(spark, rejected, quarantine_path, ["delivery_id"], QUARANTINE)
    accepted = validation.accepted_events(delivered)
    return sinks.append_new(spark, accepted, raw_path, ["event_id"], RAW_EVENTS, EVENT_DATE,
                            return_rows=return_rows)


def read_raw_events(spark: SparkSession, raw_path: str) -> DataFrame:
    return sinks.read_stored(spark, raw_path, RAW_EVENTS, EVENT_DATE).select(*RAW_EVENT_COLUMNS)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_stored(spark, path, HOURLY_METRICS, HOUR_DATE).select(*HOURLY_COLUMNS)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_stored(spark, path, DAILY_METRICS, DAY).select(*DAILY_COLUMNS)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_stored(spark, path, ALERTS, ALERT_DATE).select(*ALERT_COLUMNS)


def merge_raw_events(spark: SparkSession, raw_path: str, target_bytes: int = compaction.TARGET_BYTES,
                     followed: int | None = None) -> DataFrame:
    """Merge the raw events table's small files; return each date's events, cost and numbers of files."""
    def count(name: str) -> DataFrame:
        date = F.to_date(F.split_part("partition", F.lit("="), F.lit(2)))
        return (compaction.file_sizes(spark, raw_path, versions.newest(spark, raw_path))
                .groupBy(date.alias("event_date")).agg(F.count("*").alias(name)))

    before = spark.createDataFrame(count("files_before").collect(), "event_date date, files_before long")
    compaction.merge_files(spark, raw_path, RAW_EVENTS, EVENT_DATE.name, "event_id", target_bytes, followed)
    events = read_raw_events(spark, raw_path).groupBy("event_date").agg(
        F.count("*").alias("events"), F.sum("cost").cast("decimal(28,6)").alias("total_cost"))
    return (events.join(before, "event_date").join(count("files_after"), "event_date")
            .select("event_date", "events", "total_cost", "files_before", "files_after"))


def seed_alerts(alerts: DataFrame, path: str) -> None:
    """Write a snapshot of the alert log, partitioned by the UTC date of the trigger time."""
    sinks.seed_table(alerts, path, ALERT_DATE.name, utc_date("triggered_at"))


def seed_hourly(hourly: DataFrame, path: str, notes: dict | None = None) -> None:
    sinks.seed_table(hourly, path, HOUR_DATE.name, utc_date("hour"), notes)


def seed_daily(daily: DataFrame, path: str, notes: dict | None = None) -> None:
    sinks.seed_table(daily, path, DAY.name, notes=notes)


def upsert_hourly(spark: SparkSession, updates: DataFrame, path: str, notes: dict | None = None) -> None:
    sinks.upsert(spark, updates.select(*HOURLY_COLUMNS), path, [*KEY, "hour"], HOURLY_METRICS,
                 HOUR_DATE.name, utc_date("hour"), notes)


def upsert_daily(spark: SparkSession, updates: DataFrame, path: str, notes: dict | None = None) -> None:
    sinks.upsert(spark, updates.select(*DAILY_COLUMNS), path, [*KEY, "day"], DAILY_METRICS, DAY.name,
                 notes=notes)


def refresh_hourly(spark: SparkSession, events: DataFrame, path: str,
                   as_of: dt.datetime | str) -> None:
    """Recompute the last complete hour and upsert it; only its date is rewritten."""
    upsert_hourly(spark, rollups.hourly_last_full_hour(events, as_of), path)


def backfill_hourly(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Recompute every hour and upsert all of them."""
    upsert_hourly(spark, rollups.hourly_metrics(events), path)


def refresh_daily(spark: SparkSession, events: DataFrame, path: str, day: dt.date | str) -> None:
    """Recompute one day and upsert it; only that day's partition is rewritten."""
    upsert_daily(spark, rollups.daily_for_day(events, day), path)


def backfill_daily(spark: SparkSession, events: DataFrame, path: str) -> None:
    upsert_daily(spark, rollups.daily_metrics(events), path)


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str, notes: dict | None = None) -> DataFrame:
    """Append alerts whose alert_id is not in the log yet; return the appended rows."""
    dated = alerts.select(*ALERT_COLUMNS, utc_date("triggered_at").alias(ALERT_DATE.name))
    return sinks.append_new(spark, dated, path, ["alert_id"], ALERTS, ALERT_DATE,
                            return_rows=True, notes=notes).select(*ALERT_COLUMNS)


def resolve_alerts(spark: SparkSession, hourly: DataFrame, path: str, as_of: dt.datetime | str) -> None:
    """Write the times at which open alerts were resolved into the log.

    Only the dates of newly resolved alerts are rewritten, in one atomic step, and a repeated
    run finds nothing left to resolve.
    """
    found = alert_ops.resolved_alerts(read_alerts(spark, path), hourly, as_of)
    sinks.upsert(spark, found, path, ["alert_id"], ALERTS, ALERT_DATE.name, utc_date("triggered_at"))


def detect_and_append(spark: SparkSession, hourly: DataFrame, alerts_path: str,
                      as_of: dt.datetime | str, threshold_drop: float = alert_ops.THRESHOLD_DROP,
                      baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """The scheduled alert job: check the last complete hour, append new alerts.

    Alert ids are deterministic per key, metric and hour, so every run within the
    same hour finds its alerts already stored and appends nothing more.
    """
    found = alert_ops.ctr_drop_alerts(hourly, as_of, threshold_drop, baseline_hours)
    return append_alerts(spark, found, alerts_path)


def backfill_alert_log(spark: SparkSession, hourly: DataFrame, alerts_path: str,
                       threshold_drop: float = alert_ops.THRESHOLD_DROP,
                       baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    found = alert_ops.ctr_drop_history(hourly, threshold_drop, baseline_hours)
    return append_alerts(spark, found, alerts_path)


# --------------------------------------------------- jobs over a tables folder

def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.accepted_figures(tables.ad_events(spark, tables_dir))


def land_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered feed into a new raw events table and return the table."""
    use_utc(spark)
    root = fresh_folder(spark, "land")
    raw = f"{root}/raw_events"
    land_delivered_events(spark, tables.ad_events(spark, tables_dir), raw, f"{root}/quarantine")
    return read_raw_events(spark, raw)


def _hourly_copy(spark: SparkSession, tables_dir: str) -> str:
    path = f"{fresh_folder(spark, 'hourly')}/hourly_metrics"
    seed_hourly(tables.hourly_store(spark, tables_dir), path)
    return path


def _daily_copy(spark: SparkSession, tables_dir: str) -> str:
    path = f"{fresh_folder(spark, 'daily')}/daily_metrics"
    seed_daily(tables.daily_store(spark, tables_dir), path)
    return path


def _alert_log_copy(spark: SparkSession, tables_dir: str) -> str:
    path = f"{fresh_folder(spark, 'alerts')}/alert_log"
    seed_alerts(tables.alert_log(spark, tables_dir), path)
    return path


def refresh_hourly_metrics(spark: SparkSession, tables_dir: str,
                           as_of: str = defaults.AS_OF) -> DataFrame:
    """The hourly table after recomputing and upserting the last complete hour."""
    use_utc(spark)
    path = _hourly_copy(spark, tables_dir)
    events = validation.accepted_in_range(tables.ad_events(spark, tables_dir),
                                          *rollups.last_full_hour_bounds(as_of))
    refresh_hourly(spark, events, path, as_of)
    return read_hourly(spark, path)


def backfill_hourly_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table after recomputing and upserting every hour."""
    use_utc(spark)
    path = _hourly_copy(spark, tables_dir)
    backfill_hourly(spark, _accepted(spark, tables_dir), path)
    return read_hourly(spark, path)


def refresh_daily_metrics(spark: SparkSession, tables_dir: str, day: str = defaults.DAY
                          ) -> DataFrame:
    """The daily table after recomputing and upserting one day."""
    use_utc(spark)
    path = _daily_copy(spark, tables_dir)
    events = validation.accepted_in_range(tables.ad_events(spark, tables_dir),
                                          *rollups.day_bounds(day))
    refresh_daily(spark, events, path, day)
    return read_daily(spark, path)


def backfill_daily_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table after recomputing and upserting every day."""
    use_utc(spark)
    path = _daily_copy(spark, tables_dir)
    backfill_daily(spark, _accepted(spark, tables_dir), path)
    return read_daily(spark, path)


def detect_ctr_drop_alerts(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                           threshold_drop: float = alert_ops.THRESHOLD_DROP,
                           baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """Alerts appended to the log by the scheduled check at ``as_of``."""
    use_utc(spark)
    path = _alert_log_copy(spark, tables_dir)
    return detect_and_append(spark, tables.hourly_store(spark, tables_dir), path, as_of,
                             threshold_drop, baseline_hours)


def backfill_alerts(spark: SparkSession, tables_dir: str,
                    threshold_drop: float = alert_ops.THRESHOLD_DROP,
                    baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """Alerts of every stored hour appended to the log, skipping stored ids."""
    use_utc(spark)
    path = _alert_log_copy(spark, tables_dir)
    return backfill_alert_log(spark, tables.hourly_store(spark, tables_dir), path,
                              threshold_drop, baseline_hours)


def alert_resolution(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The alert log after marking the alerts resolved whose keys have recovered."""
    use_utc(spark)
    path = _alert_log_copy(spark, tables_dir)
    resolve_alerts(spark, tables.hourly_store(spark, tables_dir), path, as_of)
    return read_alerts(spark, path)
