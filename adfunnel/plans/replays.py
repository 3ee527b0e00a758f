"""Reconciliation of the stored rollups, and replays of the scheduled jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from adfunnel.functions.time import MICROS_PER_MINUTE, ts_lit, utc_date
from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import reconcile, replay, rollups
from adfunnel.operators.rollups import STAGE_COLUMNS
from adfunnel.plans import stores
from adfunnel.plans.events import accepted_arrivals, accepted_figures
from adfunnel.schemas import ALERT_COLUMNS, HOURLY_METRICS, KEY
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import sinks, tables, versions

# Sums that hold from one run until before another, as ``replay.mark_sums`` gives them.
HOURLY_RUNS = StructType([*(f for f in HOURLY_METRICS.fields if f.name in (*KEY, "hour", *STAGE_COLUMNS.values(), "cost")),
                          StructField("mark", LongType()), StructField("next_mark", LongType())])
RUN_DATE = StructField("date", DateType())
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Runs that a replay takes in one step: four weeks of them.
MARKS_PER_STEP = 28 * 24 * 60 // replay.RUN_EVERY_MINUTES

# The note of a replayed table that tells the last run it holds, in microseconds.
LAST_MARK = "last_mark_micros"


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly rows summed per day against the stored daily rows."""
    use_utc(spark)
    return reconcile.store_reconciliation(tables.hourly_store(spark, tables_dir),
                                          tables.daily_store(spark, tables_dir))


def hourly_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly rows that differ from a recomputation over accepted events."""
    use_utc(spark)
    recomputed = rollups.hourly_metrics(accepted_figures(spark, tables_dir))
    return reconcile.hourly_drift(tables.hourly_store(spark, tables_dir), recomputed)


def daily_store_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored daily rows that differ from a recomputation over accepted events."""
    use_utc(spark)
    recomputed = rollups.daily_metrics(accepted_figures(spark, tables_dir))
    return reconcile.daily_drift(tables.daily_store(spark, tables_dir), recomputed)


def late_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per day that arrived after the daily job's single run."""
    return replay.late_events_by_day(accepted_arrivals(spark, tables_dir))


def late_events_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per hour that arrived after the hourly job's last run."""
    return replay.late_events_by_hour(accepted_arrivals(spark, tables_dir))


def replay_schedule(spark: SparkSession, arrivals: DataFrame, folder: str, marks_per_step: int = MARKS_PER_STEP,
                    threshold_drop: float | None = None,
                    baseline_hours: int = alert_ops.BASELINE_HOURS) -> tuple[str, str]:
    """Replay the five-minute hourly job, and with a threshold the 15-minute alert check after it.

    Returns the paths of the hourly table and the alert log below ``folder``.  The sums that
    the runs would have written are computed once and stored.  The tables then go through
    the marks in steps of ``marks_per_step``, each taken as a whole, and note the last mark
    they have reached.  A replay that was stopped goes on from there when it is started
    again on the same folder.
    """
    runs, hourly, alerts, raised = (f"{folder}/{name}" for name in ("hourly_runs", "hourly_metrics", "alert_log", "raised"))
    if not versions.newest(spark, runs).number:
        sinks.seed_table(replay.mark_sums(arrivals), runs, RUN_DATE.name, utc_date("hour"))
    sums = sinks.read_stored(spark, runs, HOURLY_RUNS, RUN_DATE)
    snaps = replay.mark_snapshots(sums)
    if threshold_drop is not None and not versions.newest(spark, raised).number:
        found = replay.alert_schedule(sums, threshold_drop, baseline_hours).select(*ALERT_COLUMNS)
        stores.seed_alerts(found, raised)
    first, last = (F.unix_micros(f("mark_at")) for f in (F.min, F.max))
    first, last = snaps.agg(first, last).first()
    if first is None:
        return hourly, alerts
    step = marks_per_step * replay.RUN_EVERY_MINUTES * MICROS_PER_MINUTE
    for end in range(first - MICROS_PER_MINUTE * replay.RUN_EVERY_MINUTES + step, last + step, step):
        after = end - step
        until = EPOCH + dt.timedelta(microseconds=end)
        since = EPOCH + dt.timedelta(microseconds=after)
        if versions.newest(spark, hourly).notes.get(LAST_MARK, after) <= after:
            stores.upsert_hourly(spark, replay.latest_runs(snaps, since, until), hourly, {LAST_MARK: end})
        if threshold_drop is not None and versions.newest(spark, alerts).notes.get(LAST_MARK, after) <= after:
            at = F.col("triggered_at")
            new = stores.read_alerts(spark, raised).where((at > ts_lit(since)) & (at <= ts_lit(until)))
            stores.append_alerts(spark, new, alerts, {LAST_MARK: end})
    return hourly, alerts


def scheduled_hourly_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table as the five-minute schedule would have left it."""
    hourly, _ = replay_schedule(spark, accepted_arrivals(spark, tables_dir), fresh_folder(spark, "replay"))
    return stores.read_hourly(spark, hourly)


def alert_schedule_replay(spark: SparkSession, tables_dir: str,
                          threshold_drop: float = alert_ops.THRESHOLD_DROP,
                          baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """Alerts the hourly refresh plus the 15-minute check would have written."""
    _, alerts = replay_schedule(spark, accepted_arrivals(spark, tables_dir), fresh_folder(spark, "replay"),
                                threshold_drop=threshold_drop, baseline_hours=baseline_hours)
    return stores.read_alerts(spark, alerts).withColumn("hour", alert_ops.checked_hour())
