"""Streaming jobs run to completion over the source tables.

Each function streams a source table through its Structured Streaming job with
an available-now trigger (all data present, in as many micro-batches as the
source yields), waits for it to finish and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import alerts as alert_ops
from adfunnel.plans import stores
from adfunnel.schemas import DELIVERED_EVENTS, EVENT_POSTS
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import tables
from adfunnel.streaming import jobs


def _source(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table file (streaming file sources need a pattern)."""
    path = tables.table_path(tables_dir, name)
    return path[:-1] + f"[{path[-1]}]"


def _delivered_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None):
    return jobs.file_stream(spark, _source(tables_dir, "ad_events"), DELIVERED_EVENTS, max_files)


def stream_land_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw events table built by the continuous landing job."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-land")
    raw = f"{root}/raw_events"
    q = jobs.land_events_stream(spark, _delivered_stream(spark, tables_dir), raw,
                                f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return stores.read_raw_events(spark, raw)


def stream_ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted events stored by the continuous ingest job on top of the landed feed."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-ingest")
    raw = f"{root}/raw_events"
    landed = stores.land_delivered_events(spark, tables.ad_events(spark, tables_dir), raw,
                                          f"{root}/quarantine", return_rows=True)
    posts = jobs.file_stream(spark, _source(tables_dir, "event_posts"), EVENT_POSTS)
    q = jobs.ingest_posts_stream(spark, posts, raw, f"{root}/receipts",
                                 f"{root}/post_quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return stores.read_raw_events(spark, raw).join(landed.select("event_id"), "event_id",
                                                   "left_anti")


def stream_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table maintained from the delivered stream with the scheduled lateness."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-hourly")
    hourly = f"{root}/hourly_metrics"
    q = jobs.hourly_stream(spark, _delivered_stream(spark, tables_dir), f"{root}/arrivals",
                           hourly, f"{root}/checkpoint")
    q.awaitTermination()
    return stores.read_hourly(spark, hourly)


def stream_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table maintained from the delivered stream, each day computed once at its end."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-daily")
    arrivals, daily = f"{root}/arrivals", f"{root}/daily_metrics"
    q = jobs.daily_stream(spark, _delivered_stream(spark, tables_dir), arrivals, daily, f"{root}/checkpoint")
    q.awaitTermination()
    # The feed has ended, and the midnights after its last arrival pass without one.
    jobs.close_days(spark, arrivals, daily)
    return stores.read_daily(spark, daily)


def stream_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 60-minute funnel windows maintained from the delivered stream."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-funnel")
    minutes = f"{root}/minute_counts"
    q = jobs.funnel_stream(spark, _delivered_stream(spark, tables_dir), f"{root}/raw_events",
                           f"{root}/quarantine", minutes, f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.funnel_windows(spark, minutes)


def stream_alerts(spark: SparkSession, tables_dir: str,
                  threshold_drop: float = alert_ops.THRESHOLD_DROP,
                  baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """Alerts appended by checking complete hours after each streamed hourly update."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-alerts")
    hourly, alerts = f"{root}/hourly_metrics", f"{root}/alert_log"
    seed = tables.alert_log(spark, tables_dir)
    stores.seed_alerts(seed, alerts)
    step = jobs.alerts_after_hourly(spark, hourly, alerts, threshold_drop, baseline_hours)
    q = jobs.hourly_stream(spark, _delivered_stream(spark, tables_dir), f"{root}/arrivals",
                           hourly, f"{root}/checkpoint", after_batch=step)
    q.awaitTermination()
    return stores.read_alerts(spark, alerts).join(seed.select("alert_id"), "alert_id", "left_anti")
