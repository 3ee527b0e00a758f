"""Streaming jobs: restarts from the checkpoint, and agreement with the batch jobs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adfunnel.operators import alerts as alert_ops
from adfunnel.plans import posts, sql, stores, streams
from adfunnel.schemas import DELIVERED_EVENTS
from adfunnel.session import fresh_folder
from adfunnel.sources import tables
from adfunnel.streaming import jobs
from tests.builders import delivered
from tests.compare import assert_same, data_dir, duck


def halves(df, column):
    """The rows in two parts split on a hash of ``column``, so both parts hold every key."""
    bucket = F.abs(F.hash(F.col(column))) % 2
    return df.filter(bucket == 0), df.filter(bucket == 1)


def test_landing_stream_restarts_without_loss_or_repeats(spark):
    tables_dir = data_dir("odd")
    root = fresh_folder(spark, "restart-land")
    source, raw, ckpt = f"{root}/source", f"{root}/raw", f"{root}/checkpoint"
    first, second = halves(tables.ad_events(spark, tables_dir), "delivery_id")
    first.write.parquet(source)
    jobs.land_events_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), raw,
                            f"{root}/quarantine", ckpt).awaitTermination()
    # The second half arrives while the job is stopped; the restart picks up only it.
    second.write.mode("append").parquet(source)
    jobs.land_events_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), raw,
                            f"{root}/quarantine", ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.land_events_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), raw,
                            f"{root}/quarantine", ckpt).awaitTermination()
    landed = stores.read_raw_events(spark, raw)
    assert landed.count() == landed.select("event_id").distinct().count()
    # Arrival order decides which delivery of an event_id is kept, so compare the ids.
    want = {r[0] for r in duck(tables_dir).execute(
        f"SELECT event_id FROM ({sql.ACCEPTED_EVENTS})").fetchall()}
    assert {r.event_id for r in landed.select("event_id").collect()} == want


def test_funnel_stream_restarts_without_loss_or_double_counting(spark, monkeypatch):
    tables_dir = data_dir("odd")
    root = fresh_folder(spark, "restart-funnel")
    source, minutes = f"{root}/deliveries", f"{root}/minutes"

    def stream():
        jobs.funnel_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), f"{root}/raw",
                           f"{root}/quarantine", minutes, f"{root}/checkpoint").awaitTermination()

    first, second = halves(tables.ad_events(spark, tables_dir), "event_id")
    first.write.parquet(source)
    stream()
    second.write.mode("append").parquet(source)
    # The job stops between storing the events and counting them.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "add_minute_counts", lambda *args: 1 / 0)
        stream()
    stream()
    stream()
    assert_same(jobs.funnel_windows(spark, minutes), duck(tables_dir), sql.STREAM_FUNNEL)


def test_streamed_days_are_computed_once_at_their_midnight(spark):
    root = fresh_folder(spark, "close-days")
    source, daily = f"{root}/deliveries", f"{root}/daily"

    def click(n, at, received):
        return (f"e{n}", f"2026-06-{at}", "ad_click", "u", "c", "google", "1", f"2026-06-{received}", n)

    def stream(*rows):
        delivered(spark, rows).write.mode("append").parquet(source)
        for _ in range(2):    # the second run is a restart with nothing new
            jobs.daily_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), f"{root}/arrivals",
                              daily, f"{root}/checkpoint").awaitTermination()
        return sorted((r.day.day, r.clicks) for r in stores.read_daily(spark, daily).collect())

    assert stream(click(1, "01T07:00:00", "01T08:01:00")) == []
    # Midnight itself still belongs to the day that ends.
    assert stream(click(2, "01T23:00:00", "02T00:00:00")) == []
    assert stream(click(3, "01T23:30:00", "02T00:00:00"), click(4, "02T00:10:00", "02T00:20:00"),
                  click(5, "01T23:40:00", "02T00:20:00")) == [(1, 3)]
    assert stream(click(6, "01T10:00:00", "02T12:00:00"), click(7, "05T00:00:00", "02T12:00:00")) == [(1, 3)]
    assert stream(click(8, "04T01:00:00", "04T01:00:00")) == [(1, 3), (2, 1)]
    jobs.close_days(spark, f"{root}/arrivals", daily)
    assert sorted((r.day.day, r.clicks) for r in stores.read_daily(spark, daily).collect()) == [
        (1, 3), (2, 1), (4, 1), (5, 1)]


def test_streamed_ingest_equals_batch_ingest(spark):
    tables_dir = data_dir("sf0.01")
    streamed = streams.stream_ingest_posts(spark, tables_dir).collect()
    batch = posts.ingest_event_posts(spark, tables_dir).collect()
    assert len(streamed) == len(batch) > 0
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch))


def test_streamed_alerts_cover_the_final_hourly_history(spark):
    tables_dir = data_dir("sf0.01")
    streamed = streams.stream_alerts(spark, tables_dir).collect()
    ids = [r.alert_id for r in streamed]
    assert len(ids) == len(set(ids))
    seed = {r.alert_id for r in tables.alert_log(spark, tables_dir).select("alert_id").collect()}
    assert not seed & set(ids)
    # Every alert the finished hourly table raises was appended at some micro-batch;
    # the streamed values are those of the first detection.
    final_hourly = streams.stream_hourly_metrics(spark, tables_dir)
    history = alert_ops.ctr_drop_history(final_hourly, alert_ops.THRESHOLD_DROP,
                                         alert_ops.BASELINE_HOURS)
    final_ids = {r.alert_id for r in history.select("alert_id").collect()} - seed
    assert final_ids <= set(ids)


def test_streamed_alerts_wait_for_complete_hours(spark):
    root = fresh_folder(spark, "alert-hours")
    source, hourly, alerts = f"{root}/source", f"{root}/hourly", f"{root}/alerts"

    def events(campaign, hour, kind, count, minute=10):
        return [(f"{campaign}-{hour}-{kind}-{i}", f"2026-06-01T{hour:02}:{minute}:00", kind, "u", campaign, "google",
                 None, f"2026-06-01T{hour:02}:{minute + 1}:00", hour * 1000 + minute * 10 + i) for i in range(count)]

    def stream(rows):
        delivered(spark, rows).write.mode("append").parquet(source)
        jobs.hourly_stream(spark, jobs.file_stream(spark, source, DELIVERED_EVENTS), f"{root}/arrivals", hourly,
                           f"{root}/checkpoint", after_batch=jobs.alerts_after_hourly(spark, hourly, alerts)
                           ).awaitTermination()
        return [(r.campaign_id, r.triggered_at.hour) for r in stores.read_alerts(spark, alerts).collect()]

    usual = [row for name in ("steady", "falls") for row in events(name, 8, "ad_impression", 4) + events(name, 8, "ad_click", 2)]
    assert stream(usual + events("steady", 9, "ad_impression", 4) + events("falls", 9, "ad_impression", 4)) == []
    assert stream(events("steady", 9, "ad_click", 2, minute=40)) == []
    # Nothing new reaches hour 9, but it is complete by now.
    assert stream(events("other", 12, "ad_impression", 1)) == [("falls", 10)]
    assert stream(events("other", 13, "ad_impression", 1)) == [("falls", 10)]
