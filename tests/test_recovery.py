"""Stored tables change in one step: a run that stops at any point loses and doubles nothing."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from adfunnel.plans import restatement, stores
from adfunnel.session import fresh_folder
from adfunnel.sources import files, sinks
from tests.builders import delivered, hourly, ts

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType()),
                       T.StructField("day", T.DateType())])
PARTITION = SCHEMA["day"]
DAY, OTHER = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


def stored(spark, path):
    return sorted(map(tuple, sinks.read_stored(spark, path, SCHEMA).select("key", "value").collect()))


def update(spark, path, *rows, **kw):
    sinks.upsert(spark, spark.createDataFrame(rows, SCHEMA), path, ["key"], SCHEMA, "day", **kw)


@pytest.fixture
def table(spark):
    path = fresh_folder(spark, "recovery")
    sinks.seed_table(spark.createDataFrame([(1, "a", DAY), (2, "b", DAY), (3, "c", OTHER)], SCHEMA), path, "day")
    return path


def stop(*args, **kw):
    raise RuntimeError("stopped")


def test_readers_keep_the_version_they_started_on(spark, table):
    before = sinks.read_stored(spark, table, SCHEMA)
    update(spark, table, (1, "z", DAY), (5, "e", None))
    assert before.count() == 3
    assert stored(spark, table) == [(1, "z"), (2, "b"), (3, "c"), (5, "e")]


def test_rollups_are_restated_after_any_stop(spark, monkeypatch):
    root = fresh_folder(spark, "restatement")
    raw, hours, days = f"{root}/raw", f"{root}/hourly", f"{root}/daily"

    def land(*rows):
        stores.land_delivered_events(spark, delivered(spark, rows), raw, f"{root}/quarantine")

    def restate():
        return sorted((r.grain, r.campaign_id, r.bucket_start.isoformat(), r.replaced, r.clicks)
                      for r in restatement.restate_rollups(spark, raw, hours, days).collect())

    def click(event_id, at, campaign="c"):
        return (event_id, at, "ad_click", "u", campaign, "google", "1", "2026-06-03T00:00:00", len(event_id))

    land(click("a", "2026-06-01T10:05:00"), click("b", "2026-06-01T11:05:00"))
    assert len(restate()) == 3
    assert restate() == []
    # The run stops after the events are stored, then between hours and days.
    land(click("cc", "2026-06-01T10:06:00"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(stores, "upsert_hourly", stop)
        restatement.restate_rollups(spark, raw, hours, days)
    land(click("ddd", "2026-06-02T09:00:00", "late"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(stores, "upsert_daily", stop)
        restatement.restate_rollups(spark, raw, hours, days)
    assert restate() == [("day", "c", "2026-06-01T00:00:00", True, 3), ("day", "late", "2026-06-02T00:00:00", False, 1)]
    assert sorted((r.campaign_id, r.hour.hour, r.clicks) for r in stores.read_hourly(spark, hours).collect()) == [
        ("c", 10, 2), ("c", 11, 1), ("late", 9, 1)]
    assert restate() == []
