"""Physical-plan properties the jobs rely on at scale: pushed filters, pruned
partitions, broadcast-filtered key scans and no Python in the hot paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import quality, replay, validation
from adfunnel.plans import dashboard, events
from adfunnel.plans.replays import HOURLY_RUNS
from adfunnel.session import fresh_folder
from adfunnel.sources import sinks, tables
from adfunnel.streaming import jobs
from tests.compare import data_dir


def plan_text(df):
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def before_last_shuffle(df):
    """The part of the plan whose rows are shuffled."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]


def test_windows_are_laid_out_after_the_shuffle(spark):
    minutes = spark.createDataFrame([], jobs.MINUTE_COUNTS)
    assert "window_start" not in before_last_shuffle(jobs.window_rows(minutes))


def test_hourly_runs_are_laid_out_after_the_shuffle(spark):
    arrivals = validation.accepted_with_arrival(tables.ad_events(spark, data_dir("sf0.001")))
    assert "Generate" not in before_last_shuffle(replay.mark_snapshots(replay.mark_sums(arrivals)))


def test_alert_check_shuffles_and_sorts_hourly_sums_once(spark):
    text = replay.alert_schedule(spark.createDataFrame([], HOURLY_RUNS))._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange ") == 1 and text.count("Sort [") == 1 and "Join" not in text and "Aggregate" not in text


def test_touched_hours_are_not_laid_out_for_the_hours_they_bear_on(spark):
    hours = spark.createDataFrame([], "campaign_id string, channel string, hour timestamp")
    assert "sequence" not in plan_text(jobs.near_touched(hours, hours, 72))


def test_arrivals_are_counted_before_touched_hours_are_picked(spark):
    arrivals = validation.accepted_with_arrival(tables.ad_events(spark, data_dir("sf0.001")))
    touched = arrivals.select("campaign_id", "channel", F.col("ts").alias("hour"))
    text = jobs.hourly_from_arrivals(arrivals, touched)._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("LeftSemi") < text.index("Aggregate")


def test_no_sketch_is_held_for_a_group_of_users(spark):
    text = plan_text(quality.approx_distinct_users(validation.accepted_events(tables.ad_events(spark, data_dir("sf0.001")))))
    assert "approx_count_distinct" not in text


def test_funnel_range_reaches_the_scan(spark):
    text = plan_text(dashboard.realtime_funnel(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(ts," in text.replace(" ", "")
    assert "LeftSemi" in text


@pytest.mark.parametrize("job", [events.hourly_metrics, events.daily_metrics,
                                 dashboard.realtime_funnel, events.distinct_users_by_campaign_day])
def test_hot_paths_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_append_filters_stored_keys_by_broadcast(spark):
    incoming = spark.range(5).select(F.col("id").cast("string").alias("event_id"))
    stored = spark.range(100).select(F.col("id").cast("string").alias("event_id"))
    matched = sinks._stored_matches(stored, incoming, ["event_id"], limit=10)
    assert "BroadcastHashJoin" in plan_text(matched)
    assert sinks._stored_matches(stored, incoming, ["event_id"], limit=1) is stored


def test_arrivals_read_prunes_to_touched_dates(spark):
    root = fresh_folder(spark, "plan-arrivals")
    path = f"{root}/arrivals"
    jobs.record_arrivals(spark, tables.ad_events(spark, data_dir("sf0.001")), path)
    touched = spark.createDataFrame([(dt.date(2026, 6, 1),)], "day date")
    text = plan_text(jobs._stored_arrivals(spark, path, touched))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2026-06-01" in text


def test_range_read_scans_candidates_with_pushed_range(spark):
    delivered = tables.ad_events(spark, data_dir("sf0.01"))
    lo = dt.datetime(2026, 6, 29, 23, tzinfo=dt.timezone.utc)
    text = plan_text(validation.accepted_in_range(delivered, lo, lo + dt.timedelta(hours=1)))
    compact = text.replace(" ", "")
    assert "GreaterThanOrEqual(ts," in compact and "LessThan(ts," in compact
