"""Sliding windows, hours near touched ones and distinct users, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import quality
from adfunnel.streaming import jobs

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def test_funnel_windows_across_midnight(spark):
    day = 24 * 60
    minutes = {"a": [-day - 3, -1, 0, 5, day - 60, day - 1, day, day + 58, day + 59, 3 * day], "b": range(day - 70, day + 70)}
    counts = {(key, m): n for key, found in minutes.items() for n, m in enumerate(found, 1)}
    rows = spark.createDataFrame([(key, "google", EPOCH + dt.timedelta(minutes=m), n, 2 * n, 0, 1)
                                  for (key, m), n in counts.items()], jobs.MINUTE_COUNTS)
    want = {}
    for (key, m), n in counts.items():
        for start in range(m - 59, m + 1):
            want[key, start] = tuple(map(sum, zip(want.get((key, start), (0, 0, 0, 0)), (n, 2 * n, 0, 1))))
    found = jobs.window_rows(rows).select(
        "campaign_id", (F.unix_micros("window_start") / 60_000_000).cast("int"), "impressions", "clicks", "signups",
        "activations", F.unix_micros("window_end") - F.unix_micros("window_start")).collect()
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r[2:6]) for r in found} == want
    assert {r[6] for r in found} == {3_600_000_000}


@pytest.mark.parametrize("hours", [1, 5, 72])
def test_alerts_near_touched_hours(spark, hours):
    draw = random.Random(hours)
    touched = {(key, draw.randrange(-300, 300)) for key in "ab" for _ in range(12)}

    def table(keys):
        return spark.createDataFrame([(key, "google", EPOCH + dt.timedelta(hours=h)) for key, h in keys],
                                     "campaign_id string, channel string, hour timestamp")

    alerts = [(key, h) for key in "abc" for h in range(-310, 400)]
    found = jobs.near_touched(table(alerts), table(touched), hours).select(
        "campaign_id", (F.unix_micros("hour") / 3_600_000_000).cast("int"), "_touched").collect()
    assert len(found) == len(alerts)
    assert {(r[0], r[1]) for r in found if r[2]} == {
        (key, h) for key, h in alerts if any((key, h - back) in touched for back in range(hours))}


def test_distinct_users_of_groups_of_all_sizes(spark):
    sizes = [1, 90, 2_000, 20_000, 45_000, 60_000, 250_000]
    at = F.lit(EPOCH)
    groups = [spark.range(2 * size).select(F.lit(str(size)).alias("campaign_id"), F.lit("google").alias("channel"), at.alias("ts"),
                                           F.concat(F.lit(f"{size}-"), F.col("id") % size).alias("user_id")) for size in sizes]
    events = groups[0]
    for group in groups[1:]:
        events = events.unionByName(group)
    found = {int(r.campaign_id): r for r in quality.approx_distinct_users(events).collect()}
    assert sorted(found) == sizes
    for size, row in found.items():
        assert row.events == 2 * size and abs(row.approx_users - size) <= (0.05 * size if size >= 100 else 5)
