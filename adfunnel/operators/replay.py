"""The scheduled jobs replayed with arrival time as the clock.

The hourly job runs every five minutes and recomputes the hour before the
current one from the deliveries received so far.  For an hour H its runs are the
marks H + 60, H + 65, ..., H + 115 minutes; as delivery_id follows arrival, the
row a run writes for H counts the accepted events of H whose kept delivery had
arrived by that mark.  Instead of thousands of tiny jobs, the state of every
(key, hour) at every mark is computed in one pass: each event is assigned the
first mark that sees it, increments are aggregated per (key, hour, first mark)
and accumulated over the twelve marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.rates import rate_columns, relative_drop
from adfunnel.functions.time import (
    MICROS_PER_HOUR, MICROS_PER_MINUTE, date_start, plus_hours, plus_minutes, seconds_between,
    ts_lit, utc_date, utc_hour,
)
from adfunnel.operators import alerts as alert_ops
from adfunnel.operators.rollups import STAGE_COLUMNS, stage_counts, zero_money
from adfunnel.schemas import HOURLY_COLUMNS, KEY

RUN_EVERY_MINUTES = 5
FIRST_RUN_MINUTES = 60    # the first run for hour H is at H + 1 hour
LAST_RUN_MINUTES = 115    # the last is at H + 1 hour 55 minutes
MARKS = (LAST_RUN_MINUTES - FIRST_RUN_MINUTES) // RUN_EVERY_MINUTES + 1
ALERT_EVERY_MARKS = 3     # the alert check runs every 15 minutes


def with_first_mark(arrivals: DataFrame) -> DataFrame:
    """Accepted events with their hour and the index of the first run that sees them.

    Events whose kept delivery arrives after the last run for their hour get no
    mark and are dropped.
    """
    hour = utc_hour("ts")
    lag = F.unix_micros("received_at") - F.unix_micros(hour) - F.lit(FIRST_RUN_MINUTES * MICROS_PER_MINUTE)
    step = RUN_EVERY_MINUTES * MICROS_PER_MINUTE
    mark = F.greatest(F.lit(0).cast("long"), F.ceil(lag / F.lit(step)).cast("long"))
    return (arrivals.withColumn("hour", hour).withColumn("first_mark", mark)
            .filter(F.col("first_mark") < MARKS))


def mark_sums(arrivals: DataFrame) -> DataFrame:
    """The counts and cost of every (key, hour) by the runs that saw new events of it.

    A row holds from the run ``mark`` until before ``next_mark``.  Increments are aggregated
    per first mark (combined map-side) and summed up from mark to mark.
    """
    inc = (with_first_mark(arrivals)
           .groupBy(*KEY, "hour", "first_mark")
           .agg(*stage_counts(),
                F.coalesce(F.sum(F.when(F.col("event_type") == "ad_click", F.col("cost"))),
                           zero_money()).alias("cost")))
    marks = Window.partitionBy(*KEY, "hour").orderBy("first_mark")
    so_far = marks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.coalesce(F.lead("first_mark").over(marks), F.lit(MARKS).cast("long"))
    return inc.select(*KEY, "hour", F.col("first_mark").alias("mark"), following.alias("next_mark"),
                      *[F.sum(c).over(so_far).alias(c) for c in STAGE_COLUMNS.values()],
                      F.sum("cost").over(so_far).cast("decimal(28,6)").alias("cost"))


def run_time(mark: str) -> Column:
    """When the run with the mark index in column ``mark`` takes place for the row's hour."""
    return F.timestamp_micros(F.unix_micros("hour") + F.lit(FIRST_RUN_MINUTES * MICROS_PER_MINUTE)
                              + F.col(mark) * F.lit(RUN_EVERY_MINUTES * MICROS_PER_MINUTE))


def mark_snapshots(sums: DataFrame) -> DataFrame:
    """The hourly row of every (key, hour) as each of its twelve runs wrote it.

    One row per key, hour and mark index from the first run that saw any of its
    events; ``mark_at`` is the run's time.  The rows are laid out from ``mark_sums`` one by
    one, so no task ever holds the twelve rows of all its hours.
    """
    marks = F.explode(F.sequence(F.col("mark"), F.col("next_mark") - 1))
    snap = sums.select(*KEY, "hour", marks.alias("mark"), *STAGE_COLUMNS.values(), "cost")
    snap = snap.withColumn("total_cost", F.col("cost"))
    for name, expr in rate_columns().items():
        snap = snap.withColumn(name, expr)
    return snap.withColumn("mark_at", run_time("mark"))


def latest_runs(snaps: DataFrame, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """What the runs after one mark and up to another leave in the hourly table.

    Of a key and hour this is the row of the last of these runs.
    """
    next_run = plus_minutes(F.col("mark_at"), RUN_EVERY_MINUTES)
    last = (F.col("mark") == MARKS - 1) | (next_run > ts_lit(until))
    chosen = snaps.where((F.col("mark_at") <= ts_lit(until)) & last)
    if after is not None:
        chosen = chosen.where(F.col("mark_at") > ts_lit(after))
    return chosen.select(*HOURLY_COLUMNS)


def late_events_by_hour(arrivals: DataFrame) -> DataFrame:
    """Accepted events per key and hour, and those arriving after the hour's last run."""
    hour = utc_hour("ts")
    cutoff = plus_minutes(hour, LAST_RUN_MINUTES)
    missed = F.col("received_at") > cutoff
    delay = (F.unix_micros("received_at") - F.unix_micros(plus_hours(hour, 1))).cast("double") / 1e6
    return (arrivals.groupBy(*KEY, hour.alias("hour"))
            .agg(F.count("*").alias("events"), F.count_if(missed).alias("missed"),
                 F.count_if(missed & (F.col("event_type") == "ad_click")).alias("missed_clicks"),
                 F.max(F.when(missed, delay)).alias("max_delay_seconds")))


def late_events_by_day(arrivals: DataFrame) -> DataFrame:
    """Accepted events per key and UTC day, and those arriving after the midnight that ends it."""
    day = utc_date("ts")
    midnight = plus_hours(date_start(day), 24)
    missed = F.col("received_at") > midnight
    return (arrivals.groupBy(*KEY, day.alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(missed).alias("missed"),
                 F.count_if(missed & (F.col("event_type") == "ad_click")).alias("missed_clicks"),
                 F.max(F.when(missed, seconds_between(F.col("received_at"), midnight))).alias("max_delay_seconds")))


def alert_schedule(sums: DataFrame, threshold_drop: float = alert_ops.THRESHOLD_DROP,
                   baseline_hours: int = alert_ops.BASELINE_HOURS) -> DataFrame:
    """Alerts the 15-minute check would have written after the hourly runs of ``mark_sums``.

    At a check at mark t for current hour C the hourly rows of earlier hours are
    final (their last run was at most C + 55 minutes), so the baseline is the
    trailing window over the sums that hold at the last run; the current CTR is that of the
    sums that hold at t.  It stays the same while they hold, so they are judged at their
    first check only.  The first check that alerts wins.

    The sums are shuffled and sorted once, in an order that serves both windows.
    """
    runs = (sums.select(*KEY, F.unix_micros("hour").alias("hour_micros"), "mark", "next_mark",
                        rate_columns()["ctr"].alias("current_value"))
            .repartition(*KEY).sortWithinPartitions(*KEY, "hour_micros", "mark"))
    trailing = (Window.partitionBy(*KEY).orderBy("hour_micros")
                .rangeBetween(-(baseline_hours - 1) * MICROS_PER_HOUR, -MICROS_PER_HOUR))
    final = F.when(F.col("next_mark") == MARKS, F.col("current_value"))
    check = F.ceil(F.col("mark") / ALERT_EVERY_MARKS) * ALERT_EVERY_MARKS
    checks = (runs.withColumn("baseline_value", F.avg(final).over(trailing))
              .withColumn("check", check).where(F.col("check") < F.col("next_mark"))
              .withColumn("drop", relative_drop("baseline_value", "current_value")))
    in_hour = Window.partitionBy(*KEY, "hour_micros").orderBy("mark")
    first = (alert_ops.alerting(checks, threshold_drop)
             .withColumn("nth", F.row_number().over(in_hour)).where(F.col("nth") == 1))
    drops = first.select(*KEY, F.timestamp_micros("hour_micros").alias("hour"), "current_value",
                         "baseline_value", "drop", "check")
    return alert_ops.to_alert_records(drops, threshold_drop, run_time("check"))
