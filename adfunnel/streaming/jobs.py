"""Streaming versions of the landing, ingest, rollup, funnel and alert jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from adfunnel.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, date_lit, date_start, plus_hours, plus_minutes, to_utc,
    utc_date, utc_hour, utc_minute,
)
from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import replay, rollups, validation
from adfunnel.operators.funnel import COUNT_COLUMNS
from adfunnel.plans import posts as post_jobs
from adfunnel.plans import stores
from adfunnel.schemas import ALERT_COLUMNS, HOURLY_COLUMNS, HOURLY_METRICS, KEY, RAW_EVENTS
from adfunnel.sources import sinks, versions

HOURLY_LATENESS_MINUTES = replay.LAST_RUN_MINUTES   # H + 115 minutes
DAILY_LATENESS_HOURS = 24                          # computed once at the next midnight
WINDOW_MINUTES = 60

ARRIVALS = StructType([*RAW_EVENTS.fields, StructField("received_at", TimestampType(), True)])
ARRIVAL_COLUMNS = ARRIVALS.fieldNames()
MINUTE = StructField("date", DateType(), True)

# Notes of stored tables: the first day not computed yet, and the latest arrival seen.
OPEN_DAY = "first_open_day"
LAST_DAY = "9999-12-31"
ARRIVAL_CLOCK = "arrival_clock_micros"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Versions of a streamed table whose files are kept for readers that started on them.
KEPT_VERSIONS = 3


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch, with progress kept at ``checkpoint``."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------- landing

def land_events_stream(spark: SparkSession, delivered: DataFrame, raw_path: str,
                       quarantine_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Land delivered events continuously: validate, dedupe against history, append."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stores.land_delivered_events(spark, batch, raw_path, quarantine_path)
    return run(delivered, handle, checkpoint, **kw)


def ingest_posts_stream(spark: SparkSession, posts: DataFrame, raw_path: str,
                        receipts_path: str, quarantine_path: str, checkpoint: str,
                        **kw) -> StreamingQuery:
    """Ingest posted bodies continuously with whole-batch rejection and receipts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        post_jobs.ingest_posts(spark, batch, raw_path, receipts_path, quarantine_path)
    return run(posts, handle, checkpoint, **kw)


# ------------------------------------------------------------------- rollups

def record_arrivals(spark: SparkSession, batch: DataFrame, arrivals_path: str) -> None:
    """Append the batch's first valid deliveries of new event_ids, with arrival time."""
    kept = validation.accepted_with_arrival(batch).select(*ARRIVAL_COLUMNS)
    sinks.append_new(spark, kept, arrivals_path, ["event_id"], ARRIVALS,
                     StructField("event_date", DateType(), True))


def _stored_arrivals(spark: SparkSession, path: str, touched_dates: DataFrame) -> DataFrame:
    """The stored arrivals of the UTC dates a micro-batch touches, and no others.

    The arrivals table is partitioned by event_date, and the touched dates (a
    handful per micro-batch, at most one per day of history) are listed so the
    scan prunes to their partitions instead of re-reading the whole history.
    """
    dates = [r[0] for r in touched_dates.distinct().collect()]
    return (sinks.read_stored(spark, path, ARRIVALS)
            .filter(F.col("event_date").isin(dates)))


def hourly_from_arrivals(arrivals: DataFrame, touched_hours: DataFrame) -> DataFrame:
    """Hourly rows of the touched (key, hour)s, counting only timely arrivals.

    The arrivals are counted before the touched hours are picked, so that only hourly rows
    are joined and never the events.
    """
    hour = utc_hour("ts")
    timely = arrivals.filter(F.col("received_at") <= plus_minutes(hour, HOURLY_LATENESS_MINUTES))
    return rollups.hourly_metrics(timely).join(touched_hours, [*KEY, "hour"], "left_semi")


def hourly_stream(spark: SparkSession, delivered: DataFrame, arrivals_path: str,
                  hourly_path: str, checkpoint: str,
                  after_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
                  **kw) -> StreamingQuery:
    """Maintain the hourly rollup from the delivered stream.

    An event reaches its hour H only when its kept delivery arrives by H + 115
    minutes (the last five-minute run for H); later arrivals never reach it.
    Each micro-batch recomputes, from the stored arrivals, the (key, hour)s that
    its valid deliveries name and upserts them, so a replayed batch rewrites the
    same values.  ``after_batch`` gets the batch, the touched hours and the batch's id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        record_arrivals(spark, batch, arrivals_path)
        touched = batch.where(validation.is_valid()).select(*KEY, utc_hour("ts").alias("hour")).distinct().persist()
        stored = _stored_arrivals(spark, arrivals_path, touched.select(utc_date("hour")))
        rows = hourly_from_arrivals(stored, touched)
        stores.upsert_hourly(spark, rows, hourly_path)
        versions.remove_replaced(spark, hourly_path, KEPT_VERSIONS)
        if after_batch is not None:
            after_batch(batch, touched, batch_id)
        touched.unpersist()
        batch.unpersist()
    return run(delivered, handle, checkpoint, **kw)


def close_days(spark: SparkSession, arrivals_path: str, daily_path: str,
               clock: dt.datetime | None = None) -> None:
    """Compute every UTC day that has ended by ``clock`` and was not computed before.

    A day counts the events that arrived by the midnight that ends it.  The daily table
    notes the first day still open, together with the rows of the days before it, so each
    day is computed once, whatever arrives later and wherever a run stops.  Without a
    clock all stored days are closed, as after the last midnight of a feed that has ended.
    """
    closed = versions.newest(spark, daily_path).notes.get(OPEN_DAY)
    day = F.col("event_date")
    ended = F.lit(True)
    if clock is not None:
        # At midnight sharp more events with that very arrival time may follow.
        still_open = (to_utc(clock) - dt.timedelta(microseconds=1)).date()
        if closed is not None and still_open.isoformat() <= closed:
            return
        ended = day < date_lit(still_open)
    if closed is not None:
        ended = ended & (day >= date_lit(closed))
    timely = F.col("received_at") <= plus_hours(date_start(day), DAILY_LATENESS_HOURS)
    arrivals = sinks.read_stored(spark, arrivals_path, ARRIVALS).where(ended & timely)
    stores.upsert_daily(spark, rollups.daily_metrics(arrivals), daily_path,
                        {OPEN_DAY: still_open.isoformat() if clock is not None else LAST_DAY})


def daily_stream(spark: SparkSession, delivered: DataFrame, arrivals_path: str,
                 daily_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Maintain the daily rollup, computing each day once when the arrival clock passes its end.

    The latest arrival seen is the clock.  Most micro-batches only store their arrivals.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        record_arrivals(spark, batch, arrivals_path)
        latest = batch.agg(F.unix_micros(F.max("received_at"))).first()[0]
        if latest is not None:
            close_days(spark, arrivals_path, daily_path, EPOCH + dt.timedelta(microseconds=latest))
        batch.unpersist()
    return run(delivered, handle, checkpoint, **kw)


# -------------------------------------------------------------------- funnel

MINUTE_COUNTS = StructType([
    StructField("campaign_id", StringType(), True),
    StructField("channel", StringType(), True),
    StructField("minute", TimestampType(), True),
    *[StructField(c, LongType(), True) for c in COUNT_COLUMNS],
])


def window_rows(minutes: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Sliding 60-minute windows (one per whole minute) from per-minute counts.

    A minute's counts enter the windows 59 minutes before it and leave them after it, so
    running totals over these changes give every window.  They are taken per key and day of
    the window's start: the shuffle carries each minute once, or twice in the first hour of
    a day, and a key's day holds few rows however many events it had.  With ``touched`` only
    those (key, window_start)s are produced.
    """
    minute = F.floor(F.unix_micros("minute") / F.lit(MICROS_PER_MINUTE)).cast("long")
    per_day = MICROS_PER_DAY // MICROS_PER_MINUTE
    first_day, last_day = (F.floor(m / F.lit(per_day)).cast("long")
                           for m in (F.col("_minute") - (WINDOW_MINUTES - 1), F.col("_minute")))
    parts = (minutes.select(*KEY, *COUNT_COLUMNS, minute.alias("_minute"))
             .withColumn("_day", F.explode(F.sequence(first_day, last_day))).repartition(*KEY, "_day"))
    enters = F.greatest(F.col("_minute") - (WINDOW_MINUTES - 1), F.col("_day") * per_day)
    leaves = F.least(F.col("_minute") + 1, (F.col("_day") + 1) * per_day)
    changes = parts.select(*KEY, "_day", F.inline(F.array(*[
        F.struct(at.alias("_start"), F.lit(sign).cast("long").alias("_held"),
                 *[(F.col(c) * sign).alias(c) for c in COUNT_COLUMNS])
        for at, sign in ((enters, 1), (leaves, -1))])))
    order = Window.partitionBy(*KEY, "_day").orderBy("_start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(*KEY, "_start", F.lead("_start").over(order).alias("_next"),
                            *[F.sum(c).over(so_far).alias(c) for c in ("_held", *COUNT_COLUMNS)])
    start = F.timestamp_micros(F.col("_at") * F.lit(MICROS_PER_MINUTE))
    rows = (totals.where((F.col("_held") > 0) & (F.col("_next") > F.col("_start")))
            .withColumn("_at", F.explode(F.sequence(F.col("_start"), F.col("_next") - 1)))
            .select(start.alias("window_start"), plus_minutes(start, WINDOW_MINUTES).alias("window_end"),
                    *KEY, *COUNT_COLUMNS))
    return rows if touched is None else rows.join(touched, [*KEY, "window_start"], "left_semi")


def add_minute_counts(spark: SparkSession, raw_path: str, minutes_path: str) -> None:
    """Add the events stored since the last call to the per-minute counts of their keys.

    The counts note the version of the raw events table they cover, in the same step as
    the counts themselves, so every stored event is counted once, whenever a run stops.
    Read are the new events and the stored minutes of their dates.
    """
    raw, counted = versions.newest(spark, raw_path), versions.newest(spark, minutes_path)
    since = counted.notes.get(stores.RAW_VERSION, 0)
    if since == raw.number:
        return
    withdrawn = raw.notes.get(stores.WITHDRAWN, [])
    if since and counted.notes.get(stores.WITHDRAWN, []) != withdrawn:
        # Stored events were taken back, so the counts start anew.
        counts = (versions.read(spark, raw_path, RAW_EVENTS, raw).groupBy(*KEY, utc_minute("ts").alias("minute"))
                  .agg(*rollups.stage_counts()))
        sinks.seed_table(counts, minutes_path, MINUTE.name, utc_date("minute"),
                         {stores.RAW_VERSION: raw.number, stores.WITHDRAWN: withdrawn})
        return
    added = (versions.changes(spark, raw_path, RAW_EVENTS, since, raw)
             .groupBy(*KEY, utc_minute("ts").alias("minute")).agg(*rollups.stage_counts()))
    dates = {name.replace("event_date=", f"{MINUTE.name}=") for w in raw.after(since).writes
             for name in w.partitions}
    stored = versions.read(spark, minutes_path, MINUTE_COUNTS, counted.only(dates))
    before = stored.select(*KEY, "minute", *[F.col(c).alias(f"stored_{c}") for c in COUNT_COLUMNS])
    sums = added.join(before, [*KEY, "minute"], "left").select(
        *KEY, "minute", *[(F.col(c) + F.coalesce(f"stored_{c}", F.lit(0))).alias(c) for c in COUNT_COLUMNS])
    sinks.upsert(spark, sums, minutes_path, [*KEY, "minute"], MINUTE_COUNTS, MINUTE.name,
                 utc_date("minute"), {stores.RAW_VERSION: raw.number, stores.WITHDRAWN: withdrawn})


def funnel_stream(spark: SparkSession, delivered: DataFrame, raw_path: str, quarantine_path: str,
                  minutes_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Land the delivered stream and keep per-minute funnel counts per key of what was stored.

    No state is held between micro-batches beside the tables themselves, so nothing grows
    with history, and there is no lateness limit: a late event updates its minute.  The
    sliding 60-minute windows are derived from the counts by ``funnel_windows``, so the
    stored table is not 60 times larger either.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        stores.land_delivered_events(spark, batch, raw_path, quarantine_path)
        add_minute_counts(spark, raw_path, minutes_path)
        versions.remove_replaced(spark, minutes_path, KEPT_VERSIONS)
    return run(delivered, handle, checkpoint, **kw)


def funnel_windows(spark: SparkSession, minutes_path: str) -> DataFrame:
    """Sliding 60-minute windows, one starting at every whole minute, per key."""
    stored = sinks.read_stored(spark, minutes_path, MINUTE_COUNTS, MINUTE).drop("date")
    return window_rows(stored)


# -------------------------------------------------------------------- alerts

def near_touched(alerts: DataFrame, touched: DataFrame, hours: int) -> DataFrame:
    """Add ``_touched``: whether the alert's key has a touched hour among the last ``hours`` up to its own.

    Time is cut into blocks of so many hours.  Such an hour lies in the alert's own block, which
    then has its first touched hour by then, or in the block before, which has its last one late
    enough.  So two times a block tell, however many hours look back on a touched one.
    """
    size = hours * MICROS_PER_HOUR
    micros = F.unix_micros("hour")
    block = F.floor(micros / F.lit(size)).cast("long")
    ends = touched.groupBy(*KEY, block.alias("_block")).agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"))
    none = F.lit(None).cast("long")
    blocks = (ends.select(*KEY, F.inline(F.array(
        F.struct("_block", "_first", none.alias("_before")),
        F.struct((F.col("_block") + 1).alias("_block"), none.alias("_first"), F.col("_last").alias("_before")))))
        .groupBy(*KEY, "_block").agg(F.min("_first").alias("_first"), F.max("_before").alias("_before")))
    near = (F.col("_first") <= micros) | (F.col("_before") > micros - F.lit(size))
    return (alerts.withColumn("_block", block).join(blocks, [*KEY, "_block"], "left")
            .withColumn("_touched", F.coalesce(near, F.lit(False))).drop("_block", "_first", "_before"))


def alerts_after_hourly(spark: SparkSession, hourly_path: str, alerts_path: str,
                        threshold_drop: float = alert_ops.THRESHOLD_DROP,
                        baseline_hours: int = alert_ops.BASELINE_HOURS
                        ) -> Callable[[DataFrame, DataFrame, int], None]:
    """A step to run after each hourly upsert: check complete hours, append alerts.

    The latest arrival seen is the clock.  An hour is complete once the clock has passed
    the last moment at which events still count for it, so half an hour's events never
    raise an alert.  Checked are the hours that became complete since the last batch,
    whether or not new events touched them, the complete hours that were touched, and
    those whose baseline window contains a touched hour.  Alert ids are deterministic per
    key and hour, so re-checks append nothing twice.  Only the hourly partitions within
    the baseline span of these hours are read.

    The log notes the clock in the same step as the alerts, so that a batch that is run
    again after a stop starts from where its alerts were stored.
    """
    margin = baseline_hours // 24 + 2

    def step(batch: DataFrame, touched: DataFrame, batch_id: int) -> None:
        before = versions.newest(spark, alerts_path).notes.get(ARRIVAL_CLOCK)
        latest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        clock = max((x for x in (before, latest) if x is not None), default=0)
        lateness = HOURLY_LATENESS_MINUTES * MICROS_PER_MINUTE
        first, last = ((x - lateness) // MICROS_PER_DAY for x in (clock if before is None else before, clock))
        dates = {r[0] for r in touched.select(utc_date("hour")).distinct().collect()}
        dates |= {dt.date(1970, 1, 1) + dt.timedelta(days=day) for day in range(first, last + 1)}
        span = sorted({d + dt.timedelta(days=k) for d in dates for k in range(-margin, margin + 1)})
        hourly = (sinks.read_stored(spark, hourly_path, HOURLY_METRICS, stores.HOUR_DATE)
                  .filter(F.col("date").isin(span)).select(*HOURLY_COLUMNS))
        found = alert_ops.ctr_drop_history(hourly, threshold_drop, baseline_hours)
        end = F.unix_micros("hour") + F.lit(lateness)
        newly = end >= F.lit(clock if before is None else before)
        found = near_touched(found.where(end < F.lit(clock)), touched, baseline_hours).where(newly | F.col("_touched"))
        stores.append_alerts(spark, found.select(*ALERT_COLUMNS), alerts_path, {ARRIVAL_CLOCK: clock})
    return step
