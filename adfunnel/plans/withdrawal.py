"""Taking back everything that was delivered in a faulty interval."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adfunnel.functions.time import date_start, to_utc, ts_lit, utc_date, utc_hour
from adfunnel.operators import rollups, validation
from adfunnel.plans import defaults, stores
from adfunnel.schemas import DAILY_METRICS, HOURLY_METRICS, KEY, MEASURE_COLUMNS, RAW_EVENT_COLUMNS, RAW_EVENTS
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import sinks, tables, versions


def _recompute(spark: SparkSession, raw: DataFrame, changed: DataFrame, path: str, schema: StructType,
               partition: StructField, bucket: str, bucket_of: Column,
               rollup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring one rollup in line with the raw events at the keys of changed events; return these keys' rows."""
    touched = changed.select(*KEY, bucket_of.alias(bucket)).distinct()
    rows = touched.join(rollup(raw), [*KEY, bucket], "left").withColumn("removed", F.col("impressions").isNull())
    rows = rows.fillna(0, MEASURE_COLUMNS)
    folder = f"{fresh_folder(spark, 'withdrawn')}/{bucket}"
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    expr = None if partition.name == bucket else utc_date(bucket)
    sinks.upsert(spark, rows, path, [*KEY, bucket], schema, partition.name, expr, removes=F.col("removed"))
    return rows


def withdraw(spark: SparkSession, delivered: DataFrame, raw_path: str, hourly_path: str, daily_path: str,
             start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Leave raw events and both rollups as if nothing had arrived from ``start`` to ``end``.

    ``delivered`` is the whole feed.  An event stored from a withdrawn delivery gives way to
    its first other valid delivery, or vanishes.  The raw events table notes the interval in
    the same step, and landing passes over its deliveries from then on.  Only deliveries of
    event_ids seen in the interval are deduplicated again, and only the dates of changed
    events are read and rewritten.  Every step comes out the same when it is repeated, so a
    stopped withdrawal is completed by running it again.

    Returns a row per hour and day key with a changed event; ``removed`` marks those left
    without events, whose rows the rollups lose.
    """
    span = [to_utc(start).isoformat(), to_utc(end).isoformat()]
    notes = versions.newest(spark, raw_path).notes
    earlier = [other for other in notes.get(stores.WITHDRAWN, []) if other != span]
    feed = stores.not_withdrawn(delivered, earlier)
    taken = (F.col("received_at") >= ts_lit(start)) & (F.col("received_at") < ts_lit(end))
    seen = feed.where(validation.is_valid() & taken).select("event_id").distinct()
    feed = feed.join(seen, "event_id", "left_semi")
    gone = validation.accepted_with_arrival(feed).where(taken)
    instead = validation.accepted_with_arrival(feed.where(~taken)).join(gone.select("event_id"), "event_id", "left_semi")
    changed = (gone.select(*RAW_EVENT_COLUMNS, F.lit(True).alias("gone"))
               .unionByName(instead.select(*RAW_EVENT_COLUMNS, F.lit(False).alias("gone"))))
    folder = f"{fresh_folder(spark, 'withdrawn')}/events"
    changed.write.parquet(folder)
    changed = spark.read.schema(changed.schema).parquet(folder)
    sinks.upsert(spark, changed, raw_path, ["event_id"], RAW_EVENTS, stores.EVENT_DATE.name,
                 notes={stores.WITHDRAWN: [*earlier, span]}, removes=F.col("gone"))

    dates = {versions.partition_name("event_date", r[0]) for r in changed.select("event_date").distinct().collect()}
    raw = versions.read(spark, raw_path, RAW_EVENTS, versions.newest(spark, raw_path).only(dates))
    hours = _recompute(spark, raw, changed, hourly_path, HOURLY_METRICS, stores.HOUR_DATE, "hour", utc_hour("ts"),
                       rollups.hourly_metrics)
    days = _recompute(spark, raw, changed, daily_path, DAILY_METRICS, stores.DAY, "day", utc_date("ts"),
                      rollups.daily_metrics)
    columns = [*KEY, "bucket_start", "removed", *MEASURE_COLUMNS]
    hours = hours.withColumnRenamed("hour", "bucket_start").select(F.lit("hour").alias("grain"), *columns)
    return hours.unionByName(days.withColumn("bucket_start", date_start("day"))
                             .select(F.lit("day").alias("grain"), *columns))


def withdraw_deliveries(spark: SparkSession, tables_dir: str, start: str = defaults.FAULTY_FROM,
                        end: str = defaults.FAULTY_TO) -> DataFrame:
    """Land the feed, then take back what was delivered from ``start`` to ``end``."""
    use_utc(spark)
    root = fresh_folder(spark, "withdrawal")
    raw, hourly, daily = f"{root}/raw_events", f"{root}/hourly_metrics", f"{root}/daily_metrics"
    delivered = tables.ad_events(spark, tables_dir)
    stores.land_delivered_events(spark, delivered, raw, f"{root}/quarantine")
    stores.seed_hourly(tables.hourly_store(spark, tables_dir), hourly)
    stores.seed_daily(tables.daily_store(spark, tables_dir), daily)
    return withdraw(spark, delivered, raw, hourly, daily, start, end)
