"""Keeping the hourly and daily rollups in step with events that are stored late.

Each rollup notes the version of the raw events table it covers.  What was stored after
that version tells which hours and days have to be computed again, so nothing is missed
however often a run stops between storing events and restating the figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from adfunnel.functions.time import date_start, utc_date, utc_hour
from adfunnel.operators import rollups
from adfunnel.plans import stores
from adfunnel.plans.posts import ingest_posts
from adfunnel.schemas import DAILY_METRICS, HOURLY_METRICS, KEY, MEASURE_COLUMNS, RAW_EVENTS
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import sinks, tables, versions

RESTATED = StructType([
    StructField("grain", StringType()), *[StructField(name, StringType()) for name in KEY],
    StructField("bucket_start", TimestampType()), StructField("replaced", BooleanType()),
    *[f for f in HOURLY_METRICS.fields if f.name in MEASURE_COLUMNS],
])


def _restate(spark: SparkSession, raw_path: str, raw: versions.Version, store_path: str,
             schema: StructType, partition: StructField, bucket: str, bucket_of: Column,
             rollup: Callable[[DataFrame], DataFrame], upsert: Callable) -> DataFrame | None:
    """Recompute one rollup's keys that gained events; None when it covers all events already.

    The events of the touched dates are aggregated before the touched keys are picked, so
    only aggregated rows are shuffled, however many events a key has.
    """
    store = versions.newest(spark, store_path)
    since = store.notes.get(stores.RAW_VERSION, 0)
    if since == raw.number:
        return None
    dates = {name for w in raw.after(since).writes for name in w.partitions}
    touched = (versions.changes(spark, raw_path, RAW_EVENTS, since, raw)
               .select(*KEY, bucket_of.alias(bucket)).distinct())
    events = versions.read(spark, raw_path, RAW_EVENTS, raw.only(dates))
    stored_dates = {d.replace("event_date=", f"{partition.name}=") for d in dates}
    stored = (versions.read(spark, store_path, sinks.with_partition(schema, partition), store.only(stored_dates))
              .select(*KEY, bucket, F.lit(True).alias("replaced")))
    rows = (rollup(events).join(touched, [*KEY, bucket], "left_semi")
            .join(stored, [*KEY, bucket], "left")
            .withColumn("replaced", F.coalesce("replaced", F.lit(False))))
    path = f"{fresh_folder(spark, 'restated')}/{bucket}"
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    upsert(spark, rows, store_path, {stores.RAW_VERSION: raw.number})
    return rows


def restate_rollups(spark: SparkSession, raw_path: str, hourly_path: str, daily_path: str) -> DataFrame:
    """Recompute and upsert the hours and days that gained events; return the recomputed rows.

    ``grain`` tells hours from days, and ``replaced`` whether the store held the key before.
    A rollup without a noted version is recomputed over all events.
    """
    raw = versions.newest(spark, raw_path)
    hours = _restate(spark, raw_path, raw, hourly_path, HOURLY_METRICS, stores.HOUR_DATE, "hour",
                     utc_hour("ts"), rollups.hourly_metrics, stores.upsert_hourly)
    days = _restate(spark, raw_path, raw, daily_path, DAILY_METRICS, stores.DAY, "day",
                    utc_date("ts"), rollups.daily_metrics, stores.upsert_daily)
    result = spark.createDataFrame([], RESTATED)
    for grain, rows, start in (("hour", hours, F.col("hour")), ("day", days, date_start("day"))):
        if rows is not None:
            result = result.unionByName(rows.select(
                F.lit(grain).alias("grain"), *KEY, start.alias("bucket_start"), "replaced", *MEASURE_COLUMNS))
    return result


def ingest_and_restate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the posted events, then recompute the hours and days they fall in.

    The raw events start as the accepted delivered events and the rollups as the stored
    tables, which count as covering them.
    """
    use_utc(spark)
    root = fresh_folder(spark, "restate")
    raw, hourly, daily = f"{root}/raw_events", f"{root}/hourly_metrics", f"{root}/daily_metrics"
    stores.land_delivered_events(spark, tables.ad_events(spark, tables_dir), raw, f"{root}/quarantine")
    covered = {stores.RAW_VERSION: versions.newest(spark, raw).number}
    stores.seed_hourly(tables.hourly_store(spark, tables_dir), hourly, covered)
    stores.seed_daily(tables.daily_store(spark, tables_dir), daily, covered)
    ingest_posts(spark, tables.event_posts(spark, tables_dir), raw, f"{root}/receipts", f"{root}/post_quarantine")
    return restate_rollups(spark, raw, hourly, daily)
