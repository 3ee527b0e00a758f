"""Jobs over the raw request bodies posted to the ingest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from adfunnel.functions.time import utc_date
from adfunnel.schemas import PARSED_EVENT_COLUMNS, RAW_EVENT_COLUMNS, RAW_EVENTS
from adfunnel.plans.stores import EVENT_DATE, land_delivered_events
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import posts as parse
from adfunnel.sources import files, sinks, tables

RECEIPTS = StructType([
    StructField("post_id", LongType(), True), StructField("received_at", TimestampType(), True),
    StructField("route", StringType(), True), StructField("accepted", BooleanType(), True),
    StructField("ingested", LongType(), True), StructField("invalid_events", LongType(), True),
])

QUARANTINE = StructType([
    StructField("route", StringType(), True), StructField("post_id", LongType(), True),
    StructField("position", LongType(), True), StructField("reject_reason", StringType(), True),
])


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.event_posts(spark, tables_dir)


def parse_single_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events or rejections for posts to the single-event route."""
    return parse.parse_single_events(_posts(spark, tables_dir))


def parse_event_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed-or-rejected row per element of each batch post."""
    return parse.parse_event_batches(_posts(spark, tables_dir))


def batch_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-batch acceptance and receipt count per batch post."""
    return parse.batch_receipts(_posts(spark, tables_dir))


def post_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected posted events per route and reason."""
    p = _posts(spark, tables_dir)
    return parse.post_rejections(parse.parse_single_events(p), parse.parse_event_batches(p))


def accepted_posted_events(judged: DataFrame) -> DataFrame:
    """The events of posts without an invalid one; a batch with one is refused whole."""
    return judged.where((F.col("invalid") == 0) & (F.col("events") > 0))


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """The first candidate per event_id in arrival order (post_id, then position).

    A map-side-combined ``min(struct)`` aggregate, so a repeated event_id costs one
    row per task in the shuffle.
    """
    fields = ["post_id", "position", *[c for c in PARSED_EVENT_COLUMNS if c != "event_id"]]
    kept = candidates.groupBy("event_id").agg(F.min(F.struct(*fields)).alias("k"))
    return (kept.select("event_id", *[F.col(f"k.{c}").alias(c) for c in PARSED_EVENT_COLUMNS
                                       if c != "event_id"])
            .withColumn("event_date", utc_date("ts"))
            .select(*RAW_EVENT_COLUMNS))


def receipts(judged: DataFrame) -> DataFrame:
    """One receipt per post: whether it was accepted, and how many events it brought."""
    accepted = F.col("invalid") == 0
    single = F.col("route") == F.lit(parse.SINGLE_ROUTE)
    return judged.where(F.col("position") == 0).select(
        "post_id", "received_at", "route", accepted.alias("accepted"),
        F.when(accepted, F.col("events")).cast("long").alias("ingested"),
        F.when(single | F.col("readable"), F.col("invalid")).cast("long").alias("invalid_events"))


def quarantine_rows(judged: DataFrame) -> DataFrame:
    """The rejected events; a body that is not a list of events has position -1."""
    position = F.when(F.col("readable"), F.col("position")).otherwise(F.lit(-1)).cast("long")
    return (judged.where((F.col("events") > 0) & F.col("reject_reason").isNotNull())
            .select("route", "post_id", position.alias("position"), "reject_reason"))


def ingest_posts(spark: SparkSession, posts: DataFrame, raw_path: str, receipts_path: str,
                 quarantine_path: str) -> DataFrame:
    """Store posted events once each; return the rows newly stored.

    The bodies are parsed once, into a working folder that all later steps read.
    Writes a receipt per post and quarantines rejected events with their reason;
    batches holding any invalid event are refused whole; the first arrival of
    each event_id is appended to the raw events table unless that id is stored.
    Re-running on the same posts stores nothing more.
    """
    working = f"{fresh_folder(spark, 'judged')}/posts"
    judged = parse.judged_posts(posts)
    judged.write.parquet(working)
    files.mark_made(working)
    judged = spark.read.schema(judged.schema).parquet(working)
    sinks.append_new(spark, receipts(judged), receipts_path, ["post_id"], RECEIPTS)
    sinks.append_new(spark, quarantine_rows(judged), quarantine_path, ["route", "post_id", "position"], QUARANTINE)
    added = sinks.append_new(spark, first_arrivals(accepted_posted_events(judged)), raw_path,
                             ["event_id"], RAW_EVENTS, EVENT_DATE, return_rows=True)
    files.remove(spark, working)
    return added.select(*RAW_EVENT_COLUMNS)


def ingest_event_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the delivered feed, then ingest the posted bodies on top of it.

    The raw events table starts as the accepted delivered events; the result is
    the set of posted events it newly stores.
    """
    use_utc(spark)
    root = fresh_folder(spark, "ingest")
    raw = f"{root}/raw_events"
    land_delivered_events(spark, tables.ad_events(spark, tables_dir), raw, f"{root}/quarantine")
    return ingest_posts(spark, _posts(spark, tables_dir), raw, f"{root}/receipts",
                        f"{root}/post_quarantine")

