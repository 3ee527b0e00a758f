"""Validation of delivered events and first-delivery deduplication.

A delivered row is valid when event_id, ts, user_id, campaign_id, channel and
event_type are all present and event_type is exactly one of the four funnel
stages (case-sensitive, untrimmed).  Among valid rows each event_id keeps its
first delivery (smallest delivery_id); those rows are the *accepted events*.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.time import ts_lit, utc_date
from adfunnel.schemas import EVENT_TYPES, RAW_EVENT_COLUMNS

# Required columns, in the order their absence is reported.
REQUIRED = ["event_id", "ts", "user_id", "campaign_id", "channel", "event_type"]

PAYLOAD = ["ts", "event_type", "user_id", "campaign_id", "channel", "cost"]


def reject_reason() -> Column:
    """The first rule a delivered row breaks, or null when it is valid."""
    expr = None
    for name in REQUIRED:
        cond = F.col(name).isNull()
        reason = F.lit(f"missing_{name}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr.when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("bad_event_type"))


def is_valid() -> Column:
    cond = F.col("event_type").isin(*EVENT_TYPES)
    for name in REQUIRED:
        cond = cond & F.col(name).isNotNull()
    return cond


def rejected_rows(delivered: DataFrame) -> DataFrame:
    """Every delivered row that fails validation, with the first broken rule."""
    return (delivered.withColumn("reject_reason", reject_reason())
            .filter(F.col("reject_reason").isNotNull())
            .select("delivery_id", "event_id", "ts", "event_type", "user_id",
                    "campaign_id", "channel", "cost", "received_at", "reject_reason"))


def first_valid_deliveries(delivered: DataFrame, extra: tuple[str, ...] = ("received_at",),
                           without: tuple[str, ...] = ()) -> DataFrame:
    """One row per event_id holding its first valid delivery.

    Implemented as an aggregate of ``min(struct(delivery_id, ...))`` rather than a
    ranking window: the aggregate combines map-side, so an event_id repeated in a
    third of all rows still reaches the shuffle as one row per task.  Columns named in
    ``without`` stay out of the shuffle and the result.
    """
    fields = ["delivery_id", *[name for name in PAYLOAD if name not in without], *extra]
    kept = (delivered.filter(is_valid())
            .groupBy("event_id")
            .agg(F.min(F.struct(*fields)).alias("k")))
    return kept.select("event_id", *[F.col(f"k.{f}").alias(f) for f in fields])


def as_raw_events(kept: DataFrame) -> DataFrame:
    """Shape kept deliveries as raw-events rows: absent cost is 0, UTC event_date."""
    return (kept.withColumn("cost", F.coalesce(F.col("cost"), F.lit(0).cast("decimal(18,6)")))
            .withColumn("event_date", utc_date("ts"))
            .select(*RAW_EVENT_COLUMNS))


def accepted_events(delivered: DataFrame) -> DataFrame:
    """The accepted events: first valid delivery per event_id, as raw-events rows."""
    return as_raw_events(first_valid_deliveries(delivered, extra=()))


def accepted_figures(delivered: DataFrame) -> DataFrame:
    """The accepted events without user_id, for figures that do not tell users apart."""
    kept = first_valid_deliveries(delivered, extra=(), without=("user_id",))
    return as_raw_events(kept.withColumn("user_id", F.lit(None).cast("string"))).drop("user_id")


def accepted_with_arrival(delivered: DataFrame) -> DataFrame:
    """Accepted events plus the received_at and delivery_id of the kept delivery."""
    kept = first_valid_deliveries(delivered)
    return (kept.withColumn("cost", F.coalesce(F.col("cost"), F.lit(0).cast("decimal(18,6)")))
            .withColumn("event_date", utc_date("ts")))


# The most event ids a windowed read broadcasts to pick the deliveries it must
# deduplicate (tens of megabytes of UUID-sized ids); larger sets join by shuffle.
BROADCAST_ID_LIMIT = 1_000_000


def accepted_in_range(delivered: DataFrame, lo: dt.datetime, hi: dt.datetime | None = None,
                      broadcast_limit: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """The accepted events with lo <= ts < hi, read from the delivered feed.

    An accepted event's ts is that of its first valid delivery, so the range
    cannot filter deliveries before deduplication.  It can choose which event_ids
    need deduplicating: an event is in range only if one of its valid deliveries
    is, and that filter reaches the Parquet scan.  Only the deliveries of those
    ids are deduplicated, instead of the whole feed.  The id set is broadcast
    when a count shows at most ``broadcast_limit`` ids; beyond that it is joined
    by a shuffle on event_id, whose partitioning the deduplication then reuses.
    """
    cond = is_valid() & (F.col("ts") >= ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col("ts") < ts_lit(hi))
    ids = delivered.filter(cond).select("event_id").distinct()
    side = F.broadcast(ids) if ids.count() <= broadcast_limit else ids
    relevant = delivered.join(side, "event_id", "left_semi")
    kept = accepted_events(relevant)
    cond = F.col("ts") >= ts_lit(lo)
    if hi is not None:
        cond = cond & (F.col("ts") < ts_lit(hi))
    return kept.filter(cond)
