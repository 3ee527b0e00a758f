"""Fixed schemas of the stored tables and of the delivered event feed.

Reading with a declared schema (never inference) keeps types stable across files
and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

KEY = ["campaign_id", "channel"]

# The four funnel stages, in funnel order, exactly as event_type spells them.
EVENT_TYPES = ["ad_impression", "ad_click", "signup", "activation"]

COST = DecimalType(18, 6)
MONEY_SUM = DecimalType(28, 6)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Events as delivered (at least once) to the landing job.
DELIVERED_EVENTS = _schema(
    ("event_id", StringType()), ("ts", TimestampType()), ("event_type", StringType()),
    ("user_id", StringType()), ("campaign_id", StringType()), ("channel", StringType()),
    ("cost", COST), ("received_at", TimestampType()), ("delivery_id", LongType()),
)

# Raw request bodies posted to the two ingest routes.
EVENT_POSTS = _schema(
    ("post_id", LongType()), ("received_at", TimestampType()),
    ("route", StringType()), ("body", StringType()),
)

# The raw events table: one row per accepted event_id, partitioned by event_date.
RAW_EVENTS = _schema(
    ("event_id", StringType()), ("ts", TimestampType()), ("event_type", StringType()),
    ("user_id", StringType()), ("campaign_id", StringType()), ("channel", StringType()),
    ("cost", COST), ("event_date", DateType()),
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENTS.fields]

_MEASURES = (
    ("impressions", LongType()), ("clicks", LongType()), ("signups", LongType()),
    ("activations", LongType()), ("cost", MONEY_SUM), ("total_cost", MONEY_SUM),
    ("ctr", DoubleType()), ("click_to_signup", DoubleType()),
    ("signup_to_activation", DoubleType()),
)
MEASURE_COLUMNS = [name for name, _ in _MEASURES]

HOURLY_METRICS = _schema(("campaign_id", StringType()), ("channel", StringType()),
                         ("hour", TimestampType()), *_MEASURES)
HOURLY_COLUMNS = [f.name for f in HOURLY_METRICS.fields]

DAILY_METRICS = _schema(("campaign_id", StringType()), ("channel", StringType()),
                        ("day", DateType()), *_MEASURES)
DAILY_COLUMNS = [f.name for f in DAILY_METRICS.fields]

ALERTS = _schema(
    ("alert_id", StringType()), ("triggered_at", TimestampType()),
    ("campaign_id", StringType()), ("channel", StringType()), ("metric", StringType()),
    ("current_value", DoubleType()), ("baseline_value", DoubleType()),
    ("threshold_value", DoubleType()), ("message", StringType()),
    ("resolved_at", TimestampType()),
)
ALERT_COLUMNS = [f.name for f in ALERTS.fields]

# Parsed posted events (both routes share the typed columns).
PARSED_EVENT_COLUMNS = ["event_id", "ts", "event_type", "user_id", "campaign_id",
                        "channel", "cost"]

# Source tables by name, as the readers expect them.
TABLE_SCHEMAS = {
    "ad_events": DELIVERED_EVENTS,
    "event_posts": EVENT_POSTS,
    "hourly_store": HOURLY_METRICS,
    "daily_store": DAILY_METRICS,
    "alert_log": ALERTS,
}

__all__ = [
    "KEY", "EVENT_TYPES", "COST", "MONEY_SUM", "DELIVERED_EVENTS", "EVENT_POSTS",
    "RAW_EVENTS", "RAW_EVENT_COLUMNS", "MEASURE_COLUMNS", "HOURLY_METRICS",
    "HOURLY_COLUMNS", "DAILY_METRICS", "DAILY_COLUMNS", "ALERTS", "ALERT_COLUMNS",
    "PARSED_EVENT_COLUMNS", "TABLE_SCHEMAS", "BooleanType", "IntegerType",
]
