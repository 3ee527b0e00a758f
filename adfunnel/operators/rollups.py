"""Hourly and daily funnel rollups per campaign and channel.

All rollups are a single hash aggregation: conditional counts per event type and
conditional sums of cost.  Spark combines them map-side, so a hot campaign is
reduced inside each task before the shuffle on the grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.rates import rate_columns
from adfunnel.functions.time import (
    MICROS_PER_HOUR, date_lit, floor_hour, to_utc, ts_lit, utc_date, utc_hour,
)
from adfunnel.schemas import DAILY_COLUMNS, HOURLY_COLUMNS, KEY

# Output column per funnel stage.
STAGE_COLUMNS = {
    "ad_impression": "impressions",
    "ad_click": "clicks",
    "signup": "signups",
    "activation": "activations",
}

def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,6)")


def stage_counts() -> list[Column]:
    """One conditional count per funnel stage (the funnel's pivot of event_type)."""
    return [F.count_if(F.col("event_type") == F.lit(t)).alias(name)
            for t, name in STAGE_COLUMNS.items()]


def funnel_counts(events: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Four stage counts per group of ``keys``."""
    return events.groupBy(*keys).agg(*stage_counts())


def _click_cost() -> Column:
    return F.coalesce(F.sum(F.when(F.col("event_type") == "ad_click", F.col("cost"))),
                      zero_money())


def _with_rates(df: DataFrame) -> DataFrame:
    for name, expr in rate_columns().items():
        df = df.withColumn(name, expr)
    return df


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Per campaign, channel and UTC hour: counts, click cost and rates.

    ``cost`` and ``total_cost`` both sum the cost of ad_click events only.
    """
    agg = (events.groupBy(*KEY, utc_hour("ts").alias("hour"))
           .agg(*stage_counts(), _click_cost().alias("cost")))
    agg = agg.withColumn("total_cost", F.col("cost"))
    return _with_rates(agg).select(*HOURLY_COLUMNS)


def daily_metrics(events: DataFrame) -> DataFrame:
    """Per campaign, channel and UTC day: counts, click cost, all cost and rates."""
    agg = (events.groupBy(*KEY, utc_date("ts").alias("day"))
           .agg(*stage_counts(), _click_cost().alias("cost"),
                F.coalesce(F.sum("cost"), zero_money()).alias("total_cost")))
    return _with_rates(agg).select(*DAILY_COLUMNS)


def last_full_hour_bounds(as_of: dt.datetime | str) -> tuple[dt.datetime, dt.datetime]:
    end = floor_hour(as_of)
    return end - dt.timedelta(hours=1), end


def events_in_range(events: DataFrame, lo: dt.datetime, hi: dt.datetime | None) -> DataFrame:
    """Events with lo <= ts < hi, with the matching event_date range beside it.

    The ts range reaches the Parquet scan as a pushed filter; the event_date range
    prunes partitions when ``events`` is the stored raw-events table.
    """
    cond = F.col("ts") >= ts_lit(lo)
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= date_lit(lo.date()))
    if hi is not None:
        cond = cond & (F.col("ts") < ts_lit(hi))
        if "event_date" in events.columns:
            cond = cond & (F.col("event_date") <= date_lit(hi.date()))
    return events.filter(cond)


def hourly_last_full_hour(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Hourly rows for the last complete hour before ``as_of``."""
    lo, hi = last_full_hour_bounds(as_of)
    return hourly_metrics(events_in_range(events, lo, hi))


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """The start of a UTC day and of the next one."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    lo = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return lo, lo + dt.timedelta(days=1)


def daily_for_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Daily rows for one UTC day."""
    lo, hi = day_bounds(day)
    return daily_metrics(events_in_range(events, lo, hi))


def campaign_kpis(hourly: DataFrame, campaign_id: str, as_of: dt.datetime | str,
                  hours: int = 24) -> DataFrame:
    """One campaign's stored hourly rows with hour >= as_of - hours, oldest first.

    ``hours`` outside 1..168 is an error.  The bound is not floored to the hour and
    there is no upper bound.
    """
    if not isinstance(hours, int) or isinstance(hours, bool) or not 1 <= hours <= 168:
        raise ValueError("hours must be an integer between 1 and 168")
    lo = to_utc(as_of) - dt.timedelta(hours=hours)
    return (hourly.filter((F.col("campaign_id") == F.lit(campaign_id))
                          & (F.col("hour") >= ts_lit(lo)))
            .select(*HOURLY_COLUMNS)
            .orderBy("hour", "channel"))


__all__ = ["STAGE_COLUMNS", "MICROS_PER_HOUR", "funnel_counts", "hourly_metrics",
           "daily_metrics", "hourly_last_full_hour", "daily_for_day", "campaign_kpis",
           "events_in_range", "last_full_hour_bounds", "stage_counts"]
