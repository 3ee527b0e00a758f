"""Click-through-rate drop detection and alert-log reports.

The check compares a key's CTR in the last complete hour with the unweighted mean
of its stored hourly CTRs over the preceding ``baseline_hours - 1`` buckets
([end - baseline_hours, end - 1 hour)), and alerts when the relative drop,
rounded to 9 decimals, reaches ``threshold_drop``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.rates import relative_drop
from adfunnel.functions.text import fixed, percent, stable_uuid
from adfunnel.functions.time import (
    MICROS_PER_HOUR, clamp, floor_hour, plus_hours, ts_lit, utc_date, utc_hour,
)
from adfunnel.schemas import ALERT_COLUMNS, KEY

METRIC = "ctr_drop"
THRESHOLD_DROP = 0.30
BASELINE_HOURS = 72
DROP_DECIMALS = 9


def ctr_baseline(hourly: DataFrame, as_of: dt.datetime | str,
                 baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Mean stored CTR per key over [end - baseline_hours, end - 1 hour)."""
    end = floor_hour(as_of)
    lo, hi = end - dt.timedelta(hours=baseline_hours), end - dt.timedelta(hours=1)
    return (hourly.filter((F.col("hour") >= ts_lit(lo)) & (F.col("hour") < ts_lit(hi)))
            .groupBy(*KEY)
            .agg(F.avg("ctr").alias("baseline_ctr"), F.count("*").alias("buckets")))


def ctr_vs_baseline(hourly: DataFrame, as_of: dt.datetime | str,
                    baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Each key with a row in the last complete hour, its CTR, baseline and drop."""
    current_hour = floor_hour(as_of) - dt.timedelta(hours=1)
    current = (hourly.filter(F.col("hour") == ts_lit(current_hour))
               .select(*KEY, F.col("ctr").alias("current_ctr")))
    baseline = ctr_baseline(hourly, as_of, baseline_hours).select(*KEY, "baseline_ctr")
    return (current.join(baseline, KEY, "left")
            .withColumn("drop", relative_drop("baseline_ctr", "current_ctr"))
            .select(*KEY, "current_ctr", "baseline_ctr", "drop"))


def alert_message() -> Column:
    return F.concat(
        F.lit("CTR drop detected for campaign "), F.col("campaign_id"),
        F.lit(" on channel "), F.col("channel"),
        F.lit(": baseline avg CTR="), fixed("baseline_value", 4),
        F.lit(", last hour CTR="), fixed("current_value", 4),
        F.lit(", drop="), percent("drop", 2))


def alert_id(metric: Column | str = "metric", hour: Column | str = "hour") -> Column:
    """Deterministic id of one alert: campaign, channel, metric and checked hour."""
    m = F.col(metric) if isinstance(metric, str) else metric
    h = F.col(hour) if isinstance(hour, str) else hour
    return stable_uuid(F.col("campaign_id"), F.col("channel"), m, F.unix_micros(h))


def alerting(drops: DataFrame, threshold_drop: float) -> DataFrame:
    return drops.filter(F.round(F.col("drop"), DROP_DECIMALS) >= F.lit(threshold_drop))


def to_alert_records(drops: DataFrame, threshold_drop: float, triggered_at: Column
                     ) -> DataFrame:
    """Alert records from rows of (key, hour, current_value, baseline_value, drop)."""
    df = (drops.withColumn("metric", F.lit(METRIC))
          .withColumn("threshold_value", F.lit(float(threshold_drop)))
          .withColumn("triggered_at", triggered_at)
          .withColumn("resolved_at", F.lit(None).cast("timestamp")))
    df = df.withColumn("message", alert_message()).withColumn("alert_id", alert_id())
    return df.select(*ALERT_COLUMNS, "hour")


def ctr_drop_alerts(hourly: DataFrame, as_of: dt.datetime | str,
                    threshold_drop: float = THRESHOLD_DROP,
                    baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Alerts for keys whose last-complete-hour CTR dropped by the threshold."""
    current_hour = floor_hour(as_of) - dt.timedelta(hours=1)
    drops = (alerting(ctr_vs_baseline(hourly, as_of, baseline_hours), threshold_drop)
             .select(*KEY, F.col("current_ctr").alias("current_value"),
                     F.col("baseline_ctr").alias("baseline_value"), "drop")
             .withColumn("hour", ts_lit(current_hour)))
    return to_alert_records(drops, threshold_drop, ts_lit(as_of))


def baseline_window(baseline_hours: int = BASELINE_HOURS):
    """Range frame over the previous baseline_hours - 1 hourly buckets of a key.

    A range (not rows) frame, because the series is sparse: missing hours are
    simply absent from the frame.
    """
    return (Window.partitionBy(*KEY)
            .orderBy(F.unix_micros("hour"))
            .rangeBetween(-(baseline_hours - 1) * MICROS_PER_HOUR, -MICROS_PER_HOUR))


def with_trailing_baseline(hourly: DataFrame, baseline_hours: int = BASELINE_HOURS
                           ) -> DataFrame:
    """Every stored row with the baseline the check would use for its hour."""
    w = baseline_window(baseline_hours)
    return (hourly.select(*KEY, "hour", "ctr")
            .withColumn("baseline_ctr", F.avg("ctr").over(w))
            .withColumn("drop", relative_drop("baseline_ctr", "ctr")))


def ctr_drop_history(hourly: DataFrame, threshold_drop: float = THRESHOLD_DROP,
                     baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """The drop check for every stored hour in one windowed pass.

    Each key's hours sit in one window partition, so the partition size is the
    number of stored hours of that key (bounded by time, not by event volume).
    Alerts carry triggered_at = hour + 1 hour.
    """
    drops = (alerting(with_trailing_baseline(hourly, baseline_hours), threshold_drop)
             .select(*KEY, "hour", F.col("ctr").alias("current_value"),
                     F.col("baseline_ctr").alias("baseline_value"), "drop"))
    return to_alert_records(drops, threshold_drop, plus_hours(F.col("hour"), 1))


def clamp_limit(limit: int) -> int:
    return clamp(limit, 1, 200)


def active_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """The latest alerts, newest first (ties by alert_id), resolved ones included."""
    return (alerts.select(*ALERT_COLUMNS)
            .orderBy(F.desc("triggered_at"), F.asc("alert_id"))
            .limit(clamp_limit(limit)))


def alert_feed(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """The dashboard's alert list: observed and expected values of the latest alerts."""
    return (active_alerts(alerts, limit)
            .select("alert_id", "campaign_id", "metric",
                    F.col("current_value").alias("observed_value"),
                    F.col("baseline_value").alias("expected_value"),
                    "triggered_at")
            .orderBy(F.desc("triggered_at"), F.asc("alert_id"))
            .drop("alert_id"))


def checked_hour(triggered_at: Column | str = "triggered_at") -> Column:
    """The hour an alert checked: its trigger time floored to the hour, minus one."""
    return plus_hours(utc_hour(triggered_at), -1)


def resolved_alerts(alerts: DataFrame, hourly: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The open alerts whose key recovered in a later complete hour, with ``resolved_at`` set.

    A key has recovered in an hour whose CTR lies less than the alert's threshold below the
    alert's own baseline; the alert is resolved when the first such hour ends.  Alerts with a
    baseline of 0 stay open.
    """
    open_alerts = alerts.where((F.col("metric") == METRIC) & F.col("resolved_at").isNull()).alias("a")
    complete = hourly.where(F.col("hour") < ts_lit(floor_hour(as_of))).select(*KEY, "hour", "ctr").alias("h")
    drop = F.round(relative_drop("a.baseline_value", "h.ctr"), DROP_DECIMALS)
    recovered = ((F.col("h.hour") > checked_hour("a.triggered_at")) & (drop < F.col("a.threshold_value")))
    for name in KEY:
        recovered = recovered & (F.col(f"a.{name}") == F.col(f"h.{name}"))
    first = (open_alerts.join(complete, recovered).groupBy("a.alert_id")
             .agg(plus_hours(F.min("h.hour"), 1).alias("resolved_at")))
    return alerts.drop("resolved_at").join(first, "alert_id").select(*ALERT_COLUMNS)


def repeat_alerts(alerts: DataFrame) -> DataFrame:
    """Keys alerted more than once for the same checked hour."""
    first = F.min(F.struct("triggered_at", "alert_id"))
    return (alerts.groupBy(*KEY, "metric", checked_hour().alias("checked_hour"))
            .agg(F.count("*").alias("alerts"),
                 first.getField("alert_id").alias("first_alert_id"),
                 F.min("triggered_at").alias("first_triggered_at"),
                 F.max("triggered_at").alias("last_triggered_at"),
                 ((F.min("current_value") != F.max("current_value"))
                  | (F.min("baseline_value") != F.max("baseline_value"))).alias("values_differ"))
            .filter(F.col("alerts") > 1))


def alerts_by_campaign_day(alerts: DataFrame) -> DataFrame:
    """Alert counts per key and UTC day, distinct checked hours and open alerts."""
    drop = relative_drop("baseline_value", "current_value")
    return (alerts.groupBy(*KEY, utc_date("triggered_at").alias("day"))
            .agg(F.count("*").alias("alerts"),
                 F.count_distinct(checked_hour()).alias("alerted_hours"),
                 F.count_if(F.col("resolved_at").isNull()).alias("unresolved"),
                 F.max(drop).alias("max_drop")))
