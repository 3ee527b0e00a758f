"""Read-only alerting jobs over the stored hourly table and the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import alerts as ops
from adfunnel.operators import quality
from adfunnel.plans import defaults
from adfunnel.schemas import DAILY_COLUMNS, HOURLY_COLUMNS
from adfunnel.session import use_utc
from adfunnel.sources import tables


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.hourly_store(spark, tables_dir)


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.alert_log(spark, tables_dir)


def ctr_baseline(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                 baseline_hours: int = ops.BASELINE_HOURS) -> DataFrame:
    """Trailing mean CTR per key before the last complete hour."""
    return ops.ctr_baseline(_hourly(spark, tables_dir), as_of, baseline_hours)


def ctr_vs_baseline(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                    baseline_hours: int = ops.BASELINE_HOURS) -> DataFrame:
    """Last-complete-hour CTR beside the trailing baseline and the relative drop."""
    return ops.ctr_vs_baseline(_hourly(spark, tables_dir), as_of, baseline_hours)


def ctr_drop_alerts(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                    threshold_drop: float = ops.THRESHOLD_DROP,
                    baseline_hours: int = ops.BASELINE_HOURS) -> DataFrame:
    """Alert records for the last complete hour."""
    return ops.ctr_drop_alerts(_hourly(spark, tables_dir), as_of, threshold_drop, baseline_hours)


def ctr_drop_history(spark: SparkSession, tables_dir: str,
                     threshold_drop: float = ops.THRESHOLD_DROP,
                     baseline_hours: int = ops.BASELINE_HOURS) -> DataFrame:
    """The drop check for every stored hour in one pass."""
    return ops.ctr_drop_history(_hourly(spark, tables_dir), threshold_drop, baseline_hours)


def active_alerts(spark: SparkSession, tables_dir: str, limit: int = defaults.ALERT_LIMIT
                  ) -> DataFrame:
    """Latest alerts, newest first."""
    return ops.active_alerts(_alerts(spark, tables_dir), limit)


def alert_feed(spark: SparkSession, tables_dir: str, limit: int = defaults.FEED_LIMIT
               ) -> DataFrame:
    """The dashboard's alert list."""
    return ops.alert_feed(_alerts(spark, tables_dir), limit)


def repeat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys alerted more than once for the same checked hour."""
    return ops.repeat_alerts(_alerts(spark, tables_dir))


def alerts_by_campaign_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alert counts per key with distinct hours alerted and open alerts."""
    return ops.alerts_by_campaign_day(_alerts(spark, tables_dir))


def check_hourly_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the stored hourly table."""
    return quality.check_constraints(_hourly(spark, tables_dir),
                                     ["campaign_id", "channel", "hour"], HOURLY_COLUMNS,
                                     "duplicate_key")


def check_daily_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the stored daily table."""
    use_utc(spark)
    return quality.check_constraints(tables.daily_store(spark, tables_dir),
                                     ["campaign_id", "channel", "day"], DAILY_COLUMNS,
                                     "duplicate_key")


def check_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the alert log."""
    return quality.check_constraints(
        _alerts(spark, tables_dir), ["alert_id"],
        ["alert_id", "triggered_at", "campaign_id", "channel", "metric", "current_value",
         "baseline_value", "threshold_value", "message"], "duplicate_alert_id")
