"""Read-only jobs over the delivered events: accepted events, rejections, rollups
and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import quality, rollups, validation
from adfunnel.plans import defaults
from adfunnel.session import use_utc
from adfunnel.sources import tables


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted events of the delivered feed (first valid delivery per id)."""
    use_utc(spark)
    return validation.accepted_events(tables.ad_events(spark, tables_dir))


def accepted_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted events without their users, for rollups."""
    use_utc(spark)
    return validation.accepted_figures(tables.ad_events(spark, tables_dir))


def accepted_between(spark: SparkSession, tables_dir: str, lo, hi=None) -> DataFrame:
    """The accepted events with lo <= ts < hi, deduplicating only ids that can qualify."""
    use_utc(spark)
    return validation.accepted_in_range(tables.ad_events(spark, tables_dir), lo, hi)


def accepted_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return validation.accepted_with_arrival(tables.ad_events(spark, tables_dir))


def rejected_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows failing validation, each with the first rule broken."""
    use_utc(spark)
    return validation.rejected_rows(tables.ad_events(spark, tables_dir))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected delivered rows per UTC arrival day and reason."""
    return quality.rejection_summary(rejected_ad_events(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """event_ids delivered more than once and whether the deliveries disagree."""
    use_utc(spark)
    return quality.duplicate_deliveries(tables.ad_events(spark, tables_dir))


def clock_skew_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events claiming a time later than their arrival."""
    return quality.clock_skew(accepted_arrivals(spark, tables_dir))


def key_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and channel values differing only in case or surrounding space."""
    return quality.key_variants(accepted_figures(spark, tables_dir))


def distinct_users_by_campaign_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users and events per campaign, channel and UTC day."""
    return quality.distinct_users(accepted(spark, tables_dir))


def approx_distinct_users_by_campaign_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct users per campaign, channel and UTC day."""
    return quality.approx_distinct_users(accepted(spark, tables_dir))


def check_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations of the delivered feed against the raw table."""
    use_utc(spark)
    return quality.check_constraints(
        tables.ad_events(spark, tables_dir), ["event_id"],
        ["event_id", "ts", "event_type", "user_id", "campaign_id", "channel"],
        "duplicate_event_id")


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup of all accepted events."""
    return rollups.hourly_metrics(accepted_figures(spark, tables_dir))


def hourly_last_full_hour(spark: SparkSession, tables_dir: str,
                          as_of: str = defaults.AS_OF) -> DataFrame:
    """Hourly rollup rows of the last complete hour before ``as_of``."""
    return rollups.hourly_last_full_hour(
        accepted_between(spark, tables_dir, *rollups.last_full_hour_bounds(as_of)), as_of)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup of all accepted events."""
    return rollups.daily_metrics(accepted_figures(spark, tables_dir))


def daily_for_day(spark: SparkSession, tables_dir: str, day: str = defaults.DAY) -> DataFrame:
    """Daily rollup rows of one UTC day."""
    return rollups.daily_for_day(accepted_between(spark, tables_dir, *rollups.day_bounds(day)), day)
