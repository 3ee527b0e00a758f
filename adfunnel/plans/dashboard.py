"""The realtime funnel, KPI reads and the dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import funnel as funnel_ops
from adfunnel.operators import rollups
from adfunnel.plans import defaults
from adfunnel.plans.events import accepted_between
from adfunnel.session import use_utc
from adfunnel.sources import tables


def realtime_funnel(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                    minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """Stage counts per campaign and channel over a trailing window, most clicks first."""
    events = accepted_between(spark, tables_dir, funnel_ops.funnel_start(as_of, minutes))
    return funnel_ops.realtime_funnel(events, as_of, minutes)


def funnel_by_user(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                   minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """The realtime funnel with the distinct users at each stage."""
    events = accepted_between(spark, tables_dir, funnel_ops.funnel_start(as_of, minutes))
    return funnel_ops.funnel_by_user(events, as_of, minutes)


def funnel_totals(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                  minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """Overall totals and conversion rates of the realtime window."""
    return funnel_ops.funnel_totals(realtime_funnel(spark, tables_dir, as_of, minutes))


def funnel_stages(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                  minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """The totals as four ordered stage rows."""
    return funnel_ops.funnel_stages(funnel_totals(spark, tables_dir, as_of, minutes))


def campaign_scorecard(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                       minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """Health scorecard per campaign and channel over the realtime window."""
    return funnel_ops.campaign_scorecard(realtime_funnel(spark, tables_dir, as_of, minutes))


def clicks_by_campaign(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                       minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """Clicks per campaign and channel over the realtime window."""
    return funnel_ops.clicks_by_campaign(realtime_funnel(spark, tables_dir, as_of, minutes))


def kpi_cards(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
              minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """Headline display strings of the dashboard."""
    return funnel_ops.kpi_cards(funnel_totals(spark, tables_dir, as_of, minutes))


def campaign_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard's health rule applied to each stored daily row."""
    use_utc(spark)
    return funnel_ops.health_by_day(tables.daily_store(spark, tables_dir))


def campaign_kpis(spark: SparkSession, tables_dir: str, campaign_id: str = defaults.CAMPAIGN_ID,
                  hours: int = defaults.KPI_HOURS, as_of: str = defaults.AS_OF) -> DataFrame:
    """One campaign's stored hourly KPI rows for a trailing number of hours."""
    use_utc(spark)
    return rollups.campaign_kpis(tables.hourly_store(spark, tables_dir), campaign_id, as_of, hours)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                      minutes: int = defaults.FUNNEL_MINUTES,
                      feed_limit: int = defaults.FEED_LIMIT) -> DataFrame:
    """Every dashboard figure from one funnel computation.

    All figures are one query, so the funnel's aggregation exchange is computed
    once and reused by every figure built on it (no cache is left behind);
    totals, stages, scorecard and clicks derive from the funnel rows, and the
    alert feed is a top-k over the alert log.  The result holds one row per figure row:
    the figure's name and display order, a position that sorts the rows of a
    figure in display order, and the row itself as a JSON object.  Figures stay
    distributed; none is gathered into a single task.
    """
    funnel = realtime_funnel(spark, tables_dir, as_of, minutes)
    totals = funnel_ops.funnel_totals(funnel)
    figures = [
        ("funnel_totals", totals),
        ("funnel_stages", funnel_ops.funnel_stages(totals)),
        ("campaign_scorecard", funnel_ops.campaign_scorecard(funnel)),
        ("clicks_by_campaign", funnel_ops.clicks_by_campaign(funnel)),
        ("kpi_cards", funnel_ops.kpi_cards(totals)),
        ("alert_feed", alert_ops.alert_feed(tables.alert_log(spark, tables_dir), feed_limit)),
    ]
    out = None
    for order, (name, df) in enumerate(figures):
        part = df.select(
            F.lit(name).alias("figure"), F.lit(order + 1).alias("figure_order"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*df.columns),
                      {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
