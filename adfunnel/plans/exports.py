"""JSON responses of the read endpoints, written as files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.text import iso_utc
from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import funnel as funnel_ops
from adfunnel.operators import rollups
from adfunnel.plans import defaults
from adfunnel.plans.events import accepted_between
from adfunnel.schemas import ALERT_COLUMNS, HOURLY_COLUMNS
from adfunnel.session import fresh_folder, use_utc
from adfunnel.sources import sinks, tables

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _ordered_array(df: DataFrame, sort_keys: list[Column], fields: list[Column]) -> Column:
    """An aggregate that gathers rows into one array in the order of ``sort_keys``.

    A response document is one value, so its rows are gathered in one place; the
    callers bound the row count (a clamped limit, a look-back window or the keys
    of a trailing funnel).
    """
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
                     F.struct(*fields).alias("row"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["row"])


def alerts_document(alerts: DataFrame, limit: int) -> DataFrame:
    active = alert_ops.active_alerts(alerts, limit)
    fields = [iso_utc(c).alias(c) if c in ("triggered_at", "resolved_at") else F.col(c)
              for c in ALERT_COLUMNS]
    rows = _ordered_array(active, [-F.unix_micros("triggered_at"), F.col("alert_id")], fields)
    return active.agg(rows.alias("alerts")).select(
        F.to_json(F.struct("alerts"), JSON_OPTIONS).alias("response"))


def funnel_document(funnel: DataFrame, minutes: int) -> DataFrame:
    cols = ["campaign_id", "channel", "impressions", "clicks", "signups", "activations"]
    rows = _ordered_array(funnel, [-F.col("clicks"), F.col("campaign_id"), F.col("channel")],
                          [F.col(c) for c in cols])
    return funnel.agg(rows.alias("rows")).select(F.to_json(F.struct(
        F.lit(funnel_ops.clamp_minutes(minutes)).alias("window_minutes"), "rows"),
        JSON_OPTIONS).alias("response"))


def kpis_document(kpis: DataFrame, campaign_id: str, hours: int) -> DataFrame:
    fields = [iso_utc("hour").alias("hour") if c == "hour" else F.col(c) for c in HOURLY_COLUMNS]
    rows = _ordered_array(kpis, [F.col("hour"), F.col("channel")], fields)
    return kpis.agg(rows.alias("rows")).select(F.to_json(F.struct(
        F.lit(campaign_id).alias("campaign_id"), F.lit(int(hours)).alias("hours"), "rows"),
        JSON_OPTIONS).alias("response"))


def export_alerts_json(spark: SparkSession, tables_dir: str, limit: int = defaults.ALERT_LIMIT
                       ) -> DataFrame:
    """The active-alerts response as one JSON document, written to a file."""
    use_utc(spark)
    doc = alerts_document(tables.alert_log(spark, tables_dir), limit)
    return sinks.write_document(spark, doc, f"{fresh_folder(spark, 'export')}/alerts.json")


def export_funnel_json(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF,
                       minutes: int = defaults.FUNNEL_MINUTES) -> DataFrame:
    """The realtime-funnel response as one JSON document, written to a file."""
    events = accepted_between(spark, tables_dir, funnel_ops.funnel_start(as_of, minutes))
    funnel = funnel_ops.realtime_funnel(events, as_of, minutes)
    doc = funnel_document(funnel, minutes)
    return sinks.write_document(spark, doc, f"{fresh_folder(spark, 'export')}/funnel.json")


def export_kpis_json(spark: SparkSession, tables_dir: str,
                     campaign_id: str = defaults.CAMPAIGN_ID, hours: int = defaults.KPI_HOURS,
                     as_of: str = defaults.AS_OF) -> DataFrame:
    """The campaign-KPI response as one JSON document, written to a file."""
    use_utc(spark)
    kpis = rollups.campaign_kpis(tables.hourly_store(spark, tables_dir), campaign_id, as_of, hours)
    doc = kpis_document(kpis, campaign_id, hours)
    return sinks.write_document(spark, doc, f"{fresh_folder(spark, 'export')}/kpis.json")
