"""Campaign reports, with DuckDB statements of what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import campaigns
from adfunnel.plans import defaults
from adfunnel.plans.events import accepted_figures
from adfunnel.plans.sql import ACCEPTED_CTE
from adfunnel.session import use_utc
from adfunnel.sources import tables

_WEEKLY = """
  CAST(count(*) FILTER (event_type = 'ad_click') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (event_type = 'signup') AS BIGINT) AS signups,
  CAST(count(*) FILTER (event_type = 'activation') AS BIGINT) AS activations,
  CAST(sum(cost) AS DECIMAL(28, 6)) AS total_cost"""

ACQUISITION_COST_SQL = f"""
WITH {ACCEPTED_CTE},
weekly AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week FROM accepted),
levels AS (
  SELECT 'campaign_channel' AS level, week, campaign_id, channel, {_WEEKLY} FROM weekly GROUP BY week, campaign_id, channel
  UNION ALL SELECT 'campaign', week, campaign_id, NULL, {_WEEKLY} FROM weekly GROUP BY week, campaign_id
  UNION ALL SELECT 'channel', week, NULL, channel, {_WEEKLY} FROM weekly GROUP BY week, channel
  UNION ALL SELECT 'all', week, NULL, NULL, {_WEEKLY} FROM weekly GROUP BY week
)
SELECT l.*, CASE WHEN l.clicks > 0 THEN l.total_cost::DOUBLE / l.clicks END AS cost_per_click,
  CASE WHEN l.signups > 0 THEN l.total_cost::DOUBLE / l.signups END AS cost_per_signup,
  CASE WHEN l.activations > 0 THEN l.total_cost::DOUBLE / l.activations END AS cost_per_activation,
  coalesce(p.signups, 0) AS previous_signups, coalesce(p.total_cost, 0) AS previous_total_cost
FROM levels l LEFT JOIN levels p ON p.level = l.level AND p.week = l.week - 7
  AND p.campaign_id IS NOT DISTINCT FROM l.campaign_id AND p.channel IS NOT DISTINCT FROM l.channel
"""

RATE_CHANGES_SQL = f"""
WITH {ACCEPTED_CTE},
typed AS (SELECT CAST(date_trunc('week', event_date) AS DATE) AS week, campaign_id, channel, event_type FROM accepted),
metrics(metric, above, below) AS (VALUES ('ctr', 'ad_click', 'ad_impression'),
  ('click_to_signup', 'signup', 'ad_click'), ('signup_to_activation', 'activation', 'signup')),
counts AS (
  SELECT metric, week, campaign_id, channel, count(*) FILTER (WHERE event_type = above)::DOUBLE AS n,
    count(*) FILTER (WHERE event_type = below)::DOUBLE AS d
  FROM typed, metrics WHERE event_type IN (above, below) GROUP BY ALL
), weeks AS (
  SELECT metric, CAST(week AS DATE) AS week, campaign_id, channel,
    sum(n1) AS n1, sum(d1) AS d1, sum(n0) AS n0, sum(d0) AS d0 FROM (
    SELECT metric, week, campaign_id, channel, n AS n1, d AS d1, 0 AS n0, 0 AS d0 FROM counts
    UNION ALL SELECT metric, week + 7, campaign_id, channel, 0, 0, n, d FROM counts)
  GROUP BY ALL
), totals AS (
  SELECT *, sum(n1) OVER w AS an1, sum(d1) OVER w AS ad1, sum(n0) OVER w AS an0, sum(d0) OVER w AS ad0
  FROM weeks WINDOW w AS (PARTITION BY metric, week)
), effects AS (
  SELECT *, CASE WHEN d0 = 0 OR d1 = 0 THEN 0 ELSE (d0 / ad0 + d1 / ad1) / 2 * (n1 / d1 - n0 / d0) END AS effect
  FROM totals WHERE ad1 > 0 AND ad0 > 0
)
SELECT metric, week, campaign_id, channel, CASE WHEN d0 = 0 THEN 0 ELSE n0 / d0 END AS old_rate,
  CASE WHEN d1 = 0 THEN 0 ELSE n1 / d1 END AS new_rate, round(effect, 9) AS rate_effect,
  round(n1 / ad1 - n0 / ad0 - effect - (an0 / ad0 + an1 / ad1) / 2 * (d1 / ad1 - d0 / ad0), 9) AS mix_effect,
  round(an1 / ad1 - an0 / ad0, 9) AS overall_change
FROM effects
"""

SILENT_CAMPAIGNS_SQL = """
WITH stored AS (
  SELECT campaign_id, channel, time_bucket(INTERVAL 1 HOUR, hour) AS hour, coalesce(impressions, 0) AS impressions
  FROM hourly_store WHERE hour < TIMESTAMPTZ '2026-06-30 00:00:00+00'
), live AS (SELECT DISTINCT campaign_id, channel, hour FROM stored WHERE impressions > 0),
gaps AS (
  SELECT l.campaign_id, l.channel, l.hour + INTERVAL 1 HOUR AS silent_from, min(n.hour) AS next_live
  FROM live l LEFT JOIN live n ON n.campaign_id = l.campaign_id AND n.channel = l.channel AND n.hour > l.hour
  GROUP BY ALL
), silent AS (
  SELECT campaign_id, channel, silent_from, coalesce(next_live, TIMESTAMPTZ '2026-06-30 00:00:00+00') AS silent_until,
    next_live IS NULL AS ongoing,
    (SELECT CAST(sum(impressions) AS BIGINT) FROM stored s WHERE s.campaign_id = g.campaign_id AND s.channel = g.channel
      AND s.hour < g.silent_from AND s.hour >= g.silent_from - INTERVAL 72 HOUR) AS impressions_before
  FROM gaps g
)
SELECT campaign_id, channel, silent_from, silent_until, ongoing,
  CAST(epoch(silent_until - silent_from) / 3600 AS BIGINT) AS silent_hours, impressions_before,
  impressions_before / 72.0::DOUBLE * (epoch(silent_until - silent_from) / 3600) AS missed_impressions
FROM silent WHERE silent_from < silent_until
"""


def acquisition_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a click, a signup and an activation cost, week by week, beside the week before."""
    return campaigns.acquisition_costs(accepted_figures(spark, tables_dir))


def explain_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's change of the overall rates, split into the keys' own rates and shifts of traffic."""
    return campaigns.rate_changes(accepted_figures(spark, tables_dir))


def silent_campaigns(spark: SparkSession, tables_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Campaigns and channels that stopped delivering, with the impressions they missed."""
    use_utc(spark)
    return campaigns.silent_campaigns(tables.hourly_store(spark, tables_dir), as_of)
