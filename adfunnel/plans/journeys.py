"""Jobs that follow users through the accepted events in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.operators import journeys
from adfunnel.plans.events import accepted
from adfunnel.plans.sql import ACCEPTED_CTE
from adfunnel.session import fresh_folder

ORDERED_FUNNEL_SQL = """
WITH kept AS (
  SELECT event_id, min_by(struct_pack(ts, event_type, user_id, campaign_id, channel), delivery_id) AS e
  FROM ad_events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL
    AND event_type IN ('ad_impression', 'ad_click', 'signup', 'activation')
  GROUP BY event_id
), events AS (SELECT unnest(e) FROM kept WHERE e.user_id <> ''),
seen AS (
  SELECT user_id, campaign_id, channel, min(ts) AS seen_at FROM events
  WHERE event_type = 'ad_impression' GROUP BY ALL
), clicked AS (
  SELECT s.*, (SELECT min(ts) FROM events e WHERE e.event_type = 'ad_click' AND e.user_id = s.user_id
    AND e.campaign_id = s.campaign_id AND e.channel = s.channel AND e.ts >= s.seen_at) AS clicked_at FROM seen s
), signed AS (
  SELECT s.*, (SELECT min(ts) FROM events e WHERE e.event_type = 'signup' AND e.user_id = s.user_id
    AND e.campaign_id = s.campaign_id AND e.channel = s.channel AND e.ts >= s.clicked_at) AS signed_at FROM clicked s
), active AS (
  SELECT s.*, (SELECT min(ts) FROM events e WHERE e.event_type = 'activation' AND e.user_id = s.user_id
    AND e.campaign_id = s.campaign_id AND e.channel = s.channel AND e.ts >= s.signed_at) AS active_at FROM signed s
)
SELECT campaign_id, channel, count(*) AS impression_users, count(clicked_at) AS click_users,
  count(signed_at) AS signup_users, count(active_at) AS activation_users,
  median((epoch_us(clicked_at) - epoch_us(seen_at)) / 1e6) AS median_seconds_to_click,
  median((epoch_us(signed_at) - epoch_us(seen_at)) / 1e6) AS median_seconds_to_signup
FROM active GROUP BY ALL
"""

ASSISTED_SIGNUPS_SQL = """
WITH kept AS (
  SELECT event_id, min_by(struct_pack(ts, event_type, user_id, campaign_id, channel, cost := coalesce(cost, 0)),
                          delivery_id) AS e
  FROM ad_events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL
    AND event_type IN ('ad_impression', 'ad_click', 'signup', 'activation')
  GROUP BY event_id
), events AS (SELECT event_id, unnest(e) FROM kept),
assists AS (
  SELECT DISTINCT s.event_id, s.campaign_id, s.channel, c.campaign_id AS by_campaign, c.channel AS by_channel
  FROM events s JOIN events c ON c.user_id = s.user_id AND c.ts <= s.ts
    AND (c.campaign_id, c.channel) <> (s.campaign_id, s.channel)
  WHERE s.event_type = 'signup' AND c.event_type = 'ad_click' AND s.user_id <> ''
)
SELECT campaign_id, channel,
  CAST(coalesce(sum(cost) FILTER (WHERE event_type = 'ad_click'), 0) AS DECIMAL(28, 6)) AS click_cost,
  count(*) FILTER (WHERE event_type = 'signup') AS signups,
  (SELECT count(DISTINCT event_id) FROM assists a
    WHERE a.campaign_id = e.campaign_id AND a.channel = e.channel) AS helped_signups,
  (SELECT count(*) FROM assists a
    WHERE a.by_campaign = e.campaign_id AND a.by_channel = e.channel) AS assisted_signups
FROM events e WHERE event_type IN ('ad_click', 'signup') GROUP BY ALL
"""

EXPOSURE_FREQUENCY_SQL = f"""
WITH {ACCEPTED_CTE},
people AS (
  SELECT campaign_id, channel, event_type, cost, ts, count(*) FILTER (WHERE event_type = 'ad_impression') OVER (
    PARTITION BY user_id, campaign_id, channel ORDER BY ts RANGE UNBOUNDED PRECEDING) AS seen,
    row_number() OVER (PARTITION BY user_id, campaign_id, channel, event_type ORDER BY ts) AS place
  FROM accepted WHERE user_id <> '' AND event_type IN ('ad_impression', 'ad_click')
), numbered AS (
  SELECT *, CASE event_type WHEN 'ad_click' THEN seen ELSE place END AS exposure FROM people
), counted AS (
  SELECT campaign_id, channel, exposure, count(*) FILTER (WHERE event_type = 'ad_impression') AS impressions,
    count(*) FILTER (WHERE event_type = 'ad_click') AS clicks,
    CAST(coalesce(sum(cost) FILTER (WHERE event_type = 'ad_click'), 0) AS DECIMAL(28, 6)) AS click_cost
  FROM numbered GROUP BY ALL
)
SELECT *, CASE WHEN impressions = 0 THEN 0 ELSE clicks::DOUBLE / impressions END AS ctr FROM counted
"""


def ordered_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reaching each stage in time order per campaign and channel, with median times."""
    return journeys.ordered_funnel(accepted(spark, tables_dir), fresh_folder(spark, "ordered-funnel"))


def assisted_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns and channels whose clicks came before signups under another one."""
    return journeys.assisted_signups(accepted(spark, tables_dir), fresh_folder(spark, "assists"))


def exposure_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through by the number of times a user had seen a campaign, to choose a cap."""
    return journeys.exposure_frequency(accepted(spark, tables_dir), fresh_folder(spark, "exposures"))
