"""DuckDB SQL statements of what several jobs return, over the same source tables
registered as views under their table names.  Tests compare each job with its
statement; the statements are written independently of the Spark code."""

# First valid delivery per event_id, as raw-events rows plus arrival columns.
ACCEPTED_CTE = """
accepted AS (
  SELECT event_id, ts, event_type, user_id, campaign_id, channel,
         CAST(coalesce(cost, 0) AS DECIMAL(18,6)) AS cost,
         CAST(timezone('UTC', ts) AS DATE) AS event_date,
         received_at, delivery_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY delivery_id) AS rn
    FROM ad_events
    WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
      AND campaign_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IN ('ad_impression', 'ad_click', 'signup', 'activation')
  ) WHERE rn = 1
)"""

_COUNTS = """
  CAST(count(*) FILTER (WHERE event_type = 'ad_impression') AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE event_type = 'ad_click') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE event_type = 'signup') AS BIGINT) AS signups,
  CAST(count(*) FILTER (WHERE event_type = 'activation') AS BIGINT) AS activations"""

_RATES = """
  CASE WHEN impressions = 0 THEN 0.0 ELSE clicks::DOUBLE / impressions END AS ctr,
  CASE WHEN clicks = 0 THEN 0.0 ELSE signups::DOUBLE / clicks END AS click_to_signup,
  CASE WHEN signups = 0 THEN 0.0 ELSE activations::DOUBLE / signups END AS signup_to_activation"""

ACCEPTED_EVENTS = f"""
WITH {ACCEPTED_CTE}
SELECT event_id, ts, event_type, user_id, campaign_id, channel, cost, event_date FROM accepted
"""

REJECTED_AD_EVENTS = """
SELECT delivery_id, event_id, ts, event_type, user_id, campaign_id, channel, cost, received_at,
  CASE WHEN event_id IS NULL THEN 'missing_event_id'
       WHEN ts IS NULL THEN 'missing_ts'
       WHEN user_id IS NULL THEN 'missing_user_id'
       WHEN campaign_id IS NULL THEN 'missing_campaign_id'
       WHEN channel IS NULL THEN 'missing_channel'
       WHEN event_type IS NULL THEN 'missing_event_type'
       ELSE 'bad_event_type' END AS reject_reason
FROM ad_events
WHERE NOT (event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
      AND campaign_id IS NOT NULL AND channel IS NOT NULL
      AND event_type IS NOT NULL
      AND event_type IN ('ad_impression', 'ad_click', 'signup', 'activation'))
"""

REJECTION_SUMMARY = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_day, reject_reason,
       CAST(count(*) AS BIGINT) AS rejected,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_event_ids
FROM ({REJECTED_AD_EVENTS}) r
GROUP BY 1, 2
"""

HOURLY_METRICS = f"""
WITH {ACCEPTED_CTE},
agg AS (
  SELECT campaign_id, channel, date_trunc('hour', timezone('UTC', ts)) AS hour, {_COUNTS},
    CAST(coalesce(sum(cost) FILTER (WHERE event_type = 'ad_click'), 0) AS DECIMAL(28,6)) AS cost
  FROM accepted GROUP BY 1, 2, 3
)
SELECT campaign_id, channel, hour, impressions, clicks, signups, activations,
       cost, cost AS total_cost, {_RATES}
FROM agg
"""

HOURLY_LAST_FULL_HOUR = f"""
WITH {ACCEPTED_CTE},
agg AS (
  SELECT campaign_id, channel, date_trunc('hour', timezone('UTC', ts)) AS hour, {_COUNTS},
    CAST(coalesce(sum(cost) FILTER (WHERE event_type = 'ad_click'), 0) AS DECIMAL(28,6)) AS cost
  FROM accepted
  WHERE timezone('UTC', ts) >= TIMESTAMP '2026-06-29 23:00:00'
    AND timezone('UTC', ts) < TIMESTAMP '2026-06-30 00:00:00'
  GROUP BY 1, 2, 3
)
SELECT campaign_id, channel, hour, impressions, clicks, signups, activations,
       cost, cost AS total_cost, {_RATES}
FROM agg
"""

DAILY_METRICS = f"""
WITH {ACCEPTED_CTE},
agg AS (
  SELECT campaign_id, channel, CAST(timezone('UTC', ts) AS DATE) AS day, {_COUNTS},
    CAST(coalesce(sum(cost) FILTER (WHERE event_type = 'ad_click'), 0) AS DECIMAL(28,6)) AS cost,
    CAST(coalesce(sum(cost), 0) AS DECIMAL(28,6)) AS total_cost
  FROM accepted GROUP BY 1, 2, 3
)
SELECT campaign_id, channel, day, impressions, clicks, signups, activations,
       cost, total_cost, {_RATES}
FROM agg
"""

DAILY_FOR_DAY = f"""
SELECT * FROM ({DAILY_METRICS}) d WHERE day = DATE '2026-06-29'
"""

REALTIME_FUNNEL = f"""
WITH {ACCEPTED_CTE}
SELECT campaign_id, channel, {_COUNTS}
FROM accepted
WHERE timezone('UTC', ts) >= TIMESTAMP '2026-06-29 23:20:00'
GROUP BY 1, 2
ORDER BY clicks DESC, campaign_id, channel
"""

FUNNEL_TOTALS = f"""
WITH f AS ({REALTIME_FUNNEL}),
s AS (
  SELECT CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(signups) AS BIGINT) AS signups, CAST(sum(activations) AS BIGINT) AS activations
  FROM f HAVING count(*) > 0
)
SELECT impressions, clicks, signups, activations, {_RATES} FROM s
"""

FUNNEL_STAGES = f"""
WITH t AS ({FUNNEL_TOTALS})
SELECT 'Impressions' AS stage, 1 AS stage_order, impressions AS count FROM t
UNION ALL SELECT 'Clicks', 2, clicks FROM t
UNION ALL SELECT 'Signups', 3, signups FROM t
UNION ALL SELECT 'Activations', 4, activations FROM t
"""

_INF_RATES = """
  CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions
       WHEN clicks > 0 THEN 'inf'::DOUBLE ELSE 0.0 END AS ctr,
  CASE WHEN clicks > 0 THEN signups::DOUBLE / clicks
       WHEN signups > 0 THEN 'inf'::DOUBLE ELSE 0.0 END AS click_to_signup,
  CASE WHEN signups > 0 THEN activations::DOUBLE / signups
       WHEN activations > 0 THEN 'inf'::DOUBLE ELSE 0.0 END AS signup_to_activation"""

CAMPAIGN_SCORECARD = f"""
WITH f AS ({REALTIME_FUNNEL}),
r AS (SELECT *, {_INF_RATES} FROM f)
SELECT campaign_id, channel,
       CASE WHEN ctr < 0.02 OR signup_to_activation < 0.4 THEN 'At Risk' ELSE 'Healthy' END AS status,
       impressions, clicks, signups, activations,
       CASE WHEN isinf(ctr) THEN ctr ELSE round_even(ctr * 1000, 0) / 1000 END AS ctr,
       CASE WHEN isinf(click_to_signup) THEN click_to_signup
            ELSE round_even(click_to_signup * 1000, 0) / 1000 END AS click_to_signup,
       CASE WHEN isinf(signup_to_activation) THEN signup_to_activation
            ELSE round_even(signup_to_activation * 1000, 0) / 1000 END AS signup_to_activation
FROM r
ORDER BY clicks DESC, campaign_id, channel
"""

CLICKS_BY_CAMPAIGN = f"""
SELECT campaign_id, channel, clicks FROM ({REALTIME_FUNNEL}) f
ORDER BY clicks DESC, campaign_id, channel
"""

KPI_CARDS = f"""
SELECT format('{{:,}}', impressions) AS impressions, format('{{:,}}', clicks) AS clicks,
       format('{{:,}}', signups) AS signups, format('{{:,}}', activations) AS activations,
       printf('%.2f%%', ctr * 100) AS ctr,
       printf('%.2f%%', signup_to_activation * 100) AS signup_to_activation
FROM ({FUNNEL_TOTALS}) t
"""

CAMPAIGN_HEALTH_BY_DAY = f"""
WITH d AS (
  SELECT campaign_id, channel, day,
         coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(signups, 0) AS signups, coalesce(activations, 0) AS activations
  FROM daily_store
),
r AS (SELECT *, {_INF_RATES} FROM d)
SELECT campaign_id, channel, day,
       CASE WHEN ctr < 0.02 OR signup_to_activation < 0.4 THEN 'At Risk' ELSE 'Healthy' END AS status,
       ctr, signup_to_activation
FROM r
"""

CAMPAIGN_KPIS = """
SELECT campaign_id, channel, timezone('UTC', hour) AS hour, impressions, clicks, signups,
       activations, cost, total_cost, ctr, click_to_signup, signup_to_activation
FROM hourly_store
WHERE campaign_id = 'cmp_evergreen_brand'
  AND timezone('UTC', hour) >= TIMESTAMP '2026-06-29 00:20:00'
ORDER BY hour, channel
"""

DISTINCT_USERS_BY_CAMPAIGN_DAY = f"""
WITH {ACCEPTED_CTE}
SELECT campaign_id, channel, CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM accepted GROUP BY 1, 2, 3
"""

CLOCK_SKEW_EVENTS = f"""
WITH {ACCEPTED_CTE}
SELECT event_id, campaign_id, channel, timezone('UTC', ts) AS ts,
       timezone('UTC', received_at) AS received_at,
       (epoch_us(ts) - epoch_us(received_at)) / 1e6 AS skew_seconds
FROM accepted WHERE ts > received_at
"""

DUPLICATE_DELIVERIES = """
SELECT event_id, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT delivery_id) AS BIGINT) AS distinct_delivery_ids,
       min(delivery_id) AS first_delivery_id,
       timezone('UTC', arg_min(received_at, delivery_id)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at,
       count(DISTINCT (ts, event_type, user_id, campaign_id, channel,
                       coalesce(cost, 0))) > 1 AS conflicting
FROM ad_events GROUP BY event_id HAVING count(*) > 1
"""

CHECK_AD_EVENTS = """
WITH k AS (SELECT event_id, count(*) AS n FROM ad_events GROUP BY event_id)
SELECT 'duplicate_event_id' AS rule, CAST((SELECT count(*) FROM k WHERE n > 1) AS BIGINT) AS violations
UNION ALL SELECT 'null_event_id', CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) FROM ad_events
UNION ALL SELECT 'null_ts', CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) FROM ad_events
UNION ALL SELECT 'null_event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM ad_events
UNION ALL SELECT 'null_user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM ad_events
UNION ALL SELECT 'null_campaign_id', CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) FROM ad_events
UNION ALL SELECT 'null_channel', CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) FROM ad_events
"""


def _check_store(table: str, key: list[str], columns: list[str], dup_rule: str) -> str:
    k = ", ".join(key)
    parts = [f"""SELECT '{dup_rule}' AS rule, CAST((SELECT count(*) FROM (SELECT {k} FROM {table}
              GROUP BY {k} HAVING count(*) > 1) d) AS BIGINT) AS violations"""]
    parts += [f"SELECT 'null_{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {table}"
              for c in columns]
    return "\nUNION ALL ".join(parts)


_MEASURES = ["impressions", "clicks", "signups", "activations", "cost", "total_cost", "ctr",
             "click_to_signup", "signup_to_activation"]
CHECK_HOURLY_STORE = _check_store("hourly_store", ["campaign_id", "channel", "hour"],
                                  ["campaign_id", "channel", "hour", *_MEASURES], "duplicate_key")
CHECK_DAILY_STORE = _check_store("daily_store", ["campaign_id", "channel", "day"],
                                 ["campaign_id", "channel", "day", *_MEASURES], "duplicate_key")
CHECK_ALERT_LOG = _check_store("alert_log", ["alert_id"],
                               ["alert_id", "triggered_at", "campaign_id", "channel", "metric",
                                "current_value", "baseline_value", "threshold_value", "message"],
                               "duplicate_alert_id")

CTR_BASELINE = """
SELECT campaign_id, channel, avg(ctr) AS baseline_ctr, CAST(count(*) AS BIGINT) AS buckets
FROM hourly_store
WHERE timezone('UTC', hour) >= TIMESTAMP '2026-06-27 00:00:00'
  AND timezone('UTC', hour) < TIMESTAMP '2026-06-29 23:00:00'
GROUP BY 1, 2
"""

CTR_VS_BASELINE = f"""
WITH b AS ({CTR_BASELINE}),
c AS (SELECT campaign_id, channel, ctr FROM hourly_store
      WHERE timezone('UTC', hour) = TIMESTAMP '2026-06-29 23:00:00')
SELECT c.campaign_id, c.channel, c.ctr AS current_ctr, b.baseline_ctr,
       CASE WHEN b.baseline_ctr IS NULL OR b.baseline_ctr = 0 THEN NULL
            ELSE (b.baseline_ctr - c.ctr) / b.baseline_ctr END AS drop
FROM c LEFT JOIN b USING (campaign_id, channel)
"""

ACTIVE_ALERTS = """
SELECT alert_id, timezone('UTC', triggered_at) AS triggered_at, campaign_id, channel, metric,
       current_value, baseline_value, threshold_value, message,
       timezone('UTC', resolved_at) AS resolved_at
FROM alert_log ORDER BY triggered_at DESC, alert_id ASC LIMIT 50
"""

ALERT_FEED = """
SELECT campaign_id, metric, current_value AS observed_value, baseline_value AS expected_value,
       timezone('UTC', triggered_at) AS triggered_at
FROM alert_log ORDER BY alert_log.triggered_at DESC, alert_id ASC LIMIT 10
"""

REPEAT_ALERTS = """
SELECT campaign_id, channel, metric,
       date_trunc('hour', timezone('UTC', triggered_at)) - INTERVAL 1 HOUR AS checked_hour,
       CAST(count(*) AS BIGINT) AS alerts,
       arg_min(alert_id, (triggered_at, alert_id)) AS first_alert_id,
       timezone('UTC', min(triggered_at)) AS first_triggered_at,
       timezone('UTC', max(triggered_at)) AS last_triggered_at,
       (min(current_value) <> max(current_value)) OR (min(baseline_value) <> max(baseline_value))
         AS values_differ
FROM alert_log GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

ALERTS_BY_CAMPAIGN_DAY = """
SELECT campaign_id, channel, CAST(timezone('UTC', triggered_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS alerts,
       CAST(count(DISTINCT date_trunc('hour', timezone('UTC', triggered_at))) AS BIGINT)
         AS alerted_hours,
       CAST(count(*) FILTER (WHERE resolved_at IS NULL) AS BIGINT) AS unresolved,
       max(CASE WHEN baseline_value <> 0 THEN (baseline_value - current_value) / baseline_value END)
         AS max_drop
FROM alert_log GROUP BY 1, 2, 3
"""

KEY_VARIANTS_REPORT = f"""
WITH {ACCEPTED_CTE},
v AS (
  SELECT 'campaign_id' AS column_name, campaign_id AS value, CAST(count(*) AS BIGINT) AS events
  FROM accepted GROUP BY 2
  UNION ALL
  SELECT 'channel', channel, CAST(count(*) AS BIGINT) FROM accepted GROUP BY 2
),
n AS (SELECT *, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normal_form FROM v)
SELECT column_name, value, normal_form, events,
       CAST(count(*) OVER (PARTITION BY column_name, normal_form) AS BIGINT) AS variants
FROM n QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) > 1
"""

_HOURLY_STORE = """(SELECT campaign_id, channel, timezone('UTC', hour) AS hour, impressions, clicks,
  signups, activations, cost, total_cost, ctr, click_to_signup, signup_to_activation
  FROM hourly_store)"""

REFRESH_HOURLY_METRICS = f"""
WITH u AS ({HOURLY_LAST_FULL_HOUR})
SELECT s.* FROM {_HOURLY_STORE} s ANTI JOIN u USING (campaign_id, channel, hour)
UNION ALL SELECT * FROM u
"""

BACKFILL_HOURLY_STORE = f"""
WITH u AS ({HOURLY_METRICS})
SELECT s.* FROM {_HOURLY_STORE} s ANTI JOIN u USING (campaign_id, channel, hour)
UNION ALL SELECT * FROM u
"""

REFRESH_DAILY_METRICS = f"""
WITH u AS ({DAILY_FOR_DAY})
SELECT s.* FROM daily_store s ANTI JOIN u USING (campaign_id, channel, day)
UNION ALL SELECT * FROM u
"""

BACKFILL_DAILY_STORE = f"""
WITH u AS ({DAILY_METRICS})
SELECT s.* FROM daily_store s ANTI JOIN u USING (campaign_id, channel, day)
UNION ALL SELECT * FROM u
"""


def _alert_rows(source: str, triggered_at: str, threshold: float = 0.30) -> str:
    """Alert records from a relation of (campaign_id, channel, hour, cur, base, drop)."""
    return f"""
SELECT concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                 substr(h, 21, 12)) AS alert_id,
       {triggered_at} AS triggered_at, campaign_id, channel, 'ctr_drop' AS metric,
       cur AS current_value, base AS baseline_value, {threshold} AS threshold_value,
       printf('CTR drop detected for campaign %s on channel %s: baseline avg CTR=%.4f, last hour CTR=%.4f, drop=%.2f%%',
              campaign_id, channel, base, cur, drop * 100) AS message,
       CAST(NULL AS TIMESTAMP) AS resolved_at, hour
FROM (
  SELECT *, sha256(concat(length(campaign_id), ':', campaign_id, length(channel), ':', channel,
                          '8:ctr_drop', length(CAST(epoch_us(hour) AS VARCHAR)), ':',
                          CAST(epoch_us(hour) AS VARCHAR))) AS h
  FROM {source}
  WHERE drop IS NOT NULL AND round(drop, 9) >= {threshold}
) a"""


CTR_DROP_ALERTS = _alert_rows(f"""(
  SELECT campaign_id, channel, TIMESTAMP '2026-06-29 23:00:00' AS hour, current_ctr AS cur,
         baseline_ctr AS base, drop FROM ({CTR_VS_BASELINE}) v)""",
                              "TIMESTAMP '2026-06-30 00:20:00'")

CTR_DROP_HISTORY = _alert_rows(f"""(
  SELECT campaign_id, channel, hour, cur, base,
         CASE WHEN base IS NULL OR base = 0 THEN NULL ELSE (base - cur) / base END AS drop
  FROM (SELECT campaign_id, channel, hour, ctr AS cur,
               avg(ctr) OVER (PARTITION BY campaign_id, channel ORDER BY hour
                              RANGE BETWEEN INTERVAL 71 HOURS PRECEDING
                                        AND INTERVAL 1 HOUR PRECEDING) AS base
        FROM {_HOURLY_STORE} s) w)""", "hour + INTERVAL 1 HOUR")

_ALERT_COLS = ("alert_id, triggered_at, campaign_id, channel, metric, current_value, "
               "baseline_value, threshold_value, message, resolved_at")

DETECT_CTR_DROP_ALERTS = f"""
SELECT {_ALERT_COLS} FROM ({CTR_DROP_ALERTS}) a
WHERE alert_id NOT IN (SELECT alert_id FROM alert_log)
"""

BACKFILL_ALERTS = f"""
SELECT {_ALERT_COLS} FROM ({CTR_DROP_HISTORY}) a
WHERE alert_id NOT IN (SELECT alert_id FROM alert_log)
"""

_DAILY_5 = ["impressions", "clicks", "signups", "activations", "cost"]

STORE_RECONCILIATION = f"""
WITH h AS (
  SELECT campaign_id, channel, CAST(timezone('UTC', hour) AS DATE) AS day,
  {", ".join(f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN sum({c}) END AS hourly_{c}"
             for c in _DAILY_5)}
  FROM hourly_store GROUP BY 1, 2, 3
)
SELECT campaign_id, channel, day,
  {", ".join(f"CAST(hourly_{c} AS {'DECIMAL(38,6)' if c == 'cost' else 'BIGINT'}) AS hourly_{c}, d.{c} AS daily_{c}"
             for c in _DAILY_5)},
  coalesce({" AND ".join(f"hourly_{c} = d.{c}" for c in _DAILY_5)}, false) AS matches
FROM h FULL OUTER JOIN daily_store d USING (campaign_id, channel, day)
"""

HOURLY_STORE_DRIFT = f"""
WITH n AS ({HOURLY_METRICS}), s AS {_HOURLY_STORE}
SELECT campaign_id, channel, hour,
  CASE WHEN s.campaign_id IS NULL THEN 'missing_in_store'
       WHEN n.campaign_id IS NULL THEN 'not_recomputed' ELSE 'changed' END AS status,
  s.impressions AS stored_impressions, n.impressions AS new_impressions,
  s.clicks AS stored_clicks, n.clicks AS new_clicks, s.cost AS stored_cost, n.cost AS new_cost
FROM s FULL OUTER JOIN n USING (campaign_id, channel, hour)
WHERE s.campaign_id IS NULL OR n.campaign_id IS NULL
   OR {" OR ".join(f"s.{c} IS DISTINCT FROM n.{c}" for c in
                   ["impressions", "clicks", "signups", "activations", "cost", "total_cost"])}
"""

LATE_EVENTS_BY_HOUR = f"""
WITH {ACCEPTED_CTE},
a AS (SELECT *, date_trunc('hour', timezone('UTC', ts)) AS h,
             timezone('UTC', received_at) > date_trunc('hour', timezone('UTC', ts))
               + INTERVAL 115 MINUTE AS missed
      FROM accepted)
SELECT campaign_id, channel, h AS hour, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE missed) AS BIGINT) AS missed,
       CAST(count(*) FILTER (WHERE missed AND event_type = 'ad_click') AS BIGINT) AS missed_clicks,
       max(CASE WHEN missed THEN (epoch_us(timezone('UTC', received_at))
                                  - epoch_us(h + INTERVAL 1 HOUR)) / 1e6 END) AS max_delay_seconds
FROM a GROUP BY 1, 2, 3
"""

SCHEDULED_HOURLY_REPLAY = HOURLY_METRICS.replace(
    "FROM accepted GROUP BY 1, 2, 3",
    "FROM accepted WHERE timezone('UTC', received_at) <= date_trunc('hour', timezone('UTC', ts))"
    " + INTERVAL 115 MINUTE GROUP BY 1, 2, 3")

STREAM_DAILY_METRICS = DAILY_METRICS.replace(
    "FROM accepted GROUP BY 1, 2, 3",
    "FROM accepted WHERE timezone('UTC', received_at) <= CAST(CAST(timezone('UTC', ts) AS DATE)"
    " AS TIMESTAMP) + INTERVAL 24 HOUR GROUP BY 1, 2, 3")
assert STREAM_DAILY_METRICS != DAILY_METRICS
assert SCHEDULED_HOURLY_REPLAY != HOURLY_METRICS

# Every accepted event counted in the 60 one-minute-aligned windows that hold it.
STREAM_FUNNEL = f"""
WITH {ACCEPTED_CTE},
spread AS (
  SELECT date_trunc('minute', timezone('UTC', ts)) - to_minutes(k) AS window_start,
         campaign_id, channel, event_type
  FROM (SELECT *, unnest(range(60)) AS k FROM accepted)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, campaign_id, channel,
       {_COUNTS}
FROM spread
GROUP BY window_start, campaign_id, channel
"""

FUNNEL_BY_USER = f"""
WITH {ACCEPTED_CTE}
SELECT campaign_id, channel, {_COUNTS},
  {", ".join(f"count(DISTINCT user_id) FILTER (WHERE event_type = '{event}') AS {stage}_users" for event, stage in
             [("ad_impression", "impression"), ("ad_click", "click"), ("signup", "signup"), ("activation", "activation")])}
FROM accepted
WHERE timezone('UTC', ts) >= TIMESTAMP '2026-06-29 23:20:00'
GROUP BY 1, 2
ORDER BY clicks DESC, campaign_id, channel
"""

DAILY_STORE_DRIFT = f"""
WITH n AS ({DAILY_METRICS})
SELECT campaign_id, channel, day,
  CASE WHEN s.campaign_id IS NULL THEN 'missing_in_store'
       WHEN n.campaign_id IS NULL THEN 'not_recomputed' ELSE 'changed' END AS status,
  {", ".join(f"s.{c} AS stored_{c}, n.{c} AS new_{c}" for c in [*_DAILY_5, "total_cost"])}
FROM daily_store s FULL OUTER JOIN n USING (campaign_id, channel, day)
WHERE s.campaign_id IS NULL OR n.campaign_id IS NULL
   OR {" OR ".join(f"s.{c} IS DISTINCT FROM n.{c}" for c in [*_DAILY_5, "total_cost"])}
"""

LATE_EVENTS_BY_DAY = f"""
WITH {ACCEPTED_CTE},
a AS (SELECT *, timezone('UTC', received_at) AS r, event_date + INTERVAL 1 DAY AS midnight FROM accepted)
SELECT campaign_id, channel, event_date AS day, count(*) AS events,
       count(*) FILTER (WHERE r > midnight) AS missed,
       count(*) FILTER (WHERE r > midnight AND event_type = 'ad_click') AS missed_clicks,
       max(CASE WHEN r > midnight THEN (epoch_us(r) - epoch_us(midnight)) / 1e6 END) AS max_delay_seconds
FROM a GROUP BY 1, 2, 3
"""

ALERT_RESOLUTION = f"""
SELECT {_ALERT_COLS.replace("resolved_at", """coalesce(resolved_at, (
    SELECT min(h.hour) + INTERVAL 1 HOUR FROM hourly_store h
    WHERE a.metric = 'ctr_drop' AND h.campaign_id = a.campaign_id AND h.channel = a.channel
      AND h.hour >= date_trunc('hour', a.triggered_at)
      AND h.hour + INTERVAL 1 HOUR <= TIMESTAMPTZ '2026-06-30 00:20:00+00' AND a.baseline_value <> 0
      AND round((a.baseline_value - h.ctr) / a.baseline_value, 9) < a.threshold_value)) AS resolved_at""")}
FROM alert_log a
"""
