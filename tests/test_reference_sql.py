"""Each job against an independently written DuckDB statement of its result."""

import pytest

from adfunnel.plans import alerting, campaigns, dashboard, events, replays, sql, stores, streams
from tests.compare import assert_same, data_dir, duck

CASES = [
    (stores.land_ad_events, sql.ACCEPTED_EVENTS),
    (events.rejected_ad_events, sql.REJECTED_AD_EVENTS),
    (events.rejection_summary, sql.REJECTION_SUMMARY),
    (events.duplicate_deliveries, sql.DUPLICATE_DELIVERIES),
    (events.clock_skew_events, sql.CLOCK_SKEW_EVENTS),
    (events.key_variants_report, sql.KEY_VARIANTS_REPORT),
    (events.distinct_users_by_campaign_day, sql.DISTINCT_USERS_BY_CAMPAIGN_DAY),
    (events.check_ad_events, sql.CHECK_AD_EVENTS),
    (events.hourly_metrics, sql.HOURLY_METRICS),
    (events.hourly_last_full_hour, sql.HOURLY_LAST_FULL_HOUR),
    (events.daily_metrics, sql.DAILY_METRICS),
    (events.daily_for_day, sql.DAILY_FOR_DAY),
    (dashboard.realtime_funnel, sql.REALTIME_FUNNEL),
    (dashboard.funnel_totals, sql.FUNNEL_TOTALS),
    (dashboard.funnel_stages, sql.FUNNEL_STAGES),
    (dashboard.campaign_scorecard, sql.CAMPAIGN_SCORECARD),
    (dashboard.clicks_by_campaign, sql.CLICKS_BY_CAMPAIGN),
    (dashboard.kpi_cards, sql.KPI_CARDS),
    (dashboard.campaign_health_by_day, sql.CAMPAIGN_HEALTH_BY_DAY),
    (dashboard.campaign_kpis, sql.CAMPAIGN_KPIS),
    (alerting.ctr_baseline, sql.CTR_BASELINE),
    (alerting.ctr_vs_baseline, sql.CTR_VS_BASELINE),
    (alerting.ctr_drop_alerts, sql.CTR_DROP_ALERTS),
    (alerting.ctr_drop_history, sql.CTR_DROP_HISTORY),
    (alerting.active_alerts, sql.ACTIVE_ALERTS),
    (alerting.alert_feed, sql.ALERT_FEED),
    (alerting.repeat_alerts, sql.REPEAT_ALERTS),
    (alerting.alerts_by_campaign_day, sql.ALERTS_BY_CAMPAIGN_DAY),
    (alerting.check_hourly_store, sql.CHECK_HOURLY_STORE),
    (alerting.check_daily_store, sql.CHECK_DAILY_STORE),
    (alerting.check_alert_log, sql.CHECK_ALERT_LOG),
    (stores.refresh_hourly_metrics, sql.REFRESH_HOURLY_METRICS),
    (stores.backfill_hourly_store, sql.BACKFILL_HOURLY_STORE),
    (stores.refresh_daily_metrics, sql.REFRESH_DAILY_METRICS),
    (stores.backfill_daily_store, sql.BACKFILL_DAILY_STORE),
    (stores.detect_ctr_drop_alerts, sql.DETECT_CTR_DROP_ALERTS),
    (stores.backfill_alerts, sql.BACKFILL_ALERTS),
    (replays.store_reconciliation, sql.STORE_RECONCILIATION),
    (replays.hourly_store_drift, sql.HOURLY_STORE_DRIFT),
    (replays.late_events_by_hour, sql.LATE_EVENTS_BY_HOUR),
    (replays.scheduled_hourly_replay, sql.SCHEDULED_HOURLY_REPLAY),
    (dashboard.funnel_by_user, sql.FUNNEL_BY_USER),
    (replays.daily_store_drift, sql.DAILY_STORE_DRIFT),
    (replays.late_events_by_day, sql.LATE_EVENTS_BY_DAY),
    (campaigns.acquisition_cost_report, campaigns.ACQUISITION_COST_SQL),
    (campaigns.explain_rate_changes, campaigns.RATE_CHANGES_SQL),
    (campaigns.silent_campaigns, campaigns.SILENT_CAMPAIGNS_SQL),
    (stores.alert_resolution, sql.ALERT_RESOLUTION),
    (streams.stream_land_ad_events, sql.ACCEPTED_EVENTS),
    (streams.stream_hourly_metrics, sql.SCHEDULED_HOURLY_REPLAY),
    (streams.stream_daily_metrics, sql.STREAM_DAILY_METRICS),
    (streams.stream_funnel, sql.STREAM_FUNNEL),
]

ORDERED = {dashboard.realtime_funnel, dashboard.funnel_by_user, dashboard.campaign_scorecard, dashboard.clicks_by_campaign,
           dashboard.campaign_kpis, alerting.active_alerts, alerting.alert_feed}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, statement):
    tables_dir = data_dir(dataset)
    con = duck(tables_dir)
    assert_same(job(spark, tables_dir), con, statement, ordered=job in ORDERED)
