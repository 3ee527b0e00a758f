"""Default job parameters (the scheduled jobs' clock and the dashboard's picks)."""

AS_OF = "2026-06-30T00:20:00+00:00"
DAY = "2026-06-29"
CAMPAIGN_ID = "cmp_evergreen_brand"
FUNNEL_MINUTES = 60
KPI_HOURS = 24
ALERT_LIMIT = 50
FEED_LIMIT = 10
FAULTY_FROM = "2026-06-17T12:00:00+00:00"
FAULTY_TO = "2026-06-17T18:00:00+00:00"
