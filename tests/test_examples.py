"""Worked examples on small built tables: boundaries, division rules and clamps."""

import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from adfunnel.operators import alerts as alert_ops
from adfunnel.operators import funnel as funnel_ops
from adfunnel.operators import quality, rollups, validation
from tests.builders import alerts, delivered, hourly, ts

R = "2025-03-04T00:00:00"  # arrival time of every delivery unless stated

# The funnel example: one user, two campaigns, events around the 10:00 hour.
FUNNEL_ROWS = [
    ("e01", "2025-03-02T09:59:59.999999", "ad_impression", "u1", "A", "search", "0", R, 1),
    ("e02", "2025-03-02T10:00:00", "ad_impression", "u1", "A", "search", "0.10", R, 2),
    ("e03", "2025-03-02T10:05:00", "ad_impression", "u1", "A", "search", "0", R, 3),
    ("e04", "2025-03-02T10:10:00", "ad_impression", "u1", "A", "search", "0", R, 4),
    ("e05", "2025-03-02T10:20:00", "ad_impression", "u1", "A", "search", "0", R, 5),
    ("e06", "2025-03-02T10:21:00", "ad_click", "u1", "A", "search", "0.90", R, 6),
    ("e07", "2025-03-02T10:22:00", "ad_click", "u1", "A", "search", "1.10", R, 7),
    ("e08", "2025-03-02T10:25:00", "signup", "u1", "A", "search", "0", R, 8),
    ("e09", "2025-03-02T10:30:00", "ad_impression", "u1", "B", "social", "0.05", R, 9),
    ("e10", "2025-03-02T10:40:00", "ad_click", "u1", "A", "social", "0.50", R, 10),
    ("e11", "2025-03-02T11:00:00", "activation", "u1", "A", "search", "0", R, 11),
    ("e12", "2025-03-02T11:45:00", "ad_click", "u1", "A", "search", "0.25", R, 12),
    ("e13", "2025-03-03T00:00:00", "ad_impression", "u1", "B", "social", "0", R, 13),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validation_reasons_and_first_valid_delivery(spark):
    df = delivered(spark, [
        ("v1", "2025-03-02T10:00:00", "ad_click", "u1", "A", "search", "0.5", R, 1),
        ("v1", "2025-03-02T10:00:00", "ad_click", "u1", "A", "search", "9", R, 2),
        ("v2", "2025-03-02T10:00:00", "AD_CLICK", "u1", "A", "search", "0.5", R, 3),
        ("v2", "2025-03-02T10:00:00", "ad_click", "u1", "A", "", None, R, 4),
        ("v3", "2025-03-02T10:00:00", "signup\n", "u1", "A", "search", None, R, 5),
        ("v4", None, "signup", None, "A", "search", None, R, 6),
        ("v5", "2025-03-02T10:00:00", None, "u1", None, "search", None, R, 7),
        (None, "2025-03-02T10:00:00", "signup", "u1", "A", "search", None, R, 8),
        ("v6", "2025-03-02T10:00:00", "activation", "", "A", "search", "-1", R, 9),
        ("v6", "2025-03-02T10:00:00", "activation", "", "A", "search", "-1", R, 9),
    ])
    reasons = dict(rows(validation.rejected_rows(df), "delivery_id", "reject_reason"))
    assert reasons == {3: "bad_event_type", 5: "bad_event_type", 6: "missing_ts",
                       7: "missing_campaign_id", 8: "missing_event_id"}
    got = {r.event_id: r for r in validation.accepted_events(df).collect()}
    assert set(got) == {"v1", "v2", "v6"}
    assert got["v1"].cost == 0.5                 # first delivery wins over the later cost
    assert got["v2"].cost == 0 and got["v2"].channel == ""   # invalid first does not block
    assert got["v6"].cost == -1 and got["v6"].user_id == ""  # refunds and empty ids pass


def test_last_full_hour_and_day(spark):
    events = validation.accepted_events(delivered(spark, FUNNEL_ROWS))
    h = rollups.hourly_last_full_hour(events, "2025-03-02T11:20:00+00:00")
    assert rows(h, "campaign_id", "channel", "impressions", "clicks", "signups", "activations",
                "cost", "total_cost", "ctr", "click_to_signup", "signup_to_activation") == [
        ("A", "search", 4, 2, 1, 0, 2, 2, 0.5, 0.5, 0.0),
        ("A", "social", 0, 1, 0, 0, 0.5, 0.5, 0.0, 0.0, 0.0),
        ("B", "social", 1, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    d = rollups.daily_for_day(events, "2025-03-02")
    got = rows(d, "campaign_id", "channel", "impressions", "clicks", "signups", "activations",
               "cost", "total_cost", "ctr", "signup_to_activation")
    assert got == [("A", "search", 5, 3, 1, 1, D("2.25"), D("2.35"), 0.6, 1.0),
                   ("A", "social", 0, 1, 0, 0, D("0.5"), D("0.5"), 0.0, 0.0),
                   ("B", "social", 1, 0, 0, 0, D(0), D("0.05"), 0.0, 0.0)]
    assert [r.click_to_signup for r in d.orderBy("campaign_id", "channel").collect()][0] \
        == pytest.approx(1 / 3)


def test_realtime_funnel_totals_and_stages(spark):
    events = validation.accepted_events(delivered(spark, FUNNEL_ROWS))
    f = funnel_ops.realtime_funnel(events, "2025-03-02T11:20:00+00:00", 60)
    assert [tuple(r) for r in f.collect()] == [
        ("A", "search", 1, 3, 1, 1), ("A", "social", 0, 1, 0, 0), ("B", "social", 2, 0, 0, 0)]
    t = funnel_ops.funnel_totals(f).collect()[0]
    assert (t.impressions, t.clicks, t.signups, t.activations) == (3, 4, 1, 1)
    assert t.ctr == pytest.approx(4 / 3) and t.click_to_signup == 0.25
    assert t.signup_to_activation == 1.0
    stages = [tuple(r) for r in funnel_ops.funnel_stages(funnel_ops.funnel_totals(f))
              .orderBy("stage_order").collect()]
    assert stages == [("Impressions", 1, 3), ("Clicks", 2, 4), ("Signups", 3, 1),
                      ("Activations", 4, 1)]
    # Window lengths are clamped: 1 acts as 5 minutes, 1000 as 360.
    one = funnel_ops.realtime_funnel(events, "2025-03-02T11:20:00+00:00", 1)
    five = funnel_ops.realtime_funnel(events, "2025-03-02T11:20:00+00:00", 5)
    assert one.collect() == five.collect()
    big = funnel_ops.realtime_funnel(events, "2025-03-02T11:20:00+00:00", 1000)
    assert big.collect() == funnel_ops.realtime_funnel(
        events, "2025-03-02T11:20:00+00:00", 360).collect()


def test_empty_funnel_gives_no_totals(spark):
    events = validation.accepted_events(delivered(spark, FUNNEL_ROWS))
    f = funnel_ops.realtime_funnel(events, "2026-01-01T00:00:00+00:00", 60)
    assert f.count() == 0
    assert funnel_ops.funnel_totals(f).count() == 0
    assert funnel_ops.funnel_stages(funnel_ops.funnel_totals(f)).count() == 0
    assert funnel_ops.kpi_cards(funnel_ops.funnel_totals(f)).count() == 0


def test_scorecard_rules(spark):
    counts = [("plain", 1000, 45, 10, 6), ("on_floor", 1000, 20, 5, 2),
              ("rounds_up", 10000, 199, 10, 5), ("no_signup", 100, 10, 0, 0),
              ("infinite", 0, 3, 0, 1), ("tie", 16, 1, 1, 1)]
    funnel = spark.createDataFrame(
        [(c, "search", i, k, s, a) for c, i, k, s, a in counts],
        "campaign_id string, channel string, impressions long, clicks long, signups long, "
        "activations long")
    got = {r.campaign_id: r for r in funnel_ops.campaign_scorecard(funnel).collect()}
    assert [(c, got[c].ctr, got[c].click_to_signup, got[c].signup_to_activation, got[c].status)
            for c, *_ in counts] == [
        ("plain", 0.045, 0.222, 0.6, "Healthy"),
        ("on_floor", 0.02, 0.25, 0.4, "Healthy"),
        ("rounds_up", 0.02, 0.05, 0.5, "At Risk"),
        ("no_signup", 0.1, 0.0, 0.0, "At Risk"),
        ("infinite", math.inf, 0.0, math.inf, "Healthy"),
        ("tie", 0.062, 1.0, 1.0, "Healthy"),
    ]


def test_kpi_cards_format(spark):
    totals = spark.createDataFrame(
        [(1234567, 0, 32, 1, 1 / 32, 0.0345)],
        "impressions long, clicks long, signups long, activations long, ctr double, "
        "signup_to_activation double")
    card = funnel_ops.kpi_cards(totals).collect()[0]
    assert (card.impressions, card.clicks, card.signups, card.activations) == \
        ("1,234,567", "0", "32", "1")
    # 3.125 is a binary tie and rounds to even; 3.45 stays as written.
    assert (card.ctr, card.signup_to_activation) == ("3.12%", "3.45%")


def test_ctr_drop_example(spark):
    h = hourly(spark, [
        ("fall", "search", "2025-03-04T08:00:00", 0.04), ("fall", "search", "2025-03-04T09:00:00", 0.06),
        ("fall", "search", "2025-03-04T10:00:00", 0.02), ("edge", "search", "2025-03-04T09:00:00", 0.03),
        ("edge", "search", "2025-03-04T10:00:00", 0.021), ("span", "search", "2025-03-01T10:00:00", 0.90),
        ("span", "search", "2025-03-01T11:00:00", 0.10), ("span", "search", "2025-03-04T10:00:00", 0.05),
        ("mild", "search", "2025-03-04T09:00:00", 0.05), ("mild", "search", "2025-03-04T10:00:00", 0.04),
        ("zero", "search", "2025-03-04T09:00:00", 0.0), ("zero", "search", "2025-03-04T10:00:00", 0.0),
        ("new", "search", "2025-03-04T10:00:00", 0.01), ("gone", "search", "2025-03-04T09:00:00", 0.05),
    ])
    as_of = "2025-03-04T11:20:00+00:00"
    found = alert_ops.ctr_drop_alerts(h, as_of).collect()
    got = sorted((r.campaign_id, r.current_value, round(r.baseline_value, 12)) for r in found)
    assert got == [("edge", 0.021, 0.03), ("fall", 0.02, 0.05), ("span", 0.05, 0.1)]
    fall = next(r for r in found if r.campaign_id == "fall")
    assert fall.message == ("CTR drop detected for campaign fall on channel search: "
                            "baseline avg CTR=0.0500, last hour CTR=0.0200, drop=60.00%")
    assert fall.threshold_value == 0.3 and fall.metric == "ctr_drop"
    assert fall.triggered_at == ts("2025-03-04T11:20:00").replace(tzinfo=None)
    # The same check later in the hour gives the same ids; another hour gives others.
    again = {r.alert_id for r in alert_ops.ctr_drop_alerts(h, "2025-03-04T11:59:00+00:00").collect()}
    assert again == {r.alert_id for r in found}
    # The one-pass history equals the single-hour check at that hour.
    hist = alert_ops.ctr_drop_history(h).filter(F.col("hour") == F.lit(ts("2025-03-04T10:00:00")))
    assert {r.alert_id for r in hist.collect()} == {r.alert_id for r in found}


def test_active_alerts_clamp_and_ties(spark):
    log = alerts(spark, [
        ("c", "2025-03-04T11:00:00", "x", 0.01, 0.02, None),
        ("a", "2025-03-04T11:00:00", "y", 0.01, 0.02, "2025-03-04T12:00:00"),
        ("b", "2025-03-04T10:15:00", "x", 0.01, 0.02, None),
    ])
    assert [r.alert_id for r in alert_ops.active_alerts(log, 0).collect()] == ["a"]
    assert [r.alert_id for r in alert_ops.active_alerts(log, 500).collect()] == ["a", "c", "b"]
    feed = alert_ops.alert_feed(log).collect()
    assert [r.campaign_id for r in feed] == ["y", "x", "x"]
    assert feed[0].observed_value == 0.01 and feed[0].expected_value == 0.02


def test_campaign_kpis_bounds(spark):
    h = hourly(spark, [("A", "search", "2025-03-02T10:00:00", 0.1),
                       ("A", "search", "2025-03-02T11:00:00", 0.1),
                       ("A", "social", "2025-03-02T12:00:00", 0.1),
                       ("a", "search", "2025-03-02T11:00:00", 0.1)])
    got = rollups.campaign_kpis(h, "A", "2025-03-02T11:20:00+00:00", hours=1).collect()
    assert [(r.channel, r.hour.hour) for r in got] == [("search", 11), ("social", 12)]
    for bad in (0, 169):
        with pytest.raises(ValueError):
            rollups.campaign_kpis(h, "A", "2025-03-02T11:20:00+00:00", hours=bad)


def test_key_variants_and_duplicates(spark):
    df = delivered(spark, [
        ("k1", "2025-03-02T10:00:00", "ad_click", "u1", "A", "google", None, R, 1),
        ("k2", "2025-03-02T10:00:00", "ad_click", "u1", "A", "Google", None, R, 2),
        ("k3", "2025-03-02T10:00:00", "ad_click", "u1", "A", "google ", None, R, 3),
        ("k4", "2025-03-02T10:00:00", "ad_click", "u1", "A", "e-mail", None, R, 4),
        ("k5", "2025-03-02T10:00:00", "ad_click", "u1", "A", "email", None, R, 5),
        ("k5", "2025-03-02T10:00:00", "ad_click", "u1", "A", "email", "0", R, 6),
        ("k1", "2025-03-02T10:01:00", "ad_click", "u1", "A", "google", None, R, 7),
        ("k4", "2025-03-02T10:00:00", "ad_click", "u1", "A", "e-mail", None, R, 4),
    ])
    v = quality.key_variants(validation.accepted_events(df))
    assert rows(v, "column_name", "value", "normal_form", "events", "variants") == [
        ("channel", "Google", "google", 1, 3), ("channel", "google", "google", 1, 3),
        ("channel", "google ", "google", 1, 3)]
    dup = {r.event_id: r for r in quality.duplicate_deliveries(df).collect()}
    assert set(dup) == {"k1", "k4", "k5"}
    assert dup["k1"].conflicting and not dup["k5"].conflicting and not dup["k4"].conflicting
    assert (dup["k4"].deliveries, dup["k4"].distinct_delivery_ids) == (2, 1)
    assert dup["k1"].first_delivery_id == 1


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_range_read_equals_full_dedup_then_filter(spark, limit):
    from adfunnel.sources import tables
    from tests.compare import data_dir
    delivered = tables.ad_events(spark, data_dir("odd"))
    lo, hi = ts("2026-06-20T00:00:00"), ts("2026-06-21T06:30:00")
    full = validation.accepted_events(delivered).filter(
        (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    ranged = validation.accepted_in_range(delivered, lo, hi, broadcast_limit=limit)
    want = sorted(map(tuple, full.collect()))
    assert want and sorted(map(tuple, ranged.collect())) == want


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_append_new_skips_stored_keys_either_way(spark, tmp_path, limit):
    from adfunnel.schemas import RAW_EVENTS
    from adfunnel.sources import sinks
    path = str(tmp_path / "raw")
    # With automatic broadcasts off, even this small table takes the counted path.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = validation.accepted_events(delivered(spark, FUNNEL_ROWS[:8]))
        sinks.append_new(spark, first, path, ["event_id"], RAW_EVENTS, broadcast_limit=limit)
        both = validation.accepted_events(delivered(spark, FUNNEL_ROWS))
        added = sinks.append_new(spark, both, path, ["event_id"], RAW_EVENTS,
                                 return_rows=True, broadcast_limit=limit)
        assert sorted(r.event_id for r in added.collect()) == [f"e{i:02d}" for i in range(9, 14)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("event_id").distinct().count() == 13
