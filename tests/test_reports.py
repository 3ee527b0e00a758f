"""JSON exports as round trips of their queries, the sketch's error bound and the
all-figures dashboard refresh."""

import datetime as dt
import decimal
import json
import math

import pytest

from adfunnel.plans import alerting, dashboard, defaults, events, exports
from tests.compare import data_dir


def plain(value):
    """A collected value as it appears in a parsed JSON response."""
    if isinstance(value, dt.datetime):
        return value.isoformat() + "+00:00"
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def same_json(got, want):
    if isinstance(want, float) or isinstance(got, float):
        if got is None or want is None:
            return got is want
        return (math.isnan(got) and math.isnan(want)) or math.isclose(got, want, rel_tol=1e-12)
    if isinstance(want, dict):
        return got.keys() == want.keys() and all(same_json(got[k], want[k]) for k in want)
    if isinstance(want, list):
        return len(got) == len(want) and all(same_json(g, w) for g, w in zip(got, want))
    return got == want


def response(df):
    rows = df.collect()
    assert len(rows) == 1
    return json.loads(rows[0].response)


def objects(df):
    return [{k: plain(v) for k, v in r.asDict().items()} for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_alerts_export_round_trips_active_alerts(spark, dataset):
    tables_dir = data_dir(dataset)
    got = response(exports.export_alerts_json(spark, tables_dir))
    assert same_json(got, {"alerts": objects(alerting.active_alerts(spark, tables_dir))})


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_funnel_export_round_trips_realtime_funnel(spark, dataset):
    tables_dir = data_dir(dataset)
    got = response(exports.export_funnel_json(spark, tables_dir))
    want = {"window_minutes": defaults.FUNNEL_MINUTES,
            "rows": objects(dashboard.realtime_funnel(spark, tables_dir))}
    assert same_json(got, want)


def test_funnel_export_reports_the_clamped_window(spark):
    got = response(exports.export_funnel_json(spark, data_dir("sf0.01"), minutes=100000))
    assert got["window_minutes"] == 360


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kpis_export_round_trips_campaign_kpis(spark, dataset):
    tables_dir = data_dir(dataset)
    got = response(exports.export_kpis_json(spark, tables_dir))
    want = {"campaign_id": defaults.CAMPAIGN_ID, "hours": defaults.KPI_HOURS,
            "rows": objects(dashboard.campaign_kpis(spark, tables_dir))}
    assert same_json(got, want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_users_within_bound_of_exact(spark, dataset):
    tables_dir = data_dir(dataset)
    key = ("campaign_id", "channel", "day")
    exact = {tuple(r[k] for k in key): r
             for r in events.distinct_users_by_campaign_day(spark, tables_dir).collect()}
    approx = events.approx_distinct_users_by_campaign_day(spark, tables_dir).collect()
    again = events.approx_distinct_users_by_campaign_day(spark, tables_dir).collect()
    assert sorted(map(tuple, approx)) == sorted(map(tuple, again))
    assert {tuple(r[k] for k in key) for r in approx} == set(exact)
    users_col = [c for c in exact[next(iter(exact))].asDict() if c not in (*key, "events")][0]
    for r in approx:
        e = exact[tuple(r[k] for k in key)]
        assert r.events == e.events
        n = e[users_col]
        assert abs(r.approx_users - n) <= (0.05 * n if n >= 100 else 5), (r, e)


def test_dashboard_refresh_equals_each_figure(spark):
    tables_dir = data_dir("sf0.01")
    rows = dashboard.dashboard_refresh(spark, tables_dir).collect()
    figures = {}
    for r in sorted(rows, key=lambda r: (r.figure_order, r.position)):
        figures.setdefault(r.figure, []).append(json.loads(r.row))
    singles = {
        "funnel_totals": dashboard.funnel_totals, "funnel_stages": dashboard.funnel_stages,
        "campaign_scorecard": dashboard.campaign_scorecard,
        "clicks_by_campaign": dashboard.clicks_by_campaign, "kpi_cards": dashboard.kpi_cards,
        "alert_feed": alerting.alert_feed,
    }
    ordered = {"funnel_stages", "campaign_scorecard", "clicks_by_campaign", "alert_feed"}
    assert set(figures) <= set(singles)
    for name, job in singles.items():
        want = objects(job(spark, tables_dir))
        got = figures.get(name, [])
        for obj in got:
            for k, v in obj.items():
                # JSON has no literal for non-finite numbers; Spark writes them as text.
                if v in ("Infinity", "-Infinity", "NaN"):
                    obj[k] = float(v)
                elif isinstance(v, str) and k.endswith("_at"):
                    obj[k] = dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc) \
                        .replace(tzinfo=None).isoformat() + "+00:00"
        if name not in ordered:
            got, want = sorted(got, key=str), sorted(want, key=str)
        assert same_json(got, want), name
