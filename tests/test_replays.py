"""The alert-schedule replay against a mark-by-mark brute force."""

import bisect
import collections
import datetime as dt
import decimal
import math

import pytest

from adfunnel.operators import replay, validation
from adfunnel.plans import replays, sql, stores
from adfunnel.session import fresh_folder
from tests.builders import delivered
from tests.compare import data_dir, duck

HOUR = dt.timedelta(hours=1)
MINUTE = dt.timedelta(minutes=1)


def accepted_arrivals(tables_dir):
    """(campaign_id, channel, hour, event_type, received_at) of each accepted event, by hour."""
    rows = duck(tables_dir).execute(f"""
        WITH {sql.ACCEPTED_CTE}
        SELECT campaign_id, channel, date_trunc('hour', timezone('UTC', ts)) AS hour, event_type,
               timezone('UTC', received_at) AS received_at
        FROM accepted ORDER BY hour""").fetchall()
    return rows


def table_at(events, hours, t, first_hour, last_hour):
    """Hourly (impressions, clicks) per key and hour for hours in [first_hour, last_hour], as
    the table stands at mark t: hour H was last recomputed at min(t, H + 115 min) if
    H + 60 min <= t, from the deliveries received by then."""
    counts = collections.defaultdict(lambda: [0, 0])
    lo, hi = bisect.bisect_left(hours, first_hour), bisect.bisect_right(hours, last_hour)
    for campaign, channel, hour, event_type, received_at in events[lo:hi]:
        if hour + 60 * MINUTE > t:
            continue
        if received_at <= min(t, hour + 115 * MINUTE):
            c = counts[(campaign, channel, hour)]
            c[0] += event_type == "ad_impression"
            c[1] += event_type == "ad_click"
    return counts


def ctr(impressions, clicks):
    return 0.0 if impressions == 0 else clicks / impressions


def brute_force_schedule(tables_dir, threshold=0.30, baseline_hours=72):
    events = accepted_arrivals(tables_dir)
    hours = [e[2] for e in events]
    t = min(hours) + HOUR
    end = max(hours) + 2 * HOUR
    found = {}
    while t <= end:
        current = t.replace(minute=0, second=0, microsecond=0) - HOUR
        table = table_at(events, hours, t, current - (baseline_hours - 1) * HOUR, current)
        sums = collections.defaultdict(lambda: [0.0, 0])
        for (campaign, channel, hour), (imp, clk) in table.items():
            if hour < current:
                s = sums[(campaign, channel)]
                s[0] += ctr(imp, clk)
                s[1] += 1
        for (campaign, channel, hour), (imp, clk) in table.items():
            if hour != current or (campaign, channel, hour) in found:
                continue
            total, n = sums.get((campaign, channel), (0.0, 0))
            if n == 0 or total == 0:
                continue
            base, cur = total / n, ctr(imp, clk)
            if round((base - cur) / base, 9) >= threshold:
                found[(campaign, channel, hour)] = (t, cur, base)
        t += 15 * MINUTE
    return found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_alert_schedule_replay_matches_brute_force(spark, dataset):
    tables_dir = data_dir(dataset)
    want = brute_force_schedule(tables_dir)
    assert want
    got = replays.alert_schedule_replay(spark, tables_dir).collect()
    assert len(got) == len(want)
    for r in got:
        t, cur, base = want[(r.campaign_id, r.channel, r.hour)]
        assert r.triggered_at == t
        assert math.isclose(r.current_value, cur, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.baseline_value, base, rel_tol=1e-9)
        assert r.resolved_at is None and r.metric == "ctr_drop"


def test_the_first_check_that_finds_a_drop_alerts(spark):
    utc = dt.timezone.utc
    hours = [dt.datetime(2026, 6, 1, h, tzinfo=utc) for h in (8, 9, 10)]
    # Impressions and clicks of an hour from one run until before another: (hour, impressions, clicks, mark, next mark).
    sums = [(0, 10, 5, 0, 12),
            (1, 10, 5, 0, 4), (1, 20, 5, 4, 5), (1, 25, 5, 5, 8), (1, 50, 5, 8, 12),   # the run at mark 4 is replaced before a check
            (2, 10, 5, 0, 10), (2, 90, 5, 10, 12)]                                   # falls after the last check
    rows = [(hours[h], "c", "google", i, k, 0, 0, decimal.Decimal(0), m, n) for h, i, k, m, n in sums]
    names = ["hour", "campaign_id", "channel", "impressions", "clicks", "signups", "activations", "cost", "mark", "next_mark"]
    found = replay.alert_schedule(spark.createDataFrame(rows, names)).collect()
    assert [(r.hour, r.triggered_at, r.current_value, r.baseline_value) for r in found] == [
        (dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 6, 1, 10, 30), 0.2, 0.5)]


def test_a_stopped_replay_goes_on_after_its_last_finished_mark(spark, monkeypatch):
    root = fresh_folder(spark, "stopped-replay")
    rows = [(f"e{n}", f"2026-06-01T{8 + n // 4:02}:{10 * (n % 4):02}:00", ("ad_impression", "ad_click")[n % 2 and n < 8],
             "u", "c", "google", "1", f"2026-06-01T{8 + n // 4 + n % 2:02}:45:00", n) for n in range(24)]
    arrivals = validation.accepted_with_arrival(delivered(spark, rows))
    upsert, steps = stores.upsert_hourly, []

    def counted(spark, updates, path, notes):
        if len(steps) == 5:
            raise RuntimeError("stopped")
        upsert(spark, updates, path, notes)
        steps.append(notes[replays.LAST_MARK])

    monkeypatch.setattr(stores, "upsert_hourly", counted)
    with pytest.raises(RuntimeError):
        replays.replay_schedule(spark, arrivals, root, marks_per_step=6, threshold_drop=0.3)
    monkeypatch.setattr(stores, "upsert_hourly", lambda *args: (upsert(*args), steps.append(args[3][replays.LAST_MARK])))
    hourly, alerts = replays.replay_schedule(spark, arrivals, root, marks_per_step=6, threshold_drop=0.3)
    assert len(steps) > 8 and steps == sorted(set(steps))
    whole, log = replays.replay_schedule(spark, arrivals, fresh_folder(spark, "whole-replay"), threshold_drop=0.3)
    found = sorted(map(tuple, stores.read_hourly(spark, hourly).collect()))
    assert found and found == sorted(map(tuple, stores.read_hourly(spark, whole).collect()))
    raised = sorted(map(tuple, stores.read_alerts(spark, alerts).collect()))
    assert raised and raised == sorted(map(tuple, stores.read_alerts(spark, log).collect()))
