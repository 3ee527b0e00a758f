"""Small hand-built input tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adfunnel.schemas import ALERTS, DELIVERED_EVENTS, HOURLY_METRICS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def delivered(spark, rows):
    """Rows of (event_id, ts, event_type, user_id, campaign_id, channel, cost,
    received_at, delivery_id); ts and received_at as ISO text, cost as text or None."""
    out = []
    for r in rows:
        event_id, t, et, user, camp, chan, cost, received, delivery = r
        out.append((event_id, ts(t) if t else None, et, user, camp, chan,
                    Decimal(cost) if cost is not None else None,
                    ts(received), delivery))
    return spark.createDataFrame(out, DELIVERED_EVENTS)


def hourly(spark, rows):
    """Rows of (campaign_id, channel, hour, ctr); counts are filled in to match."""
    out = []
    for camp, chan, hour, ctr in rows:
        out.append((camp, chan, ts(hour), 1000, int(round(ctr * 1000)), 0, 0,
                    Decimal(0), Decimal(0), float(ctr), 0.0, 0.0))
    return spark.createDataFrame(out, HOURLY_METRICS)


def alerts(spark, rows):
    """Rows of (alert_id, triggered_at, campaign_id, current, baseline, resolved_at)."""
    out = []
    for aid, trig, camp, cur, base, resolved in rows:
        out.append((aid, ts(trig), camp, "search", "ctr_drop", cur, base, 0.3, "m",
                    ts(resolved) if resolved else None))
    return spark.createDataFrame(out, ALERTS)
