"""A plain-Python judge of posted event bodies, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

EVENT_TYPES = {"ad_impression", "ad_click", "signup", "activation"}
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?")


class Repeated(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def loads(text):
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_float=decimal.Decimal)
    except (ValueError, Repeated):
        return False, None


def _ts(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        micros = int((decimal.Decimal(v) * 1_000_000).quantize(decimal.Decimal(1),
                                                               rounding=decimal.ROUND_HALF_UP))
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    if isinstance(v, str) and ISO.fullmatch(v):
        s = v.upper().replace(" ", "T")
        frac = re.search(r"\.(\d+)", s)
        if frac and len(frac.group(1)) > 6:
            s = s.replace(frac.group(0), "." + frac.group(1)[:6])
        if s.endswith("Z"):
            s = s[:-1] + "+00:00"
        try:
            t = dt.datetime.fromisoformat(s)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def _cost(obj):
    if "cost" not in obj:
        return decimal.Decimal(0)
    v = obj["cost"]
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            v = decimal.Decimal(v.strip())
        except decimal.InvalidOperation:
            return None
        if not v.is_finite():
            return None
    if isinstance(v, (int, decimal.Decimal)):
        q = decimal.Decimal(v).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
        return q if abs(q) < decimal.Decimal(10) ** 12 else None
    return None


def judge(obj):
    """(reason, values) for one parsed JSON value."""
    if not isinstance(obj, dict):
        return "bad_json", None
    vals = {}
    for name in ("event_id", "ts", "user_id", "campaign_id", "channel", "event_type", "cost"):
        if name == "ts":
            v = _ts(obj.get("ts")) if "ts" in obj else None
        elif name == "cost":
            v = _cost(obj)
        else:
            v = obj.get(name)
            if not isinstance(v, str) or (name == "event_type" and v not in EVENT_TYPES):
                v = None
        if v is None:
            return f"{name}_invalid", None
        vals[name] = v
    return None, vals


def judge_single(body):
    ok, obj = loads(body)
    return judge(obj) if ok else ("bad_json", None)


def judge_batch(body):
    """List of (position, reason, values); one (None, 'bad_json', None) if not an array."""
    ok, arr = loads(body)
    if not ok or not isinstance(arr, list):
        # A repeated key inside one element does not spoil the whole array.
        try:
            raw = json.loads(body)
        except ValueError:
            return [(None, "bad_json", None)]
        if not isinstance(raw, list):
            return [(None, "bad_json", None)]
        out = []
        for i, el in enumerate(raw):
            ok_el, parsed = loads(json.dumps(el))
            text_ok, _ = loads(_element_text(body, i))
            out.append((i, *judge(parsed)) if text_ok else (i, "bad_json", None))
        return out
    return [(i, *judge(el)) for i, el in enumerate(arr)]


def _element_text(body, index):
    """The raw text of one top-level element of a JSON array body."""
    decoder = json.JSONDecoder()
    pos = body.index("[") + 1
    i = 0
    while True:
        while body[pos] in " \t\r\n,":
            pos += 1
        _, end = decoder.raw_decode(body, pos)
        if i == index:
            return body[pos:end]
        pos, i = end, i + 1
