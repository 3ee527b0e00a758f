"""Bodies that are nearly JSON. All of them are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr as sql

from adfunnel.plans import posts as ingest
from adfunnel.session import checkpoint_root
from adfunnel.sources import posts

EVENT = ('{"event_id": "ev_1", "ts": "2026-05-01T00:00:00Z", "user_id": "u", "campaign_id": "c", '
         '"channel": "google", "event_type": "ad_click", "cost": %s}')
A = EVENT % "1.5"


def table(spark, route, bodies):
    rows = [(i, dt.datetime(2026, 5, 1), route, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, received_at timestamp, route string, body string")


def test_single_bodies(spark):
    cases = [(A, None), (f"\n{A}\n", None), (A + A, "bad_json"), (A + " trailing", "bad_json"), (f"{A}]", "bad_json"),
             (f"{A},{A}", "bad_json"), ("", "bad_json"), ("null", "bad_json"), (f"[{A}]", "bad_json"),
             (f'{A},"{posts.END_OF_BODY}"', "bad_json"), (A.replace('"2026-05-01T00:00:00Z"', "1e27"), "ts_invalid")]
    found = posts.parse_single_events(table(spark, posts.SINGLE_ROUTE, [body for body, _ in cases])).collect()
    assert {r.post_id: r.reject_reason for r in found} == {i: reason for i, (_, reason) in enumerate(cases)}


@pytest.mark.parametrize("body,reasons", [
    (f"\n[{A}]\n", [None]), (f"[{A}][{A}]", ["bad_json"]), (f"[{A}] ]", ["bad_json"]), (f"[{A}", ["bad_json"]),
    (f"[{A}]".replace('"', "'"), ["bad_json"]), (f"[{A}, NaN]", ["bad_json"]), ("[]", []),
    (f"[{A}, {{\"a\": 1, \"a\": 2}}]", [None, "bad_json"]), (f"[{A}, null]", [None, "bad_json"]),
    ('["%s"]' % A.replace('"', '\\"'), ["bad_json"]),
    (f"[{A}]}}", ["bad_json"]), (f"[{A}]}} trailing", ["bad_json"]), (f'[{A}],"b":[1]', ["bad_json"]),
    (f'[{A}],"{posts.END_OF_BODY}"', ["bad_json"]), (f"[{A},]", ["bad_json"]), (f"[,{A}]", ["bad_json"]),
    ('["%s", {"a": 1, "a": 2}]' % A.replace('"', '\\"'), ["bad_json", "bad_json"]),
    (f"[{{\"a\": 1, \"a\": 2}}, {A}] ", ["bad_json", None]), ("", ["bad_json"]), ("[" * 100_000, ["bad_json"]),
])
def test_batch_bodies(spark, body, reasons):
    batch = table(spark, posts.BATCH_ROUTE, [body])
    found = sorted(posts.parse_event_batches(batch).collect(), key=lambda r: r.position or 0)
    assert [r.reject_reason for r in found] == reasons
    assert posts.batch_receipts(batch).first().accepted == (not any(reasons))


def test_batch_costs_are_exact(spark):
    body = f"[{EVENT % '123456789012.123456'}]"
    found = posts.accepted_batch_events(table(spark, posts.BATCH_ROUTE, [body])).first()
    assert found.cost == Decimal("123456789012.123456")
    beside = f"[{EVENT % '123456789012.123456'}, {{\"a\": 1, \"a\": 2}}]"
    found = posts.parse_event_batches(table(spark, posts.BATCH_ROUTE, [beside])).where("position = 0").first()
    assert found.cost == Decimal("123456789012.123456")


def test_judged_posts_agree_with_the_reports(spark):
    bodies = [f"[{A}]", "[]", "no list", f"[{A}, null]", f"[{A}, {A}]"]
    batches = table(spark, posts.BATCH_ROUTE, bodies)
    singles = table(spark, posts.SINGLE_ROUTE, [A, "{}", "x"]).withColumn("post_id", sql("post_id + 10"))
    judged = posts.judged_posts(batches.unionByName(singles))
    found = {r.post_id: (r.accepted, r.ingested, r.invalid_events) for r in ingest.receipts(judged).collect()}
    assert found == {0: (True, 1, 0), 1: (True, 0, 0), 2: (False, None, None), 3: (False, None, 1), 4: (True, 2, 0),
                     10: (True, 1, 0), 11: (False, None, 1), 12: (False, None, 1)}
    report = {r.post_id: (r.accepted, r.ingested, r.invalid_events) for r in posts.batch_receipts(batches).collect()}
    assert report == {k: v for k, v in found.items() if k < 10}
    assert sorted((r.post_id, r.position) for r in ingest.quarantine_rows(judged).collect()) == [
        (2, -1), (3, 1), (11, 0), (12, 0)]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError):
        checkpoint_root(Session)
    Context.master = "local[2]"
    Context.setCheckpointDir = staticmethod(lambda path: setattr(Context, "getCheckpointDir", staticmethod(lambda: path)))
    assert checkpoint_root(Session) == checkpoint_root(Session)
