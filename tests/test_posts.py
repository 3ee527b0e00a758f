"""Posted-body parsing against the plain-Python judge in tests/posts_judge.py."""

import collections

import pyarrow.parquet as pq
import pytest

from adfunnel.plans import posts, sql
from adfunnel.session import fresh_folder
from tests import posts_judge as judge
from tests.compare import data_dir, duck

FIELDS = ("event_id", "ts", "user_id", "campaign_id", "channel", "event_type", "cost")


def raw_posts(tables_dir):
    t = pq.read_table(f"{tables_dir}/event_posts.parquet", columns=["post_id", "route", "body"])
    return [(r["post_id"], r["route"], r["body"]) for r in t.to_pylist()]


def typed(row):
    return None if row.reject_reason else tuple(row[f] for f in FIELDS)


def expected(values):
    return None if values is None else tuple(values[f] for f in FIELDS)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_single_route_matches_judge(spark, dataset):
    tables_dir = data_dir(dataset)
    got = {r.post_id: r for r in posts.parse_single_events(spark, tables_dir).collect()}
    bodies = [(pid, body) for pid, route, body in raw_posts(tables_dir) if route == "/events"]
    assert set(got) == {pid for pid, _ in bodies}
    for pid, body in bodies:
        reason, values = judge.judge_single(body)
        row = got[pid]
        assert (row.reject_reason, typed(row)) == (reason, expected(values)), (pid, body[:200])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_batch_route_and_receipts_match_judge(spark, dataset):
    tables_dir = data_dir(dataset)
    elements = collections.defaultdict(list)
    for r in posts.parse_event_batches(spark, tables_dir).collect():
        elements[r.post_id].append(r)
    receipts = {r.post_id: r for r in posts.batch_receipts(spark, tables_dir).collect()}
    bodies = [(pid, body) for pid, route, body in raw_posts(tables_dir) if route == "/events/batch"]
    assert set(receipts) == {pid for pid, _ in bodies}
    for pid, body in bodies:
        want = judge.judge_batch(body)
        rows = sorted(elements.get(pid, []), key=lambda r: -1 if r.position is None else r.position)
        assert [(r.position, r.reject_reason, typed(r)) for r in rows] == \
            [(p, reason, expected(v)) for p, reason, v in want], (pid, body[:200])
        is_array = not (len(want) == 1 and want[0][0] is None)
        bad = sum(1 for _, reason, _ in want if reason)
        accepted = is_array and bad == 0
        rec = receipts[pid]
        assert (rec.accepted, rec.ingested, rec.invalid_events) == (
            accepted, len(want) if accepted else None, bad if is_array else None), pid


def test_post_rejections_count_every_rejected_post_event(spark):
    tables_dir = data_dir("sf0.01")
    rejected, post_ids = collections.Counter(), collections.defaultdict(set)
    for pid, route, body in raw_posts(tables_dir):
        verdicts = ([judge.judge_single(body)[0]] if route == "/events"
                    else [reason for _, reason, _ in judge.judge_batch(body)])
        for reason in verdicts:
            if reason:
                rejected[(route, reason)] += 1
                post_ids[(route, reason)].add(pid)
    got = {(r.route, r.reject_reason): (r.rejected, r.posts)
           for r in posts.post_rejections(spark, tables_dir).collect()}
    assert got == {k: (n, len(post_ids[k])) for k, n in rejected.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_stores_first_arrival_of_new_ids_once(spark, dataset):
    tables_dir = data_dir(dataset)
    stored = {r[0] for r in duck(tables_dir).execute(
        f"SELECT event_id FROM ({sql.ACCEPTED_EVENTS})").fetchall()}
    want = {}
    for pid, route, body in sorted(raw_posts(tables_dir)):
        if route == "/events":
            reason, values = judge.judge_single(body)
            candidates = [] if reason else [(0, values)]
        else:
            verdicts = judge.judge_batch(body)
            whole = all(reason is None for _, reason, _ in verdicts)
            candidates = [(p, v) for p, _, v in verdicts] if whole else []
        for position, values in candidates:
            if values["event_id"] not in stored and values["event_id"] not in want:
                want[values["event_id"]] = expected(values)
    got = posts.ingest_event_posts(spark, tables_dir).collect()
    assert len(got) == len({r.event_id for r in got})
    assert {r.event_id: tuple(r[f] for f in FIELDS) for r in got} == want
    assert all(r.event_date == r.ts.date() for r in got)


def test_ingest_rerun_stores_nothing_more(spark):
    tables_dir = data_dir("sf0.01")
    root = fresh_folder(spark, "ingest-rerun")
    feed = posts._posts(spark, tables_dir)
    paths = (f"{root}/raw", f"{root}/receipts", f"{root}/quarantine")
    first = posts.ingest_posts(spark, feed, *paths).count()
    assert first > 0
    assert posts.ingest_posts(spark, feed, *paths).count() == 0
    assert spark.read.parquet(paths[0]).count() == first
