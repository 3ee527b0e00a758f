"""Users followed in time order: against SQL, and with users and values that dominate a group."""

import random
import statistics

import pytest

from adfunnel.operators import journeys, selection, validation
from adfunnel.plans import journeys as jobs
from adfunnel.session import fresh_folder
from tests.builders import delivered
from tests.compare import assert_same, data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", [(jobs.ordered_funnel, jobs.ORDERED_FUNNEL_SQL),
                                           (jobs.assisted_signups, jobs.ASSISTED_SIGNUPS_SQL),
                                           (jobs.exposure_frequency, jobs.EXPOSURE_FREQUENCY_SQL)])
def test_job_matches_sql(spark, dataset, job, statement):
    assert_same(job(spark, data_dir(dataset)), duck(data_dir(dataset)), statement)


@pytest.fixture(scope="module")
def busy_tables(spark, tmp_path_factory):
    """One user with most of all events under few keys, many of them at the same moments."""
    pick = random.Random(5)
    rows = []
    for n in range(3000):
        user = pick.choice(["bot"] * 6 + ["", "a", "b", "c"])
        at = f"2026-06-{pick.randint(1, 3):02}T{pick.randint(8, 11):02}:{pick.randint(0, 5):02}:00"
        kind = pick.choice(["ad_impression", "ad_click", "signup", "activation"])
        rows.append((f"e{n}", at, kind, user, pick.choice("pqr"), pick.choice(["google", "meta"]), "0.5", at, n))
    folder = tmp_path_factory.mktemp("busy")
    delivered(spark, rows).write.parquet(f"{folder}/ad_events.parquet")
    return str(folder)


def test_a_busy_user_is_split_without_changing_results(spark, busy_tables):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ad_events AS SELECT * FROM read_parquet('{busy_tables}/ad_events.parquet/*.parquet')")
    events = validation.accepted_events(spark.read.parquet(f"{busy_tables}/ad_events.parquet"))
    assert journeys.busy_people(events, 100).count() > 3
    funnel = journeys.ordered_funnel(events, fresh_folder(spark, "busy"), rows_per_split=20)
    assert_same(funnel, con, jobs.ORDERED_FUNNEL_SQL)
    assert_same(jobs.assisted_signups(spark, busy_tables), con, jobs.ASSISTED_SIGNUPS_SQL)
    assert_same(jobs.exposure_frequency(spark, busy_tables), con, jobs.EXPOSURE_FREQUENCY_SQL)


def test_exact_medians(spark):
    pick = random.Random(7)
    groups = {"ties": [3] * 501 + [8] * 501, "one": [0], "wide": [pick.randint(0, 1 << 50) for _ in range(1000)],
              "near": [(1 << 40) + pick.randint(0, 90_000) for _ in range(777)], "odd": [5, 1, 9]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values] + [("none", None)],
                                 "name string, value long")
    found = {r.name: r.median for r in selection.exact_medians(rows, ["name"], "value").collect()}
    assert found == {k: float(statistics.median(v)) for k, v in groups.items()}


def test_exposures_of_one_user_with_a_long_history(spark):
    totals = spark.createDataFrame([("p", "x", 150_000), ("p", "x", 3), ("p", "x", 3), ("q", "x", 1)],
                                   "campaign_id string, channel string, total long")
    found = {(r.campaign_id, r.exposure): r.impressions for r in journeys._up_to_total(totals).collect()}
    assert found == {("p", n): 3 if n <= 3 else 1 for n in range(1, 150_001)} | {("q", 1): 1}
