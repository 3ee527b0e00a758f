"""The trailing-window funnel and the dashboard figures derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.rates import rate_columns, ratio_or_inf, ratio_or_zero, round_half_even
from adfunnel.functions.text import percent, thousands
from adfunnel.functions.time import clamp, to_utc
from adfunnel.operators.rollups import events_in_range, funnel_counts
from adfunnel.schemas import KEY

COUNT_COLUMNS = ["impressions", "clicks", "signups", "activations"]

# Health floors of the scorecard.
MIN_CTR = 0.02
MIN_ACTIVATION = 0.4

# Stage labels and their order on the dashboard.
STAGES = [("Impressions", "impressions"), ("Clicks", "clicks"),
          ("Signups", "signups"), ("Activations", "activations")]


def clamp_minutes(minutes: int) -> int:
    """Window lengths are silently clamped to 5..360 minutes."""
    return clamp(minutes, 5, 360)


def funnel_start(as_of: dt.datetime | str, minutes: int = 60) -> dt.datetime:
    """The window's lower bound: as_of less the clamped number of minutes."""
    return to_utc(as_of) - dt.timedelta(minutes=clamp_minutes(minutes))


def realtime_funnel(events: DataFrame, as_of: dt.datetime | str, minutes: int = 60
                    ) -> DataFrame:
    """Stage counts per campaign and channel for events with ts >= as_of - minutes.

    There is no upper bound: events dated after ``as_of`` count.  Counts are of
    events, not users.  Ordered by clicks descending, then the key.
    """
    lo = funnel_start(as_of, minutes)
    return (funnel_counts(events_in_range(events, lo, None), KEY)
            .select(*KEY, *COUNT_COLUMNS)
            .orderBy(F.desc("clicks"), *KEY))


def funnel_by_user(events: DataFrame, as_of: dt.datetime | str, minutes: int = 60) -> DataFrame:
    """The rows of ``realtime_funnel`` with the distinct users at each stage beside them.

    Users are counted at each stage on its own.  Events are first counted per user, which
    combines before the shuffle, so one aggregation serves all four distinct counts.
    """
    per_user = funnel_counts(events_in_range(events, funnel_start(as_of, minutes), None), [*KEY, "user_id"])
    users = [F.count_if(F.col(c) > 0).alias(f"{c[:-1]}_users") for c in COUNT_COLUMNS]
    return (per_user.groupBy(*KEY)
            .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS], *users)
            .orderBy(F.desc("clicks"), *KEY))


def funnel_totals(funnel: DataFrame) -> DataFrame:
    """Sums of the four counts over all funnel rows and the ratios of those sums.

    An empty funnel gives no row.
    """
    sums = funnel.agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
    sums = sums.filter(F.col("impressions").isNotNull())
    for name, expr in rate_columns(rule=ratio_or_zero).items():
        sums = sums.withColumn(name, expr)
    return sums


def funnel_stages(totals: DataFrame) -> DataFrame:
    """The totals as four ordered (stage, count) rows."""
    rows = F.array(*[
        F.struct(F.lit(label).alias("stage"), F.lit(i + 1).cast("int").alias("stage_order"),
                 F.col(col).cast("long").alias("count"))
        for i, (label, col) in enumerate(STAGES)])
    return totals.select(F.inline(rows))


def with_status(df: DataFrame, ctr: str = "ctr", activation: str = "signup_to_activation",
                min_ctr: float = MIN_CTR, min_activation: float = MIN_ACTIVATION) -> DataFrame:
    """'At Risk' when either rate is strictly below its floor, else 'Healthy'."""
    at_risk = (F.col(ctr) < F.lit(min_ctr)) | (F.col(activation) < F.lit(min_activation))
    return df.withColumn("status", F.when(at_risk, F.lit("At Risk")).otherwise(F.lit("Healthy")))


def campaign_scorecard(funnel: DataFrame) -> DataFrame:
    """Counts, status and three-decimal rates per funnel row, in funnel order.

    Rates use the scorecard rule (n/0 is +infinity); status is decided on the
    unrounded rates, and infinity passes both floors.
    """
    df = funnel
    for name, expr in rate_columns(rule=ratio_or_inf).items():
        df = df.withColumn(name, expr)
    df = with_status(df)
    for name in ("ctr", "click_to_signup", "signup_to_activation"):
        df = df.withColumn(name, round_half_even(name, 3))
    return (df.select(*KEY, "status", *COUNT_COLUMNS, "ctr", "click_to_signup",
                      "signup_to_activation")
            .orderBy(F.desc("clicks"), *KEY))


def clicks_by_campaign(funnel: DataFrame) -> DataFrame:
    """Clicks per campaign split by channel, in funnel order."""
    return funnel.select(*KEY, "clicks").orderBy(F.desc("clicks"), *KEY)


def kpi_cards(totals: DataFrame) -> DataFrame:
    """Headline strings: four thousands-separated counts and two percentages."""
    return totals.select(
        *[thousands(c).alias(c) for c in COUNT_COLUMNS],
        percent("ctr").alias("ctr"),
        percent("signup_to_activation").alias("signup_to_activation"),
    )


def health_by_day(daily: DataFrame) -> DataFrame:
    """The scorecard's health rule on each stored daily row, rates recomputed."""
    df = (daily
          .withColumn("ctr", ratio_or_inf("clicks", "impressions"))
          .withColumn("signup_to_activation", ratio_or_inf("activations", "signups")))
    return with_status(df).select(*KEY, "day", "status", "ctr", "signup_to_activation")
