"""Campaign reports over weeks and hours: acquisition costs, causes of rate changes, and who stopped delivering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.time import MICROS_PER_HOUR, floor_hour, plus_hours, ts_lit, utc_date, utc_hour
from adfunnel.operators.rollups import stage_counts, zero_money
from adfunnel.schemas import KEY

RATES = {"ctr": ("clicks", "impressions"), "click_to_signup": ("signups", "clicks"),
         "signup_to_activation": ("activations", "signups")}
BEFORE_HOURS = 72   # the span whose impressions tell what a silent campaign usually delivers


def week_of(day):
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def acquisition_costs(events: DataFrame) -> DataFrame:
    """Costs per click, signup and activation by week, per key, campaign, channel and overall.

    Events are first counted per week and key, so the four levels are made from few rows.
    The week before is looked up among the same level's weeks; without events it counts 0.
    """
    by_key = (events.groupBy(week_of(utc_date("ts")).alias("week"), *KEY)
              .agg(*stage_counts(), F.coalesce(F.sum("cost"), zero_money()).alias("total_cost")))
    campaign, channel = KEY
    sums = [F.sum(c).cast("long").alias(c) for c in ("clicks", "signups", "activations")]
    rows = (by_key.groupingSets([["week", *KEY], ["week", campaign], ["week", channel], ["week"]], "week", *KEY)
            .agg(*sums, F.sum("total_cost").cast("decimal(28,6)").alias("total_cost"),
                 F.grouping(campaign).alias("any_campaign"), F.grouping(channel).alias("any_channel")))
    level = (F.when(F.col("any_campaign") + F.col("any_channel") == 0, "campaign_channel")
             .when(F.col("any_campaign") == 0, "campaign").when(F.col("any_channel") == 0, "channel").otherwise("all"))
    rows = rows.withColumn("level", level)
    weeks = Window.partitionBy("level", *KEY).orderBy("week")
    follows = F.lag("week").over(weeks) == F.date_sub("week", 7)

    def previous(name: str):
        value = F.when(follows, F.lag(name).over(weeks))
        return F.coalesce(value, F.lit(0).cast(rows.schema[name].dataType)).alias(f"previous_{name}")

    each = [F.when(F.col(c) > 0, F.col("total_cost").cast("double") / F.col(c)).alias(f"cost_per_{c[:-1]}")
            for c in ("clicks", "signups", "activations")]
    return rows.select("level", "week", *KEY, "clicks", "signups", "activations", "total_cost", *each,
                       previous("signups"), previous("total_cost"))


def rate_changes(events: DataFrame) -> DataFrame:
    """What each key added to the change of the overall conversion rates since the week before.

    The rate effect is the change of the key's own rate, weighted by its mean share of the
    traffic.  The mix effect is the change of its share, weighted by how far its rate lies
    from the overall one.  Over all keys they sum to the overall change.  Weeks without
    traffic in them or in the week before have no rows.
    """
    weekly = events.groupBy(week_of(utc_date("ts")).alias("week"), *KEY).agg(*stage_counts())
    rates = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(n).alias("n"), F.col(d).alias("d"))
                      for metric, (n, d) in RATES.items()])
    # Each week's counts are the new ones of that week and the old ones of the next.
    counts = (weekly.select("week", *KEY, F.inline(rates)).where("n > 0 OR d > 0")
              .select("metric", *KEY, "n", "d", F.explode(F.array(F.lit(0), F.lit(1))).alias("old"),
                      F.date_add("week", F.col("old") * 7).alias("week")))
    sides = [F.sum(F.when(F.col("old") == old, F.col(c)).otherwise(0)).alias(f"{c}{1 - old}")
             for old in (1, 0) for c in ("n", "d")]
    keys = counts.groupBy("metric", "week", *KEY).agg(*sides)
    overall = (keys.groupBy("metric", "week").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n0", "d0", "n1", "d1")])
               .where("all_d0 > 0 AND all_d1 > 0"))

    def per(n: str, d: str):
        return F.when(F.col(d) > 0, F.col(n) / F.col(d)).otherwise(F.lit(0.0))

    old, new = per("n0", "d0"), per("n1", "d1")
    share_old, share_new = per("d0", "all_d0"), per("d1", "all_d1")
    all_old, all_new = per("all_n0", "all_d0"), per("all_n1", "all_d1")
    rate = F.when((F.col("d0") > 0) & (F.col("d1") > 0), (share_old + share_new) / 2 * (new - old)).otherwise(F.lit(0.0))
    mix = (per("n1", "all_d1") - per("n0", "all_d0") - rate - (all_old + all_new) / 2 * (share_new - share_old))
    return keys.join(overall, ["metric", "week"]).select(
        "metric", "week", *KEY, old.alias("old_rate"), new.alias("new_rate"), F.round(rate, 9).alias("rate_effect"),
        F.round(mix, 9).alias("mix_effect"), F.round(all_new - all_old, 9).alias("overall_change"))


def silent_campaigns(hourly: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Unbroken stretches of hours without impressions after a key had some.

    A stretch ends with the key's next hour that has impressions, or is still going on at
    the last complete hour.  ``missed_impressions`` is what the key would have had at the
    pace of the 72 hours before.
    """
    end = ts_lit(floor_hour(as_of))
    live = (hourly.where(F.col("hour") < end).groupBy(*KEY, utc_hour("hour").alias("hour"))
            .agg(F.sum("impressions").alias("impressions")).where("impressions > 0"))
    hours = Window.partitionBy(*KEY).orderBy(F.unix_micros("hour"))
    before = F.sum("impressions").over(hours.rangeBetween(-(BEFORE_HOURS - 1) * MICROS_PER_HOUR, 0))
    following = F.lead("hour").over(hours)
    silent = live.select(*KEY, plus_hours(F.col("hour"), 1).alias("silent_from"),
                         F.coalesce(following, end).alias("silent_until"), following.isNull().alias("ongoing"),
                         before.alias("impressions_before")).where("silent_from < silent_until")
    length = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (silent.withColumn("silent_hours", F.floor(length / MICROS_PER_HOUR))
            .select(*KEY, "silent_from", "silent_until", "ongoing", "silent_hours", "impressions_before",
                    (F.col("impressions_before") / BEFORE_HOURS * F.col("silent_hours")).alias("missed_impressions")))
