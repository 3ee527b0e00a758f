"""Data-quality reports: constraint checks, duplicate deliveries, key variants,
clock skew, rejection counts and distinct users."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.time import seconds_between, utc_date
from adfunnel.schemas import KEY

# Characters stripped around campaign and channel values when comparing them
# (the Unicode white space set, as str.strip() removes it).
WHITE_SPACE = (r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")


def check_constraints(df: DataFrame, key: list[str], not_null: list[str],
                      duplicate_rule: str) -> DataFrame:
    """One (rule, violations) row per constraint, zeros included.

    ``duplicate_rule`` counts key values held by more than one row; each
    ``null_<c>`` rule counts rows where ``c`` is null.  One aggregation per key
    group (combined map-side) then one global sum: a single shuffle on the key.
    """
    per_key = df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null])
    totals = per_key.agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias(duplicate_rule),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}")
          for c in not_null])
    rules = [duplicate_rule, *[f"null_{c}" for c in not_null]]
    stacked = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"))
                        for r in rules])
    return totals.select(F.inline(stacked))


def duplicate_deliveries(delivered: DataFrame) -> DataFrame:
    """event_ids delivered more than once, and whether their payloads disagree.

    Payloads compare exactly (null cost as 0, two nulls equal).  Disagreement is
    ``min(payload) <=> max(payload)`` over the struct ordering, which needs no
    distinct-count expansion.
    """
    payload = F.struct("ts", "event_type", "user_id", "campaign_id", "channel",
                       F.coalesce(F.col("cost"), F.lit(0).cast("decimal(18,6)")).alias("cost"))
    return (delivered.groupBy("event_id")
            .agg(F.count("*").alias("deliveries"),
                 F.count_distinct("delivery_id").alias("distinct_delivery_ids"),
                 F.min(F.struct("delivery_id", "received_at")).alias("_first"),
                 F.max("received_at").alias("last_received_at"),
                 F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
            .filter(F.col("deliveries") > 1)
            .select("event_id", "deliveries", "distinct_delivery_ids",
                    F.col("_first.delivery_id").alias("first_delivery_id"),
                    F.col("_first.received_at").alias("first_received_at"),
                    "last_received_at",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def normal_form(c: str):
    """A value with surrounding white space removed, then lower-cased."""
    stripped = F.regexp_replace(F.col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")
    return F.lower(stripped)


def key_variants(events: DataFrame, columns: tuple[str, ...] = ("campaign_id", "channel")
                 ) -> DataFrame:
    """Raw values whose normal form is shared with another distinct raw value."""
    parts = []
    for c in columns:
        counts = (events.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("events"))
                  .filter(F.col("value").isNotNull())
                  .withColumn("normal_form", normal_form("value"))
                  .withColumn("column_name", F.lit(c)))
        parts.append(counts)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    w = Window.partitionBy("column_name", "normal_form")
    return (df.withColumn("variants", F.count("*").over(w))
            .filter(F.col("variants") > 1)
            .select("column_name", "value", "normal_form", "events", "variants"))


def clock_skew(accepted_arrivals: DataFrame) -> DataFrame:
    """Accepted events whose claimed time is later than their kept delivery's arrival."""
    return (accepted_arrivals.filter(F.col("ts") > F.col("received_at"))
            .select("event_id", *KEY, "ts", "received_at",
                    seconds_between(F.col("ts"), F.col("received_at")).alias("skew_seconds")))


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected delivered rows per UTC arrival day and reason."""
    return (rejected.groupBy(utc_date("received_at").alias("received_day"), "reject_reason")
            .agg(F.count("*").alias("rejected"),
                 F.count_distinct("event_id").alias("distinct_event_ids")))


def distinct_users(events: DataFrame) -> DataFrame:
    """Accepted events and exact distinct users per key and UTC day."""
    return (events.groupBy(*KEY, utc_date("ts").alias("day"))
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")))


def approx_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Accepted events and HyperLogLog distinct users per key and UTC day.

    At a relative standard deviation of 1% (2^14 registers per group) the
    estimate is within 5% for large groups and exact to within a handful for
    small ones.  Registers are rows, and only those that a user has reached exist: a
    group of few users takes little memory, and one of many at most 2^14 rows.  They
    merge map-side, so a hot campaign costs no more than a cold one after that.
    """
    bits = math.ceil(2 * math.log2(1.106 / rsd))
    size = 1 << bits
    code = F.xxhash64("user_id")
    # The place of the first 1 among the other bits of the hash.
    rest = F.shiftleft(code, bits).bitwiseOR(F.lit(1 << (bits - 1)).cast("long"))
    rank = F.when(F.col("user_id").isNotNull(), F.lit(65) - F.length(F.bin(rest)))
    registers = (events.groupBy(*KEY, utc_date("ts").alias("day"), F.shiftrightunsigned(code, 64 - bits).alias("register"))
                 .agg(F.count("*").alias("events"), F.max(rank).alias("rank")))
    # Powers of two add up exactly, in any order.
    groups = registers.groupBy(*KEY, "day").agg(
        F.sum("events").alias("events"), F.count("rank").alias("used"),
        F.coalesce(F.sum(F.pow(F.lit(2.0), -F.col("rank"))), F.lit(0.0)).alias("sum"))
    free = F.lit(size) - F.col("used")
    by_free = F.lit(float(size)) * F.log(F.lit(float(size)) / F.greatest(free, F.lit(1)))
    by_rank = F.lit(0.7213 / (1 + 1.079 / size) * size * size) / (F.col("sum") + free)
    # Free registers tell small numbers better, and by ranks these come out too high.
    users = F.when((free > 0) & (by_free <= 3 * size), by_free).otherwise(by_rank)
    return groups.select(*KEY, "day", "events", F.round(users).cast("long").alias("approx_users"))
