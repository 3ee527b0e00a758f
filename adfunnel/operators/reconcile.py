"""Consistency checks between the stored rollups and the events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.time import utc_date
from adfunnel.schemas import KEY

RECONCILED = ["impressions", "clicks", "signups", "activations", "cost"]
DRIFT_COMPARED = ["impressions", "clicks", "signups", "activations", "cost", "total_cost"]


def _strict_sum(c: str) -> Column:
    """Sum that is null when any summed value is null."""
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.sum(c))


def store_reconciliation(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored hourly rows summed per UTC day beside the stored daily row.

    ``matches`` is true only when all five pairs are present and equal.  One
    aggregation of the hourly table, then a full outer join on the daily key.
    """
    h = (hourly.groupBy(*KEY, utc_date("hour").alias("day"))
         .agg(*[_strict_sum(c).alias(f"hourly_{c}") for c in RECONCILED]))
    d = daily.select(*KEY, "day", *[F.col(c).alias(f"daily_{c}") for c in RECONCILED])
    joined = h.join(d, [*KEY, "day"], "full_outer")
    matches = F.lit(True)
    for c in RECONCILED:
        matches = matches & F.coalesce(F.col(f"hourly_{c}") == F.col(f"daily_{c}"), F.lit(False))
    cols = [x for c in RECONCILED for x in (f"hourly_{c}", f"daily_{c}")]
    return joined.select(*KEY, "day", *cols, matches.alias("matches"))


def _drift(stored: DataFrame, recomputed: DataFrame, key: list[str], shown: list[str]) -> DataFrame:
    """Keys whose stored values differ from a recomputation, or lack a side."""
    s = stored.select(*key, F.lit(True).alias("_s"),
                      *[F.col(c).alias(f"stored_{c}") for c in DRIFT_COMPARED])
    n = recomputed.select(*key, F.lit(True).alias("_n"),
                          *[F.col(c).alias(f"new_{c}") for c in DRIFT_COMPARED])
    joined = s.join(n, key, "full_outer")
    differs = F.lit(False)
    for c in DRIFT_COMPARED:
        differs = differs | ~F.col(f"stored_{c}").eqNullSafe(F.col(f"new_{c}"))
    status = (F.when(F.col("_s").isNull(), F.lit("missing_in_store"))
              .when(F.col("_n").isNull(), F.lit("not_recomputed"))
              .when(differs, F.lit("changed")))
    return (joined.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*key, "status", *[f"{side}_{c}" for c in shown for side in ("stored", "new")]))


def hourly_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored hours that differ from a recomputation, with impressions, clicks and cost."""
    return _drift(stored, recomputed, [*KEY, "hour"], ["impressions", "clicks", "cost"])


def daily_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored days that differ from a recomputation, with all compared values."""
    return _drift(stored, recomputed, [*KEY, "day"], DRIFT_COMPARED)
