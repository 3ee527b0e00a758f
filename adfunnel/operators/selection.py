"""Exact medians of very large groups, found without sorting or collecting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A value's leading bits are settled first, then ever smaller parts of it: buckets of
# 2^32, 2^16 and 1.  So a group has at most 65,536 buckets in each step after the first,
# and in the first one bucket for every 2^32 of its values' range.
SHIFTS = (62, 32, 16, 0)


def exact_medians(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """The exact median of a non-negative long column per group, as a double.

    An even number of values gives the mean of the middle two; nulls are left out, and a
    group without values has no row.  Equal values of a group are first counted into one
    row.  Each step then counts the values per bucket, finds the buckets that hold the two
    middle ranks by running sums, and goes on within these buckets alone.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_value")).agg(
        F.count("*").alias("_n"))
    total = F.sum("_n")
    wanted = (counted.groupBy(*by).agg(F.array(F.floor((total + 1) / 2), F.floor(total / 2) + 1).alias("_ranks"))
              .select(*by, F.posexplode("_ranks").alias("_which", "_rank"), F.lit(0).cast("long").alias("_part")))
    for outer, inner in zip(SHIFTS, SHIFTS[1:]):
        held = counted.withColumn("_part", F.shiftright("_value", outer))
        buckets = (held.join(wanted, [*by, "_part"])
                   .groupBy(*by, "_which", "_rank", F.shiftright("_value", inner).alias("_bucket"))
                   .agg(F.sum("_n").alias("_n")))
        up_to = F.sum("_n").over(Window.partitionBy(*by, "_which").orderBy("_bucket"))
        wanted = (buckets.withColumn("_up_to", up_to)
                  .where((F.col("_rank") <= F.col("_up_to")) & (F.col("_rank") > F.col("_up_to") - F.col("_n")))
                  .select(*by, "_which", (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"),
                          F.col("_bucket").alias("_part")))
    return wanted.groupBy(*by).agg(F.avg(F.col("_part").cast("double")).alias("median"))
