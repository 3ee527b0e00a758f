"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.texts import staged


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each link the smallest node that its node ``at`` is linked to.

    The smallest ones are written first, so both sides of the join are plain tables.  Spark
    can then split the links of a hub over several tasks as it joins them.
    """
    return links.join(staged(links.groupBy("at").agg(F.min("next").alias("least")), "least"), "at")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one."""
    both = edges.union(edges.select("low", "node")).toDF("at", "next")
    return (_with_least(both).where("next > at")
            .select(F.col("next").alias("node"), F.least("at", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    found = _with_least(edges.toDF("at", "next"))
    # A link to the smallest neighbour itself stays; the node of any other is linked below.
    node = F.when(F.col("next") > F.col("least"), F.col("next")).otherwise(F.col("at"))
    return found.select(node.alias("node"), F.col("least").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself left out.

    ``edges`` has two columns of one orderable type; direction, repeats, nulls and loops
    do not matter.  Returns ``node`` and ``component`` for every node that is not the
    smallest of its component.  Each round is written to shared storage; the number of
    rounds grows with the logarithm of the longest path.
    """
    a, b = (F.col(name) for name in edges.columns)
    edges = staged(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
                   "links")
    before = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("low", "component")
        before = now
