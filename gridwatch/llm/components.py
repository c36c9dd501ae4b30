"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has the columns a and b.  Each step moves links towards smaller nodes: first every node's larger
    neighbours are tied to its smallest one, then its smaller ones.  Chains halve with each step, and the links end as
    one star per component.  Each step is written to the shared checkpoint folder; neighbours are reduced by partial
    minimums and joined back, so a node with very many links does not fill one task.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low")
    edges = materialize(edges.distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("_least"))
        least = least.select("node", F.least("node", "_least").alias("_least"))
        outward = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("_least").alias("low"))
        edges = outward.where("high != low").distinct()
        smallest = edges.groupBy("high").agg(F.min("low").alias("_least"))
        inward = edges.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", F.col("_least").alias("low")), F.struct(F.col("low").alias("high"), F.col("_least").alias("low")))).alias("_")
        )
        edges = materialize(inward.select("_.*").where("high != low").distinct(), "links")
        # The links are stars at last when a step leaves them unchanged.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
