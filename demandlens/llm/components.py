"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.workspace import staged



def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is connected to) for every node of ``edges`` (a, b).

    Every round takes the smallest root among a node's neighbours and then the
    root of that root, so the number of rounds grows with the logarithm of the
    longest chain.  Each round is written, so a lost executor repeats little.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = staged(both, "edges")
    roots = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("next"))
        found = staged(lower.join(jump, "via").select("node", "old", F.least("via", "next").alias("root")), "roots")
        roots = found.select("node", "root")
        if found.filter("old <> root").isEmpty():
            return roots
