"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (a, b).

    Each step gives a node the smallest component among its neighbours and then
    that component's own component, so the number of steps grows with the
    logarithm of a chain's length.  Only rows of two numbers move.  Links may
    repeat; no links give no rows.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.distinct(), "links")
    found = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(found, both.b == found.node).groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        closer = found.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        jump = found.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = saved(closer.join(jump, "via").select("node", F.least("via", "beyond").alias("component"), "before"),
                      "components")
        if after.where("component != before").isEmpty():
            return after.select("node", "component")
        found = after.select("node", "component")
