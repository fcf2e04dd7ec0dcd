"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockade.llm.jobs import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every round takes over the smallest name among a node's neighbours and then that name's own name, so that long
    chains shrink fast. It ends when no name changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        heard = (both.join(names.select(F.col("node").alias("b"), F.col("component").alias("offer")), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer")))
        closer = names.join(heard, "node").select("node", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        above = names.select(F.col("node").alias("component"), F.col("component").alias("up"))
        after = stored(closer.join(above, "component", "left").select("node", "old", F.least("component", F.coalesce("up", "component")).alias("component")))
        names = after.select("node", "component")
        if after.filter("old <> component").isEmpty():
            return names
