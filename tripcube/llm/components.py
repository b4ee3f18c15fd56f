"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcube.session import stored


def components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, component) for every end of the links (a, b), where component is
    the smallest node that links reach.

    Each pass gives a node the smallest label among its neighbours' and then
    that label's own label, so distances to the smallest node at least halve
    along settled stretches.  Labels are written out after each pass, which
    keeps plans short and survives lost executors."""
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
                  .where(F.col("a") != F.col("b")).distinct(), purpose)
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), purpose)
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearest")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = stored(lower.join(jump, "via", "left").select(
            "node", F.least("via", "beyond").alias("component"), "before"), purpose)
        labels = after.select("node", "component")
        if after.where(F.col("component") != F.col("before")).isEmpty():
            return labels
