"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_history.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach.

    Returns node and component. Each pass points every node at the smallest node near
    it, first through larger and then through smaller neighbours, which halves the
    depth of the trees. Only minima are taken per node, never a list of its neighbours.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("near", "node"))
        low = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
        larger = (both.where("near > node").join(low, "node")
                  .select(F.col("near").alias("node"), F.col("low").alias("near")))
        down = larger.distinct()
        low = down.groupBy("node").agg(F.min("near").alias("low"))
        smaller = down.join(low, "node")
        links = stored(
            smaller.select(F.col("near").alias("node"), F.col("low").alias("near")).where("node > near")
            .union(smaller.select("node", F.col("low").alias("near"))).where("node > near").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("near").alias("component")).union(links.select("near", "near").distinct())
