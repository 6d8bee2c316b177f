"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the
    smallest node around it, then ties its smaller neighbours to their smallest. Both keep
    the components as they are and turn them into stars in a number of rounds that grows
    with the logarithm of their size. Each step sends a link once in either direction, and
    the minimum of a node is taken before the shuffle, so no task holds a whole component.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        own = least.select("a", F.col("root").alias("b"))
        rest = larger.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = staged(own.unionByName(rest).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
