"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import stage


def connected_components(links: DataFrame, rounds: int = 100) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    Links are rewired to the smallest neighbour, from above and from below in
    turn, until each node points at the smallest of its component.  Groups are
    only ever reduced to a minimum, so a component of any size fits; the rounds
    grow with the logarithm of the longest path.  Raises an error if ``rounds``
    do not suffice.
    """
    spark = links.sparkSession
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "links")
    before = None
    for _ in range(rounds):
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(low.select("a", "low")).distinct()
        links = stage(down, spark, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components are not settled after {rounds} rounds")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
