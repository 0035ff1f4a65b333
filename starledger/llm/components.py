"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.work import materialise


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each pair with ``low``, the smallest neighbour of its first node or that node itself."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round connects a node's larger neighbours, then its smaller ones, to its smallest
    neighbour, which ends in one star per component after about log(n) rounds. Every round is
    written to the shared work folder. Self links and nulls connect nothing and give no row.
    """
    pairs = materialise(links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = _lowest(pairs.union(pairs.select("b", "a")))
        upper = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = _lowest(upper).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("p")).select("p.*")
        pairs = materialise(lower.where("a > b").distinct(), "links")
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
