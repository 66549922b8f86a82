"""Connected components of a link table, as alternating star joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import spread_lookup, stored


def _star(pairs: DataFrame) -> DataFrame:
    """Links every ``v`` of a node ``u`` to the smallest node around ``u`` (``u`` itself included)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = spread_lookup(pairs, least, "u", "v")
    return joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("low").alias("v")),
                                           F.struct("u", F.col("low").alias("v")))).alias("e")).select("e.*")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node in a link (u, v).

    Large-star steps tie a node's larger neighbours to its smallest one, small-star steps its smaller
    neighbours; both keep components whole, and the links end as one star per component after a number of
    steps that grows with the logarithm of the longest path. Links and labels stay distributed.
    """
    links = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (spread_lookup(both, least, "u", "v").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u <> v").distinct())
        links = stored(_star(large).filter("u <> v").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = tuple(now)
