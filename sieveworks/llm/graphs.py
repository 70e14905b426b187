"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieveworks.session import stage


def _stars(links: DataFrame) -> DataFrame:
    """One turn of large-star and small-star (Kiveris et al. 2014) on links with ``a > b``.

    First every node's larger neighbours move to its smallest one, then its
    smaller neighbours do.  Components stay as they are and get flatter.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.filter("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
    return small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach, as ``node, least``.

    ``links`` has integer columns ``a`` and ``b`` in any order, repeats
    allowed.  Nodes that are the smallest of their component are left out.
    Every turn is written once; the number of turns grows with the logarithm
    of the longest chain.
    """
    now = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(),
                "components")
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if seen == mark or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("least"))
        mark, now = seen, stage(_stars(now), "components")
