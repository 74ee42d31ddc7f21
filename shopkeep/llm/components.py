"""Connected components of a link table, entirely on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.sources.snapshots import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in `links` (a, b), the smallest id it can reach.

    Alternates two steps until the links stop changing: every node passes its smallest neighbour
    on to its larger neighbours, then to its smaller ones. Each turns long chains into stars
    around the smallest id and never adds links, so a few turns suffice. Links are checkpointed
    after each turn, so a lost executor costs one turn at most. So are the smallest neighbours, as
    Spark can split the many links of one node only in a join whose sides were both just shuffled.
    NULL ends and self-links count for nothing.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.distinct().checkpoint()
    before = _signature(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct().checkpoint()
        least = larger.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.union(least).distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _signature(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes, equal for equal sets."""
    hashed = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), hashed).first())
