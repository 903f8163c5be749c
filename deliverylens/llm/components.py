"""Connected components of a distributed link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.skew import spread_join

from .frames import stored


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to its smallest neighbour.

    ``both_ways`` is the large-star step: neighbours larger than the node, over
    links in both directions.  Otherwise the node's smaller neighbours are
    linked (small-star).  Minimums are aggregated before the shuffle and joined
    back by parts, so a node with very many links does not land in one task.
    """
    out = links.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if both_ways:
        out = out.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next")))
    least = out.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("root"))
    moved = spread_join(out, least, ["node"], "inner")
    if both_ways:
        return _pairs(moved.where("next > node").select(F.col("next").alias("a"), F.col("root").alias("b")))
    return _pairs(moved.select(F.col("next").alias("a"), F.col("root").alias("b"))
                  .unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, numbers) that is not itself the smallest it reaches.

    Each step's links are stored in the shared folder; only a count and a
    checksum reach Spark's driver, to see when nothing changes any more.
    """
    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    links = stored(_pairs(links), "links")
    seen = state(links)
    while seen[0]:
        links = stored(_star(_star(links, True), False), "links")
        if (now := state(links)) == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
