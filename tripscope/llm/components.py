"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripscope.session import checkpoint_root


def _nearer(links: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the smallest id next to them: the larger ones of each node, or the node and its smaller ones."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    pointed = both.join(least, "a")
    if upward:
        return pointed.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return pointed.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` holds pairs of ids in columns ``a`` and ``b``; the result is (id, component) with
    one row per id that has a link to another id. Links are rewired in rounds until
    each id points at the smallest one of its component; the number of rounds
    grows with the logarithm of the longest path. Every round is checkpointed,
    so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
        links = _nearer(_nearer(links, upward=True), upward=False).checkpoint()
