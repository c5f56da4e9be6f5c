"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(links: DataFrame) -> DataFrame:
    """Link the neighbours of each node that ``a`` lists to the least of them (or the node itself)."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    return links.join(least, F.col("a") == F.col("node"))


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the least node it is connected to, for every linked node.

    ``links`` has two columns of one type. Large-star and small-star rounds
    replace each node's links by links to the least node around it, until every
    component is a star; that takes a number of rounds that grows with the
    logarithm of the nodes. Links to self and repeated links do no harm; an
    empty graph has no components.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        large = _to_least(_both_ways(links)).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        around = _to_least(large)
        small = around.select(F.col("b").alias("a"), F.col("low").alias("b")).union(around.select("a", F.col("low").alias("b")))
        links = small.filter("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
