"""Totals over parent-pointer trees that may hold cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir


def rolled_up(nodes: DataFrame, key: str, parent: str, measures: Sequence[str]) -> DataFrame:
    """Add ``total_<measure>``: each measure over a node and all nodes below it, each once.

    ``key`` is unique; a parent that is NULL or unknown makes a root. Every round
    passes the sums gathered so far to the ancestor that a pointer names, and
    doubles the pointer's reach, so a tree of depth d takes about log2(d) rounds
    of joins and no table of pairs. Pointers that stay open for more steps than
    there are nodes end on a cycle. All nodes of a cycle have the same below
    them, namely whatever leads to it, so they share one total.
    """
    checkpoint_dir(nodes.sparkSession)
    known = nodes.select(F.col(key).alias("_up"))
    state = nodes.join(known, F.col(parent) == F.col("_up"), "left").select(
        F.col(key).alias("_id"), "_up", F.col(key).alias("_least"), *(F.col(m).alias(f"_own_{m}") for m in measures), *(F.col(m).alias(f"total_{m}") for m in measures)).checkpoint()
    count, reach = state.count(), 1
    while reach < 2 * count and not state.where("_up is not null").isEmpty():
        below = state.where("_up is not null").groupBy(F.col("_up").alias("_at")).agg(*(F.sum(f"total_{m}").alias(f"_more_{m}") for m in measures))
        ahead = state.select(F.col("_id").alias("_via"), F.col("_up").alias("_next"), F.col("_least").alias("_least_ahead"))
        state = (state.join(ahead, F.col("_up") == F.col("_via"), "left").join(below, F.col("_id") == F.col("_at"), "left")
                 .select("_id", F.col("_next").alias("_up"), F.least("_least", "_least_ahead").alias("_least"), *(f"_own_{m}" for m in measures),
                         *((F.col(f"total_{m}") + F.coalesce(f"_more_{m}", F.lit(0))).alias(f"total_{m}") for m in measures)).checkpoint())
        reach *= 2
    # What is still open points at a node of its cycle, whose least id names the cycle.
    cycles = state.select(F.col("_id").alias("_node"), F.col("_least").alias("_cycle"))
    led = state.where("_up is not null").join(cycles, F.col("_up") == F.col("_node"))
    sums = led.groupBy("_cycle").agg(*(F.sum(f"_own_{m}").alias(f"_all_{m}") for m in measures))
    members = led.select("_node", "_cycle").distinct().join(sums, "_cycle").drop("_cycle")
    totals = state.join(members, F.col("_id") == F.col("_node"), "left").select(
        "_id", *(F.when(F.col("_node").isNotNull(), F.col(f"_all_{m}")).otherwise(F.col(f"total_{m}")).alias(f"total_{m}") for m in measures))
    return nodes.join(totals, F.col(key) == F.col("_id")).drop("_id")
