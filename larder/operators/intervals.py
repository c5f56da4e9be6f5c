"""Arithmetic on time intervals that may overlap, by running sums over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _edges(intervals: DataFrame, key: str, start: str, end: str, counts: str, other: str) -> DataFrame:
    """One row where an interval opens and one where it closes."""
    edge = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step"))))
    return intervals.where(F.col(start) < F.col(end)).select(key, edge.alias("e")).select(key, "e.at", F.col("e.step").alias(counts), F.lit(0).alias(other))


def spans_within(inner: DataFrame, outer: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The time that at least one ``inner`` interval of a key covers, cut where its ``outer`` intervals open or close.

    Returns the key, ``start``, ``end`` and ``inside``, whether an outer interval
    covers the span. Time under several intervals counts once. Edges at one
    moment are summed before the shuffle, so repeated intervals cost no more
    than one; no interval is joined with another. Intervals that do not end
    after their start are ignored."""
    edges = _edges(inner, key, start, end, "inner", "outer").unionByName(_edges(outer, key, start, end, "outer", "inner"))
    moments = edges.groupBy(key, "at").agg(F.sum("inner").alias("inner"), F.sum("outer").alias("outer"))
    order = Window.partitionBy(key).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = moments.select(key, F.col("at").alias(start), F.lead("at").over(order).alias(end), F.sum("inner").over(so_far).alias("inner"), F.sum("outer").over(so_far).alias("outer"))
    return spans.where("inner > 0").select(key, start, end, (F.col("outer") > 0).alias("inside"))


def split_by_day(spans: DataFrame, start: str, end: str, day: str) -> DataFrame:
    """Cut spans at midnight: one row per calendar day that a span touches, named ``day``."""
    last = F.to_date(F.col(end) - F.make_dt_interval(secs=F.lit(0.000001)))
    days = spans.withColumn(day, F.explode(F.sequence(F.to_date(start), last)))
    midnight = lambda shift: F.date_add(day, shift).cast("timestamp_ntz")
    return days.withColumns({start: F.greatest(start, midnight(0)), end: F.least(end, midnight(1))})
