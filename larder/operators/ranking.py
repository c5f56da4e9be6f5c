"""Positions in one order over a whole table, without a window that gathers all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

#: ``monotonically_increasing_id`` keeps the row's place in the low bits and the partition above them.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 by ``order``, in the added column ``name``.

    Rows are dealt to partitions by ranges of the order and sorted there. A
    row's number is its place in the partition plus the rows of the partitions
    before it; only one count for each partition reaches the driver. Rows that
    are equal in ``order`` get consecutive numbers in any order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", _PLACE_BITS)
    before, offsets = 0, []
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], before))
        before += row["count"]
    starts = F.broadcast(spark.createDataFrame(offsets, "_part long, _before long"))
    place = F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (placed.join(starts, part == F.col("_part")).withColumn(name, F.col("_before") + place + 1)
            .drop("_place", "_part", "_before"))


def dense_ranked(df: DataFrame, column: str, name: str) -> DataFrame:
    """Rank rows by ``column``, least first: equal values share a rank and no rank is left out. Null has none."""
    values = df.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    ranks = numbered(values, [F.col("_value")], name)
    return df.join(ranks, F.col(column) == F.col("_value"), "left").drop("_value")
