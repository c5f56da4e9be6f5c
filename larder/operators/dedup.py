"""Choosing one row per key by an explicit order.

``row_number`` over a window filtered to 1 is planned with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key: a key holding a large share of the rows is reduced before it
reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence, descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def pick_one(df: DataFrame, keys: Sequence, order: Sequence, latest: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the greatest ``order`` when ``latest``,
    else the least."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*_order(order, latest))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Last-wins: the row with the greatest ``order`` per key."""
    return pick_one(df, keys, order, latest=True)


def first(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """First-wins: the row with the least ``order`` per key."""
    return pick_one(df, keys, order, latest=False)
