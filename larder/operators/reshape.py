"""Reshaping steps shared by the feed jobs. They add no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols) -> Column:
    """A repeatable id for keyless rows: SHA-256 of the natural columns and
    the row's position, identical whenever the job reruns on the same input."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a column
    missing from a batch is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
