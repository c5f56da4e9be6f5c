"""Global row numbers and ranks against plain sorting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.operators.ranking import dense_ranked, numbered

VALUES = [None if k % 17 == 0 else random.Random(k).randrange(60) for k in range(500)]


def test_rows_are_numbered_in_order(spark):
    rows = spark.createDataFrame(list(enumerate(VALUES)), "id long, value long").repartition(7)
    found = numbered(rows, [F.desc("value"), F.col("id")], "number").collect()
    want = sorted(enumerate(VALUES), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r["id"], r["value"]) for r in sorted(found, key=lambda r: r["number"])] == want
    assert sorted(r["number"] for r in found) == list(range(1, 501))


def test_equal_values_share_a_rank(spark):
    found = dense_ranked(spark.createDataFrame(list(enumerate(VALUES)), "id long, value long"), "value", "rank").collect()
    ranks = {v: k for k, v in enumerate(sorted({v for v in VALUES if v is not None}), 1)}
    assert len(found) == len(VALUES) and all(r["rank"] == ranks.get(r["value"]) for r in found)


def test_no_rows_give_no_numbers(spark):
    assert numbered(spark.createDataFrame([], "id long"), [F.col("id")], "number").count() == 0
