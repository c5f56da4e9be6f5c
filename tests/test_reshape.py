"""Reshaping steps on small made-up rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators import reshape


def test_union_and_surrogate_key(spark):
    a = spark.createDataFrame([("1", 1)], "k string, v int")
    b = spark.createDataFrame([("2",)], "k string")
    u = reshape.union_all([a, b, a]).orderBy("k").collect()
    assert [tuple(r) for r in u] == [("1", 1), ("1", 1), ("2", None)]
    rows = a.union(b.withColumn("v", F.lit(None).cast("int")))
    ids, again = ({r.id for r in rows.select(reshape.surrogate_key("k", "v").alias("id")).collect()} for _ in range(2))
    assert ids == again and len(ids) == 2
