"""Stock document turnover by account of the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.hierarchy import rolled_up
from larder.plans import lists, store_ops
from larder.plans.xmlfeeds import last_per_key
from larder.sources.landing import read_table

OWN = ("in", "out")


def account_turnover(responses: DataFrame, store_docs: DataFrame) -> DataFrame:
    """One row per account with the sums of its own stock document lines, by
    direction, and of all lines at or below it.

    Lines without a known account form one more row, whose id is NULL. Lines are
    totalled per account before they meet the accounts, so the tree is walked
    with one row per account."""
    accounts = last_per_key(lists.account_elements(responses).where(F.col("id").isNotNull()), "id").select("id", "accountParentId", "code", "name")
    incoming = F.col("incoming")
    lines = store_ops.lines_with(store_docs, "incoming", "secondaryAccount")
    own = lines.groupBy("secondaryAccount").agg(
        *(F.sum(F.when(way, F.col("sum")).otherwise(0.0)).alias(f"own_{name}") for name, way in zip(OWN, (incoming, ~incoming), strict=True)))
    booked = accounts.join(own, F.col("id") == F.col("secondaryAccount"), "left").fillna(0.0, [f"own_{x}" for x in OWN])
    totals = rolled_up(booked, "id", "accountParentId", [f"own_{x}" for x in OWN])
    sums = [f"own_{x}" for x in OWN] + [F.col(f"total_own_{x}").alias(f"total_{x}") for x in OWN]
    other = own.join(accounts, F.col("id") == F.col("secondaryAccount"), "left_anti").agg(F.count(F.lit(1)).alias("_n"), *(F.sum(f"own_{x}").alias(f"own_{x}") for x in OWN)).where("_n > 0")
    none = [F.lit(None).cast("string").alias(c) for c in ("account_id", "code", "name")]
    return totals.select(F.col("id").alias("account_id"), "code", "name", *sums).unionByName(
        other.select(*none, *(f"own_{x}" for x in OWN), *(F.col(f"own_{x}").alias(f"total_{x}") for x in OWN)))


def account_turnover_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stock document turnover per account, rolled up the chart of accounts."""
    return account_turnover(read_table(spark, root, "feed_responses"), read_table(spark, root, "store_docs"))


#: The same in plain SQL, given the accounts as a table (id, parent, code, name) and the cleaned lines.
ACCOUNT_TURNOVER_SQL = """
WITH RECURSIVE reach AS (
  SELECT id AS top, id AS node FROM accounts
  UNION
  SELECT r.top, a.id FROM reach r JOIN accounts a ON a.parent = r.node
), own AS (
  SELECT a.id, coalesce(sum(l.sum) FILTER (l.incoming), 0) AS own_in, coalesce(sum(l.sum) FILTER (NOT l.incoming), 0) AS own_out
  FROM accounts a LEFT JOIN lines l ON l.account = a.id GROUP BY a.id
)
SELECT a.id AS account_id, a.code, a.name, any_value(o.own_in) AS own_in, any_value(o.own_out) AS own_out,
       sum(b.own_in) AS total_in, sum(b.own_out) AS total_out
FROM accounts a JOIN own o ON o.id = a.id JOIN reach r ON r.top = a.id JOIN own b ON b.id = r.node
GROUP BY a.id, a.code, a.name
UNION ALL
SELECT NULL, NULL, NULL, i, o, i, o FROM (
  SELECT count(*) AS n, coalesce(sum(sum) FILTER (incoming), 0) AS i, coalesce(sum(sum) FILTER (NOT incoming), 0) AS o
  FROM lines WHERE account IS NULL OR account NOT IN (SELECT id FROM accounts)
) WHERE n > 0
"""
