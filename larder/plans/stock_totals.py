"""Stored daily stock totals per store, kept current by redoing only the days with newly landed records."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import loads
from larder.plans import stock
from larder.session import warehouse_dir
from larder.sources.landing import read_table

TOTALS = T.StructType().add("request_date", "date").add("store_name", "string").add("total_amount", "double").add("sum_x", "double")
COUNTED = T.StructType().add("landed_before", "timestamp_ntz")


def counted_before(spark: SparkSession, table: str):
    """All records landed before this moment are counted in the totals at ``table``; None if there are none yet."""
    return loads.read_staged(spark, f"{table}/counted", COUNTED).agg(F.max("landed_before")).first()[0]


def stored_totals(spark: SparkSession, table: str) -> DataFrame:
    """The stored totals per request day and store name."""
    return loads.read_staged(spark, f"{table}/totals", TOTALS)


def refresh_totals(spark: SparkSession, balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame, table: str) -> DataFrame:
    """Bring the totals at ``table`` up to date and return what changed.

    Records landed since the last refresh name the days to redo; only those
    days are read and replaced. Each of their stores gives a row with its old
    and new totals. The new moment is stored last, so a refresh that breaks off
    is simply run again."""
    since = counted_before(spark, table)
    new = balance_feed.where(F.col("landed_at") >= F.lit(since)) if since else balance_feed
    newest = new.agg(F.max("landed_at")).first()[0]
    days = loads.partition_values(new, "request_date")
    totals = stock.value_by_store_day(balance_feed.where(loads.in_partitions("request_date", days)), corporate_items, menu_products)
    old = stored_totals(spark, table).where(loads.in_partitions("request_date", days)).select(
        "request_date", "store_name", F.col("total_amount").alias("old_amount"), F.col("sum_x").alias("old_sum_x"))
    changes = f"{table}/changes/{uuid.uuid4().hex}"
    (totals.withColumnsRenamed({"total_amount": "new_amount", "sum_x": "new_sum_x"}).join(old, ["request_date", "store_name"], "left")
     .select("request_date", "store_name", "old_amount", "old_sum_x", "new_amount", "new_sum_x").write.parquet(changes))
    found = spark.read.parquet(changes)
    if newest:
        current = found.select("request_date", "store_name", F.col("new_amount").alias("total_amount"), F.col("new_sum_x").alias("sum_x"))
        loads.replace_dates(current, f"{table}/totals", TOTALS, "request_date")
        loads.recreate(spark.createDataFrame([(newest + dt.timedelta(microseconds=1),)], COUNTED), f"{table}/counted")
    return found


def refresh_changed_stock_days(spark: SparkSession, root: str, since: str = "2024-03-15 00:00:00", table: str | None = None) -> DataFrame:
    """The stock totals that records landed from ``since`` on have changed, by day and store.

    The totals over all earlier records are stored first, in a table of their
    own unless ``table`` names one."""
    table = table or f"{warehouse_dir(spark).rstrip('/')}/larder/stock_daily_totals-{uuid.uuid4().hex}"
    feed, items, products = (read_table(spark, root, t) for t in ("balance_feed", "corporate_items", "menu_products"))
    moment = dt.datetime.fromisoformat(str(since))
    if counted_before(spark, table) is None:
        refresh_totals(spark, feed.where(F.col("landed_at") < F.lit(moment)), items, products, table)
        loads.recreate(spark.createDataFrame([(moment,)], COUNTED), f"{table}/counted")
    return refresh_totals(spark, feed, items, products, table)
