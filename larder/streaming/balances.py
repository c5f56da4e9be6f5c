"""Continuous ingestion of landed stock balance records.

Balance records are read as a file stream and appended to the staged
balance table, partitioned by request day, once each: every micro-batch
drops records already stored (matched on ``(fetch_id, position)`` within the
batch's own day partitions only, so the check prunes to the days it needs)
and repeated landings inside the batch. The stream checkpoint makes a
restart resume where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clean import uuid_key
from larder.operators import loads
from larder.session import checkpoint_dir
from larder.sources.landing import LANDING_SCHEMAS
from larder.streaming.events import STATE_LAYOUT

COLUMNS = ["productId", "storeId", "amount", "sum", "timestamp"]


def balance_stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed balance records under ``root`` as a file stream."""
    return (spark.readStream.schema(LANDING_SCHEMAS["balance_feed"])
            .parquet(f"{root.rstrip('/')}/balance_feed*"))


def merge_balances(batch: DataFrame, table: str) -> None:
    """Append the unseen records of one micro-batch to the staged balance table."""
    spark = batch.sparkSession
    recs = (batch.select("fetch_id", "position", uuid_key("product").alias("productId"),
                         uuid_key("store").alias("storeId"), "amount", "sum", F.col("request_date").alias("timestamp"))
            .distinct())
    schema = recs.schema
    loads.ensure_table(spark, table, schema, "timestamp")
    days = loads.partition_values(batch.select(F.col("request_date").alias("timestamp")), "timestamp")
    stored = loads.read_staged(spark, table, schema).where(loads.in_partitions("timestamp", days)).select("fetch_id", "position")
    new = recs.join(stored, ["fetch_id", "position"], "left_anti")
    new.write.mode("append").partitionBy("timestamp").parquet(table)


def ingest_balances(spark: SparkSession, root: str, table: str, checkpoint: str) -> None:
    """Ingest every landed balance record not yet ingested, then stop."""
    q = (balance_stream(spark, root).writeStream
         .foreachBatch(lambda df, _epoch: merge_balances(df, table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_balance_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed balance record not yet ingested and return the
    staged balance table."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    state = f"{checkpoint_dir(spark).rstrip('/')}/streams/balance_ingest-{STATE_LAYOUT}-{tag}"
    ingest_balances(spark, root, f"{state}/stock_balances", f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/stock_balances").select(*COLUMNS)
