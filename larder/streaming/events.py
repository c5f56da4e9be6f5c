"""Incremental terminal-event ingestion with Structured Streaming.

The revision feed is read as a file stream. Each micro-batch is merged with
``foreachBatch`` into two tables partitioned by the event's UTC day, of which
only the days in the batch are read. An event keeps its first record, that of
the least revision and then position, in whatever order responses arrive: a
replay adds nothing, and an earlier record replaces a later one. Attributes
are merged in a separate step and carry the record they came from, so a crash
between the two writes heals when the batch is run again. The stream's
checkpoint records which files were processed, so a restart resumes where it
stopped. The greatest revision loaded is kept as the cursor from which the next
response is requested.

``hourly_counts`` keeps distinct event counts per type and UTC hour. Late
events are included: every batch recomputes the counts of the hours it
touched from the table of seen events (partitioned by UTC day, read only
for the days the batch holds), so state lives in tables, not in executor
memory, and no watermark drops anything.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.clean import iso_instant, utc_day, utc_hour
from larder.operators import loads
from larder.operators.dedup import first
from larder.plans import events as event_plans
from larder.session import checkpoint_dir
from larder.sources.landing import LANDING_SCHEMAS


def event_stream(spark: SparkSession, root: str, from_revision: int | None = None) -> DataFrame:
    """The revision feed under ``root`` as a stream, optionally from a
    revision cursor onward."""
    s = (spark.readStream.schema(LANDING_SCHEMAS["pos_event_feed"])
         .parquet(f"{root.rstrip('/')}/pos_event_feed*"))
    if from_revision is not None:
        s = s.where(F.col("revision") >= F.lit(from_revision))
    return s


#: Version of the stream state layout, part of every state folder name, so a
#: layout change starts fresh state instead of reading an older layout.
STATE_LAYOUT = "v4"


def _state_dir(spark: SparkSession, name: str, root: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{STATE_LAYOUT}-{tag}"


EVENTS_TABLE = "pos_events"
ATTRIBUTES_TABLE = "pos_event_attributes"
CURSOR_TABLE = "pos_event_cursor"

#: What tells an event's records apart and orders them.
RECORD = ["revision", "position"]
EVENT_COLUMNS = ["event_id", "event_date", "event_offset_minutes", "event_type", "revision"]


def merge_events(batch: DataFrame, tables: str) -> None:
    """Merge the events of one micro-batch, then their attributes, and move the cursor."""
    spark = batch.sparkSession
    chosen = event_plans.first_events(batch).withColumn("event_day", utc_day(iso_instant("date"))).persist()
    ev = event_plans.event_columns(chosen, "position", "event_day")
    loads.insert_earliest(spark, ev, f"{tables}/{EVENTS_TABLE}", ev.schema, ["event_id"], RECORD, "event_day")
    attrs = event_plans.attributes_of(chosen, *RECORD, "event_day")
    loads.insert_earliest(spark, attrs, f"{tables}/{ATTRIBUTES_TABLE}", attrs.schema, ["event_id"], RECORD, "event_day")
    greatest = chosen.agg(F.max("revision")).first()[0]
    if greatest is not None and greatest > (loaded_revision(spark, tables) or greatest - 1):
        loads.recreate(spark.createDataFrame([(greatest,)], "revision long"), f"{tables}/{CURSOR_TABLE}")
    chosen.unpersist()


def loaded_revision(spark: SparkSession, tables: str) -> int | None:
    """The greatest revision loaded so far, from which the next response is requested; None before the first."""
    return loads.read_staged(spark, f"{tables}/{CURSOR_TABLE}", T.StructType().add("revision", "long")).agg(F.max("revision")).first()[0]


def stored_events(spark: SparkSession, tables: str) -> DataFrame:
    """The ingested events, one row each. Records of one event whose dates differ lie in several days; the first counts."""
    return first(spark.read.parquet(f"{tables}/{EVENTS_TABLE}"), ["event_id"], RECORD)


def stored_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """The attributes of the record that each ingested event keeps."""
    kept = stored_events(spark, tables).select("event_id", *RECORD)
    return spark.read.parquet(f"{tables}/{ATTRIBUTES_TABLE}").join(kept, ["event_id", *RECORD], "left_semi").drop(*RECORD, "event_day")


def ingest(stream: DataFrame, tables: str, checkpoint: str) -> None:
    """Merge whatever an event stream holds that was not yet merged, then stop."""
    q = (stream.writeStream.foreachBatch(lambda df, _epoch: merge_events(df, tables))
         .option("checkpointLocation", f"{checkpoint}/events")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_events(spark: SparkSession, root: str, tables: str, checkpoint: str,
                  from_revision: int | None = None) -> None:
    """Process every landed response not yet seen, then stop."""
    ingest(event_stream(spark, root, from_revision), tables, checkpoint)


def stream_revision_events(spark: SparkSession, root: str, from_revision: int | None = None) -> DataFrame:
    """Run the incremental ingestion over the landed revision feed, optionally
    from a revision onward, and return the events table (one row per event)."""
    state = _state_dir(spark, "revision_events" if from_revision is None else f"revision_events-{from_revision}", root)
    ingest_events(spark, root, f"{state}/tables", f"{state}/checkpoint", from_revision)
    return stored_events(spark, f"{state}/tables").select(*EVENT_COLUMNS)


def merge_hourly(batch: DataFrame, seen_path: str, counts_path: str) -> None:
    """Record unseen events with their type and UTC hour, then recompute the
    counts of the hours this batch touched."""
    spark = batch.sparkSession
    chosen = event_plans.first_events(batch)
    instant = iso_instant("date")
    seen = chosen.select("event_id", F.col("type").alias("event_type"), utc_hour(instant).alias("hour"),
                         utc_day(instant).alias("day")).where(F.col("hour").isNotNull())
    # A replayed event keeps its date, so it can only be stored under the
    # same UTC day: the check reads only the day partitions this batch holds.
    loads.insert_absent(spark, seen, seen_path, seen.schema, ["event_id"], ["event_id"], "day", key_in_partition=True)
    stored = loads.read_staged(spark, seen_path, seen.schema)
    touched = seen.select("day", "hour").distinct()
    fresh = (stored.join(touched, ["day", "hour"], "left_semi").groupBy("event_type", "hour")
             .agg(F.count(F.lit(1)).alias("events")))
    loads.upsert(spark, fresh, counts_path, fresh.schema, ["event_type", "hour"], ["event_type", "hour"])


def stream_event_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event counts per type and UTC hour, maintained by a stream
    over the revision feed (late events included)."""
    state = _state_dir(spark, "event_counts_hourly", root)
    seen_path, counts_path = f"{state}/tables/seen_events", f"{state}/tables/hourly_counts"
    q = (event_stream(spark, root).writeStream
         .foreachBatch(lambda df, _epoch: merge_hourly(df, seen_path, counts_path))
         .option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(counts_path).select(F.col("hour").alias("hour_start"), "event_type", "events")
