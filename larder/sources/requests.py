"""Request plans: which responses a load needs, fetched in parallel.

A request is a row ``(feed, request_date, date_from, date_to, param)``.
Plans are DataFrames, so a backfill over years is one ``sequence`` explode
rather than a driver loop, and the partition count of the plan caps how many
requests run at once.

Two ways to answer a plan:

* ``fetch`` runs an injected transport on executors with ``mapInPandas``
  (one Arrow batch of requests at a time) and yields landing rows; the
  transport is any picklable object with ``fetch(feed, request_date,
  date_from, date_to, param) -> (status, body)``.
* ``replay`` answers the plan from responses already landed, with a join.

``land`` stores every answer, failed ones included, before anything parses it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import loads
from larder.operators.dedup import first
from larder.sources.landing import LANDING_SCHEMAS

REQUEST_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("request_date", T.DateType()),
    T.StructField("date_from", T.DateType()), T.StructField("date_to", T.DateType()),
    T.StructField("param", T.StringType())])

ANSWER_FIELDS = [T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
                 T.StructField("body", T.StringType())]


def daily_requests(spark: SparkSession, feed: str, start, end, window_days: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """One request per calendar day from ``start`` to ``end`` inclusive, each
    asking for [day, day + window_days). No rows when start is after end."""
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    days = bounds.select(F.explode(F.when(F.col("s") <= F.col("e"), F.sequence("s", "e"))
                                   .otherwise(F.array().cast("array<date>"))).alias("request_date"))
    plan = days.select(F.lit(feed).alias("feed"), "request_date", F.col("request_date").alias("date_from"),
                       F.date_add("request_date", window_days).alias("date_to"),
                       F.lit(None).cast("string").alias("param"))
    return plan.repartition(partitions) if partitions else plan


def range_request(spark: SparkSession, feed: str, start, end, request_date=None) -> DataFrame:
    """One request for the whole window [start, end)."""
    return spark.range(1).select(
        F.lit(feed).alias("feed"), F.lit(request_date or end).cast("date").alias("request_date"),
        F.lit(start).cast("date").alias("date_from"), F.lit(end).cast("date").alias("date_to"),
        F.lit(None).cast("string").alias("param"))


def sweep(requests: DataFrame, values: Sequence[str]) -> DataFrame:
    """Repeat every request once per parameter value."""
    return requests.withColumn("param", F.explode(F.array(*[F.lit(v) for v in values])))


def ask(transport, feed, request_date, date_from, date_to, param) -> tuple:
    """One answer of ``transport``: when it came, its status (599 for a transport error) and its body."""
    try:
        status, body = transport.fetch(feed, request_date, date_from, date_to, param)
    except Exception as exc:  # the request failed; record it and go on
        status, body = 599, f"{type(exc).__name__}: {exc}"
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status), body or ""


def fetch(requests: DataFrame, transport) -> DataFrame:
    """Run ``transport`` on executors for every request; a failure becomes a
    response row with its status (or 599 for a transport error) so one bad
    request never stops the others. Further columns of the plan are kept."""
    schema = T.StructType([*requests.schema.fields, *ANSWER_FIELDS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.itertuples(index=False):
                answer = ask(transport, req.feed, req.request_date, req.date_from, req.date_to, req.param)
                out.append({**req._asdict(), **dict(zip(("fetched_at", "status", "body"), answer, strict=True))})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return requests.mapInPandas(run, schema)


def replay(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A transport that gives each request the earliest landed answer for its
    feed, day and parameter, or status 404 with an empty body."""
    key = ["feed", "request_date", "param"]
    landed = first(responses, key, ["fetched_at", "response_id"]).select(
        *(F.col(c).alias(f"landed_{c}") for c in key), F.col("status").alias("landed_status"), F.col("body").alias("landed_body"))

    def answer(requests: DataFrame) -> DataFrame:
        same = [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in key]
        return requests.join(landed, same, "left").select(
            *requests.columns, F.localtimestamp().alias("fetched_at"),
            F.coalesce("landed_status", F.lit(404)).alias("status"), F.coalesce("landed_body", F.lit("")).alias("body"))

    return answer


def land(requests: DataFrame, transport: Callable[[DataFrame], DataFrame], path: str, at_once: int = 32) -> DataFrame:
    """Send every request, add the answers to the table at ``path`` and return them.

    ``transport`` turns requests into answers: ``replay(responses)``, or
    ``lambda plan: fetch(plan, client)`` for a client called on executors,
    ``at_once`` requests at a time. Earlier answers stay; later ones get
    greater ids. One run at a time may write to a table."""
    spark, schema = requests.sparkSession, LANDING_SCHEMAS["feed_responses"]
    last = loads.read_staged(spark, path, schema).agg(F.max("response_id")).first()[0] or 0
    number = F.row_number().over(Window.orderBy("request_date", "feed", "param")) + F.lit(last)
    numbered = requests.withColumn("response_id", number.cast("long")).repartition(at_once)
    loads.conform(transport(numbered), schema).write.mode("append").parquet(path)
    return loads.read_staged(spark, path, schema).where(F.col("response_id") > last)


def failed_days(requests: DataFrame, good: DataFrame) -> DataFrame:
    """Planned (feed, day, param) with no good response, for retry."""
    got = good.select("feed", "request_date", "param").distinct()
    cond = ((requests["feed"] == got["feed"]) & (requests["request_date"] == got["request_date"])
            & requests["param"].eqNullSafe(got["param"]))
    return requests.join(got, cond, "left_anti")
