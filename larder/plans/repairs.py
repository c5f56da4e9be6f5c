"""Sends failed feed requests again and loads the days that then come in."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import loads
from larder.operators.dedup import latest
from larder.plans import runs
from larder.sources import payloads
from larder.sources.landing import LANDING_SCHEMAS, Landing, read_table

REQUEST = ["feed", "request_date", "param"]
ORDER = ["fetched_at", "response_id"]


def _same(left: str, right: str) -> Column:
    return (F.col(f"{left}.feed") == F.col(f"{right}.feed")) & F.col(f"{left}.request_date").eqNullSafe(F.col(f"{right}.request_date")) & F.col(f"{left}.param").eqNullSafe(F.col(f"{right}.param"))


def numbered_answers(responses: DataFrame) -> DataFrame:
    """Landed answers with ``attempt``: 1 for the first one of a request, then in the order they came."""
    return responses.withColumn("attempt", F.row_number().over(Window.partitionBy(*REQUEST).orderBy(*ORDER)))


def replay_next(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A transport that gives each request the landed answer of its ``attempt``, or none where there is no such answer."""
    answers = numbered_answers(responses)

    def answer(plan: DataFrame) -> DataFrame:
        met = plan.alias("p").join(answers.alias("a"), _same("p", "a") & (F.col("p.attempt") == F.col("a.attempt")))
        return met.select("p.attempt", *(f"a.{c}" for c in responses.columns))

    return answer


def send_again(landed: DataFrame, transport: Callable[[DataFrame], DataFrame], path: str, most: int) -> DataFrame:
    """Send requests whose first answer is bad again, until an answer is good, none comes or ``most`` were taken.

    Every new answer is added to the table ``path``/answers. Returns one row per
    request: ``attempts``, ``recovered`` and the last ``status``."""
    spark, schema = landed.sparkSession, LANDING_SCHEMAS["feed_responses"]
    good = payloads.triage_reason(F.col("feed"), F.col("status"), F.col("body")).isNull()
    judged = lambda answers: payloads.computed_once(answers, "recovered", good).select(*REQUEST, "date_from", "date_to", "attempt", "status", "recovered")
    judged(numbered_answers(landed).where("attempt = 1")).where("not recovered").write.parquet(f"{path}/attempts/1")
    last_id = landed.agg(F.max("response_id")).first()[0] or 0
    rounds = [f"{path}/attempts/1"]
    for attempt in range(2, most + 1):
        failed = spark.read.parquet(rounds[-1]).where("not recovered")
        if failed.isEmpty():
            break
        plan = failed.select(*REQUEST, "date_from", "date_to", F.lit(attempt).alias("attempt"))
        # Later answers get greater ids, as in every landed table.
        new = loads.conform(transport(plan), schema).withColumn("response_id", F.lit(last_id + 1) + F.monotonically_increasing_id())
        new.write.parquet(f"{path}/answers/attempt={attempt}")
        new = spark.read.schema(schema).parquet(f"{path}/answers/attempt={attempt}")
        last_id = new.agg(F.max("response_id")).first()[0] or last_id
        rounds.append(f"{path}/attempts/{attempt}")
        judged(new.withColumn("attempt", F.lit(attempt))).write.parquet(rounds[-1])
    last = latest(spark.read.parquet(*rounds), REQUEST, ["attempt"])
    return last.select(*REQUEST, F.col("attempt").cast("long").alias("attempts"), "recovered", "status")


class RecoveredLanding(Landing):
    """Daily reports as newly answered, and full lists from all answers."""

    def __init__(self, landed: DataFrame, answers: str, root: str):
        super().__init__(landed.sparkSession, root)
        self.landed, self.answers = landed, answers

    def table(self, name: str) -> DataFrame:
        if name != "feed_responses":
            return super().table(name)
        new = loads.read_staged(self.spark, self.answers, LANDING_SCHEMAS[name])
        return self.landed.where(~F.col("feed").isin(*runs.DAILY_FEEDS)).unionByName(new)


def load_recovered(landing: Landing, recovered: DataFrame, base: str) -> None:
    """Load what was recovered into the staged tables. Rows of all other days stay as they are."""
    spark, feeds = landing.spark, {r[0] for r in recovered.select("feed").distinct().collect()}
    for table in (t for t in runs.STAGED if t.feed in feeds):
        batch, path = table.build(landing), f"{base}/{table.name}"
        if table.strategy == "replace_day":
            loads.ensure_table(spark, path, batch.schema, table.date_col)
            loads.replace_dates(batch, path, batch.schema, table.date_col)
        elif not batch.isEmpty():
            runs.write_table(spark, table, batch, path, None)


def repair_failed_days(spark: SparkSession, root: str, transport: Callable[[DataFrame], DataFrame] | None = None, warehouse: str | None = None, most: int = 10) -> DataFrame:
    """Send every failed feed request again, land the answers, load the recovered days and report each request.

    ``transport`` turns requests, each with its ``attempt``, into answers, as
    ``requests.fetch`` does with a client that holds its credentials. By default
    the first landed answer of a request counts as landed, and later ones are
    what the transport returns. At most ``most`` answers are taken for one
    request."""
    base, responses = runs.staged_root(spark, warehouse), read_table(spark, root, "feed_responses")
    landed = responses
    if transport is None:
        landed, transport = numbered_answers(responses).where("attempt = 1").drop("attempt"), replay_next(responses)
        most = max(most, numbered_answers(responses).agg(F.max("attempt")).first()[0] or 1)
    path = f"{base}/repairs/{uuid.uuid4().hex}"
    report = send_again(landed, transport, path, most)
    load_recovered(RecoveredLanding(landed, f"{path}/answers", root), report.where("recovered"), base)
    return report
