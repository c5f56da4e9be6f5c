"""Laws between daily loads and backfills, on real writes: replaying the
daily loads in order gives the backfilled table."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators import loads
from larder.plans import delivery, staff
from larder.sources.landing import read_table


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_daily_upserts_replayed_equal_backfill(spark, sf001, scratch_dir):
    responses = read_table(spark, sf001, "feed_responses")
    feed = responses.where(F.col("feed") == "delivery_consolidated")
    order = [r.response_id for r in feed.orderBy("fetched_at", "response_id").select("response_id").collect()]
    expected = delivery.delivery_daily(responses)
    path = f"{scratch_dir}/delivery_daily"
    for rid in order:
        batch = delivery.delivery_daily(responses.where(F.col("response_id") == rid))
        loads.upsert(spark, batch, path, expected.schema, ["date"], ["date"])
    assert _sorted(loads.read_staged(spark, path, expected.schema)) == _sorted(expected)


def test_attendance_inserts_replayed_equal_backfill(spark, sf0001, scratch_dir):
    feed = read_table(spark, sf0001, "attendance_feed")
    expected = staff.attendances(feed)
    path = f"{scratch_dir}/attendances"
    fetches = [r.fetch_id for r in feed.groupBy("fetch_id").agg(F.min("landed_at").alias("t"))
               .orderBy("t", "fetch_id").collect()]
    for fid in fetches:
        batch = staff.attendances(feed.where(F.col("fetch_id") == fid))
        loads.insert_absent(spark, batch, path, expected.schema, ["id"], ["id"])
    assert _sorted(loads.read_staged(spark, path, expected.schema)) == _sorted(expected)
