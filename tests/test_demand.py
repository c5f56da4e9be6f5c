"""The order forecast: its error, what it may learn from, and the stored model."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.plans import demand
from larder.sources.landing import read_table

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders: busy evenings and weekends, of a named and an unnamed type."""
    rng = random.Random(1)
    expected = lambda at, kind: (8 if at.hour > 17 else 2) * (3 if at.weekday() > 4 else 1) * (2 if kind else 1)
    times = [START + dt.timedelta(days=d, minutes=30 * s) for d in range(40) for s in range(20, 46)]
    return spark.createDataFrame([(at, kind, float(max(0, round(rng.gauss(expected(at, kind), 1))))) for at in times for kind in ("COURIER", None)],
                                 "halfHourDate timestamp_ntz, deliveryType string, orders double")


def _error(rows, before) -> float:
    """The error of the forecast against that of each delivery type's mean."""
    seen = defaultdict(list)
    for r in before:
        seen[r["deliveryType"]].append(r["orders"])
    everything = sum(seen.values(), [])
    mean = lambda x: sum(x) / len(x)
    return sum(abs(r["forecast"] - r["actual"]) for r in rows) / sum(abs(mean(seen.get(r["deliveryType"], everything)) - r["actual"]) for r in rows)


def _forecasts(model, rows):
    return demand.forecast(model, rows).select("halfHourDate", "deliveryType", F.col("orders").alias("actual"), F.col("forecasts")[0].alias("forecast")).collect()


def test_forecast_follows_the_week(spark, scratch_dir, orders):
    before, last = demand.split_days(orders)
    assert last.select(F.to_date("halfHourDate")).distinct().count() == 10
    model = demand.train(before, f"{scratch_dir}/model")
    found = _forecasts(model, last.unionByName(last.limit(1).withColumn("deliveryType", F.lit("NEW"))))
    assert _error(found, before.collect()) < 0.4 and all(r["forecast"] >= 0 for r in found)
    coming = demand.forecast_days(spark, f"{scratch_dir}/model", [dt.date(2024, 3, 2), dt.date(2024, 3, 4)]).collect()
    evening = {r["halfHourDate"]: r["forecast"] for r in coming if r["deliveryType"] == "COURIER"}
    assert len(coming) == 2 * 2 * 26 and evening[dt.datetime(2024, 3, 2, 19, 30)] > 2 * evening[dt.datetime(2024, 3, 4, 19, 30)]


def test_landed_reports(spark, scratch_dir, sf0001):
    found = demand.order_demand_forecast(spark, sf0001, f"{scratch_dir}/model").collect()
    before, last = demand.split_days(demand.orders_per_slot(read_table(spark, sf0001, "feed_responses")))
    assert len(found) == last.count() > 0 and all(r["forecast"] >= 0 for r in found)
    assert _error(found, before.collect()) <= 1.3


def test_one_day_gives_no_forecast(spark, scratch_dir, orders):
    before, last = demand.split_days(orders.where(F.col("halfHourDate") < START + dt.timedelta(days=1)))
    assert before.isEmpty() and not last.isEmpty()
    assert all(r["forecast"] is None for r in _forecasts(demand.train(before, f"{scratch_dir}/model"), last))
