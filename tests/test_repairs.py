"""Failed requests sent again, against a plain loop over the landed answers."""

from __future__ import annotations

import datetime as dt

from larder.plans import repairs
from larder.sources import requests
from larder.sources.landing import LANDING_SCHEMAS


class SecondTry:
    """A made-up client that answers every request."""

    def fetch(self, feed, request_date, date_from, date_to, param):
        return 200, "<report/>"


def test_a_client_answers_the_failed_requests_only(spark, tmp_path):
    at = dt.datetime(2024, 1, 9)
    rows = [(k, "delivery_couriers", dt.date(2024, 1, k), None, None, None, at, 200 if k % 2 else 500, "<report/>") for k in range(1, 7)]
    spark.createDataFrame(rows, LANDING_SCHEMAS["feed_responses"]).write.parquet(f"{tmp_path}/feed_responses.parquet")
    found = repairs.repair_failed_days(spark, str(tmp_path), lambda plan: requests.fetch(plan, SecondTry()), str(tmp_path)).collect()
    assert sorted((r["request_date"].day, r["attempts"], r["recovered"], r["status"]) for r in found) == [(k, 2, True, 200) for k in (2, 4, 6)]
