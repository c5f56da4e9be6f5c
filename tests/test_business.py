"""Reports over several feeds, and runs that fetch their own responses, on small made-up input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import business
from larder.sources.landing import LANDING_SCHEMAS, read_table

DAY = dt.date(2024, 3, 10)
RESPONSES = LANDING_SCHEMAS["feed_responses"]


def _response(id, feed, body, day=DAY, status=200):
    return (id, feed, day, None, None, None, dt.datetime(2024, 3, id), status, body)


def _staff(*people):
    return "<employees>" + "".join(f"<employee><id>{i}</id><name>{n}</name></employee>" for i, n in people) + "</employees>"


def test_employee_states_follow_the_lists(spark):
    lists = [_staff(("A", "Ann"), ("b", "Bo")), _staff(("a", "Ann")), "<employees><cut", _staff(("a", "Anna"), ("b", "Bo"))]
    found = business.employee_states(spark.createDataFrame([_response(k + 1, "employees", x) for k, x in enumerate(lists)], RESPONSES))
    at = lambda k: dt.datetime(2024, 3, k)
    assert sorted((r["id"], r["first_response"], r["name"], r["valid_from"], r["valid_to"]) for r in found.collect()) == [
        ("a", 1, "Ann", at(1), at(4)), ("a", 4, "Anna", at(4), None), ("b", 1, "Bo", at(1), at(2)), ("b", 4, "Bo", at(4), None)]


def test_staff_are_counted_in_the_half_hours_they_touch(spark):
    slot = lambda t, n: f"<row><halfHourDate>10.03.2024 {t}</halfHourDate><metrics><metric><deliveryType>X</deliveryType><orderCount>{n}</orderCount></metric></metrics></row>"
    responses = spark.createDataFrame([
        _response(1, "delivery_half_hour", f"<report><rows>{slot('11:30', 4)}{slot('12:00', 6)}{slot('23:45', 1)}</rows></report>"),
        _response(2, "employee_shifts", "<schedules><schedule><id>1</id><employeeId>e</employeeId><dateFrom>2024-03-09T20:00:00</dateFrom>"
                                        "<dateTo>2024-03-10T12:00:00</dateTo></schedule></schedules>")], RESPONSES)
    times = [("e", "2024-03-10T12:10:00", "9999-12-31T00:00:00"), ("e", "2024-03-10T12:20:00", "2024-03-10T12:25:00"),
             ("f", "2024-03-11T00:05:00", "2024-03-11T01:00:00"), (None, "2024-03-10T11:00:00", "2024-03-10T13:00:00")]
    feed = spark.createDataFrame([(k, str(k), *x) for k, x in enumerate(times)], "fetch_id long, id string, employeeId string, dateFrom string, dateTo string")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in LANDING_SCHEMAS["attendance_feed"] if f.name not in feed.columns}
    found = business.staffing(responses, feed.withColumns(columns)).orderBy("halfHourDate").collect()
    assert [tuple(r)[1:] for r in found] == [(4.0, 1, 0, None), (6.0, 0, 1, 6.0), (1.0, 0, 2, 0.5)]


def test_scorecard_adds_up(spark, sf0001):
    found = business.daily_business_scorecard(spark, sf0001).collect()
    assert len(found) == len({r["date"] for r in found})
    moves = {(r["fetch_id"], r["position"]): r["sum"] or 0 for r in read_table(spark, sf0001, "stock_moves").collect()
             if r["incoming"] is False and r["documentType"] != "INTERNAL_TRANSFER" and r["date"]}
    assert abs(sum(r["stock_cost"] or 0 for r in found) - sum(moves.values())) < 1e-3


class OneBadDay:
    """A made-up client that answers every feed but fails on one day."""

    def fetch(self, feed, request_date, date_from, date_to, param):
        if request_date == DAY:
            raise TimeoutError("no answer")
        return 200, f"<report><rows><row><date>{request_date:%d.%m.%Y}</date><orderCount>5</orderCount></row></rows></report>"
