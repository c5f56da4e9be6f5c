"""Payload parsing on hand-written response bodies (made up for the test),
including cut bodies, error objects and empty or missing tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import delivery, staff
from larder.sources import payloads, requests

D = dt.date(2024, 1, 5)
T0 = dt.datetime(2024, 1, 5, 10, 0)


def responses(spark, rows):
    schema = "response_id long, feed string, request_date date, date_from date, date_to date, param string, " \
             "fetched_at timestamp_ntz, status int, body string"
    return spark.createDataFrame(rows, schema)


def test_xml_records_good_bad_and_latest(spark):
    good = '<?xml version="1.0"?><r><rows><row><a>1</a><b/></row><row><b> x </b></row></rows></r>'
    rows = [(1, "f", D, None, None, None, T0, 200, good),
            (2, "f", D, None, None, None, T0 + dt.timedelta(hours=1), 500, good),
            (3, "f", D, None, None, None, T0 + dt.timedelta(hours=2), 200, "<r><rows><row><a>2</a>")]
    rec = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    out = payloads.feed_records(responses(spark, rows), "f", ["rows", "row"], rec)
    got = [(r.response_id, r.rec_pos, r.rec.a, r.rec.b) for r in out.orderBy("rec_pos").collect()]
    assert got == [(1, 0, "1", ""), (1, 1, None, " x ")]


def test_xml_map_records(spark):
    body = "<r><rows><row><date>1.2.2024</date><extra>7</extra><empty/></row></rows></r>"
    parsed = payloads.xml_map_records(responses(spark, [(1, "f", D, None, None, None, T0, 200, body)]), ["rows", "row"])
    rec = parsed.select(F.explode("records").alias("m")).first()["m"]
    assert rec == {"date": "1.2.2024", "extra": "7", "empty": ""}


def test_json_array_and_envelope(spark):
    rows = [(1, "accounts", D, None, None, None, T0, 200, '[{"id": "A", "x": 1}, {"id": null}]'),
            (2, "accounts", D, None, None, None, T0 + dt.timedelta(hours=1), 200, '{"error": "token expired"}'),
            (3, "price_categories", D, None, None, None, T0, 200, '{"other": []}'),
            (4, "accounts", D, None, None, None, T0 + dt.timedelta(hours=2), 200, '[{"id": "B"'),
            (5, "accounts", D, None, None, None, T0 + dt.timedelta(hours=3), 200, '[{"id": "C"}] trailing'),
            (6, "accounts", D, None, None, None, T0 + dt.timedelta(hours=4), 200, '"just text"')]
    df = responses(spark, rows)
    rec = T.StructType([T.StructField("id", T.StringType())])
    acc = payloads.latest_good(payloads.parse_json_array(payloads.of_feed(df, "accounts"), rec))
    assert [r.response_id for r in acc.collect()] == [1]
    env = payloads.parse_json_envelope(payloads.of_feed(df, "price_categories"), "response", rec)
    assert env.first()["good"] and env.first()["records"] is None
    reasons = {r.response_id: r.reason for r in payloads.payload_triage(df).collect()}
    assert reasons == {2: "wrong_shape", 4: "malformed", 5: "malformed", 6: "wrong_shape"}


def test_daily_requests_and_sweep(spark):
    plan = requests.daily_requests(spark, "f", "2024-01-30", "2024-02-02")
    assert [r.request_date.isoformat() for r in plan.orderBy("request_date").collect()] == [
        "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]
    assert requests.daily_requests(spark, "f", "2024-02-02", "2024-01-30").count() == 0
    swept = requests.sweep(plan, ["MAXIMUM", "AVERAGE"])
    assert swept.count() == 8


class FakeTransport:
    """Made-up transport for the test: fails one day, answers the rest."""

    def fetch(self, feed, request_date, date_from, date_to, param):
        if request_date.day == 31:
            raise ConnectionError("made-up outage")
        return 200, f"<r><d>{request_date.isoformat()}</d></r>"


def test_fetch_runs_on_executors_and_reports_failures(spark):
    plan = requests.daily_requests(spark, "f", "2024-01-30", "2024-02-01", partitions=3)
    got = requests.fetch(plan, FakeTransport()).orderBy("request_date").collect()
    assert [r.status for r in got] == [200, 599, 200]
    good = requests.fetch(plan, FakeTransport()).where("status = 200")
    failed = requests.failed_days(plan, good).collect()
    assert [r.request_date.day for r in failed] == [31]


def test_xml_needs_one_root(spark):
    bodies = ['<?xml version="1.0"?><r><a>1</a></r>\n', "<r/>", '<!-- note --><r x="1"/>', "<r><a/></r><junk/>",
              "<r><a>1</a></r> tail", "<r/><r/>", "", "<r><a>1</a>", "<r>1</r><r>2</r>", "<r>1</r ><!-- end -->", "<a/></all><all><b/>", "<a/></all>", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(payloads.xml_well_formed(F.col("body"))).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, True, False, False, False]


def test_records_hold_any_text(spark):
    body = """<r><role note="a > b"><id><![CDATA[x </role> & <!-- y -->]]></id></role><!-- <![CDATA[ --><role><id>007</id></role><!-- ]]> --><role note='/'><id>1 &lt; 2</id></role></r>"""
    rec = T.StructType([T.StructField("id", T.StringType())])
    out = payloads.feed_records(responses(spark, [(1, "f", D, None, None, None, T0, 200, body)]), "f", "role", rec)
    assert [r.rec.id for r in out.orderBy("rec_pos").collect()] == ["x </role> & <!-- y -->", "007", "1 < 2"]


def test_xml_records_at_any_depth(spark):
    body = ('<r><role kind="a"><id>1</id></role><!-- <role><id>0</id></role> --><group><roles><role ><id>2</id></role ></roles>'
            "<role/></group><roleName>x</roleName></r>")
    rec = T.StructType([T.StructField("id", T.StringType())])
    out = payloads.feed_records(responses(spark, [(1, "f", D, None, None, None, T0, 200, body)]), "f", "role", rec)
    assert [(r.rec_pos, r.rec and r.rec.id) for r in out.orderBy("rec_pos").collect()] == [(0, "1"), (1, "2"), (2, None)]


def test_each_xml_body_is_checked_and_read_once(spark):
    rec = T.StructType([T.StructField("id", T.StringType())])
    rows = responses(spark, [(1, "f", D, None, None, None, T0, 200, "<r/>")])
    plan = payloads.feed_records(rows, "f", "role", rec)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") == 2


def test_large_json_array_and_repeated_keys_are_well_formed(spark):
    record = F.lit('{"id": "made up for the test"}')
    large = spark.range(1).select(F.concat(F.lit("["), F.array_join(F.array_repeat(record, 700_000), ","), F.lit("]")).alias("body"))
    assert large.select(payloads.json_well_formed(F.col("body"))).first()[0]
    bodies = ['[{"a": 1, "a": 2}]', "[1][2]", "", None, "['a']", "[NaN]", '[1],"x":[2]', "1],[2", '{"a": [1, "]"]} ', "1,2"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(payloads.json_well_formed(F.col("body"))).collect()] == [True, False, False, False, False, False, False, False, True, False]


def test_refused_records_name_the_broken_rules(spark):
    # Made-up records for the test.
    roles = ("<roles><role><id>a</id><paymentPerHour>12x</paymentPerHour><steadySalary>y</steadySalary></role>"
             "<role><id>b</id><paymentPerHour>5</paymentPerHour></role><role><paymentPerHour>z</paymentPerHour></role></roles>")
    shifts = ("<list><schedule><id>s</id><nonPaidMinutes>30.5</nonPaidMinutes></schedule>"
              "<schedule><id>t</id><nonPaidMinutes>30</nonPaidMinutes></schedule><schedule><id>u</id></schedule></list>")
    loyalty = ("<r><rows><row><date>1.2.2024</date><newGuestCount>many</newGuestCount><regions><region><region>A</region></region>"
               "<region><region>B</region><orderCount>x</orderCount></region></regions></row></rows></r>")
    df = responses(spark, [(1, "employee_roles", D, None, None, None, T0, 200, roles),
                           (2, "employee_shifts", D, None, None, None, T0, 200, shifts),
                           (3, "delivery_loyalty", D, None, None, "AVERAGE", T0, 200, loyalty)])
    assert [(r.id, r.reasons) for r in staff.employee_role_rejects(df).collect()] == [("a", ["bad_paymentPerHour", "bad_steadySalary"])]
    assert [r.id for r in staff.employee_roles(df).collect()] == ["b"]
    assert [(r.id, r.reasons) for r in staff.employee_shift_rejects(df).collect()] == [("s", ["bad_nonPaidMinutes"])]
    assert sorted((r.id, r.nonPaidMinutes) for r in staff.employee_shifts(df).collect()) == [("t", 30), ("u", 0)]
    assert delivery.loyalty_rejects(df).count() == 2 and delivery.loyalty_rows(df).count() == 0
