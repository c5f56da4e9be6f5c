"""Cleaning expressions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt
import decimal
from functools import partial

from pyspark.sql import functions as F

from larder.functions import clean


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_number_policies(spark):
    values = [None, "", "abc", "1.5", "1,5", "NaN", "1d", " 2 "]
    assert [one(spark, clean.number, v) for v in values] == [None, None, None, 1.5, None, None, None, 2.0]
    assert [one(spark, clean.number_or_zero, v) for v in values[:4]] == [0.0, 0.0, 0.0, 1.5]
    assert [one(spark, clean.blank_as_zero, v) for v in values[:4]] == [0.0, 0.0, None, 1.5]
    assert [one(spark, clean.bad_number, v) for v in values[:4]] == [False, False, True, False]


def test_plain_decimal(spark):
    assert [one(spark, clean.plain_decimal, v) for v in [None, "", "-3.25", "1,5", "n/a", "1e3"]] == \
        [0.0, 0.0, -3.25, None, None, None]


def test_nullable_int_keeps_whole_part(spark):
    assert [one(spark, clean.nullable_int, v) for v in [None, "3.0", "3.9", "480.0", "x"]] == [None, 3, 3, 480, None]
    assert one(spark, clean.nullable_int, 17.9, "double") == 17


def test_flag_only_exact_true(spark):
    assert [one(spark, clean.flag, v) for v in ["true", "True", "1", None, "false"]] == [True, False, False, False,
                                                                                        False]


def test_strip(spark):
    strip_store = partial(clean.strip, missing="")
    strip_supplier = partial(clean.strip, missing=None)
    assert one(spark, strip_store, "\ta\n") == "a"
    assert one(spark, strip_store, "   ") == ""
    assert one(spark, strip_store, None) == ""
    assert one(spark, strip_supplier, None) is None
    assert one(spark, strip_supplier, "") is None
    assert one(spark, strip_supplier, "  ") == ""
    assert one(spark, strip_store, " Café ") == "Café"


def test_dotted_dates(spark):
    assert [one(spark, clean.dotted_date, v) for v in ["09.03.2024", "9.3.2024", "31.02.2024", "", None, "2024"]] == \
        [dt.date(2024, 3, 9), dt.date(2024, 3, 9), None, None, None, None]
    assert one(spark, clean.dotted_minute, "04.01.2024 00:30") == dt.datetime(2024, 1, 4, 0, 30)
    assert one(spark, clean.dotted_minute, "4.1.2024 23:30") == dt.datetime(2024, 1, 4, 23, 30)
    assert one(spark, clean.dotted_minute, "bad") is None
    assert one(spark, clean.dotted_minute, "04.01.2024 24:30") is None


def test_iso_times(spark):
    text = "2024-01-01T02:00:00+05:00"
    assert one(spark, clean.iso_local, text) == dt.datetime(2024, 1, 1, 2, 0)
    instant = one(spark, clean.iso_instant, text)
    assert instant.astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(2023, 12, 31, 21, 0)
    assert one(spark, clean.iso_offset_minutes, text) == 300
    assert one(spark, clean.iso_offset_minutes, "2024-01-01T02:00:00-03:30") == -210
    assert one(spark, clean.iso_local, "2024") is None
    assert one(spark, clean.iso_local, "garbage") is None


def test_bounded_time(spark):
    values = ["0001-01-01T00:00:00", "1752-12-31T00:00:00", "2024-01-01T00:00:00.123999", "", "garbage"]
    assert [one(spark, clean.bounded_time, v) for v in values] == [
        None, None, dt.datetime(2024, 1, 1, 0, 0, 0, 123000), None, None]


def test_date_prefix_and_lists(spark):
    assert one(spark, clean.date_prefix, "2024-01-01T00:00:00+05:00") == dt.date(2024, 1, 1)
    assert one(spark, clean.date_prefix, None) is None
    assert one(spark, clean.join_list, [], "array<string>") == ""
    assert one(spark, clean.join_list, ["A", "", "B"], "array<string>") == "A, B"
    assert one(spark, clean.join_list, None, "array<string>") == ""


def test_decimal_half_up(spark):
    f = partial(clean.decimal_half_up, precision=18, scale=2)
    assert one(spark, f, "2.675") == decimal.Decimal("2.68")
    assert one(spark, f, "-1.005") == decimal.Decimal("-1.01")
    assert one(spark, f, "n/a") is None


def test_end_of_day(spark):
    assert one(spark, clean.end_of_day, dt.date(2024, 2, 29), "date") == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_time_results_do_not_depend_on_session_zone(spark):
    text = "2024-01-01T00:00:00.123999"
    instant = "2024-03-10T23:30:00+05:00"
    before = (one(spark, clean.bounded_time, text), one(spark, lambda c: clean.utc_hour(clean.iso_instant(c)), instant))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = (one(spark, clean.bounded_time, text),
                 one(spark, lambda c: clean.utc_hour(clean.iso_instant(c)), instant))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert before[0] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_formats(spark):
    assert one(spark, clean.dotted, dt.date(2024, 3, 9), "date") == "09.03.2024"
    assert one(spark, partial(clean.default_text, value="x", blank=True), "") == "x"
    assert one(spark, partial(clean.default_text, value="x"), "") == ""
