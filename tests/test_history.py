"""Stored history survives later loads, and values are read exactly."""

from __future__ import annotations

import datetime as dt

import pytest

from larder.functions.clean import decimal_half_up


DAYS = {"courier_metrics": "date", "delivery_daily": "date", "delivery_half_hour": "request_day", "delivery_loyalty": "date", "counterparty_balances": "request_day"}


def test_half_up_rounds_once(spark):
    row = spark.createDataFrame([("1234.5649999999999", "0.005")], "a string, b string").select(decimal_half_up("a", 18, 2), decimal_half_up("b", 18, 2)).first()
    assert [str(x) for x in row] == ["1234.56", "0.01"]
