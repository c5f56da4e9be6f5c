"""Refreshed stock totals and scheduled time outside availability, against full and minute-by-minute counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from larder.operators.intervals import spans_within, split_by_day
from larder.plans import staff, stock, stock_totals
from larder.sources.landing import read_table

START = dt.datetime(2024, 1, 1)


def test_spans_equal_a_count_of_minutes(spark):
    rng = random.Random(2)
    # Made-up intervals of three employees; some overlap, repeat, pass midnight or end before they start.
    some = lambda n, most: [(rng.choice("abc"), START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=a + rng.randrange(-20, most))) for a in (rng.randrange(6000) for _ in range(n))]
    shifts, available = some(30, 1500), [r for r in some(25, 900) if r[0] != "c"]
    frame = lambda rows: spark.createDataFrame([*rows, rows[0]], "who string, a timestamp_ntz, b timestamp_ntz")
    minutes = lambda rows: {(who, a + dt.timedelta(minutes=k)) for who, a, b in rows for k in range(int((b - a).total_seconds()) // 60)}
    scheduled, free = minutes(shifts), minutes(available)
    got, outside = Counter(), Counter()
    for r in split_by_day(spans_within(frame(shifts), frame(available), "who", "a", "b"), "a", "b", "day").collect():
        assert r["a"].date() == r["day"] and r["a"] < r["b"]
        for count in [got] if r["inside"] else [got, outside]:
            count[r["who"], r["day"]] += (r["b"] - r["a"]).total_seconds() / 60
    assert got == Counter((who, at.date()) for who, at in scheduled)
    assert outside == Counter((who, at.date()) for who, at in scheduled - free)


def test_landed_shifts(spark, sf0001):
    rows = staff.shifts_outside_availability(spark, sf0001).collect()
    assert rows and len({(r["employeeId"], r["work_date"]) for r in rows}) == len(rows)
    assert all(0 <= r["outside_minutes"] <= r["scheduled_minutes"] <= 1440 and (r["has_availability"] or r["outside_minutes"] == r["scheduled_minutes"]) for r in rows)


def _rounded(df):
    return {(r["request_date"], r["store_name"]): (round(r["total_amount"], 6), round(r["sum_x"], 9)) for r in df.collect()}


def test_refresh_redoes_only_changed_days(spark, sf0001, scratch_dir):
    feed, *others = (read_table(spark, sf0001, t) for t in ("balance_feed", "corporate_items", "menu_products"))
    since, table = dt.datetime(2024, 3, 15), f"{scratch_dir}/totals"
    changes = stock_totals.refresh_changed_stock_days(spark, sf0001, str(since), table).collect()
    full, before = _rounded(stock.value_by_store_day(feed, *others)), _rounded(stock.value_by_store_day(feed.where(F.col("landed_at") < F.lit(since)), *others))
    days = {r[0] for r in feed.where(F.col("landed_at") >= F.lit(since)).select("request_date").distinct().collect()}
    assert {(r["request_date"], r["store_name"]) for r in changes} == {k for k in full if k[0] in days}
    assert all((round(r["old_amount"], 6), round(r["old_sum_x"], 9)) == before[r["request_date"], r["store_name"]] if r["old_amount"] is not None
               else (r["request_date"], r["store_name"]) not in before for r in changes)
    assert _rounded(stock_totals.stored_totals(spark, table)) == full
    files = {f: f.stat().st_mtime_ns for f in Path(table, "totals").rglob("*.parquet")}
    assert stock_totals.refresh_totals(spark, feed, *others, table).isEmpty()
    # One more made-up record lands late: its day alone is written again.
    late = feed.where("sum > 0").orderBy("request_date").limit(1).withColumns({"fetch_id": F.lit(10 ** 9), "landed_at": F.lit(dt.datetime(2025, 1, 1))}).select(*feed.columns)
    late = spark.createDataFrame(late.collect(), feed.schema)
    stock_totals.refresh_totals(spark, feed.unionByName(late), *others, table)
    day = late.first()["request_date"]
    changed = {f.parent.name for f in Path(table, "totals").rglob("*.parquet") if files.get(f) != f.stat().st_mtime_ns}
    assert changed == {f"request_date={day}"}
    assert _rounded(stock_totals.stored_totals(spark, table)) == _rounded(stock.value_by_store_day(feed.unionByName(late), *others))
