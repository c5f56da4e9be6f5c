"""Load strategies on real writes to a fresh folder: idempotence, untouched
days, empty batches, last-wins and first-wins."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from larder.operators import loads
from larder.plans import stock
from larder.sources.landing import read_table
from tests.compare import assert_same

SCHEMA = "k string, v int, d date"
D1, D2, D3 = (dt.date(2024, 1, k) for k in (1, 2, 3))


def rows(spark, path, schema):
    return sorted((tuple(r) for r in loads.read_staged(spark, path, spark.createDataFrame([], schema).schema).collect()), key=str)


def test_replace_day_clears_only_that_day(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    path = f"{scratch_dir}/t"
    loads.ensure_table(spark, path, schema, "d")
    loads.replace_day(spark.createDataFrame([("a", 1, D1), ("b", 2, D2)], SCHEMA), path, schema, "d", D1)
    loads.replace_day(spark.createDataFrame([("b", 2, D2)], SCHEMA), path, schema, "d", D2)
    assert rows(spark, path, SCHEMA) == [("a", 1, D1), ("b", 2, D2)]
    loads.replace_day(spark.createDataFrame([("b", 2, D2)], SCHEMA), path, schema, "d", D2)
    assert rows(spark, path, SCHEMA) == [("a", 1, D1), ("b", 2, D2)]
    loads.replace_day(spark.createDataFrame([], SCHEMA), path, schema, "d", D1)
    assert rows(spark, path, SCHEMA) == [("b", 2, D2)]


def test_replace_dates_keeps_dates_absent_from_batch(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    path = f"{scratch_dir}/t"
    loads.ensure_table(spark, path, schema, "d")
    loads.replace_dates(spark.createDataFrame([("a", 1, D1), ("b", 2, D2)], SCHEMA), path, schema, "d")
    loads.replace_dates(spark.createDataFrame([("c", 3, D2)], SCHEMA), path, schema, "d")
    assert rows(spark, path, SCHEMA) == [("a", 1, D1), ("c", 3, D2)]
    loads.replace_dates(spark.createDataFrame([], SCHEMA), path, schema, "d")
    assert rows(spark, path, SCHEMA) == [("a", 1, D1), ("c", 3, D2)]


def test_upsert_last_wins_and_insert_absent_first_wins(spark, scratch_dir):
    schema_txt = "k string, v int"
    schema = spark.createDataFrame([], schema_txt).schema
    batch = spark.createDataFrame([("k", 2, 1), ("k", 3, 2), ("n", 4, 3), ("n", 5, 4)], "k string, v int, o int")
    up, ins = f"{scratch_dir}/up", f"{scratch_dir}/ins"
    for path in (up, ins):
        loads.full_refresh(spark.createDataFrame([("k", 1)], schema_txt), path, schema)
    loads.upsert(spark, batch, up, schema, ["k"], ["o"])
    loads.insert_absent(spark, batch, ins, schema, ["k"], ["o"])
    assert rows(spark, up, schema_txt) == [("k", 3), ("n", 5)]
    assert rows(spark, ins, schema_txt) == [("k", 1), ("n", 4)]
    loads.upsert(spark, batch, up, schema, ["k"], ["o"])
    loads.insert_absent(spark, batch, ins, schema, ["k"], ["o"])
    assert rows(spark, up, schema_txt) == [("k", 3), ("n", 5)]
    assert rows(spark, ins, schema_txt) == [("k", 1), ("n", 4)]


def test_replace_groups_keeps_other_rows_of_the_day(spark, scratch_dir):
    path, schema = f"{scratch_dir}/t", spark.createDataFrame([], SCHEMA).schema
    write = lambda rows_: loads.replace_groups(spark, spark.createDataFrame(rows_, SCHEMA), path, schema, ["d", "k"], "d")
    write([("a", 1, D1), ("a", 2, D1), ("b", 3, D1), ("a", 4, D2)])
    write([("a", 5, D1), (None, 6, D1)])
    write([(None, 7, D1)])
    assert sorted(rows(spark, path, SCHEMA), key=str) == sorted([("a", 5, D1), (None, 7, D1), ("b", 3, D1), ("a", 4, D2)], key=str)


def test_upsert_leaves_files_of_other_partitions(spark, scratch_dir):
    path, schema = f"{scratch_dir}/t", spark.createDataFrame([], SCHEMA).schema
    loads.full_refresh(spark.createDataFrame([("a", 1, D1), ("b", 2, D2), ("c", 3, None), ("d", 4, D3)], SCHEMA), path, schema, "d")
    files = lambda: {str(f.relative_to(path)): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    before = files()
    # "a" moves to the day of "b", and "c" gets a day; the partitions that they leave are empty.
    loads.upsert(spark, spark.createDataFrame([("a", 9, D2), ("c", 5, D2)], SCHEMA), path, schema, ["k"], ["v"], "d")
    assert rows(spark, path, SCHEMA) == [("a", 9, D2), ("b", 2, D2), ("c", 5, D2), ("d", 4, D3)]
    same = {name for name, time in files().items() if before.get(name) == time}
    assert same == {name for name in before if str(D3) in name}


def test_ensure_table_keeps_rows(spark, scratch_dir):
    schema_txt = "k string, v int"
    schema = spark.createDataFrame([], schema_txt).schema
    path = f"{scratch_dir}/t"
    assert loads.ensure_table(spark, path, schema)
    loads.full_refresh(spark.createDataFrame([("a", 1)], schema_txt), path, schema)
    assert not loads.ensure_table(spark, path, schema)
    assert rows(spark, path, schema_txt) == [("a", 1)]


def test_refresh_family_leaves_no_orphans(spark, scratch_dir):
    parent = spark.createDataFrame([("e1",), ("e2",)], "event_id string")
    child = spark.createDataFrame([("e1", 0), ("e3", 0)], "event_id string, attr_index int")
    pp, cp = f"{scratch_dir}/p", f"{scratch_dir}/c"
    loads.refresh_family(spark, parent, child, pp, cp, "event_id", "event_id", parent.schema, child.schema)
    assert rows(spark, cp, "event_id string, attr_index int") == [("e1", 0)]


def test_daily_stock_loads_equal_one_pass(spark, scratch_dir, sf0001):
    """Loading landed days in turn (each twice) equals the one-pass table
    restricted to those days; the first six days keep the test short."""
    landed = read_table(spark, sf0001, "balance_feed")
    batch = stock.staged_balances(landed).cache()
    schema = batch.schema
    path = f"{scratch_dir}/stock_balances"
    loads.ensure_table(spark, path, schema, "timestamp")
    days = [r[0] for r in landed.select("request_date").distinct().orderBy("request_date").collect()][:6]
    for _ in range(2):
        for d in days:
            day_batch = stock.staged_balances(landed.where(F.col("request_date") == d))
            loads.replace_day(day_batch, path, schema, "timestamp", d)
    stored = loads.read_staged(spark, path, schema)
    expected = batch.where(F.col("timestamp").isin(days))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_reports_from_staged_table_match_landing(spark, scratch_dir, sf001):
    landed = read_table(spark, sf001, "balance_feed")
    items, products = read_table(spark, sf001, "corporate_items"), read_table(spark, sf001, "menu_products")
    staged = stock.staged_balances(landed)
    path = f"{scratch_dir}/stock_balances"
    loads.replace_dates(staged, path, staged.schema, "timestamp")
    stored = stock.from_staged(loads.read_staged(spark, path, staged.schema))
    groups, cats = read_table(spark, sf001, "menu_groups"), read_table(spark, sf001, "menu_categories")
    reports = [
        lambda b, **kw: stock.value_by_store(b, items, products, **kw),
        lambda b, **kw: stock.value_by_store_day(b, items, products, **kw),
        lambda b, **kw: stock.value_by_category_day(b, items, products, cats, **kw),
        lambda b, **kw: stock.enriched(b, products, groups, cats, items, **kw),
        lambda b, **kw: stock.day_over_day_change(b, **kw),
        lambda b, **kw: stock.low_stock(b, items, products, **kw),
    ]
    for report in reports:
        got = report(stored, deduplicated=True)
        assert_same(got, [tuple(r) for r in report(landed).collect()])
        assert "Exchange hashpartitioning(fetch_id" not in got._jdf.queryExecution().executedPlan().toString()
