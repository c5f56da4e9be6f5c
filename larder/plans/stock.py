"""Stock balances: the staged balance table and the stock reports.

``balance_feed`` is the largest table. Every report here follows one plan
shape:

1. prune to the needed columns and apply record-level filters at the scan;
2. join the small dimensions (broadcast only under Spark's size threshold);
3. drop repeated landings with a hash ``distinct`` over the projected
   columns, record keys included (copies are equal in every column), which
   de-duplicates partially on the map side before the shuffle;
4. aggregate with partial aggregation before the shuffle; sketches are
   built per group and salt and then merged.

A store or store-day holding a large share of the rows is thus reduced per
map task and spread over reducers, never collected into one task. Reports
can also read the staged table, already de-duplicated (:func:`from_staged`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.clean import strip, uuid_key
from larder.plans.store_ops import lines_with
from larder.sources.landing import read_table

RECORD = ["fetch_id", "position"]


# ---------------------------------------------------------------- inputs

def store_names(corporate_items: DataFrame) -> DataFrame:
    """(store_key, store_name) of items of type exactly 'STORE'; names
    stripped, NULL as ''."""
    return (corporate_items.where(F.col("type") == "STORE")
            .select(uuid_key("id").alias("store_key"), strip("name", "").alias("store_name"))
            .dropDuplicates(["store_key"]))


def product_keys(menu_products: DataFrame) -> DataFrame:
    """Known product keys, for a semi join (repeats are harmless there)."""
    return menu_products.select(uuid_key("id").alias("product_key"))


def from_staged(stock_balances: DataFrame) -> DataFrame:
    """The staged stock balance table (already one row per record) in the
    shape of the landed records, for the reports below with
    ``deduplicated=True``: no record shuffle, and a day filter prunes the
    table's day partitions."""
    return stock_balances.select(F.lit(None).cast("long").alias("fetch_id"), F.lit(None).cast("int").alias("position"),
                                 F.col("timestamp").alias("request_date"), F.col("productId").alias("product"),
                                 F.col("storeId").alias("store"), "amount", "sum")


def qualified_balances(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
                       day=None, by_day: bool = False, keep_product: bool = False,
                       deduplicated: bool = False) -> DataFrame:
    """Distinct balance records with sum > 0, a known store and a known
    product; ``day`` optionally restricts to one request day. The request
    day is read only when ``by_day`` asks for it. ``deduplicated`` input
    (see :func:`from_staged`) skips the record de-duplication."""
    b = balance_feed.where(F.col("sum") > 0)
    if day is not None:
        b = b.where(F.col("request_date") == F.lit(day).cast("date"))
    b = b.select(*RECORD, *(["request_date"] if by_day else []), "amount", "sum",
                 uuid_key("store").alias("store_key"), uuid_key("product").alias("product_key"))
    b = (b.join(store_names(corporate_items), "store_key", "inner")
         .join(product_keys(menu_products), "product_key", "left_semi"))
    b = b if keep_product else b.drop("product_key")
    return b if deduplicated else b.distinct()


# ---------------------------------------------------------------- reports

def value_by_store(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
                   day=None, deduplicated: bool = False) -> DataFrame:
    """Total quantity and value in millions per store name, largest first.
    Without ``day`` every request day is added together."""
    return (qualified_balances(balance_feed, corporate_items, menu_products, day, deduplicated=deduplicated)
            .groupBy("store_name")
            .agg(F.sum("amount").alias("total_amount"), (F.sum("sum") / 1_000_000).alias("sum_x"))
            .orderBy(F.desc("sum_x"), "store_name"))


def value_having(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
                 store_name: str = "Lumora Central", day=None) -> DataFrame:
    """The store value row of one store name, compared byte for byte."""
    return (value_by_store(balance_feed, corporate_items, menu_products, day)
            .where(F.col("store_name") == F.lit(store_name)))


def value_by_store_day(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
                       deduplicated: bool = False) -> DataFrame:
    """Daily quantity and value in millions per store name; days are never
    added together."""
    return (qualified_balances(balance_feed, corporate_items, menu_products, by_day=True, deduplicated=deduplicated)
            .groupBy("request_date", "store_name")
            .agg(F.sum("amount").alias("total_amount"), (F.sum("sum") / 1_000_000).alias("sum_x")))


def value_by_category_day(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
                          menu_categories: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Daily stock quantity and value in millions per product category name,
    over the same records as the store value report (sum > 0, a known store
    and product). Products without a known category form the NULL group."""
    prods = (menu_products.select(uuid_key("id").alias("product_key"), uuid_key("category").alias("_cat"))
             .dropDuplicates(["product_key"]))
    cats = (menu_categories.select(uuid_key("id").alias("_cat"), F.col("name").alias("category_name"))
            .dropDuplicates(["_cat"]))
    dims = prods.join(cats, "_cat", "left").drop("_cat")
    recs = qualified_balances(balance_feed, corporate_items, menu_products, by_day=True, keep_product=True,
                              deduplicated=deduplicated)
    return (recs.join(dims, "product_key", "left")
            .groupBy("request_date", "category_name")
            .agg(F.sum("amount").alias("total_amount"), (F.sum("sum") / 1_000_000).alias("sum_x")))


def enriched(balance_feed: DataFrame, menu_products: DataFrame, menu_groups: DataFrame,
             menu_categories: DataFrame, corporate_items: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every distinct balance record with product, group, category and
    store names attached by left joins; unmatched names are NULL."""
    b = balance_feed.select(*RECORD, uuid_key("product").alias("productId"),
                            uuid_key("store").alias("storeId"), "amount", "sum")
    b = b if deduplicated else b.distinct()
    prods = menu_products.select(uuid_key("id").alias("productId"), F.col("name").alias("product_name"),
                                 uuid_key("parent").alias("_group"), uuid_key("category").alias("_cat"))
    prods = prods.dropDuplicates(["productId"])
    groups = menu_groups.select(uuid_key("id").alias("_group"), F.col("name").alias("group_name")) \
        .dropDuplicates(["_group"])
    cats = menu_categories.select(uuid_key("id").alias("_cat"), F.col("name").alias("category_name")) \
        .dropDuplicates(["_cat"])
    dims = prods.join(groups, "_group", "left").join(cats, "_cat", "left").drop("_group", "_cat")
    stores = store_names(corporate_items).withColumnRenamed("store_key", "storeId")
    return (b.join(dims, "productId", "left").join(stores, "storeId", "left")
            .select("productId", "product_name", "group_name", "category_name", "storeId", "store_name",
                    "amount", "sum"))


def _pair_records(balance_feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    recs = (balance_feed.where(F.col("product").isNotNull() & F.col("store").isNotNull())
            .select(*RECORD, "request_date", uuid_key("store").alias("storeId"),
                    uuid_key("product").alias("productId"), "amount", "sum"))
    return recs if deduplicated else recs.distinct()


def day_over_day_change(balance_feed: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Daily position per store and product, and its change since the
    previous snapshot day holding that pair."""
    daily = (_pair_records(balance_feed, deduplicated).groupBy("storeId", "productId", "request_date")
             .agg(F.sum("amount").alias("amount"), F.sum("sum").alias("sum")))
    w = Window.partitionBy("storeId", "productId").orderBy("request_date")
    prev_date = F.lag("request_date").over(w)
    return daily.select(
        "storeId", "productId", "request_date", "amount", "sum",
        prev_date.alias("prev_date"),
        (F.col("amount") - F.lag("amount").over(w)).alias("amount_change"),
        (F.col("sum") - F.lag("sum").over(w)).alias("sum_change"))


def low_stock(balance_feed: DataFrame, corporate_items: DataFrame, menu_products: DataFrame,
              deduplicated: bool = False) -> DataFrame:
    """Products at or below zero stock per store on the store's latest
    snapshot day. That day is found first, from two columns, so only its
    records are compared to drop repeated landings and totalled."""
    records = _pair_records(balance_feed, deduplicated=True)
    latest_day = records.groupBy("storeId").agg(F.max("request_date").alias("request_date"))
    last = records.join(latest_day, ["storeId", "request_date"], "left_semi")
    totals = ((last if deduplicated else last.distinct()).groupBy("storeId", "productId", "request_date")
              .agg(F.sum("amount").alias("amount")).where(F.col("amount") <= 0))
    stores = store_names(corporate_items).withColumnRenamed("store_key", "storeId")
    prods = menu_products.select(uuid_key("id").alias("productId"), F.col("name").alias("product_name")) \
        .dropDuplicates(["productId"])
    return (totals.join(stores, "storeId", "left").join(prods, "productId", "left")
            .select("storeId", "store_name", "productId", "product_name",
                    F.col("request_date").alias("snapshot_date"), "amount"))


#: Sub-groups a (store, day) group is split into before its sketches are
#: merged: a store-day holding a large share of the records is sketched by
#: this many reducers instead of one.
SALTS = 16


def _salt() -> F.Column:
    return F.pmod(F.xxhash64("fetch_id", "position"), F.lit(SALTS))


def distinct_products_approx(balance_feed: DataFrame, lg_k: int = 14, deduplicated: bool = False) -> DataFrame:
    """Exact record count and approximate distinct products per store and
    snapshot day.

    Two-level sketching: a mergeable HLL sketch (lgK ``lg_k``) per store,
    day and salt, then the salted sketches of a store-day are unioned. Hot
    store-days are spread over ``SALTS`` reducers, and each level aggregates
    partially before its shuffle.
    """
    salted = (_pair_records(balance_feed, deduplicated).groupBy("storeId", "request_date", _salt().alias("_salt"))
              .agg(F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("productId", lg_k).alias("_hll")))
    return (salted.groupBy("storeId", "request_date")
            .agg(F.sum("_n").alias("records"), F.hll_union_agg("_hll").alias("_hll"))
            .select("storeId", "request_date", "records",
                    F.hll_sketch_estimate("_hll").cast("bigint").alias("products")))


def value_quantiles(balance_feed: DataFrame, k: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of record value per store and
    snapshot day.

    Two-level sketching: a mergeable KLL sketch (size ``k``; exact while a
    group holds fewer values than the sketch keeps, and normalised rank
    error well under 1% beyond) per store, day and salt, then the salted
    sketches of a store-day are merged and queried. Hot store-days are
    spread over ``SALTS`` reducers.
    """
    recs = (balance_feed.where(F.col("store").isNotNull() & (F.col("sum") > 0))
            .select(*RECORD, "request_date", uuid_key("store").alias("storeId"), "sum")
            .distinct())
    salted = (recs.groupBy("storeId", "request_date", _salt().alias("_salt"))
              .agg(F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double("sum", k).alias("_kll")))
    merged = (salted.groupBy("storeId", "request_date")
              .agg(F.sum("_n").alias("records"), F.kll_merge_agg_double("_kll", k).alias("_kll")))
    q = F.kll_sketch_get_quantile_double("_kll", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select("storeId", "request_date", "records", q[0].alias("p50"), q[1].alias("p90"))


def staged_balances(balance_feed: DataFrame, null_ids_as_empty: bool = False) -> DataFrame:
    """The staged stock balance table: one row per distinct record, ids
    lower-cased, stamped with the request day. Nothing is filtered."""
    b = balance_feed.select(*RECORD, "request_date", "product", "store", "amount", "sum").distinct()
    pid, sid = uuid_key("product"), uuid_key("store")
    if null_ids_as_empty:
        pid, sid = F.coalesce(pid, F.lit("")), F.coalesce(sid, F.lit(""))
    return b.select(pid.alias("productId"), sid.alias("storeId"), "amount", "sum",
                    F.col("request_date").alias("timestamp"))


# ---------------------------------------------------------------- jobs

def _t(spark, root, name):
    return read_table(spark, root, name)


def stock_value_by_store(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Stock quantity and value in millions per store name (flagship report)."""
    return value_by_store(_t(spark, root, "balance_feed"), _t(spark, root, "corporate_items"),
                          _t(spark, root, "menu_products"), day)


def stock_value_having(spark: SparkSession, root: str, store_name: str = "Lumora Central", day=None) -> DataFrame:
    """The store value row of one store name."""
    return value_having(_t(spark, root, "balance_feed"), _t(spark, root, "corporate_items"),
                        _t(spark, root, "menu_products"), store_name, day)


def stock_value_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock quantity and value in millions per store name."""
    return value_by_store_day(_t(spark, root, "balance_feed"), _t(spark, root, "corporate_items"),
                              _t(spark, root, "menu_products"))


def stock_value_by_category_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock quantity and value in millions per product category name."""
    return value_by_category_day(_t(spark, root, "balance_feed"), _t(spark, root, "corporate_items"),
                                 _t(spark, root, "menu_products"), _t(spark, root, "menu_categories"))


def stock_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every stock balance record with product, group, category and store names."""
    return enriched(_t(spark, root, "balance_feed"), _t(spark, root, "menu_products"),
                    _t(spark, root, "menu_groups"), _t(spark, root, "menu_categories"),
                    _t(spark, root, "corporate_items"))


def stock_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily position per store and product and its change since the previous snapshot."""
    return day_over_day_change(_t(spark, root, "balance_feed"))


def low_stock_positions(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below zero stock on each store's latest snapshot day."""
    return low_stock(_t(spark, root, "balance_feed"), _t(spark, root, "corporate_items"),
                     _t(spark, root, "menu_products"))


def distinct_products_per_store_approx(spark: SparkSession, root: str) -> DataFrame:
    """Records and approximate distinct products per store and snapshot day."""
    return distinct_products_approx(_t(spark, root, "balance_feed"))


def stock_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of record value per store and day."""
    return value_quantiles(_t(spark, root, "balance_feed"))


def feed_stock_balances(spark: SparkSession, root: str) -> DataFrame:
    """State of the staged balance table after the daily load of every
    landed request day (each day's batch replaces that day)."""
    return staged_balances(_t(spark, root, "balance_feed"))


def backfill_stock_balances(spark: SparkSession, root: str) -> DataFrame:
    """The balance history rebuilt in one run; NULL ids are stored as ''."""
    return staged_balances(_t(spark, root, "balance_feed"), null_ids_as_empty=True)


def flow_reconciliation(balance_feed: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Per store and snapshot day, the change in stock value against the
    net value of stock documents dated after the previous snapshot day and
    up to this one.

    Documents are first totalled per store and document day. Each document
    day is then assigned to the first snapshot day on or after it by a
    window over the union of both day lists per store (a sorted merge, not
    a range join); a document day before a store's first snapshot has no
    interval and drops out.
    """
    value = (balance_feed.where(F.col("store").isNotNull())
             .select(*RECORD, "request_date", uuid_key("store").alias("storeId"), "sum").distinct()
             .groupBy("storeId", "request_date").agg(F.sum("sum").alias("value")))
    w = Window.partitionBy("storeId").orderBy("request_date")
    snaps = value.select("storeId", "request_date", "value", F.lag("request_date").over(w).alias("prev_date"),
                         F.lag("value").over(w).alias("opening_value"))
    docs = (store_lines.where(F.col("date").isNotNull() & F.col("primaryStore").isNotNull())
            .groupBy(F.col("primaryStore").alias("storeId"), F.col("date").alias("day"))
            .agg(F.sum(F.when(F.col("incoming"), F.col("sum")).otherwise(-F.col("sum"))).alias("flow")))
    days = (snaps.select("storeId", F.col("request_date").alias("day"), F.lit(None).cast("double").alias("flow"),
                         F.col("request_date").alias("snap"))
            .unionByName(docs.withColumn("snap", F.lit(None).cast("date"))))
    ahead = Window.partitionBy("storeId").orderBy("day").rangeBetween(0, Window.unboundedFollowing)
    assigned = (days.withColumn("to_snap", F.min("snap").over(ahead))
                .where(F.col("flow").isNotNull() & F.col("to_snap").isNotNull())
                .groupBy("storeId", F.col("to_snap").alias("request_date")).agg(F.sum("flow").alias("net_flow")))
    out = (snaps.where(F.col("prev_date").isNotNull())
           .join(assigned, ["storeId", "request_date"], "left")
           .withColumn("net_flow", F.coalesce(F.col("net_flow"), F.lit(0.0))))
    return out.select("storeId", "request_date", "prev_date", "opening_value",
                      F.col("value").alias("closing_value"), "net_flow",
                      (F.col("value") - F.col("opening_value") - F.col("net_flow")).alias("gap"))


def stock_flow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stock value change against net document value per store and snapshot day."""
    return flow_reconciliation(_t(spark, root, "balance_feed"), lines_with(_t(spark, root, "store_docs"), "date", "incoming", "primaryStore"))


# ---------------------------------------------------------------- the same results in plain SQL
# Plain SQL over the landed tables (registered as views under their names)
# stating what the reports above return; tests compare the jobs with it.

STOCK_VALUE_BY_STORE_SQL = """
WITH recs AS (
  SELECT DISTINCT fetch_id, position, lower(store) AS store_key, lower(product) AS product_key, amount, sum
  FROM balance_feed WHERE sum > 0
), stores AS (
  SELECT lower(id) AS store_key,
         CASE WHEN name IS NULL OR name = '' THEN ''
              ELSE regexp_replace(name, '^\\s+|\\s+$', '', 'g') END AS store_name
  FROM corporate_items WHERE type = 'STORE'
)
SELECT s.store_name, sum(r.amount) AS total_amount, sum(r.sum) / 1000000 AS sum_x
FROM recs r JOIN stores s ON r.store_key = s.store_key
WHERE r.product_key IN (SELECT lower(id) FROM menu_products)
GROUP BY s.store_name
ORDER BY sum_x DESC
"""

STOCK_VALUE_HAVING_SQL = f"""
SELECT * FROM ({STOCK_VALUE_BY_STORE_SQL}) t WHERE store_name = 'Lumora Central'
"""

STOCK_VALUE_BY_STORE_DAY_SQL = """
WITH recs AS (
  SELECT DISTINCT fetch_id, position, request_date, lower(store) AS store_key, lower(product) AS product_key,
         amount, sum
  FROM balance_feed WHERE sum > 0
), stores AS (
  SELECT lower(id) AS store_key,
         CASE WHEN name IS NULL OR name = '' THEN ''
              ELSE regexp_replace(name, '^\\s+|\\s+$', '', 'g') END AS store_name
  FROM corporate_items WHERE type = 'STORE'
)
SELECT r.request_date, s.store_name, sum(r.amount) AS total_amount, sum(r.sum) / 1000000 AS sum_x
FROM recs r JOIN stores s ON r.store_key = s.store_key
WHERE r.product_key IN (SELECT lower(id) FROM menu_products)
GROUP BY r.request_date, s.store_name
"""

STAGED_BALANCES_SQL = """
SELECT lower(product) AS productId, lower(store) AS storeId, amount, sum, request_date AS timestamp
FROM (SELECT DISTINCT fetch_id, position, request_date, product, store, amount, sum FROM balance_feed)
"""

STAGED_BALANCES_BACKFILL_SQL = """
SELECT coalesce(lower(product), '') AS productId, coalesce(lower(store), '') AS storeId, amount, sum,
       request_date AS timestamp
FROM (SELECT DISTINCT fetch_id, position, request_date, product, store, amount, sum FROM balance_feed)
"""

DAY_OVER_DAY_SQL = """
WITH daily AS (
  SELECT lower(store) AS storeId, lower(product) AS productId, request_date, sum(amount) AS amount, sum(sum) AS sum
  FROM (SELECT DISTINCT fetch_id, position, request_date, product, store, amount, sum FROM balance_feed
        WHERE product IS NOT NULL AND store IS NOT NULL)
  GROUP BY ALL
)
SELECT storeId, productId, request_date, amount, sum,
       lag(request_date) OVER w AS prev_date,
       amount - lag(amount) OVER w AS amount_change,
       sum - lag(sum) OVER w AS sum_change
FROM daily WINDOW w AS (PARTITION BY storeId, productId ORDER BY request_date)
"""

LOW_STOCK_SQL = """
WITH recs AS (
  SELECT DISTINCT fetch_id, position, request_date, lower(store) AS storeId, lower(product) AS productId, amount
  FROM balance_feed WHERE product IS NOT NULL AND store IS NOT NULL
), last AS (SELECT storeId, max(request_date) AS d FROM recs GROUP BY storeId),
tot AS (
  SELECT r.storeId, r.productId, r.request_date, sum(r.amount) AS amount
  FROM recs r JOIN last l ON r.storeId = l.storeId AND r.request_date = l.d
  GROUP BY ALL HAVING sum(r.amount) <= 0
)
SELECT t.storeId,
       (SELECT CASE WHEN c.name IS NULL OR c.name = '' THEN '' ELSE regexp_replace(c.name, '^\\s+|\\s+$', '', 'g') END
        FROM corporate_items c WHERE c.type = 'STORE' AND lower(c.id) = t.storeId LIMIT 1) AS store_name,
       t.productId,
       (SELECT p.name FROM menu_products p WHERE lower(p.id) = t.productId LIMIT 1) AS product_name,
       t.request_date AS snapshot_date, t.amount
FROM tot t
"""

STOCK_ENRICHED_SQL = """
WITH recs AS (
  SELECT DISTINCT fetch_id, position, lower(product) AS productId, lower(store) AS storeId, amount, sum
  FROM balance_feed
), stores AS (
  SELECT lower(id) AS storeId,
         CASE WHEN name IS NULL OR name = '' THEN '' ELSE regexp_replace(name, '^\\s+|\\s+$', '', 'g') END AS store_name
  FROM corporate_items WHERE type = 'STORE'
)
SELECT r.productId, p.name AS product_name, g.name AS group_name, c.name AS category_name, r.storeId, s.store_name,
       r.amount, r.sum
FROM recs r
LEFT JOIN menu_products p ON lower(p.id) = r.productId
LEFT JOIN menu_groups g ON lower(g.id) = lower(p.parent)
LEFT JOIN menu_categories c ON lower(c.id) = lower(p.category)
LEFT JOIN stores s ON s.storeId = r.storeId
"""

FLOW_RECONCILIATION_SQL = """
WITH v AS (
  SELECT lower(store) AS storeId, request_date, sum(sum) AS value
  FROM (SELECT DISTINCT fetch_id, position, request_date, store, sum FROM balance_feed WHERE store IS NOT NULL)
  GROUP BY ALL
), s AS (
  SELECT storeId, request_date, value, lag(request_date) OVER w AS prev_date, lag(value) OVER w AS opening_value
  FROM v WINDOW w AS (PARTITION BY storeId ORDER BY request_date)
), lines AS (
  SELECT CASE WHEN sum IS NULL OR sum = '' THEN 0.0 ELSE CAST(sum AS DOUBLE) END AS amount,
         TRY_STRPTIME(date, '%d.%m.%Y')::DATE AS d, coalesce(incoming = 'true', false) AS inc,
         lower(primaryStore) AS storeId
  FROM (SELECT DISTINCT * FROM store_docs)
  WHERE (sum IS NULL OR sum = '' OR regexp_matches(sum, '^[+-]?\\d+(\\.\\d+)?$'))
    AND (cost IS NULL OR cost = '' OR regexp_matches(cost, '^[+-]?\\d+(\\.\\d+)?$'))
    AND (documentSum IS NULL OR documentSum = '' OR regexp_matches(documentSum, '^[+-]?\\d+(\\.\\d+)?$'))
    AND regexp_matches(date, '^\\d{1,2}\\.\\d{1,2}\\.\\d{4}$')
)
SELECT s.storeId, s.request_date, s.prev_date, s.opening_value, s.value AS closing_value,
       coalesce((SELECT sum(CASE WHEN l.inc THEN l.amount ELSE -l.amount END) FROM lines l
                 WHERE l.storeId = s.storeId AND l.d > s.prev_date AND l.d <= s.request_date), 0) AS net_flow,
       s.value - s.opening_value
         - coalesce((SELECT sum(CASE WHEN l.inc THEN l.amount ELSE -l.amount END) FROM lines l
                     WHERE l.storeId = s.storeId AND l.d > s.prev_date AND l.d <= s.request_date), 0) AS gap
FROM s WHERE s.prev_date IS NOT NULL
"""

STOCK_VALUE_BY_CATEGORY_DAY_SQL = """
WITH recs AS (
  SELECT DISTINCT fetch_id, position, request_date, lower(store) AS store_key, lower(product) AS product_key,
         amount, sum
  FROM balance_feed WHERE sum > 0
), stores AS (SELECT DISTINCT lower(id) AS store_key FROM corporate_items WHERE type = 'STORE')
SELECT r.request_date, c.name AS category_name, sum(r.amount) AS total_amount, sum(r.sum) / 1000000 AS sum_x
FROM recs r
JOIN stores s ON r.store_key = s.store_key
JOIN menu_products p ON lower(p.id) = r.product_key
LEFT JOIN menu_categories c ON lower(c.id) = lower(p.category)
GROUP BY ALL
"""
