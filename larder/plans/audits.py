"""Audits over the landed tables: repeated landings, late landings, key and
reference constraints, and unloadable responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clean import uuid_key
from larder.operators import quality
from larder.operators.reshape import union_all
from larder.sources.landing import RECORD_KEYS, read_table
from larder.sources.payloads import payload_triage

#: Landing tables and the column naming their own key (None: no key).
OWN_KEYS = {"balance_feed": None, "store_docs": None, "till_sessions": "id", "attendance_feed": "id",
            "recipe_charts": "id", "pos_event_feed": "id"}


def duplicate_counts(table: str, df: DataFrame) -> DataFrame:
    """Landed rows, distinct records, repeated landings and replayed own
    keys of one landing table, in two partial aggregations."""
    keys = list(RECORD_KEYS[table])
    own = OWN_KEYS[table]
    own_col = uuid_key(own) if own else F.lit(None).cast("string")
    per_record = (df.select(*keys, own_col.alias("_own")).groupBy(*keys, "_own")
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_own = per_record.groupBy("_own").agg(F.sum("_n").alias("_landed"), F.count(F.lit(1)).alias("_records"))
    replayed = F.count(F.when(F.col("_own").isNotNull() & (F.col("_records") > 1), 1))
    out = per_own.agg(F.sum("_landed").cast("bigint").alias("landed_rows"),
                      F.sum("_records").cast("bigint").alias("records"),
                      (replayed if own else F.lit(None)).cast("bigint").alias("replayed_keys"))
    return out.select(F.lit(table).alias("table_name"), F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
                      F.coalesce("records", F.lit(0)).alias("records"),
                      (F.coalesce("landed_rows", F.lit(0)) - F.coalesce("records", F.lit(0))).alias("repeated"),
                      "replayed_keys")


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Landed rows, records, repeats and replayed keys of several landing tables, one row each."""
    return union_all([duplicate_counts(t, df) for t, df in tables.items()])


def late_counts(table: str, df: DataFrame) -> DataFrame:
    """Records per request day of one landing table, how many landed two or more days late, and the longest lag."""
    recs = df.select("fetch_id", "position", "request_date", "landed_at").distinct()
    late = F.col("landed_at") >= F.date_add("request_date", 2).cast("timestamp_ntz")
    return recs.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(late, 1)).alias("late_records"),
        F.max(F.datediff(F.to_date("landed_at"), F.col("request_date"))).cast("int").alias("max_lag_days")
    ).select(F.lit(table).alias("table_name"), "request_date", "records", "late_records", "max_lag_days")


def late_landing(tables: dict[str, DataFrame]) -> DataFrame:
    """Late-landing counts of several landing tables, one row per table and request day."""
    return union_all([late_counts(t, df) for t, df in tables.items()])


def constraints_audit(corporate_items: DataFrame, menu_products: DataFrame, menu_groups: DataFrame,
                      menu_categories: DataFrame) -> DataFrame:
    """One row per check (zero counts included): repeated keys, orphan
    references and text longer than the staged column allows."""
    return union_all([
        quality.violations(corporate_items, "corporate_items", key="id",
                           refs={"parentId": (corporate_items, "id")}, lengths={"name": 255}),
        quality.violations(menu_products, "menu_products", key="id",
                           refs={"parent": (menu_groups, "id"), "category": (menu_categories, "id")},
                           lengths={"name": 255, "code": 255}),
        quality.violations(menu_groups, "menu_groups", key="id", refs={"parent": (menu_groups, "id")},
                           lengths={"description": 255, "code": 100, "num": 100}),
        quality.violations(menu_categories, "menu_categories", key="id"),
    ])


LANDED = ("balance_feed", "store_docs", "till_sessions", "attendance_feed", "recipe_charts", "pos_event_feed")
LATE = ("balance_feed", "store_docs", "till_sessions", "attendance_feed")


def duplicate_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated-landing audit of the six landing tables."""
    return duplicate_audit({t: read_table(spark, root, t) for t in LANDED})


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-landing report of the four daily landing tables."""
    return late_landing({t: read_table(spark, root, t) for t in LATE})


def load_constraints_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key, reference and length checks of the catalogue and organisation tables."""
    return constraints_audit(read_table(spark, root, "corporate_items"), read_table(spark, root, "menu_products"),
                             read_table(spark, root, "menu_groups"), read_table(spark, root, "menu_categories"))


def payload_triage_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response that cannot load, with the reason."""
    return payload_triage(read_table(spark, root, "feed_responses"))


# ---------------------------------------------------------------- the same results in plain SQL


def _dup_sql(table: str) -> str:
    keys = ", ".join(RECORD_KEYS[table])
    own = OWN_KEYS[table]
    replayed = (f"(SELECT count(*) FROM (SELECT k FROM (SELECT DISTINCT {keys}, lower({own}) AS k FROM {table}) "
                f"WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1))" if own else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS landed_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS records, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) "
            f"AS repeated, {replayed} AS replayed_keys")


DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in LANDED)

LATE_LANDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, request_date, count(*) AS records, "
    f"count(*) FILTER (WHERE landed_at >= CAST(request_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_records, "
    f"CAST(max(CAST(landed_at AS DATE) - request_date) AS INTEGER) AS max_lag_days "
    f"FROM (SELECT DISTINCT fetch_id, position, request_date, landed_at FROM {t}) GROUP BY request_date"
    for t in LATE)


def _rep(t: str) -> str:
    return (f"SELECT '{t}', 'id', 'repeated_key', (SELECT count(*) FROM (SELECT lower(id) FROM {t} "
            f"GROUP BY lower(id) HAVING count(*) > 1))")


def _orph(t: str, c: str, p: str) -> str:
    return (f"SELECT '{t}', '{c}', 'orphan', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL "
            f"AND lower({c}) NOT IN (SELECT lower(id) FROM {p} WHERE id IS NOT NULL))")


def _long(t: str, c: str, n: int) -> str:
    return f"SELECT '{t}', '{c}', 'too_long', (SELECT count(*) FROM {t} WHERE length({c}) > {n})"


CONSTRAINTS_AUDIT_SQL = "\nUNION ALL\n".join([
    _rep("corporate_items"), _rep("menu_products"), _rep("menu_groups"), _rep("menu_categories"),
    _orph("menu_products", "parent", "menu_groups"), _orph("menu_products", "category", "menu_categories"),
    _orph("menu_groups", "parent", "menu_groups"), _orph("corporate_items", "parentId", "corporate_items"),
    _long("corporate_items", "name", 255), _long("menu_products", "name", 255), _long("menu_products", "code", 255),
    _long("menu_groups", "description", 255), _long("menu_groups", "code", 100), _long("menu_groups", "num", 100),
])
