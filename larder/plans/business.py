"""Reports that join several feeds: the daily scorecard, days of stock cover,
staffing against demand, and the history of employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.clean import flag, uuid_key
from larder.operators.dedup import latest
from larder.plans import cash, delivery, staff
from larder.plans.xmlfeeds import non_empty, text_fields
from larder.sources import payloads
from larder.sources.landing import read_table

#: Moves between the chain's own stores, which cost nothing.
TRANSFER = "INTERNAL_TRANSFER"


def days_of_cover(balance_feed: DataFrame, stock_moves: DataFrame, as_of="2024-03-31", days: int = 28) -> DataFrame:
    """How long the latest stock of each store and product lasts at the
    average daily outflow of the ``days`` days ending with ``as_of``.

    The latest day of each pair is found first, from three columns, so only
    that day's records are compared to drop repeated landings. Cover is NULL
    where nothing went out or the stock is unknown."""
    pair = [uuid_key("store").alias("storeId"), uuid_key("product").alias("productId")]
    day = F.lit(str(as_of)).cast("date")
    known = F.col("store").isNotNull() & F.col("product").isNotNull()
    balances = balance_feed.where(known & (F.col("request_date") <= day)).select("fetch_id", "position", *pair, F.col("request_date").alias("stock_date"), "amount")
    last = balances.groupBy("storeId", "productId").agg(F.max("stock_date").alias("stock_date"))
    stock = (balances.join(last, ["storeId", "productId", "stock_date"], "left_semi").distinct()
             .groupBy("storeId", "productId", "stock_date").agg(F.sum("amount").alias("stock_amount")))
    out = (stock_moves.where(known & ~F.col("incoming") & F.col("date").between(F.date_sub(day, days - 1), day))
           .select("fetch_id", "position", *pair, "amount").distinct()
           .groupBy("storeId", "productId").agg(F.round(F.sum("amount"), 6).alias("out_amount")))
    daily = F.col("out_amount") / days
    return (stock.join(out, ["storeId", "productId"], "left").fillna(0.0, ["out_amount"])
            .select("storeId", "productId", "stock_date", "stock_amount", "out_amount", daily.alias("avg_daily_out"),
                    F.when(daily > 0, F.col("stock_amount") / daily).alias("days_of_cover")))


def scorecard(responses: DataFrame, till_sessions: DataFrame, attendance_feed: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """One row per day of the whole chain. A source without rows for a day
    leaves its columns NULL; the prime cost share needs all of its parts."""
    total = lambda *columns: F.sum(sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns), F.lit(0.0)))
    orders = delivery.delivery_daily(responses).select("date", F.col("orderCount").alias("delivery_orders"), F.col("revenue").alias("delivery_revenue"))
    sales = cash.latest_sessions(till_sessions).groupBy(F.to_date("openDate").alias("date")).agg(total("salesCash", "salesCard", "salesCredit").alias("till_sales"))
    labor = staff.attendances(attendance_feed).groupBy(F.to_date("dateFrom").alias("date")).agg(
        total("regularPaymentSum", "overtimePayedSum", "otherPaymentsSum").alias("labor_cost"))
    moves = stock_moves.where(~F.col("incoming") & ~F.col("documentType").eqNullSafe(TRANSFER)).select("fetch_id", "position", "date", "sum").distinct()
    stock = moves.groupBy("date").agg(total("sum").alias("stock_cost"))
    days = orders
    for part in (sales, labor, stock):
        days = days.join(part.where(F.col("date").isNotNull()), "date", "full")
    share = F.when(F.col("till_sales") != 0, (F.col("labor_cost") + F.col("stock_cost")) / F.col("till_sales"))
    return days.select("date", "delivery_orders", "delivery_revenue", "till_sales", "labor_cost", "stock_cost", share.alias("prime_cost_share"))


def _present(slots: DataFrame, periods: DataFrame, name: str) -> DataFrame:
    """How many employees are at work in each half hour. Both sides are
    matched by day, so no range join is needed; periods are cut to the days
    of the report first, since an open end may lie centuries ahead."""
    first, last = slots.agg(F.min("day"), F.max("day")).first()
    end = F.col("dateTo") - F.expr("interval 1 microsecond")
    day = F.sequence(F.greatest(F.to_date("dateFrom"), F.lit(first)), F.least(F.to_date(end), F.lit(last)))
    within = (F.to_date("dateFrom") <= F.lit(last)) & (F.to_date(end) >= F.lit(first))
    worked = (periods.where(non_empty("employeeId") & (F.col("dateFrom") < F.col("dateTo"))).where(within)
              .select("employeeId", "dateFrom", "dateTo", F.explode(day).alias("day")))
    return (slots.join(worked, "day").where((F.col("dateFrom") < F.col("slot_end")) & (F.col("dateTo") > F.col("halfHourDate")))
            .groupBy("halfHourDate").agg(F.count_distinct("employeeId").alias(name)))


def staffing(responses: DataFrame, attendance_feed: DataFrame) -> DataFrame:
    """Orders of every half hour beside the staff scheduled and present in it."""
    demand = delivery.half_hour_rows(responses).groupBy("halfHourDate").agg(F.sum("orderCount").alias("orders"))
    end = F.col("halfHourDate") + F.expr("interval 30 minutes")
    days = F.array_distinct(F.array(F.to_date("halfHourDate"), F.to_date(end - F.expr("interval 1 microsecond"))))
    slots = demand.select("halfHourDate", end.alias("slot_end"), F.explode(days).alias("day"))
    for periods, name in ((staff.employee_shifts(responses), "scheduled_staff"), (staff.attendances(attendance_feed), "attended_staff")):
        demand = demand.join(_present(slots, periods, name), "halfHourDate", "left")
    demand = demand.fillna(0, ["scheduled_staff", "attended_staff"])
    return demand.withColumn("orders_per_attended", F.when(F.col("attended_staff") != 0, F.col("orders") / F.col("attended_staff")))


EMPLOYEE_STATE = ("name", "mainRoleId", "preferredDepartmentCode", "deleted")


def employee_states(responses: DataFrame) -> DataFrame:
    """Each employee's states over all good staff lists: a row lasts while
    consecutive lists hold the employee unchanged. Missing from a list ends
    the row, and coming back starts another."""
    parsed = payloads.parse_xml(payloads.of_feed(responses, "employees"), ["employee"],
                                text_fields("id", *EMPLOYEE_STATE)).where("good")
    in_order = Window.orderBy("fetched_at", "response_id")  # one short row per list
    lists = parsed.select("response_id", "fetched_at").select(
        "response_id", "fetched_at", F.row_number().over(in_order).alias("place"), F.lead("fetched_at").over(in_order).alias("next_at"))
    rows = payloads.explode_records(parsed, ["response_id"]).select("response_id", "rec_pos", "rec.*").where(non_empty("id"))
    rows = latest(rows.withColumn("id", uuid_key("id")), ["response_id", "id"], ["rec_pos"])
    state = F.struct("name", uuid_key("mainRoleId").alias("mainRoleId"), "preferredDepartmentCode", flag("deleted").alias("deleted"))
    rows = rows.select("response_id", "id", state.alias("state")).join(lists, "response_id")
    own = Window.partitionBy("id").orderBy("place")
    same = F.lag("state").over(own).eqNullSafe(F.col("state")) & (F.lag("place").over(own) == F.col("place") - 1)
    rows = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(own))
    return (rows.groupBy("id", "run").agg(
        F.min_by("response_id", "place").alias("first_response"), F.min_by("state", "place").alias("state"),
        F.min_by("fetched_at", "place").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
        .select("id", "first_response", "state.*", "valid_from", "valid_to"))


# ---------------------------------------------------------------- jobs

def stock_days_of_cover(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    """Days the latest stock lasts, per store and product, to order in time."""
    return days_of_cover(read_table(spark, root, "balance_feed"), read_table(spark, root, "stock_moves"), as_of)


def daily_business_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, sales, labour and stock cost of the whole chain per day."""
    return scorecard(*(read_table(spark, root, t) for t in ("feed_responses", "till_sessions", "attendance_feed", "stock_moves")))


def staffing_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Orders against staff scheduled and present per half hour, to show under- and overstaffing."""
    return staffing(read_table(spark, root, "feed_responses"), read_table(spark, root, "attendance_feed"))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Past states of each employee, which the staff load loses by replacing all rows."""
    return employee_states(read_table(spark, root, "feed_responses"))


# ---------------------------------------------------------------- the same results in plain SQL

DAYS_OF_COVER_SQL = """
WITH balances AS (
  SELECT DISTINCT fetch_id, position, lower(store) AS storeId, lower(product) AS productId, request_date, amount
  FROM balance_feed WHERE store IS NOT NULL AND product IS NOT NULL AND request_date <= DATE '2024-03-31'
), stock AS (
  SELECT storeId, productId, request_date AS stock_date, sum(amount) AS stock_amount FROM balances b
  WHERE request_date = (SELECT max(request_date) FROM balances x WHERE x.storeId = b.storeId AND x.productId = b.productId)
  GROUP BY ALL
), moved AS (
  SELECT storeId, productId, round(sum(amount), 6) AS out_amount FROM (
    SELECT DISTINCT fetch_id, position, lower(store) AS storeId, lower(product) AS productId, amount FROM stock_moves
    WHERE NOT incoming AND date BETWEEN DATE '2024-03-04' AND DATE '2024-03-31')
  GROUP BY ALL
)
SELECT storeId, productId, stock_date, stock_amount, coalesce(out_amount, 0), coalesce(out_amount, 0) / 28,
       CASE WHEN out_amount > 0 THEN stock_amount / (out_amount / 28) END
FROM stock LEFT JOIN moved USING (storeId, productId)
"""
