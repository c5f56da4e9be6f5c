"""Delivery reports: daily consolidated measures, couriers, half-hour
buckets, guest loyalty, regions and the order cycle.

All come as XML report responses. Daily reports are chosen per request day
(the latest good response of that day); the loyalty report also per swept
metric type. Row ids are SHA-256 of the row's request scope and position,
so a rerun on the same input gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.clean import bad_number, blank_as_zero, default_text, dotted_date, dotted_minute, number
from larder.operators.dedup import latest
from larder.operators.quality import refused
from larder.operators.ranking import dense_ranked
from larder.plans.xmlfeeds import records_of, stable_id, text_fields
from larder.sources import payloads
from larder.sources.landing import read_table

UNKNOWN_REGION = "Неизвестно"  # the report's own label for a region with no name ("unknown")

DAILY_MEASURES = ("orderCount", "avgReceipt", "orderCountCourier", "orderCountPickup", "revenue",
                  "ratioCostWriteoff", "planExecutionPercent", "dishAmount", "dishAmountPerOrder")


def _daily_records(responses: DataFrame) -> DataFrame:
    rs = payloads.of_feed(responses, "delivery_consolidated")
    parsed = payloads.parse_xml(rs, ["rows", "row"], text_fields("date", *DAILY_MEASURES))
    return (parsed.where("good").select("fetched_at", "response_id", F.posexplode("records").alias("rec_pos", "rec"))
            .select("fetched_at", "response_id", "rec_pos", "rec.*", dotted_date("rec.date").alias("day")))


def delivery_daily_rejects(responses: DataFrame) -> DataFrame:
    """Records of good reports whose date does not parse."""
    return refused(_daily_records(responses), {"bad_date": F.col("day").isNull()})


def delivery_daily(responses: DataFrame) -> DataFrame:
    """One row per report date from the latest good response holding it
    (last record within a body); every measure replaced, NULLs included."""
    recs = _daily_records(responses).where(F.col("day").isNotNull()).drop("date").withColumnRenamed("day", "date")
    chosen = latest(recs, ["date"], ["fetched_at", "response_id", "rec_pos"])
    return chosen.select("date", *[number(c).alias(c) for c in DAILY_MEASURES])


COURIER_METRIC = text_fields("metricType", "totalTime", "onTheWayTime", "doubleOrders", "tripleOrders", "orderCount")
COURIER_ROW = text_fields("courier", nested={"metrics": text_fields(nested={"metric": T.ArrayType(COURIER_METRIC)})})
COURIER_MEASURES = {"totalTime": "totalTime", "onTheWayTime": "onTheWayTime", "doubleOrders": "doubledOrders",
                    "tripleOrders": "tripledOrders", "orderCount": "orderCount"}


def _courier_metrics(responses: DataFrame, start=None, end=None) -> DataFrame:
    r = records_of(responses, "delivery_couriers", ["rows", "row"], COURIER_ROW, scope=["request_date"])
    if start is not None:
        r = r.where(F.col("request_date") >= F.lit(start).cast("date"))
    if end is not None:
        r = r.where(F.col("request_date") <= F.lit(end).cast("date"))
    m = r.select("request_date", "rec_pos", "courier", F.posexplode("metrics.metric").alias("m_pos", "m"))
    return m.select("request_date", "rec_pos", "m_pos", "courier", "m.*")


def _any_bad(cols) -> F.Column:
    bad = F.lit(False)
    for c in cols:
        bad = bad | bad_number(c)
    return bad


def _bad(cols) -> dict[str, F.Column]:
    return {f"bad_{c}": bad_number(c) for c in cols}


def courier_rejects(responses: DataFrame) -> DataFrame:
    """Courier metric rows rejected for a non-numeric measure."""
    return refused(_courier_metrics(responses), _bad(COURIER_MEASURES))


def courier_rows(responses: DataFrame, start=None, end=None) -> DataFrame:
    """Courier metric rows of each request day's latest good courier report; bad measures reject the row."""
    m = _courier_metrics(responses, start, end)
    return m.where(~_any_bad(COURIER_MEASURES)).select(
        stable_id("request_date", "rec_pos", "m_pos").alias("id"), "courier", "metricType",
        *[blank_as_zero(src).alias(dst) for src, dst in COURIER_MEASURES.items()],
        F.col("request_date").alias("date"))


def courier_ranking(responses: DataFrame) -> DataFrame:
    """Couriers ranked by order-weighted average delivery time (AVERAGE
    metric rows over all loaded days)."""
    c = courier_rows(responses).where(F.col("metricType") == "AVERAGE")
    agg = (c.groupBy("courier")
           .agg(F.count_distinct("date").alias("days"), F.sum("orderCount").alias("orders"),
                F.sum(F.col("totalTime") * F.col("orderCount")).alias("_weighted")))
    avg = F.when(F.col("orders") != 0, F.col("_weighted") / F.col("orders"))
    agg = agg.select("courier", "days", "orders", avg.alias("avg_total_time"))
    return dense_ranked(agg, "avg_total_time", "rank").withColumn("rank", F.col("rank").cast("int"))


HALF_HOUR_METRIC = text_fields("deliveryType", "avgDishAmountPerReceipt", "avgReceipt", "dishAmount", "orderCount")
HALF_HOUR_ROW = text_fields("halfHourDate", nested={"metrics": text_fields(nested={"metric": T.ArrayType(HALF_HOUR_METRIC)})})
HALF_HOUR_MEASURES = ("avgDishAmountPerReceipt", "avgReceipt", "dishAmount", "orderCount")


def _half_hour_metrics(responses: DataFrame, before=None) -> DataFrame:
    r = records_of(responses, "delivery_half_hour", ["rows", "row"], HALF_HOUR_ROW, scope=["request_date"])
    if before is not None:
        r = r.where(F.col("request_date") < F.lit(before).cast("date"))
    r = r.withColumn("halfHourDate", dotted_minute("halfHourDate"))
    r = r.where(F.col("halfHourDate").isNotNull() & (F.to_date("halfHourDate") == F.col("request_date")))
    m = r.select("request_date", "rec_pos", "halfHourDate", F.posexplode("metrics.metric").alias("m_pos", "m"))
    return m.select("request_date", "rec_pos", "m_pos", "halfHourDate", "m.*")


def half_hour_rejects(responses: DataFrame) -> DataFrame:
    """Half-hour metric rows refused for a measure that is no number."""
    return refused(_half_hour_metrics(responses), _bad(HALF_HOUR_MEASURES))


def half_hour_rows(responses: DataFrame, before=None) -> DataFrame:
    """Half-hour metric rows of each request day's latest good report,
    kept only when the half hour parses and falls on the request day.
    ``before`` restricts to request days before that day."""
    return _half_hour_metrics(responses, before).where(~_any_bad(HALF_HOUR_MEASURES)).select(
        stable_id("request_date", "rec_pos", "m_pos").alias("id"), "halfHourDate",
        blank_as_zero("avgDishAmountPerReceipt").alias("avgDishAmountPerReceipt"),
        blank_as_zero("avgReceipt").alias("avgReceipt"), "deliveryType",
        blank_as_zero("dishAmount").alias("dishAmount"), blank_as_zero("orderCount").alias("orderCount"))


def half_hour_peaks(responses: DataFrame) -> DataFrame:
    """Average orders per weekday (1 Monday .. 7 Sunday), 'HH:mm' slot and
    delivery type over the days having a row."""
    h = half_hour_rows(responses)
    return (h.groupBy((F.weekday("halfHourDate") + 1).alias("weekday"),
                      F.date_format("halfHourDate", "HH:mm").alias("slot"), "deliveryType")
            .agg(F.count_distinct(F.to_date("halfHourDate")).alias("days"), F.sum("orderCount").alias("_orders"))
            .select("weekday", "slot", "deliveryType", "days", (F.col("_orders") / F.col("days")).alias("avg_order_count")))


LOYALTY_REGION = text_fields("region", "orderCount")
LOYALTY_ROW = text_fields("date", "metricType", "newGuestCount", "orderCountPerGuest", "totalOrderCount",
                          nested={"regions": text_fields(nested={"region": T.ArrayType(LOYALTY_REGION)})})
LOYALTY_TOTALS = ("newGuestCount", "orderCountPerGuest", "totalOrderCount")


def _loyalty_regions(responses: DataFrame) -> DataFrame:
    r = records_of(responses, "delivery_loyalty", ["rows", "row"], LOYALTY_ROW, scope=["request_date", "param"],
                   carry=["param"])
    return r.select("request_date", "param", "rec_pos", "date", "metricType", *LOYALTY_TOTALS,
                    F.posexplode("regions.region").alias("g_pos", "g"))


def loyalty_rejects(responses: DataFrame) -> DataFrame:
    """Region rows refused for a day total or an order count that is no number."""
    return refused(_loyalty_regions(responses), _bad(LOYALTY_TOTALS) | {"bad_orderCount": bad_number(F.col("g.orderCount"))})


def loyalty_rows(responses: DataFrame) -> DataFrame:
    """Loyalty metrics per date, metric type and region from the latest
    good response per request day and swept metric type. Day totals repeat
    on every region row; a row without regions gives nothing."""
    g = _loyalty_regions(responses).where(~_any_bad(LOYALTY_TOTALS) & ~bad_number(F.col("g.orderCount")))
    name = F.col("g.region")
    return g.select(
        stable_id("request_date", "param", "rec_pos", "g_pos").alias("id"), dotted_date("date").alias("date"),
        "metricType", *[blank_as_zero(c).alias(c) for c in LOYALTY_TOTALS],
        default_text(name, UNKNOWN_REGION, blank=True).alias("region"),
        blank_as_zero(F.col("g.orderCount")).alias("regionOrderCount"))


REGION_MEASURES = ("averageDeliveryTime", "deliveredOrdersPercent", "maxOrderCountDay", "orderCount")


def _region_records(responses: DataFrame) -> DataFrame:
    return records_of(responses, "delivery_regions", "row", text_fields("region", *REGION_MEASURES))


def region_rejects(responses: DataFrame) -> DataFrame:
    """Regions refused for a measure that is no number."""
    return refused(_region_records(responses), _bad(REGION_MEASURES))


def delivery_regions(responses: DataFrame) -> DataFrame:
    """Delivery measures per region from the latest good region report; bad measures reject the row."""
    return _region_records(responses).where(~_any_bad(REGION_MEASURES)).select(
        stable_id("response_id", "rec_pos").alias("id"), *[blank_as_zero(c).alias(c) for c in REGION_MEASURES],
        default_text("region", "").alias("region"))


CYCLE_MEASURES = ("pizzaTime", "cuttingTime", "onShelfTime", "inRestaurantTime", "onTheWayTime", "totalTime")


def _cycle_records(responses: DataFrame) -> DataFrame:
    return records_of(responses, "order_cycle", "row", text_fields("metricType", *CYCLE_MEASURES))


def cycle_rejects(responses: DataFrame) -> DataFrame:
    """Order-cycle rows refused for a duration that is no number."""
    return refused(_cycle_records(responses), _bad(CYCLE_MEASURES))


def order_cycle(responses: DataFrame) -> DataFrame:
    """Order-cycle stage durations per metric type from the latest good report; bad numbers reject the row."""
    return _cycle_records(responses).where(~_any_bad(CYCLE_MEASURES)).select(
        stable_id("response_id", "rec_pos").alias("id"), default_text("metricType", "").alias("metricType"),
        *[blank_as_zero(c).alias(c) for c in CYCLE_MEASURES])


def report_fields(responses: DataFrame, feed: str = "delivery_consolidated") -> DataFrame:
    """Every record of every good report response of ``feed`` as a map from
    child tag to text, unknown tags included: shows fields a report starts
    sending before any typed schema knows them."""
    parsed = payloads.xml_map_records(payloads.of_feed(responses, feed), ["rows", "row"])
    return (parsed.where("good")
            .select("response_id", "request_date", F.posexplode("records").alias("rec_pos", "fields")))


# ---------------------------------------------------------------- jobs

def _r(spark, root):
    return read_table(spark, root, "feed_responses")


def feed_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated delivery table after upserting every landed report on date."""
    return delivery_daily(_r(spark, root))


def backfill_delivery_daily(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated delivery table rebuilt from all landed reports."""
    return delivery_daily(_r(spark, root))


def feed_courier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Courier metrics after loading every landed request day."""
    return courier_rows(_r(spark, root))


def backfill_courier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Courier metrics history rebuilt from all landed daily reports."""
    return courier_rows(_r(spark, root))


def courier_performance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Couriers ranked by order-weighted average delivery time."""
    return courier_ranking(_r(spark, root))


def feed_delivery_half_hour(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly delivery measures after loading every landed request day."""
    return half_hour_rows(_r(spark, root))


def backfill_delivery_half_hour(spark: SparkSession, root: str, run_day=None) -> DataFrame:
    """Half-hour history for request days before ``run_day`` (default: the
    day after the last request day, so every landed day is covered)."""
    return half_hour_rows(_r(spark, root), before=run_day)


def delivery_half_hour_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Average orders per weekday, half-hour slot and delivery type."""
    return half_hour_peaks(_r(spark, root))


def feed_delivery_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Guest loyalty metrics after loading both metric types for every landed request day."""
    return loyalty_rows(_r(spark, root))


def backfill_delivery_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Guest loyalty history rebuilt from all landed reports."""
    return loyalty_rows(_r(spark, root))


def feed_delivery_regions(spark: SparkSession, root: str) -> DataFrame:
    """Delivery measures per region from the latest good report."""
    return delivery_regions(_r(spark, root))


def feed_order_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Order-cycle stage durations per metric type from the latest good report."""
    return order_cycle(_r(spark, root))


def src_xml_dynamic_row(spark: SparkSession, root: str) -> DataFrame:
    """Every consolidated delivery report record as a tag-to-text map, unknown tags included."""
    return report_fields(_r(spark, root))
