"""Forecast of delivery orders per half hour, from a model that is learnt once and stored.

The model is a table of mean orders at four levels: all rows, the delivery type,
its half hour of the day, and that on one weekday. A mean over few days is
drawn towards the level above it. How strongly is chosen on the last of the
days to learn from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import delivery
from larder.session import checkpoint_dir, warehouse_dir
from larder.sources.landing import read_table

#: What a row of each level is known by, from the coarsest to the finest.
LEVELS = ((), ("deliveryType",), ("deliveryType", "slot"), ("deliveryType", "slot", "weekday"))
KEYS = LEVELS[-1]
#: How many rows of its own a mean needs to weigh as much as the level above; one is chosen.
STRENGTHS = (1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)


def orders_per_slot(responses: DataFrame) -> DataFrame:
    """Orders of each half hour and delivery type in the latest good reports."""
    return delivery.half_hour_rows(responses).groupBy("halfHourDate", "deliveryType").agg(F.sum("orderCount").alias("orders"))


def _known(rows: DataFrame) -> DataFrame:
    at = F.col("halfHourDate")
    return rows.withColumns({"slot": F.hour(at) * 2 + F.floor(F.minute(at) / 30).cast("int"), "weekday": F.weekday(at)})


def _same(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys))


def learn(orders: DataFrame, strengths: Sequence[float]) -> DataFrame:
    """The model for each strength: ``level``, its keys and ``means``, one per strength."""
    rows = _known(orders)
    total = rows.agg(F.avg("orders").alias("mean")).where("mean is not null")
    levels = [total.select(*(F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in KEYS), F.array(*[F.col("mean")] * len(strengths)).alias("means"))]
    mean = total.first()
    for keys, above in zip(LEVELS[1:], LEVELS, strict=False):
        own = rows.groupBy(*keys).agg(F.sum("orders").alias("sum"), F.count(F.lit(1)).alias("n")).alias("own")
        if above:
            own = own.join(levels[-1].alias("above"), _same("own", "above", above))
            drawn = lambda k: F.col("above.means")[k]
        else:
            drawn = lambda k: F.lit(mean[0] if mean else None)
        means = F.array(*((F.col("sum") + s * drawn(k)) / (F.col("n") + s) for k, s in enumerate(strengths)))
        levels.append(own.select(*(F.col(f"own.{k}") if k in keys else F.lit(None).cast(rows.schema[k].dataType).alias(k) for k in KEYS), means.alias("means")))
    return reduce(DataFrame.unionByName, (x.withColumn("level", F.lit(level)) for level, x in enumerate(levels)))


def forecast(model: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``forecasts`` to half hours and delivery types, from the finest level that knows them."""
    rows = _known(slots).alias("rows")
    found = []
    for level, keys in enumerate(LEVELS):
        part = model.where(F.col("level") == level).alias(f"l{level}")
        if keys:
            rows = rows.join(part, _same("rows", f"l{level}", keys), "left")
            found.append(F.col(f"l{level}.means"))
        else:
            mean = part.first()
            found.append(F.array(*map(F.lit, mean["means"])) if mean else F.lit(None).cast("array<double>"))
    return rows.select(*(F.col(f"rows.{c}") for c in slots.columns), F.coalesce(*reversed(found)).alias("forecasts"))


def train(orders: DataFrame, path: str) -> DataFrame:
    """Learn from ``orders`` (halfHourDate, deliveryType, orders), store the model at ``path`` and return it as stored.

    The strength is that with the least error on the last quarter of the days,
    when learnt from those before."""
    checkpoint_dir(orders.sparkSession)
    orders = orders.checkpoint()
    before, last = split_days(orders)
    tried = forecast(learn(before, STRENGTHS).checkpoint(), last)
    errors = tried.agg(*(F.sum(F.abs(F.col("forecasts")[k] - F.col("orders"))) for k in range(len(STRENGTHS)))).first()
    best = min(range(len(STRENGTHS)), key=lambda k: errors[k]) if errors[0] is not None else len(STRENGTHS) // 2
    learn(orders, STRENGTHS[best:best + 1]).write.mode("overwrite").parquet(path)
    return orders.sparkSession.read.parquet(path)


def split_days(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders of all but the latest quarter of the days, and those of that quarter, which has one day at least."""
    day = F.to_date("halfHourDate")
    days = sorted(r[0] for r in orders.select(day).distinct().collect())
    first = F.lit(days[-max(1, len(days) // 4)] if days else None).cast("date")
    return orders.where(day < first), orders.where(day >= first)


def forecast_days(spark: SparkSession, path: str, days: Sequence[dt.date]) -> DataFrame:
    """Orders expected on coming days, for every half hour and delivery type that the stored model knows."""
    model = spark.read.parquet(path)
    at = F.explode(F.array(*(F.lit(d).cast("timestamp_ntz") for d in days)))
    slots = model.where("level = 2").select("deliveryType", "slot", at.alias("day")).select(
        (F.col("day") + F.make_dt_interval(mins=F.col("slot") * 30)).alias("halfHourDate"), "deliveryType")
    return forecast(model, slots).select("halfHourDate", "deliveryType", F.col("forecasts")[0].alias("forecast"))


def order_demand_forecast(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Forecast and actual orders of the latest quarter of days, learnt from the days before.

    The model is stored at ``model``, by default beside the staged tables."""
    before, test = split_days(orders_per_slot(read_table(spark, root, "feed_responses")))
    stored = train(before, model or f"{warehouse_dir(spark).rstrip('/')}/larder/order_demand_model")
    found = forecast(stored, test).where(F.col("forecasts").isNotNull())
    return found.select("halfHourDate", "deliveryType", F.col("orders").alias("actual"), F.col("forecasts")[0].alias("forecast"))
