"""Landed tables: declared schemas and readers.

Each landing table is read with a declared schema, so a job never depends on
inference and an empty folder still has a schema. Readers take the folder
holding the tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, DT, TS, B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                         T.DateType(), T.TimestampNTZType(), T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LANDING_COLUMNS = [("fetch_id", L), ("position", I), ("request_date", DT), ("landed_at", TS)]

LANDING_SCHEMAS: dict[str, T.StructType] = {
    "balance_feed": _struct(*LANDING_COLUMNS, ("product", S), ("store", S), ("amount", D), ("sum", D)),
    "store_docs": _struct(*LANDING_COLUMNS, ("date", S), ("sum", S), ("cost", S), ("documentSum", S),
                          ("type", S), ("incoming", S), ("documentType", S), ("documentId", S),
                          ("documentNum", S), ("primaryStore", S), ("secondaryAccount", S),
                          ("documentComment", S)),
    "till_sessions": _struct(*LANDING_COLUMNS, ("id", S), ("sessionNumber", D), ("fiscalNumber", D),
                             ("cashRegNumber", D), ("cashRegSerial", S), ("openDate", S), ("closeDate", S),
                             ("acceptDate", S), ("managerId", S), ("responsibleUserId", S),
                             ("sessionStartCash", D), ("payOrders", D), ("sumWriteoffOrders", D),
                             ("salesCash", D), ("salesCredit", D), ("salesCard", D), ("payIn", D),
                             ("payOut", D), ("payIncome", D), ("cashRemain", D), ("cashDiff", D),
                             ("sessionStatus", S), ("conceptionId", S), ("pointOfSaleId", S)),
    "attendance_feed": _struct(*LANDING_COLUMNS, ("id", S), ("employeeId", S), ("roleId", S), ("dateFrom", S),
                               ("dateTo", S), ("attendanceType", S), ("departmentId", S),
                               ("departmentName", S),
                               ("paymentDetails", _struct(("regularPayedMinutes", S), ("regularPaymentSum", S),
                                                          ("overtimePayedMinutes", S), ("overtimePayedSum", S),
                                                          ("otherPaymentsSum", S))),
                               ("created", S), ("modified", S)),
    "pos_event_feed": _struct(("revision", L), ("position", I), ("landed_at", TS), ("id", S), ("date", S),
                              ("type", S),
                              ("attributes", T.ArrayType(_struct(("name", S), ("value", S), ("type", S))))),
    "recipe_charts": _struct(("fetch_id", L), ("position", I), ("landed_at", TS), ("id", S),
                             ("assembledProductId", S), ("dateFrom", S), ("dateTo", S), ("assembledAmount", S),
                             ("productWriteoffStrategy", S), ("productSizeAssemblyStrategy", S),
                             ("technologyDescription", S), ("description", S), ("appearance", S),
                             ("organoleptic", S), ("outputComment", S),
                             ("items", T.ArrayType(_struct(
                                 ("id", S), ("sortWeight", D), ("productId", S), ("productSizeSpecification", S),
                                 ("amountIn", S), ("amountMiddle", S), ("amountOut", S), ("amountIn1", S),
                                 ("amountOut1", S), ("amountIn2", S), ("amountOut2", S), ("amountIn3", S),
                                 ("amountOut3", S), ("packageCount", S), ("packageTypeId", S))))),
    "feed_responses": _struct(("response_id", L), ("feed", S), ("request_date", DT), ("date_from", DT),
                              ("date_to", DT), ("param", S), ("fetched_at", TS), ("status", I), ("body", S)),
    "corporate_items": _struct(("id", S), ("parentId", S), ("code", S), ("name", S), ("type", S)),
    "menu_categories": _struct(("id", S), ("name", S), ("deleted", B)),
    "menu_groups": _struct(("id", S), ("name", S), ("description", S), ("code", S), ("num", S), ("parent", S),
                           ("deleted", B)),
    "menu_products": _struct(("id", S), ("code", S), ("name", S), ("type", S), ("num", S), ("parent", S),
                             ("category", S)),
}

#: Columns that identify one landed record; rows equal in them are copies of
#: one record landed more than once.
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "balance_feed": ("fetch_id", "position"),
    "store_docs": ("fetch_id", "position"),
    "till_sessions": ("fetch_id", "position"),
    "attendance_feed": ("fetch_id", "position"),
    "recipe_charts": ("fetch_id", "position"),
    "pos_event_feed": ("revision", "position"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed or source table ``name`` from the folder ``root``.

    Tables with a declared schema are read with it; others (static
    tables) with the schema stored in the files.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = LANDING_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def records(df: DataFrame, table: str) -> DataFrame:
    """One row per landed record: repeated landings of a record count once.

    A repeated landing is a whole-row copy (same record keys, same values),
    so a hash ``distinct`` drops it; it aggregates partially on the map side
    before the shuffle on all columns.
    """
    return df.distinct()


class Landing:
    """The landed tables in one folder. Where a run fetched its own responses,
    ``fetched`` is the table that holds them, read in place of the landed one."""

    def __init__(self, spark: SparkSession, root: str, fetched: str | None = None):
        self.spark = spark
        self.root = root
        self.fetched = fetched

    def table(self, name: str) -> DataFrame:
        """The landed table ``name`` of this folder, with its declared schema."""
        if name == "feed_responses" and self.fetched:
            return self.spark.read.schema(LANDING_SCHEMAS[name]).parquet(self.fetched)
        return read_table(self.spark, self.root, name)

    def records(self, name: str) -> DataFrame:
        """The landed table ``name`` with repeated landings dropped."""
        return records(self.table(name), name)
