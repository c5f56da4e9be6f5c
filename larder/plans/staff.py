"""Staff: attendances, employees, roles, shifts, salaries, availability and
attendance types, plus labour reports.

Attendances land as typed records in ``attendance_feed``; the other staff
feeds are XML list responses in ``feed_responses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.clean import (bad_number, blank_as_zero, date_prefix, default_text, flag, is_blank, iso_local,
                                    nullable_int, number, strip, uuid_key)
from larder.operators.dedup import first
from larder.operators.intervals import spans_within, split_by_day
from larder.operators.quality import refused
from larder.plans.xmlfeeds import last_per_key, non_empty, records_of, stable_id, text_fields
from larder.sources.landing import read_table

ATTENDANCE_ORDER = ("landed_at", "fetch_id", "position")


# ---------------------------------------------------------------- attendances

def first_attendances(attendance_feed: DataFrame, start=None, end=None) -> DataFrame:
    """First record per attendance id (least landed_at, fetch_id,
    position), optionally over request days in [start, end]."""
    a = attendance_feed
    if start is not None:
        a = a.where(F.col("request_date") >= F.lit(start).cast("date"))
    if end is not None:
        a = a.where(F.col("request_date") <= F.lit(end).cast("date"))
    return first(a.withColumn("_id", uuid_key("id")), ["_id"], ATTENDANCE_ORDER)


def clean_attendances(rows: DataFrame) -> DataFrame:
    """Typed attendance rows: ISO times, pay fields lifted from the optional details, ids lower-cased."""
    pd = F.col("paymentDetails")
    return rows.select(
        uuid_key("id").alias("id"), uuid_key("employeeId").alias("employeeId"), uuid_key("roleId").alias("roleId"),
        iso_local("dateFrom").alias("dateFrom"), iso_local("dateTo").alias("dateTo"), "attendanceType",
        uuid_key("departmentId").alias("departmentId"), "departmentName",
        nullable_int(pd.getField("regularPayedMinutes")).alias("regularPayedMinutes"),
        number(pd.getField("regularPaymentSum")).alias("regularPaymentSum"),
        nullable_int(pd.getField("overtimePayedMinutes")).alias("overtimePayedMinutes"),
        number(pd.getField("overtimePayedSum")).alias("overtimePayedSum"),
        number(pd.getField("otherPaymentsSum")).alias("otherPaymentsSum"),
        iso_local("created").alias("created"), iso_local("modified").alias("modified"))


def attendances(attendance_feed: DataFrame, start=None, end=None) -> DataFrame:
    """Each attendance id's first record, typed."""
    return clean_attendances(first_attendances(attendance_feed, start, end))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _minutes(start: str, end: str) -> F.Column:
    """Whole minutes from ``start`` to ``end``."""
    return F.expr(f"timestampdiff(MINUTE, {start}, {end})")


def labor_cost_daily(attendance_feed: DataFrame) -> DataFrame:
    """Paid minutes and pay per department and work day."""
    a = attendances(attendance_feed).where(F.col("dateFrom").isNotNull())
    return (a.groupBy("departmentId", F.to_date("dateFrom").alias("work_date"))
            .agg(F.count(F.lit(1)).alias("attendances"),
                 F.sum(_zero("regularPayedMinutes")).cast("bigint").alias("regular_minutes"),
                 F.sum(_zero("overtimePayedMinutes")).cast("bigint").alias("overtime_minutes"),
                 F.sum(_zero("regularPaymentSum") + _zero("overtimePayedSum") + _zero("otherPaymentsSum")).alias("total_pay")))


# ---------------------------------------------------------------- XML staff feeds

def employee_availability(responses: DataFrame) -> DataFrame:
    """Availability intervals from the latest good list; rows without an employee id are dropped."""
    r = records_of(responses, "employee_availability", "availability",
                   text_fields("employeeId", "dateFrom", "dateTo"))
    return (r.where(non_empty("employeeId"))
            .select(uuid_key("employeeId").alias("employeeId"), iso_local("dateFrom").alias("dateFrom"),
                    iso_local("dateTo").alias("dateTo")))


def _role_records(responses: DataFrame) -> DataFrame:
    r = records_of(responses, "employee_roles", "role",
                   text_fields("id", "code", "name", "paymentPerHour", "steadySalary", "scheduleType", "deleted"))
    return last_per_key(r.where(non_empty("id")).withColumn("_key", uuid_key("id")), "_key")


def employee_role_rejects(responses: DataFrame) -> DataFrame:
    """Roles refused for a rate or salary that is no number."""
    return refused(_role_records(responses), {f"bad_{c}": bad_number(c) for c in ("paymentPerHour", "steadySalary")})


def employee_roles(responses: DataFrame) -> DataFrame:
    """Roles with hourly rate and salary (missing as 0); a repeated id keeps its last element."""
    r = _role_records(responses).where(~bad_number("paymentPerHour") & ~bad_number("steadySalary"))
    return r.select(F.col("_key").alias("id"), "code", "name", blank_as_zero("paymentPerHour").alias("paymentPerHour"),
                    blank_as_zero("steadySalary").alias("steadySalary"), "scheduleType",
                    flag("deleted").alias("deleted"))


def _salary_records(responses: DataFrame) -> DataFrame:
    return records_of(responses, "employee_salaries", "salary", text_fields("employeeId", "dateFrom", "payment"))


def employee_salary_rejects(responses: DataFrame) -> DataFrame:
    """Salary rows refused for a payment that is no number."""
    return refused(_salary_records(responses), {"bad_payment": bad_number("payment")})


def salary_rows(responses: DataFrame) -> DataFrame:
    """Salary rows from the latest good list, with a repeatable id; bad payments reject the row."""
    return _salary_records(responses).where(~bad_number("payment")).select(
        stable_id("response_id", "rec_pos").alias("id"), uuid_key("employeeId").alias("employeeId"),
        date_prefix("dateFrom").alias("dateFrom"), blank_as_zero("payment").alias("payment"))


def employee_salaries(responses: DataFrame) -> DataFrame:
    """Salaries by effective date from the latest good list."""
    return salary_rows(responses)


def current_salary(responses: DataFrame, as_of="2024-03-31") -> DataFrame:
    """Salary in force on ``as_of``: the row with the greatest effective
    date on or before it, the greatest payment among rows of that date."""
    s = salary_rows(responses).where(F.col("dateFrom").isNotNull()
                                     & (F.col("dateFrom") <= F.lit(as_of).cast("date")))
    best = F.max(F.struct("dateFrom", "payment"))
    return (s.groupBy("employeeId").agg(best.alias("_b"))
            .select("employeeId", F.col("_b.dateFrom").alias("effective_from"), F.col("_b.payment").alias("payment")))


SHIFT_FIELDS = ("id", "employeeId", "roleId", "dateFrom", "dateTo", "scheduleTypeCode", "scheduleTypeId",
                "nonPaidMinutes", "departmentId", "departmentName")


def _shift_records(responses: DataFrame) -> DataFrame:
    """The last element of each shift id, with its unpaid minutes as ``minutes`` (NULL for other text than an integer)."""
    r = records_of(responses, "employee_shifts", "schedule", text_fields(*SHIFT_FIELDS))
    minutes = F.when(F.col("nonPaidMinutes").rlike(r"^\s*[+-]?\d+\s*$"), F.trim("nonPaidMinutes").try_cast("int"))
    minutes = F.when(is_blank("nonPaidMinutes"), F.lit(0)).otherwise(minutes)
    return last_per_key(r.where(non_empty("id")).withColumn("_key", uuid_key("id")), "_key").withColumn("minutes", minutes)


def employee_shift_rejects(responses: DataFrame) -> DataFrame:
    """Shifts refused for unpaid minutes that are no integer."""
    return refused(_shift_records(responses), {"bad_nonPaidMinutes": F.col("minutes").isNull()})


def employee_shifts(responses: DataFrame) -> DataFrame:
    """Scheduled shifts from the latest good list; a repeated id keeps its last element."""
    r = _shift_records(responses).where(F.col("minutes").isNotNull())
    return r.select(
        F.col("_key").alias("id"), uuid_key("employeeId").alias("employeeId"), uuid_key("roleId").alias("roleId"),
        iso_local("dateFrom").alias("dateFrom"), iso_local("dateTo").alias("dateTo"), "scheduleTypeCode",
        "scheduleTypeId", F.col("minutes").alias("nonPaidMinutes"),
        uuid_key("departmentId").alias("departmentId"), "departmentName")


EMPLOYEE_TEXT = ("id", "code", "name", "login", "mainRoleId", "mainRoleCode", "cardNumber", "taxpayerIdNumber",
                 "snils", "preferredDepartmentCode", "deleted", "supplier", "employee", "client",
                 "representsStore", "publicExternalData")
EMPLOYEE_LISTS = ("rolesIds", "roleCodes", "departmentCodes")
FLAGS = ("deleted", "supplier", "employee", "client", "representsStore")


def employees(responses: DataFrame) -> DataFrame:
    """Staff records with flags and first values of repeated tags; a repeated id keeps its last element."""
    r = records_of(responses, "employees", ["employee"], text_fields(*EMPLOYEE_TEXT, arrays=EMPLOYEE_LISTS))
    r = last_per_key(r.where(non_empty("id")).withColumn("_key", uuid_key("id")), "_key")
    return r.select(
        F.col("_key").alias("id"), "code", "name", "login", uuid_key("mainRoleId").alias("mainRoleId"),
        F.get("rolesIds", 0).alias("rolesIds"), "mainRoleCode", F.get("roleCodes", 0).alias("roleCodes"),
        "cardNumber", "taxpayerIdNumber", "snils", "preferredDepartmentCode",
        F.get("departmentCodes", 0).alias("departmentCodes"),
        *[flag(c).alias(c) for c in FLAGS],
        default_text("publicExternalData", "", blank=True).alias("publicExternalData"))


SUPPLIER_TEXT = ("id", "code", "name", "login", "taxpayerIdNumber", "deleted", "supplier", "employee", "client",
                 "representsStore", "representedStoreId", "publicExternalData")


def suppliers(responses: DataFrame) -> DataFrame:
    """Suppliers (employee records of the supplier list), every field
    stripped: missing or empty -> NULL, white space only -> ''."""
    r = records_of(responses, "suppliers", ["employee"], text_fields(*SUPPLIER_TEXT))
    s = {c: strip(c, None) for c in SUPPLIER_TEXT}
    return r.select(
        F.lower(s["id"]).alias("id"), s["code"].alias("code"), s["name"].alias("name"), s["login"].alias("login"),
        s["taxpayerIdNumber"].alias("taxpayerIdNumber"),
        *[flag(s[c]).alias(c) for c in FLAGS],
        F.lower(s["representedStoreId"]).alias("representedStoreId"),
        s["publicExternalData"].alias("publicExternalData"))


def schedule_types(responses: DataFrame) -> DataFrame:
    """Shift templates with start time and whole-minute length; a repeated id keeps its last element."""
    r = records_of(responses, "schedule_types", "scheduleType",
                   text_fields("id", "code", "name", "startTime", "lengthMinutes", "comment", "overtime", "deleted"))
    r = last_per_key(r.withColumn("_key", uuid_key("id")), "_key")
    return r.select(F.col("_key").alias("id"), "code", "name", "startTime",
                    nullable_int("lengthMinutes").alias("lengthMinutes"), "comment",
                    flag("overtime").alias("overtime"), flag("deleted").alias("deleted"))


def attendance_types(responses: DataFrame) -> DataFrame:
    """Attendance codes with names and the deleted flag; a repeated code keeps its last element."""
    r = records_of(responses, "attendance_types", "attendanceType", text_fields("code", "name", "deleted"))
    r = last_per_key(r, "code")
    return r.select("code", "name", flag("deleted").alias("deleted"))


def attendance_vs_schedule(responses: DataFrame, attendance_feed: DataFrame) -> DataFrame:
    """Scheduled paid minutes against attended minutes per employee and day."""
    shifts = (employee_shifts(responses).where(F.col("dateFrom").isNotNull() & F.col("dateTo").isNotNull())
              .groupBy("employeeId", F.to_date("dateFrom").alias("work_date"))
              .agg(F.sum(_minutes("dateFrom", "dateTo") - F.col("nonPaidMinutes")).cast("bigint")
                   .alias("scheduled_minutes")))
    att = (attendances(attendance_feed).where(F.col("dateFrom").isNotNull() & F.col("dateTo").isNotNull())
           .groupBy("employeeId", F.to_date("dateFrom").alias("work_date"))
           .agg(F.sum(_minutes("dateFrom", "dateTo")).cast("bigint").alias("attended_minutes")))
    return (shifts.join(att, ["employeeId", "work_date"], "full")
            .select("employeeId", "work_date", F.coalesce("scheduled_minutes", F.lit(0)).alias("scheduled_minutes"),
                    F.coalesce("attended_minutes", F.lit(0)).alias("attended_minutes")))


# ---------------------------------------------------------------- jobs

def _r(spark, root):
    return read_table(spark, root, "feed_responses")


def outside_availability(responses: DataFrame) -> DataFrame:
    """Per employee and day, the scheduled minutes and those of them in which the employee is not available.

    Without any availability, all scheduled time is outside."""
    valid = non_empty("employeeId") & (F.col("dateFrom") < F.col("dateTo"))
    shifts = employee_shifts(responses).where(valid).select("employeeId", "dateFrom", "dateTo")
    available = employee_availability(responses).where(valid)
    spans = split_by_day(spans_within(shifts, available, "employeeId", "dateFrom", "dateTo"), "dateFrom", "dateTo", "work_date")
    minutes = F.expr("timestampdiff(MICROSECOND, dateFrom, dateTo) / 60000000")
    days = spans.groupBy("employeeId", "work_date").agg(F.sum(minutes).alias("scheduled_minutes"), F.sum(F.when(F.col("inside"), 0.0).otherwise(minutes)).alias("outside_minutes"))
    known = available.select("employeeId", F.lit(True).alias("_known")).distinct()
    return days.join(known, "employeeId", "left").select(
        "employeeId", "work_date", "scheduled_minutes", "outside_minutes", F.coalesce("_known", F.lit(False)).alias("has_availability"))


def shifts_outside_availability(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled time outside the hours that employees are available, by employee and day."""
    return outside_availability(read_table(spark, root, "feed_responses"))


def feed_attendances(spark: SparkSession, root: str) -> DataFrame:
    """Attendance table after the daily insert-if-absent loads: each id's
    first record."""
    return attendances(read_table(spark, root, "attendance_feed"))


def backfill_attendances(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The attendance table rebuilt over request days in [start, end] (default: all)."""
    return attendances(read_table(spark, root, "attendance_feed"), start, end)


def attendance_labor_cost_daily(spark: SparkSession, root: str) -> DataFrame:
    """Paid minutes and pay per department and work day."""
    return labor_cost_daily(read_table(spark, root, "attendance_feed"))


def attendance_vs_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled against attended minutes per employee and day."""
    return attendance_vs_schedule(_r(spark, root), read_table(spark, root, "attendance_feed"))


def feed_employee_availability(spark: SparkSession, root: str) -> DataFrame:
    """The employee availability table."""
    return employee_availability(_r(spark, root))


def feed_employee_roles(spark: SparkSession, root: str) -> DataFrame:
    """The employee roles table."""
    return employee_roles(_r(spark, root))


def feed_employee_salaries(spark: SparkSession, root: str) -> DataFrame:
    """The employee salaries table."""
    return employee_salaries(_r(spark, root))


def employee_current_salary(spark: SparkSession, root: str, as_of="2024-03-31") -> DataFrame:
    """Each employee's salary in force on ``as_of``."""
    return current_salary(_r(spark, root), as_of)


def feed_employee_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The employee shifts table."""
    return employee_shifts(_r(spark, root))


def feed_employees(spark: SparkSession, root: str) -> DataFrame:
    """The employees table."""
    return employees(_r(spark, root))


def feed_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """The suppliers table."""
    return suppliers(_r(spark, root))


def feed_schedule_types(spark: SparkSession, root: str) -> DataFrame:
    """The schedule types table."""
    return schedule_types(_r(spark, root))


def feed_attendance_types(spark: SparkSession, root: str) -> DataFrame:
    """The attendance types table."""
    return attendance_types(_r(spark, root))


# ---------------------------------------------------------------- the same results in plain SQL

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
_NUM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_ISO}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUM}') THEN TRY_CAST({c} AS DOUBLE) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_NUM}') THEN CAST(trunc(TRY_CAST({c} AS DECIMAL(38, 9))) AS INTEGER) END"


ATTENDANCES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(id) ORDER BY landed_at, fetch_id, position) AS rn
  FROM attendance_feed
)
SELECT lower(id) AS id, lower(employeeId) AS employeeId, lower(roleId) AS roleId,
       {_ts("dateFrom")} AS dateFrom, {_ts("dateTo")} AS dateTo, attendanceType,
       lower(departmentId) AS departmentId, departmentName,
       {_int("paymentDetails.regularPayedMinutes")} AS regularPayedMinutes,
       {_num("paymentDetails.regularPaymentSum")} AS regularPaymentSum,
       {_int("paymentDetails.overtimePayedMinutes")} AS overtimePayedMinutes,
       {_num("paymentDetails.overtimePayedSum")} AS overtimePayedSum,
       {_num("paymentDetails.otherPaymentsSum")} AS otherPaymentsSum,
       {_ts("created")} AS created, {_ts("modified")} AS modified
FROM ranked WHERE rn = 1
"""

LABOR_COST_DAILY_SQL = f"""
SELECT departmentId, CAST(dateFrom AS DATE) AS work_date, count(*) AS attendances,
       sum(coalesce(regularPayedMinutes, 0)) AS regular_minutes,
       sum(coalesce(overtimePayedMinutes, 0)) AS overtime_minutes,
       sum(coalesce(regularPaymentSum, 0) + coalesce(overtimePayedSum, 0) + coalesce(otherPaymentsSum, 0)) AS total_pay
FROM ({ATTENDANCES_SQL}) a WHERE dateFrom IS NOT NULL
GROUP BY ALL
"""
