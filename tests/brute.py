"""Straightforward single-process versions of the response feeds, used only
to check the Spark jobs: every response is parsed with the standard library
and records are picked by plain loops."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
import xml.etree.ElementTree as ET

import duckdb

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
PLAIN = re.compile(r"^[+-]?\d+(\.\d+)?$")


def responses(root: str, feed: str):
    con = duckdb.connect()
    cols = "response_id, request_date, param, fetched_at, status, body"
    return con.execute(f"SELECT {cols} FROM read_parquet('{root}/feed_responses.parquet') WHERE feed = ?",
                       [feed]).fetchall()


def parse_xml(body):
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def parse_json(body, kind):
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, kind) else None


def latest_good(rows, parse, scope=lambda r: None):
    best = {}
    for r in rows:
        if r[4] != 200:
            continue
        doc = parse(r[5])
        if doc is None:
            continue
        key = scope(r)
        if key not in best or (r[3], r[0]) > (best[key][0][3], best[key][0][0]):
            best[key] = (r, doc)
    return list(best.values())


def text(e, tag):
    c = e.find(tag)
    if c is None:
        return None
    return c.text if c.text is not None else ""


def blank0(v):
    """Missing or empty -> 0.0; a number -> float; else the marker 'bad'."""
    if v is None or v == "":
        return 0.0
    return float(v) if NUM.match(v) else "bad"


def num(v):
    return float(v) if v is not None and NUM.match(v) else None


def whole(v):
    if v is None or not NUM.match(v):
        return None
    return int(decimal.Decimal(v.strip()))


def flag(v):
    return v == "true"


def last_wins(rows, key):
    out = {}
    for r in rows:
        out[key(r)] = r
    return list(out.values())


def lower(v):
    return v.lower() if v is not None else None


# ---------------------------------------------------------------- feeds

def attendance_types(root):
    (r, doc), = latest_good(responses(root, "attendance_types"), parse_xml)
    rows = [(text(e, "code"), text(e, "name"), flag(text(e, "deleted"))) for e in doc.iter("attendanceType")]
    return last_wins(rows, lambda x: x[0])


def employee_roles(root):
    (r, doc), = latest_good(responses(root, "employee_roles"), parse_xml)
    rows = [e for e in doc.iter("role") if text(e, "id")]
    rows = last_wins(rows, lambda e: text(e, "id").lower())
    out = []
    for e in rows:
        pay, sal = blank0(text(e, "paymentPerHour")), blank0(text(e, "steadySalary"))
        if "bad" in (pay, sal):
            continue
        out.append((text(e, "id").lower(), text(e, "code"), text(e, "name"), pay, sal, text(e, "scheduleType"),
                    flag(text(e, "deleted"))))
    return out


def schedule_types(root):
    (r, doc), = latest_good(responses(root, "schedule_types"), parse_xml)
    rows = last_wins(list(doc.iter("scheduleType")), lambda e: lower(text(e, "id")))
    return [(lower(text(e, "id")), text(e, "code"), text(e, "name"), text(e, "startTime"),
             whole(text(e, "lengthMinutes")), text(e, "comment"), flag(text(e, "overtime")),
             flag(text(e, "deleted"))) for e in rows]


def report_presets(root):
    (r, doc), = latest_good(responses(root, "report_presets"), parse_xml)
    rows = last_wins(list(doc.iter("storeReportPreset")), lambda e: text(e, "id"))
    out = []
    for e in rows:
        tt = e.find("transactionTypes")
        items = [i.text for i in tt.findall("i") if i.text] if tt is not None else []
        dd = next(iter(e.iter("dataDirection")), None)
        out.append((text(e, "id"), text(e, "name"), text(e, "comment"),
                    (dd.text or "") if dd is not None else None, ", ".join(items)))
    return out


def employees(root):
    (r, doc), = latest_good(responses(root, "employees"), parse_xml)
    rows = last_wins([e for e in doc.findall("employee") if text(e, "id")], lambda e: text(e, "id").lower())
    out = []
    for e in rows:
        out.append((text(e, "id").lower(), text(e, "code"), text(e, "name"), text(e, "login"),
                    lower(text(e, "mainRoleId")), text(e, "rolesIds"), text(e, "mainRoleCode"), text(e, "roleCodes"),
                    text(e, "cardNumber"), text(e, "taxpayerIdNumber"), text(e, "snils"),
                    text(e, "preferredDepartmentCode"), text(e, "departmentCodes"),
                    *[flag(text(e, f)) for f in ("deleted", "supplier", "employee", "client", "representsStore")],
                    text(e, "publicExternalData") or ""))
    return out


def suppliers(root):
    (r, doc), = latest_good(responses(root, "suppliers"), parse_xml)

    def s(e, tag):
        v = text(e, tag)
        return None if v is None or v == "" else v.strip()

    out = []
    for e in doc.findall("employee"):
        out.append((lower(s(e, "id")), s(e, "code"), s(e, "name"), s(e, "login"), s(e, "taxpayerIdNumber"),
                    *[s(e, f) == "true" for f in ("deleted", "supplier", "employee", "client", "representsStore")],
                    lower(s(e, "representedStoreId")), s(e, "publicExternalData")))
    return out


def order_cycle(root):
    (r, doc), = latest_good(responses(root, "order_cycle"), parse_xml)
    out = []
    for e in doc.iter("row"):
        vals = [blank0(text(e, t)) for t in ("pizzaTime", "cuttingTime", "onShelfTime", "inRestaurantTime",
                                              "onTheWayTime", "totalTime")]
        if "bad" in vals:
            continue
        out.append((text(e, "metricType") or "", *vals))
    return out


def courier_metrics(root):
    out = []
    for r, doc in latest_good(responses(root, "delivery_couriers"), parse_xml, lambda r: r[1]):
        for row in doc.iter("row"):
            for m in row.iter("metric"):
                vals = [blank0(text(m, t)) for t in ("totalTime", "onTheWayTime", "doubleOrders", "tripleOrders",
                                                      "orderCount")]
                if "bad" in vals:
                    continue
                out.append((text(row, "courier"), text(m, "metricType"), *vals, r[1]))
    return out


def delivery_daily(root):
    measures = ("orderCount", "avgReceipt", "orderCountCourier", "orderCountPickup", "revenue", "ratioCostWriteoff",
                "planExecutionPercent", "dishAmount", "dishAmountPerOrder")
    best = {}
    for r in responses(root, "delivery_consolidated"):
        doc = parse_xml(r[5]) if r[4] == 200 else None
        if doc is None:
            continue
        for pos, row in enumerate(doc.iter("row")):
            try:
                d = dt.datetime.strptime(text(row, "date") or "", "%d.%m.%Y").date()
            except ValueError:
                continue
            key = (r[3], r[0], pos)
            if d not in best or key > best[d][0]:
                best[d] = (key, (d, *[num(text(row, m)) for m in measures]))
    return [v[1] for v in best.values()]


def accounts(root):
    (r, doc), = latest_good(responses(root, "accounts"), lambda b: parse_json(b, list))
    return [(lower(a.get("id")), lower(a.get("accountParentId")), lower(a.get("parentCorporateId")), a.get("code"),
             a.get("deleted"), a.get("name"), a.get("type"), a.get("system"), a.get("customTransactionsAllowed"))
            for a in doc]


def counterparty_balances(root):
    out = []
    for r, doc in latest_good(responses(root, "counterparty_balances"), lambda b: parse_json(b, list),
                              lambda r: r[1]):
        for a in doc:
            v = a.get("sum")
            s = None
            if v is not None and not isinstance(v, bool) and NUM.match(str(v)):
                s = decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            out.append((a.get("account"), a.get("counteragent") if a.get("counteragent") is not None else "",
                        a.get("department"), s, dt.datetime.combine(r[1], dt.time(23, 59, 59))))
    return out


def payload_triage(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT response_id, feed, request_date, status, body "
                       f"FROM read_parquet('{root}/feed_responses.parquet')").fetchall()
    kinds = {"accounts": list, "payment_types": list, "counterparty_balances": list, "price_categories": dict}
    out = []
    for rid, feed, day, status, body in rows:
        if status != 200:
            reason = "http_status"
        elif feed in kinds:
            try:
                v = json.loads(body)
                reason = None if isinstance(v, kinds[feed]) else "wrong_shape"
            except ValueError:
                reason = "malformed"
        else:
            reason = None if parse_xml(body) is not None else "malformed"
        if reason:
            out.append((rid, feed, day, status, reason))
    return out


def iso_local(v):
    if v is None or not re.match(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$", v):
        return None
    try:
        return dt.datetime.fromisoformat(v[:26] if "." in v[:26] else v[:19]).replace(tzinfo=None)
    except ValueError:
        return None


def half_hour(root):
    out = []
    for r, doc in latest_good(responses(root, "delivery_half_hour"), parse_xml, lambda r: r[1]):
        for row in doc.iter("row"):
            try:
                t = dt.datetime.strptime(text(row, "halfHourDate") or "", "%d.%m.%Y %H:%M")
            except ValueError:
                continue
            if t.date() != r[1]:
                continue
            for m in row.iter("metric"):
                vals = {k: blank0(text(m, k)) for k in ("avgDishAmountPerReceipt", "avgReceipt", "dishAmount",
                                                         "orderCount")}
                if "bad" in vals.values():
                    continue
                out.append((t, vals["avgDishAmountPerReceipt"], vals["avgReceipt"], text(m, "deliveryType"),
                            vals["dishAmount"], vals["orderCount"]))
    return out


def loyalty(root):
    out = []
    for r, doc in latest_good(responses(root, "delivery_loyalty"), parse_xml, lambda r: (r[1], r[2])):
        for row in doc.iter("row"):
            totals = [blank0(text(row, k)) for k in ("newGuestCount", "orderCountPerGuest", "totalOrderCount")]
            if "bad" in totals:
                continue
            try:
                d = dt.datetime.strptime(text(row, "date") or "", "%d.%m.%Y").date()
            except ValueError:
                d = None
            regions = row.find("regions")
            for g in (regions.findall("region") if regions is not None else []):
                n = blank0(text(g, "orderCount"))
                if n == "bad":
                    continue
                out.append((d, text(row, "metricType"), *totals, text(g, "region") or "Неизвестно", n))
    return out


def delivery_regions(root):
    (r, doc), = latest_good(responses(root, "delivery_regions"), parse_xml)
    out = []
    for e in doc.iter("row"):
        vals = [blank0(text(e, t)) for t in ("averageDeliveryTime", "deliveredOrdersPercent", "maxOrderCountDay",
                                              "orderCount")]
        if "bad" not in vals:
            out.append((*vals, text(e, "region") or ""))
    return out


def employee_availability(root):
    (r, doc), = latest_good(responses(root, "employee_availability"), parse_xml)
    return [(text(e, "employeeId").lower(), iso_local(text(e, "dateFrom")), iso_local(text(e, "dateTo")))
            for e in doc.iter("availability") if text(e, "employeeId")]


def employee_shifts(root):
    (r, doc), = latest_good(responses(root, "employee_shifts"), parse_xml)
    rows = last_wins([e for e in doc.iter("schedule") if text(e, "id")], lambda e: text(e, "id").lower())
    out = []
    for e in rows:
        npm = text(e, "nonPaidMinutes")
        if npm not in (None, "") and not NUM.match(npm):
            continue
        out.append((text(e, "id").lower(), lower(text(e, "employeeId")), lower(text(e, "roleId")),
                    iso_local(text(e, "dateFrom")), iso_local(text(e, "dateTo")), text(e, "scheduleTypeCode"),
                    text(e, "scheduleTypeId"), whole(npm) if npm else 0, lower(text(e, "departmentId")),
                    text(e, "departmentName")))
    return out


def employee_salaries(root):
    (r, doc), = latest_good(responses(root, "employee_salaries"), parse_xml)
    out = []
    for e in doc.iter("salary"):
        p = blank0(text(e, "payment"))
        if p == "bad":
            continue
        try:
            d = dt.date.fromisoformat((text(e, "dateFrom") or "")[:10])
        except ValueError:
            d = None
        out.append((lower(text(e, "employeeId")), d, p))
    return out


def product_types(root):
    (r, doc), = latest_good(responses(root, "product_types"), parse_xml)
    fields = ("num", "code", "name", "productType", "cookingPlaceType", "mainUnit", "productCategory")
    rows = last_wins(doc.findall("productDto"), lambda e: lower(text(e, "id")))
    return [(lower(text(e, "id")), *[text(e, f) for f in fields]) for e in rows]


def payment_types(root):
    (r, doc), = latest_good(responses(root, "payment_types"), lambda b: parse_json(b, list))
    return [(lower(a.get("id")), a.get("rootType"), a.get("deleted"), a.get("code"), a.get("name")) for a in doc]


def price_categories(root):
    (r, doc), = latest_good(responses(root, "price_categories"), lambda b: parse_json(b, dict))
    rows = last_wins(doc.get("response") or [], lambda a: lower(a.get("id")))
    out = []
    for a in rows:
        ps = a.get("pricingStrategy") or {}
        v = ps.get("percent") if ps.get("percent") is not None else ps.get("delta")
        v = decimal.Decimal(str(v if v is not None else 0)).quantize(decimal.Decimal("0.01"),
                                                                       rounding=decimal.ROUND_HALF_UP)
        out.append((lower(a.get("id")), a.get("name"), a.get("code"), a.get("deleted"), a.get("assignableManually"),
                    ps.get("type"), v))
    return out
