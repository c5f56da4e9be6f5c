"""Account roll-up and ingredient use against plain loops and SQL, on made-up records with odd ones among them."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import duckdb
import pytest

from larder.operators.hierarchy import rolled_up


@pytest.mark.parametrize("seed", range(4))
def test_totals_count_each_node_below_once(spark, seed):
    rng = random.Random(seed)
    # Chains, cycles with tails, a node above itself, unknown parents and roots.
    parent = {k: rng.choice([k - 1, k - 1, k // 2, rng.randrange(40), 99, None]) for k in range(40)}
    values = {k: rng.randrange(1, 100) for k in parent}
    frame = spark.createDataFrame([(k, parent[k], values[k]) for k in parent], "k long, up long, v long")
    want = defaultdict(int)
    for k in parent:
        above, at = set(), k
        while at in parent and at not in above:
            above.add(at)
            at = parent[at]
        for x in above:
            want[x] += values[k]
    assert {r["k"]: r["total_v"] for r in rolled_up(frame, "k", "up", ["v"]).collect()} == want


def _accounts(day: int, elements: list) -> tuple:
    return (day, "accounts", dt.date(2024, 1, day), None, None, None, dt.datetime(2024, 1, day), 200, json.dumps(elements))


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _plain_usage(events, charts, moves) -> dict:
    found = defaultdict(lambda: [0.0, 0.0])
    last_event, last_chart = {}, {}
    for e in sorted(events, key=lambda e: (e["revision"], e["position"])):
        last_event[e["id"].lower()] = e
    for c in sorted(charts, key=lambda c: (c["landed_at"], c["fetch_id"], c["position"])):
        last_chart[c["id"].lower()] = c
    for e in last_event.values():
        dish = next((a["value"] for a in e["attributes"] if a["name"] == "productId"), None)
        count = {"dishAdded": 1, "dishDeleted": -1}.get(e["type"])
        if not dish or not count or not e["date"] or "T" not in e["date"]:
            continue
        day, valid = e["date"][:10], []
        for id, c in last_chart.items():
            if (c["assembledProductId"] or "").lower() == dish.lower() and (_number(c["assembledAmount"]) or 0) > 0 and c["dateFrom"] and c["dateFrom"][:10] <= day and (not c["dateTo"] or c["dateTo"][:10] >= day):
                valid.append((c["dateFrom"][:10], id))
        month = dt.date.fromisoformat(day).replace(day=1)
        if not valid:
            found[month, dish.lower()][0] += count
            continue
        chart = last_chart[max(valid)[1]]
        for item in chart["items"]:
            if item["productId"] and _number(item["amountIn"]) is not None:
                found[month, item["productId"].lower()][0] += count * _number(item["amountIn"]) / _number(chart["assembledAmount"])
    for m in {(m["fetch_id"], m["position"]): m for m in moves}.values():
        if m["incoming"] is False and m["documentType"] != "INTERNAL_TRANSFER" and m["date"] and m["amount"] is not None and m["product"]:
            found[m["date"].replace(day=1), m["product"].lower()][1] += m["amount"]
    return found
