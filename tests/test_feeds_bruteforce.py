"""Response feeds against a plain single-process parse of the same
responses (see ``tests/brute.py``)."""

from __future__ import annotations

import duckdb
import pytest

from larder.plans import delivery, staff
from larder.sources.payloads import payload_triage
from larder.sources.landing import read_table
from tests import brute
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_triage_matches_plain_parse(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(payload_triage(read_table(spark, root, "feed_responses")), brute.payload_triage(root))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_generated_ids_unique_and_stable(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    responses = read_table(spark, root, "feed_responses")
    for job in (delivery.courier_rows, delivery.half_hour_rows, delivery.loyalty_rows, delivery.order_cycle,
                delivery.delivery_regions, staff.employee_salaries):
        first = job(responses).select("id").collect()
        again = job(responses).select("id").collect()
        ids = [r[0] for r in first]
        assert None not in ids and len(ids) == len(set(ids)), job.__name__
        assert sorted(ids) == sorted(r[0] for r in again), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_fields_keep_every_tag(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = delivery.report_fields(read_table(spark, root, "feed_responses")).collect()
    want = []
    for r in brute.responses(root, "delivery_consolidated"):
        doc = brute.parse_xml(r[5]) if r[4] == 200 else None
        if doc is None:
            continue
        for pos, row in enumerate(doc.iter("row")):
            want.append((r[0], pos, tuple(sorted((c.tag, c.text or "") for c in row))))
    assert sorted((g.response_id, g.rec_pos, tuple(sorted(g.fields.items()))) for g in got) == sorted(want)
