"""Order placement checked against a one-request-at-a-time plain Python reading of the rules."""

from __future__ import annotations

import decimal
import hashlib
import json
import os

import pytest

from orderflow.plans import intake
from orderflow.sources.tables import Tables

from test_request_rules import rule_issues, strip


def sequential_outcomes(t: Tables):
    roles = {r.id: r.role for r in t.staff_members.collect()}
    patron_ids = {r.id for r in t.patrons.collect()}
    patron_phones = {strip(r.phone) for r in t.patrons.collect() if r.phone is not None}
    stored = {r.key: r for r in t.request_keys.collect()}
    claimed, new_phones, out = {}, set(), {}
    for r in sorted(t.raw("order_requests").collect(), key=lambda r: r.seq):
        role = roles.get(r.staff_id)
        if role is None:
            out[r.request_id] = ("REJECTED", "UNAUTHORIZED", None, None, None)
            continue
        if role not in ("ADMIN", "MANAGER", "SERVICE"):
            out[r.request_id] = ("REJECTED", "FORBIDDEN", None, None, None)
            continue
        if rule_issues(r.body):
            out[r.request_id] = ("REJECTED", "VALIDATION_FAILED", None, None, None)
            continue
        key = r.idempotency_key if r.idempotency_key is not None and 1 <= len(r.idempotency_key) <= 200 else None
        if key is not None and key in stored:
            s = stored[key]
            same = s.endpoint == "POST /orders" and hashlib.sha256(r.body.encode()).hexdigest() == s.request_hash
            out[r.request_id] = ("REPLAY", None, None, None, None) if same else ("REJECTED", "VALIDATION_FAILED", None, None, None)
            continue
        if key is not None and key in claimed:
            same = claimed[key] == r.body
            out[r.request_id] = ("REPLAY", None, None, None, None) if same else ("REJECTED", "VALIDATION_FAILED", None, None, None)
            continue
        doc = json.loads(r.body, parse_float=decimal.Decimal)
        cid = doc["customer"].get("id")
        if cid is not None and cid not in patron_ids:
            out[r.request_id] = ("REJECTED", "RESOURCE_NOT_FOUND", None, None, None)
            continue
        if key is not None:
            claimed[key] = r.body
        items = doc["items"]
        count = sum(int(i["quantity"]) for i in items)
        total = sum(decimal.Decimal(str(i["quantity"])) * decimal.Decimal(str(i["unitPrice"])) for i in items)
        created = False
        if cid is None:
            phone = strip(doc["customer"]["phone"])
            created = phone not in patron_phones and phone not in new_phones
            new_phones.add(phone)
        out[r.request_id] = ("NEW", None, count, total.quantize(decimal.Decimal("0.01")), created)
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_placement_matches_sequential_reading(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    expected = sequential_outcomes(Tables(spark, folder))
    got = {r.request_id: (r.outcome, r.error_code, r.item_count, r.total_amount, r.customer_created)
           for r in intake.place_orders(spark, folder).collect()}
    mismatches = {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v}
    assert mismatches == {}
    assert len(got) == len(expected)


def plain_resolution(t: Tables):
    patrons = t.patrons.collect()
    ids = {p.id for p in patrons}
    by_phone = {}
    for p in sorted(patrons, key=lambda p: (p.created_at, p.id)):
        by_phone.setdefault(strip(p.phone), p.id)
    valid = [r for r in t.raw("order_requests").collect() if not rule_issues(r.body)]
    groups = {}
    out = {}
    for r in sorted(valid, key=lambda r: r.seq):
        c = json.loads(r.body, parse_float=decimal.Decimal)["customer"]
        if c.get("id") is not None:
            out[r.request_id] = ("EXISTING_ID", c["id"], None) if c["id"] in ids else ("NOT_FOUND", None, None)
            continue
        phone = strip(c["phone"])
        if phone in by_phone:
            out[r.request_id] = ("EXISTING_PHONE", by_phone[phone], None)
        else:
            groups.setdefault(phone, r.seq)
            out[r.request_id] = ("NEW", None, groups[phone])
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_resolution_matches_plain_reading(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    expected = plain_resolution(Tables(spark, folder))
    got = {r.request_id: (r.resolution, r.customer_id, r.new_group)
           for r in intake.resolve_customers(spark, folder).collect()}
    assert {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v} == {}
    assert len(got) == len(expected)
