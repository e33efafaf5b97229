"""The request-body rules checked against a plain Python reading of the same rules, on every stored request."""

from __future__ import annotations

import decimal
import json
import os
import re

import pytest

from orderflow.operators import intake as I
from orderflow.sources.tables import Tables

WS = "\t\n\x0b\x0c\r \x85\xa0                　"
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
EMAIL = re.compile(r"[^@\s\x85\xa0  -     　]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def strip(s):
    return s.strip(WS)


def text_ok(v, n):
    return isinstance(v, str) and 1 <= len(strip(v)) <= n


def is_number(v):
    return isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool)


def email_ok(v):
    return isinstance(v, str) and len(v) <= 160 and EMAIL.fullmatch(v) is not None


def rule_issues(body: str) -> list[str]:
    if len(body.encode()) > 262_144:
        return ["body"]
    try:
        doc = json.loads(body, parse_float=decimal.Decimal)
    except ValueError:
        return ["body"]
    if not isinstance(doc, dict):
        return ["body"]
    out = []
    c = doc.get("customer")
    is_obj = isinstance(c, dict)
    c = c if is_obj else {}
    has_id = c.get("id") is not None
    named = isinstance(c.get("name"), str) and strip(c["name"]) and isinstance(c.get("phone"), str) and strip(c["phone"])
    if not is_obj or not (has_id or named):
        out.append("customer")
    if has_id and not (isinstance(c["id"], str) and UUID.fullmatch(c["id"])):
        out.append("customer.id")
    if "name" in c and not text_ok(c["name"], 120):
        out.append("customer.name")
    if "phone" in c and not text_ok(c["phone"], 30):
        out.append("customer.phone")
    if c.get("email") is not None and not email_ok(c["email"]):
        out.append("customer.email")
    items = doc.get("items")
    if not (isinstance(items, list) and 1 <= len(items) <= 60):
        out.append("items")
    for i, e in enumerate(items if isinstance(items, list) else []):
        e = e if isinstance(e, dict) else {}
        q, p = e.get("quantity"), e.get("unitPrice")
        if not text_ok(e.get("itemName"), 120):
            out.append(f"items.{i}.itemName")
        if not (is_number(q) and decimal.Decimal(q) == int(q) and 1 <= q <= 999):
            out.append(f"items.{i}.quantity")
        if not (is_number(p) and p >= 0 and decimal.Decimal(str(p)).normalize().as_tuple().exponent >= -2):
            out.append(f"items.{i}.unitPrice")
        if is_number(q) and is_number(p) and decimal.Decimal(str(q)) * decimal.Decimal(str(p)) > decimal.Decimal("99999999.99"):
            out.append(f"items.{i}")
    return out


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_rules_match_plain_reading(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    requests = Tables(spark, folder).raw("order_requests")
    got = {r.request_id: list(r.issues) for r in I.validate_order_requests(requests).collect()}
    bodies = {r.request_id: r.body for r in requests.select("request_id", "body").collect()}
    mismatches = {k: (got[k], rule_issues(b)) for k, b in bodies.items() if got[k] != rule_issues(b)}
    assert mismatches == {}


def plain_read(body: str):
    size = len(body.encode())
    try:
        doc = json.loads(body, parse_float=decimal.Decimal) if size <= 262_144 else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return (size, False, None, None, None, None, None)
    c = doc.get("customer") if isinstance(doc.get("customer"), dict) else {}

    def text(key):
        v = c.get(key)
        return v if isinstance(v, str) else None

    items = doc.get("items")
    return (size, True, text("id"), text("name"), text("phone"), text("email"),
            len(items) if isinstance(items, list) else None)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reading_matches_plain_json(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    requests = Tables(spark, folder).raw("order_requests")
    got = {r.request_id: (r.bytes, r.parsed, r.customer_id, r.customer_name, r.customer_phone, r.customer_email,
                          r.item_count) for r in I.read_order_requests(requests).collect()}
    bodies = {r.request_id: r.body for r in requests.select("request_id", "body").collect()}
    assert {k: (got[k], plain_read(b)) for k, b in bodies.items() if got[k] != plain_read(b)} == {}
