"""Item additions and removals checked against a one-command-at-a-time plain Python reading of the rules."""

from __future__ import annotations

import decimal
import os

import pytest

from orderflow.plans import changes
from orderflow.sources.tables import Tables

from test_request_rules import UUID, strip


def sequential(t: Tables):
    roles = {r.id: r.role for r in t.staff_members.collect()}
    orders = {r.id for r in t.food_orders.collect()}
    lines = {r.id: (r.order_id, r.quantity * r.unit_price) for r in t.order_lines.collect()}
    out = {}
    for c in sorted(t.raw("line_commands").collect(), key=lambda c: c.seq):
        role = roles.get(c.staff_id)
        if role is None:
            out[c.seq] = ("REJECTED", "UNAUTHORIZED", None)
            continue
        if role not in ("ADMIN", "MANAGER", "SERVICE"):
            out[c.seq] = ("REJECTED", "FORBIDDEN", None)
            continue
        shaped = c.order_id is not None and UUID.fullmatch(c.order_id) and (
            c.action != "REMOVE" or (c.item_id is not None and UUID.fullmatch(c.item_id)))
        if not shaped:
            out[c.seq] = ("REJECTED", "VALIDATION_FAILED", None)
            continue
        if c.action == "ADD" and not (
                c.item_name is not None and 1 <= len(strip(c.item_name)) <= 120 and c.quantity is not None
                and 1 <= c.quantity <= 999 and c.unit_price is not None and c.unit_price >= 0):
            out[c.seq] = ("REJECTED", "VALIDATION_FAILED", None)
            continue
        if c.order_id not in orders:
            out[c.seq] = ("REJECTED", "RESOURCE_NOT_FOUND", None)
            continue
        if c.action == "REMOVE":
            if c.item_id not in lines or lines[c.item_id][0] != c.order_id:
                out[c.seq] = ("REJECTED", "RESOURCE_NOT_FOUND", None)
                continue
            del lines[c.item_id]
        else:
            lines[("added", c.seq)] = (c.order_id, c.quantity * c.unit_price)
        total = sum((v for o, v in lines.values() if o == c.order_id), decimal.Decimal(0))
        out[c.seq] = ("APPLIED", None, total.quantize(decimal.Decimal("0.01")))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_line_commands_match_sequential_reading(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    expected = sequential(Tables(spark, folder))
    got = {r.seq: (r.outcome, r.error_code, r.order_total_after) for r in changes.apply_line_commands(spark, folder).collect()}
    assert {k: (got.get(k), v) for k, v in expected.items() if got.get(k) != v} == {}
