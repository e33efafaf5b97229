"""Request bodies on the edge of the rules, and orders with very many events. All input here is made up."""

from __future__ import annotations

import json

from orderflow.operators import analytics as A
from orderflow.operators import intake as I

GUEST = {"name": "Mira Test", "phone": "9000000001"}


def body(price: str = "10", customer: dict | None = None, more: str = "", after: str = "") -> str:
    who = json.dumps(customer or GUEST)
    return f'{{{more}"customer": {who}, "items": [{{"itemName": "Soup", "quantity": 1, "unitPrice": {price}}}]}}{after}'


CASES = {
    "plain": (body(), []),
    "blanks after": (body(after=" \n"), []),
    "text after": (body(after=" xyz"), ["body"]),
    "second object": (body(after=', {"a": 1}'), ["body"]),
    "bracket after": (body(after="]"), ["body"]),
    "repeated key": (body(more='"notes": 1, "notes": 2, '), []),
    "price beyond decimals": (body("1000000000000000"), ["items.0"]),
    "price far beyond": (body("1e30"), ["items.0"]),
    "two decimals": (body("1.50"), []),
    "three written decimals": (body("1.500"), ["items.0.unitPrice"]),
    "email with a line end": (body(customer={**GUEST, "email": "a@b.com\n"}), ["customer.email"]),
    "id with a line end": (body(customer={"id": "00000001-0000-4000-8000-000000000001\n"}), ["customer.id"]),
}


def test_edges_of_the_request_rules(spark):
    rows = [(name, text) for name, (text, _) in CASES.items()]
    got = I.validate_order_requests(spark.createDataFrame(rows, "request_id string, body string")).collect()
    assert {r.request_id: r.issues for r in got} == {name: issues for name, (_, issues) in CASES.items()}


def test_preparation_of_an_order_with_very_many_events(spark):
    """One start and 100,000 later ready events, one a second."""
    events = spark.range(100_001).selectExpr(
        "cast(id as string) id", "'one' order_id", "'cook' staff_id",
        "if(id = 0, 'PREPARING', 'READY') to_status", "timestamp_seconds(1750000000 + id) created_at")
    assert A.average_prep(events).first()[0] == 50_000.5
