"""Order intake: body validation, idempotency keys, customer resolution, numbering and placement.

Request bodies, names and phones below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json

from orderflow.operators import intake as I

from fixtures import frame, uid

T0 = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)
ADMIN, COOK = uid(1, 1), uid(1, 4)


def staff(spark):
    return frame(spark, "staff_members", [(ADMIN, "Asha", "asha@example.test", "ADMIN", True, T0, T0),
                                          (COOK, "Kiran", "kiran@example.test", "KITCHEN", True, T0, T0)])


def patrons(spark):
    return frame(spark, "patrons", [(uid(2, 1), "Guest One", None, "+91 90000 00001", T0, T0)])


def body(customer, items, **extra):
    return json.dumps({"customer": customer, "items": items, **extra})


def requests(spark, rows):
    return frame(spark, "order_requests", [(uid(6, s), s, key, b, who, T0 + dt.timedelta(seconds=s))
                                           for s, key, b, who in rows])


def issues(spark, bodies):
    df = requests(spark, [(i + 1, None, b, ADMIN) for i, b in enumerate(bodies)])
    return [r.issues for r in I.validate_order_requests(df).orderBy("request_id").collect()]


def test_validation_paths(spark):
    ok_item = {"itemName": "Dosa", "quantity": 2, "unitPrice": 70}
    got = issues(spark, [
        body({"id": uid(2, 1)}, [ok_item]),
        body({"id": uid(2, 1)}, []),
        body({"id": uid(2, 1)}, [{"itemName": "Dosa", "quantity": 0, "unitPrice": 70}]),
        '{"customer": {"id": "x"}, "items": [{"itemName": "\\t\\t", "quantity": 1, "unitPrice": 1.005}]}',
        body({"name": "A"}, [{"itemName": "Dosa", "quantity": 1, "unitPrice": "70"}]),
        body({"id": uid(2, 1)}, [{"itemName": "Dosa", "quantity": 999, "unitPrice": 200000.00}]),
        '[1, 2]',
        '{"customer": ',
        body({"name": "B", "phone": "9000", "email": "nope"}, [ok_item]),
    ])
    assert got[0] == []
    assert got[1] == ["items"]
    assert got[2] == ["items.0.quantity"]
    assert got[3] == ["customer.id", "items.0.itemName", "items.0.unitPrice"]
    assert got[4] == ["customer", "items.0.unitPrice"]
    assert got[5] == ["items.0"]
    assert got[6] == ["body"] and got[7] == ["body"]
    assert got[8] == ["customer.email"]


def test_read_order_requests_fields(spark):
    df = requests(spark, [(1, None, body({"name": "  Guest ", "phone": 9000}, [{}]), ADMIN), (2, None, "x" * 300000, ADMIN)])
    rows = {r.seq: r for r in I.read_order_requests(df).collect()}
    assert rows[1].parsed and rows[1].customer_name == "  Guest " and rows[1].customer_phone is None
    assert rows[1].item_count == 1
    assert not rows[2].parsed and rows[2].error_code == "VALIDATION_FAILED" and rows[2].bytes == 300000


def place(spark, rows, keys=()):
    k = frame(spark, "request_keys", list(keys))
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-000041", uid(2, 1), "COMPLETED", T0, T0)])
    return I.place_orders(requests(spark, rows), patrons(spark), staff(spark), k, orders)


def test_placement_totals_and_replays(spark):
    items = [{"itemName": "Thali", "quantity": 2, "unitPrice": 320.50}, {"itemName": "Chaas", "quantity": 3, "unitPrice": 70}]
    b1 = body({"id": uid(2, 1)}, items)
    b2 = body({"id": uid(2, 1)}, items[:1])
    p = place(spark, [(1, "k1", b1, ADMIN), (2, "k1", b1, ADMIN), (3, "k1", b2, ADMIN), (4, None, b1, ADMIN),
                      (5, None, b1, ADMIN), (6, "k2", b1, COOK)])
    out = {r.request_id: r for r in p.outcomes.collect()}
    first = out[uid(6, 1)]
    assert (first.outcome, first.item_count, first.total_amount) == ("NEW", 5, decimal.Decimal("851.00"))
    assert out[uid(6, 2)].outcome == "REPLAY"
    assert (out[uid(6, 3)].outcome, out[uid(6, 3)].error_code) == ("REJECTED", "VALIDATION_FAILED")
    assert out[uid(6, 4)].outcome == "NEW" and out[uid(6, 5)].outcome == "NEW"
    assert (out[uid(6, 6)].outcome, out[uid(6, 6)].error_code) == ("REJECTED", "FORBIDDEN")
    assert p.orders.count() == 3 and p.messages.count() == 3 and p.keys.count() == 1
    assert p.lines.count() == 6
    numbers = sorted(r.order_number for r in p.orders.collect())
    assert all(int(n[4:]) > 41 for n in numbers) and len(set(numbers)) == 3


def test_failed_request_does_not_claim_key(spark):
    good = body({"id": uid(2, 1)}, [{"itemName": "Dosa", "quantity": 1, "unitPrice": 70}])
    unknown = body({"id": uid(2, 99)}, [{"itemName": "Dosa", "quantity": 1, "unitPrice": 70}])
    p = place(spark, [(1, "k", unknown, ADMIN), (2, "k", good, ADMIN), (3, "k", unknown, ADMIN)])
    out = {r.request_id: (r.outcome, r.error_code) for r in p.outcomes.collect()}
    assert out[uid(6, 1)] == ("REJECTED", "RESOURCE_NOT_FOUND")
    assert out[uid(6, 2)] == ("NEW", None)
    # A later request under a claimed key is judged by the key before its customer.
    assert out[uid(6, 3)] == ("REJECTED", "VALIDATION_FAILED")


def test_stored_key_replay_and_conflict(spark):
    b = body({"id": uid(2, 1)}, [{"itemName": "Dosa", "quantity": 1, "unitPrice": 70}])
    stored = [("old", "POST /orders", hashlib.sha256(b.encode()).hexdigest(), 201, "{}", T0 - dt.timedelta(days=2))]
    p = place(spark, [(1, "old", b, ADMIN), (2, "old", b.replace("70", "80"), ADMIN)], stored)
    out = {r.request_id: (r.outcome, r.error_code) for r in p.outcomes.collect()}
    assert out[uid(6, 1)] == ("REPLAY", None)
    assert out[uid(6, 2)] == ("REJECTED", "VALIDATION_FAILED")


def test_customers_by_phone(spark):
    items = [{"itemName": "Dosa", "quantity": 1, "unitPrice": 70}]
    p = place(spark, [
        (1, None, body({"name": "Other Name", "phone": " +91 90000 00001 "}, items), ADMIN),
        (2, None, body({"name": "New Guest", "phone": "9111111111"}, items), ADMIN),
        (3, None, body({"name": "Same Phone", "phone": "9111111111"}, items), ADMIN),
    ])
    out = {r.request_id: r.customer_created for r in p.outcomes.collect()}
    assert out == {uid(6, 1): False, uid(6, 2): True, uid(6, 3): False}
    assert p.patrons.count() == 1
    owners = {r.customer_id for r in p.orders.collect()}
    assert uid(2, 1) in owners and len(owners) == 2
    res = {r.request_id: r.resolution for r in I.resolve_customers(
        requests(spark, [(1, None, body({"name": "X", "phone": "+91 90000 00001"}, items), ADMIN),
                         (2, None, body({"id": uid(2, 42)}, items), ADMIN)]), patrons(spark)).collect()}
    assert res == {uid(6, 1): "EXISTING_PHONE", uid(6, 2): "NOT_FOUND"}


def test_order_number_widens(spark):
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-999999", uid(2, 1), "COMPLETED", T0, T0)])
    new = spark.createDataFrame([("r", 5)], "request_id string, seq long")
    assert I.assign_order_numbers(new, orders).collect()[0].order_number == "ORD-1000000"


def test_consolidate_carts(spark):
    ev = spark.createDataFrame([
        ("c", 1, "ADD", "Dosa", decimal.Decimal("70.00"), None),
        ("c", 2, "ADD", "Dosa", decimal.Decimal("75.00"), None),
        ("c", 3, "SET", "Chaas", None, 4),
        ("c", 4, "ADD", "Idli", decimal.Decimal("40.00"), None),
        ("c", 5, "SET", "Idli", None, 0),
        ("c", 6, "ADD", "Idli", decimal.Decimal("45.00"), None),
        ("c", 7, "ADD", "Vada", decimal.Decimal("30.00"), None),
        ("c", 8, "SET", "Vada", None, 5),
        ("c", 9, "ADD", "Vada", decimal.Decimal("99.00"), None),
    ], "cart_id string, seq long, action string, item_name string, unit_price decimal(10,2), quantity int")
    got = {r.item_name: (r.unit_price, r.quantity) for r in I.consolidate_carts(ev).collect()}
    assert got == {"Dosa": (decimal.Decimal("70.00"), 2), "Idli": (decimal.Decimal("45.00"), 1),
                   "Vada": (decimal.Decimal("30.00"), 6)}
