"""Item additions and removals, and the outbox cycle. Phones and message text are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from orderflow.operators import lines as LN
from orderflow.operators import outbox as O
from orderflow.operators.scan import prefix_sum

from fixtures import frame, uid

T0 = dt.datetime(2026, 12, 31, 16, 30, tzinfo=dt.timezone.utc)
D = decimal.Decimal


def test_add_then_remove_twice(spark):
    staff = frame(spark, "staff_members", [(uid(1, 1), "Asha", "a@example.test", "SERVICE", True, T0, T0)])
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-000001", uid(2, 1), "COMPLETED", T0, T0)])
    lines = frame(spark, "order_lines", [
        (uid(4, 1), uid(3, 1), 1, "Thali", 2, D("320.50"), T0),
        (uid(4, 2), uid(3, 1), 3, "Chaas", 3, D("70.00"), T0),
    ])
    cmds = frame(spark, "line_commands", [
        (1, "ADD", uid(3, 1), None, "  Naan ", 2, D("120.00"), uid(1, 1), T0),
        (2, "REMOVE", uid(3, 1), uid(4, 2), None, None, None, uid(1, 1), T0),
        (3, "REMOVE", uid(3, 1), uid(4, 2), None, None, None, uid(1, 1), T0),
        (4, "ADD", uid(3, 1), None, "Raita", 1000, D("10.00"), uid(1, 1), T0),
        (5, "ADD", uid(3, 9), None, "Raita", 1, D("10.00"), uid(1, 1), T0),
        (6, "REMOVE", uid(3, 1), uid(4, 7), None, None, None, uid(1, 1), T0),
        (7, "ADD", uid(3, 1), None, "Papad", 1, D("0.00"), uid(1, 1), T0),
    ])
    c = LN.apply_line_commands(cmds, orders, lines, staff)
    out = {r.seq: (r.outcome, r.error_code, r.order_total_after) for r in c.outcomes.collect()}
    assert out[1] == ("APPLIED", None, D("1091.00"))
    assert out[2] == ("APPLIED", None, D("881.00"))
    assert out[3] == ("REJECTED", "RESOURCE_NOT_FOUND", None)
    assert out[4][1] == "VALIDATION_FAILED"
    assert out[5][1] == "RESOURCE_NOT_FOUND"
    assert out[6][1] == "RESOURCE_NOT_FOUND"
    assert out[7] == ("APPLIED", None, D("881.00"))
    added = {r.seq: (r.line_no, r.item_name) for r in c.added.collect()}
    assert added == {1: (4, "Naan"), 7: (5, "Papad")}
    assert c.lines.count() == 3


def test_prefix_sum_matches_running_total(spark):
    rows = [("a" if i % 3 else "b", i * 7 + 1, i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {r.seq: r.run for r in prefix_sum(df, ["k"], "seq", df["v"], "run", width=16).collect()}
    expected, totals = {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        totals[k] = totals.get(k, 0) + v
        expected[seq] = totals[k]
    assert got == expected


def outbox_rows(spark, rows):
    full = []
    for i, (status, attempts, created, claimed) in enumerate(rows, start=1):
        full.append((uid(7, i), uid(3, 1), "whatsapp", "+91 90000 00001", f"message {i}", status, attempts, None,
                     created, claimed, None))
    return frame(spark, "outbox", full)


def test_claim_recover_and_settle(spark):
    box = outbox_rows(spark, [
        ("PENDING", 0, T0 - dt.timedelta(minutes=3), None),
        ("PENDING", 0, T0 - dt.timedelta(minutes=2), None),
        ("SENDING", 1, T0 - dt.timedelta(minutes=9), T0 - dt.timedelta(seconds=60)),
        ("SENDING", 4, T0 - dt.timedelta(minutes=9), T0 - dt.timedelta(seconds=61)),
        ("SENDING", 2, T0 - dt.timedelta(minutes=9), T0 - dt.timedelta(seconds=5)),
        ("SENDING", 3, T0 - dt.timedelta(minutes=9), T0 - dt.timedelta(seconds=5)),
    ])
    claimed = O.claimed_rows(O.claim(box, T0, 1)).collect()
    assert [(r.id, r.attempts) for r in claimed] == [(uid(7, 1), 1)]
    assert [r.id for r in O.recovered_rows(O.recover(box, T0)).collect()] == [uid(7, 4)]
    results = frame(spark, "delivery_results", [
        (uid(7, 5), False, "timeout", T0), (uid(7, 6), False, "", T0),
        (uid(7, 3), False, "late", T0 + dt.timedelta(seconds=1)), (uid(7, 3), True, None, T0),
        (uid(7, 1), True, None, T0),
    ])
    settled = {r.id: (r.status, r.last_error) for r in O.settled_rows(O.settle(box, results)).collect()}
    assert settled == {uid(7, 5): ("PENDING", "timeout"), uid(7, 6): ("FAILED", ""), uid(7, 3): ("SENT", None)}


def test_payloads(spark):
    rows = []
    for i, (channel, phone) in enumerate([("whatsapp", "+91 90000 00001"), ("whatsapp", "9000000001"),
                                          ("whatsapp", "09000000001"), ("webhook", "9000000001"),
                                          ("console", "9000000001")], start=1):
        rows.append((uid(7, i), uid(3, 1), channel, phone, "Ready", "SENDING", 1, None, T0, T0, None))
    got = {r.id: r.payload for r in O.delivery_payloads(frame(spark, "outbox", rows)).collect()}
    assert json.loads(got[uid(7, 1)]) == {"chatId": "919000000001@c.us", "message": "Ready"}
    assert json.loads(got[uid(7, 2)])["chatId"] == "919000000001@c.us"
    assert json.loads(got[uid(7, 3)])["chatId"] == "09000000001@c.us"
    assert json.loads(got[uid(7, 4)]) == {"to": "9000000001", "text": "Ready"}
    assert got[uid(7, 5)] == "9000000001: Ready"


def test_key_exactly_a_day_old_stays(spark):
    keys = frame(spark, "request_keys", [
        ("a", "POST /orders", "h", 201, "{}", T0 - dt.timedelta(hours=24)),
        ("b", "POST /orders", "h", 201, "{}", T0 - dt.timedelta(hours=24, microseconds=1)),
    ])
    assert [r.key for r in O.expire_keys(keys, T0).collect()] == ["a"]
