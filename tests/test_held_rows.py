"""Streams that hold orders' rows judge many orders in one call. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa

from orderflow.streaming import jobs as S


def held(rows: dict, now: int) -> pa.RecordBatch:
    """A batch of orders with their held rows, the last field being the time of arrival."""
    return pa.RecordBatch.from_pylist([
        {"order_id": order_id, "now": now, "held": [{f"f{k:02d}": v for k, v in enumerate(row)} for row in its]}
        for order_id, its in rows.items()])


def test_rollups_get_the_change_of_all_orders_in_one_row_per_key():
    at = int(dt.datetime(2026, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    orders = {f"o{n}": [("order", f"o{n}", "READY", None, None, None, at, at, 1),
                        ("line", f"l{n}", "Soup", None, 2, Decimal("1.50"), at, at, 1),
                        ("line", f"l{n}", "Soup", None, 3, Decimal("1.50"), at, at, 2)] for n in range(1000)}
    changes = [row for batch in S.sum_changes(iter([held(orders, 2)]), "UTC") for row in batch.to_pylist()]
    assert [(r["rollup"], r["n"], r["amount"], r["qty"], r["revenue"]) for r in changes] == [
        ("grid", 0, Decimal("1500.00"), None, None), ("items", None, None, 1000, Decimal("1500.00"))]


def test_episodes_of_all_orders_come_from_one_call():
    orders = {f"o{n}": [("a", "CONFIRMED", 5, 1), ("b", "PREPARING", 9, 1), ("c", "READY", 12, 2)] for n in range(1000)}
    found = [tuple(row.values()) for batch in S.touched_episodes(iter([held(orders, 2)])) for row in batch.to_pylist()]
    assert len(found) == 4000
    assert sorted(found[:4], key=lambda r: r[1] or "") == [
        ("o0", None, 12, None, None, None), ("o0", "CONFIRMED", 5, 9, 300, True),
        ("o0", "PREPARING", 9, 12, 1200, False), ("o0", "READY", 12, None, 600, False)]
