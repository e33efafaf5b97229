"""Searches through the stored index find exactly what a scan finds. Names and phones are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from orderflow.operators import views as V
from orderflow.plans import search
from orderflow.sources.tables import Tables

from fixtures import frame, uid
from helpers import spark_rows

T0 = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)


def test_index_finds_what_a_scan_finds(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    search.search_index(spark, folder, f"{scratch}/index")
    t = Tables(spark, folder)
    for term in ("ord-00001", " 9001", "WALK-IN", "%", "nobody has this"):
        assert spark_rows(search.find_orders(spark, f"{scratch}/index", term)) == spark_rows(
            V.search_orders(t.food_orders, t.patrons, term)), term
        assert spark_rows(search.find_customers(spark, f"{scratch}/index", term)) == spark_rows(
            V.search_customers(t.patrons, term)), term


def test_changed_rows_are_found_as_they_are_now(spark, scratch):
    def tables(*customers, orders=()):
        return (frame(spark, "food_orders", [(uid(3, n), f"ORD-{n:06d}", uid(2, who), "READY", T0, T0) for n, who in orders]),
                frame(spark, "patrons", [(uid(2, n), name, None, phone, T0, T0) for n, name, phone in customers]))

    index = f"{scratch}/index"
    search.add_to_index(spark, index, *tables((1, "Ängström", "900"), (2, "Bo", "9001"), orders=[(1, 1), (2, 2), (3, 9)]))
    search.add_to_index(spark, index, *tables((1, "Renamed", "900"), (3, "Fresh", "77"), orders=[(2, 3), (4, 1)]))

    def orders(term):
        return sorted(int(r.order_number[4:]) for r in search.find_orders(spark, index, term).collect())

    assert {term: orders(term) for term in ("ängs", "renam", "fresh", "900", "bo", "7", "ord")} == {
        "ängs": [], "renam": [1, 4], "fresh": [2], "900": [1, 4], "bo": [], "7": [2], "ord": [1, 2, 4]}
    counts = {r.piece: (r.orders, r.customers) for r in search.piece_counts(spark, index).collect()}
    assert counts["900"] == (2, 2) and counts["ord"] == (3, 0) and "äng" not in counts
