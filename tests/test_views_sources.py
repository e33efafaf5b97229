"""Read models and strict table reading. Names and phones are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import pytest

from orderflow.errors import InvalidFilter, ResourceNotFound, SchemaDrift, TargetExists
from orderflow.operators import views as V
from orderflow.plans import publish
from orderflow.sources.tables import Tables, read_table

from fixtures import frame, uid
from helpers import spark_rows

T0 = dt.datetime(2026, 8, 1, 9, 30, tzinfo=dt.timezone.utc)
D = decimal.Decimal


def test_paging_rules(spark):
    for page, size in [(0, 20), (-1, 20), ("abc", 20), (1.5, 20), ("", 20), (1, 0), (1, 101)]:
        with pytest.raises(InvalidFilter):
            V.check_page(page, size)
    staff = frame(spark, "staff_members", [(uid(1, i), f"P{i}", f"p{i}@example.test", "KITCHEN", i % 2 == 0,
                                            T0 + dt.timedelta(minutes=i), T0) for i in range(41)])
    p3 = V.list_staff(staff, page=3, size=20).collect()
    assert [r.position for r in p3] == [41] and p3[0].total == 41 and p3[0].total_pages == 3
    assert V.list_staff(staff, page=9999, size=20).count() == 0
    first = V.list_staff(staff, 1, 20).collect()
    assert first[0].id == uid(1, 40)


def test_search_is_literal(spark):
    patrons = frame(spark, "patrons", [
        (uid(2, 1), "Deal 50% off", None, "900", T0, T0), (uid(2, 2), "a_b", "X@Example.test", "901", T0, T0),
        (uid(2, 3), "back\\slash", None, "902", T0, T0), (uid(2, 4), "plain", None, "903", T0, T0),
        (uid(2, 5), "aXb", None, "904", T0, T0),
    ])
    assert [r.id for r in V.search_customers(patrons, "50%").collect()] == [uid(2, 1)]
    assert [r.id for r in V.search_customers(patrons, "a_b").collect()] == [uid(2, 2)]
    assert [r.id for r in V.search_customers(patrons, "\\").collect()] == [uid(2, 3)]
    assert [r.id for r in V.search_customers(patrons, " x@EXAMPLE ").collect()] == [uid(2, 2)]
    with pytest.raises(InvalidFilter):
        V.search_customers(patrons, " \t ")


def test_filter_orders_refuses_unknowns(spark):
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-000001", uid(2, 1), "READY", T0, T0)])
    patrons = frame(spark, "patrons", [(uid(2, 1), "Guest", None, "900", T0, T0)])
    with pytest.raises(InvalidFilter):
        V.filter_orders(orders, patrons, status="COOKING")
    with pytest.raises(ResourceNotFound):
        V.filter_orders(orders, patrons, customer_id=uid(2, 9))
    assert V.filter_orders(orders, patrons, "READY", uid(2, 1)).count() == 1


def test_documents(spark):
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-000001", uid(2, 1), "CONFIRMED", T0, T0),
                                          (uid(3, 2), "ORD-000002", uid(2, 1), "CONFIRMED", T0, T0)])
    patrons = frame(spark, "patrons", [(uid(2, 1), "Guest", None, "900", T0, T0)])
    lines = frame(spark, "order_lines", [(uid(4, 1), uid(3, 1), 1, "A", 1, D("0.10"), T0),
                                         (uid(4, 2), uid(3, 1), 2, "B", 1, D("0.20"), T0)])
    docs = {r.order_id: json.loads(r.document) for r in publish.order_documents(orders, patrons, lines).collect()}
    one, empty = docs[uid(3, 1)], docs[uid(3, 2)]
    assert set(one) == {"id", "orderNumber", "customerId", "status", "totalAmount", "itemCount", "createdAt",
                        "updatedAt", "customer", "items"}
    assert one["totalAmount"] == pytest.approx(0.30) and one["itemCount"] == 2
    assert one["createdAt"] == "2026-08-01T09:30:00.000Z"
    assert "email" in one["customer"] and one["customer"]["email"] is None
    assert set(one["items"][0]) == {"id", "itemName", "quantity", "unitPrice", "totalPrice"}
    assert empty["items"] == [] and empty["totalAmount"] == 0 and empty["itemCount"] == 0


def test_board_drops_oldest_and_ageing(spark):
    rows = [(uid(3, i), f"ORD-{i:06d}", uid(2, 1), "CONFIRMED", T0 + dt.timedelta(seconds=i), T0) for i in range(101)]
    orders = frame(spark, "food_orders", rows)
    board = V.kitchen_board(orders, 100).collect()
    assert len(board) == 100 and uid(3, 0) not in {r.id for r in board}
    assert {(r.status, r.orders) for r in V.board_counts(orders, 100).collect()} == {
        ("CONFIRMED", 100), ("PREPARING", 0), ("READY", 0), (None, 100)}
    as_of = T0 + dt.timedelta(seconds=301)
    ages = frame(spark, "food_orders", [
        (uid(3, 1), "ORD-1", uid(2, 1), "CONFIRMED", T0, as_of - dt.timedelta(seconds=300)),
        (uid(3, 2), "ORD-2", uid(2, 1), "CONFIRMED", T0, as_of - dt.timedelta(seconds=301)),
        (uid(3, 3), "ORD-3", uid(2, 1), "READY", T0, as_of + dt.timedelta(days=2)),
    ])
    got = {r.id: r for r in V.order_ageing(ages, as_of).collect()}
    assert not got[uid(3, 1)].is_late and got[uid(3, 2)].is_late
    assert got[uid(3, 3)].seconds_in_status == 0 and got[uid(3, 1)].age_band == "minutes"


def test_strict_reader(spark, scratch):
    good = os.path.join(scratch, "t")
    spark.createDataFrame([("x", 1)], "item_name string, unit_price int").write.parquet(f"{good}/menu_dishes")
    with pytest.raises(SchemaDrift):
        read_table(spark, good, "menu_dishes")
    with pytest.raises(SchemaDrift):
        read_table(spark, good, "patrons")


def test_snapshot_refuses_existing_folder(spark, small, scratch):
    target = os.path.join(scratch, "snap")
    report = {r.table_name: r for r in publish.write_tables(spark, small, target).collect()}
    assert report["menu_dishes"].partitions == 0 and report["food_orders"].partitions > 0
    back = spark.read.parquet(f"{target}/food_orders").drop("month")
    assert back.count() == report["food_orders"].rows_written
    with pytest.raises(TargetExists):
        publish.write_tables(spark, small, target)


def test_deep_pages_equal_those_from_the_top(spark, odd, monkeypatch):
    t = Tables(spark, odd)
    pages = [1, 2, 7, 10_000]
    expected = [spark_rows(V.list_customers(t.patrons, page=p, size=13)) for p in pages]
    monkeypatch.setattr(V, "EARLY_ROWS", 0)
    assert [spark_rows(V.list_customers(t.patrons, page=p, size=13)) for p in pages] == expected
    assert expected[2] and not expected[3]
