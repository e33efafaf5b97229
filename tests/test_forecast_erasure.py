"""The demand forecast and the erasure of customers. Names, phones and emails are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import forecast
from orderflow.operators.erasure import without_personal_fields
from orderflow.plans import insights
from orderflow.sources.tables import Tables

from fixtures import frame, uid

FIRST = dt.date(2026, 12, 17)


def test_forecast_misses_by_less_than_last_week(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables(spark, folder)
    tables = t.menu_dishes, t.distinct("food_orders", "id", "status", "created_at"), t.distinct(
        "order_lines", "id", "order_id", "item_name", "quantity")
    real = {(r.item_name, r.day): r.portions for r in forecast.daily_portions(
        *tables, FIRST - dt.timedelta(days=7), FIRST + dt.timedelta(days=14)).collect()}
    rows = insights.demand_forecast(spark, folder).collect()
    assert len(rows) == 14 * tables[0].count() and min(r.portions for r in rows) >= 0
    last_week = {r: real[r.item_name, FIRST - dt.timedelta(days=7 - (r.day - FIRST).days % 7)] for r in rows}
    assert sum(abs(r.portions - real[r.item_name, r.day]) for r in rows) < 0.8 * sum(
        abs(guess - real[r.item_name, r.day]) for r, guess in last_week.items())


def made_up_sales(spark, portions):
    """One order a day for 120 days before the first day and ten from it on; ``portions`` of a day's place in time."""
    start = dt.datetime(2026, 12, 17, 6, tzinfo=dt.timezone.utc)
    days = range(-120, 10)
    orders = [(uid(3, n + 200), f"ORD-{n + 200:06d}", uid(2, 1), "COMPLETED", start + dt.timedelta(days=n), start)
              for n in days]
    lines = [(uid(4, n + 200), uid(3, n + 200), 1, "Soup", portions(n), 10, start) for n in days]
    menu = spark.createDataFrame([("Soup",), ("New",)], "item_name string")
    lines = spark.createDataFrame(lines, "id string, order_id string, line_no int, item_name string, quantity int, "
                                         "unit_price int, created_at timestamp")
    return menu, frame(spark, "food_orders", orders), lines


def test_forecast_follows_the_week_and_ignores_what_comes_later(spark):
    # Ten a day, but thirty on Thursdays, and one huge party.
    menu, orders, lines = made_up_sales(spark, lambda n: 999 if n >= 0 or n == -9 else 30 if n % 7 == 0 else 10)
    got = {(r.item_name, r.day): r.portions for r in forecast.demand_forecast(menu, orders, lines, FIRST, 8).collect()}
    assert got == {(dish, FIRST + dt.timedelta(days=n)): 0 if dish == "New" else pytest.approx(30 if n % 7 == 0 else 10)
                   for dish in ("Soup", "New") for n in range(8)}
    none = forecast.demand_forecast(menu, orders.limit(0), lines, FIRST, 2).collect()
    assert [r.portions for r in none] == [0] * 4


def test_personal_fields_leave_stored_responses(spark):
    document = {"data": {"customerId": "c", "note": 'says "name":"x", \\ "phone":1', "customer": {
        "phone": '+91 "9"\\', "id": "c", "name": "Zoë, } \"B\"", "email": None}, "items": [{"itemName": "Soup", "n": 1.5}]}}
    texts = [json.dumps(document), json.dumps({"data": {"name": "a"}, "email": "b", "phone": "c"}), "{broken", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").select(
        "i", without_personal_fields(F.col("x")).alias("x"))
    got = {r.i: r.x and json.loads(r.x) for r in rows.collect()}
    document["data"]["customer"] = {"id": "c"}
    assert got == {0: document, 1: {"data": {}}, 2: None, 3: None}
