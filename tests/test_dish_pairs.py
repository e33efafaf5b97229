"""Pairs of dishes are counted without joining lines with lines."""

from __future__ import annotations

from orderflow.operators import insights

from fixtures import dashboard_tables


def test_pairs_come_from_one_count(spark):
    t = dashboard_tables(spark)
    pairs = insights.dish_pairs(t["food_orders"], t["order_lines"])
    assert [tuple(r) for r in pairs.collect()] == [("Rice", "Soup", 1, 2, 3, 5 / 6)]
    assert "order_id" not in pairs._jdf.queryExecution().optimizedPlan().toString()
