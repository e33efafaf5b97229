"""Repeats may be collapsed after a join that has brought their rows together."""

from __future__ import annotations

from orderflow.sources.tables import Tables

from fixtures import dashboard_tables


def test_rows_count_once_after_a_join(spark, scratch):
    tables = dashboard_tables(spark)
    lines = tables["order_lines"]
    lines.union(lines).write.parquet(f"{scratch}/order_lines")
    t = Tables(spark, scratch)
    orders = tables["food_orders"].selectExpr("id AS order_id")
    joined = t.once("order_lines", t.raw("order_lines").join(orders, "order_id", "left_semi"))
    assert joined.count() == lines.count()
