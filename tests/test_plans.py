"""Plan shape: batch jobs run no Python on executors, filters and projections reach the scan, and results
do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderflow.operators import analytics as A
from orderflow.operators import lifecycle as L
from orderflow.plans import dashboard, intake, quality, views

from helpers import spark_rows
from fixtures import dashboard_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [dashboard.dashboard_summary, dashboard.daily_series, dashboard.top_items, dashboard.staff_throughput,
              dashboard.insight_facts, views.list_orders, views.order_details, views.kitchen_board,
              quality.audit_data_quality, quality.validate_customers, intake.validate_order_requests,
              intake.dedupe_requests]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_run_no_python(spark, small, job):
    text = plan_text(job(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_daily_window_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(dashboard.daily_series(spark, small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "status" in line]
    assert scans, text
    orders_scan = scans[0]
    assert "GreaterThanOrEqual(created_at" in orders_scan and "LessThan(created_at" in orders_scan
    assert "ReadSchema: struct<id:string,status:string,created_at:timestamp>" in orders_scan


def repartitioned(frames: dict, n: int) -> dict:
    return {k: v.repartition(n) for k, v in frames.items()}


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    base = dashboard_tables(spark)
    t = repartitioned(base, parts)
    one = A.dashboard_summary(t["food_orders"], t["order_lines"], t["status_log"])
    ref = A.dashboard_summary(base["food_orders"], base["order_lines"], base["status_log"])
    assert spark_rows(one) == spark_rows(ref)
    assert spark_rows(A.top_items(t["food_orders"], t["order_lines"], 8)) == spark_rows(
        A.top_items(base["food_orders"], base["order_lines"], 8))


def test_funnel_counts_sum_to_orders(spark, odd):
    funnel = dashboard.status_funnel(spark, odd).agg(F.sum("orders")).collect()[0][0]
    valid = views.filter_orders(spark, odd, status=None).where(
        F.col("status").isin("CONFIRMED", "PREPARING", "READY", "COMPLETED", "CANCELLED")).count()
    assert funnel == valid


def test_replaying_applied_commands_changes_nothing(spark, small):
    from orderflow.sources.tables import Tables

    t = Tables(spark, small)
    first = L.apply_status_commands(t.raw("status_commands"), t.food_orders, t.staff_members, t.patrons)
    again = L.apply_status_commands(t.raw("status_commands"), first.orders, t.staff_members, t.patrons)
    assert again.outcomes.where(F.col("outcome") == "APPLIED").count() == 0
    assert spark_rows(again.orders) == spark_rows(first.orders)


def test_daily_series_narrows_lines_before_collapsing_them(spark, small):
    plan = dashboard.daily_series(spark, small)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    semi = next(i for i, line in enumerate(plan) if "Join LeftSemi" in line)
    above = [line for line in plan[:semi] if "Aggregate [id#" in line]
    assert above and not any("Aggregate" in line for line in plan[semi + 1:semi + 4])
