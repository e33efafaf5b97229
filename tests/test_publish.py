"""Writers: every changed table goes to a new folder, published results equal their own queries."""

from __future__ import annotations

import datetime as dt
import json
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from orderflow.errors import TargetExists
from orderflow.plans import changes, dashboard, intake, outbox, publish, quality
from orderflow.sources.tables import Tables

from fixtures import frame, uid
from helpers import spark_rows


def test_dashboard_publish_matches_queries(spark, small, scratch):
    base = os.path.join(scratch, "dash")
    target = publish.publish_dashboard(spark, small, base)
    assert spark.read.json(f"{base}/current").collect()[0].path == target
    pairs = {"summary": dashboard.dashboard_summary, "daily": dashboard.daily_series,
             "hourly": dashboard.hourly_profile, "staff": dashboard.staff_throughput, "items": dashboard.top_items,
             "busiest_hours": dashboard.busiest_hours, "digest": dashboard.insight_facts}
    for name, job in pairs.items():
        expected = job(spark, small)
        got = spark.read.parquet(f"{target}/{name}").select(*expected.columns)
        assert spark_rows(got) == spark_rows(expected), name


def read(spark, *path):
    return spark.read.parquet(os.path.join(*path))


def test_placements_are_written(spark, small, scratch):
    target = os.path.join(scratch, "placed")
    outcomes = intake.place_orders(spark, small, target)
    new = outcomes.where("outcome = 'NEW'")
    orders = read(spark, target, "food_orders")
    lines = read(spark, target, "order_lines")
    assert orders.count() == new.count() == orders.select("order_number").distinct().count()
    assert {r.status for r in orders.select("status").distinct().collect()} == {"CONFIRMED"}
    assert read(spark, target, "status_log").where("from_status is null and staff_id is null").count() == new.count()
    assert read(spark, target, "outbox").where("status = 'PENDING'").count() == new.count()
    assert lines.selectExpr("sum(quantity) as q", "sum(quantity * unit_price) as a").collect()[0][:] == \
        new.selectExpr("sum(item_count)", "sum(total_amount)").collect()[0][:]
    assert read(spark, target, "patrons").count() == new.where("customer_created").count()
    with pytest.raises(TargetExists):
        intake.place_orders(spark, small, target)


def test_status_changes_are_written(spark, small, scratch):
    target = os.path.join(scratch, "moved")
    outcomes = changes.apply_status_commands(spark, small, target)
    applied = outcomes.where("outcome = 'APPLIED'")
    assert applied.count() > 0
    added = read(spark, target, "status_log_added")
    assert spark_rows(added.select("order_id", "to_status")) == spark_rows(applied.select("order_id", "status_after"))
    last = applied.groupBy("order_id").agg(F.max_by("status_after", "seq").alias("status"))
    orders = read(spark, target, "food_orders")
    assert spark_rows(orders.join(last, orders["id"] == last["order_id"]).select("id", orders["status"])) == \
        spark_rows(last)
    assert orders.count() == Tables(spark, small).food_orders.count()
    told = added.where("to_status in ('READY', 'CANCELLED')")
    customers = Tables(spark, small).patrons.select(F.col("id").alias("customer_id"))
    reachable = orders.join(customers, "customer_id", "left_semi").select(F.col("id").alias("order_id"))
    assert read(spark, target, "outbox_added").count() == told.join(reachable, "order_id", "left_semi").count()


def test_line_changes_are_written(spark, small, scratch):
    target = os.path.join(scratch, "lines")
    outcomes = changes.apply_line_commands(spark, small, target)
    commands = Tables(spark, small).raw("line_commands").join(outcomes, "seq").where("outcome = 'APPLIED'")
    added, removed = commands.where("action = 'ADD'").count(), commands.where("action = 'REMOVE'").count()
    assert added > 0 and removed > 0
    assert read(spark, target, "order_lines").count() == Tables(spark, small).order_lines.count() + added - removed
    totals = read(spark, target, "order_lines").groupBy("order_id").agg(
        F.sum(F.expr("quantity * unit_price")).alias("total"))
    last = commands.groupBy("order_id").agg(F.max_by("order_total_after", "seq").alias("total"))
    compared = last.join(totals.withColumnRenamed("total", "written"), "order_id", "left")
    assert compared.where("total <> coalesce(written, 0)").count() == 0


def test_outbox_jobs_write_the_outbox(spark, small, scratch):
    before = Tables(spark, small).outbox
    for job, name in ((outbox.claim_pending, "claim"), (outbox.settle_deliveries, "settle"),
                      (outbox.recover_stuck, "recover")):
        changed = job(spark, small, target=os.path.join(scratch, name))
        after = read(spark, scratch, name, "outbox")
        assert spark_rows(after.join(changed, "id", "left_semi").select(*changed.columns)) == spark_rows(changed), name
        same = before.join(changed, "id", "left_anti")
        assert spark_rows(after.join(changed, "id", "left_anti").select(*same.columns)) == spark_rows(same), name
    settled = read(spark, scratch, "settle", "settled")
    counts = read(spark, scratch, "settle", "counts").collect()[0]
    assert (counts.sent, counts.failed) == tuple(settled.where(F.col("status") == s).count() for s in ("SENT", "FAILED"))
    cycle = os.path.join(scratch, "cycle")
    box = outbox.drain_outbox(spark, small, target=cycle)
    assert spark_rows(read(spark, cycle, "outbox").select(*box.columns)) == spark_rows(box)
    claimed = read(spark, cycle, "outbox").where(F.col("claimed_at") == F.to_timestamp(F.lit("2026-12-31T16:30:00Z")))
    assert 1 <= read(spark, cycle, "payloads").count() == claimed.count() <= 20
    assert spark_rows(read(spark, cycle, "request_keys")) == spark_rows(outbox.expire_keys(spark, small))
    payloads = outbox.delivery_payloads(spark, small, target=os.path.join(scratch, "payloads"))
    assert payloads.count() == before.where("status = 'SENDING'").count()
    assert os.path.isdir(os.path.join(scratch, "payloads", "payloads", "channel=whatsapp"))


def test_backfill_is_written(spark, scratch, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bare"))
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up orders: one with an event, two without.
    frame(spark, "food_orders", [(uid(3, n), f"ORD-{n:06d}", uid(2, 1), status, at, at) for n, status in
                                 ((1, "READY"), (2, "COMPLETED"), (3, "CANCELLED"))]).write.parquet(f"{folder}/food_orders")
    frame(spark, "status_log", [(uid(5, 1), uid(3, 1), None, "CONFIRMED", None, at)]).write.parquet(f"{folder}/status_log")
    steps = spark.createDataFrame([(uid(3, n), 60, 120, 30, 10) for n in (1, 2, 3)],
                                  "order_id string, to_prep int, to_ready int, to_done int, to_cancel int")
    built = quality.backfill_status_events(spark, folder, steps, scratch + "/backfill")
    got = {(r.order_id, r.from_status, r.to_status, (r.created_at - at.replace(tzinfo=None)).seconds)
           for r in built.collect()}
    assert got == {(uid(3, 2), None, "CONFIRMED", 0), (uid(3, 2), "CONFIRMED", "PREPARING", 60),
                   (uid(3, 2), "PREPARING", "READY", 180), (uid(3, 2), "READY", "COMPLETED", 210),
                   (uid(3, 3), None, "CONFIRMED", 0), (uid(3, 3), "CONFIRMED", "CANCELLED", 10)}
    written = read(spark, scratch, "backfill", "status_log_added")
    assert written.columns == Tables(spark, folder).status_log.columns
    assert written.select("id").distinct().count() == 6


def test_documents_are_written_as_json_lines(spark, small, scratch):
    documents = publish.export_order_documents(spark, small, scratch + "/documents")
    written = spark.read.json(scratch + "/documents")
    assert documents.count() == written.select("id").distinct().count() > 0
    assert documents.where("order_id is null").count() == 0


def test_audit_splits_every_row(spark, odd, scratch):
    target = os.path.join(scratch, "audit")
    findings = quality.audit_data_quality(spark, odd, target)
    assert spark_rows(read(spark, target, "findings")) == spark_rows(findings)
    t = Tables(spark, odd)
    for name in quality.AUDITED:
        clean, bad = read(spark, target, f"clean_{name}"), read(spark, target, f"quarantine_{name}")
        both = clean.unionByName(bad.drop("error_code").distinct())
        assert spark_rows(both) == spark_rows(t.exact(name)), name
        for f in findings.where(F.col("table_name") == name).collect():
            assert clean.where(F.col(f.column_name) == f.value).count() == 0, f
            assert bad.where((F.col(f.column_name) == f.value) & (F.col("error_code") == f.error_code)).count() > 0, f


def test_rollups_rewrite_changed_months_only(spark, small, scratch):
    target = os.path.join(scratch, "rollups")
    full = spark_rows(dashboard.daily_rollups(spark, small, target=target))
    files = {str(p): p.stat().st_mtime_ns for p in pathlib.Path(target).glob("month=*/*.parquet")}
    changed = spark.createDataFrame([("2026-12-31",)], "day string").select(F.to_date("day").alias("day"))
    after = dashboard.daily_rollups(spark, small, target=target, changed_days=changed)
    assert spark_rows(after) == full
    now = {str(p): p.stat().st_mtime_ns for p in pathlib.Path(target).glob("month=*/*.parquet")}
    assert {p for p in files if "month=2026-12" not in p} == set(files) & set(now)


def test_command_jobs_run_on_a_snapshot(spark, small, scratch):
    snapshot = os.path.join(scratch, "snapshot")
    publish.write_tables(spark, small, snapshot)
    for job in (intake.place_orders, changes.apply_status_commands, changes.apply_line_commands,
                outbox.settle_deliveries):
        assert spark_rows(job(spark, snapshot, commands=small)) == spark_rows(job(spark, small)), job.__name__


def test_archive_takes_finished_orders_with_all_their_rows(spark, small, scratch):
    moved = publish.archive_orders(spark, small, target=scratch + "/archive")
    t = Tables(spark, small)
    old = t.food_orders.where("status in ('COMPLETED', 'CANCELLED') and created_at < timestamp '2025-12-31 18:30:00'")
    assert old.count() > 0
    for name in ("food_orders", "order_lines", "status_log", "outbox"):
        live = read(spark, scratch, "archive", name)
        # A table may have nothing to archive.
        gone = spark.read.schema(live.schema.add("month", "string")).parquet(f"{scratch}/archive/archive_{name}")
        assert spark_rows(live.unionByName(gone.drop("month"))) == spark_rows(getattr(t, name)), name
        assert moved.where(F.col("table_name") == name).agg(F.sum("rows_moved")).collect()[0][0] == (gone.count() or None)
        column = "id" if name == "food_orders" else "order_id"
        assert live.join(old.select(F.col("id").alias(column)), column, "left_semi").count() == 0


def test_submitted_carts_become_orders(spark, small, scratch):
    checked = intake.cart_checkout(spark, small, scratch + "/carts").collect()
    t = Tables(spark, small)
    carts = {}
    for e in sorted(t.raw("cart_events").collect(), key=lambda e: e.seq):
        lines = carts.setdefault(e.cart_id, {})
        if e.action == "ADD":
            price, n = lines.get(e.item_name, (e.unit_price, 0))
            lines[e.item_name] = (price, n + 1)
        elif e.item_name in lines:
            n = 1 if e.quantity is None else e.quantity
            if n > 0:
                lines[e.item_name] = (lines[e.item_name][0], n)
            else:
                del lines[e.item_name]
    assert len(checked) == t.raw("cart_submits").count()
    for r in checked:
        items = [(i["itemName"], i["quantity"], i["unitPrice"]) for i in json.loads(r.body, parse_float=str)["items"]]
        plain = [(name, n, None if price is None else str(price)) for name, (price, n) in carts.get(r.cart_id, {}).items()]
        assert items == plain
    assert read(spark, scratch, "carts", "food_orders").count() == sum(r.outcome == "NEW" for r in checked) > 0


def test_snapshot_reads_skip_the_collapse(spark, odd, scratch):
    snap = os.path.join(scratch, "snap")
    publish.write_tables(spark, odd, snap)
    for job in (dashboard.dashboard_summary, dashboard.top_items, dashboard.daily_rollups):
        assert spark_rows(job(spark, snap)) == spark_rows(job(spark, odd)), job.__name__

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(dashboard.dashboard_summary(spark, snap)) < shuffles(dashboard.dashboard_summary(spark, odd))
