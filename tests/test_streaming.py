"""Each streaming job ends with exactly the result of its batch form, over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from orderflow.operators import outbox as O
from orderflow.operators import views as V
from orderflow.plans import changes, intake
from orderflow.sources.schemas import TABLE_SCHEMAS
from orderflow.sources.tables import Tables
from orderflow.streaming import jobs as S

from fixtures import frame, uid
from helpers import spark_rows

TABLES = ("menu_dishes", "staff_members", "patrons", "food_orders", "order_lines", "status_log", "outbox",
          "request_keys", "order_requests", "status_commands", "line_commands", "delivery_results")


def copy_with_chunks(spark, source, target, name, order_col, parts, upto=None, start=0):
    """Copy the tables; write ``name`` as ``parts`` files in ``order_col`` order (chunks ``start`` to ``upto``)."""
    t = Tables(spark, source)
    for other in TABLES:
        if other != name and not os.path.exists(f"{target}/{other}"):
            t.raw(other).coalesce(1).write.parquet(f"{target}/{other}")
    df = t.raw(name)
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)]).alias("q")).collect()[0].q
    edges = [None, *bounds, None]
    for i in range(start, parts if upto is None else upto):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).orderBy(order_col).coalesce(1).write.mode("append").parquet(f"{target}/{name}")


@pytest.fixture()
def folders(scratch):
    return f"{scratch}/tables", f"{scratch}/checkpoint", f"{scratch}/output"


def test_order_state_equals_batch_after_restart(spark, small, folders):
    data, ck, out = folders
    copy_with_chunks(spark, small, data, "status_commands", "seq", 3, upto=2)
    S.stream_order_state(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    copy_with_chunks(spark, small, data, "status_commands", "seq", 3, start=2)
    got = S.stream_order_state(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    expected = changes.apply_status_commands(spark, small)
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
    replay = f"{out}-replay"
    changes.apply_status_commands(spark, small, replay)
    assert spark_rows(S.current_status(spark, data, out)) == spark_rows(spark.read.parquet(f"{replay}/food_orders"))
    messages = spark.read.parquet(f"{out}/messages").drop("batch")
    assert spark_rows(messages) == spark_rows(spark.read.parquet(f"{replay}/outbox_added").select(*messages.columns))


def test_intake_equals_batch(spark, small, folders):
    data, ck, out = folders
    copy_with_chunks(spark, small, data, "order_requests", "seq", 3)
    got = S.stream_order_intake(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    expected = intake.place_orders(spark, small)
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))


def test_ingest_and_changes_keep_each_event_once(spark, small, folders):
    data, ck, out = folders
    copy_with_chunks(spark, small, data, "status_log", "created_at", 3)
    got = S.ingest_status_log(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    log = Tables(spark, small).status_log
    assert got.count() == log.count() == got.select("id").distinct().count()
    feed = S.stream_order_changes(spark, data, checkpoint=f"{ck}2", output=f"{out}2", max_files_per_trigger=1)
    orders = Tables(spark, small).food_orders.select(F.col("id").alias("order_id"))
    assert feed.count() == log.join(orders, "order_id", "left_semi").count()


def test_late_orders_equal_batch(spark, small, folders):
    data, ck, out = folders
    copy_with_chunks(spark, small, data, "status_log", "created_at", 2)
    got = S.stream_late_orders(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    expected = V.late_episodes(Tables(spark, small).status_log)
    assert spark_rows(got) == spark_rows(expected)


def test_late_flags_advance_without_news(spark, folders):
    data, ck, out = folders
    at = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)
    # Order 1 is placed and never moves; order 2 comes ten minutes later, order 3 a minute after that.
    for n, minutes in ((1, 0), (2, 10), (3, 11)):
        frame(spark, "status_log", [(uid(5, n), uid(3, n), None, "CONFIRMED", None, at + dt.timedelta(minutes=minutes))]) \
            .coalesce(1).write.mode("append").parquet(f"{data}/status_log")
    S.stream_late_orders(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    assert [(r.order_id, r.batch) for r in spark.read.parquet(f"{out}/flags").collect()] == [(uid(3, 1), 1)]


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (0, 3, 1, 4, 2)])
def test_late_episodes_are_flagged_once(spark, folders, order):
    """Each event is a micro-batch of its own, in order and late: an ended episode stays flagged when more follow."""
    data, ck, out = folders
    at = dt.datetime(2026, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
    log = [(1, "CONFIRMED", 0), (1, "PREPARING", 20), (1, "READY", 60), (2, "CONFIRMED", 61), (1, "COMPLETED", 90)]
    for n in order:
        order_no, status, minutes = log[n]
        frame(spark, "status_log", [(uid(5, n), uid(3, order_no), None, status, None, at + dt.timedelta(minutes=minutes))]) \
            .coalesce(1).write.mode("append").parquet(f"{data}/status_log")
    S.stream_late_orders(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    flags = [(r.order_id, r.status) for r in spark.read.parquet(f"{out}/flags").collect()]
    assert len(flags) == len(set(flags)) and set(flags) >= {(uid(3, 1), s) for s in ("CONFIRMED", "PREPARING", "READY")}


def test_an_order_with_very_many_events_takes_seconds(spark):
    at = dt.datetime(2026, 12, 31, 12, 0, tzinfo=dt.timezone.utc)
    events = spark.range(100_000).selectExpr(
        "concat('e', id) AS id", f"'{uid(3, 1)}' AS order_id", "if(id % 2 = 0, 'PREPARING', 'READY') AS to_status",
        "timestamp_micros(unix_micros(timestamp'2026-12-01') + id * 1000000) AS created_at")
    started = time.monotonic()
    assert V.late_episodes(events, at).count() == 50_000
    held = {str(n): ("READY" if n % 2 else "PREPARING", n) for n in range(100_000)}
    assert len(S.order_episodes(held)) == 100_000
    assert time.monotonic() - started < 30


def test_retries_are_held_against_their_own_time(spark, small, folders):
    """A key is used at 0 h; then its retry at 1 h arrives together with another request at 30 h."""
    data, ck, out = folders
    t = Tables(spark, small)
    for name in TABLES:
        if name != "order_requests":
            t.raw(name).coalesce(1).write.parquet(f"{data}/{name}")
    boss = t.staff_members.where("role = 'ADMIN'").first().id
    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up requests.
    body = '{"customer": {"name": "Guest", "phone": "9111111111"}, "items": [{"itemName": "A", "quantity": 1, "unitPrice": 1}]}'
    for batch in ([("r1", 1, "k", 0)], [("r2", 2, "k", 1), ("r3", 3, None, 30)], [("r4", 4, "k", 31)]):
        rows = [(i, seq, key, body, boss, at + dt.timedelta(hours=hours)) for i, seq, key, hours in batch]
        frame(spark, "order_requests", rows).coalesce(1).write.mode("append").parquet(f"{data}/order_requests")
    got = S.stream_order_intake(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    assert {r.request_id: r.outcome for r in got.collect()} == {"r1": "NEW", "r2": "REPLAY", "r3": "NEW", "r4": "NEW"}


def test_dashboard_equals_batch_over_many_batches(spark, small, folders):
    from orderflow.plans import dashboard

    data, ck, out = folders
    copy_with_chunks(spark, small, data, "order_lines", "created_at", 3)
    copy_with_chunks(spark, small, data, "status_log", "created_at", 3)
    copy_with_chunks(spark, small, data, "food_orders", "created_at", 2, upto=1)
    S.stream_dashboard(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    copy_with_chunks(spark, small, data, "food_orders", "created_at", 2, start=1)
    got = S.stream_dashboard(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(dashboard.dashboard_summary(spark, small))
    published = spark.read.json(f"{out}/current").collect()[0].path
    for name, expected in (("daily", dashboard.daily_series(spark, small)),
                           ("hourly", dashboard.hourly_profile(spark, small)),
                           ("staff", dashboard.staff_throughput(spark, small)),
                           ("items", dashboard.top_items(spark, small))):
        result = spark.read.parquet(f"{published}/{name}")
        assert spark_rows(result.select(*expected.columns)) == spark_rows(expected), name


def test_notifications_queue_each_message_once(spark, small, folders):
    data, ck, out = folders
    copy_with_chunks(spark, small, data, "status_log", "created_at", 2)
    box = S.stream_notifications(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1)
    t = Tables(spark, small)
    queued = O.build_notifications(t.status_log, t.food_orders, t.patrons)
    told = {}
    for m in t.outbox.collect():
        told.setdefault(m.order_id, []).append(m.created_at)
    new = [e for e in queued.collect()
           if not any(0 <= (at - e.created_at).total_seconds() <= 5 for at in told.get(e.order_id, ()))]
    assert len(new) < queued.count()
    assert box.count() == t.outbox.count() + len(new)
    assert box.select("id").distinct().count() == box.count()
    assert box.where(F.col("status") == "SENDING").count() >= 1


def test_a_delivery_report_counts_once(spark, folders):
    data, ck, out = folders
    at = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)
    for name, schema in TABLE_SCHEMAS.items():
        if name not in ("outbox", "delivery_results", "status_log"):
            spark.createDataFrame([], schema).write.parquet(f"{data}/{name}")
    # A made-up message on its first attempt, one failure report, and three micro-batches of unrelated events.
    frame(spark, "outbox", [(uid(7, 1), uid(3, 1), "console", "+91 90000 00001", "hello", "SENDING", 1, None, at, at,
                             None)]).write.parquet(f"{data}/outbox")
    frame(spark, "delivery_results", [(uid(7, 1), False, "busy", at)]).coalesce(1).write.parquet(f"{data}/delivery_results")
    for n in range(3):
        frame(spark, "status_log", [(uid(5, n), uid(3, 9), None, "CONFIRMED", None, at + dt.timedelta(seconds=n))]) \
            .coalesce(1).write.mode("append").parquet(f"{data}/status_log")
    box = S.stream_notifications(spark, data, checkpoint=ck, output=out, max_files_per_trigger=1).collect()
    assert [(r.status, r.attempts, r.last_error) for r in box] == [("SENDING", 2, "busy")]
