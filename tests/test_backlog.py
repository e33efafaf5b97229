"""A backlog is worked off once, whole or not at all."""

from __future__ import annotations

from orderflow.plans import backlog, changes, intake
from orderflow.sources.sinks import path_exists
from orderflow.sources.tables import Tables

from helpers import spark_rows


def test_backlog_is_worked_off_once(spark, small, scratch):
    store = f"{scratch}/store"
    counts = {r.table_name: r for r in backlog.process_backlog(spark, small, store).collect()}
    assert backlog.current_version(spark, store)[0] == 1
    path = backlog.current_version(spark, store)[1]

    intake.place_orders(spark, small, f"{scratch}/placed")
    changes.apply_status_commands(spark, small, f"{scratch}/statuses")
    changes.apply_line_commands(spark, small, f"{scratch}/lines")
    placed = {name: spark.read.parquet(f"{scratch}/placed/{name}") for name in backlog.CHANGING}
    events = spark.read.parquet(f"{scratch}/statuses/status_log_added")
    told = spark.read.parquet(f"{scratch}/statuses/outbox_added")
    now = Tables(spark, path)
    assert spark_rows(now.food_orders) == spark_rows(
        spark.read.parquet(f"{scratch}/statuses/food_orders").unionByName(placed["food_orders"]))
    assert spark_rows(now.order_lines) == spark_rows(
        spark.read.parquet(f"{scratch}/lines/order_lines").unionByName(placed["order_lines"]))
    before = Tables(spark, small)
    for name, more in (("patrons", 0), ("status_log", events.count()), ("outbox", told.count()), ("request_keys", 0)):
        r = counts[name]
        assert (r.rows_before, r.added) == (getattr(before, name).count(), placed[name].count() + more), name
        assert r.rows_after == getattr(now, name).count() == r.rows_before + r.added - r.removed
    assert counts["food_orders"].changed == events.select("order_id").distinct().count()
    assert counts["order_lines"].removed > 0

    # The same batch again, after a run that left half a version and an unfinished note.
    now.food_orders.limit(1).write.parquet(f"{store}/versions/2-broken-off/food_orders")
    (now.food_orders.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .json(f"{store}/published/2"))
    assert not path_exists(spark, f"{store}/published/2/_SUCCESS")
    again = backlog.process_backlog(spark, small, store).collect()
    assert all((r.added, r.changed, r.removed) == (0, 0, 0) and r.rows_after == counts[r.table_name].rows_after for r in again)
    version, path = backlog.current_version(spark, store)
    assert version == 2 and spark_rows(Tables(spark, path).outbox) == spark_rows(now.outbox)
