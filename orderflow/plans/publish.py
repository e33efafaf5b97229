"""Jobs that write results: table snapshots, order documents, dashboard figures, audits and rollups.

Every writer targets a new folder and never overwrites an input. Published
results are switched over by rewriting one small pointer only after every
result has been written, so readers never see a half-written set.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import config
from orderflow.errors import TargetExists
from orderflow.functions import time as T
from orderflow.operators import analytics as A
from orderflow.operators import views as V
from orderflow.operators.common import union_all
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import path_exists, stored, write_new_folder
from orderflow.sources.tables import Tables

SNAPSHOT_TABLES = ("patrons", "food_orders", "order_lines", "status_log", "outbox", "request_keys",
                   "staff_members", "menu_dishes")


def snapshot_tables(spark: SparkSession, folder: str, target: str, tz: str = config.DEFAULT_TZ,
                    rows_per_file: int = 500_000) -> DataFrame:
    """Write each table once per distinct row to ``target``, partitioned by local month of creation.

    Collapsing repeats and laying rows out by month share one shuffle, keyed by (month, a hash bucket of the row). A
    month gets as many buckets as its rows fill files, so a large one is spread over many tasks. A task collapses and
    sorts a bucket in memory, so files are kept small. Returns one row per table: rows written and number of month
    partitions.
    """
    if path_exists(spark, target):
        raise TargetExists(f"{target} already exists; snapshots always go to a new folder")
    t = Tables(spark, folder)
    reports = []
    for name in SNAPSHOT_TABLES:
        raw = t.raw(name)
        path = f"{target.rstrip('/')}/{name}"
        if "created_at" in raw.columns:
            cols = raw.columns
            by_month = raw.withColumn("month", T.local_month("created_at", tz))
            # One row per calendar month.
            files = F.broadcast(by_month.groupBy(F.col("month").alias("_month")).agg(
                F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("_files")))
            laid_out = (by_month.join(files, F.col("month").eqNullSafe(F.col("_month")))
                        .withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.col("_files")))
                        .repartition("month", "_bucket")
                        .dropDuplicates([*cols, "month", "_bucket"])
                        .select(*cols, "month"))
            laid_out.write.mode("errorifexists").partitionBy("month").parquet(path)
            back = spark.read.schema(laid_out.schema).parquet(path)
            reports.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"),
                                    F.count_distinct("month").cast("bigint").alias("partitions"))
                           .select(F.lit(name).alias("table_name"), "rows_written", "partitions"))
        else:
            t.exact(name).write.mode("errorifexists").parquet(path)
            back = spark.read.parquet(path)
            reports.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written"))
                           .select(F.lit(name).alias("table_name"), "rows_written",
                                   F.lit(0).cast("bigint").alias("partitions")))
    # Mark the snapshot as collapsed so jobs reading it skip the exact-repeat shuffle.
    spark.createDataFrame([("each row once",)], "value string").coalesce(1).write.text(
        f"{target.rstrip('/')}/{Tables.COLLAPSED_MARKER}")
    return union_all(reports)


def write_tables(spark: SparkSession, folder: str, target: str | None = None,
                 tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Snapshot the current tables to a new folder (default: a fresh folder under the shared folder)."""
    return snapshot_tables(spark, folder, target or run_folder(spark, "tables"), tz)


def archive_orders(spark: SparkSession, folder: str, before: str = "2026-01", tz: str = config.DEFAULT_TZ,
                   target: str | None = None) -> DataFrame:
    """Move finished orders placed before a local month (yyyy-MM), with all that belongs to them, into an archive.

    Writes ``archive_<table>`` by the month of the order's placement, and the live tables without these rows. Returns
    the number of rows moved per table and month.
    """
    t = Tables(spark, folder)
    start = T.ts_literal(T.local_midnight_utc(dt.date.fromisoformat(f"{before}-01"), tz))
    done = materialize(t.food_orders.where(F.col("status").isin("COMPLETED", "CANCELLED") & (F.col("created_at") < start))
                       .select(F.col("id").alias("_done"), T.local_month("created_at", tz).alias("month")))
    frames = {}
    for name in ("food_orders", "order_lines", "status_log", "outbox"):
        rows = t.raw(name)
        its_order = F.col("id" if name == "food_orders" else "order_id") == F.col("_done")
        # Repeats are collapsed where the join has brought an order's rows together, so rows are moved once.
        frames[f"archive_{name}"] = t.once(name, rows.join(done, its_order).drop("_done"))
        frames[name] = t.once(name, rows.join(done, its_order, "left_anti"))
    written = stored(target or run_folder(spark, "order-archive"), frames,
                     partition_by={name: ["month"] for name in frames if name.startswith("archive_")})
    return union_all([
        written[name].groupBy("month").agg(F.count(F.lit(1)).alias("rows_moved")).select(
            F.lit(name.removeprefix("archive_")).alias("table_name"), "month", "rows_moved")
        for name in written if name.startswith("archive_")])


def order_documents(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order as one JSON document with the field layout of the order API.

    Money is a JSON number, times are UTC ISO text with milliseconds, and a null
    email is kept as an explicit null.
    """
    return V.order_details(orders, customers, lines).select(
        F.col("id").alias("order_id"), F.to_json(V.order_document(), V.DOCUMENT_OPTIONS).alias("document"))


def export_order_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the documents as JSON lines to a new folder; return them, read back, with their order's id."""
    t = Tables(spark, folder)
    target = target or run_folder(spark, "order-documents")
    if path_exists(spark, target):
        raise TargetExists(f"{target} already exists")
    documents = order_documents(t.food_orders, t.patrons, t.order_lines)
    documents.select("document").write.mode("errorifexists").text(target)
    return spark.read.text(target).select(F.get_json_object("value", "$.id").alias("order_id"),
                                          F.col("value").alias("document"))


def dashboard_results(orders: DataFrame, lines: DataFrame, events: DataFrame, staff: DataFrame, as_of,
                      tz: str) -> dict[str, DataFrame]:
    """Every dashboard result for one instant, from collapsed orders, lines, events and staff."""
    return {
        "summary": A.dashboard_summary(orders, lines, events, as_of, tz),
        "daily": A.daily_series(orders, lines, as_of, tz, 14),
        "hourly": A.hourly_profile(orders, tz),
        "staff": A.staff_throughput(events, staff),
        "items": A.top_items(orders, lines, 8),
        "busiest_hours": A.busiest_hours(orders, tz, 3),
        "digest": A.insight_facts(orders, lines, events, as_of, tz),
    }


def publish_dashboard(spark: SparkSession, folder: str, base: str, as_of=None,
                      tz: str = config.DEFAULT_TZ) -> str:
    """Write all dashboard results under ``base`` in a folder named for as_of, then switch the pointer.

    Returns the folder written. ``base/current`` holds the path of the
    published folder and is rewritten only after every result is in place.
    """
    instant = T.parse_instant(as_of)
    label = instant.strftime("%Y%m%dT%H%M%SZ")
    target = f"{base.rstrip('/')}/as_of={label}/run={uuid.uuid4().hex}"
    t = Tables(spark, folder)
    # Seven results read the same inputs: collapse and project each once, then derive them all from the copy.
    orders = materialize(t.distinct("food_orders", "id", "status", "created_at"))
    lines = materialize(t.distinct("order_lines", "id", "order_id", "item_name", "quantity", "unit_price"))
    events = materialize(t.distinct("status_log", "id", "order_id", "to_status", "staff_id", "created_at"))
    staff = t.distinct("staff_members", "id", "name", "role")
    write_new_folder(target, dashboard_results(orders, lines, events, staff, instant, tz))
    spark.createDataFrame([(target, label)], "path string, as_of string").coalesce(1).write.mode(
        "overwrite").json(f"{base.rstrip('/')}/current")
    return target


def refresh_dashboard(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ,
                      base: str | None = None) -> DataFrame:
    """Recompute and publish every dashboard figure; return the published summary row."""
    target = publish_dashboard(spark, folder, base or run_folder(spark, "dashboard"), as_of, tz)
    return spark.read.parquet(f"{target}/summary")
