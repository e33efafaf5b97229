"""Dashboard jobs: each loads the tables of a folder and runs one analytics operator.

Every function takes ``(spark, folder, **params)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import time as T
from orderflow.operators import analytics as A
from orderflow.operators import lifecycle as L
from orderflow.operators import lines as LN
from orderflow.operators import rollups as R
from orderflow.plans.intake import placement
from orderflow.session import materialize, run_folder
from orderflow.sources.tables import Tables, load_report

ROLLUP_SCHEMA = "day date, placed long, cancelled long, orders long, revenue decimal(38,2), items long"

# Columns each analytic reads; projecting before collapsing repeats lets scans skip the rest.
ORDER_COLS = ("id", "status", "created_at")
LINE_COLS = ("id", "order_id", "item_name", "quantity", "unit_price")
EVENT_COLS = ("id", "order_id", "to_status", "staff_id", "created_at")


def _orders(t: Tables, months: tuple[str, str] | None = None):
    return t.distinct("food_orders", *ORDER_COLS, months=months)


def _window_months(as_of, tz: str, days: int) -> tuple[str, str]:
    """Month partitions that can hold the trailing window, with a month of margin on each side."""
    today = T.local_date(T.parse_instant(as_of), tz)
    first = today - dt.timedelta(days=days - 1 + 32)
    return first.strftime("%Y-%m"), (today + dt.timedelta(days=32)).strftime("%Y-%m")


def _lines(t: Tables):
    return t.distinct("order_lines", *LINE_COLS)


def _events(t: Tables):
    return t.distinct("status_log", *EVENT_COLS)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly read the extract's tables and report rows read, distinct rows and null first values."""
    return load_report(spark, folder)


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.line_totals(Tables(spark, folder).distinct("order_lines", "id", "order_id", "quantity", "unit_price"))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.order_totals(_orders(t), _lines(t))


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.revenue_summary(A.order_totals(_orders(t), _lines(t)))


def order_counts(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    return A.order_counts(_orders(Tables(spark, folder)), as_of, tz)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.cancellation_rate(_orders(Tables(spark, folder)))


def prep_intervals(spark: SparkSession, folder: str, how: str = "left") -> DataFrame:
    return A.prep_intervals(_events(Tables(spark, folder)), how)


def average_prep(spark: SparkSession, folder: str) -> DataFrame:
    return A.average_prep(_events(Tables(spark, folder)))


def status_funnel(spark: SparkSession, folder: str, dense: bool = True) -> DataFrame:
    return A.status_funnel(_orders(Tables(spark, folder)), dense)


def dashboard_summary(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return A.dashboard_summary(_orders(t), _lines(t), _events(t), as_of, tz)


def daily_series(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ,
                 days: int = 14) -> DataFrame:
    t = Tables(spark, folder)
    return A.daily_series(_orders(t, _window_months(as_of, tz, days)), _lines(t), as_of, tz, days)


def hourly_profile(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ) -> DataFrame:
    return A.hourly_profile(_orders(Tables(spark, folder)), tz)


def staff_throughput(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.staff_throughput(_events(t), t.distinct("staff_members", "id", "name", "role"))


def top_items(spark: SparkSession, folder: str, limit: int = 8) -> DataFrame:
    t = Tables(spark, folder)
    return A.top_items(_orders(t), _lines(t), limit)


def busiest_hours(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ, k: int = 3) -> DataFrame:
    return A.busiest_hours(_orders(Tables(spark, folder)), tz, k)


def trailing_daily_average(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ,
                           n: int = 7) -> DataFrame:
    return A.trailing_daily_average(_orders(Tables(spark, folder), _window_months(as_of, tz, n)), as_of, tz, n)


def insight_facts(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return A.insight_facts(_orders(t), _lines(t), _events(t), as_of, tz)


def write_rollups(rollups: DataFrame, target: str) -> None:
    """Put rollups, as written by month, in place of the months they hold; other months stay as they are."""
    (rollups.withColumn("month", F.date_format("day", "yyyy-MM"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target))


def read_rollups(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{ROLLUP_SCHEMA}, month string").parquet(target).drop("month")


def daily_rollups(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ, target: str | None = None,
                  changed_days: DataFrame | None = None) -> DataFrame:
    """Write the rollups of the whole history by month, or only the months that hold ``changed_days`` (day)."""
    t = Tables(spark, folder)
    target = target or run_folder(spark, "rollups")
    orders, lines = _orders(t), _lines(t)
    if changed_days is not None:
        # One row per calendar month; only their orders, and only the lines of these, are read further.
        months = F.broadcast(changed_days.select(F.date_format("day", "yyyy-MM").alias("_month")).distinct())
        orders = orders.join(months, T.local_month("created_at", tz) == F.col("_month"), "left_semi")
        lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    write_rollups(A.daily_rollups(orders, lines, tz), target)
    return read_rollups(spark, target)


def update_rollups(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ, rollups: str | None = None,
                   commands: str | None = None) -> DataFrame:
    """Bring stored rollups up to date after a batch of placements, status commands and item commands.

    The batch (from ``commands``, if given) tells which days it touches. These are worked out anew from the tables of
    ``folder`` with the batch worked in, so a run that is repeated after a failure ends with the same rollups.
    ``rollups`` is a folder that ``daily_rollups`` wrote (default: one made first, from the tables as they are). Returns
    the new rows of all days that changed.
    """
    t, batch = Tables(spark, folder), Tables(spark, commands or folder)
    if rollups is None:
        rollups = run_folder(spark, "rollups")
        daily_rollups(spark, folder, tz, rollups)
    orders, lines, staff = t.food_orders, t.order_lines, t.staff_members
    placed = placement(spark, folder, commands=commands)
    changes = R.batch_changes(
        placed.orders, placed.lines, materialize(L.replay_status_commands(batch.raw("status_commands"), orders, staff)),
        materialize(LN.decide_line_commands(batch.raw("line_commands"), orders, lines, staff)))
    days = materialize(R.touched_days(orders, changes, tz))
    before = read_rollups(spark, rollups)
    changed = materialize(R.differing_days(R.rollups_after(orders, lines, changes, days, tz), before))
    months = F.broadcast(changed.select(F.date_format("day", "yyyy-MM").alias("_month")).distinct())
    others = before.join(months, F.date_format("day", "yyyy-MM") == F.col("_month"), "left_semi").join(
        changed, "day", "left_anti")
    write_rollups(materialize(others.unionByName(changed)), rollups)
    return changed
