"""Daily rollups after a batch of placements, status changes and line changes, for the days that it touches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import time as T
from orderflow.operators.analytics import daily_rollups

MEASURES = ("placed", "cancelled", "orders", "revenue", "items")


@dataclass
class BatchChanges:
    """What a batch does to orders and lines.

    ``new_orders`` (id, status, created_at) and ``new_lines`` (order_id, quantity, unit_price; added ones too) come in,
    ``removed_lines`` (id) go, and the orders in ``statuses`` (order_id, status) end with another status.
    ``lines_of`` (order_id) names the existing orders whose lines change.
    """

    new_orders: DataFrame
    new_lines: DataFrame
    removed_lines: DataFrame
    statuses: DataFrame
    lines_of: DataFrame


def batch_changes(placed_orders: DataFrame, placed_lines: DataFrame, replayed: DataFrame,
                  line_commands: DataFrame) -> BatchChanges:
    """Sum up a batch from its placements, its replayed status commands and its decided line commands."""
    applied = replayed.where(F.col("outcome") == "APPLIED")
    last = applied.groupBy("order_id").agg(F.max_by("to_status", "seq").alias("status"))
    changed = line_commands.where(F.col("outcome") == "APPLIED")
    columns = ("order_id", "quantity", "unit_price")
    return BatchChanges(
        placed_orders.select("id", "status", "created_at"),
        placed_lines.select(*columns).union(changed.where(F.col("action") == "ADD").select(*columns)),
        changed.where(F.col("action") == "REMOVE").select(F.col("item_id").alias("id")), last,
        changed.select("order_id"))


def touched_days(orders: DataFrame, changes: BatchChanges, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The local days (``day``) on which the orders that a batch changes or adds were placed."""
    ids = changes.statuses.select("order_id").union(changes.lines_of).distinct()
    existing = orders.join(ids, F.col("id") == F.col("order_id"), "left_semi").select("created_at")
    return existing.union(changes.new_orders.select("created_at")).select(
        T.local_day("created_at", tz).alias("day")).distinct()


def rollups_after(orders: DataFrame, lines: DataFrame, changes: BatchChanges, days: DataFrame,
                  tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The daily rollups of the given ``days`` once a batch is worked in; only their orders and lines are read further."""
    # One row per calendar day.
    orders = orders.select("id", "status", "created_at").join(
        F.broadcast(days), T.local_day("created_at", tz) == F.col("day"), "left_semi")
    lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    lines = lines.join(changes.removed_lines, "id", "left_anti").select("order_id", "quantity", "unit_price")
    statuses = changes.statuses.withColumnRenamed("status", "_new")
    orders = orders.join(statuses, F.col("id") == F.col("order_id"), "left").select(
        "id", F.coalesce("_new", "status").alias("status"), "created_at")
    return daily_rollups(orders.union(changes.new_orders), lines.union(changes.new_lines), tz)


def differing_days(after: DataFrame, before: DataFrame) -> DataFrame:
    """The rows of ``after`` whose day ``before`` lacks or holds with other values."""
    old = before.select(F.col("day").alias("_day"), F.struct(*MEASURES).alias("_old"))
    return after.join(old, F.col("day") == F.col("_day"), "left").where(
        ~F.struct(*MEASURES).eqNullSafe(F.col("_old"))).select("day", *MEASURES)
