"""Jobs on regulars, late changes, dish pairs, demand, staff activity and queues over the tables of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderflow import config
from orderflow.operators import forecast
from orderflow.operators import insights as N
from orderflow.sources.tables import Tables


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return N.customer_profiles(t.distinct("patrons", "id"),
                               t.distinct("food_orders", "id", "customer_id", "status", "created_at"),
                               t.distinct("order_lines", "id", "order_id", "item_name", "quantity", "unit_price"))


def customer_retention(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return N.customer_retention(t.distinct("food_orders", "id", "customer_id", "status", "created_at"),
                                t.distinct("order_lines", "id", "order_id", "quantity", "unit_price"), tz)


def changes_after_closing(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return N.changes_after_closing(t.distinct("food_orders", "id", "status"),
                                   t.distinct("order_lines", "id", "order_id", "quantity", "unit_price", "created_at"),
                                   t.raw("status_log"))


def dish_pairs(spark: SparkSession, folder: str) -> DataFrame:
    # Dishes and orders count once, so repeated rows need no collapsing first.
    t = Tables(spark, folder)
    return N.dish_pairs(t.raw("food_orders"), t.raw("order_lines"))


def demand_forecast(spark: SparkSession, folder: str, first_day: str = "2026-12-17", days: int = 14,
                    tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The portions of each menu dish expected on each local day from ``first_day`` on."""
    t = Tables(spark, folder)
    return forecast.demand_forecast(t.menu_dishes, t.distinct("food_orders", "id", "status", "created_at"),
                                    t.distinct("order_lines", "id", "order_id", "item_name", "quantity"),
                                    dt.date.fromisoformat(first_day), days, tz)


def staff_activity(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return N.staff_activity(t.status_log, t.raw("status_commands"), t.staff_members, tz)


def queue_history(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    t = Tables(spark, folder)
    return N.queue_history(t.distinct("status_log", "id", "order_id", "to_status", "created_at"), as_of, tz)
