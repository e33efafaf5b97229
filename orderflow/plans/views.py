"""Runnable read-model jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import views as V
from orderflow.sources.tables import Tables


def filter_orders(spark: SparkSession, folder: str, status: str | None = "READY",
                  customer_id: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return V.filter_orders(t.food_orders, t.patrons, status, customer_id)


ORDER_COLS = ("id", "order_number", "customer_id", "status", "created_at")
CUSTOMER_COLS = ("id", "name", "phone", "email")


def search_orders(spark: SparkSession, folder: str, term: str = "ord-00012") -> DataFrame:
    t = Tables(spark, folder)
    return V.search_orders(t.distinct("food_orders", *ORDER_COLS), t.distinct("patrons", *CUSTOMER_COLS), term)


def search_customers(spark: SparkSession, folder: str, term: str = "9001") -> DataFrame:
    return V.search_customers(Tables(spark, folder).patrons, term)


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return V.orders_with_customer(t.distinct("food_orders", *ORDER_COLS), t.distinct("patrons", *CUSTOMER_COLS))


def order_details(spark: SparkSession, folder: str, order_ids: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return V.order_details(t.food_orders, t.patrons, t.order_lines, order_ids)


def order_timeline(spark: SparkSession, folder: str, order_ids: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return V.order_timeline(t.distinct("status_log", "id", "order_id", "from_status", "to_status", "created_at"),
                            t.distinct("food_orders", "id"), order_ids)


def list_orders(spark: SparkSession, folder: str, search: str | None = None, status: str | None = None,
                customer_id: str | None = None, page=1, size=20) -> DataFrame:
    t = Tables(spark, folder)
    return V.list_orders(t.distinct("food_orders", *ORDER_COLS, "updated_at"), t.distinct("patrons", *CUSTOMER_COLS),
                         t.distinct("order_lines", "id", "order_id", "quantity", "unit_price"), search, status,
                         customer_id, page, size)


def list_customers(spark: SparkSession, folder: str, search: str | None = None, page=1, size=20) -> DataFrame:
    return V.list_customers(Tables(spark, folder).patrons, search, page, size)


def list_staff(spark: SparkSession, folder: str, page=1, size=20) -> DataFrame:
    return V.list_staff(Tables(spark, folder).staff_members, page, size)


def kitchen_board(spark: SparkSession, folder: str, per_status: int | None = 100) -> DataFrame:
    return V.kitchen_board(Tables(spark, folder).distinct("food_orders", "id", "order_number", "status", "created_at"),
                           per_status)


def board_counts(spark: SparkSession, folder: str, per_status: int | None = 100) -> DataFrame:
    return V.board_counts(Tables(spark, folder).distinct("food_orders", "id", "status"), per_status)


def order_ageing(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return V.order_ageing(Tables(spark, folder).distinct("food_orders", "id", "status", "created_at", "updated_at"),
                          as_of)


def next_actions(spark: SparkSession, folder: str, role: str = "KITCHEN") -> DataFrame:
    return V.next_actions(Tables(spark, folder).distinct("food_orders", "id", "status"), role)


def recent_notifications(spark: SparkSession, folder: str, order_id: str | None = None,
                         limit: int = 50) -> DataFrame:
    return V.recent_notifications(Tables(spark, folder).outbox, order_id, limit)


def late_orders(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Episodes in which an order outstayed its status target, judged at as_of (batch form of the late-order feed)."""
    return V.late_episodes(Tables(spark, folder).distinct("status_log", "id", "order_id", "to_status", "created_at"),
                           as_of)
