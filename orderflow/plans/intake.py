"""Order-intake jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import intake as I
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import stored
from orderflow.sources.tables import Tables


def read_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return I.read_order_requests(Tables(spark, folder).raw("order_requests"))


def validate_order_requests(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_order_requests(Tables(spark, folder).raw("order_requests"))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.dedupe_requests(t.raw("order_requests"), t.request_keys, t.patrons, t.staff_members)


def resolve_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.resolve_customers(t.raw("order_requests"), t.patrons)


def placement(spark: SparkSession, folder: str, channel: str = "whatsapp", commands: str | None = None) -> I.Placement:
    """Decide a batch of placement requests (from ``commands``, if given) against the current tables of ``folder``."""
    t = Tables(spark, folder)
    return I.place_orders(Tables(spark, commands or folder).raw("order_requests"), t.patrons, t.staff_members,
                          t.request_keys, t.food_orders, channel)


def placement_frames(p: I.Placement) -> dict[str, DataFrame]:
    """The outcomes and the rows a batch of placements adds to each table, by table name."""
    return {"outcomes": p.outcomes, "food_orders": p.orders, "order_lines": p.lines, "status_log": p.events,
            "outbox": p.messages, "patrons": p.patrons, "request_keys": p.keys}


def place_orders(spark: SparkSession, folder: str, target: str | None = None, channel: str = "whatsapp",
                 commands: str | None = None) -> DataFrame:
    """Place the batch; write the rows it adds to every table.

    Returns the outcome of every request, as written: NEW, REPLAY or REJECTED with its error code.
    """
    p = placement(spark, folder, channel, commands)
    return stored(target or run_folder(spark, "placements"), placement_frames(p))["outcomes"]


def assign_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    p = placement(spark, folder)
    t = Tables(spark, folder)
    numbered = p.orders.select("order_number", F.col("id").alias("_oid"))
    reqs = t.raw("order_requests").select("request_id", "seq")
    ids = reqs.withColumn("_oid", I.derived_id("order", F.col("request_id")))
    return ids.join(numbered, "_oid", "inner").select("request_id", "seq", "order_number")


def consolidate_carts(spark: SparkSession, folder: str) -> DataFrame:
    return I.consolidate_carts(Tables(spark, folder).raw("cart_events"))


def cart_checkout(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Place the submitted carts as orders; write their request bodies and the rows that the placements add."""
    t = Tables(spark, folder)
    requests = materialize(I.cart_requests(t.raw("cart_submits"), I.consolidate_carts(t.raw("cart_events"))))
    p = I.place_orders(requests, t.patrons, t.staff_members, t.request_keys, t.food_orders)
    bodies = requests.select(F.col("request_id").alias("cart_id"), "body")
    written = stored(target or run_folder(spark, "checkout"), {"requests": bodies, **placement_frames(p)})
    return written["requests"].join(written["outcomes"].withColumnRenamed("request_id", "cart_id"), "cart_id")


def price_from_menu(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return I.price_from_menu(t.raw("line_commands"), t.menu_dishes)


def answer_requests(spark: SparkSession, folder: str, target: str | None = None, commands: str | None = None) -> DataFrame:
    """Place the batch and write, beside all that placements add, the response that each request's sender gets.

    The responses to new requests are stored under their keys, so a retry in a later batch gets the same one again.
    """
    p = placement(spark, folder, commands=commands)
    return stored(target or run_folder(spark, "answers"), {"answers": p.answers, **placement_frames(p)})["answers"]
