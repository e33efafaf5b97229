"""Replay of status commands against current orders.

A command is checked, in order, for: id shape and status value, a known actor,
the actor's permission, a known order, a no-op, and a legal move. The first
four checks need no state and are plain joins and expressions. The last two
depend on the status left by earlier commands of the same order.

Instead of folding each order's command list in one task, the replay uses the
shape of the lifecycle: every move goes forward, so an order takes at most
three applied moves (CONFIRMED → PREPARING → READY → COMPLETED, or a
cancellation). Round k finds, per order, the lowest-seq command after the
previous applied one that is a legal move from the current status; it is a
join of the commands with one row per order and a ``min`` aggregate, so a
order with a very large number of commands is still spread over many tasks.
Three rounds give every applied command; each other command's outcome then
follows from the status in force at its seq.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import rules as R
from orderflow.functions.text import is_uuid
from orderflow.operators.common import bounded_broadcast
from orderflow.operators.intake import derived_id
from orderflow.session import materialize

MAX_APPLIED_MOVES = 3


def precheck(commands: DataFrame, orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Join actor role and current order status; ``_pre`` holds the first stateless failure."""
    roles = staff.select(F.col("id").alias("_sid"), "role")
    # Only the orders the commands name are looked up, so the lookup grows with the batch, not the table.
    named = commands.select(F.col("order_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    current = orders.select(F.col("id").alias("_oid"), F.col("status").alias("_s0")).join(
        named, "_oid", "left_semi").dropDuplicates(["_oid"])
    c = commands.join(roles, commands["staff_id"] == roles["_sid"], "left")
    c = c.join(current, c["order_id"] == current["_oid"], "left")
    pre = (
        F.when(~is_uuid("order_id") | ~R.is_status("to_status"), F.lit(config.VALIDATION_FAILED))
        .when(F.col("_sid").isNull(), F.lit(config.UNAUTHORIZED))
        .when(~R.role_may_set("role", "to_status"), F.lit(config.FORBIDDEN))
        .when(F.col("_oid").isNull(), F.lit(config.RESOURCE_NOT_FOUND))
    )
    return c.withColumn("_pre", pre)


def applied_moves(checked: DataFrame) -> DataFrame:
    """Per order with commands: start status and up to three applied (seq, status) moves."""
    valid = checked.where(F.col("_pre").isNull()).select("order_id", "seq", "to_status")
    start = checked.where(F.col("_oid").isNotNull()).select(
        F.col("order_id"), F.col("_s0")).dropDuplicates(["order_id"])
    state = start.select("order_id", F.col("_s0").alias("_cur"), F.lit(None).cast("bigint").alias("_after"))
    moves = []
    for k in range(1, MAX_APPLIED_MOVES + 1):
        cand = valid.join(state, "order_id", "inner").where(
            (F.col("_after").isNull() | (F.col("seq") > F.col("_after")))
            & R.is_legal_move(F.col("_cur"), F.col("to_status"))
        )
        nxt = cand.groupBy("order_id").agg(F.min(F.struct("seq", "to_status")).alias(f"_m{k}"))
        moves.append(nxt)
        state = nxt.select("order_id", F.col(f"_m{k}.to_status").alias("_cur"), F.col(f"_m{k}.seq").alias("_after"))
    out = start
    for m in moves:
        out = out.join(m, "order_id", "left")
    return out


def status_before(seq: Column) -> Column:
    """The status in force just before a command, from the start status and applied moves."""
    expr = F.col("_s0")
    for k in range(1, MAX_APPLIED_MOVES + 1):
        m = F.col(f"_m{k}")
        expr = F.when(m.isNotNull() & (seq > m["seq"]), m["to_status"]).otherwise(expr)
    return expr


@dataclass
class StatusReplay:
    outcomes: DataFrame
    orders: DataFrame
    events: DataFrame
    messages: DataFrame


def replay_status_commands(commands: DataFrame, orders: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per command with outcome, error code, status before and after, and the actor."""
    checked = materialize(precheck(commands, orders, staff))
    moves = applied_moves(checked)
    j = checked.join(moves.drop("_s0"), "order_id", "left")
    before = status_before(F.col("seq"))
    is_applied = F.lit(False)
    for k in range(1, MAX_APPLIED_MOVES + 1):
        is_applied = is_applied | F.coalesce(F.col(f"_m{k}.seq") == F.col("seq"), F.lit(False))
    j = j.withColumn("_before", F.when(F.col("_oid").isNotNull(), before)).withColumn("_applied", is_applied)
    error = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_applied"), F.lit(None))
        .when(F.col("to_status") == F.col("_before"), F.lit(None))
        .otherwise(F.lit(config.INVALID_STATUS_TRANSITION))
    )
    outcome = (
        F.when(F.col("_pre").isNotNull(), F.lit("REJECTED"))
        .when(F.col("_applied"), F.lit("APPLIED"))
        .when(F.col("to_status") == F.col("_before"), F.lit("NOOP"))
        .otherwise(F.lit("REJECTED"))
    )
    after = F.when(F.col("_applied"), F.col("to_status")).otherwise(F.col("_before"))
    return j.select(
        "seq", "order_id", "to_status", "staff_id", "created_at",
        outcome.alias("outcome"), error.cast("string").alias("error_code"),
        F.col("_before").alias("status_before"), after.alias("status_after"),
    )


def apply_status_commands(commands: DataFrame, orders: DataFrame, staff: DataFrame, customers: DataFrame,
                          channel: str = "whatsapp") -> StatusReplay:
    """Replay commands and build the new orders, the events and the messages of applied moves."""
    # The orders that the commands name decide the outcomes and address the messages, so they are looked up once.
    named = commands.select(F.col("order_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    theirs = materialize(orders.select("id", "order_number", "customer_id", "status").join(
        bounded_broadcast(named, commands.count()), "id", "left_semi").dropDuplicates(["id"]))
    # Four results read the replay.
    r = materialize(replay_status_commands(commands, theirs, staff))
    outcomes = r.select("seq", "order_id", "outcome", "error_code", "status_after")
    applied = r.where(F.col("outcome") == "APPLIED")
    last = applied.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max(F.struct("seq", "to_status", "created_at")).alias("_last"))
    current = orders.dropDuplicates(["id"])
    new_orders = current.join(last, current["id"] == last["_oid"], "left").select(
        "id", "order_number", "customer_id",
        F.coalesce(F.col("_last.to_status"), F.col("status")).alias("status"),
        "created_at",
        F.coalesce(F.col("_last.created_at"), F.col("updated_at")).alias("updated_at"),
    )
    events = applied.select(
        derived_id("status", F.col("seq"), F.col("order_id")).alias("id"),
        "order_id", F.col("status_before").alias("from_status"), "to_status", "staff_id", "created_at",
    )
    messages = build_messages(
        applied.where(F.col("to_status").isin("READY", "CANCELLED")).select(
            F.col("order_id"), F.col("to_status"), F.col("created_at"),
            derived_id("status", F.col("seq"), F.col("order_id")).alias("event_id")),
        theirs, customers, channel)
    return StatusReplay(outcomes, new_orders, events, messages)


def build_messages(events: DataFrame, orders: DataFrame, customers: DataFrame, channel: str) -> DataFrame:
    """One PENDING message per event (event_id, order_id, to_status, created_at) whose order and customer exist."""
    o = orders.select(F.col("id").alias("_oid"), "order_number", "customer_id")
    c = customers.select(F.col("id").alias("_cid"), F.col("phone").alias("recipient")).dropDuplicates(["_cid"])
    j = events.join(o, events["order_id"] == o["_oid"], "inner").join(c, F.col("customer_id") == F.col("_cid"), "inner")
    body = F.lit(None).cast("string")
    for status, text in config.MESSAGE_TEMPLATES.items():
        body = F.when(F.col("to_status") == status, F.replace(F.lit(text), F.lit("{order}"), F.col("order_number"))).otherwise(body)
    return j.select(
        "event_id", "order_id", F.lit(channel).alias("channel"), "recipient", F.lit("PENDING").alias("status"),
        F.lit(0).cast("int").alias("attempts"), "created_at", body.alias("body"),
    )
