"""Item additions and removals on existing orders, applied in command order.

Stateless checks (actor, shape, item rules, order exists) are expressions and
joins. A removal succeeds only for the first valid command naming a current
line of that order, found with a ``min`` aggregate per (order, line). Running
order totals and new line numbers are distributed prefix sums over ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import money
from orderflow.functions import rules as R
from orderflow.functions.text import is_uuid, strip_ws
from orderflow.operators.common import bounded_broadcast
from orderflow.operators.intake import derived_id
from orderflow.operators.quality import name_invalid, quantity_invalid
from orderflow.operators.scan import prefix_sum
from orderflow.session import materialize


@dataclass
class LineChanges:
    """``removed`` has the commands that remove a line, ``taken`` the rows of the table that go with them."""

    outcomes: DataFrame
    added: DataFrame
    removed: DataFrame
    taken: DataFrame
    lines: DataFrame


def decide_line_commands(commands: DataFrame, orders: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Each command with its outcome, error code, the removed line's total and the line delta."""
    roles = staff.select(F.col("id").alias("_sid"), "role")
    named = commands.select(F.col("order_id").alias("_oid")).where(F.col("_oid").isNotNull()).distinct()
    known = orders.select(F.col("id").alias("_oid")).join(named, "_oid", "left_semi").distinct()
    c = commands.join(roles, commands["staff_id"] == roles["_sid"], "left")
    c = c.join(known, c["order_id"] == known["_oid"], "left")
    is_add, is_remove = F.col("action") == "ADD", F.col("action") == "REMOVE"
    add_bad = name_invalid(F.col("item_name")) | quantity_invalid(F.col("quantity")) | F.coalesce(
        F.col("unit_price") < 0, F.lit(True))
    pre = (
        F.when(F.col("_sid").isNull(), F.lit(config.UNAUTHORIZED))
        .when(~R.may_write_orders("role"), F.lit(config.FORBIDDEN))
        .when(~(is_add | is_remove), F.lit(config.VALIDATION_FAILED))
        .when(~is_uuid("order_id") | (is_remove & ~is_uuid("item_id")), F.lit(config.VALIDATION_FAILED))
        .when(is_add & add_bad, F.lit(config.VALIDATION_FAILED))
        .when(F.col("_oid").isNull(), F.lit(config.RESOURCE_NOT_FOUND))
    )
    c = c.withColumn("_pre", pre)
    items = commands.select(F.col("item_id").alias("_lid")).where(F.col("_lid").isNotNull()).distinct()
    current = lines.select(F.col("id").alias("_lid"), F.col("order_id").alias("_lorder"),
                           money.line_total().alias("_ltotal")).join(items, "_lid", "left_semi") \
        .dropDuplicates(["_lid"])
    c = c.join(current, (F.col("item_id") == F.col("_lid")) & (F.col("order_id") == F.col("_lorder")) & is_remove,
               "left")
    first_remove = (
        c.where(F.col("_pre").isNull() & F.col("_lid").isNotNull())
        .groupBy(F.col("_lid").alias("_flid"))
        .agg(F.min("seq").alias("_first"))
    )
    c = c.join(first_remove, c["_lid"] == first_remove["_flid"], "left")
    removes_ok = is_remove & F.coalesce(F.col("_first") == F.col("seq"), F.lit(False))
    outcome = F.when(F.col("_pre").isNull() & (is_add | removes_ok), F.lit("APPLIED")).otherwise(F.lit("REJECTED"))
    error = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(outcome == "REJECTED", F.lit(config.RESOURCE_NOT_FOUND))
    delta = F.when(outcome == "APPLIED",
                   F.when(is_add, money.line_total()).otherwise(-F.col("_ltotal"))).otherwise(F.lit(0))
    return c.withColumn("outcome", outcome).withColumn("error_code", error.cast("string")).withColumn(
        "_delta", delta.cast("decimal(38,2)"))


def apply_line_commands(commands: DataFrame, orders: DataFrame, lines: DataFrame, staff: DataFrame) -> LineChanges:
    """Decide every command and build the added lines, removed lines and the new lines table."""
    # The lines of the orders that the commands name decide all, so they are looked up once.
    named = commands.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    theirs = materialize(lines.join(bounded_broadcast(named, commands.count()), "order_id", "left_semi").select(
        "id", "order_id", "line_no", "quantity", "unit_price"))
    # The decisions feed the outcomes, the added and the removed lines; write them once.
    d = materialize(decide_line_commands(commands, orders, theirs, staff))
    gone = d.where((F.col("outcome") == "APPLIED") & (F.col("action") == "REMOVE")).select(
        F.col("item_id").alias("id"), "order_id")
    base = theirs.groupBy(F.col("order_id").alias("_border")).agg(
        F.sum(money.line_total()).alias("_base"), F.max("line_no").alias("_maxline"))
    run = prefix_sum(d.where(F.col("_oid").isNotNull()).select("seq", "order_id", "_delta"), ["order_id"], "seq",
                     F.col("_delta"), "_run").select(F.col("seq").alias("_rseq"), "_run")
    d = d.join(run, d["seq"] == run["_rseq"], "left").join(base, d["order_id"] == base["_border"], "left")
    total_after = F.when(
        F.col("outcome") == "APPLIED",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col("_run"), F.lit(0))).cast(money.SUM_TYPE),
    )
    outcomes = d.select("seq", "outcome", "error_code", total_after.alias("order_total_after"))

    adds = d.where((F.col("outcome") == "APPLIED") & (F.col("action") == "ADD"))
    ranked = prefix_sum(adds.select("seq", "order_id", "item_name", "quantity", "unit_price", "created_at"),
                        ["order_id"], "seq", F.lit(1), "_rank")
    ranked = ranked.join(base.select("_border", "_maxline"), ranked["order_id"] == base["_border"], "left")
    added = ranked.select(
        "seq", "order_id",
        (F.coalesce(F.col("_maxline"), F.lit(0)) + F.col("_rank")).cast("int").alias("line_no"),
        strip_ws(F.col("item_name")).alias("item_name"), "quantity", "unit_price",
        money.line_total().alias("total_price"), "created_at",
    )
    removed = d.where((F.col("outcome") == "APPLIED") & (F.col("action") == "REMOVE")).select(
        "seq", "order_id", "item_id")
    # Few removals are sent to the lines, which are then not dealt out once more to find them.
    kept = lines.join(bounded_broadcast(gone, gone.count()), ["id", "order_id"], "left_anti")
    new_lines = added.select(
        derived_id("line", F.lit("add"), F.col("seq")).alias("id"), "order_id", "line_no", "item_name", "quantity",
        "unit_price", "created_at",
    )
    all_lines = kept.select("id", "order_id", "line_no", "item_name", "quantity", "unit_price", "created_at") \
        .unionByName(new_lines)
    return LineChanges(outcomes, added, removed, theirs.join(gone, ["id", "order_id"], "left_semi"), all_lines)


def remove_items_outcomes(commands: DataFrame, orders: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per REMOVE command: REMOVED, or REJECTED with the error code."""
    d = decide_line_commands(commands, orders, lines, staff).where(F.col("action") == "REMOVE")
    return d.select(
        "seq", "order_id", "item_id",
        F.when(F.col("outcome") == "APPLIED", F.lit("REMOVED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        "error_code",
    )
