"""Figures for running the restaurant: regular customers, dishes that go together, busy hours, who did what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import money
from orderflow.functions import rules as R
from orderflow.functions import time as T
from orderflow.operators.analytics import order_totals
from orderflow.operators.common import attach_scalar
from orderflow.operators.quality import status_command_error, with_role
from orderflow.session import materialize


def customer_profiles(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's orders, spending, first and last order, and the dish they bought most of.

    Cancelled orders are only counted. On a tie the favourite dish is the first by code point. Lines are summed per
    customer and dish first, so an account with a large share of all orders is spread over many tasks.
    """
    live = orders.where(F.col("status") != "CANCELLED")
    is_live = F.col("status") != "CANCELLED"
    placed = orders.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.count_if(is_live).alias("orders"), F.count_if(~is_live).alias("cancelled"),
        F.min(F.when(is_live, F.col("created_at"))).alias("first_order_at"),
        F.max(F.when(is_live, F.col("created_at"))).alias("last_order_at"))
    bought = lines.join(live.select(F.col("id").alias("order_id"), "customer_id"), "order_id").groupBy(
        "customer_id", "item_name").agg(F.sum(F.col("quantity").cast("bigint")).alias("_n"),
                                        F.sum(money.line_total()).alias("_amount"))
    dishes = bought.groupBy(F.col("customer_id").alias("_did")).agg(
        F.sum("_amount").alias("_spent"), F.min(F.struct(-F.col("_n"), "item_name")).alias("_best"))
    c = customers.join(placed, customers["id"] == placed["_cid"], "left").join(
        dishes, customers["id"] == dishes["_did"], "left")
    return c.select(
        "id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce("_spent", F.lit(0)).cast(money.SUM_TYPE).alias("spent"), "first_order_at", "last_order_at",
        F.col("_best.item_name").alias("favourite_dish"))


def customer_retention(orders: DataFrame, lines: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """By the month of customers' first order (``cohort``): who ordered again so many months later, and for how much.

    Cancelled orders don't count. Orders are summed per customer and month before customers meet their first month, so a
    customer with a large share of all orders is spread over many tasks.
    """
    day = T.local_day("created_at", tz)
    totals = order_totals(orders.where(F.col("status") != "CANCELLED"), lines).select(
        F.col("id").alias("_oid"), (F.year(day) * 12 + F.month(day) - 1).alias("_month"), "total_amount")
    months = orders.select("id", "customer_id").join(totals, F.col("id") == F.col("_oid")).groupBy(
        "customer_id", "_month").agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    first = months.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("_month").alias("_first"))
    seen = months.join(first, months["customer_id"].eqNullSafe(first["_cid"])).groupBy(
        "_first", (F.col("_month") - F.col("_first")).cast("int").alias("months_later")).agg(
        F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy(F.col("_first").alias("_cohort")).agg(F.count("*").alias("cohort_size"))
    cohort = F.concat_ws("-", F.floor(F.col("_first") / 12).cast("string"),
                         F.lpad((F.col("_first") % 12 + 1).cast("string"), 2, "0"))
    return seen.join(sizes, seen["_first"] == sizes["_cohort"]).select(
        cohort.alias("cohort"), "months_later", "cohort_size", "active", "orders",
        F.col("revenue").cast(money.SUM_TYPE).alias("revenue"))


def changes_after_closing(orders: DataFrame, lines: DataFrame, events: DataFrame) -> DataFrame:
    """Orders with lines added after they were completed or cancelled, and what these lines add to the takings."""
    finished = events.where(F.col("to_status").isin("COMPLETED", "CANCELLED")).groupBy(
        F.col("order_id").alias("_fid")).agg(F.min("created_at").alias("finished_at"))
    late = F.col("created_at") > F.col("finished_at")
    total = money.line_total()
    changed = lines.join(finished, lines["order_id"] == finished["_fid"]).groupBy("order_id", "finished_at").agg(
        F.max(F.when(late, F.col("created_at"))).alias("last_added_at"), F.count_if(late).alias("lines_added"),
        F.sum(F.when(late, total)).alias("amount_added"), F.sum(total).alias("total_amount")).where("lines_added > 0")
    return changed.join(orders.select("id", "status"), F.col("order_id") == F.col("id")).select(
        "order_id", "status", "finished_at", "last_added_at", "lines_added",
        *[F.col(c).cast(money.SUM_TYPE).alias(c) for c in ("amount_added", "total_amount")])


def dish_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every two dishes ordered together, with how many times likelier that is than chance (``lift``).

    A dish counts once per order. Orders' dishes are gathered once; each order then adds itself, its dishes and its pairs
    to one count.
    """
    live = orders.where(F.col("status") != "CANCELLED").select(F.col("id").alias("order_id"))
    dishes = lines.select("order_id", "item_name").join(live, "order_id", "left_semi").groupBy("order_id").agg(
        F.collect_set("item_name").alias("_dishes"))
    # Without dish_b a row stands for a single dish, without both for the order itself.
    single = dishes.select("_dishes", F.explode(F.array_append("_dishes", F.lit(None))).alias("dish_a"))
    others = F.coalesce(F.filter("_dishes", lambda dish: dish > F.col("dish_a")), F.array().cast("array<string>"))
    counted = materialize(single.select("dish_a", F.explode(F.array_append(others, F.lit(None))).alias("dish_b")).groupBy(
        "dish_a", "dish_b").agg(F.count(F.lit(1)).alias("_n")))
    total = counted.where("dish_a IS NULL").agg(F.sum("_n").alias("_total"))
    alone = counted.where("dish_a IS NOT NULL AND dish_b IS NULL")
    both = counted.where("dish_b IS NOT NULL").withColumnRenamed("_n", "orders_both")
    out = both.join(alone.select("dish_a", F.col("_n").alias("orders_a")), "dish_a").join(
        alone.select(F.col("dish_a").alias("dish_b"), F.col("_n").alias("orders_b")), "dish_b")
    lift = F.col("orders_both").cast("double") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return attach_scalar(out, total).select("dish_a", "dish_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def staff_activity(events: DataFrame, commands: DataFrame, staff: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per person and local day: status changes by status, those outside the person's role, and refused commands."""
    def counted(condition: Column, name: str) -> Column:
        return F.count_if(condition).cast("bigint").alias(name)

    changes = events.where(F.col("from_status").isNotNull() & F.col("staff_id").isNotNull()).select(
        "staff_id", "created_at", "to_status", F.lit(True).alias("_done"))
    asked = commands.select("staff_id", "created_at", "to_status", F.lit(False).alias("_done"))
    acts = with_role(changes.unionByName(asked), staff.select("id", "role"))
    done, to = F.col("_done"), F.col("to_status")
    acts = acts.where(done | status_command_error().isNotNull())
    days = acts.groupBy("staff_id", T.local_day("created_at", tz).alias("day")).agg(
        counted(done, "changes"),
        *[counted(done & (to == s), s.lower()) for s in ("PREPARING", "READY", "COMPLETED", "CANCELLED")],
        counted(done & ~R.role_may_set(F.col("role"), to), "outside_role"), counted(~done, "refused"))
    people = staff.select(F.col("id").alias("_id"), "name", "role")
    return days.join(people, days["staff_id"] == people["_id"], "left").select(
        "staff_id", "day", "name", "role", "changes", "preparing", "ready", "completed", "cancelled", "outside_role",
        "refused")


def queue_history(events: DataFrame, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """How many orders stood in each kitchen status at every full local hour, from the first event to ``as_of``.

    An order enters a status with one event and leaves it with the next; both are booked at the first full hour that
    sees them, and a running total over the hours gives the counts. Only that total, one row per hour, is worked out
    in one task.
    """
    hour = T.MICROS_PER_HOUR

    def next_hour(at: Column) -> Column:
        return F.unix_micros(at) + F.pmod(-T.local_micros(at, tz), F.lit(hour))

    known = events.where(R.is_status("to_status")).withColumn("_pos", R.status_position("to_status"))
    following = Window.partitionBy("order_id").orderBy("created_at", "_pos", "id")
    stays = known.select("to_status", next_hour(F.col("created_at")).alias("_in"),
                         next_hour(F.lead("created_at").over(following)).alias("_out"))
    moves = stays.where(F.col("to_status").isin(*config.ACTIVE_STATUSES)).select("to_status", F.inline(F.array(
        F.struct(F.col("_in").alias("_at"), F.lit(1).alias("_n")),
        F.struct(F.col("_out").alias("_at"), F.lit(-1).alias("_n")))))
    names = [s.lower() for s in config.ACTIVE_STATUSES]
    booked = moves.groupBy("_at").agg(*[F.sum(F.when(F.col("to_status") == s, F.col("_n")).otherwise(0)).alias(s.lower())
                                        for s in config.ACTIVE_STATUSES])
    end = F.unix_micros(T.ts_literal(T.parse_instant(as_of)))
    hours = known.agg(next_hour(F.min("created_at")).alias("_first")).where(F.col("_first") <= end).select(
        F.explode(F.sequence(F.col("_first"), end, F.lit(hour))).alias("_hour"))
    so_far = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(booked, F.col("_hour") == F.col("_at"), "left").select(
        F.timestamp_micros("_hour").alias("hour_start"),
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in names])
