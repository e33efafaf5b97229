"""Dashboard analytics: revenue, counts, funnel, series, preparation times, rankings.

All operators take DataFrames whose exact repeated rows are already collapsed
(see ``sources.tables.Tables``) and return lazy DataFrames. Line items are
always aggregated per order before they meet the orders, so every join below is
one-to-one or many-to-one and no ``count(DISTINCT)`` is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow import config
from orderflow.errors import InvalidFilter
from orderflow.functions import money
from orderflow.functions import time as T
from orderflow.operators.common import attach_scalar


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


# ---------------------------------------------------------------- totals


def line_totals(lines: DataFrame) -> DataFrame:
    """Each line's total, quantity × unit_price, as decimal(10,2); null beyond 99,999,999.99."""
    return lines.select("id", "order_id", money.stored_line_total().alias("total_price"))


def line_aggregates(lines: DataFrame) -> DataFrame:
    """Per order id: exact sum of line totals and sum of quantities (partial aggregation first)."""
    return lines.groupBy("order_id").agg(
        F.sum(money.line_total()).alias("_amount"),
        F.sum(F.col("quantity").cast("bigint")).alias("_items"),
    )


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total value and item count; 0.00 and 0 for an order without lines."""
    agg = line_aggregates(lines)
    joined = orders.join(agg, orders["id"] == agg["order_id"], "left")
    return joined.select(
        orders["id"],
        orders["status"],
        orders["created_at"],
        F.coalesce(F.col("_amount"), F.lit(0)).cast(money.SUM_TYPE).alias("total_amount"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("bigint").alias("item_count"),
    )


# ---------------------------------------------------------------- single-row figures


def _revenue_columns() -> list[Column]:
    status = F.col("status")
    return [
        money.money_sum(F.when(status == "COMPLETED", F.col("total_amount"))).alias("net"),
        money.money_sum(F.when(status.isin("PREPARING", "READY"), F.col("total_amount"))).alias("incoming"),
    ]


def revenue_summary(totals: DataFrame) -> DataFrame:
    """All-time revenue of COMPLETED orders (net) and of PREPARING or READY ones (incoming)."""
    return totals.agg(*_revenue_columns())


def today_start(as_of, tz: str) -> dt.datetime:
    """UTC instant of local midnight on as_of's local calendar day."""
    as_of = T.parse_instant(as_of)
    return T.local_midnight_utc(T.local_date(as_of, tz), tz)


def _count_columns(as_of, tz: str) -> list[Column]:
    start = T.ts_literal(today_start(as_of, tz))
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(F.col("created_at") >= start).cast("bigint").alias("today_orders"),
    ]


def order_counts(orders: DataFrame, as_of=None, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """All orders, and those placed since local midnight of as_of's day (no upper bound)."""
    return orders.agg(*_count_columns(as_of, tz))


def _rate_column() -> Column:
    total = F.count(F.lit(1))
    cancelled = F.count_if(F.col("status") == "CANCELLED")
    return F.coalesce(F.try_divide(cancelled.cast("double"), total.cast("double")), F.lit(0.0)).alias(
        "cancellation_rate"
    )


def cancellation_rate(orders: DataFrame) -> DataFrame:
    """Cancelled ÷ all orders; 0 when there are no orders."""
    return orders.agg(_rate_column())


# ---------------------------------------------------------------- preparation times


def prep_intervals(events: DataFrame, how: str = "left") -> DataFrame:
    """Pair each PREPARING event with every strictly later READY event of the same order.

    The equality on order_id drives a hash or sort-merge join; the time
    inequality is a join condition evaluated per matched pair. With how='left'
    a start without any later READY keeps one row with null ready fields.
    """
    if how not in ("left", "inner"):
        raise InvalidFilter("how must be 'left' or 'inner'")
    p = events.where(F.col("to_status") == "PREPARING").select(
        F.col("id").alias("prep_event_id"),
        F.col("order_id"),
        F.col("staff_id"),
        F.col("created_at").alias("started_at"),
    )
    r = events.where(F.col("to_status") == "READY").select(
        F.col("id").alias("ready_event_id"),
        F.col("order_id").alias("_r_order"),
        F.col("created_at").alias("ready_at"),
    )
    cond = (p["order_id"] == r["_r_order"]) & (r["ready_at"] > p["started_at"])
    pairs = p.join(r, cond, how)
    return pairs.select(
        "prep_event_id",
        "ready_event_id",
        "order_id",
        "staff_id",
        "started_at",
        "ready_at",
        T.seconds_between(F.col("started_at"), F.col("ready_at")).alias("prep_seconds"),
    )


def prep_starts(events: DataFrame) -> DataFrame:
    """Each PREPARING event with the number of strictly later READY events of its order and their total lead.

    A range frame over each order's event times, latest first, counts and sums the
    READY times met so far, so no (start, ready) pairs are built and the cost is
    linear in the order's events: the total preparation time of a start is
    sum(ready) − count × start. Times count from the order's first event, so sums stay small.
    """
    order = Window.partitionBy("order_id")
    t = F.unix_micros("created_at")
    e = events.where(F.col("to_status").isin("PREPARING", "READY")).select(
        "order_id", "staff_id", "to_status", t.alias("_t")).withColumn("_t", F.col("_t") - F.min("_t").over(order))
    later = order.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    is_ready = F.col("to_status") == "READY"
    e = e.withColumn("_n", F.count(F.when(is_ready, 1)).over(later)).withColumn(
        "_sum", F.sum(F.when(is_ready, F.col("_t")).cast("decimal(38,0)")).over(later))
    return e.where(F.col("to_status") == "PREPARING").select(
        "order_id", "staff_id", F.col("_n").cast("bigint").alias("pairs"),
        ((F.coalesce(F.col("_sum"), F.lit(0)) - F.col("_n") * F.col("_t")).cast("double") / F.lit(1_000_000.0))
        .alias("prep_total"),
    )


def average_prep(events: DataFrame) -> DataFrame:
    """Mean preparation seconds over all finished (start, later ready) pairs; null when there is none."""
    return prep_starts(events).agg(
        F.try_divide(F.sum("prep_total"), F.sum("pairs").cast("double")).alias("average_prep_seconds"))


def staff_throughput(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Starts, finishes and mean preparation time per person who started preparation.

    Finishes are credited to whoever started the order; a start with two later
    READY events counts as two starts and two finishes, one with none as one
    start. The aggregate by staff id is partial-then-final, so a person carrying
    a large share of the log does not concentrate rows in one task.
    """
    per_staff = prep_starts(events).where(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.sum(F.greatest(F.col("pairs"), F.lit(1))).cast("bigint").alias("started"),
        F.sum("pairs").cast("bigint").alias("finished"),
        F.try_divide(F.sum("prep_total"), F.sum("pairs").cast("double")).alias("average_prep_seconds"),
    )
    return staff.select("id", "name", "role").join(
        per_staff, F.col("id") == F.col("staff_id"), "inner"
    ).select("id", "name", "role", "started", "finished", "average_prep_seconds")


# ---------------------------------------------------------------- funnel and summary


def _status_frame(spark: SparkSession, statuses=config.STATUSES) -> DataFrame:
    return spark.createDataFrame(
        [(s, i + 1) for i, s in enumerate(statuses)], "status string, position int"
    )


def status_funnel(orders: DataFrame, dense: bool = True) -> DataFrame:
    """Orders per current status in lifecycle order; dense lists all five, zero-filled."""
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    frame = F.broadcast(_status_frame(_spark(orders)))
    out = frame.join(counts, "status", "left").select(
        "status", "position", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )
    if not dense:
        out = out.where(F.col("orders") > 0)
    return out


def dashboard_summary(orders: DataFrame, lines: DataFrame, events: DataFrame, as_of=None,
                      tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The single summary row: revenues, counts, cancellation rate and mean preparation time.

    One conditional aggregate over the order totals gives five figures; the
    preparation mean is a second one-row aggregate joined on a constant key.
    """
    totals = order_totals(orders, lines)
    figures = totals.agg(*_revenue_columns(), *_count_columns(as_of, tz), _rate_column()).withColumn(
        "_k", F.lit(1)
    )
    prep = average_prep(events).withColumn("_k", F.lit(1))
    return figures.join(prep, "_k", "left").select(
        "net", "incoming", "total_orders", "today_orders", "cancellation_rate", "average_prep_seconds"
    )


# ---------------------------------------------------------------- series


def check_days(days: int, low: int = 1, high: int = 90) -> int:
    if isinstance(days, bool) or not isinstance(days, int) or not (low <= days <= high):
        raise InvalidFilter(f"days must be a whole number from {low} to {high}")
    return days


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.createDataFrame([(first, last)], "a date, b date").select(
        F.explode(F.sequence("a", "b")).alias("day")
    )


def _window_bounds(as_of, tz: str, days: int):
    check_days(days)
    as_of = T.parse_instant(as_of)
    today = T.local_date(as_of, tz)
    first = today - dt.timedelta(days=days - 1)
    lo = T.ts_literal(T.local_midnight_utc(first, tz))
    hi = T.ts_literal(T.local_midnight_utc(today + dt.timedelta(days=1), tz))
    return first, today, lo, hi


def _live_in_window(orders: DataFrame, lo: Column, hi: Column) -> DataFrame:
    return orders.where(
        (F.col("created_at") >= lo) & (F.col("created_at") < hi) & (F.col("status") != "CANCELLED")
    )


def daily_series(orders: DataFrame, lines: DataFrame, as_of=None, tz: str = config.DEFAULT_TZ,
                 days: int = 14) -> DataFrame:
    """Non-cancelled orders and their revenue per local day of the trailing window ending today.

    The window bounds are UTC constants on the raw created_at column, so the
    range filter reaches the Parquet scan. Exactly ``days`` rows, zero-filled.
    """
    first, today, lo, hi = _window_bounds(as_of, tz, days)
    live = _live_in_window(orders, lo, hi)
    # Only the window's lines go on; the optimizer moves this below the collapse of repeated rows.
    lines = lines.join(live.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    totals = order_totals(live, lines)
    per_day = totals.groupBy(T.local_day("created_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    cal = F.broadcast(_calendar(_spark(orders), first, today))
    return cal.join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(money.SUM_TYPE).alias("revenue"),
    )


def daily_counts(orders: DataFrame, as_of=None, tz: str = config.DEFAULT_TZ, days: int = 14) -> DataFrame:
    """The orders column of ``daily_series`` alone, without reading any lines."""
    first, today, lo, hi = _window_bounds(as_of, tz, days)
    per_day = _live_in_window(orders, lo, hi).groupBy(T.local_day("created_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    cal = F.broadcast(_calendar(_spark(orders), first, today))
    return cal.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def hourly_profile(orders: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Every order ever placed by local hour of day; always 24 rows."""
    per_hour = orders.groupBy(T.local_hour("created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    hours = F.broadcast(_spark(orders).range(24).select(F.col("id").cast("int").alias("hour")))
    return hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def busiest_hours(orders: DataFrame, tz: str = config.DEFAULT_TZ, k: int = 3) -> DataFrame:
    """The k local hours with the most orders; the earlier hour first on a tie."""
    if isinstance(k, bool) or not isinstance(k, int) or not (1 <= k <= 24):
        raise InvalidFilter("k must be a whole number from 1 to 24")
    top = hourly_profile(orders, tz).orderBy(F.desc("orders"), F.asc("hour")).limit(k)
    w = Window.orderBy(F.desc("orders"), F.asc("hour"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hour", "orders")


def trailing_daily_average(orders: DataFrame, as_of=None, tz: str = config.DEFAULT_TZ, n: int = 7) -> DataFrame:
    """Mean daily count of non-cancelled orders over the last n local days, today included."""
    series = daily_counts(orders, as_of, tz, n)
    return series.agg(F.avg(F.col("orders").cast("double")).alias("average_orders"))


def top_items(orders: DataFrame, lines: DataFrame, limit: int = 8) -> DataFrame:
    """Item names ranked by quantity sold in non-cancelled orders, with their revenue.

    Lines are semi-joined to the qualifying orders and then grouped by exact
    name with map-side partial aggregation, so a dish carrying a large share of
    all lines does not overload one task.
    """
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise InvalidFilter("limit must be a whole number of at least 1")
    live = orders.where(F.col("status") != "CANCELLED").select(F.col("id").alias("order_id"))
    sold = lines.join(live, "order_id", "left_semi")
    per_item = sold.groupBy("item_name").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        money.money_sum(money.line_total()).alias("revenue"),
    )
    top = per_item.orderBy(F.desc("quantity"), F.asc("item_name")).limit(limit)
    w = Window.orderBy(F.desc("quantity"), F.asc("item_name"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_name",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("revenue").cast(money.SUM_TYPE).alias("revenue"),
    )


def daily_rollups(orders: DataFrame, lines: DataFrame, tz: str = config.DEFAULT_TZ) -> DataFrame:
    """Per local day over the whole history: placed, cancelled and live orders, revenue and items."""
    totals = order_totals(orders, lines)
    live = F.col("status") != "CANCELLED"
    return totals.groupBy(T.local_day("created_at", tz).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("placed"),
        F.count_if(~live).cast("bigint").alias("cancelled"),
        F.count_if(live).cast("bigint").alias("orders"),
        money.money_sum(F.when(live, F.col("total_amount"))).alias("revenue"),
        F.coalesce(F.sum(F.when(live, F.col("item_count"))), F.lit(0)).cast("bigint").alias("items"),
    )


# ---------------------------------------------------------------- digest


def _half_up(value: Column, places: int = 1) -> Column:
    """Round half up in decimal and render with exactly ``places`` decimals."""
    return F.round(value.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")


def insight_facts(orders: DataFrame, lines: DataFrame, events: DataFrame, as_of=None,
                  tz: str = config.DEFAULT_TZ) -> DataFrame:
    """An eight-line digest of the dashboard with no personal data.

    Five one-row aggregates (order figures, the trailing average, preparation,
    busiest hours, best sellers) are joined on a constant key into one row,
    which is then unfolded into the eight lines of topic, value and sentence.
    """
    totals = order_totals(orders, lines)
    main = totals.agg(*_revenue_columns(), *_count_columns(as_of, tz), _rate_column(),
                      *[F.count_if(F.col("status") == s).alias(f"_n_{s}") for s in config.STATUSES])
    avg7 = trailing_daily_average(orders, as_of, tz, 7)
    prep = average_prep(events)
    hours = busiest_hours(orders, tz, 3).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "hour"))),
                                 lambda x: x["hour"].cast("string")), ", ").alias("_hours"))
    best = top_items(orders, lines, 5).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "item_name"))),
                                 lambda x: x["item_name"]), ", ").alias("_best"))
    row = attach_scalar(attach_scalar(attach_scalar(attach_scalar(main, avg7), prep), hours), best)

    mix = F.array_join(
        F.filter(
            F.array(*[F.when(F.col(f"_n_{s}") > 0, F.concat(F.lit(f"{s}="), F.col(f"_n_{s}").cast("string")))
                      for s in config.STATUSES]),
            lambda x: x.isNotNull(),
        ),
        ", ",
    )
    facts = [
        ("net", F.col("net").cast("string"), "Completed orders have brought in %s in total."),
        ("incoming", F.col("incoming").cast("string"), "Orders now in the kitchen are worth %s."),
        ("today_vs_average",
         F.concat(F.col("today_orders").cast("string"), F.lit(" "), _half_up(F.col("average_orders"))),
         "Orders today against the seven-day daily average: %s."),
        ("prep_minutes",
         F.coalesce(_half_up(F.col("average_prep_seconds").cast("decimal(38,10)") / F.lit(60)), F.lit("none")),
         "Average preparation time in minutes: %s."),
        ("cancellation_percent", _half_up(F.col("cancellation_rate").cast("decimal(38,18)") * F.lit(100)),
         "Share of orders cancelled, in percent: %s."),
        ("status_mix", mix, "Orders by current status: %s."),
        ("busiest_hours", F.coalesce(F.col("_hours"), F.lit("")), "Busiest local hours: %s."),
        ("best_sellers", F.coalesce(F.col("_best"), F.lit("")), "Best-selling items: %s."),
    ]
    lines_array = F.array(*[
        F.struct(F.lit(i).cast("int").alias("line_no"), F.lit(topic).alias("topic"), value.alias("value"),
                 F.format_string(sentence, value).alias("fact"))
        for i, (topic, value, sentence) in enumerate(facts, start=1)
    ])
    return row.select(F.inline(lines_array))
