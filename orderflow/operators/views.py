"""Read models: filters, search, nested order documents, timelines, pages and the kitchen board.

Pages are taken with a global sort plus offset and limit, which Spark plans as
a per-partition top-k followed by one small merge; item lines are fetched only
for the orders on the page. Existence checks on parameters (an unknown customer
or order id) run as small filtered lookups before the main plan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow import config
from orderflow.errors import InvalidFilter, ResourceNotFound
from orderflow.functions import money
from orderflow.functions import rules as R
from orderflow.functions import time as T
from orderflow.functions.text import contains_ci
from orderflow.operators.common import bounded_broadcast
from orderflow.session import materialize

# Unicode White_Space characters, for stripping search terms on the driver.
_WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRIP_RE = re.compile(f"^[{_WS}]+|[{_WS}]+$")

# Pages within so many rows are taken from the top; deeper ones are looked for by time.
EARLY_ROWS = 10_000

ORDER_COLUMNS = ("id", "order_number", "customer_id", "status", "created_at", "updated_at")


def clean_term(term: str | None) -> str:
    """Strip Unicode white space at both ends; the rest must be 1 to 80 code points."""
    if term is None or not isinstance(term, str):
        raise InvalidFilter("search term must be text")
    cleaned = _STRIP_RE.sub("", term)
    if not (1 <= len(cleaned) <= 80):
        raise InvalidFilter("search term must be 1 to 80 characters")
    return cleaned


def check_status(status: str) -> str:
    if status not in config.STATUSES:
        raise InvalidFilter(f"unknown status {status!r}")
    return status


def check_page(page, size) -> tuple[int, int]:
    """Validate paging parameters: page a whole number ≥ 1, size 1 to 100."""
    def whole(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v.strip() or "x"):
            return int(v.strip())
        return None

    p, s = whole(page), whole(size)
    if p is None or p < 1:
        raise InvalidFilter("page must be a whole number of at least 1")
    if s is None or not (1 <= s <= 100):
        raise InvalidFilter("size must be a whole number from 1 to 100")
    return p, s


def _number_desc() -> list[Column]:
    """Order numbers descending: longer numbers first, then by text."""
    return [F.length("order_number").desc(), F.col("order_number").desc()]


def _require_customer(customers: DataFrame, customer_id: str) -> None:
    if customers.where(F.col("id") == F.lit(customer_id)).limit(1).isEmpty():
        raise ResourceNotFound(f"customer {customer_id} does not exist")


def filter_orders(orders: DataFrame, customers: DataFrame, status: str | None = None,
                  customer_id: str | None = None) -> DataFrame:
    """Orders meeting every filter given; unknown statuses and customers are refused."""
    out = orders
    if status is not None:
        out = out.where(F.col("status") == F.lit(check_status(status)))
    if customer_id is not None:
        _require_customer(customers, customer_id)
        out = out.where(F.col("customer_id") == F.lit(customer_id))
    return out.select(*ORDER_COLUMNS)


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer exists, with the customer's name, phone and email."""
    c = customers.select(
        F.col("id").alias("_cid"),
        F.col("name").alias("customer_name"),
        F.col("phone").alias("customer_phone"),
        F.col("email").alias("customer_email"),
    )
    return orders.join(c, orders["customer_id"] == c["_cid"], "inner").select(
        "id", "order_number", "status", "created_at", "customer_id",
        "customer_name", "customer_phone", "customer_email",
    )


def _order_match(term: str) -> Column:
    return (
        contains_ci(F.col("order_number"), term)
        | contains_ci(F.col("customer_name"), term)
        | contains_ci(F.col("customer_phone"), term)
    )


def search_orders(orders: DataFrame, customers: DataFrame, term: str) -> DataFrame:
    """Orders whose number, customer name or phone contains the term, ignoring case."""
    term = clean_term(term)
    joined = orders_with_customer(orders, customers)
    return joined.where(_order_match(term)).select("id", "order_number", "customer_id", "status", "created_at")


def search_customers(customers: DataFrame, term: str) -> DataFrame:
    """Customers whose name, email or phone contains the term, ignoring case."""
    term = clean_term(term)
    cond = contains_ci(F.col("name"), term) | contains_ci(F.col("email"), term) | contains_ci(F.col("phone"), term)
    return customers.where(cond).select("id", "name", "email", "phone", "created_at", "updated_at")


def _line_documents(lines: DataFrame) -> DataFrame:
    """Per order: totals and the item structs sorted by created_at, line_no, id."""
    sort_key = F.struct(
        F.col("created_at").alias("k1"), F.col("line_no").alias("k2"), F.col("id").alias("k3"),
        F.struct(
            "id", "line_no", "item_name", "quantity", "unit_price",
            money.line_total().alias("total_price"), "created_at",
        ).alias("item"),
    )
    return lines.groupBy(F.col("order_id").alias("_lid")).agg(
        F.sum(money.line_total()).alias("_amount"),
        F.sum(F.col("quantity").cast("bigint")).alias("_items"),
        F.transform(F.array_sort(F.collect_list(sort_key)), lambda x: x["item"]).alias("_docs"),
    )


def _customer_struct(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("_cid"),
        F.struct("id", "name", "email", "phone", "created_at", "updated_at").alias("customer"),
    )


def order_details(orders: DataFrame, customers: DataFrame, lines: DataFrame,
                  order_ids: list[str] | None = None) -> DataFrame:
    """Nested order documents: the order, its totals, its customer and its items."""
    if order_ids is not None:
        ids = orders.sparkSession.createDataFrame([(i,) for i in order_ids], "id string")
        orders = orders.join(bounded_broadcast(ids, len(order_ids)), "id", "left_semi")
        lines = lines.join(bounded_broadcast(ids.withColumnRenamed("id", "order_id"), len(order_ids)), "order_id",
                           "left_semi")
    docs = _line_documents(lines)
    with_customer = orders.join(_customer_struct(customers), orders["customer_id"] == F.col("_cid"), "inner")
    out = with_customer.join(docs, with_customer["id"] == docs["_lid"], "left")
    empty_items = F.array().cast(
        "array<struct<id:string,line_no:int,item_name:string,quantity:int,unit_price:decimal(10,2),"
        "total_price:decimal(21,2),created_at:timestamp>>"
    )
    return out.select(
        *ORDER_COLUMNS,
        F.coalesce(F.col("_amount"), F.lit(0)).cast(money.SUM_TYPE).alias("total_amount"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("bigint").alias("item_count"),
        "customer",
        F.coalesce(F.col("_docs"), empty_items).alias("items"),
    )


# How documents are written as JSON: nulls kept, times as UTC text with milliseconds.
DOCUMENT_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": T.ISO_MILLIS, "timeZone": "UTC"}


def order_document() -> Column:
    """A row of ``order_details`` in the field layout of the order API."""
    customer = F.col("customer")
    return F.struct(
        F.col("id").alias("id"), F.col("order_number").alias("orderNumber"),
        F.col("customer_id").alias("customerId"), F.col("status").alias("status"),
        F.col("total_amount").alias("totalAmount"), F.col("item_count").alias("itemCount"),
        F.col("created_at").alias("createdAt"), F.col("updated_at").alias("updatedAt"),
        F.struct(customer["id"].alias("id"), customer["name"].alias("name"), customer["email"].alias("email"),
                 customer["phone"].alias("phone"), customer["created_at"].alias("createdAt"),
                 customer["updated_at"].alias("updatedAt")).alias("customer"),
        F.transform("items", lambda i: F.struct(
            i["id"].alias("id"), i["item_name"].alias("itemName"), i["quantity"].alias("quantity"),
            i["unit_price"].alias("unitPrice"), i["total_price"].alias("totalPrice"),
        )).alias("items"),
    )


def order_timeline(events: DataFrame, orders: DataFrame, order_ids: list[str] | None = None) -> DataFrame:
    """Each order's status history, oldest first, numbered from 1, without the acting staff member."""
    known = orders.select(F.col("id").alias("order_id"))
    if order_ids is not None:
        ids = orders.sparkSession.createDataFrame([(i,) for i in order_ids], "order_id string")
        unknown = ids.join(known, "order_id", "left_anti").limit(1).collect()
        if unknown:
            raise ResourceNotFound(f"order {unknown[0][0]} does not exist")
        known = bounded_broadcast(ids, len(order_ids))
    mine = events.join(known, "order_id", "left_semi")
    w = Window.partitionBy("order_id").orderBy("created_at", "id")
    return mine.select(
        "order_id",
        F.row_number().over(w).cast("int").alias("position"),
        "id", "from_status", "to_status", "created_at",
    )


def _hours_of_page(df: DataFrame, offset: int, size: int) -> tuple[DataFrame, int]:
    """The rows of the hours that hold a page of ``df``, newest first, and how many rows come before these hours.

    Rows are counted per hour, so only one row per hour of the whole history meets in one task.
    """
    hour = F.coalesce(F.floor(F.unix_micros("created_at") / F.lit(T.MICROS_PER_HOUR)), F.lit(-2 ** 62))
    newer = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = df.groupBy(hour.alias("hour")).agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(newer))
    span = hours.where((F.col("upto") > offset) & (F.col("upto") - F.col("n") < offset + size)).agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.min(F.col("upto") - F.col("n")).alias("before")).first()
    if span["first"] is None:
        return df.limit(0), 0
    return df.where(hour.between(span["first"], span["last"])), span["before"]


def paginate(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """One page of ``df`` in the given order, newest ``created_at`` first, with position, total and total_pages.

    An early page is a global top-(page × size) per partition merged once. For
    a deep one, counts per hour tell where it lies, and only these hours are
    sorted. The total is a separate count joined on a constant key.
    """
    page, size = check_page(page, size)
    offset = (page - 1) * size
    near, before = _hours_of_page(df, offset, size) if offset + size > EARLY_ROWS else (df, 0)
    rows = near.orderBy(*order).offset(offset - before).limit(size)
    w = Window.orderBy(*order)
    rows = rows.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"), F.lit(1).alias("_k")
    )
    return rows.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def list_orders(orders: DataFrame, customers: DataFrame, lines: DataFrame, search: str | None = None,
                status: str | None = None, customer_id: str | None = None, page=1, size=20) -> DataFrame:
    """A page of order summaries, newest first, with totals of the page's orders only."""
    page, size = check_page(page, size)
    matched = filter_orders(orders, customers, status, customer_id)
    joined = orders_with_customer(matched, customers)
    if search is not None:
        joined = joined.where(_order_match(clean_term(search)))
    order = [F.col("created_at").desc(), *_number_desc(), F.col("id").asc()]
    # A page holds at most 100 rows: write it once so the order scan is not repeated for its line totals.
    paged = materialize(paginate(joined.select("id", "order_number", "status", "created_at"), order, page, size))
    page_ids = paged.select(F.col("id").alias("order_id"))
    page_lines = lines.join(F.broadcast(page_ids), "order_id", "left_semi")
    agg = page_lines.groupBy(F.col("order_id").alias("_lid")).agg(
        F.sum(money.line_total()).alias("_amount"), F.sum(F.col("quantity").cast("bigint")).alias("_items")
    )
    out = paged.join(agg, paged["id"] == agg["_lid"], "left")
    return out.select(
        "position", "id", "order_number", "status", "created_at",
        F.coalesce(F.col("_amount"), F.lit(0)).cast(money.SUM_TYPE).alias("total_amount"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("bigint").alias("item_count"),
        "total", "total_pages",
    )


def list_customers(customers: DataFrame, search: str | None = None, page=1, size=20) -> DataFrame:
    """A page of customers, newest first, then by id."""
    page, size = check_page(page, size)
    rows = search_customers(customers, search) if search is not None else customers
    paged = paginate(rows, [F.col("created_at").desc(), F.col("id").asc()], page, size)
    return paged.select("position", "id", "name", "email", "phone", "created_at", "total", "total_pages")


def list_staff(staff: DataFrame, page=1, size=20) -> DataFrame:
    """A page of staff, newest first, inactive people included; only public columns."""
    page, size = check_page(page, size)
    public = staff.select("id", "name", "email", "role", "is_active", "created_at", "updated_at")
    paged = paginate(public, [F.col("created_at").desc(), F.col("id").asc()], page, size)
    return paged.select("position", "id", "name", "email", "role", "is_active", "created_at", "updated_at",
                        "total", "total_pages")


def kitchen_board(orders: DataFrame, per_status: int | None = 100) -> DataFrame:
    """The newest open orders of each active status with the next forward move.

    With a cap, the rank filter is planned as a window group limit: each input
    partition keeps only its top rows per status before the shuffle.
    """
    if per_status is not None and (isinstance(per_status, bool) or not isinstance(per_status, int) or per_status < 1):
        raise InvalidFilter("per_status must be a whole number of at least 1, or None")
    open_orders = orders.where(F.col("status").isin(*config.ACTIVE_STATUSES))
    w = Window.partitionBy("status").orderBy(F.col("created_at").desc(), *_number_desc(), F.col("id").asc())
    ranked = open_orders.withColumn("position", F.row_number().over(w).cast("int"))
    if per_status is not None:
        ranked = ranked.where(F.col("position") <= per_status)
    forward = F.create_map(*[x for k, v in config.FORWARD_MOVE.items() for x in (F.lit(k), F.lit(v))])
    return ranked.select(
        "status", "position", "id", "order_number", "created_at",
        F.element_at(forward, F.col("status")).alias("next_status"),
    )


def board_counts(orders: DataFrame, per_status: int | None = 100) -> DataFrame:
    """Tickets per board column (capped like the board), zero-filled, plus a null-status total.

    Equal to counting ``kitchen_board`` rows, but computed as a capped count per
    status so no ranking is needed.
    """
    if per_status is not None and (isinstance(per_status, bool) or not isinstance(per_status, int) or per_status < 1):
        raise InvalidFilter("per_status must be a whole number of at least 1, or None")
    counts = orders.where(F.col("status").isin(*config.ACTIVE_STATUSES)).groupBy("status").agg(
        F.count(F.lit(1)).alias("n")
    )
    frame = orders.sparkSession.createDataFrame([(s,) for s in config.ACTIVE_STATUSES], "status string")
    capped = F.coalesce(F.col("n"), F.lit(0))
    if per_status is not None:
        capped = F.least(capped, F.lit(per_status))
    per = F.broadcast(frame).join(counts, "status", "left").select("status", capped.cast("bigint").alias("orders"))
    return per.rollup("status").agg(F.sum("orders").cast("bigint").alias("orders"))


def order_ageing(orders: DataFrame, as_of=None) -> DataFrame:
    """Seconds in status, share of target, lateness and age band of every order."""
    now = T.ts_literal(T.parse_instant(as_of))
    secs = F.greatest(
        F.floor((F.unix_micros(now) - F.unix_micros(F.col("updated_at"))) / F.lit(1_000_000)), F.lit(0)
    ).cast("bigint")
    target = R.target_seconds("status")
    minutes = F.floor((F.unix_micros(now) - F.unix_micros(F.col("created_at"))) / F.lit(60_000_000))
    band = (
        F.when(minutes < 1, "just now").when(minutes < 60, "minutes").when(minutes < 1440, "hours").otherwise("days")
    )
    return (
        orders.select("id", "status", secs.alias("seconds_in_status"), target.alias("target_seconds"),
                      band.alias("age_band"))
        .withColumn(
            "target_pct",
            F.when(F.col("target_seconds") > 0,
                   F.least(F.lit(100.0), F.col("seconds_in_status") * F.lit(100.0) / F.col("target_seconds"))),
        )
        .withColumn("is_late", (F.col("target_seconds") > 0) & (F.col("seconds_in_status") > F.col("target_seconds")))
        .select("id", "status", "seconds_in_status", "target_seconds", "target_pct", "is_late", "age_band")
    )


def next_actions(orders: DataFrame, role: str = "KITCHEN") -> DataFrame:
    """The legal next statuses the role may set, per order, in lifecycle order."""
    if role not in config.ROLES:
        raise InvalidFilter(f"unknown role {role!r}")
    allowed = set(config.ROLE_TARGETS[role])
    may = F.array(*[F.lit(s) for s in config.STATUSES if s in allowed]).cast("array<string>")
    moves = F.filter(R.legal_moves("status"), lambda m: F.array_contains(may, m))
    return orders.select("id", "status", moves.alias("moves"))


def recent_notifications(outbox: DataFrame, order_id: str | None = None, limit: int = 50) -> DataFrame:
    """The newest outbox messages, optionally for one order, without claim times."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise InvalidFilter("limit must be a whole number of at least 1")
    rows = outbox if order_id is None else outbox.where(F.col("order_id") == F.lit(order_id))
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = rows.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id", "order_id", "channel", "recipient", "body", "status", "attempts", "last_error",
        "created_at", "sent_at",
    )


def late_episodes(events: DataFrame, as_of=None) -> DataFrame:
    """Episodes in which an order outstayed the target time of a status.

    Each event entering a status with a target opens an episode; it ends at the
    earliest event of the same order, at or after it, that moves later in the
    lifecycle. An episode is late when it lasted longer than the target, or is
    still open and its target passed before as_of. The end comes from range
    windows over each order's event times, latest first (one per timed status),
    so no pairs of events are built and the cost is linear in the events.
    """
    now = F.unix_micros(T.ts_literal(T.parse_instant(as_of)))
    timed = {s: secs for s, secs in config.TARGET_SECONDS.items() if secs > 0}
    ev = events.select("order_id", "to_status", F.unix_micros("created_at").alias("_t"),
                       R.status_position("to_status").alias("_pos"))
    ahead = Window.partitionBy("order_id").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, 0)
    for status in timed:
        pos = config.STATUSES.index(status) + 1
        ev = ev.withColumn(f"_end_{pos}", F.min(F.when(F.col("_pos") > pos, F.col("_t"))).over(ahead))
    end = F.lit(None).cast("bigint")
    for status in timed:
        pos = config.STATUSES.index(status) + 1
        end = F.when(F.col("_pos") == pos, F.col(f"_end_{pos}")).otherwise(end)
    starts = ev.where(F.col("to_status").isin(*timed)).select(
        "order_id", F.col("to_status").alias("status"), "_t", end.alias("_end"),
        R.target_seconds("to_status").cast("bigint").alias("_target")).dropDuplicates(["order_id", "status", "_t"])
    late_us = F.col("_t") + F.col("_target") * F.lit(1_000_000)
    is_late = F.when(F.col("_end").isNotNull(), F.col("_end") > late_us).otherwise(late_us < now)
    return starts.where(is_late).select(
        "order_id", "status", F.timestamp_micros("_t").alias("entered_at"), F.timestamp_micros(late_us).alias("late_since"))
