"""Small tables built in the tests. All names, phones and emails here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
from zoneinfo import ZoneInfo

from orderflow.sources.schemas import TABLE_SCHEMAS

ZONE = ZoneInfo("Asia/Kolkata")
AS_OF = dt.datetime(2026, 8, 1, 12, 0, tzinfo=ZONE).astimezone(dt.timezone.utc)


def uid(kind: int, n: int) -> str:
    return f"{kind:08x}-0000-4000-8000-{n:012x}"


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def _at(day: int, clock: str) -> dt.datetime:
    """A local time in July 2026 (or on 1 August for day 32) as a UTC instant."""
    date = dt.date(2026, 7, 1) + dt.timedelta(days=day - 1)
    return dt.datetime.combine(date, dt.time.fromisoformat(clock), tzinfo=ZONE).astimezone(dt.timezone.utc)


# Order: number, day, time, status, lines (dish, quantity, price), events after placement (time, status, person).
WEEK = [
    (1, 32, "11:30", "CONFIRMED", [("Soup", 2, "45.50")], []),
    (2, 32, "10:05", "PREPARING", [("Rice", 1, "60.00"), ("Soup", 1, "45.50")], [("10:10", "PREPARING", 2)]),
    (3, 31, "19:20", "READY", [("Curry", 3, "120.00")], [("19:25", "PREPARING", 2), ("19:45", "READY", 3)]),
    (4, 31, "19:50", "COMPLETED", [("Rice", 4, "60.00")],
     [("19:55", "PREPARING", 3), ("20:05", "READY", 3), ("20:30", "COMPLETED", 1)]),
    (5, 29, "10:40", "CANCELLED", [("Curry", 1, "120.00")], [("10:50", "CANCELLED", 1)]),
    (6, 20, "19:00", "COMPLETED", [("Soup", 6, "40.00")],
     [("19:01", "PREPARING", 2), ("19:31", "READY", 2), ("19:40", "COMPLETED", 1)]),
]


def dashboard_tables(spark):
    """Six orders written out by hand, with two cooks and one manager."""
    base = _at(1, "09:00")
    people = [("Noor", "MANAGER"), ("Ines", "KITCHEN"), ("Tomo", "KITCHEN")]
    orders, lines, events = [], [], []
    for n, day, clock, status, dishes, steps in WEEK:
        placed = _at(day, clock)
        lines += [(uid(4, 10 * n + k), uid(3, n), k, dish, quantity, decimal.Decimal(price), placed)
                  for k, (dish, quantity, price) in enumerate(dishes, 1)]
        log = [(placed, "CONFIRMED", None), *[(_at(day, t), to, uid(1, who)) for t, to, who in steps]]
        events += [(uid(5, 10 * n + k), uid(3, n), log[k - 1][1] if k else None, to, who, t)
                   for k, (t, to, who) in enumerate(log)]
        orders.append((uid(3, n), f"ORD-{n:06d}", uid(2, n % 2), status, placed, log[-1][0]))
    return {
        "staff_members": frame(spark, "staff_members", [
            (uid(1, n), name, f"{name.lower()}@example.test", role, True, base, base)
            for n, (name, role) in enumerate(people, 1)]),
        "patrons": frame(spark, "patrons", [
            (uid(2, n), f"Patron {n}", None, f"+91 90000 1000{n}", base, base) for n in range(2)]),
        "food_orders": frame(spark, "food_orders", orders),
        "order_lines": frame(spark, "order_lines", lines),
        "status_log": frame(spark, "status_log", events),
    }
