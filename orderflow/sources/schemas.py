"""Declared schemas of the raw tables.

Tables are always read with these schemas; types are never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS = StringType(), TimestampType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "menu_dishes": _schema(("item_name", S), ("unit_price", MONEY), ("diet", S)),
    "staff_members": _schema(
        ("id", S), ("name", S), ("email", S), ("role", S), ("is_active", BooleanType()),
        ("created_at", TS), ("updated_at", TS),
    ),
    "patrons": _schema(
        ("id", S), ("name", S), ("email", S), ("phone", S), ("created_at", TS), ("updated_at", TS),
    ),
    "food_orders": _schema(
        ("id", S), ("order_number", S), ("customer_id", S), ("status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "order_lines": _schema(
        ("id", S), ("order_id", S), ("line_no", IntegerType()), ("item_name", S),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("created_at", TS),
    ),
    "status_log": _schema(
        ("id", S), ("order_id", S), ("from_status", S), ("to_status", S), ("staff_id", S),
        ("created_at", TS),
    ),
    "outbox": _schema(
        ("id", S), ("order_id", S), ("channel", S), ("recipient", S), ("body", S), ("status", S),
        ("attempts", IntegerType()), ("last_error", S), ("created_at", TS), ("claimed_at", TS),
        ("sent_at", TS),
    ),
    "request_keys": _schema(
        ("key", S), ("endpoint", S), ("request_hash", S), ("status_code", IntegerType()),
        ("response_body", S), ("created_at", TS),
    ),
    "order_requests": _schema(
        ("request_id", S), ("seq", LongType()), ("idempotency_key", S), ("body", S),
        ("staff_id", S), ("created_at", TS),
    ),
    "status_commands": _schema(
        ("seq", LongType()), ("order_id", S), ("to_status", S), ("staff_id", S), ("created_at", TS),
    ),
    "line_commands": _schema(
        ("seq", LongType()), ("action", S), ("order_id", S), ("item_id", S), ("item_name", S),
        ("quantity", IntegerType()), ("unit_price", MONEY), ("staff_id", S), ("created_at", TS),
    ),
    "delivery_results": _schema(
        ("notification_id", S), ("ok", BooleanType()), ("error", S), ("created_at", TS),
    ),
    "cart_events": _schema(
        ("seq", LongType()), ("cart_id", S), ("action", S), ("item_name", S), ("unit_price", MONEY),
        ("quantity", IntegerType()), ("created_at", TS),
    ),
    "cart_submits": _schema(
        ("cart_id", S), ("seq", LongType()), ("customer_id", S), ("name", S), ("phone", S), ("email", S),
        ("staff_id", S), ("created_at", TS),
    ),
    "customer_patches": _schema(
        ("seq", LongType()), ("customer_id", S), ("patch", S), ("created_at", TS),
    ),
    "staff_commands": _schema(
        ("seq", LongType()), ("actor_id", S), ("action", S), ("target_id", S), ("details", S), ("created_at", TS),
    ),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)

# The tables that every extract holds. Carts and administration commands come only with the jobs that use them.
EXTRACT_TABLES = ("menu_dishes", "staff_members", "patrons", "food_orders", "order_lines", "status_log", "outbox",
                  "request_keys", "order_requests", "status_commands", "line_commands", "delivery_results")

# How exact repeats are collapsed, from what each table guarantees. Rows equal in
# id are copies, so collapsing by id is exact and lets Catalyst read only the
# columns a query uses; a unique first column rules repeats out entirely.
COPIES_SHARE_ID = ("patrons", "food_orders", "order_lines", "status_log")
UNIQUE_FIRST_COLUMN = ("menu_dishes", "staff_members", "outbox", "request_keys", "order_requests",
                       "status_commands", "line_commands", "cart_events", "cart_submits", "customer_patches",
                       "staff_commands")
