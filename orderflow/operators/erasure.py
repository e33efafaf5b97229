"""Erasing customers' personal data while their orders stay.

A customer's name, phone and email stand in three tables: the customers themselves, the messages sent to them, and the
stored responses to order requests. Replacements are made from the customer's id alone, so they tell nothing of the old
values and are the same in every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.common import union_all
from orderflow.operators.intake import json_string, json_value, parsed_json

ERASED_NAME = "Erased customer"
ERASED_RECIPIENT = "erased"
# A personal field of a JSON object, with its value (a string, number or word) and the comma on one side of it. The text
# must come from Spark's own writer: without white space, and with every quote inside a string after a backslash.
PERSONAL_FIELD = r'"(?:name|phone|email)":(?:"(?:[^"\\]|\\.)*+"|[^"{\[,}\]]++)'


@dataclass
class Erasure:
    counts: DataFrame
    customers: DataFrame
    outbox: DataFrame
    keys: DataFrame


def erased_phone(customer_id: Column) -> Column:
    """A phone that reaches nobody and is no other customer's; without digits, so that it never counts as a number."""
    return F.concat(F.lit("erased-"), F.translate(F.substring(F.sha2(customer_id, 256), 1, 20), "0123456789", "ghijklmnop"))


def without_personal_fields(document: Column) -> Column:
    """JSON text without the fields name, phone and email of any object in it; null for text that is no JSON."""
    text = F.to_json(parsed_json(document))
    return F.regexp_replace(F.regexp_replace(text, f"{PERSONAL_FIELD},", ""), f",?{PERSONAL_FIELD}(?=\\}})", "")


def erase_customers(ids: DataFrame, customers: DataFrame, orders: DataFrame, outbox: DataFrame,
                    keys: DataFrame) -> Erasure:
    """Replace the personal data of the customers in ``ids`` (column ``id``) wherever it is stored.

    The inputs are the stored tables, repeated rows included, and so are the results, row by row. ``counts`` has the
    rows concerned of each table (``table_name``, ``rows_changed``).
    """
    gone = ids.select(F.col("id").alias("_gone")).where(F.col("_gone").isNotNull()).distinct()
    their_orders = orders.join(gone, F.col("customer_id") == F.col("_gone"), "left_semi").select(
        F.col("id").alias("_gone")).distinct()

    def marked(rows: DataFrame, column: Column, gone: DataFrame) -> DataFrame:
        return rows.withColumn("_key", column).join(gone, F.col("_key") == F.col("_gone"), "left").withColumn(
            "_erased", F.col("_gone").isNotNull()).drop("_key", "_gone")

    def replaced(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select(*[F.when(F.col("_erased"), values[c]).otherwise(F.col(c)).alias(c) if c in values else c
                             for c in rows.columns if c != "_erased"])

    its_customer = json_string(json_value(parsed_json(F.col("response_body")), "$.data.customerId"))
    tables = {"patrons": marked(customers, F.col("id"), gone),
              "outbox": marked(outbox, F.col("order_id"), their_orders),
              "request_keys": marked(keys, its_customer, gone)}
    counts = union_all([rows.agg(F.count_if("_erased").alias("rows_changed")).select(F.lit(name).alias("table_name"),
                                                                                    "rows_changed")
                        for name, rows in tables.items()])
    return Erasure(
        counts,
        replaced(tables["patrons"], name=F.lit(ERASED_NAME), phone=erased_phone(F.col("id")),
                 email=F.lit(None).cast("string")),
        replaced(tables["outbox"], recipient=F.lit(ERASED_RECIPIENT)),
        replaced(tables["request_keys"], response_body=without_personal_fields(F.col("response_body"))))
