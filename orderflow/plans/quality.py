"""Data-quality jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import quality as Q
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import stored
from orderflow.sources.tables import Tables

AUDITED = ("patrons", "food_orders", "order_lines", "status_log", "outbox", "staff_members", "request_keys")


def validate_items(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_items(Tables(spark, folder).order_lines)


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_customers(Tables(spark, folder).patrons)


def validate_staff(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_staff(Tables(spark, folder).staff_members)


def classify_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.classify_transitions(Tables(spark, folder).status_log)


def authorize_commands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.authorize_commands(t.raw("status_commands"), t.raw("line_commands"), t.raw("order_requests"),
                                t.staff_members)


def _distinct(t: Tables, names) -> dict[str, DataFrame]:
    """Exact-repeat collapse on all columns: integrity checks must not rely on the guarantees they test."""
    return {n: t.exact(n) for n in names}


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    # A dangling reference counts once per row id, so repeated rows need no collapsing first.
    t = Tables(spark, folder)
    return Q.check_references({n: t.raw(n) for n in AUDITED})


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.check_unique(_distinct(t, AUDITED))


def audit_data_quality(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check every table; write the findings, the offending rows and the clean tables.

    A row that one of the findings names goes to ``quarantine_<table>``, once per error code; every other row goes,
    once, to ``clean_<table>``. Returns the findings as written.
    """
    t = Tables(spark, folder)
    # Every table is collapsed once; the findings and both halves of it are then read from the copy.
    counted = stored(run_folder(spark, "audit-rows"), {n: Q.counted_rows(t.raw(n)) for n in AUDITED})
    distinct = {n: rows.drop("_copies") for n, rows in counted.items()}
    findings = materialize(Q.audit_findings(counted))
    # One row per checked column.
    found = {(r.table_name, r.column_name): r["count"] for r in findings.groupBy("table_name", "column_name").count().collect()}
    frames = {"findings": findings}
    for name in AUDITED:
        # Both halves of a table come from rows that are collapsed and judged once.
        judged = materialize(Q.with_error_codes(distinct[name], name, findings, found))
        columns = distinct[name].columns
        frames[f"quarantine_{name}"] = judged.select(*columns, F.explode("_codes").alias("error_code"))
        frames[f"clean_{name}"] = judged.where(F.size("_codes") == 0).select(*columns)
    return stored(target or run_folder(spark, "audit"), frames)["findings"]


def backfill_status_events(spark: SparkSession, folder: str, durations: DataFrame,
                           target: str | None = None) -> DataFrame:
    """Build the history of orders without events from the durations of their steps; write it with ids of its own."""
    t = Tables(spark, folder)
    built = Q.with_event_ids(Q.backfill_status_events(t.food_orders, t.status_log, durations))
    return stored(target or run_folder(spark, "backfill"), {"status_log_added": built})["status_log_added"].drop("id")


def reconcile_order_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.reconcile_order_status(t.food_orders, t.status_log)


def last_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.last_activity(t.food_orders, t.status_log)
