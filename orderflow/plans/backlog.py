"""Working off requests and commands into a store of table versions, of which readers see only whole ones.

A store is a folder. Every run writes all tables to a folder of its own and then publishes it with a small note, which
counts once it is complete. A run that breaks off publishes nothing, and the next one does its work from the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import intake as I
from orderflow.operators import lifecycle as L
from orderflow.operators import lines as LN
from orderflow.operators.common import union_all
from orderflow.operators.outbox import OUTBOX_COLUMNS
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import path_exists, stored
from orderflow.sources.tables import Tables

CHANGING = ("patrons", "food_orders", "order_lines", "status_log", "outbox", "request_keys")
COMMANDS = ("order_requests", "status_commands", "line_commands")
NOTE = "version long, path string"


def current_version(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The number and folder of the newest version published in a store; 0 and None before the first."""
    version, path = 0, None
    while path_exists(spark, f"{store}/published/{version + 1}/_SUCCESS"):
        version += 1
    if version:
        path = spark.read.schema(NOTE).json(f"{store}/published/{version}").agg(F.max("path")).first()[0]
    return version, path


def _left_to_do(batch: Tables, path: str | None, name: str) -> DataFrame:
    """The requests or commands that no published version has worked off, by ``seq``."""
    rows = batch.raw(name)
    if path is None:
        return rows
    done = batch.spark.read.schema("kind string, seq long").parquet(f"{path}/worked_off").where(F.col("kind") == name)
    return rows.join(done.select("seq"), "seq", "left_anti").select(*rows.columns)


def process_backlog(spark: SparkSession, folder: str, store: str | None = None, commands: str | None = None) -> DataFrame:
    """Place order requests, replay status commands and apply line commands; publish all changed tables as one version.

    The first run starts from the tables of ``folder``, later ones from the newest version in ``store`` (default: a new
    one in the shared folder). The batch comes from ``commands``, if given; what an earlier version worked off is left
    out. A version also holds the ``outcomes`` of its requests and commands. Returns, per table, the rows before and after
    and those added, changed and removed.
    """
    store = store or run_folder(spark, "backlog")
    version, path = current_version(spark, store)
    t, fixed, batch = Tables(spark, path or folder), Tables(spark, folder), Tables(spark, commands or folder)
    todo = {name: materialize(_left_to_do(batch, path, name)) for name in COMMANDS}
    now = {name: getattr(t, name) for name in CHANGING}
    placed = I.place_orders(todo["order_requests"], now["patrons"], fixed.staff_members, now["request_keys"],
                            now["food_orders"])
    moved = L.apply_status_commands(todo["status_commands"], now["food_orders"], fixed.staff_members, now["patrons"])
    lines = LN.apply_line_commands(todo["line_commands"], now["food_orders"], now["order_lines"], fixed.staff_members)
    told = moved.messages.withColumn("id", I.derived_id("message", F.col("event_id")))
    missing = {"last_error": "string", "claimed_at": "timestamp", "sent_at": "timestamp"}
    told = told.select(*[F.lit(None).cast(missing[c]).alias(c) if c in missing else c for c in OUTBOX_COLUMNS])

    added = {"patrons": [placed.patrons], "food_orders": [placed.orders], "order_lines": [placed.lines],
             "status_log": [placed.events, moved.events], "outbox": [placed.messages, told],
             "request_keys": [placed.keys]}
    kept = {**now, "food_orders": moved.orders, "order_lines": lines.lines}
    outcomes = union_all([
        placed.outcomes.join(todo["order_requests"].select("request_id", "seq"), "request_id").select(
            F.lit("order_requests").alias("kind"), "seq", "outcome", "error_code"),
        moved.outcomes.select(F.lit("status_commands").alias("kind"), "seq", "outcome", "error_code"),
        lines.outcomes.select(F.lit("line_commands").alias("kind"), "seq", "outcome", "error_code")])
    done = union_all([rows.select(F.lit(name).alias("kind"), "seq") for name, rows in todo.items()])
    if path is not None:
        done = done.union(spark.read.schema("kind string, seq long").parquet(f"{path}/worked_off"))

    target = f"{store}/versions/{version + 1}-{uuid.uuid4().hex}"
    written = stored(target, {"outcomes": outcomes, "worked_off": done, **{
        name: union_all([kept[name], *[rows.select(*kept[name].columns) for rows in added[name]]]) for name in CHANGING}})
    spark.createDataFrame([("each row once",)], "value string").coalesce(1).write.text(f"{target}/{Tables.COLLAPSED_MARKER}")
    gained = {"patrons": [placed.patrons], "order_lines": [placed.lines, lines.added],
              "status_log": [placed.events, moved.events]}
    changes = materialize(_counts(now, written, gained, lines, moved))
    note = spark.createDataFrame([(version + 1, target)], NOTE).coalesce(1)
    # An earlier run may have broken off here. Its version was whole and had the same rows, so either note will do.
    note.write.mode("append").json(f"{store}/published/{version + 1}")
    return changes


def _counts(before: dict[str, DataFrame], after: dict[str, DataFrame], gained: dict[str, list[DataFrame]],
            lines: LN.LineChanges, moved: L.StatusReplay) -> DataFrame:
    """The rows of each table before and after, and how they changed.

    A table in ``gained`` had the rows it has now, without those that it gained and with those taken from it. Counting
    them as they were would read and collapse the whole table again.
    """
    def count(name: str) -> Column:
        return F.count(F.lit(1)).alias(name)

    none = lines.removed.limit(0)
    altered = moved.events.select("order_id").distinct()
    rows = []
    for name in before:
        figures = {"removed": lines.removed if name == "order_lines" else none,
                   "changed": altered if name == "food_orders" else none}
        if name in gained:
            figures["gained"] = union_all([part.select("created_at") for part in gained[name]])
            figures["taken"] = lines.taken if name == "order_lines" else none
            rows_before = F.col("rows_after") - F.col("gained") + F.col("taken")
        else:
            figures["counted"] = before[name]
            rows_before = F.col("counted")
        one = after[name].agg(count("rows_after"))
        for figure, counted in figures.items():
            one = one.withColumn("_k", F.lit(1)).join(counted.agg(count(figure)).withColumn("_k", F.lit(1)), "_k").drop("_k")
        rows.append(one.withColumn("rows_before", rows_before).select(
            F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_after") - F.col("rows_before") + F.col("removed")).alias("added"), "changed", "removed", "rows_after"))
    return union_all(rows)
