"""Jobs that apply batches of commands to the tables of a folder.

Each job writes every table that the batch changes to a new folder (``target``, or a fresh one in the shared folder)
and returns one outcome row per command, as written. Inputs are never overwritten. ``commands`` names the folder with
the batch where it does not lie beside the tables, such as with a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import lifecycle as L
from orderflow.operators import lines as LN
from orderflow.session import run_folder
from orderflow.sources.sinks import stored
from orderflow.sources.tables import Tables


def apply_status_commands(spark: SparkSession, folder: str, target: str | None = None,
                          commands: str | None = None) -> DataFrame:
    """Replay the status commands; write all orders, and the status events and messages that the replay adds."""
    t = Tables(spark, folder)
    r = L.apply_status_commands(Tables(spark, commands or folder).raw("status_commands"), t.food_orders,
                                t.staff_members, t.patrons)
    return stored(target or run_folder(spark, "status-commands"), {
        "outcomes": r.outcomes, "food_orders": r.orders, "status_log_added": r.events,
        "outbox_added": r.messages})["outcomes"]


def _line_changes(spark: SparkSession, folder: str, commands: str | None) -> LN.LineChanges:
    t = Tables(spark, folder)
    return LN.apply_line_commands(Tables(spark, commands or folder).raw("line_commands"), t.food_orders,
                                  t.order_lines, t.staff_members)


def apply_line_commands(spark: SparkSession, folder: str, target: str | None = None,
                        commands: str | None = None) -> DataFrame:
    """Apply the item commands; write all order lines as they are afterwards."""
    c = _line_changes(spark, folder, commands)
    return stored(target or run_folder(spark, "line-commands"),
                  {"outcomes": c.outcomes, "order_lines": c.lines})["outcomes"]


def add_items(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the batch adds."""
    return _line_changes(spark, folder, None).added


def remove_items(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome of each removal."""
    t = Tables(spark, folder)
    return LN.remove_items_outcomes(t.raw("line_commands"), t.food_orders, t.order_lines, t.staff_members)
