"""Outbox jobs over the tables of a folder.

Jobs that change messages or keys write the whole new table to a new folder (``target``, or a fresh one in the shared
folder) and return the rows they changed, as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import outbox as O
from orderflow.session import materialize, run_folder
from orderflow.sources.sinks import stored
from orderflow.sources.tables import Tables


def build_notifications(spark: SparkSession, folder: str, channel: str = "whatsapp") -> DataFrame:
    t = Tables(spark, folder)
    return O.build_notifications(t.status_log, t.food_orders, t.patrons, channel)


def claim_pending(spark: SparkSession, folder: str, as_of=None, batch: int = 20,
                  target: str | None = None) -> DataFrame:
    """Claim the oldest waiting messages; write the outbox with them claimed."""
    box = materialize(O.claim(Tables(spark, folder).outbox, as_of, batch))
    return stored(target or run_folder(spark, "claim"), {
        "outbox": box.select(*O.OUTBOX_COLUMNS), "claimed": O.claimed_rows(box)})["claimed"]


def delivery_payloads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write what each channel has to send, one folder per channel."""
    return stored(target or run_folder(spark, "payloads"),
                  {"payloads": O.delivery_payloads(Tables(spark, folder).outbox)},
                  partition_by={"payloads": ["channel"]})["payloads"]


def settle_deliveries(spark: SparkSession, folder: str, target: str | None = None,
                      commands: str | None = None) -> DataFrame:
    """Record delivery results; write the outbox, and how many messages were sent and how many failed for good."""
    box = materialize(O.settle(Tables(spark, folder).outbox, Tables(spark, commands or folder).raw("delivery_results")))
    return stored(target or run_folder(spark, "settle"), {
        "outbox": box.select(*O.OUTBOX_COLUMNS), "settled": O.settled_rows(box),
        "counts": O.settle_counts(box)})["settled"]


def recover_stuck(spark: SparkSession, folder: str, as_of=None, target: str | None = None) -> DataFrame:
    """Return stuck claims to the waiting state; write the outbox with them waiting."""
    box = materialize(O.recover(Tables(spark, folder).outbox, as_of))
    return stored(target or run_folder(spark, "recover"), {
        "outbox": box.select(*O.OUTBOX_COLUMNS), "recovered": O.recovered_rows(box)})["recovered"]


def expire_keys(spark: SparkSession, folder: str, as_of=None, target: str | None = None) -> DataFrame:
    """Write the idempotency keys that are still valid."""
    return stored(target or run_folder(spark, "keys"),
                  {"request_keys": O.expire_keys(Tables(spark, folder).request_keys, as_of)})["request_keys"]


def drain_outbox(spark: SparkSession, folder: str, as_of=None, batch: int = 20, target: str | None = None,
                 commands: str | None = None) -> DataFrame:
    """Run one cycle at as_of: settle, recover stuck claims, claim the next batch.

    Writes the outbox, the payloads of the claimed messages by channel, the keys still valid, and the counts of
    messages sent and failed. Returns the outbox.
    """
    t = Tables(spark, folder)
    c = O.drain(t.outbox, Tables(spark, commands or folder).raw("delivery_results"), t.request_keys, as_of, batch)
    written = stored(target or run_folder(spark, "outbox-cycle"), {
        "outbox": c.outbox, "payloads": c.payloads, "request_keys": c.keys, "counts": c.counts,
    }, partition_by={"payloads": ["channel"]})
    return written["outbox"].select("id", "status", "attempts", "last_error", "claimed_at", "sent_at")
