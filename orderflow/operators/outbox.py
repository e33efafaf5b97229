"""Notification outbox: queue messages, claim batches, build payloads, settle results, recover stuck claims.

A cycle at a given instant is settle → recover → claim, each a column-wise
update of the outbox table. Claiming takes the oldest PENDING rows with a
top-k (a per-partition limit merged once), and the claimed ids are joined back
as a broadcast of at most ``batch`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.errors import InvalidFilter
from orderflow.functions import time as T
from orderflow.functions.text import phone_number
from orderflow.operators.common import bounded_broadcast
from orderflow.operators.lifecycle import build_messages
from orderflow.session import materialize

OUTBOX_COLUMNS = ("id", "order_id", "channel", "recipient", "body", "status", "attempts", "last_error",
                  "created_at", "claimed_at", "sent_at")


def build_notifications(events: DataFrame, orders: DataFrame, customers: DataFrame,
                        channel: str = "whatsapp") -> DataFrame:
    """One PENDING message per placement, ready or cancellation event whose order and customer exist."""
    told = events.where(F.col("to_status").isin(*config.MESSAGE_TEMPLATES)).select(
        F.col("id").alias("event_id"), "order_id", "to_status", "created_at")
    return build_messages(told, orders, customers, channel).select(
        "event_id", "order_id", "channel", "recipient", "status", "attempts", "created_at", "body")


def _check_batch(batch: int) -> int:
    if isinstance(batch, bool) or not isinstance(batch, int) or batch < 1:
        raise InvalidFilter("batch must be a whole number of at least 1")
    return batch


def claim(outbox: DataFrame, as_of=None, batch: int = 20) -> DataFrame:
    """The outbox with the ``batch`` oldest PENDING rows turned SENDING (attempts + 1, claimed_at = as_of)."""
    _check_batch(batch)
    now = T.ts_literal(T.parse_instant(as_of))
    picked = (
        outbox.where(F.col("status") == "PENDING")
        .orderBy(F.col("created_at").asc(), F.col("id").asc())
        .limit(batch)
        .select(F.col("id").alias("_pick"))
    )
    j = outbox.join(bounded_broadcast(picked, batch), outbox["id"] == picked["_pick"], "left")
    hit = F.col("_pick").isNotNull()
    return j.select(
        *[
            F.when(hit, F.lit("SENDING")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(hit, F.col("attempts") + 1).otherwise(F.col("attempts")).alias("attempts") if c == "attempts"
            else F.when(hit, now).otherwise(F.col("claimed_at")).alias("claimed_at") if c == "claimed_at"
            else F.col(c)
            for c in OUTBOX_COLUMNS
        ],
        hit.alias("_claimed"),
    )


def claimed_rows(claimed: DataFrame) -> DataFrame:
    """Of what ``claim`` returns, the rows claimed: id, status SENDING, new attempts and claimed_at."""
    return claimed.where(F.col("_claimed")).select("id", "status", "attempts", "claimed_at")


def delivery_payloads(outbox: DataFrame) -> DataFrame:
    """The exact payload each SENDING message's channel sends."""
    chat = F.concat(phone_number(F.col("recipient")), F.lit("@c.us"))
    payload = (
        F.when(F.col("channel") == "console", F.concat(F.col("recipient"), F.lit(": "), F.col("body")))
        .when(F.col("channel") == "webhook",
              F.to_json(F.struct(F.col("recipient").alias("to"), F.col("body").alias("text"))))
        .when(F.col("channel") == "whatsapp",
              F.to_json(F.struct(chat.alias("chatId"), F.col("body").alias("message"))))
    )
    return outbox.where(F.col("status") == "SENDING").select("id", "channel", payload.alias("payload"))


def earliest_results(results: DataFrame) -> DataFrame:
    """Per message id, its earliest delivery result; on a tie a success comes first."""
    key = F.struct(F.col("created_at").alias("t"), (~F.col("ok")).alias("failed"), F.col("ok").alias("ok"),
                   F.col("error").alias("error"))
    return results.groupBy(F.col("notification_id").alias("_nid")).agg(F.min(key).alias("_r"))


def settle(outbox: DataFrame, results: DataFrame) -> DataFrame:
    """The outbox with SENDING rows that have a result settled: SENT, PENDING or FAILED."""
    r = earliest_results(results)
    j = outbox.join(r, outbox["id"] == r["_nid"], "left")
    hit = (F.col("status") == "SENDING") & F.col("_r").isNotNull()
    ok = F.col("_r.ok")
    new_status = F.when(ok, F.lit("SENT")).when(F.col("attempts") >= config.MAX_ATTEMPTS, F.lit("FAILED")).otherwise(
        F.lit("PENDING"))
    cols = []
    for c in OUTBOX_COLUMNS:
        if c == "status":
            cols.append(F.when(hit, new_status).otherwise(F.col("status")).alias("status"))
        elif c == "last_error":
            cols.append(F.when(hit, F.when(ok, F.lit(None)).otherwise(F.col("_r.error"))).otherwise(
                F.col("last_error")).cast("string").alias("last_error"))
        elif c == "sent_at":
            cols.append(F.when(hit & ok, F.col("_r.t")).otherwise(F.col("sent_at")).alias("sent_at"))
        else:
            cols.append(F.col(c))
    return j.select(*cols, hit.alias("_settled"))


def settled_rows(settled: DataFrame) -> DataFrame:
    """Of what ``settle`` returns, the rows settled: id, status, attempts, last_error, sent_at."""
    return settled.where(F.col("_settled")).select("id", "status", "attempts", "last_error", "sent_at")


def settle_counts(settled: DataFrame) -> DataFrame:
    """How many settled rows were sent and how many failed for good."""
    s = settled.where(F.col("_settled"))
    return s.agg(F.count_if(F.col("status") == "SENT").cast("bigint").alias("sent"),
                 F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed"))


def recover(outbox: DataFrame, as_of=None) -> DataFrame:
    """The outbox with SENDING rows claimed more than 60 seconds before as_of returned to PENDING."""
    now = T.parse_instant(as_of)
    limit = T.ts_literal(now) - F.expr(f"INTERVAL {config.STUCK_CLAIM_SECONDS} SECONDS")
    hit = (F.col("status") == "SENDING") & F.coalesce(F.col("claimed_at") < limit, F.lit(False))
    return outbox.select(
        *[F.when(hit, F.lit("PENDING")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
          for c in OUTBOX_COLUMNS],
        hit.alias("_recovered"),
    )


def recovered_rows(recovered: DataFrame) -> DataFrame:
    """Of what ``recover`` returns, the rows recovered: id, status PENDING, attempts and claimed_at unchanged."""
    return recovered.where(F.col("_recovered")).select("id", "status", "attempts", "claimed_at")


def expire_keys(keys: DataFrame, as_of=None) -> DataFrame:
    """Idempotency keys no older than 24 hours at as_of; a key exactly 24 hours old stays."""
    now = T.parse_instant(as_of)
    limit = T.ts_literal(now) - F.expr(f"INTERVAL {config.KEY_LIFETIME_SECONDS} SECONDS")
    return keys.where(F.col("created_at") >= limit)


@dataclass
class OutboxCycle:
    outbox: DataFrame
    payloads: DataFrame
    keys: DataFrame
    counts: DataFrame


def drain(outbox: DataFrame, results: DataFrame, keys: DataFrame, as_of=None, batch: int = 20) -> OutboxCycle:
    """One outbox cycle at as_of: settle, recover, claim; plus payloads, kept keys and counts."""
    # The settled outbox feeds the counts and the claims, which feed the payloads and the new outbox.
    settled = materialize(settle(outbox, results))
    counts = settle_counts(settled)
    recovered = recover(settled.select(*OUTBOX_COLUMNS), as_of)
    claimed = materialize(claim(recovered.select(*OUTBOX_COLUMNS), as_of, batch))
    new_outbox = claimed.select(*OUTBOX_COLUMNS)
    payloads = delivery_payloads(claimed.where(F.col("_claimed")).select(*OUTBOX_COLUMNS))
    return OutboxCycle(new_outbox, payloads, expire_keys(keys, as_of), counts)
