"""Continuous forms of the jobs, on Structured Streaming.

Sources are the raw tables read as file streams. Every sink is exactly-once
across restarts: a micro-batch writes into a ``batch=<id>`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces its
own earlier partial output, and readers see each row once. State that must
outlive a micro-batch lives either in Spark's state store (each order's status
or rows) or in tables the stream itself writes, read back with partition pruning.

Each ``stream_*`` function takes ``(spark, folder)`` plus optional
``checkpoint`` and ``output`` folders (fresh ones under the shared folder by
default), runs the stream until all available input is processed, and
returns the final result read back from the sink.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from itertools import groupby, islice
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from orderflow import config
from orderflow.functions import time as T
from orderflow.functions.rules import is_status, role_may_set
from orderflow.functions.text import is_uuid
from orderflow.operators import intake as I
from orderflow.operators import outbox as O
from orderflow.operators import views as V
from orderflow.operators.common import attach_scalar
from orderflow.operators.lifecycle import build_messages
from orderflow.session import materialize, run_folder
from orderflow.sources.schemas import TABLE_SCHEMAS
from orderflow.sources.sinks import path_exists, write_new_folder
from orderflow.sources.tables import Tables, table_path

# ---------------------------------------------------------------- plumbing


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema (a file or a folder of files)."""
    path = table_path(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        parent, _, leaf = path.rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def _folders(spark: SparkSession, label: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    base = run_folder(spark, label) if checkpoint is None or output is None else None
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows into its own batch partition, replacing any earlier attempt.

    A batch without rows still gets a file, so that the folder can be read back with its columns.
    """
    if df.isEmpty():
        folders = "".join(f"/{column}=__HIVE_DEFAULT_PARTITION__" for column in partition_by)
        df.drop(*partition_by).write.mode("overwrite").parquet(f"{path}{folders}/batch={batch_id}")
        return
    (df.withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch").parquet(path))


def read_batches(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all when ``before_batch`` is None); None when nothing was written."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before_batch is not None:
        df = df.where(F.col("batch") < before_batch)
    return df


def latest_batch(spark: SparkSession, path: str) -> int:
    """The number of the newest batch folder under ``path``, with or without rows."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max(int(name.removeprefix("batch=")) for name in (f.getPath().getName() for f in found)
               if name.startswith("batch="))


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a stream with an available-now trigger and wait until all input is processed."""
    q = query_builder()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _for_each_batch(stream: DataFrame, fn, checkpoint: str, trigger: dict | None = None, mode: str = "append") -> None:
    """Run ``fn(batch, batch_id)`` per micro-batch; the batch is computed once and reused by every write."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    run_available(writer.start)


# ---------------------------------------------------------------- rows held per order

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, so that it may outgrow their memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def hold_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """All rows so far of each order that a micro-batch touches, as ``held``, from the state of a stream in update mode.

    The last field of a held row tells when its micro-batch began; ``now`` is that time of the present one.
    """
    now = F.unix_micros(F.current_timestamp())
    held = F.collect_list(F.struct(*columns, "arrived")).alias("held")
    return rows.withColumn("arrived", now).groupBy("order_id").agg(held).select("order_id", now.alias("now"), "held")


def read_held(batch: pa.RecordBatch) -> Iterator[tuple[str, int, list[tuple]]]:
    """Each order's id, the time of the present micro-batch, and the order's held rows as tuples."""
    held = batch.column("held")
    rows = zip(*[field.to_pylist() for field in held.flatten().flatten()])
    for order_id, now, n in zip(batch.column("order_id").to_pylist(), batch.column("now").to_pylist(),
                                held.value_lengths().to_pylist()):
        yield order_id, now, list(islice(rows, n))


# ---------------------------------------------------------------- events: ingest and change feed


def _append_new_events(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, tz: str) -> DataFrame:
    """This batch's events not yet in ``table``, each once, with their local month.

    Exact repeats share their created_at and so their month: the check against
    earlier batches reads only the months this batch touches.
    """
    rows = batch.dropDuplicates(["id"]).withColumn("month", T.local_month("created_at", tz))
    earlier = read_batches(spark, table, before_batch=batch_id)
    if earlier is not None:
        months = [r[0] for r in rows.select("month").distinct().collect()]
        seen = earlier.where(F.col("month").isin(months)).select("id")
        rows = rows.join(seen, "id", "left_anti")
    return rows


def ingest_status_log(spark: SparkSession, folder: str, tz: str = config.DEFAULT_TZ, checkpoint: str | None = None,
                      output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the status log into a table partitioned by local month, each event once."""
    checkpoint, output = _folders(spark, "ingest_status_log", checkpoint, output)

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(_append_new_events(spark, batch, batch_id, output, tz), output, batch_id, ("month",))

    _for_each_batch(stream_table(spark, folder, "status_log", max_files_per_trigger), fn, checkpoint)
    cols = ["id", "order_id", "from_status", "to_status", "staff_id", "created_at", "month"]
    return spark.read.parquet(output).select(*cols)


def stream_order_changes(spark: SparkSession, folder: str, order_id: str | None = None,
                         checkpoint: str | None = None, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish one change record per logged status event of an existing order."""
    checkpoint, output = _folders(spark, "order_changes", checkpoint, output)
    orders = Tables(spark, folder).food_orders.select(F.col("id").alias("_oid"), "order_number").dropDuplicates(["_oid"])
    seen_path = f"{output}/seen"
    records_path = f"{output}/records"

    def fn(batch: DataFrame, batch_id: int) -> None:
        events = batch if order_id is None else batch.where(F.col("order_id") == F.lit(order_id))
        fresh = _append_new_events(spark, events, batch_id, seen_path, config.DEFAULT_TZ)
        write_batch(fresh.select("id", "created_at", "month"), seen_path, batch_id, ("month",))
        records = fresh.join(orders, fresh["order_id"] == orders["_oid"], "inner").select(
            F.col("id").alias("event_id"), "order_id", "order_number", F.col("to_status").alias("status"), "created_at")
        write_batch(records, records_path, batch_id)

    _for_each_batch(stream_table(spark, folder, "status_log", max_files_per_trigger), fn, checkpoint)
    if not path_exists(spark, records_path):
        return spark.createDataFrame([], "event_id string, order_id string, order_number string, status string, "
                                         "created_at timestamp")
    return spark.read.parquet(records_path).select("event_id", "order_id", "order_number", "status", "created_at")


# ---------------------------------------------------------------- order status as state

_OUTCOME_SCHEMA = "seq long, order_id string, outcome string, error_code string, status_after string, " \
                  "from_status string, to_status string, staff_id string, created_at timestamp"
_STATE_SCHEMA = "status string"


def _fold_status(key, pdfs, state):
    """Apply one order's commands of this micro-batch in seq order, starting from its held status."""
    frames = list(pdfs)
    if not frames:
        return
    cmds = pd.concat(frames).sort_values("seq")
    if state.exists:
        current = state.get[0]
    else:
        current = cmds["start_status"].iloc[0]
    out = []
    for row in cmds.itertuples(index=False):
        before = current
        if row.pre_error is not None and not pd.isna(row.pre_error):
            outcome, error = "REJECTED", row.pre_error
        elif row.to_status == current:
            outcome, error = "NOOP", None
        elif row.to_status in config.LEGAL_MOVES.get(current, ()):
            outcome, error = "APPLIED", None
            current = row.to_status
        else:
            outcome, error = "REJECTED", config.INVALID_STATUS_TRANSITION
        out.append((row.seq, row.order_id, outcome, error, current, before, row.to_status, row.staff_id,
                    row.created_at))
    if current is not None:
        state.update((current,))
    yield pd.DataFrame(out, columns=["seq", "order_id", "outcome", "error_code", "status_after", "from_status",
                                     "to_status", "staff_id", "created_at"])


def stream_order_state(spark: SparkSession, folder: str, checkpoint: str | None = None, output: str | None = None,
                       max_files_per_trigger: int | None = None, channel: str = "whatsapp") -> DataFrame:
    """Apply status commands continuously, holding each order's status in the state store.

    Each micro-batch appends its outcomes, the status events and messages of its applied commands, and the new status
    of every order it changed.
    """
    checkpoint, output = _folders(spark, "order_state", checkpoint, output)
    t = Tables(spark, folder)
    roles = t.staff_members.select(F.col("id").alias("_sid"), "role")
    start = t.food_orders.select(F.col("id").alias("_oid"), F.col("status").alias("_s0")).dropDuplicates(["_oid"])
    cmds = stream_table(spark, folder, "status_commands", max_files_per_trigger)
    c = cmds.join(roles, cmds["staff_id"] == roles["_sid"], "left").join(start, cmds["order_id"] == start["_oid"], "left")
    pre = (
        F.when(~is_uuid("order_id") | ~is_status("to_status"), F.lit(config.VALIDATION_FAILED))
        .when(F.col("_sid").isNull(), F.lit(config.UNAUTHORIZED))
        .when(~role_may_set("role", "to_status"), F.lit(config.FORBIDDEN))
        .when(F.col("_oid").isNull(), F.lit(config.RESOURCE_NOT_FOUND))
    )
    c = c.select("seq", "order_id", "to_status", "staff_id", "created_at", pre.alias("pre_error"),
                 F.col("_s0").alias("start_status"), F.col("_oid").isNotNull().alias("known"))
    known = c.where(F.col("known"))
    unknown = c.where(~F.col("known"))
    folded = known.groupBy("order_id").applyInPandasWithState(
        _fold_status, _OUTCOME_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    rejected = unknown.select(
        "seq", "order_id", F.lit("REJECTED").alias("outcome"), F.col("pre_error").alias("error_code"),
        F.lit(None).cast("string").alias("status_after"), F.lit(None).cast("string").alias("from_status"),
        "to_status", "staff_id", "created_at")
    outcomes_path = f"{output}/outcomes"

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("seq", "order_id", "outcome", "error_code", "status_after"), outcomes_path, batch_id)
        applied = batch.where(F.col("outcome") == "APPLIED").select(
            I.derived_id("status", F.col("seq"), F.col("order_id")).alias("id"), "order_id", "from_status",
            "to_status", "staff_id", "created_at", "seq")
        write_batch(applied, f"{output}/events", batch_id)
        told = applied.where(F.col("to_status").isin("READY", "CANCELLED")).withColumnRenamed("id", "event_id")
        write_batch(build_messages(told, t.food_orders, t.patrons, channel), f"{output}/messages", batch_id)
        last = F.max(F.struct("seq", F.col("to_status").alias("status"), F.col("created_at").alias("updated_at")))
        write_batch(applied.groupBy("order_id").agg(last.alias("_l")).select("order_id", "_l.*"), f"{output}/statuses",
                    batch_id)

    _for_each_batch(folded.unionByName(rejected), fn, checkpoint)
    return spark.read.parquet(outcomes_path).select("seq", "order_id", "outcome", "error_code", "status_after")


def current_status(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The orders with the status and updated_at left by the stream's applied commands."""
    orders = Tables(spark, folder).food_orders
    changed = spark.read.parquet(f"{output}/statuses")
    last = changed.groupBy(F.col("order_id").alias("_oid")).agg(
        F.max(F.struct("seq", "status", "updated_at")).alias("_l"))
    j = orders.join(last, orders["id"] == last["_oid"], "left")
    return j.select("id", "order_number", "customer_id",
                    F.coalesce(F.col("_l.status"), F.col("status")).alias("status"), "created_at",
                    F.coalesce(F.col("_l.updated_at"), F.col("updated_at")).alias("updated_at"))


# ---------------------------------------------------------------- intake


CUSTOMER_SHELVES = 32


def stream_order_intake(spark: SparkSession, folder: str, checkpoint: str | None = None, output: str | None = None,
                        max_files_per_trigger: int | None = None, channel: str = "whatsapp") -> DataFrame:
    """Place orders continuously; keys claimed by the stream are held for 24 hours of request time.

    Each micro-batch runs the batch placement against the starting tables plus
    everything earlier batches appended. Customers are laid out on shelves by id
    and phone, and the last order number is kept, so a micro-batch reads the
    shelves that its requests name and neither all customers nor all orders.
    """
    checkpoint, output = _folders(spark, "order_intake", checkpoint, output)
    t = Tables(spark, folder)
    paths = {name: f"{output}/{name}" for name in
             ("outcomes", "food_orders", "order_lines", "status_log", "outbox", "patrons", "request_keys")}

    shelves, numbers = f"{output}/customer_shelves", f"{output}/last_numbers"
    shelf = F.pmod(F.xxhash64("key"), F.lit(CUSTOMER_SHELVES)).cast("int")

    def shelve(customers: DataFrame, batch_id: int) -> None:
        write_batch(I.customer_keys(customers).withColumn("shelf", shelf), shelves, batch_id, ("shelf",))

    def customers_of(batch: DataFrame, batch_id: int) -> DataFrame:
        wanted = materialize(I.named_customers(batch).withColumn("shelf", shelf))
        # At most as many values as there are shelves.
        open_ = [r.shelf for r in wanted.select("shelf").distinct().collect()]
        rows = read_batches(spark, shelves, before_batch=batch_id).where(F.col("shelf").isin(open_))
        return materialize(rows.join(wanted.select("key"), "key", "left_semi").select(*t.patrons.columns).distinct())

    # The starting state is batch -1. The folder is marked once it is whole.
    if not path_exists(spark, f"{numbers}/_SUCCESS"):
        shelve(t.patrons, -1)
        write_batch(I.last_order_number(t.food_orders), numbers, -1)

    def fn(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        claimed = read_batches(spark, paths["request_keys"], before_batch=batch_id)
        keys = t.request_keys.withColumn("expires_at", F.lit(None).cast("timestamp"))
        if claimed is not None:
            # Each request is held against its own key's time; keys that no request of the batch can meet are left out.
            lifetime = F.expr(f"INTERVAL {config.KEY_LIFETIME_SECONDS} SECONDS")
            oldest = T.ts_literal(T.parse_instant(batch.agg(F.min("created_at")).collect()[0][0]))
            keys = keys.unionByName(claimed.drop("batch").withColumn("expires_at", F.col("created_at") + lifetime)
                                    .where(F.col("expires_at") >= oldest))
        last = read_batches(spark, numbers, before_batch=batch_id).agg(F.max("_last").alias("_last"))
        last = last.select(F.concat(F.lit("ORD-"), F.col("_last").cast("string")).alias("order_number"))
        p = I.place_orders(batch, customers_of(batch, batch_id), t.staff_members, keys, last, channel)
        frames = {"outcomes": p.outcomes, "food_orders": p.orders, "order_lines": p.lines, "status_log": p.events,
                  "outbox": p.messages, "patrons": p.patrons, "request_keys": p.keys}
        for name, df in frames.items():
            write_batch(df, paths[name], batch_id)
        shelve(p.patrons, batch_id)
        write_batch(I.last_order_number(p.orders), numbers, batch_id)

    _for_each_batch(stream_table(spark, folder, "order_requests", max_files_per_trigger), fn, checkpoint)
    if not path_exists(spark, paths["outcomes"]):
        return I.place_orders(t.raw("order_requests").limit(0), t.patrons, t.staff_members, t.request_keys,
                              t.food_orders).outcomes
    return spark.read.parquet(paths["outcomes"]).select(
        "request_id", "outcome", "error_code", "item_count", "total_amount", "customer_created")


# ---------------------------------------------------------------- dashboard

CHANGE_SCHEMA = ("kind string, id string, order_id string, order_number string, customer_id string, status string, "
                 "from_status string, to_status string, staff_id string, line_no int, item_name string, "
                 "quantity int, unit_price decimal(10,2), created_at timestamp, updated_at timestamp")


def _changes(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """Orders, lines and status events read as streams and unioned into one change stream."""
    cols = [c.split(" ")[0] for c in CHANGE_SCHEMA.split(", ")]
    types = dict(c.split(" ") for c in CHANGE_SCHEMA.split(", "))

    def shape(df: DataFrame, kind: str, order_id: str) -> DataFrame:
        have = set(df.columns)
        out = [F.lit(kind).alias("kind")]
        for c in cols[1:]:
            if c == "order_id":
                out.append(F.col(order_id).alias("order_id"))
            elif c in have:
                out.append(F.col(c).cast(types[c]).alias(c))
            else:
                out.append(F.lit(None).cast(types[c]).alias(c))
        return df.select(*out)

    orders = shape(stream_table(spark, folder, "food_orders", max_files_per_trigger), "order", "id")
    lines = shape(stream_table(spark, folder, "order_lines", max_files_per_trigger), "line", "order_id")
    events = shape(stream_table(spark, folder, "status_log", max_files_per_trigger), "event", "order_id")
    return orders.unionByName(lines).unionByName(events)


_DELTA_SCHEMA = ("rollup string, day date, hour int, status string, item_name string, staff_id string, "
                 "n long, amount decimal(38,2), items_n long, qty long, revenue decimal(38,2), started long, "
                 "finished long, secs double, pairs long")
_DELTA_ARROW = pa.schema([
    ("rollup", pa.string()), ("day", pa.date32()), ("hour", pa.int32()), ("status", pa.string()),
    ("item_name", pa.string()), ("staff_id", pa.string()), ("n", pa.int64()), ("amount", pa.decimal128(38, 2)),
    ("items_n", pa.int64()), ("qty", pa.int64()), ("revenue", pa.decimal128(38, 2)), ("started", pa.int64()),
    ("finished", pa.int64()), ("secs", pa.float64()), ("pairs", pa.int64())])
_DELTA_COLUMNS = _DELTA_ARROW.names
ROLLUP_KEYS = {"grid": ["day", "hour", "status"], "items": ["item_name"], "staff": ["staff_id"], "prep": []}
ROLLUP_MEASURES = {
    "grid": ["n", "amount", "items_n"],
    "items": ["qty", "revenue"],
    "staff": ["started", "finished", "secs"],
    "prep": ["pairs", "secs"],
}


def order_contributions(rows: dict, tz: str) -> list[dict]:
    """What one order adds to each rollup, from its latest order row, lines and events.

    ``rows`` holds ``order`` (status, created micros) or None, ``lines``
    {id: (item_name, quantity, unit_price text)} and ``events``
    {id: (to_status, staff_id, micros)}. Lines count once the order row itself
    has arrived; preparation counts with or without it.
    """
    return _sales_contributions(rows, tz) + _preparation_contributions(rows)


def _sales_contributions(rows: dict, tz: str) -> list[dict]:
    order = rows.get("order")
    if order is None:
        return []
    status, created = order
    local = dt.datetime.fromtimestamp(created / 1_000_000, dt.timezone.utc).astimezone(ZoneInfo(tz))
    lines = [(name, q, Decimal(p) if p is not None else None) for name, q, p in rows["lines"].values()]
    totals = [q * p for _, q, p in lines if q is not None and p is not None]
    out = [{"rollup": "grid", "day": local.date(), "hour": local.hour, "status": status, "n": 1,
            "amount": sum(totals, Decimal(0)), "items_n": sum(q for _, q, _ in lines if q is not None)}]
    if status != "CANCELLED":
        per_item: dict = {}
        for name, q, p in lines:
            qty, rev = per_item.get(name, (0, Decimal(0)))
            per_item[name] = (qty + (q or 0), rev + (q * p if q is not None and p is not None else Decimal(0)))
        out += [{"rollup": "items", "item_name": name, "qty": qty, "revenue": rev}
                for name, (qty, rev) in per_item.items()]
    return out


def _preparation_contributions(rows: dict) -> list[dict]:
    starts = [(staff_id, t) for s, staff_id, t in rows["events"].values() if s == "PREPARING"]
    readies = [t for s, _, t in rows["events"].values() if s == "READY"]
    per_staff: dict = {}
    pairs, spent_all = 0, 0.0
    for staff_id, t in starts:
        later = [r for r in readies if r > t]
        started, finished, secs = per_staff.get(staff_id, (0, 0, 0.0))
        spent = sum((r - t) / 1_000_000 for r in later)
        per_staff[staff_id] = (started + max(len(later), 1), finished + len(later), secs + spent)
        pairs += len(later)
        spent_all += spent
    out = [{"rollup": "staff", "staff_id": sid, "started": st, "finished": fi, "secs": sc}
           for sid, (st, fi, sc) in per_staff.items() if sid is not None]
    if starts:
        out.append({"rollup": "prep", "pairs": pairs, "secs": spent_all})
    return out


# Micro-batches after which the rollups' changes are merged.
MERGE_EVERY = 50

_KEYS = ("rollup", "day", "hour", "status", "item_name", "staff_id")
_SUMS = tuple(c for c in _DELTA_COLUMNS if c not in _KEYS)


def latest_rows(held: list[tuple]) -> dict:
    """An order's latest rows, as ``order_contributions`` takes them.

    A micro-batch's rows come in no order, so of those that share an id the one updated last counts.
    """
    rows = {"order": None, "lines": {}, "events": {}}
    for kind, row_id, name, staff_id, quantity, unit_price, at, *_ in sorted(
            held, key=lambda r: (r[-1], r[-2], str(r[2:-2]))):
        if kind == "order":
            rows["order"] = (name, at)
        elif kind == "line":
            rows["lines"][row_id] = (name, quantity, unit_price)
        else:
            rows["events"][row_id] = (name, staff_id, at)
    return rows


def sum_changes(batches: Iterator[pa.RecordBatch], tz: str) -> Iterator[pa.RecordBatch]:
    """What touched orders add to the rollups now, less what they added before this micro-batch, summed per key."""
    for batch in batches:
        sums: dict = {}
        for _, now, held in read_held(batch):
            earlier = [row for row in held if row[-1] != now]
            for sign, rows in ((-1, earlier), (1, held)):
                for facts in order_contributions(latest_rows(rows), tz) if rows else ():
                    total = sums.setdefault(tuple(facts.get(c) for c in _KEYS), {})
                    for c in _SUMS:
                        if facts.get(c) is not None:
                            total[c] = total.get(c, 0) + sign * facts[c]
        rows = [dict(zip(_KEYS, key)) | total for key, total in sums.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=_DELTA_ARROW)


def stream_dashboard(spark: SparkSession, folder: str, as_of=None, tz: str = config.DEFAULT_TZ,
                     trigger_seconds: int = 30, checkpoint: str | None = None, output: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the dashboard current as orders, lines and status events arrive.

    State is kept as sums and counts, never averages. Orders, lines and events
    arrive as one change stream grouped by order id; the state store holds each
    order's latest rows (a later row with a seen id replaces it). When an order
    changes, its previous contributions are emitted negated and its new ones
    added, so a late line or a cancellation corrects the past day it belongs to.
    Each micro-batch appends these signed deltas, summed per key, to rollup
    tables (day × hour × status, item, staff, overall preparation) and publishes
    every figure from them; now and then it merges the earlier ones into its own.
    Rollups are written into batch partitions, so a replayed batch replaces its
    own output and nothing is counted twice.
    """
    checkpoint, output = _folders(spark, "dashboard", checkpoint, output)
    roll_path = {k: f"{output}/rollup_{k}" for k in ROLLUP_KEYS}
    staff = Tables(spark, folder).staff_members.select("id", "name", "role")
    instant = T.parse_instant(as_of)
    changes = _changes(spark, folder, max_files_per_trigger).select(
        "kind", "id", "order_id", F.coalesce("status", "to_status", "item_name").alias("name"), "staff_id", "quantity",
        "unit_price", F.unix_micros("created_at").alias("t"),
        F.unix_micros(F.coalesce("updated_at", "created_at")).alias("updated")).where(F.col("order_id").isNotNull())
    held = hold_rows(changes, "kind", "id", "name", "staff_id", "quantity", "unit_price", "t", "updated")
    deltas = held.mapInArrow(lambda batches: sum_changes(batches, tz), _DELTA_SCHEMA)

    def fn(batch: DataFrame, batch_id: int) -> None:
        for name, keys in ROLLUP_KEYS.items():
            changed = batch.where(F.col("rollup") == name).select(*keys, *ROLLUP_MEASURES[name])
            if batch_id > 0 and batch_id % MERGE_EVERY == 0:
                changed = changed.unionByName(rollup_at(spark, roll_path[name], name, batch_id - 1))
            write_batch(sum_rollup(changed, name), roll_path[name], batch_id)
        publish_from_rollups(spark, output, roll_path, staff, instant, tz, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    with state_on_disk(spark):
        _for_each_batch(deltas, fn, checkpoint, trigger, "update")
    pointer = spark.read.json(f"{output}/current").collect()[0]
    return spark.read.parquet(f"{pointer.path}/summary")


def sum_rollup(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*ROLLUP_KEYS[name]).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c)
                                                  for c in ROLLUP_MEASURES[name]])


def rollup_at(spark: SparkSession, path: str, name: str, batch_id: int) -> DataFrame:
    """The rollup after a micro-batch: the sum of the changes since the last merge, which holds all earlier ones."""
    since_merge = F.col("batch").between(batch_id - batch_id % MERGE_EVERY, batch_id)
    return sum_rollup(spark.read.parquet(path).where(since_merge).select(*ROLLUP_KEYS[name], *ROLLUP_MEASURES[name]),
                      name)


def publish_from_rollups(spark: SparkSession, output: str, roll_path: dict, staff: DataFrame, as_of, tz: str,
                         batch_id: int) -> None:
    """Write summary, daily, hourly, staff and item results from the rollups, then switch the pointer."""
    grid = rollup_at(spark, roll_path["grid"], "grid", batch_id).where(F.col("n") != 0)
    items = rollup_at(spark, roll_path["items"], "items", batch_id).where(F.col("qty") != 0)
    people = rollup_at(spark, roll_path["staff"], "staff", batch_id).where(F.col("started") != 0)
    prep = rollup_at(spark, roll_path["prep"], "prep", batch_id)
    today = T.local_date(as_of, tz)
    status = F.col("status")
    summary = grid.agg(
        F.coalesce(F.sum(F.when(status == "COMPLETED", F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("net"),
        F.coalesce(F.sum(F.when(status.isin("PREPARING", "READY"), F.col("amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("incoming"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("day") >= F.lit(today), F.col("n"))), F.lit(0)).cast("bigint").alias("today_orders"),
        F.coalesce(F.try_divide(F.sum(F.when(status == "CANCELLED", F.col("n"))).cast("double"),
                                F.sum("n").cast("double")), F.lit(0.0)).alias("cancellation_rate"),
    )
    summary = attach_scalar(summary, prep.select(
        F.when(F.col("pairs") > 0, F.col("secs") / F.col("pairs")).alias("average_prep_seconds")))
    first = today - dt.timedelta(days=13)
    cal = spark.createDataFrame([(first, today)], "a date, b date").select(F.explode(F.sequence("a", "b")).alias("day"))
    per_day = grid.where(status != "CANCELLED").groupBy("day").agg(
        F.sum("n").alias("orders"), F.sum("amount").alias("revenue"))
    daily = F.broadcast(cal).join(per_day, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    hourly = F.broadcast(hours).join(grid.groupBy("hour").agg(F.sum("n").alias("orders")), "hour", "left").select(
        "hour", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    staff_out = staff.join(people, staff["id"] == people["staff_id"], "inner").select(
        "id", "name", "role", F.col("started").cast("bigint"), F.col("finished").cast("bigint"),
        F.when(F.col("finished") > 0, F.col("secs") / F.col("finished")).alias("average_prep_seconds"))
    w = Window.orderBy(F.desc("qty"), F.asc("item_name"))
    top = items.orderBy(F.desc("qty"), F.asc("item_name")).limit(8).select(
        F.row_number().over(w).cast("int").alias("rank"), "item_name", F.col("qty").cast("bigint").alias("quantity"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"))
    # Every attempt has a folder of its own, so one that broke off halfway is never published.
    target = f"{output}/published/batch={batch_id}/{uuid.uuid4().hex}"
    write_new_folder(target, {"summary": summary, "daily": daily, "hourly": hourly, "staff": staff_out, "items": top})
    spark.createDataFrame([(target,)], "path string").coalesce(1).write.mode("overwrite").json(f"{output}/current")


# ---------------------------------------------------------------- late orders

_EPISODE_SCHEMA = "order_id string, status string, entered_us long, ended_us long, target_s int, settled boolean"
_EPISODE_ARROW = pa.schema([
    ("order_id", pa.string()), ("status", pa.string()), ("entered_us", pa.int64()), ("ended_us", pa.int64()),
    ("target_s", pa.int32()), ("settled", pa.bool_())])
_TIMED = {s: secs for s, secs in config.TARGET_SECONDS.items() if secs > 0}
_POSITION = {s: i for i, s in enumerate(config.STATUSES, start=1)}


def order_episodes(events: dict) -> list[tuple]:
    """Episodes of one order from its events {id: (to_status, micros)}: (status, entered, ended or None, target).

    An episode starts at each event entering a status with a target and ends at
    the earliest event, at or after it, whose status is later in the lifecycle.
    """
    # From the latest event back, the earliest end met so far for each status.
    out, ends = [], {}
    for at, same_time in groupby(sorted(events.values(), key=lambda e: e[1], reverse=True), key=lambda e: e[1]):
        entered = {status for status, _ in same_time}
        furthest = max((_POSITION.get(status, 0) for status in entered))
        ends |= {status: at for status in _TIMED if _POSITION[status] < furthest}
        out += [(status, at, ends.get(status), _TIMED[status]) for status in entered if status in _TIMED]
    return out


def touched_episodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The episodes of every order with new events.

    An episode is ``settled`` if it had ended before: it was judged then, and later events can only end it earlier.
    """
    for batch in batches:
        out = []
        for order_id, now, held in read_held(batch):
            held.sort(key=lambda row: row[-1])
            earlier = {row_id: (status, at) for row_id, status, at, arrived in held if arrived != now}
            events = {row_id: (status, at) for row_id, status, at, _ in held}
            settled = {(status, start) for status, start, end, _ in order_episodes(earlier) if end is not None}
            out += [(order_id, status, start, end, target, (status, start) in settled)
                    for status, start, end, target in order_episodes(events)]
            # A row without status keeps the order's version when it has no timed episode, and its newest event time.
            out.append((order_id, None, max(at for _, at in events.values()), None, None, None))
        columns = zip(*out) if out else [()] * len(_EPISODE_ARROW)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EPISODE_ARROW)],
                                         schema=_EPISODE_ARROW)


def stream_late_orders(spark: SparkSession, folder: str, as_of=None, checkpoint: str | None = None,
                       output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag orders that outstay the target of their status, from the status log read as a stream.

    Each order's events live in the state store, keyed by order id; a micro-batch
    recomputes the episodes of the orders it touched only, late rows included,
    and writes them as those orders' newest version. An episode that ended is
    late when it outlasted its target; an open one once its target passed
    before the clock. Every micro-batch moves the clock to the newest event and
    appends to ``flags`` each episode that turned late with it, whether or not
    the order itself has news. The result is judged at as_of.
    """
    checkpoint, output = _folders(spark, "late_orders", checkpoint, output)
    episodes_path = f"{output}/episodes"
    log = stream_table(spark, folder, "status_log", max_files_per_trigger).select(
        "id", "order_id", "to_status", F.unix_micros("created_at").alias("t")).where(F.col("order_id").isNotNull())
    tracked = hold_rows(log, "id", "to_status", "t").mapInArrow(touched_episodes, _EPISODE_SCHEMA)

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, episodes_path, batch_id)
        advance_flags(spark, batch, batch_id, output)

    with state_on_disk(spark):
        _for_each_batch(tracked, fn, checkpoint, mode="update")
    return late_flags(spark, episodes_path, as_of)


def _is_late(now_us: Column) -> Column:
    late_us = F.col("entered_us") + F.col("target_s").cast("bigint") * 1_000_000
    return F.when(F.col("ended_us").isNotNull(), F.col("ended_us") > late_us).otherwise(late_us < now_us)


def advance_flags(spark: SparkSession, batch: DataFrame, batch_id: int, output: str) -> None:
    """Flag the episodes that are late by the newest event so far and were not flagged before.

    Only open episodes, those of orders in the kitchen, are carried from one micro-batch to the next. Settled ones
    were flagged, if late, when they ended.
    """
    keys = ["order_id", "status", "entered_us"]
    episodes = batch.where("status IS NOT NULL AND NOT settled").drop("settled")
    newest = batch.agg(F.max("entered_us")).collect()[0][0] or 0
    if batch_id == 0:
        rows = episodes.withColumn("flagged", F.lit(False))
    else:
        before = spark.read.parquet(f"{output}/open").where(F.col("batch") == batch_id - 1).drop("batch")
        newest = max(newest, spark.read.parquet(f"{output}/clock").where(
            F.col("batch") == batch_id - 1).collect()[0]["newest"])
        known = before.where("flagged").select(*keys, "flagged")
        rows = episodes.join(known, keys, "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))
        rows = rows.unionByName(before.join(batch.select("order_id").distinct(), "order_id", "left_anti"))
    rows = rows.withColumn("late", _is_late(F.lit(newest)))
    write_batch(rows.where("late AND NOT flagged").select(
        "order_id", "status", F.timestamp_micros("entered_us").alias("entered_at"),
        F.timestamp_micros(F.lit(newest)).alias("flagged_at")), f"{output}/flags", batch_id)
    write_batch(rows.where("ended_us IS NULL").withColumn("flagged", F.expr("flagged OR late")).drop("late"),
                f"{output}/open", batch_id)
    write_batch(spark.createDataFrame([(newest,)], "newest long"), f"{output}/clock", batch_id)


def late_flags(spark: SparkSession, episodes_path: str, as_of=None) -> DataFrame:
    """The late episodes of each order's newest version, judged at as_of."""
    eps = spark.read.parquet(episodes_path)
    newest = eps.groupBy(F.col("order_id").alias("_o")).agg(F.max("batch").alias("_b"))
    current = eps.join(newest, (eps["order_id"] == newest["_o"]) & (eps["batch"] == newest["_b"]), "left_semi")
    current = current.where(F.col("status").isNotNull()).dropDuplicates(["order_id", "status", "entered_us"])
    now = F.unix_micros(T.ts_literal(T.parse_instant(as_of)))
    late_us = F.col("entered_us") + F.col("target_s").cast("bigint") * 1_000_000
    return current.where(_is_late(now)).select(
        "order_id", "status", F.timestamp_micros("entered_us").alias("entered_at"),
        F.timestamp_micros(late_us).alias("late_since"))


# ---------------------------------------------------------------- notifications


def stream_notifications(spark: SparkSession, folder: str, as_of=None, batch_size: int = 20,
                         checkpoint: str | None = None, output: str | None = None,
                         max_files_per_trigger: int | None = None, channel: str = "whatsapp") -> DataFrame:
    """Feed the outbox from the event stream and run one outbox cycle per micro-batch.

    Status events and delivery reports are both read as streams. A micro-batch queues messages for its new placement,
    ready and cancellation events, unless the outbox holds one for the event already. Its delivery reports settle the
    claims that stand then, so each report counts once. Then stuck claims are recovered and a batch is claimed, at the
    time of the newest event (as_of when there is none). Only waiting and claimed messages are carried from one
    micro-batch to the next; finished ones are written once. Returns the whole outbox.
    """
    checkpoint, output = _folders(spark, "notifications", checkpoint, output)
    t = Tables(spark, folder)
    queue_path, finished_path = f"{output}/queue", f"{output}/finished"
    events = stream_table(spark, folder, "status_log", max_files_per_trigger)
    reports = stream_table(spark, folder, "delivery_results", max_files_per_trigger)
    both = events.select(F.lit(True).alias("is_event"), *events.columns).unionByName(
        reports.select(F.lit(False).alias("is_event"), "notification_id", "ok", "error", "created_at"),
        allowMissingColumns=True)
    queued_before = t.outbox.select(F.col("order_id").alias("_order"), F.col("created_at").alias("_queued"))
    delay = F.expr(f"INTERVAL {config.QUEUE_DELAY_SECONDS} SECONDS")
    its_message = (F.col("order_id") == F.col("_order")) & F.col("_queued").between(
        F.col("created_at"), F.col("created_at") + delay)

    def fn(batch: DataFrame, batch_id: int) -> None:
        logged = batch.where("is_event").select(*events.columns)
        fresh = _append_new_events(spark, logged, batch_id, f"{output}/seen", config.DEFAULT_TZ)
        write_batch(fresh.select("id", "created_at", "month"), f"{output}/seen", batch_id, ("month",))
        unqueued = fresh.join(queued_before, its_message, "left_anti")
        new_rows = O.build_notifications(unqueued, t.food_orders, t.patrons, channel).select(
            I.derived_id("message", F.col("event_id")).alias("id"), "order_id", "channel", "recipient", "body",
            "status", "attempts", F.lit(None).cast("string").alias("last_error"), "created_at",
            F.lit(None).cast("timestamp").alias("claimed_at"), F.lit(None).cast("timestamp").alias("sent_at"))
        if batch_id == 0:
            queue = t.outbox
        else:
            queue = spark.read.parquet(queue_path).where(F.col("batch") == batch_id - 1)
        clock = logged.agg(F.max("created_at")).collect()[0][0] or T.parse_instant(as_of)
        results = batch.where(~F.col("is_event")).select("notification_id", "ok", "error", "created_at")
        cycle = O.drain(queue.select(*O.OUTBOX_COLUMNS).unionByName(new_rows), results, t.request_keys, clock, batch_size)
        waiting = F.col("status").isin("PENDING", "SENDING")
        write_batch(cycle.outbox.where(~waiting), finished_path, batch_id)
        write_batch(cycle.outbox.where(waiting), queue_path, batch_id)

    _for_each_batch(both, fn, checkpoint)
    queue = spark.read.parquet(queue_path)
    newest = latest_batch(spark, queue_path)
    return spark.read.parquet(finished_path).select(*O.OUTBOX_COLUMNS).unionByName(
        queue.where(F.col("batch") == newest).select(*O.OUTBOX_COLUMNS))


__all__ = [
    "ingest_status_log", "stream_order_changes", "stream_order_state", "stream_order_intake", "stream_dashboard",
    "stream_late_orders", "stream_notifications", "current_status",
]
