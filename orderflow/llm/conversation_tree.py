"""The tree of conversation prefixes: turns that several conversations begin with are one path, stored and read once.

Each conversation has a digest for each of its prefixes. Most prefixes belong to one conversation only, so a count-min
sketch screens them: where it counts one, the prefix is certainly unshared, and it and all that follows are nodes as
they stand. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import saved, words_of

ROOT = bytes(16)
# The sketch has four rows of counters, each picked by four bytes of a digest. It grows with the number of prefixes up
# to this width (32 MB in all); beyond it, more prefixes are grouped that needn't be.
SKETCH_ROWS = 4
WIDEST = 1 << 23
SKETCH_PIECE = 1 << 20
SKETCH_TASKS = 32
# Ids of conversations that end at one node are joined in pieces of this range before they are hashed in order.
ID_RANGE = 1 << 14
MOST_COMMON = 1000

PREFIXES = "conv_id long, depth long, prefix binary, parent binary, words long, last boolean"


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``depth``, digest (``prefix``), that without its last turn (``parent``), the ``words`` of that
    turn and whether it is the conversation's ``last``, for each prefix of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id``s, which
    have no turns. Only digests of the turns are shuffled. A conversation's turns pass one task as a sorted stream.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"),
        F.size(words_of(text)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast("long").alias("turn"),
            F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("words")))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for conv, content, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words"))):
                if held is None or held[0] != conv:
                    if held is not None:
                        out.append((*held, True))
                    held = (conv, 0, ROOT, None, 0)
                if content is not None:
                    out.append((*held, False))
                    prefix = hashlib.sha256(held[2] + content).digest()[:16]
                    held = (conv, held[1] + 1, prefix, held[2], words)
            if out:
                yield packed(out)
        if held is not None:
            yield packed([(*held, True)])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                          [name.split()[0] for name in PREFIXES.split(", ")])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return ordered.select("conv_id", "content", "words").mapInArrow(chained, PREFIXES)


def _counters(digests: list[bytes], width: int) -> np.ndarray:
    """The counter that each digest has in each row of the sketch."""
    return (np.frombuffer(b"".join(digests), "<u4").reshape(-1, SKETCH_ROWS) & np.uint32(width - 1)).T


def count_min_sketch(digests: DataFrame, column: str, width: int) -> np.ndarray:
    """Counters for 16-byte digests, each 0, 1 or 2 (two and more). ``width`` is a power of two."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            if batch.num_rows:
                for row, places in zip(counts, _counters(batch.column(0).to_pylist(), width)):
                    found, n = np.unique(places, return_counts=True)
                    row[found] = np.minimum(row[found] + n, 2)
        flat = counts.reshape(-1)
        for start in range(0, len(flat), SKETCH_PIECE):
            if (piece := flat[start:start + SKETCH_PIECE]).any():
                yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int64()), "counts": [piece.tobytes()]})

    def summed(pieces: pa.Table) -> pa.Table:
        total = np.zeros(min(SKETCH_PIECE, SKETCH_ROWS * width), np.uint8)
        for piece in pieces.column("counts"):
            total = np.minimum(total + np.frombuffer(piece.as_py(), np.uint8), 2).astype(np.uint8)
        return pa.table({"start": pieces.column("start")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "start long, counts binary"
    pieces = (digests.select(column).coalesce(SKETCH_TASKS).mapInArrow(counted, schema)
              .groupBy("start").applyInArrow(summed, schema))
    sketch = np.zeros(SKETCH_ROWS * width, np.uint8)
    for row in pieces.toLocalIterator():
        sketch[row.start:row.start + len(row.counts)] = np.frombuffer(row.counts, np.uint8)
    return sketch.reshape(SKETCH_ROWS, width)


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``alone`` and ``parent_alone``: whether the sketch proves a prefix, or its parent, unshared."""
    width = min(WIDEST, max(1 << 10, 1 << (2 * prefixes.count()).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(count_min_sketch(prefixes, "prefix", width))

    @F.pandas_udf("boolean")
    def counted_once(digests: pd.Series) -> pd.Series:
        places = _counters([digest or ROOT for digest in digests], width)
        return pd.Series(np.min([row[own] for row, own in zip(sketch.value, places)], axis=0) < 2)

    return prefixes.select("*", ((F.col("depth") > 0) & counted_once("prefix")).alias("alone"),
                           ((F.col("depth") > 1) & counted_once("parent")).alias("parent_alone"))


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with the columns of their ``prefix`` in ``nodes``.

    A prefix may belong to all conversations. Those with over a thousandth of the rows are a thousand at most, so they
    are broadcast; no other one fills a task.
    """
    common = F.col("n_convs") * MOST_COMMON > (nodes.agg(F.sum("n_convs")).first()[0] or 0)
    few = F.broadcast(nodes.where(common))
    return rows.join(few, "prefix").unionByName(
        rows.join(few.select("prefix"), "prefix", "left_anti").join(nodes.where(~common), "prefix"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``prefix`` and ``ends_sha256``, the digest of the ids (``conv_id``) that end there: ascending, comma-joined.

    Ids meet in pieces; a node's pieces pass one task as a sorted stream, since its digest is one.
    """
    pieces = (ends.groupBy("prefix", F.expr(f"conv_id - pmod(conv_id, {ID_RANGE})").alias("start"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if own != prefix:
                    if digest:
                        done.append((prefix, digest.hexdigest()))
                    prefix, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield packed(done)
        if digest:
            yield packed([(prefix, digest.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"prefix": pa.array([r[0] for r in rows], pa.binary()),
                                           "ends_sha256": pa.array([r[1] for r in rows], pa.string())})

    ordered = pieces.repartition("prefix").sortWithinPartitions("prefix", "start").select("prefix", "ids")
    return ordered.mapInArrow(hashed, "prefix binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct prefix of the conversations, from the empty one (depth 0) down.

    ``conv_id`` is the smallest of the conversations that begin with it, so ``(conv_id, depth)`` names a node and leads
    to its turns; ``parent_conv_id`` names its parent (the root has none). ``n_convs`` conversations begin with it. It
    has ``n_children``, and ``n_leaves`` childless nodes in its subtree, itself included. ``saved_tokens`` are the words
    that needn't be read again in its subtree: for each node, those of its last text, for all conversations but one.
    ``ends_sha256`` is the digest of the ids of conversations that end there.

    ``conversations`` may name further ``conv_id``s, without turns. Turns go by ``turn``, nulls first, equal ones by
    content; repeated rows are repeated turns. A null role or text is empty. Turns without ``conv_id`` belong to no
    conversation and are left out. Without conversations there are no nodes.
    """
    rows = saved(_screened(saved(conversation_prefixes(turns, conversations), "prefixes")), "screened-prefixes")
    maybe_shared = rows.where("NOT alone")
    first_alone = rows.where("alone AND NOT parent_alone")

    groups = maybe_shared.groupBy("prefix").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first"),
                                                F.first("parent").alias("parent"))
    groups = saved(groups, "shared-prefixes")
    children = (groups.select("parent").union(first_alone.select("parent")).where("parent IS NOT NULL")
                .groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children")))
    nodes = saved(groups.select("prefix", "n_convs", "first").join(children, "prefix", "left")
                  .fillna(0, ["n_children"]), "shared-nodes")

    # Sums over subtrees without walking them: a node's figures count with its first conversation, and what a
    # conversation has from some depth on counts for the node there.
    columns = ["conv_id", "depth", "prefix", "words", "last", "alone"]
    placed = _with_nodes(maybe_shared.select(columns), nodes).select(*columns, "first", "n_convs", "n_children")
    placed = placed.unionByName(first_alone.select(*columns, F.col("conv_id").alias("first"), F.lit(1).alias("n_convs"),
                                                   (~F.col("last")).cast("long").alias("n_children")))
    own = F.col("first") == F.col("conv_id")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leaf = F.when(own & (F.col("alone") | (F.col("n_children") == 0)), 1).otherwise(0)
    saving = F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)
    placed = placed.select("*", F.lead("first").over(upwards).alias("parent_conv_id"),
                           F.max(leaf).over(below).alias("leaves"), F.sum(saving).over(below).alias("saved"))
    shared = (placed.where("NOT alone").groupBy("prefix")
              .agg(F.min("first").alias("conv_id"), F.min("depth").alias("depth"),
                   F.min(F.when(own, F.col("parent_conv_id"))).alias("parent_conv_id"),
                   F.min("n_convs").alias("n_convs"), F.min("n_children").alias("n_children"),
                   F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
              .join(_end_digests(maybe_shared.where("last").select("prefix", "conv_id")), "prefix", "left"))

    def alone(rows: DataFrame, parent: Column) -> DataFrame:
        ends = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256)
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
                           (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                           F.lit(0).cast("long").alias("saved_tokens"), ends.alias("ends_sha256"))

    first = alone(placed.where("alone"), F.col("parent_conv_id"))
    rest = alone(rows.where("alone AND parent_alone"), F.col("conv_id"))
    return (shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
            .select(first.columns).union(first).union(rest))
