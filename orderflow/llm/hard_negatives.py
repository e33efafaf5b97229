"""Hard negatives: vectors of another label that are nearly as close to an anchor as one of its own label.

Every vector is turned by one random rotation and kept as a bit per dimension (its sign), with its length and its
alignment, the inner product with its own code. From these follows an interval that certainly holds the inner
product with an anchor: the part along the code comes from counting bits, and by the Cauchy-Schwarz inequality the
rest is at most what the code leaves of both vectors. Only vectors whose interval reaches the wanted scores are scored
exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import saved

SCALE = 256
# Larger components would not leave room for inner products in 64 bits.
LARGEST = 1 << 16
POSITIVES = 5
NEGATIVES = 3
# A negative's score is at least and at most so many per cent of the positive's.
PERCENT = (50, 95)
SEED = 23
# An anchor's rotated components are rounded to so many bits, so that counting bits gives their sums.
LEVELS = 4
# Vectors and anchors meet in blocks of about these sizes, and are compared in smaller ones.
ROWS_TOGETHER, ANCHORS_TOGETHER = 1 << 15, 1 << 13
ROW_STEP, ANCHOR_STEP = 4096, 256
# Beyond this share of pairs left, scoring all of a block is cheaper than picking them.
DENSE = 0.02

CODED = "vec_id long, label long, length int, vector binary, code binary, alignment double"
FOUND = "anchor_id long, of long, vec_id long, score long"


@cache
def _rotation(length: int) -> np.ndarray:
    """Orthonormal directions for vectors of a length, in as many dimensions as whole 64-bit words hold."""
    bits = max(64, -(-length // 64) * 64)
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, length)))[0].T


def coded_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, the ``vector`` in whole numbers, its one-bit ``code`` and ``alignment``.

    A component x becomes floor(256 x). Left out are rows with a null ``vec_id``, ``label`` or vector, or with a
    component that is null, not finite or at least 65,536 in size.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            starts = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False)
            lengths = np.diff(starts)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                vectors = np.floor(values[starts[own][:, None] + np.arange(length)].astype(float) * SCALE)
                turned = vectors @ _rotation(int(length))
                codes = np.packbits(turned > 0, axis=1, bitorder="little")
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(own)), batch.column("label").take(pa.array(own)),
                     pa.array(np.full(len(own), length, np.int32)),
                     pa.array([v.tobytes() for v in vectors.astype("<i4")], pa.binary()),
                     pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]))],
                    ["vec_id", "label", "length", "vector", "code", "alignment"])

    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                            & whole)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(coded, CODED)


def _one_each(table: pa.Table) -> pa.Table:
    """The rows by ``vec_id``; of several with the same one, the first by label and vector."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (ids[order][1:] == ids[order][:-1]).any():
        keys = list(zip(ids.tolist(), table.column("label").to_pylist(), table.column("vector").to_pylist()))
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
    return table.take(pa.array(order))


class _Vectors:
    """The columns of coded vectors as arrays."""

    def __init__(self, table: pa.Table):
        n = len(table)
        self.ids = table.column("vec_id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.exact = np.frombuffer(b"".join(table.column("vector").to_pylist()), "<i4").reshape(n, -1).astype(float)
        self.codes = np.frombuffer(b"".join(table.column("code").to_pylist()), "<u8").reshape(n, -1)
        self.alignment = table.column("alignment").to_numpy()
        self.square = np.einsum("ij,ij->i", self.exact, self.exact)
        self.rest = np.sqrt(np.maximum(0, self.square - self.alignment ** 2))
        self.ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)


class _Anchors:
    """Anchors as bit planes: their rotated components, rounded to a few bits, one bit of all of them together."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ _rotation(vectors.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2 ** LEVELS - 1), 1e-9)
        rounded = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [np.packbits(rounded >> bit & 1, axis=1, bitorder="little").view("<u8") for bit in range(LEVELS)]
        self.total = rounded.sum(axis=1, dtype=np.int64)
        off = turned - self.low[:, None] - rounded * self.step[:, None]
        self.rounding = np.sqrt((off ** 2).sum(axis=1))
        self.square = (turned ** 2).sum(axis=1)
        self.bits = turned.shape[1]


def score_intervals(anchors: _Anchors, rows: _Vectors, part: slice) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each anchor (row) may have with each vector of ``part`` (column)."""
    shared = np.zeros((len(anchors.low), len(rows.ids[part])), np.float32)
    for bit, plane in enumerate(anchors.planes):
        for word in range(plane.shape[1]):
            shared += np.bitwise_count(plane[:, word, None] & rows.codes[None, part, word]) * np.float32(1 << bit)
    # The inner product of the anchor with the vector's code, whose components are 1 or -1, brought to length 1.
    step, low = anchors.step[:, None], anchors.low[:, None]
    along = (2 * (step * shared + low * rows.ones[part]) - low * anchors.bits - step * anchors.total[:, None]
             ) / np.sqrt(anchors.bits)
    rounding = anchors.rounding[:, None]
    across = np.sqrt(np.maximum(0, anchors.square[:, None] - np.maximum(0, np.abs(along) - rounding) ** 2))
    middle = along * rows.alignment[part]
    # The last term covers what floating-point numbers lose.
    reach = rows.rest[part] * across + rounding * rows.alignment[part] + 1e-6 * (
        1 + np.sqrt(anchors.square)[:, None] * np.sqrt(rows.square[part]))
    return middle - reach, middle + reach


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of each group's first ``most`` rows: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, group))
    place = np.arange(len(order))
    starts = np.append(True, group[order][1:] != group[order][:-1])[:len(order)]
    return order[place - np.maximum.accumulate(np.where(starts, place, 0)) < most]


def best_in_bands(anchors: _Vectors, rows: _Vectors, low: np.ndarray, high: np.ndarray, same_label: bool,
                  most: int) -> tuple[np.ndarray, ...]:
    """For each anchor and each of its bands of scores (columns of ``low``, ``high``), the best ``most`` vectors.

    Vectors have the anchor's label or, without ``same_label``, another. Returns arrays of anchors' places, bands,
    vectors' places and scores.
    """
    bands, found = low.shape[1], []
    for first in range(0, len(anchors.ids), ANCHOR_STEP):
        own = slice(first, first + ANCHOR_STEP)
        coded, floor, top = _Anchors(anchors.exact[own]), low[own].copy(), high[own]
        kept = [np.zeros(0, np.int64)] * 3
        for start in range(0, len(rows.ids), ROW_STEP):
            part = slice(start, start + ROW_STEP)
            least, greatest = score_intervals(coded, rows, part)
            wanted = (anchors.labels[own, None] == rows.labels[None, part]) == same_label
            wanted &= (greatest >= floor.min(axis=1)[:, None]) & (least <= top.max(axis=1)[:, None])
            a, r = np.nonzero(wanted)
            left, right = anchors.exact[own], rows.exact[part]
            if anchors.square[own].max() * rows.square[part].max(initial=0) >= 2.0 ** 104:
                left, right = left.astype(np.int64), right.astype(np.int64)
            if len(a) > DENSE * wanted.size:
                score = (left @ right.T)[a, r].astype(np.int64)
            else:
                score = np.einsum("ij,ij->i", left[a], right[r]).astype(np.int64)
            for band in range(bands):
                fits = (score >= floor[a, band]) & (score <= top[a, band]) & (anchors.ids[own][a] != rows.ids[part][r])
                kept = [np.append(old, new) for old, new in zip(
                    kept, (a[fits] * bands + band, start + r[fits], score[fits]))]
            best = _best(kept[0], kept[2], rows.ids[kept[1]], most)
            kept = [column[best] for column in kept]
            # Groups come in order; one that is full has a new lowest score to beat.
            last = np.flatnonzero(np.bincount(kept[0], minlength=floor.size) == most)
            ends = np.searchsorted(kept[0], last, side="right") - 1
            floor.reshape(-1)[last] = kept[2][ends]
        found.append((first + kept[0] // bands, kept[0] % bands, kept[1], kept[2]))
    return tuple(map(np.concatenate, zip(*found)))


def _searched(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], same_label: bool, most: int) -> DataFrame:
    """The best vectors in each block of ``rows`` for each anchor and band (``bands``: of, low, high)."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = [name.split()[0] for name in FOUND.split(", ")]
        if not len(anchors) or not len(rows):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        anchors, rows = _one_each(anchors), _one_each(rows)
        lists = anchors.column("bands").to_pylist()
        width = max(map(len, lists))
        # Missing bands are empty.
        of, low, high = np.zeros((3, len(lists), width), np.int64)
        low += 1
        for place, bands in enumerate(lists):
            for band, own in enumerate(bands):
                of[place, band], low[place, band], high[place, band] = own["of"], own["low"], own["high"]
        known, vectors = _Vectors(anchors), _Vectors(rows)
        a, band, r, score = best_in_bands(known, vectors, low, high, same_label, most)
        return pa.table(dict(zip(names, (known.ids[a], of[a, band], vectors.ids[r], score))))

    parts, slabs = blocks
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"))
    # New names for Spark, which otherwise takes the anchors' columns for those of the rows they come from.
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns],
                             F.pmod(F.xxhash64("vec_id"), F.lit(slabs)).cast("int").alias("slab"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    keys = ("length", "part", "slab")
    found = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = PERCENT) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels.

    ``embeddings`` has ``vec_id``, ``embedding`` (numbers) and a whole-number ``label``; ``anchors`` tells which rows
    are anchors. Scores are inner products of the vectors in whole numbers; higher ones come first, equal ones by
    ``vec_id``. A negative's score lies between the two ``percent`` of the positive's, both included. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Vectors only meet others of their length. See ``coded_vectors`` for rows that take no part. Repeated rows count
    once, and of different rows with one ``vec_id`` the first by label and vector. An empty table gives an empty
    result. Anchors meet all rows, in blocks: the work grows with the product of their numbers.
    """
    rows = saved(coded_vectors(embeddings), "coded-vectors")
    known = rows.where(anchors)
    n_rows, n_anchors = rows.agg(F.count("*"), F.count(F.when(anchors, 1))).first()
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // 1024))
    blocks = max(1, spread, -(-n_rows // ROWS_TOGETHER)), max(1, -(-n_anchors // ANCHORS_TOGETHER))

    any_score = F.struct(F.lit(0).cast("long").alias("of"), F.lit(-2 ** 63).cast("long").alias("low"),
                         F.lit(2 ** 63 - 1).cast("long").alias("high"))
    nearest = saved(_searched(rows, known.select("*", F.array(any_score).alias("bands")), blocks, True, positives)
                    .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                    "nearest-of-label")
    # The rounded shares of a score, worked out so that no product exceeds 64 bits.
    hundreds, rest = F.expr("positive_score div 100"), F.expr("positive_score % 100")
    band = F.struct(F.col("positive_id").alias("of"),
                    (hundreds * percent[0] + F.ceil(rest * percent[0] / 100)).cast("long").alias("low"),
                    (hundreds * percent[1] + F.floor(rest * percent[1] / 100)).cast("long").alias("high"))
    bands = nearest.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(band).alias("bands"))
    found = _searched(rows, known.join(bands, "vec_id"), blocks, False, negatives)
    return found.withColumnRenamed("of", "positive_id").join(nearest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
