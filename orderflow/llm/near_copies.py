"""Near copies by SimHash: fingerprints of word shingles that differ in a few bits belong together.

Two 64-bit fingerprints with at most two differing bits agree in at least six of their eight bytes. So fingerprints
are posted under combinations of positional bytes that such a pair must share, the bytes a pair has in common are
counted, and pairs that reach the guaranteed count are verified bit by bit. A long posting (thousands of slightly
edited copies of one text) is never turned into pairs: its members are linked through the values within one bit
of them, which finds the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.tables import read_table, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Postings with more members than this are linked through neighbouring values instead of pairs.
LONG_POSTING = 32
BLOCK_BYTES = 1 << 20
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SPACES = b" \t\n\r\x0b\f"


def _word_blocks(text: str) -> Iterator[list[bytes]]:
    """The lower-case words of a text, about a megabyte at a time."""
    data = text.encode().translate(UPPER_TO_LOWER)
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[start:end].split()
        start = end


def simhash(text: str, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: bit i is 1 if over half of its shingles' hashes have it set.

    Shingles are ``size`` successive words, repeats included; a text of fewer words is one shingle, and one without
    words has fingerprint 0.
    """
    votes, total, carried = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(text):
        words = carried + block
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), HASH_SEED)
                  for i in range(len(words) - size + 1)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        carried = words[-(size - 1):] if size > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED) if carried else 0
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, *more: Column) -> DataFrame:
    """``doc_id``, the ``fingerprint`` of its text as a signed 64-bit number, and ``more``.

    A null text is read as empty.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", size) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"), *more)


def _postings(values: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under every set of positional bytes that might be all it shares with a near one.

    The eight bytes form ``2 * max_bits`` blocks, of which ``max_bits`` differing bits leave at least half alike.
    """
    blocks = np.array_split(np.arange(8), 2 * max_bits)
    masks = [sum(0xFF << 8 * int(byte) for block in chosen for byte in block)
             for chosen in combinations(blocks, max_bits)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)])
    return values.select("fingerprint", F.inline(keys))


def _near_values(max_bits: int) -> F.Column:
    """Values that two fingerprints have in common exactly when they differ in at most ``max_bits`` (1 or 2) bits.

    For two bits: the fingerprint and all that differ from it in one bit. For one: it with one bit cleared, and
    which.
    """
    bits = [int(b) for b in (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)]
    own = F.col("fingerprint")
    if max_bits == 2:
        return F.array(*[F.struct(F.lit(0).alias("bit"), v.alias("value"))
                         for v in [own, *[own.bitwiseXOR(F.lit(b)) for b in bits]]])
    return F.array(*[F.struct(F.lit(i).alias("bit"), own.bitwiseAND(F.lit(~b)).alias("value"))
                     for i, b in enumerate(bits)])


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` (1 or 2) differing bits.

    Chains of links join exactly the fingerprints that chains of near pairs join; inside a long posting not every
    near pair gets a link of its own.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    postings = _postings(values, max_bits)
    sizes = postings.groupBy("place", "bytes").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(postings.join(sizes, ["place", "bytes"]), "postings")
    pairs = (shared.where(F.col("members") <= LONG_POSTING).groupBy("place", "bytes")
             .agg(F.collect_list("fingerprint").alias("m"))
             .select(F.explode(F.expr("flatten(transform(m, (a, i) -> "
                                      "transform(slice(m, i + 2, size(m)), b -> struct(a AS a, b AS b))))"))
                     .alias("pair")).select("pair.*"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    alike = sum(F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0, 1).otherwise(0)
                for i in range(8))
    verified = pairs.where((alike >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
    # At most 65 fingerprints share a value, so these lists are short.
    near = (shared.where(F.col("members") > LONG_POSTING).select("fingerprint").distinct()
            .select("fingerprint", F.inline(_near_values(max_bits)))
            .groupBy("bit", "value").agg(F.collect_list("fingerprint").alias("m")).where(F.size("m") > 1)
            .select(F.explode("m").alias("a"), F.array_min("m").alias("b")))
    return verified.union(near).where("a <> b")


def _group_firsts(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """For each distinct ``fingerprint``, the ``first`` of its group of near copies: the smallest ``order``."""
    values = prints.groupBy("fingerprint").agg(F.min(order).alias("own_first"))
    groups = connected_components(fingerprint_links(values, max_bits)).select(
        F.col("node").alias("fingerprint"), "component")
    values = values.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = values.groupBy("component").agg(F.min("own_first").alias("first"))
    return values.join(firsts, "component").select("fingerprint", "first")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at most ``max_bits`` bits,
    the document's own included. Equal fingerprints are one node, so any number of exact copies costs one row in
    the search. Texts that are null, empty or blank have fingerprint 0 and form a group like any other. A null
    doc_id gets a group like other rows but never names one, unless all of the group are null. Repeated rows are
    all returned; an empty table gives an empty result.
    """
    prints = saved(with_fingerprint(docs, size), "fingerprints")
    named = _group_firsts(prints, F.col("doc_id"), max_bits)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the group of near copies it belongs to."""
    groups = near_copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def keep_one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the smallest id stays.

    Documents without id come after all others. A document is an id and a text: rows that share only their id are
    judged each by its own text, and rows that repeat both come out once.
    """
    prints = saved(with_fingerprint(docs, size, F.xxhash64("text").alias("text_key")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    extra = (prints.join(_group_firsts(prints, order, max_bits), "fingerprint").where(~order.eqNullSafe(F.col("first")))
             .select(F.col("doc_id").alias("extra_id"), F.col("text_key").alias("extra_key")).distinct())
    left = docs.join(extra, F.col("doc_id").eqNullSafe(F.col("extra_id"))
                     & (F.xxhash64("text") == F.col("extra_key")), "left_anti")
    repeated = left.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])
