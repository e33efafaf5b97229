"""Document fingerprints by SimHash over weighted words, and the search for close ones in permuted block tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import read_table, saved, text_of, words_of

# A vote sum holds two counters of 32 bits: bit k of the hash votes in the lower one, bit k + 32 in the upper one.
COUNTER = 32
TWO_COUNTERS = (1 << COUNTER) | 1
MAX_WEIGHT = 8
RADIUS = 3
NO_ID = -(1 << 63)


def weighted_fingerprints(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """The columns ``keys`` and ``fingerprint`` (64 bits, signed) of each row's array ``words``.

    Every word votes on each bit by its own 64-bit hash, for 1 where it is set and against it elsewhere, with a
    weight of its length (8 at most), since long words tell more of the topic. A bit is 1 if the votes for it win.
    Rows without words have fingerprint 0. ``keys`` must tell the rows apart; rows with equal keys count as one.
    """
    words = rows.select(*keys, F.explode_outer(words).alias("word"))
    voted = words.select(*keys, F.xxhash64(F.col("word")).alias("h"),
                         F.coalesce(F.least(F.length("word"), F.lit(MAX_WEIGHT)), F.lit(0)).cast("long").alias("w"))
    sums = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(TWO_COUNTERS)) * F.col("w")).alias(f"v{k}")
            for k in range(COUNTER)]
    votes = voted.groupBy(*keys).agg(F.sum("w").alias("total"), *sums)
    won = [2 * F.col(f"v{k}").bitwiseAND(F.lit((1 << COUNTER) - 1)) > F.col("total") for k in range(COUNTER)]
    won += [2 * F.shiftrightunsigned(f"v{k}", COUNTER) > F.col("total") for k in range(COUNTER)]
    bits = F.array(*[F.when(bit, F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
                     for i, bit in enumerate(won)])
    joined = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return votes.select(*keys, joined.alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def _block_masks(radius: int) -> list[int]:
    """Masks of two of ``radius + 2`` blocks of bits: ``radius`` differing bits leave one such pair of blocks alike."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``n_close``: how many rows of ``prints`` lie within ``radius`` bits of each query's.

    Both tables have a column ``fingerprint``. Each distinct value stands in one table per pair of blocks, keyed by
    these blocks' bits, so that a query meets only fingerprints that share a key with it, and finds all within the
    radius. A pair found in several tables counts in the first. Queries without a close row are left out.
    """
    masks = _block_masks(radius)

    def tables(values: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("blocks"))
                for i, m in enumerate(masks)]
        return values.select("*", F.inline(F.array(*keys)))

    known = tables(prints.groupBy("fingerprint").agg(F.count("*").alias("rows")))
    asked = tables(queries.select("fingerprint").distinct()).withColumnRenamed("fingerprint", "asked")
    differing = F.col("asked").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    found = asked.join(known, ["place", "blocks"]).where(
        (F.bit_count(differing) <= radius) & (first == F.col("place")))
    return found.groupBy(F.col("asked").alias("fingerprint")).agg(F.sum("rows").alias("n_close"))


def following_ids(texts: DataFrame) -> DataFrame:
    """Each distinct ``id`` with ``next_id``, the next lower one (after the last, the highest), and ``n_chars``.

    ``n_chars`` is the longest text length of the id's rows. Ids are dealt out by range, so no task ranks them all.
    """
    ids = texts.groupBy("id").agg(F.max(F.length("text")).alias("n_chars"))
    ids = saved(ids.repartitionByRange(F.desc("id")).withColumn("part", F.spark_partition_id()), "ordered-ids")
    # One row per partition.
    parts = Window.orderBy("part")
    whole = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = ids.groupBy("part").agg(F.max("id").alias("head")).select(
        "part", F.coalesce(F.lead("head").over(parts), F.first("head").over(whole)).alias("beyond"))
    inside = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return ids.withColumn("inside", inside).join(heads, "part").select(
        "id", F.coalesce("inside", "beyond").alias("next_id"), "n_chars")


def with_edited_text(docs: DataFrame) -> DataFrame:
    """``id``, ``text``, ``next_id`` and ``edited``: the text with its last third taken from the next document.

    The last ``floor(n / 3)`` of the text's n code points give way to the first as many of the document with the
    next lower id, or all if it is shorter. Of rows that repeat an id, the least beginning is taken. Null texts are
    read as empty, and a null doc_id has the id ``NO_ID``, which comes last.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_of("text").alias("text"))
    order = following_ids(texts).withColumnRenamed("id", "of")
    # Both joins take the texts dealt out by id, so these are shuffled once.
    begins = (texts.join(order, F.col("id") == F.col("next_id"))
              .select("of", "next_id", F.expr("left(text, n_chars div 3)").alias("begin"))
              .groupBy("of").agg(F.min("begin").alias("begin"), F.min("next_id").alias("next_id")))
    return texts.join(begins, F.col("id") == F.col("of")).select(
        "id", "text", "next_id",
        F.expr("concat(left(text, length(text) - length(text) div 3), left(begin, length(text) div 3))")
        .alias("edited"))


def fingerprint_documents(spark: SparkSession, folder: str, asked_every: int = 100) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how well they tell the two and others apart.

    ``near_edited`` and ``near_next`` are the likeness to the fingerprint of the edited text and of the next
    document. ``n_close`` counts the other documents within three bits, for documents whose id is divisible by
    ``asked_every``; it is null elsewhere. Every row of the table gives one row; equal texts have equal
    fingerprints, and texts without words have fingerprint 0.
    """
    texts = with_edited_text(read_table(spark, folder, "documents")).select(
        F.monotonically_increasing_id().alias("row"), "id", "next_id", F.length("text").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array(words_of(F.lower("text")), words_of(F.lower("edited"))).alias("versions"))
    kept = ["id", "next_id", "n_chars", "edited_sha256"]
    texts = texts.select("row", *kept, F.posexplode("versions").alias("version", "words"))
    prints = weighted_fingerprints(texts, ["row", *kept, "version"], "words")
    both = saved(prints.groupBy("row", *kept).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited")), "fingerprints")
    asked = (F.col("id") % asked_every == 0) & (F.col("id") != NO_ID)
    close = close_fingerprints(both.where(asked), both)
    following = both.groupBy(F.col("id").alias("next_id")).agg(F.min("fingerprint").alias("next"))
    out = both.join(following, "next_id").join(close, "fingerprint", "left")
    digits = {c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("fingerprint", "edited")}
    return out.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                      digits["fingerprint"].alias("fingerprint"), digits["edited"].alias("edited_fingerprint"),
                      likeness("fingerprint", "edited").alias("near_edited"),
                      likeness("fingerprint", "next").alias("near_next"),
                      F.when(asked, F.col("n_close") - 1).alias("n_close"))
