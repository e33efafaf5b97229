"""Mixing sources to target weights: flatten the sources' token shares, then fill each source's budget in blocks.

A source's weight is its token share raised to an exponent between 0 (all sources alike) and 1 (as they are),
normalised. The exponent is found by bisection. A source whose budget exceeds its tokens is read more than once;
one whose budget is smaller is read in part, in a random order of blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.bpe import token_count, tokenizer_settings
from orderflow.llm.tables import nested, read_table, saved, text_of

TARGET_ENTROPY = 0.95
MOST_REPEATS = 4.0
BLOCK_DOCS = 4096
SEED = 7


def mixing_weights(tokens: list[int], budget: float, entropy: float = TARGET_ENTROPY,
                   most_repeats: float = MOST_REPEATS) -> np.ndarray:
    """The weight of each source, from its number of tokens.

    The exponent is the largest whose weights have at least ``entropy`` times the entropy of equal weights, raised
    as far as it takes for no source to be read over ``most_repeats`` times. Where no exponent can do that (the
    budget is over ``most_repeats`` times all tokens), shares stay as they are. Empty sources have weight 0.
    """
    amounts = np.asarray(tokens, float)
    filled = amounts > 0
    weights = np.zeros(len(amounts))
    if not filled.any():
        return weights
    logs = np.log(amounts[filled] / amounts.sum())

    def at(exponent: float) -> np.ndarray:
        raised = np.exp(exponent * (logs - logs.max()))
        return raised / raised.sum()

    def flat_enough(exponent: float) -> bool:
        w = at(exponent)
        return -(w * np.log(w)).sum() >= entropy * np.log(len(w)) - 1e-12

    def rare_enough(exponent: float) -> bool:
        return (budget * at(exponent) <= most_repeats * amounts[filled] * (1 + 1e-12)).all()

    def bisect(low: float, high: float, goes_up) -> float:
        """Where ``goes_up`` turns false between ``low`` and ``high``, to 50 halvings."""
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if goes_up(middle) else (low, middle)
        return (low + high) / 2

    exponent = 1.0 if flat_enough(1.0) else bisect(0.0, 1.0, flat_enough)
    if not rare_enough(exponent):
        exponent = bisect(exponent, 1.0, lambda x: not rare_enough(x)) if rare_enough(1.0) else 1.0
    weights[filled] = at(exponent)
    return weights


def _order(*parts: Column | str) -> Column:
    """A random but repeatable order."""
    return F.xxhash64(*parts, F.lit(SEED))


def mixed_documents(docs: DataFrame, tokens: Column | None = None, budget: float | None = None,
                    entropy: float = TARGET_ENTROPY, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mixture: a row for each time that a row of ``docs`` (``doc``) is read.

    ``epoch`` counts the readings of a source; sorting by ``epoch, block_order, doc_order`` gives the order of
    reading. ``tokens`` measures a row through ``doc.*`` (default: the BPE tokens of its text, so that sources
    in any language or script compare) and ``budget`` is the mixture's size in tokens (default: that of ``docs``). Each
    source gets its weight of the budget, to within one document. The last, partial epoch takes whole blocks of a few thousand documents in random order and cuts the
    last of them. Rows with a null source are a source of their own; rows without tokens come along in each full
    epoch; equal rows are taken or left together. An empty table gives an empty mixture. The driver sees one row
    per source.
    """
    measure = token_count(docs.sparkSession, text_of(), tokenizer_settings()) if tokens is None else tokens
    rows = nested(docs).select("doc", F.col("doc.source").alias("source"),
                               F.xxhash64("doc.doc_id", "doc.text").alias("key"))
    light = saved(rows.select("source", "key", measure.cast("long").alias("tokens")), "mixing-sizes")
    sources = light.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r.source is not None, r.source or ""))
    size = budget if budget is not None else float(sum(r.tokens or 0 for r in sources))
    weights = mixing_weights([r.tokens or 0 for r in sources], size, entropy, most_repeats)
    shares = []
    for row, weight in zip(sources, weights):
        epochs, rest = divmod(size * float(weight), row.tokens) if row.tokens else (1, 0.0)
        shares.append((row.source, float(weight), int(epochs), float(rest), -(-row.docs // BLOCK_DOCS)))
    plan = docs.sparkSession.createDataFrame(
        shares, "of string, weight double, epochs int, rest double, blocks long")

    def placed(table: DataFrame, plan: DataFrame) -> DataFrame:
        return table.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
            "block", F.pmod("key", "blocks"))

    # Where the partial epoch ends: first the block, from totals per block, then the document inside it.
    block_order, doc_order = _order("source", "block", "epochs"), _order("key", "epochs")
    inside = placed(light, plan).select("source", "rest", "tokens", block_order.alias("block_order"),
                                        doc_order.alias("doc_order"))
    before = Window.partitionBy("source").orderBy("block_order").rowsBetween(Window.unboundedPreceding, -1)
    ends = (inside.groupBy("source", "rest", "block_order").agg(F.sum("tokens").alias("size"))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where("before < rest AND before + size >= rest")
            .select(F.col("source").alias("of"), F.col("block_order").alias("end_block"), "before"))
    within = Window.partitionBy("source").orderBy("doc_order").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (inside.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("block_order") == F.col("end_block")))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .where("before < rest").groupBy("source", "end_block").agg(F.max("doc_order").alias("end_doc"))
            .withColumnRenamed("source", "cut"))
    plan = plan.join(cuts, F.col("of").eqNullSafe(F.col("cut")), "left").drop("cut")
    last = F.expr("end_block IS NOT NULL") & (
        (block_order < F.col("end_block")) | ((block_order == F.col("end_block")) & (doc_order <= F.col("end_doc"))))
    times = F.col("epochs") + F.when(last, 1).otherwise(0)
    read = placed(rows, saved(plan, "mixing-plan")).withColumn("times", times).where("times > 0")
    return read.select("doc", "weight", "block", "key", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
                       .alias("epoch")).select(
        "doc", "weight", "epoch", _order("doc.source", "block", "epoch").alias("block_order"),
        _order("key", "epoch").alias("doc_order"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by source: which to read, how often and in which order."""
    mixed = mixed_documents(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "doc.source", "weight", "epoch", "block_order", "doc_order")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture reads it."""
    return mixed_documents(docs).select("doc.*")
