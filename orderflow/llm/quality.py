"""Rule-based text quality: a ledger of failure bits, policies over it, and what each rule costs.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed rule;
policies are sets of rules, so judging the corpus by another policy, or finding out what a rule removes on its
own, reads the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import nested, read_table, saved, text_of, words_of

WINDOW = 8

# Each rule's failure condition over the measurements; a rule's bit is its place in this list, so add new rules
# at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 25 * n_words)",
}

# Policies by version; published versions stay as they are.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str, failed: str = "failed") -> Column:
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy))) != 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the row itself (``doc``), its measurements and ``failed``, a bit per failed rule.

    Measurements: ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words
    inside 8-word windows that the text holds twice or more. Windows are compared by 64-bit hash within one text.
    A null or blank text has no words, fails ``few_words`` and measures 0 elsewhere. Repeated rows are judged
    alike and all returned; an empty table gives an empty ledger.
    """
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = nested(docs).select("doc", words_of(text).alias("words"), lines.alias("lines"),
                                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    steps = steps.select("doc", "n_symbols", F.size("words").cast("long").alias("n_words"),
                         F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                         F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    measured = ["doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    following = ", ".join(f"hashes[i + {k}]" for k in range(1, WINDOW))
    steps = steps.select(*measured, F.expr(
        f"CASE WHEN n_words > {WINDOW} THEN transform(slice(hashes, 1, size(hashes) - {WINDOW - 1}), "
        f"(h, i) -> xxhash64(h, {following})) END").alias("windows"))
    # Only texts with a repeated window go on: equal windows become neighbours when sorted.
    steps = steps.select(*measured, F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) "
        "THEN sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) END").alias("sorted"))
    steps = steps.select(*measured, F.expr(
        "sort_array(transform(filter(sorted, (w, k) -> coalesce(w.h = get(sorted, k - 1).h, false) "
        "OR coalesce(w.h = get(sorted, k + 1).h, false)), w -> w.i))").alias("starts"))
    covered = F.expr(
        f"aggregate(starts, struct(0L AS upto, 0L AS total), (a, s) -> struct(s + {WINDOW}L AS upto, "
        f"a.total + {WINDOW}L - greatest(0L, a.upto - s) AS total), a -> a.total)")
    steps = steps.select(*measured, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return steps.withColumn("failed", failed.cast("long"))


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it removes.

    Equal failure bits are counted first, so the rules meet a table of at most 2^rules rows. Returns ``rule``,
    ``n_failed``, ``n_only_this`` (documents that would stay without the rule) for every rule of the policy.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    names = list(RULES)
    figures = []
    for rule in POLICIES[policy]:
        bit = 1 << names.index(rule)
        figures += [F.sum(F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("n"))).alias(f"{rule}_failed"),
                    F.sum(F.when(F.col("failed") == bit, F.col("n"))).alias(f"{rule}_only")]
    rows = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(f"{r}_failed"), F.lit(0)).alias("n_failed"),
                     F.coalesce(F.col(f"{r}_only"), F.lit(0)).alias("n_only_this")) for r in POLICIES[policy]]
    return counts.agg(*figures).select(F.inline(F.array(*rows)))


def stored_ledger(docs: DataFrame) -> DataFrame:
    """The ledger without the texts, by ``doc_id``, written once. Policies and ablations then read only this table."""
    ledger = quality_ledger(docs.select("doc_id", "text"))
    return saved(ledger.select("doc.doc_id", *[c for c in ledger.columns if c != "doc"]), "quality-ledger")


def judged(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger's rows with the base rules' and the policy's verdict.

    ``only_rule`` names the rule without which a document would pass the policy, if there is one.
    """
    of_policy = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    names = F.create_map(*[F.lit(x) for bit, rule in enumerate(RULES) for x in (1 << bit, rule)])
    return ledger.select("*", fails("base").alias("base_failed"), (~fails("base") & ~fails(policy)).alias("kept"),
                         F.when(F.bit_count(of_policy) == 1, names[of_policy.cast("int")]).alias("only_rule"))


def judge_documents(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Quality measurements and verdict for every document."""
    return judged(stored_ledger(read_table(spark, folder, "documents")), policy).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed", "n_lines", "only_rule")


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the policy, unchanged."""
    ledger = quality_ledger(docs)
    # A plain filter would be moved below the measurements and carry all their expressions along, many times over.
    return ledger.select(F.explode(F.when(~fails("base") & ~fails(policy), F.array("doc"))).alias("doc")).select("doc.*")
