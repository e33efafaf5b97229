"""Finding secrets in texts: rules are regular expressions, and a trigram index tells which texts to try them on.

From each rule's expression follows what every match must contain, as a Boolean query over trigrams. The index
holds, for each trigram that some rule asks for, the texts that have it; intersecting its postings leaves the few
texts worth a search. Rules whose matches need no certain trigram are tried on every text.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import nested, read_table, text_of


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` (0: all of it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
# Line breaks may be spelt out as \n. Header lines ("DEK-Info: ...") end with their line, or where the key or its end
# mark follows on the same line.
KEY_HEADERS = (r"(?:(?:\s|\\[nr])*+[A-Za-z][A-Za-z0-9-]*+:(?!//)(?:(?!-----|[A-Za-z0-9+/=]{40})[^\r\n\\])*+"
               r"(?:[\r\n]|\\[nr]|(?=-----|[A-Za-z0-9+/=]{40})))*+")
# What is left of a key without end mark: long runs of base 64, and lines of nothing else.
KEY_LINES = (r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=\\]{40,}+"
             r"|(?:[ \t]*+[\r\n]\s*+|\\[nr])[A-Za-z0-9+/=\\]++(?=[ \t]*+(?:[\r\n\"'<]|$)))")
MORE_RULES = (
    # With the key itself, to its end mark or as far as it goes.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        rf"(?:{KEY_HEADERS}[A-Za-z0-9+/=\\\s]*+-----END [A-Z ]*PRIVATE KEY-----"
                        rf"|{KEY_HEADERS}{KEY_LINES}++)?"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
MASK = "[secret]"
MOST_STRINGS = 16
# Running totals over an array are taken in blocks of so many elements, and from block to block.
BLOCK = 128


def _strings(item) -> set[str] | None:
    """All lower-case strings that a part of an expression can match, or None if they are many or unlimited."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        options = [_sequence(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        once = _sequence(value[2])
        return None if once is None else once | {""}
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        own = _strings(item)
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What every match of a regular expression contains, in lower case: all clauses; of a clause, one alternative.

    An alternative is a set of trigrams. The list is empty if nothing can be said.
    """
    clauses: list[list[set[str]]] = []

    def close(run: set[str]) -> None:
        options = [{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(run)]
        if options and all(options):
            clauses.append(options)

    def walk(items) -> None:
        run = {""}
        for item in items:
            own = _strings(item)
            if own is not None and len(run) * len(own) <= MOST_STRINGS:
                run = {a + b for a in run for b in own}
                continue
            close(run)
            run = own if own is not None else {""}
            kind, value = item
            if own is None and kind is op.SUBPATTERN:
                walk(value[3])
        close(run)

    walk(regex_parser.parse(pattern))
    return clauses


def candidate_texts(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id`` and ``kinds``: for each text (columns ``id``, ``text``), the indexed rules that may match it.

    Texts without any are left out, and so are rules without mandatory trigrams.
    """
    asked = [(rule.kind, c, a, trigram, len(alternative)) for rule in rules
             for c, clause in enumerate(trigram_query(rule.pattern)) for a, alternative in enumerate(clause)
             for trigram in sorted(alternative)]
    clauses = {rule.kind: len(trigram_query(rule.pattern)) for rule in rules}
    trigrams = sorted({row[3] for row in asked})
    spark = texts.sparkSession
    # As many rows as the rules have trigrams.
    queries = spark.createDataFrame(asked, "kind string, clause int, alternative int, trigram string, size int")
    low = texts.select("id", F.lower("text").alias("low"))
    postings = low.select("id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    # One shuffle by text serves all steps of the intersection.
    met = (postings.distinct().repartition("id").join(F.broadcast(queries), "trigram")
           .groupBy("id", "kind", "clause", "alternative", "size").agg(F.count("*").alias("n")).where("n = size")
           .groupBy("id", "kind").agg(F.count_distinct("clause").alias("met")))
    needed = F.create_map(*[F.lit(x) for kind, n in clauses.items() for x in (kind, n)])
    return met.where(F.col("met") == needed[F.col("kind")]).groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: str, rule: Rule) -> Column:
    """Start, end (exclusive; code points), kind and text of a rule's leftmost non-overlapping matches.

    The text between matches comes from splitting at them, so starts are running totals of lengths.
    """
    if rule.group == 0 and re.fullmatch(r"(?s).*\]\+", rule.pattern) and len(rule.pattern) < 20:
        # A match runs on as far as it can, so asking for its length at once finds the same ones.
        fixed = len(re.match(r"[A-Za-z]*", rule.pattern)[0])
        rule = rule._replace(pattern=f"{rule.pattern[:-1]}{{{rule.least - fixed},}}")
    pattern = F.lit(rule.pattern)
    matches = F.struct(F.split(text, rule.pattern, -1).alias("gaps"),
                       F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                       F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    return F.when(F.col(text).rlike(rule.pattern), matches)


def _placed(found: str, rule: Rule) -> Column:
    """The spans of ``found`` (see ``_spans``), with running totals taken over blocks of matches."""
    return F.expr(f"""
        transform(filter(transform({found}.all, (m, i) -> struct(
            {found}.blocks[i div {BLOCK}] + aggregate(slice({found}.steps, i div {BLOCK} * {BLOCK} + 1, i % {BLOCK}),
                0, (a, b) -> a + b) + length({found}.gaps[i]) AS start, m AS m, {found}.value[i] AS value)),
            s -> length(s.value) >= {rule.least}),
        s -> struct(s.start AS start, s.start + length(s.m) AS end, s.value AS value))""")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Each row of ``docs`` (``doc``) with ``spans``: every secret's ``start``, ``end``, ``rank``, ``kind``, ``value``.

    Spans count code points, the end exclusive, and come by start, then in the order of ``rules``. Per rule they are
    the leftmost non-overlapping matches, without those that are too short. Null texts are read as empty and have no
    spans; repeated rows, repeated and null ids are searched like others; an empty table gives an empty result.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    rows = nested(docs).select("doc", text_of().alias("text"))
    candidates = candidate_texts(rows.select(F.col("doc.doc_id").alias("id"), "text"), indexed)
    rows = rows.join(candidates, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")
    tried = {r.kind: F.array_contains("kinds", r.kind) if r in indexed else F.lit(True) for r in rules}
    rows = rows.select("doc", *[F.when(tried[r.kind], _spans("text", r)).alias(r.kind) for r in rules])
    # Lengths up to and with each match, and their totals before each block of matches.
    rows = rows.select("doc", *[F.when(F.col(r.kind).isNotNull(), F.struct(f"{r.kind}.*", F.expr(
        f"transform({r.kind}.all, (m, i) -> length({r.kind}.gaps[i]) + length(m))").alias("steps"))).alias(r.kind)
        for r in rules])
    rows = rows.select("doc", *[F.when(F.col(r.kind).isNotNull(), F.struct(f"{r.kind}.*", F.expr(f"""
        aggregate(sequence(0, size({r.kind}.steps) div {BLOCK}), array(0), (a, b) -> array_append(a, element_at(a, -1)
            + aggregate(slice({r.kind}.steps, b * {BLOCK} + 1, {BLOCK}), 0, (x, y) -> x + y)))""").alias("blocks")))
        .alias(r.kind) for r in rules])
    ranked = [F.expr(f"transform(coalesce(placed_{r.kind}, array()), s -> struct(s.start AS start, {i} AS rank, "
                     f"s.end AS end, '{r.kind}' AS kind, s.value AS value))") for i, r in enumerate(rules)]
    rows = rows.select("doc", *[_placed(r.kind, r).alias(f"placed_{r.kind}") for r in rules])
    return rows.select("doc", F.sort_array(F.concat(*ranked)).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each base kind, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = found.select("doc.doc_id", "spans", F.expr(f"filter(spans, s -> s.rank < {len(BASE_RULES)})").alias("base"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{r.kind}'))").cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a mask in place of every secret found, and of its value wherever the text repeats it.

    Secrets that overlap or touch become one mask, so no character of any is left. ``n_chars`` follows the new text,
    if the table has it. Rows without secrets stay as they are.
    """
    found = find_secrets(docs).select(
        "doc", "spans", F.expr("array_distinct(transform(spans, s -> s.value))").alias("values"))
    # How far the spans before each block of spans reach.
    reaches = found.select("doc", "spans", F.array_sort(
        "values", lambda a, b: F.length(b) - F.length(a)).alias("values"), F.expr(f"""
        aggregate(sequence(0, size(spans) div {BLOCK}), array(0), (a, b) -> array_append(a, greatest(element_at(a, -1),
            array_max(transform(slice(spans, b * {BLOCK} + 1, {BLOCK}), s -> s.end)))))""").alias("blocks"))
    reached = reaches.select("doc", "values", "spans", F.expr(f"""
        transform(spans, (s, i) -> greatest(blocks[i div {BLOCK}],
            array_max(transform(slice(spans, i div {BLOCK} * {BLOCK} + 1, i % {BLOCK}), x -> x.end))))""").alias("reach"),
        F.element_at("blocks", -1).alias("last"))
    # The text before each mask, and that after the last one.
    gaps = reached.select("doc", "values", F.concat(F.expr("""
        transform(filter(arrays_zip(spans, reach), (x, i) -> i = 0 OR x.spans.start > x.reach),
            x -> substring(doc.text, x.reach + 1, x.spans.start - x.reach))"""),
        F.array(F.expr("substring(doc.text, last + 1)"))).alias("gaps"))
    cleaned = F.transform("gaps", lambda gap: F.aggregate(
        "values", gap, lambda text, value: F.replace(text, value, F.lit(MASK))))
    rows = gaps.select("doc", F.when(F.size("values") > 0, F.array_join(cleaned, MASK)).alias("masked"))
    changed = {"text": F.coalesce("masked", "doc.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("masked").isNull(), F.col("doc.n_chars")).otherwise(
            F.length("masked")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
