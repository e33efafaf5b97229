"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three successive letters binds theirs: the first
rotated twice, the second once, multiplied. A text's or a language's vector is the sum (bundle) of those of all its
letter triples, and a text is in the language whose vector forms the smallest angle with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.tables import read_table

DIMENSIONS = 1024
SEED = 11
# Letters are told apart by their rank among all letters modulo one less than this; 0 is anything else.
SYMBOLS = 128
UNKNOWN = "und"
SLICE = 1 << 20
TOGETHER = 128
TRIPLES = 4096


@cache
def _symbol_table() -> np.ndarray:
    """The symbol of every code point. Letters of one alphabet lie close together and so get different symbols."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)
    return np.where(letter, np.cumsum(letter) % (SYMBOLS - 1) + 1, 0).astype(np.uint8)


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(SEED).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vectors of letter triples, given by their codes."""
    letters = _letters()
    return (np.roll(letters, 2, axis=1)[codes // SYMBOLS ** 2] * np.roll(letters, 1, axis=1)[codes // SYMBOLS % SYMBOLS]
            * letters[codes % SYMBOLS])


def triples(text: str) -> np.ndarray:
    """The codes of all successive letter triples, words framed by one non-letter; none if the text has no letter."""
    low = text.lower()
    symbols = np.concatenate([np.zeros(1, np.uint8), *[
        _symbol_table()[np.frombuffer(low[i:i + SLICE].encode("utf-32-le", "surrogatepass"), "<u4")]
        for i in range(0, len(low), SLICE)], np.zeros(1, np.uint8)])
    symbols = symbols[np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))].astype(np.int32)
    if len(symbols) < 3:
        return np.zeros(0, np.int32)
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def bundles(texts: list[str]) -> np.ndarray:
    """The summed triple vectors of each text."""
    counted = [np.unique(triples(text), return_counts=True) for text in texts]
    known = np.unique(np.concatenate([codes for codes, _ in counted]))
    out = np.zeros((len(texts), DIMENSIONS), np.float64)
    # Long texts in a large script have very many triples, so only a few of these are spelt out at a time.
    for start in range(0, len(known), TRIPLES):
        part = known[start:start + TRIPLES]
        table = np.zeros((len(texts), len(part)), np.float32)
        for row, (codes, counts) in zip(table, counted):
            own = slice(*np.searchsorted(codes, (part[0], part[-1] + 1)))
            row[np.searchsorted(part, codes[own])] = counts[own]
        out += table @ triple_vectors(part)
    return out


def _together(texts: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(texts), TOGETHER):
        yield [text or "" for text in texts.slice(start, TOGETHER).to_pylist()]


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language, from all rows with a ``lang`` and their ``text``.

    Tasks send one sum per language and dimension; the driver gets the totals.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            at = 0
            for texts in _together(batch.column("text")):
                vectors = bundles(texts)
                for lang in set(own := langs[at:at + len(texts)]):
                    total[lang] = total.get(lang, 0) + vectors[own == lang].sum(axis=0)
                at += len(texts)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32),
                                              "value": np.rint(vector).astype(np.int64)})

    rows = (labelled.where("lang IS NOT NULL").select("lang", "text")
            .mapInArrow(sums, "lang string, place int, value long")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).collect())
    profiles = {row.lang: np.array([x.value for x in row.v], float) for row in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) for every row of ``docs``, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there are no profiles. Of
    equally close languages the first by name wins. Repeated rows get equal results; an empty table an empty one.
    """
    names = np.array([*profiles, UNKNOWN], object)
    matrix = np.array([*profiles.values(), np.zeros(DIMENSIONS)]).T

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for texts in _together(batch.column("text")):
                vectors = bundles(texts)
                length = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ matrix / np.where(length, length, 1)[:, None]
                cosines[:, -1] = np.where(length > 0, -2, 2)
                place = cosines.argmax(axis=1) if len(profiles) else np.zeros(len(texts), int)
                best += names[place].tolist()
                score += np.where(length > 0, np.clip(cosines.max(axis=1), 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()),
                                              pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {key}, lang_pred string, score double")


def held_out() -> Column:
    """A quarter of the documents, kept from learning to measure it; none without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    profiles = language_profiles(docs.where(~held_out()))
    return identified(docs, profiles).select("doc_id", held_out().alias("held_out"),
                                             "lang_pred", "score")
