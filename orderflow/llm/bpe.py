"""BPE encoding that splits words where no token can reach across, and decoding.

Some pairs of bytes stand side by side inside no token of the vocabulary. Between such bytes every encoding has a
boundary, so a word may be cut there and its fragments encoded on their own.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import models

from orderflow.llm.tables import read_table
from orderflow.llm.wordwise import WordwiseEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
# Each Python worker holds so many words with their ids, up to some two hundred megabytes.
REMEMBERED_WORDS = 400_000


def tokenizer_settings(path: str | None = None) -> str:
    """The content of a tokenizer file (default: the 49k vocabulary in the folder that TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class ForcedBoundaryBpe:
    """Encodes words with the vocabulary and merges of a tokenizer file, and decodes ids."""

    def __init__(self, settings: str):
        content = json.loads(settings)
        model = content["model"]
        end = model["end_of_word_suffix"] or ""
        merges = [tuple(pair) for pair in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=end)
        bare = [token.removesuffix(end) for token in model["vocab"]]
        self.inside = {token[i:i + 2] for token in bare for i in range(len(token) - 1)}
        self.tokens = {i: token for token, i in model["vocab"].items()}
        self.tokens.update({t["id"]: t["content"] for t in content["added_tokens"]})
        self.texts = WordwiseEncoder(settings, lambda _, word: self.encode_word(word), REMEMBERED_WORDS)

    def fragments(self, word: str) -> list[str]:
        """The word in parts, cut between all bytes that no token holds side by side."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.inside]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def encode_word(self, word: str) -> list[int]:
        *inner, last = self.fragments(word)
        ids = [token.id for part in inner for token in self.inner.tokenize(part)]
        return ids + [token.id for token in self.last.tokenize(last)]

    def encode(self, text: str) -> np.ndarray:
        return self.texts.encode(text)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by blanks, as the tokenizers library does for a file without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(settings: str) -> ForcedBoundaryBpe:
    """One encoder for all tasks of a Python worker, so that the words it remembers serve them all."""
    return ForcedBoundaryBpe(settings)


def token_count(spark: SparkSession, text: Column, settings: str) -> Column:
    """The number of ids that ``text`` is encoded to; a null text has none."""
    shipped = spark.sparkContext.broadcast(settings)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        bpe = _encoder(shipped.value)
        return pd.Series([bpe.encode(t or "").size for t in texts], dtype="int64")

    return count(text)


def encoded_documents(docs: DataFrame, settings: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and the text's ``ids`` for every row of ``docs``; with ``decode`` also ``decoded``, read from ids.

    Null texts are read as empty and have no ids. Repeated rows are all encoded; an empty table gives an empty
    result. ``settings`` is the content of a byte-level BPE tokenizer file with an end-of-word suffix.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(settings)
    key = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decode:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, ids array<int>" + ", decoded string" * decode)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text for every document."""
    coded = encoded_documents(read_table(spark, folder, "documents"), tokenizer_settings(), decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
