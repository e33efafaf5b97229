"""Token-id files: whole texts as ids in shards, with an index that finds a document's ids in constant time.

A file is Parquet with a row per shard of a few megabytes. A shard holds its documents' ids end to end as raw
little-endian numbers (16 bits where the vocabulary allows, else 32), their keys and ends, and a minimal perfect hash
index: a seed for each small bucket of keys sends every key to a place of its own, where the number of its document and a
fingerprint of the key are stored. A key that the shard does not hold fails the fingerprint. A directory of the same kind
leads from a key to its shard.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.tables import read_table
from orderflow.llm.wordwise import WordwiseEncoder
from orderflow.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARD_TOKENS = 1 << 20
KEYS_A_BUCKET = 4
WORD = (1 << 64) - 1
SHARD_SCHEMA = """part int, shard int, first_key long, last_key long, n_tokens long, width int, keys array<long>,
    ends array<long>, seeds binary, places binary, fingerprints binary, ids binary"""
# The directory's folder is named after that of the files.
DIRECTORY = "-directory"
DIRECTORY_ROWS = 1024
DIRECTORY_SCHEMA = "bucket long, seeds binary, fingerprints binary, part binary, shard binary, number binary"


def _mixed(key: int, seed: int) -> int:
    """A 64-bit hash of a key, different for every seed."""
    x = (key + (seed + 1) * 0x9E3779B97F4A7C15) & WORD
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & WORD
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & WORD
    return x ^ (x >> 31)


class KeyIndex(NamedTuple):
    """A minimal perfect hash of distinct keys to 0..n-1, with what is stored at each place."""

    seeds: np.ndarray
    places: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def build(cls, numbers: dict[int, int]) -> KeyIndex:
        """Index the keys of ``numbers``, each with its number.

        Buckets are placed from the largest on, each with the first seed that sends its keys to free places. A
        bucket of one key gets a free place directly, written as a negative seed.
        """
        n = len(numbers)
        buckets = defaultdict(list)
        for key in numbers:
            buckets[_mixed(key, 0) % (n // KEYS_A_BUCKET + 1)].append(key)
        index = cls(np.zeros(n // KEYS_A_BUCKET + 1, np.int64), np.zeros(n, np.uint32), np.zeros(n, np.uint32))
        free, placed = set(range(n)), {}
        for bucket, keys in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(keys) == 1:
                spots = [free.pop()]
                index.seeds[bucket] = -spots[0] - 1
            else:
                seed = 1
                while len(set(spots := [_mixed(k, seed) % n for k in keys])) < len(keys) or not free.issuperset(spots):
                    seed += 1
                index.seeds[bucket] = seed
                free.difference_update(spots)
            placed.update(zip(spots, keys))
        for spot, key in placed.items():
            index.places[spot], index.fingerprints[spot] = numbers[key], _mixed(key, -1) >> 32
        return index

    def find(self, key: int) -> int | None:
        """The number stored for a key, or None if the index does not hold it."""
        if not len(self.places):
            return None
        seed = int(self.seeds[_mixed(key, 0) % len(self.seeds)])
        spot = -seed - 1 if seed < 0 else _mixed(key, seed) % len(self.places)
        return int(self.places[spot]) if self.fingerprints[spot] == _mixed(key, -1) >> 32 else None


class Shard:
    """A row of a token file, ready for reading."""

    def __init__(self, row: dict):
        self.keys = row["keys"]
        self.ends = row["ends"]
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")
        self.index = KeyIndex(np.frombuffer(row["seeds"], "<i8"), np.frombuffer(row["places"], "<u4"),
                              np.frombuffer(row["fingerprints"], "<u4"))

    def span(self, number: int) -> tuple[int, int]:
        return (self.ends[number - 1] if number else 0), self.ends[number]


@lru_cache(maxsize=1)
def _encoder(settings: str) -> WordwiseEncoder:
    """One encoder for all tasks of a Python worker, so that the words it remembers serve them all."""
    return WordwiseEncoder(settings, lambda known, word: [t.id for t in known.model.tokenize(word)])


def _shard(part: int, shard: int, keys: list[int | None], ids: list[np.ndarray], width: int) -> dict:
    first = {key: i for i, key in reversed([*enumerate(keys)]) if key is not None}
    index = KeyIndex.build(first)
    return {"part": part, "shard": shard, "first_key": min(first, default=None), "last_key": max(first, default=None),
            "n_tokens": sum(map(len, ids)), "width": width, "keys": keys, "ends": np.cumsum([*map(len, ids)]),
            "seeds": index.seeds.astype("<i8").tobytes(), "places": index.places.astype("<u4").tobytes(),
            "fingerprints": index.fingerprints.astype("<u4").tobytes(),
            "ids": np.concatenate(ids).astype(f"<u{width}").tobytes()}


def write_token_files(docs: DataFrame, settings: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids, each document's followed by ``end_id``, in ascending order of doc_id.

    ``settings`` is the content of the tokenizer's file; the tokenizers library encodes. Null texts are read as
    empty and have the end id alone. Rows with a null doc_id come first; these, and all but the first row of a
    repeated doc_id, are in the files but not in the index. An empty table gives files without shards.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(settings)
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("first_key", pa.int64()),
                        ("last_key", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32()),
                        ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("seeds", pa.binary()),
                        ("places", pa.binary()), ("fingerprints", pa.binary()), ("ids", pa.binary())])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        texts = _encoder(shipped.value)
        width = 2 if max(texts.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = np.append(texts.encode(text.as_py() or ""), end_id)
                keys.append(key)
                ids.append(own.astype(f"<u{width}"))
                size += len(own)
                if size >= SHARD_TOKENS:
                    yield pa.RecordBatch.from_pylist([_shard(part, shard, keys, ids, width)], schema)
                    shard, keys, ids, size = shard + 1, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, shard, keys, ids, width)], schema)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Rows are large, so the writer looks at its memory after each of them.
    (ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("parquet.block.size", 16 << 20)
     .option("parquet.block.size.row.check.min", 1).option("parquet.page.size.row.check.min", 1)
     .option("compression", "zstd").parquet(path))


def _bucket(key: int) -> int:
    """The directory row that a key belongs to; Spark's crc32 gives the same."""
    return zlib.crc32(str(key).encode()) % DIRECTORY_ROWS


def write_directory(spark: SparkSession, path: str) -> None:
    """Index all files of ``path`` together, in a table beside them that leads from a key to its shard and place there.

    Each row has a perfect hash index of the keys of one bucket, with the shard and number of the first document of
    each. It must be written anew after the files.
    """
    def indexed(rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_pylist()
        index = KeyIndex.build(dict(zip(keys, range(len(keys)))))
        columns = {name: rows.column(name).take(pa.array(index.places)).combine_chunks().to_numpy().astype("<i4").tobytes()
                   for name in ("part", "shard", "number")}
        return pa.Table.from_pylist([{
            "bucket": rows.column("bucket")[0].as_py(), "seeds": index.seeds.astype("<i8").tobytes(),
            "fingerprints": index.fingerprints.astype("<u4").tobytes(), **columns}],
            pa.schema([("bucket", pa.int64()), *[(name, pa.binary()) for name in DIRECTORY_SCHEMA.split()[2::2]]]))

    documents = spark.read.schema(SHARD_SCHEMA).parquet(path).select(
        "part", "shard", F.posexplode("keys").alias("number", "key"))
    firsts = documents.where("key IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("part", "shard", "number")).alias("first")).select("key", "first.*")
    bucket = F.crc32(F.col("key").cast("string").cast("binary")) % DIRECTORY_ROWS
    (firsts.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(indexed, DIRECTORY_SCHEMA)
     .repartitionByRange("bucket").sortWithinPartitions("bucket").write.parquet(f"{path}{DIRECTORY}"))


def look_up(spark: SparkSession, path: str, keys: Iterable[int]) -> dict[int, np.ndarray]:
    """The ids of some documents by doc_id; absent keys are left out.

    Each key takes one row of the directory (see ``write_directory``) and one shard, however many there are.
    """
    wanted, places = defaultdict(list), defaultdict(dict)
    for key in set(keys):
        wanted[_bucket(key)].append(key)
    directory = spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{path}{DIRECTORY}")
    for row in directory.where(F.col("bucket").isin(*wanted)).toLocalIterator():
        part, shard, number = (np.frombuffer(row[name], "<i4") for name in ("part", "shard", "number"))
        index = KeyIndex(np.frombuffer(row.seeds, "<i8"), np.arange(len(part)), np.frombuffer(row.fingerprints, "<u4"))
        for key in wanted[row.bucket]:
            if (spot := index.find(key)) is not None:
                places[int(part[spot]), int(shard[spot])][key] = int(number[spot])
    if not places:
        return {}
    near = F.struct("part", "shard").isin(*[F.struct(F.lit(part), F.lit(shard)) for part, shard in places])
    inside = F.col("part").isin(*{part for part, _ in places}) & near
    found = {}
    for row in spark.read.schema(SHARD_SCHEMA).parquet(path).where(inside).toLocalIterator():
        shard = Shard(row.asDict())
        # A fingerprint may be another key's, so the key itself decides.
        found.update({key: shard.ids[slice(*shard.span(number))] for key, number in places[row.part, row.shard].items()
                      if shard.keys[number] == key})
    return found


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    Each document's ids are fetched by its key through the index (by number where the index has no entry of its
    own). ``start`` counts the ids of all documents before it; the checksum is over the ids as little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard = Shard(row)
                columns, seen = defaultdict(list), set()
                for number, key in enumerate(shard.keys):
                    if key is not None and key not in seen:
                        number = shard.index.find(key)
                        seen.add(key)
                    start, end = shard.span(number)
                    columns["doc_id"].append(key)
                    columns["inside"].append(start)
                    columns["n_tokens"].append(end - start)
                    columns["ids_crc32"].append(zlib.crc32(shard.ids[start:end].astype("<u4").tobytes()))
                size = len(shard.keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * size, pa.int32()), pa.array([row["shard"]] * size, pa.int32()),
                     *[pa.array(column, pa.int64()) for column in columns.values()]],
                    ["part", "shard", *columns])

    rows = shards.mapInArrow(documents, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # One small row per shard.
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def store_documents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all documents' token ids to files (default: in a new shared folder) and list what the files hold."""
    path = target or run_folder(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        settings = file.read()
    write_token_files(read_table(spark, folder, "documents"), settings, path)
    return read_token_files(spark, path)
