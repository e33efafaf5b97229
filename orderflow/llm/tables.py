"""Reading the text tables, keeping their rows whole beside derived columns, and saving intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import run_folder

# What separates words: the blank and the ASCII control characters from tab to carriage return.
WORD_SPACE = " \t\n\u000b\f\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def nested(rows: DataFrame, name: str = "doc") -> DataFrame:
    """Each row as one struct column, so that derived columns cannot clash with the table's own names."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(name))


def text_of(column: str = "doc.text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without word space."""
    trimmed = F.btrim(text, F.lit(WORD_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder in the cluster's shared folder and go on from the written copy.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
