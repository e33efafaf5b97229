"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The one-row side is broadcast; its size is bounded by construction because
    it is the result of an aggregate without grouping keys.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "inner"
    ).drop("_one")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames by column name."""
    out = frames[0]
    for part in frames[1:]:
        out = out.unionByName(part)
    return out


# Largest number of rows a caller-supplied list may have and still be broadcast.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``df`` only when its known row count is within the limit; otherwise leave the join to the planner."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df
