"""Distributed prefix sums over a unique sequence column.

A running total per key is usually a window partitioned by the key, which puts
every row of a key in one task. Here the sequence range is cut into buckets of
at most ``width`` sequence values: per-(key, bucket) totals are partial
aggregates, a window over buckets (one row per bucket) gives the total before
each bucket, and a window over (key, bucket) gives the running total inside it.
Because the sequence column is unique per key, no window partition holds more
than ``width`` rows, however many rows one key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def prefix_sum(df: DataFrame, keys: list[str], order_col: str, value: Column, out: str,
               width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same keys with ``order_col`` ≤ this row's.

    ``order_col`` must be a whole number unique within each key (such as an
    arrival sequence number).
    """
    bucket = F.floor(F.col(order_col) / F.lit(width))
    d = df.withColumn("_bucket", bucket).withColumn("_val", value)
    per_bucket = d.groupBy(*keys, "_bucket").agg(F.sum("_val").alias("_btot"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_bbefore", F.coalesce(F.sum("_btot").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ps_run", F.sum("_val").over(inside))
    joined = d.join(per_bucket.select(*keys, "_bucket", "_bbefore"), [*keys, "_bucket"], "inner")
    return joined.withColumn(out, F.col("_bbefore") + F.col("_ps_run")).drop("_bucket", "_val", "_ps_run", "_bbefore")
