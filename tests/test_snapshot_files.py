"""A large month is written in several files, each of a bounded number of rows."""

from __future__ import annotations

import inspect

from orderflow.plans import publish


def test_files_of_a_snapshot_fit_in_a_task(spark, small, scratch):
    assert inspect.signature(publish.snapshot_tables).parameters["rows_per_file"].default <= 500_000
    publish.snapshot_tables(spark, small, f"{scratch}/tables", rows_per_file=20)
    rows = spark.read.parquet(f"{scratch}/tables/status_log").groupBy("month").count().collect()
    assert max(r["count"] for r in rows) > 20
