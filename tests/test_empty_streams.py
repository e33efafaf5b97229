"""Streams over tables without rows give results without rows."""

from __future__ import annotations

import pytest

from orderflow.sources.schemas import TABLE_SCHEMAS
from orderflow.streaming import jobs


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.ingest_status_log, jobs.stream_order_changes, jobs.stream_order_state,
                                 jobs.stream_late_orders, jobs.stream_notifications])
def test_empty_tables_give_an_empty_result(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_empty_tables_give_a_dashboard_of_zeros(spark, empty_folder):
    row = jobs.stream_dashboard(spark, empty_folder).collect()
    assert [(r.net, r.incoming, r.total_orders, r.today_orders, r.average_prep_seconds) for r in row] == [(0, 0, 0, 0, None)]
