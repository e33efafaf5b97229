"""The audit keeps rows where they are when there are few findings."""

from __future__ import annotations

from orderflow.operators import quality as Q

from fixtures import dashboard_tables


def test_few_findings_are_sent_to_the_rows(spark):
    log = dashboard_tables(spark)["status_log"]
    rows = Q.counted_rows(log.union(log))
    assert {r._copies for r in rows.collect()} == {2}
    findings = spark.createDataFrame([("status_log", "order_id", "x", "RESOURCE_NOT_FOUND", 1)],
                                     "table_name string, column_name string, value string, error_code string, row_count long")
    judged = Q.with_error_codes(log, "status_log", findings, {("status_log", "order_id"): 1})
    assert judged._jdf.queryExecution().analyzed().toString().count("ResolvedHint") == 3
