"""Dangling references are found without collapsing whole rows first."""

from __future__ import annotations

from orderflow.plans import quality


def test_only_the_findings_are_collapsed(spark, small):
    plan = quality.check_references(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
