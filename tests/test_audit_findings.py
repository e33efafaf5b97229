"""All findings come from one pass over each table. The faulty rows are made up for the tests."""

from __future__ import annotations

from orderflow.operators import quality as Q
from orderflow.plans.quality import AUDITED
from orderflow.sources.tables import Tables

from fixtures import AS_OF, frame, uid


def test_each_table_is_read_once_for_its_findings(spark, small):
    t = Tables(spark, small)
    plan = Q.audit_findings({n: t.raw(n).selectExpr("*", "1L AS _copies") for n in AUDITED})._jdf.queryExecution().optimizedPlan()
    # People and customers are read once more to check their fields.
    assert plan.toString().count("Relation [") == len(AUDITED) + 2


def test_findings_of_missing_repeated_and_dangling_values(spark):
    def patron(n, name, phone):
        return n and uid(2, n), name, None, phone, AS_OF, AS_OF

    def order(n, customer):
        return uid(3, n), f"ORD-{n}", customer and uid(2, customer), "READY", AS_OF, AS_OF

    rows = {n: [] for n in AUDITED} | {
        "patrons": [patron(1, "Ada", "1"), patron(1, "Eve", "2"), patron(2, " ", "3"), patron(2, " ", "3"),
                    patron(None, "Bo", None), patron(None, " ", None)],
        "food_orders": [order(1, 1), order(2, 9), order(2, 9), order(3, 9), order(4, None)],
        "status_log": [(uid(5, 1), uid(3, 1), None, "READY", uid(1, 7), AS_OF), (uid(5, 2), None, None, "READY", None, AS_OF),
                       (uid(5, 3), uid(3, 8), None, "READY", None, AS_OF)]}
    found = Q.audit_findings({n: Q.counted_rows(frame(spark, n, r)) for n, r in rows.items()})
    assert sorted(map(tuple, found.collect())) == [
        ("food_orders", "customer_id", uid(2, 9), "RESOURCE_NOT_FOUND", 3),
        ("patrons", "id", uid(2, 1), "RESOURCE_ALREADY_EXISTS", 2),
        ("patrons", "id", uid(2, 2), "VALIDATION_FAILED", 2),
        ("status_log", "order_id", uid(3, 8), "RESOURCE_NOT_FOUND", 1),
        ("status_log", "staff_id", uid(1, 7), "RESOURCE_NOT_FOUND", 1)]
