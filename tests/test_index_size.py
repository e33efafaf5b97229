"""The search index stores no more per piece than what it leads to."""

from __future__ import annotations

from orderflow.plans import search

from fixtures import AS_OF, frame, uid


def test_postings_hold_only_piece_and_id(spark, small, scratch):
    search.search_index(spark, small, f"{scratch}/index")
    assert set(spark.read.parquet(f"{scratch}/index/order_pieces").columns) == {"piece", "id", "batch", "shelf"}


def test_orders_are_counted_by_their_number_alone(spark, scratch):
    """The rows are made up: a short name, missing fields and an order whose customer is unknown."""
    customers = [(uid(2, 1), "Anna", "ann@x", "Bo", AS_OF, AS_OF), (uid(2, 2), None, None, None, AS_OF, AS_OF)]
    orders = [(uid(3, n), number, uid(2, who), "READY", AS_OF, AS_OF)
              for n, number, who in ((1, "ANN1", 1), (2, "ANN1", 2), (3, None, 1), (4, "ANN1", 9))]
    search.add_to_index(spark, f"{scratch}/index", frame(spark, "food_orders", orders), frame(spark, "patrons", customers))
    counts = search.piece_counts(spark, f"{scratch}/index")
    assert {tuple(r) for r in counts.collect()} == {
        ("ann", 3, 1), ("nna", 2, 1), ("nn1", 2, 0), ("nn@", 0, 1), ("n@x", 0, 1)}
    # Whole rows and lists of pieces would travel further than what is counted.
    stored = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in line]
    assert any("order_number" in line for line in stored) and not any("number#" in line.replace("order_number", "") for line in stored)
