"""A batch looks up what it names once; odd rows are counted as ever. All rows here are made up for the tests."""

from __future__ import annotations

from orderflow.operators import intake as I
from orderflow.operators import lifecycle as L
from orderflow.operators import lines as LN
from orderflow.plans import backlog
from orderflow.sources.schemas import COPIES_SHARE_ID
from orderflow.sources.tables import Tables


def reads(df) -> set[str]:
    return {path.split("/")[-1].removesuffix(".parquet") for path in df.inputFiles()}


def test_results_of_a_batch_read_no_table_again(spark, small):
    t = Tables(spark, small)
    facts = I.request_facts(t.raw("order_requests"), t.staff_members, t.patrons)
    assert reads(facts) == {"patrons"}
    moved = L.apply_status_commands(t.raw("status_commands"), t.food_orders, t.staff_members, t.patrons)
    assert reads(moved.messages) == {"patrons"}
    lines = LN.apply_line_commands(t.raw("line_commands"), t.food_orders, t.order_lines, t.staff_members)
    assert reads(lines.outcomes) == reads(lines.added) == reads(lines.taken) == set()
    assert lines.taken.count() == lines.removed.count() > 0


def test_repeated_rows_and_empty_commands_change_no_count(spark, small, scratch):
    t = Tables(spark, small)
    for name in backlog.CHANGING + backlog.COMMANDS + ("staff_members",):
        rows = t.raw(name)
        if name in COPIES_SHARE_ID:
            rows = rows.union(rows)
        if name in ("status_commands", "line_commands"):
            rows = rows.union(spark.createDataFrame([{"seq": 10 ** 9}], rows.schema))
        rows.write.parquet(f"{scratch}/odd/{name}")
    for r in backlog.process_backlog(spark, f"{scratch}/odd", f"{scratch}/store").collect():
        assert r.rows_before == getattr(t, r.table_name).count(), r.table_name
        assert r.rows_after == r.rows_before + r.added - r.removed
