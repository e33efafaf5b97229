"""Dashboard figures of six hand-written orders, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from orderflow.errors import InvalidFilter
from orderflow.operators import analytics as A

from fixtures import AS_OF, ZONE, dashboard_tables

TZ = "Asia/Kolkata"


@pytest.fixture(scope="module")
def t(spark):
    return dashboard_tables(spark)


def test_summary(t):
    row = A.dashboard_summary(t["food_orders"], t["order_lines"], t["status_log"], AS_OF, TZ).collect()[0]
    assert row.net == decimal.Decimal("480.00")
    assert row.incoming == decimal.Decimal("465.50")
    assert row.total_orders == 6
    assert row.today_orders == 2
    assert row.cancellation_rate == pytest.approx(1 / 6)
    assert row.average_prep_seconds == pytest.approx(1200)


def test_funnel_dense_and_sparse(t):
    dense = [(r.status, r.orders) for r in A.status_funnel(t["food_orders"]).orderBy("position").collect()]
    assert dense == [("CONFIRMED", 1), ("PREPARING", 1), ("READY", 1), ("COMPLETED", 2), ("CANCELLED", 1)]
    assert A.status_funnel(t["food_orders"].where("status <> 'READY'"), dense=False).count() == 4


def test_hours_and_busiest(t):
    prof = {r.hour: r.orders for r in A.hourly_profile(t["food_orders"], TZ).collect()}
    assert len(prof) == 24 and {h: n for h, n in prof.items() if n} == {10: 2, 11: 1, 19: 3}
    top = [r.hour for r in A.busiest_hours(t["food_orders"], TZ, 3).orderBy("rank").collect()]
    assert top == [19, 10, 11]


def test_staff_throughput_credits_starter(t):
    rows = {r.name: r for r in A.staff_throughput(t["status_log"], t["staff_members"]).collect()}
    assert (rows["Ines"].started, rows["Ines"].finished, rows["Ines"].average_prep_seconds) == (3, 2, 1500)
    assert (rows["Tomo"].started, rows["Tomo"].finished, rows["Tomo"].average_prep_seconds) == (1, 1, 600)


def test_daily_series_window(t):
    rows = A.daily_series(t["food_orders"], t["order_lines"], AS_OF, TZ, 7).orderBy("day").collect()
    assert len(rows) == 7
    today = AS_OF.astimezone(ZONE).date()
    expected = {}
    for r in t["food_orders"].collect():
        day = r.created_at.replace(tzinfo=dt.timezone.utc).astimezone(ZONE).date()
        if r.status != "CANCELLED" and 0 <= (today - day).days < 7:
            expected[day] = expected.get(day, 0) + 1
    assert {r.day: r.orders for r in rows if r.orders} == expected
    assert [r.day for r in rows] == [today - dt.timedelta(days=6 - i) for i in range(7)]
    with pytest.raises(InvalidFilter):
        A.daily_series(t["food_orders"], t["order_lines"], AS_OF, TZ, 0)
    with pytest.raises(InvalidFilter):
        A.daily_series(t["food_orders"], t["order_lines"], AS_OF, TZ, 999)


def test_empty_tables_give_zero_row(spark, t):
    o, ln, ev = (t[n].limit(0) for n in ("food_orders", "order_lines", "status_log"))
    row = A.dashboard_summary(o, ln, ev, AS_OF, TZ).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.net, r.incoming, r.total_orders, r.today_orders, r.cancellation_rate) == (0, 0, 0, 0, 0.0)
    assert r.average_prep_seconds is None
    assert A.daily_series(o, ln, AS_OF, TZ, 14).count() == 14
    assert A.hourly_profile(o, TZ).where("orders > 0").count() == 0


def test_insight_facts_lines(t):
    rows = A.insight_facts(t["food_orders"], t["order_lines"], t["status_log"], AS_OF, TZ).orderBy("line_no").collect()
    assert [r.topic for r in rows] == ["net", "incoming", "today_vs_average", "prep_minutes", "cancellation_percent",
                                       "status_mix", "busiest_hours", "best_sellers"]
    values = {r.topic: r.value for r in rows}
    assert values["net"] == "480.00"
    assert values["prep_minutes"] == "20.0"
    assert values["cancellation_percent"] == "16.7"
    assert values["status_mix"] == "CONFIRMED=1, PREPARING=1, READY=1, COMPLETED=2, CANCELLED=1"
    assert values["busiest_hours"] == "19, 10, 11"
    assert all(r.value in r.fact for r in rows)
