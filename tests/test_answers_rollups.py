"""Answers to order requests and rollups kept up to date, against the tables as the batch leaves them."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import analytics as A
from orderflow.operators import intake as I
from orderflow.plans import changes, dashboard, intake, publish
from orderflow.sources.tables import Tables

from fixtures import frame, uid
from helpers import spark_rows

T0 = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_updated_rollups_are_those_of_the_changed_tables(spark, scratch, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    stored = f"{scratch}/rollups"
    before = {tuple(r) for r in dashboard.daily_rollups(spark, folder, target=stored).collect()}
    changed = {tuple(r) for r in dashboard.update_rollups(spark, folder, rollups=stored).collect()}
    intake.place_orders(spark, folder, f"{scratch}/placed")
    changes.apply_status_commands(spark, folder, f"{scratch}/statuses")
    changes.apply_line_commands(spark, folder, f"{scratch}/lines")

    def read(table, *folders):
        frames = [spark.read.parquet(f"{scratch}/{f}/{table}") for f in folders]
        return frames[0].unionByName(frames[1])

    after = {tuple(r) for r in A.daily_rollups(read("food_orders", "statuses", "placed"),
                                               read("order_lines", "lines", "placed")).collect()}
    assert {tuple(r) for r in dashboard.read_rollups(spark, stored).collect()} == after
    assert changed == after - before and changed
    # Working in the same batch again changes nothing.
    assert dashboard.update_rollups(spark, folder, rollups=stored).isEmpty()
    assert {tuple(r) for r in dashboard.read_rollups(spark, stored).collect()} == after


def body(name="Guest", phone="9111111111", dish="Soup", **customer):
    return json.dumps({"customer": {"name": name, "phone": phone, **customer},
                       "items": [{"itemName": dish, "quantity": 2, "unitPrice": 10.5},
                                 {"itemName": "Rice", "quantity": 1, "unitPrice": 60}]})


def test_answers(spark):
    """Made-up requests: new ones, retries within the batch and of a stored key, and refused ones."""
    staff = frame(spark, "staff_members", [(uid(1, 1), "Boss", "boss@example.test", "MANAGER", True, T0, T0)])
    patrons = frame(spark, "patrons", [(uid(2, 1), "On File", None, " 9222222222", T0, T0)])
    first, known = '{"data": {"id":"x"} }', body()
    digest = spark.range(1).select(F.sha2(F.lit(known), 256)).first()[0]
    keys = frame(spark, "request_keys", [("old", "POST /orders", digest, 201, first, T0)])
    rows = [("r1", 1, "k", body(), uid(1, 1)), ("r2", 2, "k", body(), uid(1, 1)), ("r3", 3, "old", known, uid(1, 1)),
            ("r4", 4, "k", body(dish="Other"), uid(1, 1)), ("r5", 5, None, body(), uid(1, 9)),
            ("r6", 6, None, '{"customer": {"id": "%s"}, "items": [{"itemName": "A", "quantity": 1, "unitPrice": 1}]}'
             % uid(2, 9), uid(1, 1)), ("r7", 7, None, body(name="Else", phone="9222222222 "), uid(1, 1))]
    requests = frame(spark, "order_requests", [(*row, T0) for row in rows])
    placed = I.place_orders(requests, patrons, staff, keys, frame(spark, "food_orders", []))
    got = {r.request_id: r for r in placed.answers.collect()}
    assert {i: (r.replayed, r.error_code, r.status_code) for i, r in got.items()} == {
        "r1": (False, None, 201), "r2": (True, None, 201), "r3": (True, None, 201),
        "r4": (False, "VALIDATION_FAILED", 400), "r5": (False, "UNAUTHORIZED", 401),
        "r6": (False, "RESOURCE_NOT_FOUND", 404), "r7": (False, None, 201)}
    assert got["r2"].response_body == got["r1"].response_body and got["r3"].response_body == first
    assert list(json.loads(got["r4"].response_body)) == ["error"]
    assert set(json.loads(got["r5"].response_body)["error"]) == {"code", "message"}
    document = json.loads(got["r7"].response_body)["data"]
    assert document["customer"] == {"id": uid(2, 1), "name": "On File", "email": None, "phone": " 9222222222",
                                    "createdAt": "2026-12-31T16:00:00.000Z", "updatedAt": "2026-12-31T16:00:00.000Z"}
    assert (document["totalAmount"], document["itemCount"]) == (81, 3)
    assert [i["itemName"] for i in document["items"]] == ["Soup", "Rice"]
    stored = {r.key: r.response_body for r in placed.keys.collect()}
    assert stored == {"k": got["r1"].response_body}


def test_answers_are_the_documents_of_the_placed_orders(spark, small, scratch):
    answers = intake.answer_requests(spark, small, f"{scratch}/answers")
    t = Tables(spark, small)
    read = {name: spark.read.parquet(f"{scratch}/answers/{name}") for name in
            ("food_orders", "patrons", "order_lines", "request_keys", "outcomes")}
    documents = publish.order_documents(read["food_orders"], t.patrons.unionByName(read["patrons"]), read["order_lines"])
    new = {r.response_body for r in answers.where("status_code = 201 AND NOT replayed").collect()}
    assert {json.dumps(json.loads(b)["data"]) for b in new} == {
        json.dumps(json.loads(r.document)) for r in documents.collect()}
    outcomes = {r.request_id: (r.outcome == "REPLAY", r.error_code) for r in read["outcomes"].collect()}
    assert {r.request_id: (r.replayed, r.error_code) for r in answers.collect()} == outcomes
    # A retry in a later batch gets the stored answer.
    later = I.place_orders(t.raw("order_requests"), t.patrons, t.staff_members,
                           t.request_keys.unionByName(read["request_keys"]), t.food_orders)
    keyed = {r.response_body for r in read["request_keys"].collect()}
    again = {r.request_id: r.response_body for r in later.answers.where("replayed").collect()}
    firsts = {r.request_id: r.response_body for r in answers.collect()}
    assert keyed and keyed <= set(again.values()) and all(firsts[i] == b for i, b in again.items())
    assert spark_rows(later.outcomes.where("outcome = 'NEW'").select("request_id")) == spark_rows(
        t.raw("order_requests").where("length(idempotency_key) NOT BETWEEN 1 AND 200 OR idempotency_key IS NULL")
        .join(read["outcomes"].where("outcome = 'NEW'"), "request_id").select("request_id"))
