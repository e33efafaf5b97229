"""Status rules and the replay of status commands, checked against a plain sequential fold."""

from __future__ import annotations

import datetime as dt
import random

from orderflow import config
from orderflow.operators import lifecycle as L
from orderflow.operators import quality as Q
from orderflow.operators import views as V

from fixtures import frame, uid

T0 = dt.datetime(2026, 12, 31, 16, 0, tzinfo=dt.timezone.utc)
ROLES_BY_ID = {uid(1, 1): "ADMIN", uid(1, 2): "MANAGER", uid(1, 3): "SERVICE", uid(1, 4): "KITCHEN"}


def staff(spark):
    return frame(spark, "staff_members", [(i, r.title(), f"{r.lower()}@example.test", r, True, T0, T0)
                                          for i, r in ROLES_BY_ID.items()])


def test_all_25_pairs(spark):
    rows = [(uid(5, i * 5 + j), uid(3, 1), a, b, None, T0)
            for i, a in enumerate(config.STATUSES) for j, b in enumerate(config.STATUSES)]
    out = Q.classify_transitions(frame(spark, "status_log", rows)).collect()
    verdicts = [r.verdict for r in out]
    assert verdicts.count("NOOP") == 5 and verdicts.count("LEGAL") == 6 and verdicts.count("ILLEGAL") == 14


def test_next_actions_by_role(spark):
    orders = frame(spark, "food_orders", [(uid(3, i), f"ORD-{i:06d}", uid(2, 1), s, T0, T0)
                                          for i, s in enumerate(config.STATUSES)])
    kitchen = {r.status: r.moves for r in V.next_actions(orders, "KITCHEN").collect()}
    assert kitchen == {"CONFIRMED": ["PREPARING"], "PREPARING": ["READY"], "READY": [], "COMPLETED": [],
                       "CANCELLED": []}
    admin = {r.status: r.moves for r in V.next_actions(orders, "ADMIN").collect()}
    assert admin["READY"] == ["COMPLETED", "CANCELLED"]
    service = {r.status: r.moves for r in V.next_actions(orders, "SERVICE").collect()}
    assert service["READY"] == ["COMPLETED"] and service["CONFIRMED"] == []


def replay(spark, start_status, commands):
    orders = frame(spark, "food_orders", [(uid(3, 1), "ORD-000001", uid(2, 1), start_status, T0, T0)])
    rows = [(seq, oid, to, who, T0 + dt.timedelta(seconds=seq)) for seq, oid, to, who in commands]
    cmds = frame(spark, "status_commands", rows)
    return L.apply_status_commands(cmds, orders, staff(spark), frame(spark, "patrons", []))


def test_sequence_from_confirmed(spark):
    admin = uid(1, 1)
    seq = ["READY", "COMPLETED", "COOKING", "PREPARING", "PREPARING", "CONFIRMED", "READY", "COMPLETED", "CANCELLED"]
    r = replay(spark, "CONFIRMED", [(i + 1, uid(3, 1), s, admin) for i, s in enumerate(seq)])
    got = [(x.outcome, x.error_code) for x in r.outcomes.orderBy("seq").collect()]
    assert got == [
        ("REJECTED", "INVALID_STATUS_TRANSITION"), ("REJECTED", "INVALID_STATUS_TRANSITION"),
        ("REJECTED", "VALIDATION_FAILED"), ("APPLIED", None), ("NOOP", None),
        ("REJECTED", "INVALID_STATUS_TRANSITION"), ("APPLIED", None), ("APPLIED", None),
        ("REJECTED", "INVALID_STATUS_TRANSITION"),
    ]
    assert r.events.count() == 3
    final = r.orders.collect()[0]
    assert final.status == "COMPLETED"


def test_race_ends_in_one_status(spark):
    admin = uid(1, 1)
    cmds = [(i + 1, uid(3, 1), "COMPLETED" if i % 2 == 0 else "CANCELLED", admin) for i in range(12)]
    r = replay(spark, "READY", cmds)
    outs = r.outcomes.orderBy("seq").collect()
    assert len(outs) == 12 and sum(o.outcome == "APPLIED" for o in outs) == 1
    assert {o.status_after for o in outs} == {"COMPLETED"}


def test_roles_and_unknowns(spark):
    cmds = [
        (1, uid(3, 1), "PREPARING", uid(1, 3)),      # SERVICE may not start
        (2, uid(3, 1), "PREPARING", uid(1, 99)),     # unknown actor
        (3, uid(3, 77), "PREPARING", uid(1, 1)),     # unknown order
        (4, "not-an-id", "PREPARING", uid(1, 1)),
        (5, uid(3, 1), "CONFIRMED", uid(1, 4)),      # forbidden no-op stays FORBIDDEN
        (6, uid(3, 1), "PREPARING", uid(1, 4)),      # KITCHEN may start
    ]
    r = replay(spark, "CONFIRMED", cmds)
    got = {x.seq: (x.outcome, x.error_code, x.status_after) for x in r.outcomes.collect()}
    assert got[1] == ("REJECTED", "FORBIDDEN", "CONFIRMED")
    assert got[2] == ("REJECTED", "UNAUTHORIZED", "CONFIRMED")
    assert got[3] == ("REJECTED", "RESOURCE_NOT_FOUND", None)
    assert got[4][1] == "VALIDATION_FAILED"
    assert got[5] == ("REJECTED", "FORBIDDEN", "CONFIRMED")
    assert got[6] == ("APPLIED", None, "PREPARING")


def fold(start, commands):
    """The plain sequential rule: one command at a time, each seeing the status left by the last."""
    status, out = start, {}
    for seq, to in sorted(commands):
        if to not in config.STATUSES:
            out[seq] = ("REJECTED", status)
        elif to == status:
            out[seq] = ("NOOP", status)
        elif to in config.LEGAL_MOVES[status]:
            status = to
            out[seq] = ("APPLIED", status)
        else:
            out[seq] = ("REJECTED", status)
    return out


def test_matches_sequential_fold_on_random_orders(spark):
    rng = random.Random(7)
    admin = uid(1, 1)
    orders, cmds, expected = [], [], {}
    seq = 0
    for o in range(60):
        start = rng.choice(config.STATUSES)
        oid = uid(3, o)
        orders.append((oid, f"ORD-{o:06d}", uid(2, 1), start, T0, T0))
        mine = []
        for _ in range(rng.randint(0, 9)):
            seq += rng.randint(1, 5)
            mine.append((seq, rng.choice(config.STATUSES + ("COOKING",))))
        rng.shuffle(mine)
        for s, to in mine:
            cmds.append((s, oid, to, admin, T0 + dt.timedelta(seconds=s)))
        for s, v in fold(start, mine).items():
            expected[s] = v
    r = L.apply_status_commands(frame(spark, "status_commands", cmds), frame(spark, "food_orders", orders),
                                staff(spark), frame(spark, "patrons", []))
    got = {x.seq: (x.outcome, x.status_after) for x in r.outcomes.collect()}
    assert got == expected
