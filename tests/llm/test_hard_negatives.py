"""Hard negatives against a plain search. All vectors here are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderflow.llm.hard_negatives import _Anchors, _Vectors, coded_vectors, hard_negatives, score_intervals

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def made_up_rows():
    """Clusters with near and exact copies, another length, ties, and rows that take no part."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((6, 40))
    rows = [(i, int(random.integers(3)), (centres[i % 6] + 0.4 * random.standard_normal(40)).tolist())
            for i in range(600)]
    rows += [(600 + i, i % 3, rows[i % 2][2]) for i in range(120)]
    rows += [(800 + i, i % 2, random.standard_normal(70).tolist()) for i in range(60)]
    rows += [(900, 0, []), (901, 1, []), (910, 1, [0.0] * 40)]
    odd = [(1000, None, [1.0] * 40), (1001, 1, None), (1002, 1, [1.0] * 39 + [None]), (None, 1, [1.0] * 40),
           (1003, 1, [float("nan")] * 40), (1004, 1, [float("inf")] * 40), (1005, 1, [1e30] * 40)]
    return rows, odd


def plain_negatives(rows):
    found = set()
    whole = {i: (label, np.floor(np.float32(v).astype(float) * 256).astype(int)) for i, label, v in rows}
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        near = sorted((-int(v @ vector), i, own) for i, (own, v) in whole.items() if i != anchor and len(v) == len(vector))
        for s, positive, _ in [x for x in near if x[2] == label][:5]:
            others = [x for x in near if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            found |= {(anchor, positive, rank + 1, i, -s, -t) for rank, (t, i, _) in enumerate(others)}
    return found


def test_equals_a_plain_search(spark):
    rows, odd = made_up_rows()
    table = spark.createDataFrame([(*row, "clash") for row in [*rows, *odd, *rows[:30]]], SCHEMA)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)


def test_intervals_hold_every_score(spark):
    rows, _ = made_up_rows()
    coded = coded_vectors(spark.createDataFrame([(*row, "") for row in rows[:720]], SCHEMA)).toArrow()
    vectors = _Vectors(pa.table(coded))
    least, greatest = score_intervals(_Anchors(vectors.exact), vectors, slice(0, None))
    scores = vectors.exact @ vectors.exact.T
    assert (least <= scores).all() and (scores <= greatest).all()
    # They tell near vectors from far ones.
    assert (greatest < scores.diagonal()[:, None] * 0.9).mean() > 0.5


def test_empty_and_without_anchors(spark):
    rows, _ = made_up_rows()
    table = spark.createDataFrame([(*row, "") for row in rows[:20]], SCHEMA)
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == -1).count() == 0
