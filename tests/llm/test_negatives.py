"""Hard negatives against all scores of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import negatives
from tunestar.llm.negatives import hard_negatives, summary

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, x int"
NAN, INF = float("nan"), float("inf")


def expected(rows, every, positives=5, most=10):
    x = {i: (np.array([math.floor(256 * c) for c in v], object), label) for i, v, label in rows
         if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and len(v) == 10}
    out = set()
    for a in (i for i in x if i % every == 0):
        scored = sorted((-int(x[a][0] @ v), i, label) for i, (v, label) in x.items() if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == x[a][1]][:positives]:
            others = [(i, -s) for s, i, label in scored if label != x[a][1] and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            out |= {(a, p, rank + 1, i, -p_score, s) for rank, (i, s) in enumerate(others[:most])}
    return out


def made_up(size=900):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 10))
    labels = rng.integers(0, 6, size)
    x = np.round(centres[labels] + rng.standard_normal((size, 10)), 1)  # few digits, so that scores tie
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, labels))]
    rows += [(size + i, rows[0][1], i % 3) for i in range(300)]  # one vector many times
    odd = [None, [], [1.0], [None, *[1.0] * 9], [NAN] * 10, [INF, *[0.0] * 9]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[1][1], None), (None, rows[1][1], 1), (4000, [0.0] * 10, 77)]
    return rows


@pytest.mark.parametrize("batch_entries", [negatives.BATCH_ENTRIES, 40])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, batch_entries):
    monkeypatch.setattr(negatives, "BATCH_ENTRIES", batch_entries)
    rows, every = made_up(), 40 if batch_entries > 40 else 400
    table = spark.createDataFrame([(*r, "own", 1) for r in [*rows, rows[40], rows[80]]], SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, every)


def test_summaries_enclose_scores():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-99, 99, (40, 13)), rng.integers(-99, 99, (50, 13))
    for entries in (1, 4, 16):
        (means, spread), (other_means, other_spread) = summary(a, entries), summary(b, entries)
        middle, reach = means @ other_means.T, spread @ other_spread.T + 1e-6
        assert (np.abs(a @ b.T - middle) <= reach).all()


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [1.0, 2.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 2)]])
def test_nothing_to_mine(spark, rows):
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") == 0).collect() == []


def test_scores_beyond_doubles_are_exact(spark):
    big = 2.0**17 - 1 / 256
    rows = [(0, [big] * 10, 1), (1, [big] * 9 + [1.0], 1), (2, [big] * 7 + [0.5] * 3, 2), (3, [big] * 7 + [0.5, 0.5, 129 / 256], 2)]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    assert {tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).collect()} == expected(rows, 10)
