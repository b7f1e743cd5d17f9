"""Hard negatives against a full comparison."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import hard_negatives


def _slow(rows, anchors):
    own = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            own[i] = min(own.get(i, row), row)
    found = set()
    for a in anchors:
        if a not in own:
            continue
        label, vector = own[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in own.items()
                        if i != a and len(other) == len(vector))
        for minus, positive in [pair for pair in scored if own[pair[1]][0] == label][:5]:
            inside = [(-m, i) for m, i in scored if own[i][0] != label and 30 * -minus <= 100 * -m <= 90 * -minus]
            found |= {(a, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(inside[:10], 1)}
    return found


def _vectors(n, dim, seed=3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, dim))
    return [(centres[i % 6] * 0.3 + random.normal(size=dim) * 0.1).tolist() for i in range(n)]


def test_equal_to_a_full_comparison(spark):
    vectors = _vectors(700, 12)
    rows = [(i, vector, i % 5) for i, vector in enumerate(vectors)]
    rows += [(i, vectors[0], i % 2) for i in range(700, 1000)]  # one very common vector
    rows += [(1000, None, 1), (1010, [], 1), (1020, [None] * 12, 1), (1030, [math.nan] * 12, 1), (1040, vectors[3], None),
             (None, vectors[3], 1), (1050, [math.inf] * 12, 1), (1060, [0.5, 0.5], 1), (1061, [0.5, 0.4], 1), (1062, [0.4, 0.2], 2),
             (10, vectors[4], 3), (10, vectors[10], 0), (1070, [0.0] * 12, 2), (1080, [1e6] * 12, 2), (1081, [1e6] * 12, 1)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, rank string")
    want = _slow(rows, range(0, 1100, 10))
    for limits in ({}, {"tree_rows": 150, "anchors_at_once": 40}):
        got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, **limits).collect()
        assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_search_skips_boxes_that_are_too_far(monkeypatch):
    random = np.random.default_rng(5)
    vectors = np.floor(random.normal(size=(8_000, 3)) * 200)
    order = hard_negatives.pack(vectors, np.array([0, 1, 2]), 32)
    assert sorted(order.tolist()) == list(range(8_000))
    tree = hard_negatives.Tree(order, np.zeros(8_000), vectors[order], 32)
    best, read = hard_negatives.Best(5), []
    offer = hard_negatives.Best.offer
    monkeypatch.setattr(hard_negatives.Best, "offer", lambda self, scores, ids: (read.append(len(ids)), offer(self, scores, ids)))
    hard_negatives.search(tree, vectors[:1], np.array([0]), np.array([0]), [[best]], True)
    scores = vectors @ vectors[0]
    want = [i for i in np.lexsort((np.arange(8_000), -scores)) if i != 0][:5]
    assert sorted(-minus for _, minus in best.rows) == sorted(want)
    assert sum(read) < 800


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine(none, F.lit(True)).collect() == []
