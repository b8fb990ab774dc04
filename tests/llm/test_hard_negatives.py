"""Hard negatives against a full comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.distance_tree import Tree, distances
from tidemark.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, leaf string"
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, is_anchor):
    kept = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            kept[i] = ([math.floor(256 * float(np.float32(x))) for x in vector] + [0, 0, 0], label)
    out = set()
    for a in filter(is_anchor, kept):
        scored = [(-sum(x * y for x, y in zip(kept[a][0], v)), i, label) for i, (v, label) in kept.items() if i != a]
        scored.sort()
        same, other = ([(-s, i) for s, i, label in scored if (label == kept[a][1]) == is_same] for is_same in (True, False))
        for p, i in same[:5]:
            fit = [(s, j) for s, j in other if 50 * p <= 100 * s <= 95 * p]
            out |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("leaf_rows", [20, 4096])
def test_equals_a_full_comparison(spark, leaf_rows):
    rng = random.Random(leaf_rows)
    centres = [[rng.gauss(0, 1) for _ in range(3)] for _ in range(6)]
    rows = []
    for i in range(600):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, 0.1) for x in centre], rng.randrange(4), "a", "b"))
    rows += [(600 + i, [1.0, 0.5, 0.25], i % 3, "a", "b") for i in range(60)]  # many ties
    rows += [
        (700, None, 1, "a", "b"), (710, [1.0, None, 0.0], 1, "a", "b"), (720, [math.nan, 1.0, 0.0], 1, "a", "b"),
        (730, [math.inf, 1.0, 0.0], 1, "a", "b"), (740, [1.0, 1.0, 1.0], None, "a", "b"), (None, [1.0, 1.0, 1.0], 1, "a", "b"),
        (750, [], 1, "a", "b"), (760, [2.0], 1, "a", "b"), (770, [0.0, 0.0, 0.0], 1, "a", "b"), rows[3], rows[10],
    ]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, leaf_rows=leaf_rows)
    got = [tuple(r) for r in found.select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("rows", [[], [(10, None, None, "a", "b")], [(10, [1.0], 1, "a", "b")], [(11, [1.0], 1, "a", "b")]])
def test_nothing_to_find(spark, rows):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert found.count() == 0


def test_anchors_meet_rows_in_a_shuffle(spark, monkeypatch):
    plans, store = [], hard_negatives.stored

    def keep(df, job):
        if job == "best_scores":
            plans.append(df._jdf.queryExecution().toString())
        return store(df, job)

    monkeypatch.setattr(hard_negatives, "stored", keep)
    rows = [(i, [float(i % 7), 1.0], i % 3, "a", "b") for i in range(40)]
    mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert plans and "Broadcast" not in plans[0]


def test_tree_skips_only_leaves_out_of_reach():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 1, 4)) * 10 + rng.normal(size=(12, 80, 4))
    points = points.reshape(-1, 4)
    tree = Tree(points[::3], 30, fan=4)
    leaf = tree.assign(points)
    tree.measured({int(k): tree.spans(int(k), points[leaf == k]) for k in np.unique(leaf)})
    queries = points[::50]
    inner, outer = np.full((len(queries), 1), 1.0), np.full((len(queries), 1), 3.0)
    d = distances(queries, points)
    reached = tree.reached(queries, inner, outer)
    visits = 0
    for k in np.unique(leaf):
        needed = np.flatnonzero(((d >= 1.0) & (d <= 3.0))[:, leaf == k].any(1))
        assert set(needed) <= set(reached[k])
        visits += len(reached[k])
    assert visits < 0.5 * len(queries) * len(np.unique(leaf))
