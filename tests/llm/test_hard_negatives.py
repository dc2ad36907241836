"""Hard negatives against a full search over vectors that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import hard_negatives


def full_search(rows, scale=256):
    """``anchor, positive, rank, negative, scores`` by comparing each anchor with every row."""
    rows = {k: (label, np.floor(scale * np.array(vector))) for k, vector, label in rows
            if None not in (k, label, vector) and all(x is not None and np.isfinite(x) for x in vector)}
    out = set()
    for anchor in (k for k in rows if k % 10 == 0):
        label, vector = rows[anchor]
        score = {k: int(vector @ other) for k, (_, other) in rows.items() if k != anchor}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in ranked if rows[k][0] == label][:5]:
            inside = [k for k in ranked if rows[k][0] != label and 80 * score[positive] <= 100 * score[k] <= 100 * score[positive]]
            out |= {(anchor, positive, n + 1, k, score[positive], score[k]) for n, k in enumerate(inside[:5])}
    return out


@pytest.mark.parametrize("tree", [30, 8192])
def test_negatives_equal_those_of_a_full_search(spark, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 8))
    rows = [(k, (centers[k % 6] * rng.uniform(0.5, 2) + rng.normal(0, 0.4, 8)).tolist(), int(rng.integers(0, 4))) for k in range(500)]
    rows += [(600 + k, rows[20][1], k % 2) for k in range(150)]  # ties
    rows += [(800, None, 1), (810, [1.0] * 8, None), (820, [float("nan")] * 8, 1), (830, [None] * 8, 1), (None, [1.0] * 8, 1),
             (840, [0.0] * 8, 1), (850, [-1.0] * 8, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    mined = lambda df: {tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()}
    found = mined(table)
    assert found == full_search(rows) and len(found) > 300
    if tree > 30:
        assert mined(table.unionByName(table.where("vec_id < 40")).withColumn("score", F.lit("x"))) == found
        assert mined(table.limit(0)) == set()


def test_tree_nodes_cover_what_lies_below_them():
    vectors = np.random.default_rng(1).integers(-50, 50, (700, 5))
    tree = hard_negatives.CoverTree(vectors)
    assert sorted(tree.rows) == list(range(700))

    def below(node):
        span = range(tree.first[node], tree.last[node])
        return [tree.rows[p] for p in span] if tree.leaf[node] else [row for child in span for row in below(child)]

    for node in range(len(tree.center)):
        apart = np.linalg.norm(vectors[below(node)] - vectors[tree.center[node]], axis=1)
        assert apart.max() <= tree.radius[node] + 1e-6 * tree.norm
