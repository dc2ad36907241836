"""Hard negatives by inner product: cover trees over norm-augmented vectors.

Vectors are dealt to blocks, and each block becomes a cover tree.  A further coordinate brings all vectors of a block to
one norm, which turns inner products into distances: the covering radius of a node bounds how far the products of all
vectors below it can lie from its own.  Anchors come in blocks too, and each block of anchors meets every tree.  A
search descends from the best nodes first, opens only those that can still hold an answer, and computes exact products
at the leaves.

The first search finds each anchor's positives: its best neighbours with the same label.  The second finds, for each
positive, the best vectors with another label within a window of scores just below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import stored

#: Vectors in a tree and anchors in a block, on average.
TREE, ANCHORS = 8192, 4096
#: Covering radii shrink by this factor from level to level; a node with few vectors is a leaf.
SHRINK, LEAF = 0.95, 64


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers from each start to before its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """A cover tree over vectors of whole numbers.

    Node ``n`` stands for the vector ``center[n]`` and lies within ``radius[n]`` of all vectors below it.  From
    ``first[n]`` to before ``last[n]`` are its children or, if ``leaf[n]``, its places in ``rows`` and ``vectors``.
    """

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(float)
        square = (wide ** 2).sum(axis=1)
        self.norm = np.sqrt(square.max())
        augmented = np.column_stack((wide, np.sqrt(np.maximum(self.norm ** 2 - square, 0))))
        # Vectors of one norm: the product alone gives the distance.
        distances = lambda members, row: np.sqrt(np.maximum(2 * (self.norm ** 2 - members @ augmented[row]), 0))
        nodes, rows, placed = [[0, 0.0, 0, 0, True]], [], 0
        waiting = [(0, np.arange(len(vectors)), np.inf)]
        while waiting:
            node, members, reach = waiting.pop()
            own = augmented[members]
            nearest = distances(own, nodes[node][0])
            radius = nodes[node][1] = float(nearest.max())
            if len(members) <= LEAF or radius <= 1e-6 * self.norm:
                nodes[node][2:4] = placed, placed + len(members)
                placed += len(members)
                rows.append(members)
                continue
            reach = SHRINK * min(reach, radius)
            # A node is its own first child.  The vector farthest from all children becomes the next, until all are covered.
            child, centers = np.zeros(len(members), np.int64), [nodes[node][0]]
            while nearest[farthest := nearest.argmax()] > reach:
                there = distances(own, members[farthest])
                there[farthest] = 0
                child[there < nearest] = len(centers)
                nearest = np.minimum(nearest, there)
                centers.append(members[farthest])
            nodes[node][2:] = len(nodes), len(nodes) + len(centers), False
            for k, center in enumerate(centers):
                waiting.append((len(nodes), members[child == k], reach))
                nodes.append([center, 0.0, 0, 0, True])
        self.rows = np.concatenate(rows)
        self.center, self.radius, self.first, self.last, self.leaf = map(np.array, zip(*nodes, strict=True))
        self.centers, self.vectors = vectors[self.center], vectors[self.rows]

    def best(self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
             ) -> tuple[list[np.ndarray], np.ndarray]:
        """The first ``k`` allowed rows within each window of scores, best first, and the scores of all rows in sight.

        Equal scores come in the order of the rows.
        """
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        spread = length * (self.radius + 1e-6 * self.norm)
        scores = np.zeros(len(self.rows), self.vectors.dtype)
        found, needed, width = np.empty(0, np.int64), low.astype(float), 8
        nodes, middle = np.array([0]), self.centers[:1] @ query
        picked = [found] * len(low)
        while len(nodes):
            most, least = middle + spread[nodes], middle - spread[nodes]
            open_ = ((most[:, None] >= needed) & (least[:, None] <= high)).any(axis=1)
            order = np.flatnonzero(open_)[np.argsort(-most[open_])]
            now, later = nodes[order[:width]], order[width:]
            width *= 2
            leaf = self.leaf[now]
            children = _ranges(self.first[now[~leaf]], self.last[now[~leaf]])
            places = _ranges(self.first[now[leaf]], self.last[now[leaf]])
            places = places[allowed[self.rows[places]]]
            rows = self.rows[places]
            scores[rows] = self.vectors[places] @ query
            rows = rows[(scores[rows] >= needed.min()) & (scores[rows] <= high.max())]
            if len(rows):
                found = np.append(found, rows)
                found = found[np.lexsort((found, -scores[found]))]
                value = scores[found]
                picked = [found[(value >= a) & (value <= b)][:k] for a, b in zip(low, high, strict=True)]
                needed = np.array([scores[p[-1]] if len(p) == k else a for p, a in zip(picked, low, strict=True)], float)
                found = np.unique(np.concatenate(picked))
            nodes = np.append(nodes[later], children)
            middle = np.append(middle[later], self.centers[children] @ query)
        return picked, scores


def _frame(side: pd.DataFrame) -> pd.DataFrame:
    """Rows in the order of their ids; of those that share an id, the one with the smallest label and vector."""
    if side["vec_id"].duplicated().any():
        side = side.assign(order=side["vector"].map(tuple)).sort_values(["label", "order"])
    return side.drop_duplicates("vec_id").sort_values("vec_id", ignore_index=True)


def _matrices(*sides: pd.DataFrame) -> list[np.ndarray]:
    """The vectors of each side; shorter ones are filled up with zeros.  In the narrowest type with exact products."""
    width = max(max(map(len, side["vector"])) for side in sides)
    out = [np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in side["vector"]], np.int64).reshape(
        len(side), width) for side in sides]
    # No sum of products, whole or partial, exceeds the product of the norms.
    most = np.prod([np.sqrt((m.astype(float) ** 2).sum(axis=1).max()) for m in out])
    exact = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return [m.astype(exact) for m in out]


def _search(same: bool, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search a block of vectors for a block of anchors, which bring their windows of scores."""

    def search(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"anchor_id": [], "window": [], "other_id": [], "score": []}, dtype="int64")]
        if len(vectors) and len(anchors):
            vectors, anchors = _frame(vectors), _frame(anchors)
            matrix, queries = _matrices(vectors, anchors)
            tree, ids, labels = CoverTree(matrix), vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            for query, anchor in zip(queries, anchors.itertuples(), strict=True):
                allowed = (labels == anchor.label) == same
                allowed &= ids != anchor.vec_id
                picked, scores = tree.best(query, allowed, anchor.low, anchor.high, k)
                rows = np.concatenate(picked)
                out.append(pd.DataFrame({"anchor_id": anchor.vec_id, "window": np.repeat(np.arange(len(picked)), list(map(len, picked))),
                                         "other_id": ids[rows], "score": scores[rows].astype(np.int64)}))
        return pd.concat(out)

    return search


def _found(vectors: DataFrame, anchors: DataFrame, trees: int, blocks: int, same: bool, k: int) -> DataFrame:
    """``anchor_id, window, other_id, score, rank``: the first ``k`` rows of each anchor's windows over all trees."""
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    left = vectors.select("*", part(trees).alias("tree"), every(blocks).alias("block"))
    right = anchors.select("*", every(trees).alias("tree"), part(blocks).alias("block"))
    # Both sides come from one table; new names for their columns tell them apart.
    fresh = lambda side: side.select([F.col(c).alias(c) for c in side.columns]).groupBy("tree", "block")
    found = fresh(left).cogroup(fresh(right)).applyInPandas(
        _search(same, k), "anchor_id long, window int, other_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, scale: int = 256,
                   least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """For each anchor and each of its ``positives`` best neighbours with its label, the ``negatives`` best others.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``, whose components are multiplied by ``scale`` and rounded
    down.  ``anchors`` says which rows are anchors.  A negative has another label and a score of ``least_percent`` to
    ``most_percent`` of the positive's.  Of equal scores, the smallest ``vec_id`` comes first.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Rows without an id, a label
    or a vector of finite components take no part.  Rows that share an id count as one.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("string").alias("label"), anchors.alias("anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    size = vectors.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    trees, blocks = size[0] // TREE + 1, size[1] // ANCHORS + 1
    asked, vectors = vectors.where("anchor").drop("anchor"), vectors.drop("anchor")
    bound = lambda value: F.array(F.lit(value).cast("double"))
    near = stored(_found(vectors, asked.select("*", bound("-Infinity").alias("low"), bound("Infinity").alias("high")),
                         trees, blocks, True, positives), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("near"))
    limit = lambda round_, percent: F.transform("near", lambda p: round_(p["score"] * percent / F.lit(100)).cast("double"))
    hard = _found(vectors, asked.join(windows, "vec_id").select(
        *asked.columns, limit(F.ceil, least_percent).alias("low"), limit(F.floor, most_percent).alias("high")),
        trees, blocks, False, negatives)
    return near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
                       (F.col("rank") - 1).alias("window")).join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
