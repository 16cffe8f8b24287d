"""Nearest vectors by cosine, with random projections and a kd-tree.

Vectors are scaled to length 1 and projected to a few dimensions by Gaussian (2-stable) directions:
the squared distance of two projections is that of the vectors times a chi-square variable.  A kd-tree
over the projections parts all vectors into leaves of bounded size, each searched in a task of its own.
A query looks at the vectors of a leaf in the order of their projected distance and computes the true
cosine of each, until the chi-square test holds: any vector nearer than the k-th found would have
shown a smaller projected distance with the probability CONFIDENCE.  The first search is in the
query's own leaf; its result says which other leaves the test cannot rule out, and those are searched
next.

The tree's cuts are fitted on at most SAMPLE vectors; every vector is indexed.  Equal vectors are
indexed once, with their smallest ids, and equal queries are answered once.

Defined results: rows without id or vector, vectors of another length than most, and vectors that are
zero or hold null or non-finite numbers take no part, neither as queries nor as candidates; repeated
rows count once; ties go to the smaller id; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshelf.llm.tables import stored

DIMENSIONS = 8
CONFIDENCE = 0.99
LEAF = 8_192
SAMPLE = 50_000
STEP = 256
MOST_QUERIES = 20_000  # searched together in one leaf


def chi_square_quantile(p: float, dimensions: int = DIMENSIONS) -> float:
    """For an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        term = tail = exp(-x / 2)
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            tail += term
        low, high = (x, high) if 1 - tail < p else (low, x)
    return high


class Tree:
    """Cuts of projected space into 2**depth leaves, and the box of each leaf."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        self.boxes = np.full((1 << depth + 1, 2, DIMENSIONS), np.inf)
        self.boxes[:, 0] = -np.inf
        parts = {1: points}
        for node in range(1, 1 << depth):
            part = parts.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            for side, child in enumerate((2 * node, 2 * node + 1)):
                self.boxes[child] = self.boxes[node]
                self.boxes[child, 1 - side, axis] = cut
                parts[child] = part[(part[:, axis] >= cut) == bool(side)]
        self.boxes = self.boxes[1 << depth:]

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - (1 << self.depth)

    def within(self, point: np.ndarray, squared: float) -> np.ndarray:
        """Leaves whose box is at most so far from the point."""
        off = np.maximum(0, np.maximum(self.boxes[:, 0] - point, point - self.boxes[:, 1]))
        return np.flatnonzero((off ** 2).sum(1) <= squared)


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def search(points: pd.DataFrame, queries: pd.DataFrame, k: int, stop: float) -> pd.DataFrame:
    """The k nearest points of one leaf for each query, as far as the test asks for them."""
    found = []
    if len(points) and len(queries):
        x, projected, first = unit(points["vector"]), np.stack(points["projected"].to_numpy()).astype(float), points["first"].to_numpy()
        for key, q, at, far in zip(queries["key"], unit(queries["vector"]), np.stack(queries["projected"].to_numpy()).astype(float), queries["far"], strict=True):
            distance = ((projected - at) ** 2).sum(1)
            order = np.argsort(distance, kind="stable")
            best, score = np.zeros(0, np.int64), np.zeros(0)
            for low in range(0, len(order), STEP):
                if distance[order[low]] > stop * far:
                    break
                rows = order[low:low + STEP]
                best, score = np.append(best, rows), np.append(score, x[rows] @ q)
                top = np.lexsort((first[best], -score))[:k]
                best, score = best[top], score[top]
                if len(best) == k:
                    far = min(far, 2 - 2 * score[-1] + 1e-12)
            found.append(pd.DataFrame({"key": key, "score": score, "ids": points["ids"].to_numpy()[best]}))
    return pd.concat(found) if found else pd.DataFrame({"key": [], "score": [], "ids": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The k nearest other rows of every row that ``is_query`` (a condition on ``id``) selects:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the two vectors."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id IS NOT NULL")
    size = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = size["n"] if size else 1
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("vector") == width) & finite).where(F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("key", F.xxhash64("vector"))
    # Of equal vectors only the smallest ids can be among the nearest; one more, as a query is not
    # its own neighbour.  Spark cuts each group to these before it shuffles.
    order = Window.partitionBy("key").orderBy("id")
    points = (rows.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1)
              .groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids")))
    points = stored(points.withColumn("first", F.col("ids")[0]), "points")

    directions = np.random.default_rng(5).standard_normal((width, DIMENSIONS))
    count = points.count()
    sample = points.orderBy("key").select("vector").limit(SAMPLE).toPandas()["vector"]
    depth = min(max(0, int(np.ceil(np.log2(max(count, 1) / LEAF)))), 12)
    tree = Tree(unit(sample) @ directions if len(sample) else np.zeros((0, DIMENSIONS)), depth)
    stop = chi_square_quantile(CONFIDENCE)

    def projected(batches):
        for batch in batches:
            if len(batch):
                at = unit(batch["vector"]) @ directions
                yield batch.assign(projected=list(at), leaf=tree.leaf(at))

    shape = "key long, vector array<double>, {}projected array<double>, leaf long"
    indexed = stored(points.select("key", "vector", "ids", "first").mapInPandas(projected, shape.format("ids array<long>, first long, ")), "index")
    asked = rows.where(is_query).select("id", "key")
    queries = stored(asked.select("key").distinct().join(indexed.select("key", "vector", "projected", "leaf"), "key"), "queries")

    def searched(queries: DataFrame) -> DataFrame:
        """Search the leaf of each row; many queries of a leaf are dealt to several tasks."""
        parts = 1 + queries.count() // (MOST_QUERIES << depth)
        left = indexed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        right = queries.withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))
        return left.groupBy("leaf", "part").cogroup(right.groupBy("leaf", "part")).applyInPandas(
            lambda a, b: search(a, b, k + 1, stop), "key long, score double, ids array<long>")

    home = stored(searched(queries.withColumn("far", F.lit(4.0))), "home")
    reach = home.groupBy("key").agg(F.when(F.count("*") > k, 2 - 2 * F.min("score") + 1e-12).otherwise(4.0).alias("far"))

    def other_leaves(batches):
        for batch in batches:
            near = [np.setdiff1d(tree.within(np.asarray(at), stop * far), [leaf])
                    for at, far, leaf in zip(batch["projected"], batch["far"], batch["leaf"], strict=True)]
            out = batch.assign(leaf=near).explode("leaf").dropna(subset="leaf")
            yield out.astype({"leaf": "int64"})

    further = queries.join(reach, "key").select("key", "vector", "projected", "leaf", "far").mapInPandas(other_leaves, shape.format("") + ", far double")
    all_found = home.union(searched(stored(further, "further"))) if depth else home

    near = all_found.select("key", "score", F.explode("ids").alias("vec_id"))
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.distinct().withColumnRenamed("id", "query_id").join(best.drop("rank"), "key").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
