"""Approximate nearest neighbours by largest inner product, through low-dimensional projections.

Vectors gain one coordinate that makes all of them equally long, so the largest inner product is the
smallest distance. Gaussian projections to `PROJECTED` dimensions keep distances in expectation, and
the ratio of projected to true squared distance follows a chi-square distribution. Each block of
vectors indexes its projections by a kd-tree. A query opens leaves in order of their projected
distance and verifies their vectors in full, until the test says that a vector beyond the next leaf
is nearer than the worst of the neighbours held so far with a probability below `MISS`.

Blocks of queries meet blocks of vectors; each meeting keeps its best `k`, and those of all blocks
merge by query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTED = 8
LEAF = 512
MISS = 0.1
VECTOR_BLOCK = 20_000
QUERY_BLOCK = 5_000


def chi_square_quantile(chance: float, freedom: int) -> float:
    """Value that a chi-square variable with an even number of degrees of freedom stays below with `chance`."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if below < chance else (low, middle)
    return low


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf after splitting at medians of the widest coordinate."""
    found, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            found.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return found


def search_block(ids: np.ndarray, vectors: np.ndarray, longest: float, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, inner products) of about the k best vectors for each query, best first; id -1 fills up."""
    count, size = len(queries), vectors.shape[1]
    plane = np.random.default_rng(11).standard_normal((size + 1, PROJECTED))
    lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    points, aims = np.column_stack([vectors, lift]) @ plane, queries @ plane[:size]
    reach = (queries**2).sum(axis=1) + longest**2  # squared distance is this less twice the inner product
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    gaps = np.zeros((count, len(leaves)))
    for axis in range(PROJECTED):
        aim = aims[:, axis, None]
        gaps += np.maximum(np.maximum(low[:, axis] - aim, aim - high[:, axis]), 0) ** 2
    order = np.argsort(gaps, axis=1)
    best_ids, best = np.full((count, k), -1), np.full((count, k), -np.inf)
    limit, live = chi_square_quantile(1 - MISS, PROJECTED), np.arange(count)
    for turn in range(len(leaves)):
        worst = np.maximum(reach[live] - 2 * best[live, -1], 0)
        live = live[gaps[live, order[live, turn]] <= limit * worst]
        if not len(live):
            break
        for leaf in np.unique(order[live, turn]):
            rows, asked = leaves[leaf], live[order[live, turn] == leaf]
            products = queries[asked] @ vectors[rows].T
            products[query_ids[asked, None] == ids[rows]] = -np.inf
            better = (products >= best[asked, -1:]).any(axis=1) & np.isfinite(products).any(axis=1)
            asked, products = asked[better], products[better]
            all_ids = np.hstack([best_ids[asked], np.where(np.isfinite(products), ids[rows], np.int64(-1))])
            products = np.hstack([best[asked], products])
            kept = np.lexsort((all_ids, -products), axis=1)[:, :k]
            best_ids[asked], best[asked] = np.take_along_axis(all_ids, kept, 1), np.take_along_axis(products, kept, 1)
    return best_ids, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of about the k vectors with the largest inner product to each query.

    Both tables have `vec_id` and `embedding`; a query never finds its own vec_id. Ranks start at 1,
    ties go to the smaller vec_id, and scores are exact. Vectors that are null, zero, or hold null or
    non-finite components take no part, and vectors of another length than a query's are not compared
    with it. Repeated vec_ids count once for each row of `vectors`.
    """

    def usable(df: DataFrame) -> DataFrame:
        exact = F.col("embedding").cast("array<double>")
        fine = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(exact, lambda x: x != 0)
        return df.where(F.col("vec_id").isNotNull() & fine).select("vec_id", exact.alias("embedding"), F.size("embedding").alias("size"))

    base, asked = usable(vectors), usable(queries)
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    rows, longest = base.agg(F.count("*"), F.sqrt(F.max(square))).first()
    parts, groups = max(1, -(-rows // VECTOR_BLOCK)), max(1, -(-asked.count() // QUERY_BLOCK))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        own = right["vec_id"].to_numpy(np.int64)
        ids, scores = search_block(left["vec_id"].to_numpy(np.int64), np.stack(left["embedding"]), longest, own, np.stack(right["embedding"]), k)
        found = ids >= 0
        return pd.DataFrame({"query_id": np.repeat(own, k)[found.ravel()], "vec_id": ids[found], "score": scores[found]})

    numbers = lambda n: F.array(*[F.lit(i) for i in range(n)]) if n < 100 else F.sequence(F.lit(0), F.lit(n - 1))
    base = base.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("group", F.explode(numbers(groups)))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("part", F.explode(numbers(parts)))
    meeting = ["part", "group", "size"]
    found = base.groupBy(*meeting).cogroup(asked.groupBy(*meeting)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the `embeddings` table in `folder`."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
