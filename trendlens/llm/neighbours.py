"""Approximate nearest neighbours by inner product, over learned partitions.

A bounded sample gives a neighbour graph, which is cut into partitions of equal
size with few edges between them. A small classifier learns in which partitions
a vector's neighbours lie. It files every row under its most probable partition
and sends every query to several; there all rows are scored exactly. How many
partitions a query needs is measured on sample vectors kept out of learning. A
query whose partitions hold too few rows searches all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.batches import checked_fraction
from trendlens.session import materialize

SAMPLE_ROWS = 10_000
#: Partitions of a small table; their number grows with the root of the number of rows.
PARTITIONS, MOST_PARTITIONS = 32, 1024
ROWS_TO_LEARN = 50
GRAPH_NEIGHBOURS = 20
RECALL = 0.95
BLOCK_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not only zeros."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def top_products(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` rows with the largest inner product with each query, in no order."""
    largest = lambda block: np.argpartition(-(block @ rows.T), min(k, len(rows)) - 1, axis=1)[:, :k].copy()
    return np.concatenate([largest(queries[i : i + 250]) for i in range(0, len(queries), 250)])


def balanced_partitions(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into equal parts, moving nodes to where most of their neighbours are.

    Parts grow from seeds along the graph's edges; then nodes move for some
    rounds, those with the most to gain first, as long as there is room.
    """
    n = len(near)
    room = -(-n * 105 // (100 * parts))
    part = np.full(n, -1)
    ends = np.concatenate([np.repeat(np.arange(n), near.shape[1]), near.ravel()])
    others = np.concatenate([near.ravel(), np.repeat(np.arange(n), near.shape[1])])
    part[rng.choice(n, parts, replace=False)] = np.arange(parts)
    for _ in range(30):
        votes = np.zeros((n, parts), np.float32)
        known = part[others] >= 0
        np.add.at(votes, (ends[known], part[others[known]]), 1)
        votes += rng.random(votes.shape, np.float32) * 0.01
        wanted, gain = votes.argmax(axis=1), votes.max(axis=1)
        new, free = np.full(n, -1), np.full(parts, room)
        for node in np.argsort(-gain, kind="stable"):
            choice = wanted[node] if free[wanted[node]] else int(np.where(free > 0, votes[node], -1).argmax())
            new[node] = choice
            free[choice] -= 1
        if (new == part).all():
            break
        part = new
    return part


@dataclass(frozen=True)
class Router:
    """One hidden layer, and the number of partitions to search."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    scale: float
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions by falling probability."""
        hidden = np.maximum(vectors * self.scale @ self.w1 + self.b1, 0)
        return np.argsort(-(hidden @ self.w2 + self.b2), axis=1, kind="stable")


def _train(x: np.ndarray, goals: np.ndarray, rng: np.random.Generator, hidden: int = 128, rounds: int = 30) -> list[np.ndarray]:
    """Fit the classifier to each vector's shares of neighbours by partition, with Adam."""
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.05, (hidden, goals.shape[1])), np.zeros(goals.shape[1])]
    mean, square, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            w1, b1, w2, b2 = weights
            h = np.maximum(x[rows] @ w1 + b1, 0)
            z = h @ w2 + b2
            p = np.exp(z - z.max(axis=1, keepdims=True))
            d = (p / p.sum(axis=1, keepdims=True) - goals[rows]) / len(rows)
            dh = (d @ w2.T) * (h > 0)
            step += 1
            for i, g in enumerate((x[rows].T @ dh, dh.sum(axis=0), h.T @ d, d.sum(axis=0))):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                weights[i] = weights[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_router(sample: np.ndarray, partitions: int = PARTITIONS, recall: float = RECALL, seed: int = 5) -> Router:
    """Learn partitions from sample vectors (one a row)."""
    rng = np.random.default_rng(seed)
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    scale = 1 / max(float(np.abs(sample).std()), 1e-30)
    parts = min(partitions, max(1, len(sample) // ROWS_TO_LEARN))
    k = min(GRAPH_NEIGHBOURS, len(sample) - 1)
    if parts == 1 or k < 1:
        dims = sample.shape[1]
        return Router(np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1), scale, 1)
    near = top_products(sample, sample, k + 1)
    part = balanced_partitions(near, parts, rng)
    goals = np.zeros((len(sample), parts))
    np.add.at(goals, (np.repeat(np.arange(len(sample)), k + 1), part[near].ravel()), 1 / (k + 1))
    held = rng.permutation(len(sample))[: len(sample) // 5]
    learning = np.setdiff1d(np.arange(len(sample)), held)
    router = Router(*_train(sample[learning] * scale, goals[learning], rng), scale, 1)
    filed = router.order(sample)[:, 0]
    rank = np.argsort(router.order(sample[held]), axis=1)
    needed = np.take_along_axis(rank, filed[near[held]], axis=1)
    found = [(needed < probes).mean() for probes in range(1, parts + 1)]
    return Router(router.w1, router.b1, router.w2, router.b2, scale, 1 + int(np.argmax(np.array(found) >= recall)))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS, **learning: float,
) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do those of another
    length than most. No usable vectors give no rows. Partitions are learned from
    about ``sample_rows`` rows, or ``ROWS_TO_LEARN`` for each partition if that is
    more; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(F.col("v")))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == length.n)
    learning = {"partitions": min(MOST_PARTITIONS, max(PARTITIONS, int(length["count"] ** 0.5 / 8)))} | learning
    sample_rows = max(sample_rows, ROWS_TO_LEARN * learning["partitions"])
    sample = checked_fraction(rows, "vec_id", sample_rows).select("vec_id", "v").toPandas().sort_values("vec_id")
    router = fit_router(np.stack(sample.v.to_list()), **learning)

    @F.arrow_udf("array<int>")
    def partitions(batch: pa.Array) -> pa.Array:
        order = router.order(np.array(batch.flatten()).reshape(len(batch), -1))
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    order = partitions("v")
    filed = materialize(rows.withColumn("parts", F.when(F.col("asks"), order).otherwise(F.slice(order, 1, 1))), "filed-vectors")
    held = dict(filed.groupBy(F.col("parts")[0].alias("part")).count().collect())  # one row per partition
    held = F.array(*[F.lit(held.get(part, 0)).cast("long") for part in range(max(held) + 1)])
    likeliest = F.slice("parts", 1, router.probes)
    enough = F.aggregate(likeliest, F.lit(0).cast("long"), lambda n, part: n + F.coalesce(F.get(held, part), F.lit(0))) > k
    sizes = filed.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    asking = filed.where("asks").select("vec_id", "v", F.explode(F.when(enough, likeliest).otherwise(F.col("parts"))).alias("part"))
    ask_sizes = asking.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("ask_blocks"))
    grid = materialize(sizes.join(ask_sizes, "part"), "partition-blocks")  # one row per partition
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = filed.select("vec_id", "v", F.col("parts")[0].alias("part")).join(F.broadcast(grid), "part").select("part", own("blocks").alias("block"), every("ask_blocks").alias("ask_block"), F.col("vec_id").alias("stored_id"), F.col("v").alias("stored_v"))
    asked = asking.join(F.broadcast(grid), "part").select("part", every("blocks").alias("block"), own("ask_blocks").alias("ask_block"), "vec_id", "v")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        matrix = lambda t, name: np.array(t.column(name).combine_chunks().flatten()).reshape(t.num_rows, -1)
        found = []
        if queries.num_rows and rows.num_rows:
            ids, x = rows.column("stored_id").to_numpy(), matrix(rows, "stored_v")
            asked_ids, q = queries.column("vec_id").to_numpy(), matrix(queries, "v")
            for start in range(0, len(q), 200):
                products = q[start : start + 200] @ x.T
                last = min(k + 1, len(ids))
                least = np.partition(products, len(ids) - last, axis=1)[:, len(ids) - last]
                for i, row in enumerate(products, start):
                    close = np.flatnonzero((row >= least[i - start] - 1e-9 * (1 + abs(least[i - start]))) & (ids != asked_ids[i]))
                    score = (x[close] * q[i]).sum(axis=1)  # the same sum for equal vectors, so that ties are ties
                    best = np.lexsort((ids[close], -score))[:k]
                    found.append((np.full(len(best), asked_ids[i]), ids[close][best], score[best]))
        a, b, c = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": a, "vec_id": b, "score": c})

    cell = ["part", "block", "ask_block"]
    found = asked.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
