"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector goes to one leaf.  A query visits
leaves best bin first: a priority queue holds the branches not taken, ordered by how close
their centre is.  How many leaves to visit is calibrated: for some queries the true
neighbours are found by comparing with all vectors, and visits are widened until the leaves
visited hold the wanted share of them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.runtime import reliable_checkpoint

#: Most vectors that the tree is fitted on, and most queries that calibrate the search.
SAMPLE, CALIBRATION = 20_000, 200
BRANCHES = 8
#: Vectors that a leaf should hold, and most leaves of a tree.
LEAF_ROWS, MOST_LEAVES = 500, 4096
RECALL = 0.95
#: Vectors and queries that one unit of work compares.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4000
QUERIES_AT_ONCE = 64
#: Leaves visited first; what they hold bounds what further leaves need to return.
FIRST_VISITS = 4


@dataclass
class Tree:
    """Children of each node, or its leaf number; ``centres`` holds the centre of each node."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @property
    def leaves(self) -> int:
        return 1 + max(self.leaf)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: at every node the branch with the nearest centre."""
        out = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            near = _nearest(vectors[rows], self.centres[self.children[node]])
            todo += [(child, rows[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, found as they are asked for."""
        scores = self.centres @ query
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.children[node]:
                ranked = sorted(self.children[node], key=lambda c: -scores[c])
                for child in ranked[1:]:
                    heapq.heappush(queue, (-scores[child], child))
                node = ranked[0]
            yield self.leaf[node]


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)


def fit_tree(sample: np.ndarray, leaves: int) -> Tree:
    """Split the sample by k-means again and again until there are about ``leaves`` parts."""
    rng = np.random.default_rng(0)
    tree = Tree(np.empty((0, sample.shape[1])), [[]], [-1])
    centres, parts = [sample.mean(0)], {0: np.arange(len(sample))}
    largest = [(-len(sample), 0)]
    while len(largest) < leaves:
        size, node = heapq.heappop(largest)
        rows = sample[parts[node]]
        distinct = np.unique(rows, axis=0) if -size <= 10_000 else rows
        k = min(BRANCHES, len(distinct), leaves - len(largest))
        if k < 2:
            heapq.heappush(largest, (0, node))
            if largest[0][0] == 0:
                break
            continue
        means = distinct[rng.choice(len(distinct), k, replace=False)]
        for _ in range(12):
            near = _nearest(rows, means)
            means = np.stack([rows[near == j].mean(0) if (near == j).any() else means[j] for j in range(k)])
        near = _nearest(rows, means)
        for j in range(k):
            tree.children[node].append(len(centres))
            parts[len(centres)] = parts[node][near == j]
            heapq.heappush(largest, (-int((near == j).sum()), len(centres)))
            centres.append(means[j])
            tree.children.append([])
            tree.leaf.append(-1)
        del parts[node]
    for number, (_, node) in enumerate(sorted(largest, key=lambda x: x[1])):
        tree.leaf[node] = number
    tree.centres = np.stack(centres)
    return tree


def _compare(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, itself left out.

    A query with a ``bound`` only wants vectors that score at least that.  A matrix product
    finds candidates; their scores are then computed in one fixed order, so that equal
    vectors tie exactly whatever block they are in.
    """
    ids, names = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    x, q = (np.stack(df["vector"].to_list()).astype(np.float64, copy=False) for df in (vectors, queries))
    bounds = queries["bound"].to_numpy() if "bound" in queries else np.full(len(q), -np.inf)
    out: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(q), QUERIES_AT_ONCE):
        for name, query, bound, rough in zip(names[at:at + QUERIES_AT_ONCE], q[at:], bounds[at:], q[at:at + QUERIES_AT_ONCE] @ x.T):
            if len(rough) > k + 1:  # one more, as the query may be among them
                bound = max(bound, np.partition(rough, -k - 1)[-k - 1])
            near = np.flatnonzero(rough >= bound - 1e-9 * max(1.0, abs(bound))) if bound > -np.inf else np.arange(len(rough))
            near = near[ids[near] != name]
            scores = np.einsum("ij,j->i", x[near], query)
            best = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(best), name), ids[near[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each query; a query has at most ``k`` from each block."""
    nearest_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    return (found.groupBy("query_id").agg(F.slice(nearest_first, 1, k).alias("found"))
            .select("query_id", F.posexplode("found").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest vectors by inner product.

    Both inputs have ``vec_id`` and ``embedding``.  A vector that is null, zero or has a null or
    non-finite component takes no part, nor do rows whose length differs from that of most
    sampled vectors.  A query is never its own neighbour; ties go to the smaller id; with
    fewer candidates than ``k`` the leaves visited may all be needed and all are returned.
    """
    sound = (F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & sound).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors, queries = clean(vectors), clean(queries)
    total = vectors.count()
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if not total:
        return empty
    chosen = lambda df, most, n, seed: df.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < min(1.0, most / max(1, n)) * (1 << 30))
    drawn = chosen(vectors, SAMPLE, total, 1).select("vector").toPandas()["vector"]
    drawn = drawn if len(drawn) else vectors.limit(1).toPandas()["vector"]
    width = int(drawn.map(len).mode()[0])
    tree = fit_tree(np.stack(drawn[drawn.map(len) == width].to_list()), min(MOST_LEAVES, math.ceil(total / LEAF_ROWS)))
    vectors, queries = (df.where(F.size("vector") == width) for df in (vectors, queries))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy().reshape(-1, width)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tree.assign(values))], ["vec_id", "vector", "leaf"])

    placed = reliable_checkpoint(vectors.mapInArrow(leaves, "vec_id bigint, vector array<double>, leaf bigint"))

    def per_leaf(rows: DataFrame) -> np.ndarray:
        counts = np.zeros(tree.leaves, np.int64)
        for leaf, n in rows.groupBy("leaf").count().collect():  # at most MOST_LEAVES
            counts[leaf] = n
        return counts

    rows_in = per_leaf(placed)

    # Calibration: a bounded set of queries against all vectors, block by block.
    asked = chosen(queries, CALIBRATION, total_queries := queries.count(), 2).toPandas().rename(columns={"vec_id": "query_id"})
    if not total_queries:
        return empty
    visits = tree.leaves
    if len(asked) and tree.leaves > 1:
        def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                if len(part):
                    yield _compare(part, asked, k)

        true = _top(placed.select("vec_id", "vector").mapInPandas(scan, "query_id bigint, vec_id bigint, score double"), k).select("query_id", "vec_id")
        held = placed.select("vec_id", "leaf").join(F.broadcast(true), "vec_id").toPandas()  # at most CALIBRATION * k rows
        place = {q: {leaf: i for i, leaf in enumerate(tree.visit(np.asarray(v)))} for q, v in zip(asked["query_id"], asked["vector"])}
        needed = sorted(place[q][leaf] + 1 for q, leaf in zip(held["query_id"], held["leaf"]))
        visits = needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] if needed else tree.leaves

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            routes = []
            for vector in part["vector"]:
                have, route = 0, []
                for leaf in tree.visit(np.asarray(vector)):
                    if len(route) >= visits and have > k:  # widened further where leaves hold too few vectors
                        break
                    have += rows_in[leaf]
                    route.append(leaf)
                routes.append(route)
            yield pd.DataFrame({"query_id": part["vec_id"], "vector": part["vector"], "leaves": routes})

    routed = reliable_checkpoint(queries.mapInPandas(route, "query_id bigint, vector array<double>, leaves array<bigint>"))

    def compare(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, asked, k) if len(rows) and len(asked) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def search(asked: DataFrame, visited: Column) -> DataFrame:
        """Nearest vectors of the leaves ``visited``.

        Each leaf is cut into blocks by its own number of rows and of queries that visit it, so
        that neither a crowded nor a popular leaf is one task.
        """
        visitors = per_leaf(routed.select(F.explode(visited).alias("leaf")))
        row_blocks, query_blocks = (F.get(F.lit(np.maximum(1, -(-n // size))), F.col("leaf").cast("int"))
                                    for n, size in ((rows_in, BLOCK_ROWS), (visitors, BLOCK_QUERIES)))
        one_of = lambda key, blocks: F.pmod(F.xxhash64(key), blocks)
        each_of = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
        rows = placed.withColumn("row_block", one_of("vec_id", row_blocks)).withColumn("query_block", each_of(query_blocks))
        asked = (asked.select("query_id", "vector", "bound", F.explode(visited).alias("leaf"))
                 .withColumn("query_block", one_of("query_id", query_blocks)).withColumn("row_block", each_of(row_blocks)))
        unit = ["leaf", "row_block", "query_block"]
        return rows.groupBy(*unit).cogroup(asked.groupBy(*unit)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")

    unbounded = F.lit(float("-inf"))
    near = reliable_checkpoint(_top(search(routed.withColumn("bound", unbounded), F.slice("leaves", 1, FIRST_VISITS)), k))
    bounds = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    bounded = routed.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", unbounded))
    return _top(near.select("query_id", "vec_id", "score").union(search(bounded, F.slice("leaves", FIRST_VISITS + 1, tree.leaves))), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
