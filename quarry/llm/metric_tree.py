"""Exact top-k inner products by best-first search in M-trees.

The vectors are dealt into blocks, and each block becomes an M-tree: a root node of routing
objects and pages of vectors, each with a covering radius and the distances of its entries to
their routing object. One more coordinate gives all vectors the same length, so that the
largest inner product is the smallest distance. Queries visit pages in order of the least
distance possible; stored distances rule out pages and entries by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import read_table

#: Vectors in a tree, and in a page of it.
BLOCK, PAGE = 16384, 256
#: Queries that search a tree together.
QUERIES = 4096


class MetricTree:
    """An M-tree over integer vectors for inner-product queries."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors ** 2).sum(1)
        self.longest = norms.max(initial=0)
        points = np.hstack([vectors, np.sqrt(self.longest - norms)[:, None]])
        routes = points[np.linspace(0, len(points) - 1, -(-len(points) // PAGE)).astype(int)]
        nearest = np.argmin((routes ** 2).sum(1) - 2 * points @ routes.T, axis=1)
        self.pages, self.to_parent, owner = [], [], []
        for route in range(len(routes)):
            members = np.flatnonzero(nearest == route)
            distance = np.sqrt(((points[members] - routes[route]) ** 2).sum(1))
            order = np.argsort(distance)
            for start in range(0, len(members), PAGE):
                part = order[start:start + PAGE]
                self.pages.append(members[part])
                self.to_parent.append(distance[part])
                owner.append(route)
        self.routes = routes[owner]
        self.radius = np.array([d[-1] for d in self.to_parent])
        self.inner = np.array([d[0] for d in self.to_parent])
        self.vectors = vectors

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of at least the ``k`` best vectors per query, ties included."""
        length = (queries ** 2).sum(1)
        to_route = np.sqrt(np.maximum(length[:, None] + (self.routes ** 2).sum(1)
                                      - 2 * queries @ self.routes[:, :-1].T, 0))
        least = np.maximum(np.maximum(to_route - self.radius, self.inner - to_route), 0)
        turn = np.argsort(least, axis=1)
        best = np.full((len(queries), k), -np.inf)
        found = []
        active = np.arange(len(queries))
        for step in range(len(self.pages)):
            # The score that the k-th best has reached, as a distance; half a point covers rounding.
            reach = np.sqrt(np.maximum(length + self.longest - 2 * (best[:, 0] - 0.5), 0))
            page = turn[active, step]
            active, page = (x[least[active, page] <= reach[active]] for x in (active, page))
            if not len(active):
                break
            order = np.argsort(page, kind="stable")
            cuts = np.flatnonzero(np.diff(page[order])) + 1
            for group in np.split(order, cuts):
                own, number = active[group], page[group[0]]
                gap, far = to_route[own, number], reach[own]
                first = np.searchsorted(self.to_parent[number], (gap - far).min())
                last = np.searchsorted(self.to_parent[number], (gap + far).max(), side="right")
                members = self.pages[number][first:last]
                scores = queries[own] @ self.vectors[members].T
                query, member = np.nonzero(scores >= best[own, :1])
                found.append((own[query], members[member], scores[query, member]))
                top = np.hstack([best[own], scores])
                best[own] = np.partition(top, top.shape[1] - k, axis=1)[:, -k:]
                best[own, 0] = best[own].min(1)
        query, member, score = (np.concatenate(x) for x in zip(*found))
        kept = score >= best.min(1)[query]
        return query[kept], member[kept], score[kept]


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of floats, which hold their integers exactly."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def valid_vector(vector: Column) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (integers of magnitude below 2**20, as bigint). Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. A row is no match for
    a query of the same id, and only vectors of the same length are compared. Rows with a null
    id or vector take no part; of rows with the same id, the one with the smallest vector does.
    An empty table gives an empty result.
    """
    blocks = max(1, -(-vectors.count() // BLOCK))
    groups = max(1, -(-queries.count() // QUERIES))

    def unique(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))

    def spread(name: str, own: int, other: str, others: int, rows: DataFrame) -> DataFrame:
        return (rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        made = [np.zeros(0, np.int64)] * 3
        if rows.num_rows and asked.num_rows:
            own, ids = (x["vec_id"].to_numpy() for x in (asked, rows))
            tree = MetricTree(unpack(rows["vector"]))
            query, member, score = tree.search(unpack(asked["vector"]), k + 1)
            kept = own[query] != ids[member]
            query, member, score = query[kept], member[kept], score[kept]
            order = np.lexsort((ids[member], -score, query))
            query, member, score = query[order], member[order], score[order]
            start = np.searchsorted(query, query)
            first = np.arange(len(query)) - start < k
            made = [own[query[first]], ids[member[first]], score[first].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, made))))

    keys = ["width", "block", "asked"]
    trees = spread("block", blocks, "asked", groups, unique(vectors)).groupBy(*keys)
    asked = spread("asked", groups, "block", blocks, unique(queries)).groupBy(*keys)
    found = trees.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    rows = read_table(spark, folder, "embeddings").where(valid_vector(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = rows.select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
