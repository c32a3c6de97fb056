"""Nearest vectors by cosine, found through stable random projections.

Unit vectors are projected to a few dimensions by a Gaussian matrix.  A projected squared
distance is then the true one times a chi-square variable, so a query may stop once the next
projected neighbour is so far off that a closer vector would hardly have been
thrown there.  A kd-tree over the projections deals the vectors to cells.  A query first
searches its own cell, which bounds its distance, and then only the cells
that the stopping test does not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import map_arrow, saved

#: Projected dimensions (even, for the closed form of the chi-square distribution).
PROJECTED = 8
#: Probability with which each true neighbour survives the stopping test.
CONFIDENCE = 0.98
#: Vectors that the kd-tree is fitted on, and vectors in a cell.
TREE_SAMPLE, CELL = 20_000, 4_096
_STEP = 512


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """The distribution function for ``PROJECTED`` degrees of freedom."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(PROJECTED // 2))


def stopping_ratio() -> float:
    """The ratio of squared distances, projected to true, at which a search may stop."""
    low, high = 0.0, 1e3
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < CONFIDENCE else (low, middle)
    return high


class ProjectionTree:
    """A complete kd-tree over projected vectors; its leaves are numbered cells."""

    def __init__(self, sample: np.ndarray, cells: int, dimension: int):
        self.matrix = np.random.default_rng(11).normal(size=(dimension, PROJECTED))
        self.depth = max(0, math.ceil(math.log2(max(1, cells))))
        self.axis = np.zeros(1 << self.depth, np.int64)
        self.value = np.zeros(1 << self.depth)
        self.low = np.full((1 << self.depth, PROJECTED), -np.inf)
        self.high = np.full((1 << self.depth, PROJECTED), np.inf)
        self._split(1, self.project(sample), self.low[0].copy(), self.high[0].copy())

    def project(self, unit: np.ndarray) -> np.ndarray:
        return unit @ self.matrix

    def _split(self, node: int, points: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        if node >= 1 << self.depth:
            self.low[node - (1 << self.depth)], self.high[node - (1 << self.depth)] = low, high
            return
        if len(points):
            self.axis[node] = axis = int(np.ptp(points, axis=0).argmax())
            self.value[node] = np.median(points[:, axis])
        axis, value = self.axis[node], self.value[node]
        right = points[:, axis] >= value
        for side, part in ((0, points[~right]), (1, points[right])):
            inner = (low if side else high).copy()
            inner[axis] = max(inner[axis], value) if side else min(inner[axis], value)
            self._split(2 * node + side, part, inner if side else low, high if side else inner)

    def cell(self, projected: np.ndarray) -> np.ndarray:
        node = np.ones(len(projected), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (projected[np.arange(len(node)), self.axis[node]] >= self.value[node])
        return node - (1 << self.depth)

    def reachable(self, projected: np.ndarray, squared: float) -> np.ndarray:
        """Cells with a point whose squared projected distance is below ``squared``."""
        gap = np.maximum(np.maximum(self.low - projected, projected - self.high), 0)
        return np.flatnonzero((gap ** 2).sum(axis=1) < squared)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def search_cell(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                bounds: np.ndarray, tree: ProjectionTree) -> list[tuple[np.ndarray, np.ndarray]]:
    """The places and cosines of each query's best ``k`` in a cell, by increasing
    projected distance until the stopping test holds for the best ``k`` so far."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    projected = tree.project(vectors / lengths[:, None])
    ratio, found = stopping_ratio(), []
    for query, name, bound in zip(queries, own, bounds):
        length = math.sqrt(np.einsum("i,i->", query, query))
        far = ((projected - tree.project(query / length)) ** 2).sum(axis=1)
        order = np.argsort(far, kind="stable")
        order = order[ids[order] != name]
        best, score = np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(order), _STEP):
            if far[order[start]] >= ratio * bound:
                break
            near = order[start:start + _STEP]
            cosine = np.einsum("ij,j->i", vectors[near], query) / (lengths[near] * length)
            best, score = np.concatenate([best, near]), np.concatenate([score, cosine])
            top = np.lexsort((ids[best], -score))[:k]
            best, score = best[top], score[top]
            if len(best) == k:
                bound = min(bound, max(2 - 2 * score[-1], 1e-12))
        found.append((best, score))
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest cosine to each query.

    Both tables hold ``(vec_id, embedding)``.  A query is not its own neighbour.  Ranks count
    from 1, ties go to the smaller ``vec_id``, and a query with fewer candidates has them
    all.  Vectors that are null, zero, of another length than the most common one, or hold a
    null or non-finite component take no part.  Each true neighbour is found with a
    probability of at least ``CONFIDENCE``.

    Of vectors equal in every component only the ``k + 1`` smallest ids can be
    among the nearest, so a group of copies of any size stays small.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        nonzero = F.exists("embedding", lambda x: x != 0)
        return (rows.where("vec_id is not null and embedding is not null").where(whole & nonzero)
                .select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.col("embedding").cast("array<double>").alias("embedding")))

    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = usable(vectors)
    sizes = points.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return empty
    dimension = sizes[0]["size"]
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = saved(points.where(F.size("embedding") == dimension).withColumn("copy", F.row_number().over(copies))
                   .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    sample = points.orderBy(F.xxhash64("vec_id")).limit(TREE_SAMPLE).select("embedding").toArrow()
    chosen = _matrix(sample["embedding"].combine_chunks(), dimension)
    tree = ProjectionTree(chosen / np.linalg.norm(chosen, axis=1, keepdims=True), -(-points.count() // CELL), dimension)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = stopping_ratio()
        for batch in batches:
            rows = _matrix(batch.column("embedding"), dimension)
            projected = tree.project(rows / np.linalg.norm(rows, axis=1, keepdims=True))
            bounds = batch.column("bound").to_numpy(zero_copy_only=False)
            cells = [[c] if b < 0 else tree.reachable(p, ratio * b)
                     for c, b, p in zip(tree.cell(projected).tolist(), bounds, projected)]
            row = np.repeat(np.arange(len(rows)), [len(c) for c in cells])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.array(c, np.int64) for c in cells] or [np.zeros(0, np.int64)])),
                 *(column.take(pa.array(row)) for column in batch.columns)], names=["cell", *batch.schema.names])

    def search(table: pa.Table) -> pa.Table:
        asks = table["query"].to_numpy()
        rows = _matrix(table["embedding"].combine_chunks(), dimension)
        ids, bounds = table["vec_id"].to_numpy(), table["bound"].to_numpy()
        held = ids[~asks]
        found = search_cell(rows[asks], ids[asks], rows[~asks], held, k,
                            np.where(bounds[asks] < 0, np.inf, bounds[asks]), tree)
        return pa.table({
            "query_id": pa.array(np.repeat(ids[asks], [len(b) for b, _ in found]), pa.int64()),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(held[b] for b, _ in found)]).astype(np.int64)),
            "score": pa.array(np.concatenate([np.zeros(0), *(s for _, s in found)]))})

    schema = "cell long, vec_id long, embedding array<double>, query boolean, bound double"
    stored = saved(map_arrow(points.select("vec_id", "embedding", F.lit(False).alias("query"), F.lit(-1.0).alias("bound")),
                             to_cells, schema), "cells")

    def best(asked: DataFrame) -> DataFrame:
        met = stored.unionByName(map_arrow(asked, to_cells, schema)).groupBy("cell")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (met.applyInArrow(search, "query_id long, vec_id long, score double")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    asked = saved(usable(queries).where(F.size("embedding") == dimension).dropDuplicates(["vec_id"])
                  .withColumn("query", F.lit(True)), "queries")
    first = best(asked.withColumn("bound", F.lit(-1.0)))
    # Without k neighbours in its own cell a query has no bound yet and visits all cells.
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") == k, F.greatest(2 - 2 * F.col("least"), F.lit(1e-12))).otherwise(float("inf"))
    again = asked.join(bounds, "vec_id", "left").select("vec_id", "embedding", "query", bound.alias("bound"))
    return best(saved(again, "bounds")).select("query_id", "rank", "vec_id", "score")
