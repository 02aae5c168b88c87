"""Nearest neighbours by inner product with multi-probe p-stable hashing.

Vectors are scaled into the unit ball and lifted to the sphere, where the largest inner product
is the smallest distance. Each hash table cuts a few random projections into cells. A query
visits cells in the order of the estimated chance that a near neighbour fell there, until the
chances add up to the target; candidates of all tables are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.scratch import settle

#: Vectors or queries of one cell that a task compares at once; fuller cells are split.
BLOCK_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector is present, finite and not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(F.exists(vector, lambda x: F.coalesce(x != 0, F.lit(False))) & ~F.exists(vector, bad), F.lit(False))


class ProjectionTable:
    """One hash table: ``k`` projections, each cut at fixed distances into cells."""

    def __init__(self, dims: int, k: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.direction = rng.standard_normal((dims + 1, k))
        self.shift = rng.uniform(0, width, k)
        self.width = width

    def project(self, vectors: np.ndarray, largest: float | None) -> np.ndarray:
        """Projections of stored vectors (with the largest norm of all) or of queries (None)."""
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        scaled = vectors / (norm if largest is None else largest)
        lift = np.zeros_like(norm) if largest is None else np.sqrt(np.maximum(0, 1 - (norm / largest) ** 2))
        return np.hstack([scaled, lift]) @ self.direction + self.shift

    def cells(self, vectors: np.ndarray, largest: float) -> np.ndarray:
        return np.floor(self.project(vectors, largest) / self.width).astype(np.int32)

    def chances(self, queries: np.ndarray, cells: np.ndarray, distance: float) -> np.ndarray:
        """Chance that a neighbour at ``distance`` from each query lies in each cell."""
        at = self.project(queries, None)
        chance = np.ones((len(queries), len(cells)))
        for j in range(cells.shape[1]):
            steps, place = np.unique(cells[:, j], return_inverse=True)
            low = _normal((steps * self.width - at[:, j, None]) / distance)
            high = _normal(((steps + 1) * self.width - at[:, j, None]) / distance)
            chance *= (high - low)[:, place]
        return chance


def _normal(x: np.ndarray) -> np.ndarray:
    """Normal distribution function, to three digits."""
    return 0.5 * (1 + np.tanh(np.sqrt(2 / np.pi) * (x + 0.044715 * x ** 3)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> list[tuple[int, int, float]]:
    """Exact ``k`` nearest of a block for each query, ties to the smaller id, without itself."""
    found = []
    for at in range(0, len(queries), 256):
        rough = queries[at:at + 256] @ vectors.T
        keep = min(k + 1, len(ids))  # one more, for the query itself
        least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
        for q, row, low in zip(range(at, at + 256), rough, least, strict=False):
            near = np.flatnonzero(row >= low - 1e-9 * (1 + abs(low)))
            near = near[ids[near] != query_ids[q]]
            exact = (vectors[near] * queries[q]).sum(axis=1)  # equal vectors get equal scores
            for i in np.lexsort((ids[near], -exact))[:k]:
                found.append((int(query_ids[q]), int(ids[near[i]]), float(exact[i])))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, projections: int = 4,
                       width: float = 1.5, distance: float = 1.2, chance: float = 0.8,
                       least_candidates: int = 1000) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query.

    Both inputs have ``vec_id`` and ``embedding``; further columns are ignored. Vectors that are
    null, zero or hold null or non-finite components take no part. Every table visits cells
    until a neighbour at ``distance`` (on the unit sphere) is in one of them with probability
    ``chance``, and at least ``least_candidates`` vectors are seen, so small inputs are searched
    fully. An id's own row is never its neighbour; repeated ids count once per distinct score.
    """
    clean = lambda df: settle(df.where(usable(F.col("embedding"))).select("vec_id", "embedding"))
    vectors, queries = clean(vectors), clean(queries)
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    dims, largest = vectors.agg(F.max(F.size("embedding")), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if dims is None:
        return spark.createDataFrame([], result)
    hashes = [ProjectionTable(dims, projections, width, seed) for seed in range(tables)]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch.column("embedding"))
                for t, table in enumerate(hashes):
                    cell = table.cells(matrix, largest)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([t] * len(cell), pa.int32()), pa.array(list(cell), pa.list_(pa.int32())), *batch.columns],
                        ["hash", "cell", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    stored = vectors.mapInArrow(store, f"hash int, cell array<int>, vec_id long, embedding {kind}")
    # projections of unit vectors span a few steps each, so the number of cells is bounded
    sizes = stored.groupBy("hash", "cell").count().collect()
    cells = [[r for r in sizes if r["hash"] == t] for t in range(tables)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            matrix = _matrix(batch.column("embedding"))
            for t, table in enumerate(hashes):
                places = np.array([r["cell"] for r in cells[t]])
                likely = table.chances(matrix, places, distance)
                order = np.argsort(-likely, axis=1)
                before = np.cumsum(np.take_along_axis(likely, order, 1), axis=1) - np.take_along_axis(likely, order, 1)
                count = np.array([r["count"] for r in cells[t]])[order]
                seen = np.cumsum(count, axis=1) - count
                row, nth = np.nonzero((before < chance) | (seen < least_candidates))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t] * len(row), pa.int32()), pa.array(list(places[order[row, nth]].astype(np.int32)), pa.list_(pa.int32())),
                     batch.column("vec_id").take(pa.array(row)), batch.column("embedding").take(pa.array(row))],
                    ["hash", "cell", "vec_id", "embedding"])

    visits = queries.mapInArrow(visit, f"hash int, cell array<int>, vec_id long, embedding {kind}")
    # a cell's vectors, and the queries that may visit it, are dealt into blocks that meet pairwise
    query_blocks = 1 + queries.count() // BLOCK_ROWS
    blocks = lambda: F.broadcast(spark.createDataFrame(
        [(r["hash"], r["cell"], 1 + r["count"] // BLOCK_ROWS) for r in sizes], "hash int, cell array<int>, vector_blocks long"))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = stored.join(blocks(), ["hash", "cell"]).withColumn("_vb", own(F.col("vector_blocks"))).withColumn(
        "_qb", every(F.lit(query_blocks)))
    right = visits.join(blocks(), ["hash", "cell"]).withColumn("_qb", own(F.lit(query_blocks))).withColumn(
        "_vb", every(F.col("vector_blocks")))

    def compare(stored_block: pa.Table, query_block: pa.Table) -> pa.Table:
        rows = []
        if stored_block.num_rows and query_block.num_rows:
            ids, asked_ids = (t.column("vec_id").to_numpy() for t in (stored_block, query_block))
            rows = best_of_block(asked_ids, _matrix(query_block.column("embedding").combine_chunks()),
                                 ids, _matrix(stored_block.column("embedding").combine_chunks()), k)
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["hash", "cell", "_vb", "_qb"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, to mine related documents."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
