"""Approximate nearest neighbours by inner product with forests of hash prefixes.

Vectors are dealt into shards, and each shard keeps a forest: per tree, the sorted array
of the vectors' long hash strings (one bit for each random hyperplane).  A query descends
every tree to its longest prefix match by binary search, then ascends all trees in step,
one bit at a time, until enough candidates share the prefix.  Candidates are scored
exactly.  Queries visit shards in blocks, so neither side is held whole anywhere.

Hyperplanes keep angles, not inner products; vectors of different length are therefore
hashed with one more component that brings all of them to the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table

#: Bits of a hash string, and trees in a forest.
BITS, TREES = 32, 32

#: Vectors in a shard and queries in a block, about.
SHARD_ROWS, BLOCK_ROWS = 8192, 8192

#: Candidates that end the ascent: this share of the shard, and this many at least.  Vectors
#: without clusters, whose neighbours are hardly nearer than other rows, need this much for
#: a recall of 0.9; clustered ones do with far less.
SHARE, LEAST = 0.6, 2000


class Forest:
    """Sorted hash strings of the vectors in ``rows``, whose norms are at most ``longest``."""

    def __init__(self, rows: np.ndarray, longest: float, bits: int = BITS, trees: int = TREES, seed: int = 17):
        self.bits, self.trees = bits, trees
        self.planes = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, trees * bits))
        rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(axis=1), 0))
        codes = self.codes(rows, rest)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, rows: np.ndarray, rest: np.ndarray) -> np.ndarray:
        out = np.zeros((self.trees, len(rows)), np.uint64)
        for i in range(0, len(rows), 1024):
            side = np.column_stack([rows[i:i + 1024], rest[i:i + 1024]]) @ self.planes > 0
            side = side.reshape(-1, self.trees, self.bits)
            for bit in range(self.bits):
                out[:, i:i + 1024] |= side[:, :, bit].T.astype(np.uint64) << np.uint64(self.bits - 1 - bit)
        return out

    def ranges(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the bounds of the sorted rows that share its prefix.

        All trees use the same prefix length for a query: the longest with ``wanted`` rows
        over all trees, where a row counts once for each tree that finds it, scaled to the
        overlap that independent trees have.
        """
        codes = self.codes(queries, np.zeros(len(queries)))
        size = self.sorted.shape[1]
        low, high = np.zeros(codes.shape, np.int64), np.full(codes.shape, size)
        open_ = np.arange(len(queries))
        for free in range(self.bits + 1):
            if not len(open_):
                break
            first = codes[:, open_] >> np.uint64(free) << np.uint64(free)
            last = first + np.uint64((1 << free) - 1)
            for t in range(self.trees):
                low[t, open_] = np.searchsorted(self.sorted[t], first[t], "left")
                high[t, open_] = np.searchsorted(self.sorted[t], last[t], "right")
            missed = np.prod(1 - (high[:, open_] - low[:, open_]) / size, axis=0)
            open_ = open_[size * (1 - missed) < wanted]
        return low, high


def search(forest: Forest, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int, wanted: int) -> list[tuple[int, int, float]]:
    """(query id, row id, inner product) of each query's ``k`` best candidates, ties to smaller ids."""
    low, high = forest.ranges(queries, wanted)
    quick = rows.astype(np.float32)
    longest = np.sqrt((rows ** 2).sum(axis=1).max(initial=0))
    found = []
    seen = np.zeros(len(rows), bool)
    for n, (query, own) in enumerate(zip(queries, query_ids)):
        seen[:] = False
        for t in range(forest.trees):
            seen[forest.order[t, low[t, n]:high[t, n]]] = True
        near = np.flatnonzero(seen & (ids != own))
        if len(near) > k:
            rough = quick[near] @ query.astype(np.float32)
            margin = 1e-5 * longest * np.sqrt(query @ query)
            near = near[rough >= np.partition(rough, -k)[-k] - margin]
        exact = (rows[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        found += zip([int(own)] * len(best), ids[near[best]].tolist(), exact[best].tolist())
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", share: float = SHARE, least: int = LEAST) -> DataFrame:
    """The ``k`` nearest found rows of ``vectors`` for each query: (query_id, rank, vec_id, score).

    ``score`` is the inner product in double precision; equal scores rank by smaller id.  A
    row with the query's own id is no candidate.  Null ids take no part, nor do vectors that
    are null, zero or hold null or non-finite components, or whose number of components isn't
    the commonest one.  A query without candidates has no row; repeated rows with one id
    each count.
    """
    column = F.col(vector_col).cast("array<double>")
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(column, lambda x: x != 0)

    def usable(df):
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(sound, F.lit(False))) \
            .select(F.col(id_col).cast("long").alias("id"), column.alias("v"))

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    sizes = (usable(vectors).groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
             .orderBy(F.desc("n"), "size").limit(1).collect())
    size, n, longest = sizes[0] if sizes else (0, 0, 0.0)
    asked = usable(queries).where(F.size("v") == size)
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-asked.count() // BLOCK_ROWS) or 1
    rows = usable(vectors).where(F.size("v") == size).select(
        F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "v")
    asked = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "v")

    def matrix(table):
        flat = table.column("v").combine_chunks()
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1), table.column("id").to_numpy()

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            (x, ids), (q, own) = matrix(left), matrix(right)
            found = search(Forest(x, longest), x, ids, q, own, k, max(least, int(share * len(x))))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    found = (rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(visit, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
