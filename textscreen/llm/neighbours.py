"""Nearest neighbours by inner product, with a forest of hash prefixes over each block.

Vectors are dealt into blocks. In each block every tree hashes the vectors to long bit
strings (the signs of random projections) and keeps them as one sorted array. A query goes
down to the longest prefix that it shares with entries of each tree, and then comes up in
all trees at once, one bit at a time. On the way, the rows that share its prefix in some tree
are scored exactly, each once and no others. Whenever their number has doubled, the query looks
at its best ones: if hardly any is new, further rows would change little, and it stops. So among
clustered vectors a query sees a small part of the rows; vectors without structure need most of
them. The best of all blocks are merged.

Inner products favour long vectors, so hashing adds one component that brings all vectors of
a block to equal length; for queries it is zero, which leaves the order of products as it is.

Vectors that are null, zero, or hold a null or non-finite component take no part. Vectors are
compared with those of the same number of components. Equal scores go to the smaller id.
Columns besides the id and the vector are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, BITS = 32, 24
#: Vectors in a block of the index, and in a block of queries.
INDEX_BLOCK, QUERY_BLOCK = 8192, 2048
#: A query stops climbing when a doubling of its candidates replaced at most this share of its best.
CHANGED = 0.0


def _hashes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Bit strings as integers: trees x vectors."""
    bits = (vectors @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T


class Forest:
    """The sorted hash strings of a block of vectors, in every tree."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        lengths = np.linalg.norm(rows, axis=1)
        rest = np.sqrt(np.maximum(lengths.max() ** 2 - lengths**2, 0))
        self.planes = np.random.default_rng(11).standard_normal((rows.shape[1] + 1, TREES * BITS))
        held = _hashes(np.column_stack([rows, rest]), self.planes)
        self.order = np.argsort(held, axis=1, kind="stable")
        self.held = np.take_along_axis(held, self.order, 1)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows with a query's prefix begin and end (bits dropped x trees x queries)."""
        asked = _hashes(np.column_stack([queries, np.zeros(len(queries))]), self.planes)
        low, high = np.empty((2, BITS + 1, *asked.shape), np.int64)
        for up in range(BITS + 1):
            first = asked >> up << up
            for t in range(TREES):
                low[up, t] = np.searchsorted(self.held[t], first[t], "left")
                high[up, t] = np.searchsorted(self.held[t], first[t] + (1 << up), "left")
        return low, high

    def proposals(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows proposed to one query and their products with it: at least ``k``, or all there are."""
        seen, score = np.zeros(len(self.rows), bool), np.full(len(self.rows), -np.inf)
        best, target, sizes = None, k, (high - low).sum(1)
        for up in range(BITS + 1):
            if sizes[up] < target and up < BITS:
                continue  # even without overlaps these are too few rows for a look
            fresh = np.zeros(len(self.rows), bool)
            for order, a, b in zip(self.order, low[up], high[up]):
                fresh[order[a:b]] = True
            new = np.flatnonzero(fresh & ~seen)
            score[new] = self.rows[new] @ query
            seen[new] = True
            n = np.count_nonzero(seen)
            if n >= len(self.rows):
                break
            if n < target:
                continue
            now = np.argpartition(-score, k - 1)[:k]
            if best is not None and len(np.setdiff1d(now, best, assume_unique=True)) <= CHANGED * k:
                break
            best, target = now, 2 * n
        rows = np.flatnonzero(seen)
        return rows, score[rows]


def best_in_block(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score, scored``: up to ``k`` best proposals of each query, and how many
    rows of the block it was compared with."""
    index = index.sort_values("id")
    rows, asked = np.stack(index["v"]).astype(float), np.stack(queries["v"]).astype(float)
    ids, out, forest = index["id"].to_numpy(), [], Forest(rows)
    low, high = forest.ranges(asked)
    for q, (own, vector) in enumerate(zip(queries["id"], asked, strict=True)):
        itself = np.count_nonzero(ids == own)
        near, rough = forest.proposals(vector, low[:, :, q], high[:, :, q], min(k + itself, len(ids)))
        scored, other = len(near), ids[near] != own
        near, rough = near[other], rough[other]
        if len(near) > k:  # rounding may part equal products, so all within a hair of the last are compared again
            least = np.partition(rough, -k)[-k]
            near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
        score = (rows[near] * vector).sum(1)
        top = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][top], "score": score[top], "scored": scored}))
    return pd.concat(out)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query row.

    Every row but the query's own is a candidate. Blocks of queries meet blocks of the index,
    so a task holds one block of each.
    """
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
            .filter(_usable(F.col("v"))).withColumn("dims", F.size("v")))
    held, asked = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    across, down = -(-held // INDEX_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "v", "dims", block(across).alias("i")).select("*", every(down).alias("j"))
    # names of their own keep Spark from taking these for the index's columns
    queries = rows.filter("q").select(F.col("id").alias("asked_id"), F.col("v").alias("asked_v"), F.col("dims").alias("asked_dims"),
                                      block(down).alias("asked_j")).select("*", every(across).alias("asked_i"))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "scored": []})
        return best_in_block(held, asked.rename(columns={"asked_id": "id", "asked_v": "v"}), k)
    found = (index.groupBy("dims", "i", "j").cogroup(queries.groupBy("asked_dims", "asked_i", "asked_j"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double, scored bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
