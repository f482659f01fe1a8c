"""Exact top-k search by inner product.

Vectors are processed by descending length. Both sides are rotated onto the
principal axes of the longest vectors, which gathers most of a product in the
first few coordinates; the rest is bounded by the lengths of the remaining
parts (Cauchy-Schwarz). A vector whose partial sum and bound stay below the
k-th best score of a query is skipped, and once even the product of the full
lengths is too small, so are all shorter vectors. What is left is scored
exactly.

Components are scaled and rounded down to whole numbers, so scores are exact
integers (as long as the product of two lengths is below 2^53) and ties are
real.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscan.session import materialize, ship_package

#: Longest vectors, from which the axes and the first lower bounds are taken.
HEAD_ROWS = 2048
#: Queries that are searched for in one pass over the vectors.
QUERY_ROWS = 4096
#: Vectors scored together.
BLOCK_ROWS = 512


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float, asked: F.Column) -> DataFrame:
    """(id, asked, vector, length): components times ``scale``, rounded down.
    Rows with a null id and vectors that are null or hold null, NaN or infinite
    components are left out."""
    x = F.col(vector_col).cast("array<double>")
    fit = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(x, lambda c: F.floor(c * F.lit(float(scale))).cast("double"))
    return (df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fit)
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"),
                    whole.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, c: s + c * c))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class Search:
    """The best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.queries, self.axes, self.k = ids, queries, axes, k
        self.lead = max(1, queries.shape[1] // 4)
        turned = queries @ axes
        self.first, self.rest = turned[:, :self.lead], np.linalg.norm(turned[:, self.lead:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor.copy()
        self.found = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> bool:
        """Take in vectors by descending length; False if no query can use
        these or shorter ones."""
        slack = 1e-6 * (1 + self.length * lengths[0])   # of the rotation
        open_ = np.flatnonzero(self.length * lengths[0] + slack >= self.floor)
        if not len(open_):
            return False
        turned = vectors @ self.axes
        most = self.first[open_] @ turned[:, :self.lead].T
        most += np.outer(self.rest[open_], np.linalg.norm(turned[:, self.lead:], axis=1))
        fit = most + slack[open_, None] >= self.floor[open_, None]
        for row in np.flatnonzero(fit.any(axis=1)):
            q = open_[row]
            at = np.flatnonzero(fit[row])
            at = at[ids[at] != self.ids[q]]
            scores = vectors[at] @ self.queries[q]
            own, best = (np.concatenate(x) for x in zip(self.found[q], (ids[at], scores), strict=True))
            order = np.lexsort((own, -best))[:self.k]
            self.found[q] = own[order], best[order]
            if len(order) == self.k:
                self.floor[q] = max(self.floor[q], best[order[-1]])
        return True

    def results(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": np.repeat(self.ids, [len(f[0]) for f in self.found]),
                             "vec_id": np.concatenate([f[0] for f in self.found] or [np.empty(0, np.int64)]),
                             "score": np.concatenate([f[1] for f in self.found] or [np.empty(0)]).astype(np.int64)})


def top_k(vectors: DataFrame, queries: F.Column, k: int = 20, scale: float = 64.0,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of
    every row for which ``queries`` holds with all other rows.

    Ties go to the smaller id, and a query has fewer than ``k`` rows only if
    there are fewer candidates. Vectors that are null or hold null or
    non-finite components take no part, neither do null ids; shorter vectors
    count as padded with zeros. Ids are whole numbers. Rows that share an id are
    no candidates for each other, and only one of them is asked for. The
    queries are a stated set: they are searched for in blocks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    ship_package(spark)
    rows = materialize(whole_vectors(vectors, id_col, vector_col, scale, queries)
                       .repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")), "vectors")
    width, n_queries = rows.agg(F.max(F.size("vector")), F.count_if("asked")).first()
    width = max(width or 0, 1)
    head = rows.orderBy(F.desc("length"), "id").limit(HEAD_ROWS).toPandas()
    head_ids, head_vectors = head["id"].to_numpy(np.int64), _matrix(head["vector"], width)
    axes = np.linalg.svd(head_vectors, full_matrices=True)[2].T if len(head) <= width else \
        np.linalg.eigh(head_vectors.T @ head_vectors)[1][:, ::-1]

    n_blocks = max(1, math.ceil(n_queries / QUERY_ROWS))
    found = None
    for block in range(n_blocks):
        own = rows.where(F.col("asked") & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)).toPandas()
        own = own.drop_duplicates("id")
        query_ids, query_vectors = own["id"].to_numpy(np.int64), _matrix(own["vector"], width)
        start = Search(query_ids, query_vectors, axes, k)
        for i in range(0, len(head) if len(own) else 0, BLOCK_ROWS):
            start.add(head_ids[i:i + BLOCK_ROWS], head_vectors[i:i + BLOCK_ROWS],
                      head["length"].to_numpy()[i:i + BLOCK_ROWS])
        shared = spark.sparkContext.broadcast((query_ids, query_vectors, axes, start.floor))

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, asked_vectors, turn, floor = shared.value
            search = Search(ids, asked_vectors, turn, k, floor)
            for batch in batches:
                batch = batch.sort_values("length", ascending=False)
                lengths = batch["length"].to_numpy()
                for i in range(0, len(batch), BLOCK_ROWS):
                    part = batch.iloc[i:i + BLOCK_ROWS]
                    if not search.add(part["id"].to_numpy(np.int64), _matrix(part["vector"], width), lengths[i:]):
                        break
            yield search.results()

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        result = (rows.select("id", "vector", "length").mapInPandas(scan, "query_id long, vec_id long, score long")
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                  .select("query_id", "rank", "vec_id", "score"))
        if n_blocks > 1:   # each block's result is written before the next is read
            result = materialize(result, "top_k")
        found = result if found is None else found.unionByName(result)
    return found
