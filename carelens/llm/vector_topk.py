"""Exact top-k inner products by the threshold algorithm.

Candidates are dealt into blocks by a hash of their id, and queries into
groups; each pair of a block and a group is one unit of work.  For a block,
every dimension has its list of candidates sorted by value.  A query reads all
lists from its good end (the top for a positive component, the bottom for a
negative one) to the same depth.  New candidates are scored in full.  No
unseen candidate can score more than the query's product with the values at
that depth, so the search ends when this bound falls below the k-th best score
so far.  The k best of all blocks are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates, and of a group of queries.
BLOCK, GROUP = 8192, 2048


class SortedLists:
    """A block of candidates with a list per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, 0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(score, id) of the k best candidates other than the query itself."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        down = query[used] > 0
        seen = np.zeros(n, bool)
        seen[self.ids == query_id] = True
        scores, places = np.empty(0, query.dtype), np.empty(0, "i8")
        depth, step = 0, max(8, n // 64)
        while depth < n:
            until = min(n, depth + step)
            rows = np.where(down, n - 1 - np.arange(depth, until)[:, None], np.arange(depth, until)[:, None])
            if len(used):
                new = np.zeros(n, bool)
                new[self.lists[rows, used].ravel()] = True
                new = np.flatnonzero(new & ~seen)
            else:
                new, until = np.flatnonzero(~seen), n  # every score is zero
            seen[new] = True
            scores = np.concatenate([scores, self.vectors[new] @ query])
            places = np.concatenate([places, new])
            keep = np.lexsort((places, -scores))[:k]
            scores, places = scores[keep], places[keep]
            depth, step = until, 2 * step
            if len(scores) == k and depth < n:
                bound = query[used] @ self.values[rows[-1], used]
                if bound < scores[-1]:
                    break
        return [(int(s), int(self.ids[p])) for s, p in zip(scores, places, strict=True)]


def integer_vectors(table: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """id and v, each component x as floor(scale * x).  Vectors that are null
    or empty, or hold null or non-finite components, are left out."""
    x = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter((F.size(vector) > 0) & finite & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda x: F.floor(scale * x)).alias("v"), F.size(vector).alias("length"))


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block's rows."""
    ids = table["id"].to_numpy()
    vectors = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    return ids, vectors


def top_k(table: DataFrame, queries: DataFrame, id_column: str, vector: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows of ``table`` with the highest integer inner product for each
    row of ``queries``: query_id, rank, vec_id and score.

    A query is never its own result.  Ties go to the smaller id.  Vectors are
    compared with those of their own length only; a query with fewer than k
    candidates gets all of them.  Of queries with the same id one counts.  Scores
    must fit in 64 bits.
    """
    candidates = integer_vectors(table, id_column, vector, scale)
    asked = integer_vectors(queries, id_column, vector, scale).dropDuplicates(["id"])
    blocks, groups = max(1, -(-candidates.count() // BLOCK)), max(1, -(-asked.count() // GROUP))

    def deal(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))).groupBy("length", "block", "group")

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and wanted.num_rows:
            (ids, vectors), (query_ids, query_vectors) = _block(rows), _block(wanted)
            largest = float(np.abs(vectors).max()) * float(np.abs(query_vectors).max()) * vectors.shape[1]
            if largest < 2**53:  # floats are exact up to here, and faster
                vectors, query_vectors = vectors.astype(float), query_vectors.astype(float)
            lists = SortedLists(ids, vectors)
            for query_id, query in zip(query_ids.tolist(), query_vectors, strict=True):
                found += [(query_id, vec_id, score) for score, vec_id in lists.best(query_id, query, k)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = deal(candidates, "block", blocks, "group", groups).cogroup(deal(asked, "group", groups, "block", blocks)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
