"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors become whole numbers, so the covariance of the distinct vectors is summed
exactly: tasks centre them at the whole numbers next to the mean and multiply
them, Spark adds the products up, and the fraction of the mean that is left is
taken out afterwards.  What reaches the driver is one matrix, as large as the
square of a vector's length.

Its eigenvectors are first found with 32-bit floats.  The iteration of Ogita and
Aishima then corrects them by matrix products in extended precision, which doubles
the number of right digits each time.  Eigenvalues that lie too close together
for this to tell their vectors apart form a cluster; the matrix, shifted to the
cluster and restricted to its vectors, is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import stored

#: Whole numbers beyond this have squared deviations that no long can hold.
LARGEST = 1 << 29
ITERATIONS = 20


@dataclass(frozen=True)
class Whitening:
    """A fitted transform of vectors of whole numbers."""

    n: int
    sums: list[int]
    #: One column per component: the unit eigenvector over the root of its eigenvalue.
    weights: np.ndarray
    #: Each component's share of the variance.
    explained: np.ndarray

    def centred(self, z: np.ndarray) -> np.ndarray:
        """z less the mean, without first rounding the mean to a double."""
        whole = np.array([round(s / self.n) for s in self.sums], "i8")
        rest = np.array([(s - self.n * int(m)) / self.n for s, m in zip(self.sums, whole, strict=True)])
        return (z - whole) - rest

    def transform(self, z: np.ndarray) -> np.ndarray:
        return self.centred(z) @ self.weights

    def deviations(self, z: np.ndarray) -> list[int | None]:
        """Sums of (n * z - sums)^2; None where a long can't hold it."""
        reach = self.n * (int(np.abs(z).max(initial=0)) + max(map(abs, self.sums), default=0) // self.n + 1)
        kind = "i8" if reach * reach * max(1, z.shape[1]) < 1 << 63 else object
        exact = z.astype(kind) * self.n - np.array(self.sums, kind)
        return [d if d < 1 << 63 else None for d in (exact * exact).sum(1).tolist()]


def whole_vectors(table: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """id and z, each component x as floor(scale * x).  Vectors that are null or
    empty, or hold null, non-finite or larger components than LARGEST, are left out."""
    x = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    return table.filter((F.size(vector) > 0) & usable).select(
        F.col(id_column).alias("id"), F.transform(x, lambda x: F.floor(scale * x).cast("int")).alias("z"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cross_sums(vectors: DataFrame, prepare, kind: str) -> np.ndarray:
    """Sum over all vectors v = (1, prepare(z)) of the products of v's entries.

    ``kind`` is "i8" for exact sums of whole numbers, or "f8".  A task holds one
    matrix and hands it on before a long could overflow."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bound = None, 0

        def part() -> pa.RecordBatch:
            i, j = np.triu_indices(len(total))
            return pa.RecordBatch.from_arrays([pa.array(a) for a in (i.astype("i4"), j.astype("i4"), total[i, j])], ["i", "j", "value"])

        for batch in batches:
            v = prepare(_matrix(batch.column(0)))
            v = np.hstack([np.ones((len(v), 1), v.dtype), v])
            square = float(np.abs(v).max(initial=0)) ** 2
            # Floats are exact up to 2^53, and much faster to multiply.
            small = kind == "f8" or square * len(v) < 2**53
            step = len(v) if small else 4
            for block in (v[at:at + step] for at in range(0, len(v), step)):
                if kind == "i8" and total is not None and bound + square * len(block) >= 2**63:
                    yield part()
                    total, bound = None, 0
                product = (block.astype("f8").T @ block.astype("f8")).astype(kind) if small else block.T @ block
                total, bound = product if total is None else total + product, bound + square * len(block)
        if total is not None:
            yield part()

    exact = kind == "i8"
    parts = vectors.select("z").mapInArrow(sums, f"i int, j int, value {'long' if exact else 'double'}")
    value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
    rows = parts.groupBy("i", "j").agg(F.sum(value).alias("value")).collect()
    size = 1 + max((r.j for r in rows), default=-1)
    matrix = np.zeros((size, size), object if exact else "f8")
    for i, j, v in rows:
        matrix[i, j] = matrix[j, i] = int(v) if exact else v
    return matrix


def _extended(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as extended floats, all their bits used."""
    high = numbers.astype("f8")
    rest = numbers - np.vectorize(int, otypes=[object])(high)
    return high.astype(np.longdouble) + rest.astype("f8")


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues that follow each other within ``gap``."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(a).max(initial=0) or 1
    a = a.astype(np.longdouble) / scale
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype("f4"))[1].astype(np.longdouble)
    norm, last = np.linalg.norm(a.astype("f8"), 2), np.inf
    for _ in range(ITERATIONS):
        r, s = one - x.T @ x, x.T @ (a @ x)
        r, s = (r + r.T) / 2, (s + s.T) / 2  # rounding must not turn into a change of length
        values = np.diag(s) / (1 - np.diag(r))
        near = 2 * (np.linalg.norm((s - np.diag(values)).astype("f8"), 2) + norm * np.linalg.norm(r.astype("f8"), 2))
        apart = values[None, :] - values[:, None]
        told = np.abs(apart) > near
        step = np.where(told, (s + r * values[None, :]) / np.where(told, apart, 1), r / 2)
        x = x + x @ step
        turned = False
        for group in _clusters(values, near):
            # The rest of the matrix is gone after the shift, so small differences count in full.
            centre = values[group].mean()
            inner = x[:, group].T @ (a @ x[:, group] - centre * x[:, group])
            size = np.abs(inner).max()
            if size > norm * len(a) * np.finfo(np.longdouble).eps:  # else the eigenvalues are equal
                turned = True
                x[:, group] = x[:, group] @ np.linalg.eigh((inner / size + (inner / size).T).astype("f8") / 2)[1]
        change = np.abs(step).max(initial=0)
        # It stops shrinking where rounding, divided by the smallest gap, is all that is left.
        if not turned and (change < 1e-17 or last <= change < 1e-6):
            break
        last = np.inf if turned else change
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on vectors ``z`` of one length; None if they are all the same.

    Components without variance can't be brought to unit variance, so there
    may be fewer than asked for."""
    head = distinct.select(F.size("z").alias("d")).first()
    if head is None:
        return None
    n, *sums = distinct.agg(F.count("*"), *(F.sum(F.get("z", F.lit(i))) for i in range(head.d))).first()
    centre = np.array([round(s / n) for s in sums], "i8")
    products = _cross_sums(distinct, lambda z: z - centre, "i8")
    rest = products[0, 1:]
    # n^2 times the covariance, in whole numbers of any size.
    covariance = _extended(n * products[1:, 1:] - np.outer(rest, rest)) / np.longdouble(n) ** 2
    values, vectors = eigenvectors(covariance)
    kept = (values > values[0] * len(values) * 2.0**-50)[:components].sum()
    if not kept:
        return None
    return Whitening(n, sums, (vectors[:, :kept] / np.sqrt(values[:kept])).astype("f8"), (values[:kept] / np.trace(covariance)).astype("f8"))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry by which the whitened vectors' covariance misses the identity."""
    sums = _cross_sums(distinct, model.transform, "f8")
    mean = sums[0, 1:] / model.n
    return float(np.abs(sums[1:, 1:] / model.n - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 16,
           scale: int = 64) -> DataFrame:
    """Every vector's leading components, one row each.

    A component x of a vector counts as floor(scale * x); a constant added to it
    would change nothing.  Each distinct vector takes part in the fit once, so
    copies have no weight.
    Returned are ``id_column``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (the sum over dimensions of
    (n * x - sum of x)^2; null beyond the range of a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Left out are vectors that are null or empty or hold null, non-finite or
    very large components, and vectors of another length than most.  Repeated
    rows and rows without an id stay.  Without any variance there are no rows.
    """
    vectors = whole_vectors(table, id_column, vector, scale)
    distinct = stored(vectors.select("z").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("z").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    same = F.size("z") == (length.d if length else 0)
    distinct, vectors = distinct.filter(same), vectors.filter(same)
    id_type = dict(vectors.dtypes)["id"]
    schema = f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(distinct, components)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    error = identity_error(distinct, model)
    k = len(model.explained)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            z = _matrix(batch.column(1)).astype("i8")
            each = pa.array(np.repeat(np.arange(len(z)), k))
            columns = [
                batch.column(0).take(each), np.tile(np.arange(1, k + 1, dtype="i4"), len(z)), np.full(len(each), model.n),
                pa.array(model.deviations(z), pa.int64()).take(each), model.transform(z).ravel(),
                np.tile(model.explained, len(z)), np.full(len(each), error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                             [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)
