"""Components agree with a direct calculation, also where eigenvalues nearly coincide."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import whitening
from carelens.llm.jobs import whitened_vectors


def usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_table_matches_a_direct_calculation(spark, data_root, table):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").collect()]
    ids = [i for i, v in rows if usable(v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in rows if usable(v)])
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(0)
    covariance = np.cov((once - once.mean(0)).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ (vectors[:, :16] / np.sqrt(values[:16]))
    deviation = ((n * x - sums) ** 2).sum(1)
    got = whitened_vectors(spark, f"{data_root}/{table}").toPandas()
    assert sorted(zip(got.vec_id, got.component, strict=True)) == sorted((i, c + 1) for i in ids for c in range(16))
    assert set(got.n) == {n} and 0 <= got.identity_error.max() < 1e-12
    place = {i: k for k, i in enumerate(ids)}
    at = got.vec_id.map(place).to_numpy()
    assert (got.deviation.to_numpy() == deviation[at]).all()
    component = got.component.to_numpy() - 1
    assert np.allclose(got.explained, (values / np.trace(covariance))[component], rtol=1e-10)
    wanted, found = expected[at, component], got.whitened.to_numpy()
    for c in range(16):
        here = component == c
        sign = np.sign(wanted[here] @ found[here])
        assert np.allclose(sign * wanted[here], found[here], atol=1e-9)


@pytest.mark.parametrize("gap", [1e-3, 1e-8, 1e-12, 0.0])
def test_clustered_eigenvalues_are_told_apart(gap):
    # A Hadamard matrix over 4 has columns that are exact unit vectors.
    h = np.array([[1]])
    for _ in range(4):
        h = np.block([[h, h], [h, -h]])
    true = np.longdouble(h) / 4
    values = np.array([5, 5 + 1 * np.longdouble(gap), 5 + 2 * np.longdouble(gap), *range(4, -9, -1)], np.longdouble)
    got, vectors = whitening.eigenvectors((true * values) @ true.T)
    order = np.argsort(-values, kind="stable")
    assert np.abs(got - values[order]).max() < 1e-16 * 40
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-15
    if gap:
        overlap = np.abs(true[:, order].T @ vectors)
        assert np.abs(overlap - np.eye(16)).max() < 1e-15 + 1e-17 / gap


def test_copies_odd_vectors_and_constant_tables(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(50)]
    plain = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    rows += [rows[7]] * 20 + [(None, rows[3][1]), (90, None), (91, []), (92, [1.0, None, 2.0]), (93, [float("nan")] * 3), (94, [float("-inf")] * 3),
                              (95, [1e300] * 3), (96, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n string")
    want = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(plain).collect()}
    got = whitening.whiten(table).collect()
    assert len(want) == 150 and len(got) == 3 * 71
    for r in got:
        assert r.n == 50
        assert abs(r.whitened - want[3 if r.vec_id is None else r.vec_id, r.component]) < 1e-12
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.filter("vec_id = 7")).count() == 0
    flat = plain.withColumn("embedding", F.array(F.get("embedding", F.lit(0)), F.lit(2.0), F.get("embedding", F.lit(0))))
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}


def test_large_values_stay_exact(spark):
    # Whole numbers near the limit, whose squares no double holds.
    z = [[(-1) ** i * 400_000_000 + i, i * i, 7 - i] for i in range(9)]
    table = spark.createDataFrame([(i, [c / 64 for c in v]) for i, v in enumerate(z)], "vec_id long, embedding array<double>")
    exact = np.array(z, object)
    n, sums = len(z), exact.sum(0)
    deviation = ((exact * n - sums) ** 2).sum(1)
    rows = whitening.whiten(table).collect()
    assert {(r.vec_id, r.deviation) for r in rows} == {(i, d if d < 2**63 else None) for i, d in enumerate(deviation)}
    assert rows[0].identity_error < 1e-6
