"""The threshold algorithm returns what scoring every pair would."""

import math

import pytest
from pyspark.sql import functions as F

from carelens.llm import vector_topk
from carelens.llm.jobs import similar_vectors


def brute(rows, asked, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if asked(i)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_table_matches_brute_force(spark, data_root, table):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").collect()]
    assert sorted(map(tuple, similar_vectors(spark, f"{data_root}/{table}").collect())) == brute(rows, lambda i: i % 50 == 0)


def test_ties_small_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "BLOCK", 16)
    monkeypatch.setattr(vector_topk, "GROUP", 3)
    rows = [(i, [float(i * 37 % 5 - 2), float(i * 11 % 3), 0.0]) for i in range(90)]
    rows += [(100, None), (101, [1.0, None, 2.0]), (102, [float("nan"), 0.0, 1.0]), (103, [float("inf"), 0.0, 1.0]), (104, []), (105, [0.0] * 3),
             (110, [1.0, 2.0]), (120, [3.0, 4.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = vector_topk.top_k(table, table.filter(F.col("id") % 5 == 0), "id", "v")
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i % 5 == 0)
    assert vector_topk.top_k(table.limit(0), table.limit(0), "id", "v").count() == 0


def test_repeated_queries_give_k_different_results(spark):
    rows = [(i, [float(i * 7 % 11), float(i % 3)]) for i in range(40)]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    asked = table.filter(F.col("id") % 5 == 0)
    found = vector_topk.top_k(table, asked.union(asked), "id", "v").collect()
    assert sorted(map(tuple, found)) == brute(rows, lambda i: i % 5 == 0)
