"""Targets follow the weights and limits, and sources come near them."""

import re
from collections import defaultdict

import pytest

from carelens.llm import mixing
from carelens.llm.jobs import source_mix
from tests.llm.cases import SCHEMA, odd_documents, prose


def expected_targets(sizes, share=1.5, most=2.0):
    """Share out by weight; what goes beyond a limit is shared out again."""
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_mix_of_a_table(spark, data_root, table):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    rows = source_mix(spark, f"{data_root}/{table}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(mixing.WORD, docs[r.doc_id].text or ""))
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[docs[r.doc_id].source] += r["size"]
        taken[docs[r.doc_id].source] += r.taken
    targets = expected_targets(sizes)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert abs(taken[source] - targets[source]) <= 0.02 * targets[source] + 20
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix(spark, f"{data_root}/{table}").collect()))


def test_large_source_is_divided_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKETS", 7)
    monkeypatch.setattr(mixing, "LAST_RANGE", 5)
    rows = [(i, prose(i % 50, 12 * (1 + i % 4)), "en", "big" if i % 3 else "small", 0) for i in range(1500)]
    found = mixing.mixed_sizes(spark.createDataFrame(rows, SCHEMA)).groupBy("source_size", "target").sum("taken").collect()
    assert all(abs(r["sum(taken)"] - r.target) <= 60 for r in found) and len(found) == 2


def test_documents_of_the_mix(spark):
    rows = [(*r, "kept") for r in odd_documents()]
    docs = spark.createDataFrame(rows, SCHEMA + ", weight string")
    mixed = [tuple(r) for r in mixing.mixed_documents(docs).collect()]
    assert set(mixed) <= set(rows)
    words = sum(len(re.findall(mixing.WORD, r[1] or "")) for r in rows)
    assert len(mixed) > len(rows) and words < sum(len(re.findall(mixing.WORD, r[1] or "")) for r in mixed) <= 1.55 * words
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    rows = [(i, prose(i), "en", "b", 0) for i in range(200)] + [(1000 + i, prose(i).replace(" ", " ### "), "en", "b", 0) for i in range(200)]
    rows += [(5000 + i, prose(i), "en", "a", 0) for i in range(400)]
    found = mixing.mixed_sizes(spark.createDataFrame(rows, SCHEMA)).filter("doc_id < 5000").collect()
    repeated = lambda low, high: sum(r.taken > r["size"] or 0 < r.taken and r.target < r.source_size for r in found if low <= r.doc_id < high)
    assert repeated(0, 1000) > 1.5 * repeated(1000, 5000)
