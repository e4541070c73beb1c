"""Groups are those that comparing all pairs would give."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carelens.llm import simhash
from carelens.llm.components import smallest_reachable
from carelens.llm.jobs import near_duplicates
from tests.llm.cases import SCHEMA, odd_documents, prose


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(links):
    """Smallest member of each node's component, for links (a, b)."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def brute_groups(fingerprints, bits=3):
    values = np.array(sorted(set(fingerprints.values())), "u8")
    links = [(int(v), int(w)) for v in values for w in values[np.bitwise_count(values ^ v) <= bits]]
    root = roots(links)
    first = {}
    for doc, fp in fingerprints.items():
        first[root[fp]] = min(first.get(root[fp], doc), doc)
    return {doc: (f"{fp:016x}", first[root[fp]]) for doc, fp in fingerprints.items()}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_groups_of_a_table(spark, data_root, table):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    rows = near_duplicates(spark, f"{data_root}/{table}").collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r[1:] for r in rows} == brute_groups({i: brute_fingerprint(t) for i, t in texts.items()})


@pytest.mark.parametrize("block", [8, 2048])
def test_crowded_cells_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(block)
    centre = rng.getrandbits(64)
    points = {centre ^ sum(1 << b for b in {*rng.sample(range(40), rng.randint(0, 5))}) for _ in range(300)}
    points |= {rng.getrandbits(64) for _ in range(300)}
    signed = [(int(np.array(p, "u8").view("i8")),) for p in points]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), 3).collect()
    unsigned = [tuple(int(x) % 2**64 for x in link) for link in links]
    assert all(0 < (a ^ b).bit_count() <= 3 for a, b in unsigned)
    assert len(unsigned) < 20 * len(points)
    near = [(a, b) for a in points for b in points if (a ^ b).bit_count() <= 3]
    assert roots([*unsigned, *((p, p) for p in points)]) == roots(near)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(-5, 7000), (7000, -5)]
    links += [(rng.randint(8000, 8400), rng.randint(8000, 8400)) for _ in range(180)]
    rng.shuffle(links)
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    linked = [(a, b) for a, b in links if a != b]
    assert {r.node: r.component for r in found} == roots(linked) and len(found) == len(roots(linked))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "x") for r in odd_documents()], SCHEMA + ", fp string")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    empty = {r.component_id for r in rows if int(r.fingerprint, 16) == 0}
    assert len(empty) == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.near_duplicates(docs.filter(F.col("doc_id") == 0)).first().component_id == 0
    assert prose(1) != prose(2)
