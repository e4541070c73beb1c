"""Counts match plain counting, and verdicts agree with labels not learned from."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from carelens.llm import line_crf
from carelens.llm.jobs import quality_rules
from tests.llm.cases import SCHEMA, odd_documents, prose


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_counts_of_a_table(spark, data_root, table):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    rows = quality_rules(spark, f"{data_root}/{table}").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:7] == plain_counts(texts[row.doc_id])
        assert not (row.base_failed and row.kept)


def test_verdicts_on_documents_not_learned_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = line_crf.fit_line_model(line_crf.training_lines(docs, labels.filter("doc_id % 2 = 0"), 300))
    rows = line_crf.score_documents(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model).filter("not base_failed").collect()
    right = {q: np.mean([r.kept == bool(q) for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[1] > 0.98 and right[0] > 0.9


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(5)
    for n in (1, 2, 6):
        model = line_crf.LineModel(rng.normal(size=(line_crf.FEATURES, 2)), rng.normal(size=(2, 2)))
        features = rng.integers(0, line_crf.FEATURES, (n, 9))
        value = lambda y: sum(model.weights[f, k].sum() for f, k in zip(features, y, strict=True)) + sum(model.moves[a, b] for a, b in zip(y, y[1:], strict=False))
        assert tuple(line_crf.viterbi(model, features)) == max(product((0, 1), repeat=n), key=value)


def test_odd_rows_and_no_labels(spark):
    rows = [(*r, "x") for r in odd_documents()]
    docs = spark.createDataFrame(rows, SCHEMA + ", kept string")
    labels = spark.createDataFrame([(None, None, 0), (0, 1, 0)], "doc_id long, quality int, toxic int")
    found = line_crf.quality_verdicts(docs, labels).collect()
    assert [r[:5] for r in map(tuple, found)] == [r[:5] for r in rows]
    assert all(r.kept == (not r.base_failed) for r in found)
    assert line_crf.quality_verdicts(docs.limit(0), labels.limit(0)).count() == 0
    assert line_crf.repeated_words(prose(1).encode().split() * 2) == 2 * len(prose(1).split())
