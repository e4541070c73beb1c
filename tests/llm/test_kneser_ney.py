"""Scores follow the counts, and the model's probabilities add up to one."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from carelens.llm import kneser_ney
from carelens.llm.jobs import language_model_scores
from tests.llm.cases import SCHEMA, odd_documents, prose


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_base_scores_of_a_table(spark, data_root, table):
    texts = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(word for i, words in texts.items() if not held[i] for word in words)
    total = sum(counts.values())
    rows = language_model_scores(spark, f"{data_root}/{table}").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(word in counts for word in words)
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    # On texts that it hasn't seen, the model beats single words.
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_add_up(spark):
    docs = spark.createDataFrame([(i, prose(i), "en", "a", 0) for i in range(40)] + [(99, "rare words here", "en", "a", 0)], SCHEMA)
    model = kneser_ney.train(docs)
    reader = kneser_ney.ModelReader(model)
    every = np.concatenate([np.arange(model.words), [-1]])
    alone = reader.word_probabilities(every)
    assert alone.sum() == pytest.approx(1) and (alone > 0).all()
    for context in range(model.words):
        given = reader.pair_probabilities(np.full(len(every), context), every, alone)
        assert given.sum() == pytest.approx(1) and (given > 0).all()


def test_odd_rows_and_empty_training(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    rows = kneser_ney.score_corpus(docs).collect()
    assert len(rows) == docs.count() and all(math.isfinite(r.score) for r in rows)
    untrained = kneser_ney.score(docs, kneser_ney.train(docs.limit(0))).collect()
    assert all(r.score == 0 and r.n_known == 0 for r in untrained)
    assert kneser_ney.score_corpus(docs.limit(0)).count() == 0


def plain_scores(texts: list[str], asked: list[str]) -> list[float]:
    """The interpolated model with three discounts, word by word."""
    def discounted(counts: Counter):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]

    pairs = Counter(pair for text in texts for pair in zip(["\n", *tokens(text)], tokens(text)))
    before = Counter(word for _, word in pairs)
    off, word_off = discounted(pairs), discounted(before)
    spare = sum(word_off[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(context: str, word: str) -> float:
        alone = (before[word] - word_off[min(before[word], 3)]) / len(pairs) + spare / (len(before) + 1)
        follow = {w: n for (c, w), n in pairs.items() if c == context}
        if not follow:
            return alone
        n = follow.get(word, 0)
        return (n - off[min(n, 3)] + sum(off[min(m, 3)] for m in follow.values()) * alone) / sum(follow.values())

    return [sum(math.log10(chance(*pair)) for pair in zip(["\n", *tokens(text)], tokens(text))) for text in asked]


def test_scores_equal_a_plain_calculation(spark):
    # A skewed choice of words gives all the counts that the discounts need.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{int(n)}" for n in rng.zipf(1.6, 30) if n < 60) for _ in range(60)]
    asked = [*texts[:10], "w1 w2 unseen w3", "", "unseen unseen", "w1 " * 50]
    frame = lambda rows: spark.createDataFrame([(i, text, "en", "a", 0) for i, text in enumerate(rows)], SCHEMA)
    got = [r.score for r in kneser_ney.score(frame(asked), kneser_ney.train(frame(texts))).orderBy("doc_id").collect()]
    assert got == pytest.approx(plain_scores(texts, asked), rel=1e-9)


def test_counts_beyond_32_bits_are_kept():
    for counts in ([1, 2**32 - 1], [1, 2**32 + 5]):
        stored = np.array(counts, "<u8").astype("<u8" if max(counts) >> 32 else "<u4")
        assert kneser_ney.as_counts(stored.view("u1"), 2).tolist() == counts
