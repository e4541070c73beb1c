"""Near words are those that a comparison of all pairs finds."""

import random
from collections import Counter

import numpy as np
import pytest

from carelens.llm import spelling
from tests.llm.cases import SCHEMA, odd_documents


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def made_up_words(seed: int, n: int, letters: str, longest: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)}
    return {w: rng.choice([3, 4, 7, 20, 100, 1000]) for w in words}


@pytest.mark.parametrize("block", [spelling.BLOCK, 8])
def test_every_near_pair_is_found_once(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = made_up_words(1, 400, "ab", 9) | made_up_words(2, 300, "aéÿ×", 6) | {"x" * 3000: 5, "x" * 2999: 50, "x" * 2998 + "y": 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = Counter((r.word, r.near) for r in spelling.near_words(words).collect())
    assert pairs == Counter((a, b) for a in counts for b in counts if one_edit(a, b))
    assert set(map(tuple, spelling.variants(words).collect())) == expected(counts)


def test_forms_lead_to_a_root_over_many_steps(spark):
    # Each word is one letter from the next, which is twice as frequent.
    chain = {"a" * (30 - i) + "b" * i: 3 << i for i in range(31)}
    words = spark.createDataFrame(list(chain.items()), "word string, n long")
    assert {r.root for r in spelling.variants(words).collect()} == {"b" * 30}


def test_words_are_counted_over_all_documents(spark):
    docs = odd_documents() + [(1, "Straße STRASSE strasse ÉTUDE Étude étude don't naïve2naïve naïve", None, None, 0)]
    counts = Counter()
    for _, text, *_ in docs:
        word = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            else:
                counts[word] += len(word) > 4
                word = ""
    got = spelling.count_words(spark.createDataFrame(docs, SCHEMA), min_count=2)
    assert dict(map(tuple, got.collect())) == {w: n for w, n in counts.items() if n > 1}
    empty = spelling.variants(spelling.count_words(spark.createDataFrame([], SCHEMA)))
    assert empty.count() == 0 and empty.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_lists_skip_nothing_that_is_near():
    words = sorted(w.encode("latin-1") for w in made_up_words(3, 500, "abc", 8))
    n = len(words)
    a, b = spelling.SortedLists(words, np.array([0])).one_edit(words, np.zeros(n, "i8"), np.full(n, n), np.zeros(n, "i8"))
    want = {(i, j) for i in range(n) for j in range(n) if one_edit(words[i].decode(), words[j].decode())}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist(), strict=True)) == want
