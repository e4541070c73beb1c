"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river ran past old mills while farmers carried grain over narrow stone bridges toward distant market towns".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(max(1, words // 12))]
    return "\n".join(lines)


def odd_documents() -> list[tuple]:
    """Ordinary texts, copies, a null id, null and empty texts, one very long
    text, repeated rows, other white space, and characters of several bytes."""
    texts = [prose(i) for i in range(30)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", " \n\t ", "one", "a b", "É ß ﬁ 漢字 😀 x\x85y\x1cz", prose(99, 30_000)]
    rows = [(i * 7, text, "en", None if i % 9 == 8 else f"src{i % 4}", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[5], (None, prose(77), None, None, None), (1, "<|endoftext|>the<|endoftext|>", "en", "src1", 29)]
    return rows
