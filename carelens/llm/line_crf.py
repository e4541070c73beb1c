"""Quality rules with a line labeller that tells content from boilerplate.

The lines of a document are a sequence, labelled content or boilerplate by a
linear-chain conditional random field: features of each line plus a weight for
every pair of neighbouring labels.  Viterbi decoding finds the best labelling
of the whole document.  The document is kept when enough of its words stand in
content lines and it passes the word rules.

The field is trained here, on labelled documents whose lines all carry the
document's label.  At most ``TRAINING_DOCUMENTS`` of each label are used,
chosen by a hash of their ids; everything else covers all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 1500
#: Longer documents are learned from in sequences of so many lines.
TRAINING_LINES = 40
#: Share of a document's words that must stand in content lines.
CONTENT_SHARE = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5

SYMBOLS = re.compile(r"[#*$%&|<>]")
#: Counted per line, as shares of its characters (first row) or words.
UPPER, DIGIT, LETTER = re.compile(r"[A-Z\xc0-\xde]"), re.compile(r"[0-9]"), re.compile(r"[^\W\d_]")
STEPS = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
FEATURES = 8 * 8 + 3


@dataclass(frozen=True)
class LineModel:
    """weights[f, y]: feature f under label y; moves[y, z]: label y before z.
    Label 1 is content."""

    weights: np.ndarray
    moves: np.ndarray


def line_features(lines: list[str], sizes: np.ndarray) -> np.ndarray:
    """For each line, the numbers of its 9 active features: eight shares in
    steps, and whether the line is short, of middle length or long."""
    n = len(lines)
    counts = np.empty((n, 8))
    for i, line in enumerate(lines):
        chars, words = max(1, len(line)), max(1, sizes[i])
        counts[i] = (
            len(SYMBOLS.findall(line)) / chars, len(UPPER.findall(line)) / chars, len(DIGIT.findall(line)) / chars,
            1 - len(LETTER.findall(line)) / chars, line.count("!") / words, line.count("|") / words,
            (line.count("http") + line.count("@") + line.count("{") + line.count(";")) / words,
            (line.count(".") + line.count(",")) / words / 2,
        )
    found = np.searchsorted(STEPS, counts, side="right") + 8 * np.arange(8)
    length = 64 + (sizes > 3).astype(int) + (sizes > 20)
    return np.concatenate([found, length[:, None]], 1)


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The best sequence of labels for the lines of one document."""
    scores = model.weights[features].sum(1)
    n = len(scores)
    came = np.zeros((n, 2), "i1")
    (s0, s1), ((m00, m01), (m10, m11)) = scores[0].tolist(), model.moves.tolist()
    for t, (e0, e1) in enumerate(scores[1:].tolist(), 1):
        a, b, c, d = s0 + m00, s1 + m10, s0 + m01, s1 + m11
        came[t] = b > a, d > c
        s0, s1 = max(a, b) + e0, max(c, d) + e1
    labels = np.empty(n, "i1")
    labels[-1] = s1 > s0
    for t in range(n - 1, 0, -1):
        labels[t - 1] = came[t, labels[t]]
    return labels


def fit_line_model(documents: list[tuple[np.ndarray, int]], steps: int = 100, decay: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labels by gradient ascent.

    ``documents`` holds each document's line features and its label.  Without
    both labels nothing can be told apart, and every line counts as content.
    """
    if len({label for _, label in documents}) < 2:
        return LineModel(np.stack([np.zeros(FEATURES), np.ones(FEATURES)], 1), np.zeros((2, 2)))
    documents = [(f[at:at + TRAINING_LINES], label) for f, label in documents for at in range(0, len(f), TRAINING_LINES)]
    longest = max(len(f) for f, _ in documents)
    rows = [np.full((longest, 9), FEATURES) for _ in documents]
    for row, (features, _) in zip(rows, documents, strict=True):
        row[:len(features)] = features
    x = np.stack(rows)
    y = np.array([label for _, label in documents])
    there = x[:, :, 0] < FEATURES
    w, m = np.zeros((FEATURES + 1, 2)), np.zeros((2, 2))
    # Each sequence weighs the same, and so does each label.
    weight = (1 / there.sum(1) / np.where(y == 1, (y == 1).sum(), (y == 0).sum()))[:, None]
    speed_w, speed_m = np.zeros_like(w), np.zeros_like(m)
    target = np.eye(2)[y][:, None, :] * (there * weight)[:, :, None]
    pairs = there[:, 1:] * weight
    for _ in range(steps):
        emit = np.where(there[:, :, None], w[x].sum(2), 0)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(forward[:, t - 1, 0, None] + m[0], forward[:, t - 1, 1, None] + m[1]) + emit[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = backward[:, t + 1] + emit[:, t + 1]
            step = np.logaddexp(ahead[:, 0, None] + m[:, 0], ahead[:, 1, None] + m[:, 1])
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        share = np.exp(forward + backward - total[:, None, None]) * (there * weight)[:, :, None]
        gap = np.repeat(target - share, 9, axis=1).reshape(-1, 2)
        grad_w = np.stack([np.bincount(x.ravel(), gap[:, label], FEATURES + 1) for label in (0, 1)], 1)
        grad_w[FEATURES] = 0
        grad_m = np.zeros_like(m)
        for a in range(2):
            for b in range(2):
                joint = np.exp(forward[:, :-1, a] + m[a, b] + emit[:, 1:, b] + backward[:, 1:, b] - total[:, None])
                grad_m[a, b] = (pairs * ((y == a) & (a == b))[:, None]).sum() - (pairs * joint).sum()
        speed_w = 0.9 * speed_w + grad_w - decay * w
        speed_m = 0.9 * speed_m + grad_m - decay * m
        w, m = w + 0.5 * speed_w, m + 0.5 * speed_m
    return LineModel(w[:FEATURES], m)


def split_lines(text: str) -> tuple[list[str], np.ndarray, list[bytes]]:
    """Lines that hold a word, the words in each, and all words in order."""
    lines, sizes, words = [], [], []
    for line in text.split("\n"):
        found = line.encode().split()
        if found:
            lines.append(line)
            sizes.append(len(found))
            words += found
    return lines, np.array(sizes, "i8"), words


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of five words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(word, len(index)) for word in words], "u8")
    size, windows, kinds = len(index), ids, len(index)
    for k in range(1, WINDOW):
        if kinds * size >= 1 << 63:  # number the windows so far anew, so that they stay exact
            found, windows = np.unique(windows, return_inverse=True)
            windows, kinds = windows.astype("u8"), len(found)
        windows = windows[:-1] * np.uint64(size) + ids[k:]
        kinds *= size
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows) + 1, "i8")
    repeated[order[1:][same]] = 1
    repeated[order[:-1][same]] = 1
    inside = np.zeros(len(words) + 1, "i8")
    at = np.flatnonzero(repeated)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + WINDOW, -1)
    return int((np.cumsum(inside)[:-1] > 0).sum())


def fails_word_rules(words: list[bytes]) -> tuple[int, bool]:
    """The number of repeated words, and whether the words alone rule a document out."""
    repeated = repeated_words(words)
    return repeated, len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)


def training_lines(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> list[tuple[np.ndarray, int]]:
    """Line features of at most ``documents`` labelled documents per label.

    Those that fail the word rules are left out: the field never judges such
    documents, and repeated prose would teach it that prose is boilerplate."""
    labelled = labels.filter("quality in (0, 1) and doc_id is not null")
    chosen = [
        labelled.filter(F.col("quality") == label).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        for label in (0, 1)
    ]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0):
                lines, sizes, words = split_lines(text.as_py() or "")
                out.append(b"" if fails_word_rules(words)[1] else line_features(lines, sizes).astype("u1").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), batch.column(1)], ["features", "quality"])

    few = F.broadcast(chosen[0].union(chosen[1]))  # at most twice ``documents`` pairs of numbers
    rows = docs.select("doc_id", "text").join(few, "doc_id").select("text", "quality").mapInArrow(
        features, "features binary, quality int").filter("length(features) > 0").collect()
    return sorted(((np.frombuffer(r.features, "u1").reshape(-1, 9).astype(int), r.quality) for r in rows), key=lambda r: (r[1], r[0].tobytes()))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add word counts, base_failed, content_share and kept to every row.

    Null and empty texts have no words, fail the word rules and aren't kept.
    Rows are judged one by one, so repeated rows, null ids and further columns
    pass through; columns of docs with the names of added ones are replaced.
    """
    added = {
        "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
        "base_failed": "boolean", "content_share": "double", "kept": "boolean",
    }
    names = [c for c in docs.columns if c not in added]
    source = docs.select(*names)
    text_at = names.index("text")
    schema = source.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def judge(text: str) -> tuple:
        lines, sizes, words = split_lines(text)
        n = len(words)
        repeated, failed = fails_word_rules(words)
        share = float(sizes[viterbi(model, line_features(lines, sizes)) == 1].sum() / n) if n else 0.0
        letters = len(b"".join(words).decode())
        return n, letters, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, failed, share, not failed and share >= CONTENT_SHARE

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*(judge(text.as_py() or "") for text in batch.column(text_at)), strict=True)
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in found)], [*names, *added])

    return source.mapInArrow(score, schema)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents and judge all of them."""
    return score_documents(docs, fit_line_model(training_lines(docs, labels)))
