"""Group the spelling variants of words that differ by one inserted, deleted or replaced letter.

One edit leaves at least half of a word as it is, either its beginning or its
end.  So words are dealt out by the first half of their letters, and again,
written backwards, by the last half.  The words of such a group form a sorted list.

A word is looked up in its list by dynamic programming over the edit matrix, of
which one edit needs a band of three cells a row.  Words that begin alike are
neighbours in the list, and the length of their common prefix (LCP) tells how many
rows they have in common: a row is calculated once for the whole range of words that
share the prefix.  Where all its cells exceed one edit, the range is skipped.
All words of a batch of lists take each step together, as arrays.

Of two near spellings the rarer one is taken for a variant of the other if the
other is much more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import stored

#: Letters of Latin-1: each is one byte in that encoding, in the order of code points.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of a list that are searched at once; longer lists are split.
BLOCK = 1 << 16
#: Different words that a task counts before it hands them on.
COUNTED = 1 << 19


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """word and n: runs of letters in ``text``, with A-Z in lower case, that have
    enough letters and occur often enough.  A null text has none."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def part() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes only have ASCII letters in two cases.
                counts.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield part()
                    counts.clear()
        yield part()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class SortedLists:
    """Sorted lists of different words; those of one list share a prefix."""

    def __init__(self, words: list[bytes], list_starts: np.ndarray):
        self.lengths = np.fromiter(map(len, words), "i8", len(words))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.letters = np.frombuffer(b"".join(words) + b"\0", "u1")
        first = np.zeros(len(words), bool)
        first[list_starts] = True
        # Letters in common with the word before; a list's first word has none before it.
        lcp, open_ = np.zeros(len(words), "i8"), np.flatnonzero(~first)
        while len(open_):
            depth = lcp[open_]
            open_ = open_[(depth < self.lengths[open_]) & (depth < self.lengths[open_ - 1])]
            depth = lcp[open_]
            open_ = open_[self.letters[self.starts[open_] + depth] == self.letters[self.starts[open_ - 1] + depth]]
            lcp[open_] += 1
        lcp[first] = -1
        self.branches = np.argsort(lcp, kind="stable")
        self.depths = lcp[self.branches]

    def branching(self, depth: int) -> np.ndarray:
        """Places where a word shares exactly ``depth`` letters with the one before."""
        return self.branches[slice(*np.searchsorted(self.depths, [depth, depth + 1]))]

    def one_edit(self, asked: list[bytes], low: np.ndarray, high: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``asked``, place in the lists) of words one edit apart.

        Each asked word is looked up in the range [low, high) of words that all
        begin with the same ``shared`` letters as itself."""
        lengths = np.fromiter(map(len, asked), "i8", len(asked))
        starts = np.concatenate([[0], np.cumsum(lengths)]) + 2
        letters = np.frombuffer(b"\0\0" + b"".join(asked) + b"\0\0", "u1")
        order = np.argsort(shared, kind="stable")
        found_asked, found_listed = [], []
        q = lo = hi = np.empty(0, "i8")
        # The distances of the range's prefix of ``depth`` letters from as many, one less and one more of q's; 2 is too far.
        less = same = more = np.empty(0, "i1")
        depth, entered = int(shared.min(initial=0)), 0
        while len(q) or entered < len(order):
            entering = order[entered:np.searchsorted(shared, depth, "right", sorter=order)]
            entered += len(entering)
            near = np.ones(len(entering), "i1")
            q, lo, hi = np.concatenate([q, entering]), np.concatenate([lo, low[entering]]), np.concatenate([hi, high[entering]])
            less, same, more = np.concatenate([less, near]), np.concatenate([same, 0 * near]), np.concatenate([more, near])
            # Words that end here come first in their range.
            ends = self.lengths[lo] == depth
            over = lengths[q] - depth
            hit = ends & (np.select([over == -1, over == 0, over == 1], [less, same, more], 2) == 1)
            found_asked.append(q[hit])
            found_listed.append(lo[hit])
            lo = lo + ends
            # Split each range by its words' next letter.
            at = self.branching(depth)
            a, b = np.searchsorted(at, lo, "right"), np.searchsorted(at, hi, "left")
            parts = np.where(lo < hi, np.maximum(b - a, 0) + 1, 0)
            parent = np.repeat(np.arange(len(q)), parts)
            nth = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts)
            at = np.append(at, 0)
            lo_next = np.where(nth == 0, lo[parent], at[np.minimum(a[parent] + nth - 1, len(at) - 1)])
            hi = np.where(nth == parts[parent] - 1, hi[parent], at[np.minimum(a[parent] + nth, len(at) - 1)])
            q, lo, over = q[parent], lo_next, over[parent]
            letter, own = self.letters[self.starts[lo] + depth], starts[q] + depth
            own = np.minimum(own, len(letters) - 2)
            step_less = np.minimum(less[parent] + (letter != letters[own - 1]), same[parent] + 1)
            step_same = np.minimum(np.minimum(same[parent] + (letter != letters[own]), more[parent] + 1), step_less + 1)
            step_more = np.minimum(more[parent] + (letter != letters[own + 1]), step_same + 1)
            # Cells beyond the asked word's end don't exist.
            less = np.where(over >= 0, step_less, 2).astype("i1")
            same = np.where(over >= 1, step_same, 2).astype("i1")
            more = np.where(over >= 2, step_more, 2).astype("i1")
            kept = np.minimum(np.minimum(less, same), more) < 2
            q, lo, hi, less, same, more = (x[kept] for x in (q, lo, hi, less, same, more))
            depth += 1
        return np.concatenate([*found_asked, np.empty(0, "i8")]), np.concatenate([*found_listed, np.empty(0, "i8")])


def _search(table: pa.Table) -> pa.RecordBatch:
    """Near words within each of the whole lists that a table holds in order."""
    key = table["list"].combine_chunks()
    new = np.concatenate([[True], np.not_equal(key[1:].to_numpy(False), key[:-1].to_numpy(False))]) if len(key) else np.empty(0, bool)
    number = np.cumsum(new) - 1
    spelled = np.array([w.encode("latin-1") for w in table["spelled"].to_pylist()], object)
    asks, listed = np.flatnonzero(table["asks"].to_numpy()), np.flatnonzero(table["listed"].to_numpy())
    edges = np.searchsorted(number[listed], np.arange(len(key) and number[-1] + 2))
    starts = edges[:-1][np.diff(edges) > 0]
    low, high = edges[number[asks]], edges[number[asks] + 1]
    asks, low, high = (x[low < high] for x in (asks, low, high))
    a, b = SortedLists(spelled[listed].tolist(), starts).one_edit(spelled[asks].tolist(), low, high, table["shared"].to_numpy()[asks])
    a, b = pa.array(asks[a]), pa.array(listed[b])
    columns = [*(table[c].take(a) for c in ("backwards", "shared", "word")), table["word"].take(b), table["n"].take(b)]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array([], c.type), *c.chunks]) for c in columns], ["backwards", "shared", "word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all ordered pairs of different words one edit apart.

    ``words`` has word (letters of Latin-1 only, each word once) and n."""
    length = F.length("word")
    # Half of the longer word's letters are shared; a partner may have one letter more.
    halves = F.array_distinct(F.array(F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")))
    spelled = words.select("word", "n", F.explode(halves).alias("shared")) \
        .withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("spelled", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))) \
        .withColumn("list", F.concat(F.when(F.col("backwards"), "<").otherwise(">"), F.substring("spelled", F.lit(1), F.col("shared"))))
    # A list of b blocks is searched by b * b tasks: each of its blocks asks each.
    long_lists = stored(spelled.groupBy("list").count().filter(F.col("count") > BLOCK).select(
        F.col("list").alias("long_list"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "long-lists")
    own, other = F.col("own"), F.col("other")
    role = lambda asking, block, asks, listed: F.struct(
        asking.alias("asking"), block.alias("block"), F.lit(asks).alias("asks"), F.lit(listed).alias("listed"))
    dealt = spelled.join(long_lists, F.col("list") == F.col("long_list"), "left") \
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.hash("word"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("role", F.explode(F.when(own == other, F.array(role(own, own, True, True))).otherwise(
            F.array(role(own, other, True, False), role(other, own, False, True))))) \
        .withColumn("list", F.concat_ws(" ", "list", "role.asking", "role.block")) \
        .select("list", "spelled", "shared", "backwards", "word", "n", "role.asks", "role.listed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by list; lists are searched once they are whole."""
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if held.num_rows > BLOCK // 4:
                last = pc.equal(held["list"], held["list"][-1])
                whole = held.num_rows - pc.sum(last).as_py()
                if whole:
                    yield _search(held.slice(0, whole))
                    held = held.slice(whole)
        if held:
            yield _search(held)

    pairs = dealt.repartition("list").sortWithinPartitions("list", "spelled").mapInArrow(
        search, "backwards boolean, shared int, word string, near string, near_n long")
    # A pair can meet in several lists; one of them counts.
    half = F.floor(F.greatest(length, F.length("near")) / 2).cast("int")
    begin_alike = F.substring("word", F.lit(1), half) == F.substring("near", F.lit(1), half)
    return pairs.filter((F.col("shared") == half) & ~(F.col("backwards") & begin_alike)).select("word", "near", "near_n")


def variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's near spellings and the form that it is a variant of.

    ``words`` has word (letters of Latin-1 only, each word once) and n, its
    frequency.  A word's ``form`` is its most frequent near word (ties: the
    smallest), if that is at least ``ratio`` times as frequent, else null, and
    ``form_n`` is the form's frequency.  ``root`` is where forms lead to in the
    end, the word itself if it has none.  ``n_near`` counts all near words.
    """
    words = stored(words, "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("top"))
    chosen = -F.col("top.n") >= ratio * F.col("n")
    known = stored(words.join(nearest, "word", "left").select(
        "word", F.when(chosen, F.col("top.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("top.n")).alias("form_n")), "forms")
    # Every round doubles the steps taken; frequencies rise along them, so there are few.
    step = stored(known.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = stored(step.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        step = after.select("word", "root")
        if after.filter("moved").isEmpty():
            break
    return known.join(step, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
