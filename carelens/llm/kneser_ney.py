"""Interpolated modified Kneser-Ney language model over words and word pairs.

Tasks count words and pairs and send them on as sorted runs of hashes with
their counts; equal hashes are added up before and after the shuffle.  The
model lies in the shared folder as sorted arrays, cut into shards: word hashes
with counts, and for each context the words that follow it.  Workers map the
arrays into memory and look up whole batches by binary search.

A text is a sequence of words and one end token, which is also the context of
the first word.  A word's number is its place among all word hashes in order,
so that a pair fits in one 64-bit key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import map_array, scratch_folder, write_file

END = b"\n"  # no word holds a line break
#: Different keys that a counting task holds before it sends them on.
HELD_KEYS = 3_000_000
WORD_BITS = np.uint64(32)


def texts_to_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words of all texts as numbers into a list of the different ones, and
    the tokens of each text; END follows each text and has number 0."""
    index: dict[bytes, int] = {END: 0}
    codes: list[int] = []
    sizes = []
    for text in texts:
        words = (text or "").encode().lower().split()
        codes += [index.setdefault(word, len(index)) for word in words]
        codes.append(0)
        sizes.append(len(words) + 1)
    return np.array(codes, "i8"), np.array(sizes, "i8"), list(index)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], "<u8")


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their counts."""
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every, n = every[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else order
    return every[first], np.add.reduceat(n, first) if len(every) else n


def packed(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, so that the shuffle's compression finds the zeros."""
    return values.view("u1").reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def tally(frame: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
          shard_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Count keys: rows of shard, keys (steps between sorted ones) and counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0

        def rows() -> pa.RecordBatch:
            key, n = added_up(keys, counts)
            shard = shard_of(key)
            order = np.argsort(shard, kind="stable")
            key, n, shard = key[order], n[order], shard[order]
            starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
            ends = [*starts[1:], len(key)]
            return pa.RecordBatch.from_arrays([
                pa.array(shard[starts].astype("i8")),
                pa.array([packed(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends, strict=True)], pa.binary()),
                pa.array([packed(n[a:b].astype("<u8")) for a, b in zip(starts, ends, strict=True)], pa.binary()),
            ], ["shard", "keys", "counts"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                key, n = keys_of(batch.slice(at, 1000))
                if len(key):
                    keys.append(key)
                    counts.append(n)
                    held += len(key)
                if held > HELD_KEYS:
                    key, n = added_up(keys, counts)
                    keys, counts, held = [key], [n], len(key)
                    if held > HELD_KEYS / 2:
                        yield rows()
                        keys, counts, held = [], [], 0
        if keys:
            yield rows()

    return frame.mapInArrow(count, "shard long, keys binary, counts binary")


def gathered(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """The shard of a group of tallied rows, and its keys with their counts."""
    keys = [np.cumsum(unpacked(row.as_py(), "<u8"), dtype="<u8") for row in table["keys"]]
    return table["shard"][0].as_py(), *added_up(keys, [unpacked(row.as_py(), "<u8") for row in table["counts"]])


def discounts(met: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more; ``met[k]`` keys were
    counted k + 1 times, for k up to 3."""
    n1, n2, n3, n4 = (float(x) for x in met)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    off = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(off, 0, [0, 1, 2, 3])


def met_times(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def as_counts(stored: np.ndarray, n: int) -> np.ndarray:
    """The bytes of n counts, of 8 bytes each where a shard has any that need them, else of 4."""
    return stored.view("<u8" if len(stored) == 8 * n else "<u4")


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's arrays lie, and its few global numbers."""

    folder: str
    shard_bits: int
    word_starts: np.ndarray  # number of the first word of each word shard, and of words at the end
    train_tokens: int
    pair_kinds: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_left_over: float  # probability that is shared out evenly over all words and one unknown

    @property
    def words(self) -> int:
        return int(self.word_starts[-1])

    @property
    def shards(self) -> int:
        return 1 << self.shard_bits


class ModelReader:
    """A model mapped into this process's memory."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.arrays: dict[str, np.ndarray] = {}

    def array(self, name: str, shard: int, dtype: str) -> np.ndarray:
        path = f"{self.model.folder}/{name}-{shard:05d}"
        if path not in self.arrays:
            self.arrays[path] = map_array(path, dtype)
        return self.arrays[path]

    def word_numbers(self, word_hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that the model doesn't know."""
        starts = self.model.word_starts
        numbers = np.full(len(word_hashes), -1, "i8")
        shard = top_bits(word_hashes, self.model.shard_bits)
        for s in np.unique(shard):
            if starts[s + 1] > starts[s]:
                own = np.flatnonzero(shard == s)
                known = self.array("words", s, "<u8")
                at = np.minimum(np.searchsorted(known, word_hashes[own]), len(known) - 1)
                numbers[own] = np.where(known[at] == word_hashes[own], starts[s] + at, -1)
        return numbers

    def of_words(self, name: str, numbers: np.ndarray, dtype: str = "<u8") -> np.ndarray:
        """An array with a value for each word, read at known word numbers."""
        starts = self.model.word_starts
        out = np.zeros(len(numbers), dtype)
        shard = np.searchsorted(starts, numbers, side="right") - 1
        for s in np.unique(shard[numbers >= 0]):
            own = np.flatnonzero((shard == s) & (numbers >= 0))
            out[own] = self.array(name, s, dtype)[numbers[own] - starts[s]]
        return out

    def word_probabilities(self, numbers: np.ndarray) -> np.ndarray:
        """Without context: from the number of different words that a word follows."""
        m = self.model
        kinds = self.of_words("preceding", numbers).astype(float)
        off = m.word_discounts[np.minimum(kinds, 3).astype(int)]
        return (kinds - off) / max(1, m.pair_kinds) + m.word_left_over / (m.words + 1)

    def pair_probabilities(self, context: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Of words after a context, given their probabilities alone."""
        m = self.model
        out = alone.copy()
        shard = np.where(context >= 0, context % m.shards, -1)
        for s in np.unique(shard[shard >= 0]):
            own = np.flatnonzero(shard == s)
            contexts = self.array("contexts", s, "<u8")
            if not len(contexts):
                continue
            at = np.minimum(np.searchsorted(contexts, context[own].astype("<u8")), len(contexts) - 1)
            own, at = (x[contexts[at] == context[own].astype("<u8")] for x in (own, at))
            if not len(own):
                continue
            total, left_over = self.array("context-totals", s, "<u8")[at], self.array("context-left-over", s, "<f8")[at]
            pairs = self.array("pairs", s, "<u8")
            counts = as_counts(self.array("pair-counts", s, "u1"), len(pairs))
            key = pair_keys(context[own], np.maximum(word[own], 0))
            where = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            count = np.where((pairs[where] == key) & (word[own] >= 0), counts[where], 0).astype(float)
            off = m.pair_discounts[np.minimum(count, 3).astype(int)]
            out[own] = (count - off) / total + left_over * alone[own]
        return out


_readers: dict[str, ModelReader] = {}


def reader(model: LanguageModel) -> ModelReader:
    """The mapped model of this worker process; the one before it is let go."""
    if model.folder not in _readers:
        _readers.clear()
        _readers[model.folder] = ModelReader(model)
    # Workers that opened the files during training don't know the model's last numbers yet.
    _readers[model.folder].model = model
    return _readers[model.folder]


def top_bits(word_hashes: np.ndarray, bits: int) -> np.ndarray:
    return (word_hashes >> np.uint64(64 - bits)).astype("i8") if bits else np.zeros(len(word_hashes), "i8")


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context.astype("<u8") << WORD_BITS) | word.astype("<u8")


def train(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Learn from the texts of ``docs(text)``; nulls count as empty texts.

    An empty table gives a model that knows no word.  The driver receives a
    few numbers per shard.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "language-model")
    texts = docs.select("text")
    bits = max(1, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())

    def count_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codes, _, words = texts_to_words(batch.column(0).to_pylist())
        return hashes(words), np.bincount(codes, minlength=len(words)).astype("<u8")

    def keep_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = gathered(table)
        write_file(f"{folder}/words-{shard:05d}", [keys.tobytes()])
        write_file(f"{folder}/word-counts-{shard:05d}", [counts.tobytes()])
        return pa.table({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())]})

    found = tally(texts, count_words, lambda key: top_bits(key, bits)).groupBy("shard").applyInArrow(
        keep_words, "shard long, words long, tokens long").collect()
    sizes = np.zeros(1 << bits, "i8")
    sizes[[r.shard for r in found]] = [r.words for r in found]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    model = LanguageModel(folder, bits, starts, sum(r.tokens for r in found), 0, discounts(np.zeros(4)), discounts(np.zeros(4)), 1.0)
    if not found:
        return model
    if model.words >> int(WORD_BITS):
        raise OverflowError(f"{model.words} different words, but pairs of words have room for {1 << int(WORD_BITS)}")

    def count_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        codes, _, words = texts_to_words(batch.column(0).to_pylist())
        numbers = reader(model).word_numbers(hashes(words))[codes]
        context = np.concatenate([[numbers[-1]], numbers[:-1]])  # the batch ends, as it begins, after an end token
        return pair_keys(context, numbers), np.ones(len(numbers), "<u8")

    def keep_pairs(table: pa.Table) -> pa.Table:
        shard, keys, counts = gathered(table)
        write_file(f"{folder}/pairs-{shard:05d}", [keys.tobytes()])
        write_file(f"{folder}/pair-counts-{shard:05d}", [counts.astype("<u8" if counts.max() >> WORD_BITS else "<u4").tobytes()])
        return pa.table({"shard": [shard], "pairs": [len(keys)], "met": [met_times(counts)]})

    kept = tally(texts, count_pairs, lambda key: (key >> WORD_BITS).astype("i8") % (1 << bits)).groupBy("shard").applyInArrow(
        keep_pairs, "shard long, pairs long, met array<long>").collect()
    off = discounts(np.sum([r.met for r in kept], axis=0))
    model = replace(model, pair_kinds=sum(r.pairs for r in kept), pair_discounts=off)

    def preceding(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Writes what each context has in total, and counts the contexts of each word."""
        words = []
        for shard in batch.column(0).to_pylist():
            keys = map_array(f"{folder}/pairs-{shard:05d}", "<u8")
            counts = as_counts(map_array(f"{folder}/pair-counts-{shard:05d}", "u1"), len(keys))
            context = keys >> WORD_BITS
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
            total = np.add.reduceat(counts.astype("<u8"), first)
            taken = np.add.reduceat(off[np.minimum(counts, 3)], first)
            write_file(f"{folder}/contexts-{shard:05d}", [context[first].tobytes()])
            write_file(f"{folder}/context-totals-{shard:05d}", [total.tobytes()])
            write_file(f"{folder}/context-left-over-{shard:05d}", [(taken / total).astype("<f8").tobytes()])
            words.append(keys & np.uint64(2**32 - 1))
        return added_up(words, [np.ones(len(w), "<u8") for w in words])

    def keep_preceding(table: pa.Table) -> pa.Table:
        shard, numbers, kinds = gathered(table)
        every = np.zeros(int(sizes[shard]), "<u8")
        every[numbers.astype("i8") - starts[shard]] = kinds
        write_file(f"{folder}/preceding-{shard:05d}", [every.tobytes()])
        return pa.table({"met": [[*met_times(kinds), int((kinds > 2).sum())]]})

    shards = spark.createDataFrame([(r.shard,) for r in kept], "shard long").repartition(len(kept), "shard")
    word_shard = lambda number: np.searchsorted(starts, number.astype("i8"), side="right") - 1
    met = np.sum([r.met for r in tally(shards, preceding, word_shard).groupBy("shard").applyInArrow(
        keep_preceding, "met array<long>").collect()], axis=0)
    word_off = discounts(met[:4])
    left_over = float(word_off[1] * met[0] + word_off[2] * met[1] + word_off[3] * met[4]) / model.pair_kinds
    return replace(model, word_discounts=word_off, word_left_over=left_over)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of docs.

    ``score`` is the log10 probability of the text under the model and
    ``base_score`` that of single words with 0.1 added to each count.  A null
    text is scored as an empty one, which still has its end token.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = reader(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                codes, sizes, words = texts_to_words(rows.column(1).to_pylist())
                numbers = own.word_numbers(hashes(words))
                counts = own.of_words("word-counts", numbers).astype(float)
                base = np.log10((counts + 0.1) / (model.train_tokens + 0.1 * (model.words + 1)))
                alone = own.word_probabilities(numbers)
                before = np.concatenate([[0], codes[:-1]])
                pairs, each = np.unique(before * len(words) + codes, return_inverse=True)
                context, word = np.divmod(pairs, len(words))
                chance = np.log10(own.pair_probabilities(numbers[context], numbers[word], alone[word]))
                firsts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(sizes), pa.array(np.add.reduceat((counts[codes] > 0).astype("i8"), firsts)),
                    pa.array(np.add.reduceat(base[codes], firsts)), pa.array(np.add.reduceat(chance[each], firsts)),
                ], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rate, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten is kept from training, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0


def score_corpus(docs: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out and score all of them."""
    model = train(docs.filter(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
