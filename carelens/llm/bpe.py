"""Byte-level BPE encoding and decoding from a vocabulary file.

A text is cut into pieces (a word with the space before it, a run of digits or
signs, white space).  The symbols of a piece form a doubly linked list, and a
priority queue holds the rank of every pair of neighbours.  The lowest rank is
merged first; queue entries whose symbols have changed meanwhile are skipped.
Decoding concatenates the vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and what follows it: pieces never reach across the end of a run.
RUN = regex.compile(r"\s*\S+|\s+")
#: Distinct runs whose ids a worker remembers, and the longest that it does.
REMEMBERED_RUNS, REMEMBERED_LENGTH = 800_000, 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary: itself
    where Latin-1 prints it, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes texts by the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        vocabulary: dict[str, int] = data["model"]["vocab"]
        self.byte_ids = [vocabulary[letter] for letter in letters]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((vocabulary[left], vocabulary[right]), (rank, vocabulary[left + right]))
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}
        self.strings |= {i: token.encode() for token, i in self.specials.items()}
        self.special = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.specials, key=len, reverse=True)) + ")") if self.specials else None
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        symbols = [self.byte_ids[b] for b in piece]
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # a neighbour was merged since this entry was made
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heapq.heappush(queue, (found[0], i, merged, symbols[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heapq.heappush(queue, (found[0], h, symbols[h], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def _run(self, run: str) -> bytes:
        pieces = PIECE.findall(run)
        if len(pieces) == 1:
            ids = array("I", self.merge(run.encode())).tobytes()
        else:
            ids = b"".join([self.known.get(piece) or self._run(piece) for piece in pieces])
        if len(run) <= REMEMBERED_LENGTH:
            self.known[run] = ids
        return ids

    def encode(self, text: str) -> array:
        """Ids of a text; names of special tokens in it become those tokens."""
        if len(self.known) > REMEMBERED_RUNS:
            self.known = {}
        ids, known = array("I"), self.known
        for part in self.special.split(text) if self.special else [text]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                ids.frombytes(b"".join([known.get(run) or self._run(run) for run in RUN.findall(part)]))
        return ids

    def decode(self, ids: array) -> str:
        """The text of ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder(tokenizer_file: str) -> BytePairCoder:
    """The coder of this worker process, kept from task to task."""
    if tokenizer_file not in _coders:
        _coders[tokenizer_file] = BytePairCoder(tokenizer_file)
    return _coders[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; null text gives no ids.

    Rows are handled one by one, so repeated rows, null ids and further
    columns pass through; a column of docs named token_ids is replaced.
    """
    names = [c for c in docs.columns if c != "token_ids"]
    kept = docs.select(*names)
    text_at = names.index("text")
    schema = kept.withColumn("token_ids", F.array(F.lit(0))).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [encoder.encode(text or "") for text in rows.column(text_at).to_pylist()]
                values = array("I")
                offsets = array("i", [0])
                for one in ids:
                    values.extend(one)
                    offsets.append(len(values))
                tokens = pa.ListArray.from_arrays(
                    pa.Array.from_buffers(pa.int32(), len(offsets), [None, pa.py_buffer(offsets)]),
                    pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)]))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens], [*names, "token_ids"])

    return kept.mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode each text, decode it again, and return doc_id, n_tokens and the
    SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text.
    One row per row of docs; a null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = coder(tokenizer_file)
        for batch in batches:
            sizes, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = both.encode(text.as_py() or "")
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(both.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
