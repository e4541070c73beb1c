"""Token ids in files that give any token by its position.

Ids are stored as directly addressable codes.  An id is cut into chunks of
eight bits, lowest first.  The first level holds the first chunk of every id,
each further level the next chunk of those ids that need it, in the same
order.  A bitmap beside each level marks the ids that continue, and a rank
directory counts the marks before every block of 512 ids.  Token i is found by
reading chunk i, then the chunk at the rank of i in the bitmap, and so on; no
block of ids is ever decoded for it.

Documents are range-partitioned by id, so files follow one another in
ascending document order.  A file is closed once it holds ``FILE_TOKENS``
tokens, which bounds the memory of the task that writes or reads it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.storage import open_file, scratch_folder, stored, write_file

FILE_TOKENS = 8_000_000
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 800_000
#: New words that are encoded in one call, and the sign that keeps them apart.
JOINED_WORDS, BORDER = 1000, b"|"
RANK_BLOCK = 512
SIGNS = b"!#$%&()*+,-./0123456789:;=?@[]^_{}~"
MAGIC = b"CLTOKEN1"


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and drops white space.

    Such a tokenizer treats every piece between ASCII white space on its own,
    and signs or digits after a letter apart from it.  So the ids of each word
    are worked out once, without the signs at its end, and remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {b"": b""}
        self.letters: dict[str, bool] = {}

    @staticmethod
    def _words(text: str) -> list[bytes]:
        data = text.encode()
        return (data if b"<|" in data else data.lower()).split()  # names of special tokens keep their case

    def _stays_letter(self, char: str) -> bool:
        """Whether a letter still ends in one when the tokenizer has normalised
        it.  Some end in a mark then, which joins the signs after it."""
        if char not in self.letters:
            normalizer = self.tokenizer.normalizer
            self.letters[char] = char.isalpha() and (normalizer.normalize_str(char) if normalizer else char)[-1:].isalpha()
        return self.letters[char]

    def _cut(self, word: bytes) -> tuple[bytes, bytes]:
        """A word and the signs at its end, where they are encoded apart."""
        bare = word.rstrip(SIGNS)
        if len(bare) == len(word) or not bare or b"<|" in word or not self._stays_letter(bare.decode()[-1]):
            return word, b""
        return bare, word[len(bare):]

    def _ids(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part.  One call for many costs far less than many calls, so
        they are encoded as one text, with a sign between them that none holds."""
        border = self._ids(BORDER)
        apart = [part for part in parts if BORDER not in part and b"<|" not in part]
        ids = np.frombuffer(self._ids(b" ".join(part + b" " + BORDER for part in apart)), "<u4")
        ends = np.flatnonzero(ids == np.frombuffer(border, "<u4")[0]) if len(border) == 4 else np.empty(0, "i8")
        if len(ends) != len(apart):  # the tokenizer has no id of its own for the sign
            return [self._ids(part) for part in parts]
        found = {part: ids[start:end].tobytes() for part, start, end in zip(apart, [0, *(ends[:-1] + 1)], ends)}
        return [found[part] if part in found else self._ids(part) for part in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {b"": b""}
        known = self.known
        cuts = {word: self._cut(word) for word in set().union(*split) - known.keys()}
        new = list({part for cut in cuts.values() for part in cut if part not in known})
        for at in range(0, len(new), JOINED_WORDS):
            parts = new[at:at + JOINED_WORDS]
            known.update(zip(parts, self._encode_parts(parts), strict=True))
        for word, (bare, signs) in cuts.items():
            known[word] = known[bare] + known[signs]
        return [b"".join(map(known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of every level."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype="<u8") if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u8")
        levels.append((rest.astype("u1"), bitmap, ranks))
        rest = rest[more] >> 8
        if not len(rest):
            return levels


class TokenFile:
    """Reads a token file: single tokens, or all of them with their documents."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        if self.file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.documents, self.tokens, levels = struct.unpack("<3Q", self.file.read_at(24, 8))
        sizes = struct.unpack(f"<{levels}Q", self.file.read_at(8 * levels, 32))
        at = 32 + 8 * levels
        self.doc_at, at = at, at + 17 * self.documents
        self.levels = []
        for n in sizes:
            bitmap_at = at + n
            rank_at = bitmap_at + -(-n // 8)
            self.levels.append((n, at, bitmap_at, rank_at))
            at = rank_at + 8 * (-(-n // RANK_BLOCK) + 1)

    def _array(self, dtype: str, n: int, at: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(n * np.dtype(dtype).itemsize, at), dtype)

    def token(self, position: int) -> int:
        """The id at a position, from a few bytes of each level."""
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        value = 0
        for depth, (n, chunk_at, bitmap_at, rank_at) in enumerate(self.levels):
            value |= self.file.read_at(1, chunk_at + position)[0] << (8 * depth)
            block = position // RANK_BLOCK
            first = block * RANK_BLOCK
            size = min(RANK_BLOCK, n - first)
            marks = np.unpackbits(self._array("u1", -(-size // 8), bitmap_at + first // 8), bitorder="little")
            if not marks[position - first]:
                break
            position = int(self._array("<u8", 1, rank_at + 8 * block)[0]) + int(marks[:position - first].sum())
        return value

    def all_tokens(self) -> np.ndarray:
        ids = np.zeros(self.tokens, "<u4")
        where = None
        for depth, (n, chunk_at, bitmap_at, _) in enumerate(self.levels):
            chunks = self._array("u1", n, chunk_at).astype("<u4") << (8 * depth)
            if where is None:
                ids, where = chunks, np.arange(n, dtype="<u4")
            else:
                ids[where] |= chunks
            more = np.unpackbits(self._array("u1", -(-n // 8), bitmap_at), bitorder="little", count=n)
            where = where[more.view(bool)]
        return ids

    def directory(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document ids, whether each is null, and the tokens of each."""
        n = self.documents
        return (self._array("<i8", n, self.doc_at), self._array("u1", n, self.doc_at + 8 * n).view(bool),
                self._array("<u8", n, self.doc_at + 9 * n).astype("i8"))


def write_token_file(uri: str, doc_ids: list[int | None], encoded: list[bytes]) -> None:
    ids = np.frombuffer(b"".join(encoded), "<u4")
    levels = encode_levels(ids)
    write_file(uri, [
        MAGIC, struct.pack("<3Q", len(doc_ids), len(ids), len(levels)),
        struct.pack(f"<{len(levels)}Q", *(len(chunks) for chunks, _, _ in levels)),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([i is None for i in doc_ids], "u1").tobytes(),
        np.array([len(e) // 4 for e in encoded], "<u8").tobytes(),
        *(part.tobytes() for level in levels for part in level),
    ])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into token files below ``folder``.

    Returns one row per file: uri, part and seq (their order is document
    order), start (tokens before it) and tokens.  A null text counts as empty
    and still gets its end id; null doc_ids come first; rows that share a
    doc_id stay side by side.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer_file)
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []
        size, files = 0, []

        def close() -> None:
            nonlocal doc_ids, encoded, size
            uri = f"{folder}/tokens-{part:06d}-{len(files):05d}.bin"
            write_token_file(uri, doc_ids, encoded)
            files.append((uri, part, len(files), size))
            doc_ids, encoded, size = [], [], 0

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                for doc_id, ids in zip(rows.column(0).to_pylist(), found, strict=True):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= FILE_TOKENS:
                        close()
        if doc_ids:
            close()
        if files:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*files, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["uri", "part", "seq", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "uri string, part long, seq long, tokens long"), "token-files")
    # One row per writing task goes into the only window that isn't partitioned.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("part_tokens")).select(
        "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.join(parts, "part").select(
        "uri", "part", "seq", "tokens",
        (F.col("part_start") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start, n_tokens and ids_crc32 per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["uri"])
                doc_ids, missing, sizes = file.directory()
                ids = file.all_tokens()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=missing), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("uri", "start").repartition(tasks, "uri").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_files(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write the tokens of all documents to the shared folder and describe
    every document from what the files hold.  No documents, no rows."""
    folder = scratch_folder(docs.sparkSession, "tokens")
    return read_documents(write_token_files(docs, folder, tokenizer_file, end_id))
