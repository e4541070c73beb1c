"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
of them.  To find such pairs without comparing all, a fingerprint is embedded
in a space of 32 dimensions: it is cut into segments of two bits, and each
segment is replaced by the number of its bits that are set.  One differing bit
changes these counts by one in total, so the Manhattan distance of two
embeddings is at most the bit distance.  Points within distance d agree
wholly on all but d of any groups of dimensions.  With d + 3 groups, they meet
in at least one grid cell made of three groups.  Within a cell, pairs are
filtered by Manhattan distance and then verified by their bits.

A cell can hold very many different fingerprints (variants of one text), so
its members are compared in blocks of bounded size, each pair of blocks on its
own, and a comparison returns links that connect the same fingerprints rather
than every pair.  Equal fingerprints are one point throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import smallest_reachable
from carelens.llm.storage import stored

#: Members of a grid cell that are compared at once.
BLOCK = 2048
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(max(1, len(words) - shingle_words + 1))], "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 4096):  # few bytes at a time, however long the text
        ones += np.unpackbits(hashes[at:at + 4096].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a (signed) long, one row per row of docs."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """The embedding: in each segment of two bits, as many low bits as were set.

    Counts in this unary form have as Manhattan distance the number of bits in
    which they differ."""
    low = np.uint64(0x5555555555555555)
    a, b = fp & low, (fp >> np.uint64(1)) & low
    return (a | b) | ((a & b) << np.uint64(1))


def cell_masks(max_bits: int) -> list[int]:
    """Bits of the embedding that each kind of grid cell keeps."""
    groups = max_bits + 3
    edges = [2 * round(32 * g / groups) for g in range(groups + 1)]
    group = [((1 << edges[g + 1]) - 1) ^ ((1 << edges[g]) - 1) for g in range(groups)]
    return [sum(group[g] for g in kept) for kept in combinations(range(groups), 3)]


def spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of two blocks which are connected by
    pairs (one of each block) within ``max_bits``.

    Grows clusters breadth first: every fingerprint is compared with the other
    block once, and gives a link only to those not reached before."""
    sides = (left, right)
    embedded = (segment_counts(left), segment_counts(right))
    fresh = [np.ones(len(left), bool), np.ones(len(right), bool)]
    links = []
    for start in range(len(left)):
        if not fresh[0][start]:
            continue
        fresh[0][start] = False
        queue = [(0, start)]
        while queue:
            side, i = queue.pop()
            other = 1 - side
            at = np.flatnonzero(fresh[other])
            at = at[np.bitwise_count(embedded[other][at] ^ embedded[side][i]) <= max_bits]
            at = at[np.bitwise_count(sides[other][at] ^ sides[side][i]) <= max_bits]
            fresh[other][at] = False
            for j in at.tolist():
                links.append((int(sides[side][i]), int(sides[other][j])))
                queue.append((other, j))
    return links


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``points(fp)`` just
    as all pairs within ``max_bits`` would."""
    masks = np.array(cell_masks(max_bits), "<u8")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            embedded = segment_counts(fp.view("<u8"))
            for kind, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(fp), kind, "i4")), pa.array((embedded & mask).view("<i8")), batch.column(0)],
                    ["kind", "cell", "fp"])

    members = points.select("fp").mapInArrow(cells, "kind int, cell long, fp long")
    # Stored, so that the join below can split a cell with very many members.
    crowded = stored(members.groupBy("kind", "cell").agg(F.count("*").alias("n")).filter("n > 1"), "crowded-cells")
    # A member of a cell with b blocks takes part in b comparisons.
    dealt = (
        members.join(crowded, ["kind", "cell"])
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("kind", "cell", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"), "own", "fp")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by comparison; one comparison is held at a time."""
        rest: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            key = np.stack([table[c].to_numpy().astype("i8") for c in ("kind", "cell", "i", "j")])
            starts = np.concatenate([[0], 1 + np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)), [table.num_rows]])
            fp, own = table["fp"].to_numpy().view("<u8"), table["own"].to_numpy()
            pair = np.flatnonzero(np.diff(starts) == 2)  # most cells hold two fingerprints
            a, b = fp[starts[pair]], fp[starts[pair] + 1]
            near = np.bitwise_count(segment_counts(a) ^ segment_counts(b)) <= max_bits
            near &= np.bitwise_count(a ^ b) <= max_bits
            found = [np.stack([a[near], b[near]], 1)]
            for k in np.flatnonzero(np.diff(starts) > 2):
                members, owner = fp[starts[k]:starts[k + 1]], own[starts[k]:starts[k + 1]]
                i, j = key[2, starts[k]], key[3, starts[k]]
                got = spanning_links(members[owner == i], members[owner == j], max_bits)
                if got:
                    found.append(np.array([x for x in got if x[0] != x[1]], "<u8").reshape(-1, 2))
            both = np.concatenate(found).view("<i8")
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            last = table.slice(table.num_rows - 1).to_pylist()[0]
            open_from = table.num_rows
            same = np.ones(table.num_rows, bool)
            for c in ("kind", "cell", "i", "j"):
                same &= table[c].to_numpy() == last[c]
            open_from -= int(same.sum())
            if open_from:
                yield links(table.slice(0, open_from))
            rest = table.slice(open_from)
        if rest is not None:
            yield links(rest)

    keys = ["kind", "cell", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links lead to, the document's own
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Null doc_ids keep their rows but never name a component unless
    it has no other id.  Repeated rows stay repeated.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = stored(near_links(points, max_bits), "near-links")
    component = smallest_reachable(links)
    # Fingerprints without a link are components of their own.
    named = points.join(component, points.fp == component.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join can split a fingerprint that very many documents share.
    labels = stored(named.join(smallest, "root").select("fp", "component_id"), "components")
    return marked.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
