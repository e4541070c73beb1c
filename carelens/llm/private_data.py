"""Find personal data in texts: known formats, and identifiers that stand where such data stands.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own.  Other identifiers (customer or passport numbers, phone numbers as
locals write them) look like any number, but people introduce them with the same
words.  So what the formats find serves as seeds for a bootstrapped search:

* the last word and the last two words before a seed are lexical patterns;
* a pattern is as trustworthy as the share of its occurrences in the whole corpus
  that trusted values follow, if enough different values do;
* a number-like value that trustworthy patterns introduce becomes trusted itself, and
  its other occurrences support further patterns, until nothing new is found.

Every text is read twice: once for its values and the patterns before them, and
once to count how often each promising pattern occurs at all.  The second pass
looks words up in a bitmap of fixed size, whatever the number of patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL = "contextual"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with digits that follow each other, from the first digit on.
NUMBERED = re.compile(r"[0-9][^\s\0]*(?:\x20[^\s\0]*[0-9][^\s\0]*)*")
OPENING = "\"'(<["
#: Digits and characters that a value without a format of its own has.
LEAST_DIGITS, MOST_CHARACTERS = 5, 40
#: Characters before a value in which its two words are looked for.
WINDOW = 200
#: Bits of the map of promising patterns.
BITS = 1 << 24


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def formatted_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all values with a format of their own, in this order."""
    found = [(0, start, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def numbered_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Number-like values beside those already taken."""
    parts, at = [], 0
    for _, start, end in sorted(taken, key=lambda s: s[1:]):
        if end > at:
            parts += text[at:max(at, start)], "\0" * (end - max(at, start))
            at = end
    text = "".join(parts) + text[at:]
    found = []
    for m in NUMBERED.finditer(text):
        start, end = m.span()
        while start and (text[start - 1].isalnum() or text[start - 1] in "(+-./_"):
            start -= 1
        while not (text[start].isalnum() or text[start] in "(+"):
            start += 1
        while not text[end - 1].isalnum():
            end -= 1
        if end - start <= MOST_CHARACTERS and len(_digits(text[start:end])) >= LEAST_DIGITS:
            found.append((start, end))
    return found


def patterns_before(text: str, start: int) -> list[int]:
    """The patterns that introduce a value: the word before it, and the two words.

    A pattern is the pair of its words' CRC-32, the first one 0 for a single word."""
    before = text[max(0, start - WINDOW):start].rstrip(OPENING)
    if not before or not before[-1].isspace():
        return []
    words = before.encode().lower().split()[start > WINDOW:]  # the window may cut its first word
    hashes = list(map(crc32, words[-2:]))
    return hashes[-1:] + ([_signed(hashes[0] << 32 | hashes[1])] if len(hashes) == 2 else [])


def _signed(number: int) -> int:
    return number - (1 << 64 if number >> 63 else 0)


def find_values(docs: DataFrame) -> DataFrame:
    """Per row of docs: row, doc_id, ``spans`` with a format, and all ``values``, each
    with its place, a hash, whether it has a format, and its patterns.

    Offsets are code points, the end exclusive.  A null text has none."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    value = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("formatted", pa.bool_()), ("patterns", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = [], []
            for scalar in batch.column(1):
                text = scalar.as_py() or ""
                known = formatted_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in known])
                places = [(start, end, True) for _, start, end in known] + [(*s, False) for s in numbered_spans(text, known)]
                values.append([{"start": start, "end": end, "value": text[start:end].lower(), "formatted": formatted,
                                "patterns": patterns_before(text, start)} for start, end, formatted in places])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span)), pa.array(values, pa.list_(value))], ["doc_id", "spans", "values"])

    return docs.select("doc_id", "text").mapInArrow(find, (
        f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<kind:int,start:long,end:long>>, "
        "values array<struct<start:long,end:long,value:string,formatted:boolean,patterns:array<long>>>"))


def count_patterns(docs: DataFrame, promising: DataFrame) -> DataFrame:
    """pattern and ``everywhere``, how often its words follow each other in all texts."""
    place = F.pmod("pattern", F.lit(BITS))
    bitmap = np.zeros(BITS // 64, "i8")
    # As many rows as the map has words, at most.
    for word, bits in promising.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(pattern, 64) as int))"))).collect():
        bitmap[word] = bits
    bitmap = bitmap.view("u1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.empty(0, "u8")]
            for text in batch.column(0):
                words = (text.as_py() or "").encode().lower().split()
                last = np.fromiter(map(crc32, words), "u8", len(words))
                for patterns in (last, last[:-1] << np.uint64(32) | last[1:]):
                    at = patterns & np.uint64(BITS - 1)
                    hits.append(patterns[bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype("u1") & 1 == 1])
            found, n = np.unique(np.concatenate(hits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(n)], ["pattern", "n"])

    counted = docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("everywhere"))
    return counted.join(promising, "pattern", "left_semi")


def trusted_values(docs: DataFrame, values: DataFrame, min_values: int, min_share: float, min_trust: float) -> DataFrame:
    """Values without a format that trustworthy patterns introduce.

    ``values`` has value, formatted and patterns, one row per occurrence."""
    links = stored(values.select("value", "formatted", F.explode("patterns").alias("pattern")).groupBy("pattern", "value").agg(
        F.count("*").alias("n"), F.max("formatted").alias("seed")), "pattern-values")
    promising = stored(links.groupBy("pattern").agg(F.count("*").alias("values")).filter(F.col("values") >= min_values).select("pattern"), "patterns")
    totals = stored(count_patterns(docs, promising), "pattern-counts")
    links = stored(links.join(totals, "pattern"), "promising-values")
    trusted = stored(links.filter("seed").select("value").distinct(), "trusted-values")
    known = 0
    while True:
        # How far a pattern's occurrences introduce trusted values.
        shares = links.join(trusted, "value", "left_semi").groupBy("pattern", "everywhere").agg(F.count("*").alias("values"), F.sum("n").alias("n")) \
            .filter(F.col("values") >= min_values).select("pattern", F.least(F.col("n") / F.col("everywhere"), F.lit(0.999)).alias("share")) \
            .filter(F.col("share") >= min_share)
        # Several patterns support a value like independent witnesses.
        found = links.join(stored(shares, "pattern-shares"), "pattern").groupBy("value").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("trust")).filter(F.col("trust") >= min_trust).select("value")
        found = stored(found.union(links.filter("seed").select("value")).distinct(), "trusted-values")
        now = found.count()
        if now <= known:
            break
        trusted, known = found, now
    return trusted.join(links.filter("seed"), "value", "left_anti")


def private_spans(docs: DataFrame, min_values: int = 3, min_share: float = 0.5, min_trust: float = 0.6) -> DataFrame:
    """Personal data in each row of ``docs``: row counts per format, and all spans.

    Returned are doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans with
    a format, as ``kind:start:end`` joined by commas), ``spans`` (these and the
    contextual ones, likewise) and n_contextual.

    A pattern counts if at least ``min_values`` different trusted values follow it,
    in at least ``min_share`` of its occurrences; a value becomes trusted from ``min_trust`` on.
    Null and empty texts have no spans.  Repeated rows are searched alike.
    """
    rows = stored(find_values(docs).withColumn("row", F.monotonically_increasing_id()), "private-values")
    each = rows.select("row", F.explode("values").alias("v")).select("row", "v.*")
    trusted = stored(trusted_values(docs, each, min_values, min_share, min_trust), "contextual-values")
    added = each.filter("not formatted").join(trusted, "value", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("added"))
    whole = rows.select("row", "doc_id", "spans").join(added, "row", "left").withColumn("added", F.coalesce("added", F.array()))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    names = F.array(*map(F.lit, KINDS))
    base = F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    more = F.transform("added", lambda s: F.concat_ws(":", F.lit(CONTEXTUAL), s["start"], s["end"]))
    return whole.select(
        "doc_id", *map(count, KINDS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, more), ",").alias("spans"), F.size("added").cast("long").alias("n_contextual"))
