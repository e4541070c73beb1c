"""Find credentials in texts, and tell live ones from widely copied examples.

Patterns for passwords in assignments, access keys and long hexadecimal
strings mark their matches in any case.  A further pattern finds long strings
of mixed letters and digits, which may be keys of any service.  Their hashes
are counted over the whole corpus, by distinct repositories and distinct
owners.  A string that many owners share is an example from a manual or a
public file; one that few owners have looks live and is marked too, in however
many repositories they use it.

All work is done with Spark's own functions.  Matches become rows as soon as
they are found, so a text with very many of them is no longer one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.storage import stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: A whole run of key characters with a lower-case and an upper-case letter and a digit.
MIXED = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{24})(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Za-z+/_-]*+[0-9])"
         r"[A-Za-z0-9+/_-]+")
KINDS = ("assign", "access", "hex", "mixed")
#: A string that more owners have is widely copied and not live.
LIVE_OWNERS = 3
MASK = "[REDACTED]"


def _matches(kind: str) -> Column:
    """All matches of a kind in ``text``: the characters between the end of the
    one before and its start, its length, whether it counts, and a hash."""
    pattern = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "mixed": MIXED}[kind]
    text, whole = F.coalesce(F.col("text"), F.lit("")), F.lit(pattern)
    value = F.regexp_extract_all(text, whole, F.lit(2 if kind == "assign" else 0))
    match = F.regexp_extract_all(text, whole, F.lit(0)) if kind == "assign" else value
    least = {"assign": 6, "access": 20, "hex": 24, "mixed": 24}[kind]
    parts = F.arrays_zip(F.split(text, pattern).alias("between"), match.alias("match"), value.alias("value"))
    return F.transform(F.slice(parts, 1, F.size(match)), lambda p: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(p["between"]).alias("between"), F.length(p["match"]).alias("length"),
        (F.length(p["value"]) >= least).alias("counts"), F.xxhash64(p["value"]).alias("hash")))


def find_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Spans (row, kind, start, end, hash, owners, repositories, live), and the rows of docs.

    ``row`` identifies a row in the second frame, which has row, doc_id and
    text_hash for all rows.  Offsets are code points, the end
    exclusive.  A null text has no spans; null owners count as one owner.
    """
    candidates = F.flatten(F.array(*(_matches(kind) for kind in KINDS)))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_key().alias("text_hash"),
        F.xxhash64(F.lit("owner"), owner).alias("owner"), F.xxhash64(F.lit("repository"), owner, repository).alias("repository"),
        candidates.alias("found")), "secret-candidates")
    each = rows.select("row", "owner", "repository", F.posexplode("found").alias("at", "m")).select(
        "row", "owner", "repository", "at", "m.*")
    reached = Window.partitionBy("row", "kind").orderBy("at")
    spans = each.withColumn("end", F.sum(F.col("between") + F.col("length")).over(reached)).filter("counts").select(
        "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "hash")
    # Stored, so that the join with it can split a string that very many texts hold.
    known = stored(
        each.filter("counts").groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "known-strings")
    marked = spans.join(known, "hash").withColumn("live", F.col("owners") <= LIVE_OWNERS).filter((F.col("kind") < KINDS.index("mixed")) | F.col("live"))
    return marked, rows.select("row", "doc_id", "text_hash")


def text_key() -> Column:
    """Identifies a document by its id and text."""
    return F.xxhash64("doc_id", "text")


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def span_report(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per row of docs: matches of each base kind, a digest of the base spans,
    all spans as text, and how many of them look live or are known examples."""
    spans, rows = find_spans(docs, owner, repository)
    by_row = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("spans"))
    whole = rows.join(by_row, "row", "left").withColumn("spans", F.coalesce("spans", F.array()))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("mixed"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return whole.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda s: ~s["live"])).cast("long").alias("n_examples"))


def redacted(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The same rows and columns, with every span in ``text`` masked.

    Overlapping spans are masked as one.  Repeated rows are masked alike."""
    spans, rows = find_spans(docs, owner, repository)
    one = rows.groupBy("text_hash").agg(F.min("row").alias("row"))
    by_text = stored(spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).join(one, "row").select(
        F.col("text_hash").alias("_key"), F.col("spans").alias("_spans")), "text-spans")
    whole = docs.select(text_key().alias("_text"), F.struct("*").alias("_document")).join(by_text, F.col("_text") == F.col("_key"), "left")
    text = F.col("_document.text")
    masked = F.aggregate(
        "_spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(
                done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.lit(MASK)
            )).otherwise(done["text"]).alias("text")),
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return whole.withColumn("_document", F.col("_document").withField("text", F.coalesce(masked, text))).select("_document.*")
