"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A budget larger than its source is first
spent on complete epochs, in which every document is taken once.  What is left
goes to documents in the order of their keys: a key is an exponential random
number divided by the document's quality weight, so better documents tend to
come first (Efraimidis and Spirakis).  Random numbers come from a hash of the
document, so a rerun takes the same ones.

A source can hold any share of all documents, so none is sorted as a whole.
Keys are sorted into at most ``BUCKETS`` ranges by source, whose sums show in
which range the budget ends; that range is divided again.  Only the last one,
of about ``LAST_RANGE`` documents, is gone through one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MOST_EPOCHS = 1.5, 2.0
BUCKETS, LAST_RANGE = 1000, 500

#: Words are what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: str = "text") -> Column:
    """From 1 for plain prose down to 0.1 for texts full of signs."""
    signs = F.length(text) - F.length(F.translate(F.col(text), "#*$%&|<>{}!", ""))
    return F.greatest(F.lit(0.1), 1 - 4 * F.coalesce(signs / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def place(seed: int) -> Column:
    """Where a document's key lies in order, as a number from 0 to 1.

    The key x = -ln(u) / weight is drawn from the document's id and source;
    1 - exp(-x) keeps its order."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.least(1 - F.pow(u, 1 / F.col("weight")), F.lit(1 - 2.0**-53))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """source, source_size, docs and target per source of ``sizes(source, size)``.

    Sources take turns in the weights, by code point, null last.  A target
    stops at ``most_epochs`` times its source, and the others share the rest
    by weight: all of them get the same number of words per unit of weight,
    which is found by going through the sources in the order in which they
    reach their limit.  Both windows see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))).withColumn(
        "limit", most_epochs * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("w"), F.col("source").asc_nulls_last())
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    still = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(every)
    levels = ranked.withColumn(
        "level", (budget - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))) / F.sum("w").over(still)
    ).withColumn("fits", F.col("level") <= F.col("limit") / F.col("w"))
    # The first source in that order that isn't filled up tells the level.
    level = F.min(F.when(F.col("fits"), F.struct(F.col("limit") / F.col("w"), "level"))).over(every)["level"]
    return levels.select("source", "source_size", "docs", F.least("limit", F.coalesce(level * F.col("w"), F.col("limit"))).alias("target"))


def plan(docs: DataFrame, seed: int = 0, **limits) -> DataFrame:
    """How to take each source of ``docs(doc_id, source, size, weight)``.

    One row per source: source, source_size, target, epochs, and the keys that
    an extra copy goes to: those below ``below``, and those in ``last``.
    """
    small = docs.select("source", "size", place(seed).alias("at"))
    state = targets(small, **limits).withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumns({
        "gap": F.col("target") - F.col("epochs") * F.col("source_size"), "below": F.lit(0.0), "above": F.lit(1.0), "inside": F.col("docs"),
    })
    state = stored(state, "mix-plan")
    for _ in range(2):
        buckets = F.greatest(F.lit(1), F.least(F.lit(BUCKETS), F.ceil(F.col("inside") / LAST_RANGE)))
        ranges = state.select(F.col("source").alias("s"), "gap", "below", "above", buckets.alias("buckets"))
        width = (F.col("above") - F.col("below")) / F.col("buckets")
        sums = (
            small.join(ranges, F.col("source").eqNullSafe(F.col("s")))
            .filter("at >= below and at < above")
            .withColumn("bucket", F.least(F.floor((F.col("at") - F.col("below")) / width), F.col("buckets") - 1))
            .groupBy("s", "bucket", "gap", "below", "above", "buckets").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        )
        before = F.coalesce(F.sum("words").over(
            Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ends = (
            sums.withColumn("before", before).filter("before <= gap")
            .groupBy("s").agg(F.max_by(F.struct(
                (F.col("gap") - F.col("before")).alias("gap"), (F.col("below") + F.col("bucket") * width).alias("below"),
                F.when(F.col("bucket") == F.col("buckets") - 1, F.col("above")).otherwise(F.col("below") + (F.col("bucket") + 1) * width).alias("above"),
                F.col("docs").alias("inside")), "bucket").alias("end"))
        )
        state = stored(state.select("source", "source_size", "target", "epochs").join(
            ends, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "epochs", F.coalesce("end.gap", F.lit(0.0)).alias("gap"),
            F.coalesce("end.below", F.lit(0.0)).alias("below"), F.coalesce("end.above", F.lit(0.0)).alias("above"),
            F.coalesce("end.inside", F.lit(0)).alias("inside")), "mix-plan")
    # In the last range, every document that still fits is taken.
    ranges = state.select(F.col("source").alias("s"), "gap", "below", "above")
    last = (
        small.join(ranges, F.col("source").eqNullSafe(F.col("s"))).filter("gap > 0 and at >= below and at < above")
        .groupBy("s", "gap", "at").agg(F.sum("size").alias("size"))
        .groupBy("s", "gap").agg(F.sort_array(F.collect_list(F.struct("at", "size"))).alias("keys"))
        .select("s", F.aggregate(
            "keys", F.struct(F.col("gap"), F.array().cast("array<double>").alias("taken")),
            lambda done, key: F.when(key["size"] <= done["gap"], F.struct(
                (done["gap"] - key["size"]).alias("gap"), F.concat(done["taken"], F.array(key["at"])).alias("taken"))).otherwise(done),
            lambda done: done["taken"]).alias("last"))
    )
    return stored(state.join(last, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", "below", "last"), "mix-plan")


def mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``mix`` to all rows of ``docs(doc_id, source, weight, ...)``: a
    struct of source_size, target and copies (0 to take none).

    Rows with the same id and source share their key and are taken or left
    together.  A null source is a source of its own, a null id a valid one.
    """
    own = plan.select(F.struct("*").alias("mix"))
    extra = (place(seed) < F.col("mix.below")) | F.coalesce(F.array_contains("mix.last", place(seed)), F.lit(False))
    return docs.join(own, F.col("source").eqNullSafe(F.col("mix.source"))).withColumn("mix", F.struct(
        "mix.source_size", "mix.target", (F.col("mix.epochs") + extra.cast("long")).cast("long").alias("copies")))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words) of every document."""
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), quality_weight().alias("weight")), "sizes")
    return mix(sized, plan(sized)).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as many times as
    it is taken."""
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), quality_weight().alias("weight")), "sizes")
    whole = docs.select("doc_id", "source", quality_weight().alias("weight"), F.struct("*").alias("document"))
    return mix(whole, plan(sized)).filter("mix.copies > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int")))).select("document.*")
