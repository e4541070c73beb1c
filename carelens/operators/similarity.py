"""Join texts that differ by few edits, without comparing all of them.

If one text turns into another by at most k edits (inserting, deleting or replacing
a character), deleting at most k characters from each can make them equal.  So every text
is filed under the hashes of all texts that such deletions leave of it, and only
texts with a common hash are compared.  A text of n characters has about n^k / k! of
them, which suits short texts such as names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, most: int) -> Column:
    """All different texts that deleting at most ``most`` characters leaves."""
    def without_one(texts: Column) -> Column:
        each = lambda s: F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))
        return F.array_distinct(F.flatten(F.transform(texts, each)))

    levels = [F.array(text)]
    for _ in range(most):
        levels.append(without_one(levels[-1]))
    return F.array_distinct(F.concat(*levels))


def similar_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Pairs a < b of different texts within ``max_edits`` edits, each once.

    ``texts`` has text (every one once) and n.  Returned are a, b, edits, n_a and n_b.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = texts.repartition(tasks, "text").select("text", "n", F.explode(F.transform(shortened(F.col("text"), max_edits), lambda s: F.xxhash64(s))).alias("hash"))
    a, b = (filed.select("hash", F.col("text").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    edits = F.levenshtein("a", "b", max_edits)  # -1 beyond the limit
    return a.join(b.hint("merge"), "hash").filter(F.col("a") < F.col("b")).withColumn("edits", edits.cast("bigint")).filter("edits >= 0") \
        .select("a", "b", "edits", "n_a", "n_b").distinct()
