"""Connected components of a record-block membership graph.

Records that share a block key belong together, and togetherness is
transitive.  Rather than materialising every pair of records inside a
block, each record points at its blocks and labels are propagated in
alternating steps: a block takes the smallest label of its members, a record
the smallest label of its blocks.  The record then takes over the label that
this label's own record has, which shortens long chains quickly.  Both steps are grouped minimums (partial
aggregates) and joins on the block or record key, so a block holding a large
share of all records is pre-aggregated before the shuffle and split by
adaptive skew handling in the join.  The label table is checkpointed to the
cluster's checkpoint folder every round so the plan does not grow with the
number of rounds.

All joined tables grow with the number of records, and Spark underestimates
the checkpointed ones, so the joins are told to merge: a broadcast would
gather such a table in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir


def connected_components(spark: SparkSession, vertices: DataFrame, memberships: DataFrame,
                         max_rounds: int | None = None) -> DataFrame:
    """Label every vertex id with the smallest id of its component.

    ``vertices`` has an ``id`` column; ``memberships`` has ``id`` and
    ``block``.  Rounds run until no label changes (``max_rounds`` only
    guards against a runaway loop and raises when reached).  Each round
    costs one small action, the count of changed labels.
    """
    checkpoint_dir(spark)
    edges = memberships.select("id", "block").distinct().checkpoint()
    labels = vertices.select("id").distinct().withColumn("cluster_id", F.col("id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        block_label = edges.join(labels.hint("merge"), "id").groupBy("block").agg(
            F.min("cluster_id").alias("block_label"))
        offered = edges.join(block_label.hint("merge"), "block").groupBy("id").agg(
            F.min("block_label").alias("offered"))
        nearest = labels.join(offered.hint("merge"), "id", "left").select(
            "id", "cluster_id", F.least("cluster_id", "offered").alias("nearest"))
        ahead = labels.select(F.col("id").alias("nearest"), F.col("cluster_id").alias("ahead"))
        updated = nearest.join(ahead.hint("merge"), "nearest", "left").select(
            "id",
            F.least("nearest", "ahead").alias("cluster_id"),
            (F.least("nearest", "ahead") < F.col("cluster_id")).alias("_moved"),
        ).checkpoint()
        moved = updated.filter(F.col("_moved")).count()
        labels = updated.select("id", "cluster_id")
        if moved == 0:
            return labels
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
