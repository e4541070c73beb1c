"""Applying the encounter change feed: winners, in-place merges and history.

The feed holds full row images keyed by encounter id.  For every id the
change with the greatest ``(changed_at, change_id)`` wins, whatever order
the feed arrives in and however often a change is redelivered.

``EncounterStore`` keeps the current encounters as a base table plus the
winning changes of every batch merged since.  A merge only adds files, in
proportion to its batch; reading resolves base and changes by version.  Nothing
that was written is changed or deleted, so an interrupted merge leaves the
table as it was, and repeating it is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.timeline import ScanAgg, prefix_scan, time_bucket
from carelens.sources.schemas import ENCOUNTER_COLUMNS, IMAGE_COLUMNS, SCHEMAS
from carelens.sources.storage import child_folders, path_exists


VERSION_COLUMNS = ["_changed_at", "_change_id", "_deleted"]

# Bucket of the export row in the version history: below any real time.
EXPORT_BUCKET = -(2 ** 62)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per id: greatest (changed_at, change_id).

    A max over a struct ordered (changed_at, change_id, ...) is a partial
    aggregate, so redelivered copies and repeated ids shrink before the
    shuffle.
    """
    packed = F.struct(
        F.col("changed_at").alias("changed_at"), F.col("change_id").alias("change_id"),
        F.col("op").alias("op"), *[F.col(c).alias(c) for c in IMAGE_COLUMNS])
    winners = changes.groupBy("id").agg(F.max(packed).alias("w"))
    return winners.select("id", *[F.col(f"w.{c}").alias(c) for c in
                                  ["changed_at", "change_id", "op", *IMAGE_COLUMNS]])


def apply_changes(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Current encounters after the feed: upserts and deletes keyed by id.

    Identical copies in the export count once.  An id without changes keeps
    its row; a winning delete removes the id; a winning insert or update
    gives the change's image whether or not the id existed.
    """
    base = encounters.select(*ENCOUNTER_COLUMNS).distinct()
    winners = latest_changes(changes)
    joined = base.alias("b").join(winners.alias("w"), "id", "full_outer")
    has_change = F.col("w.change_id").isNotNull()
    kept = joined.filter(~has_change | (F.col("w.op") != "delete"))
    return kept.select(
        "id",
        *[F.when(has_change, F.col(f"w.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
          for c in IMAGE_COLUMNS],
    )


def encounter_versions(encounters: DataFrame, changes: DataFrame,
                       bucket_seconds: int = 86_400) -> DataFrame:
    """Version history per id from the export row plus every change.

    The export row is version 1 (valid from NULL).  Each insert or update
    opens the next version; a delete only closes the open one.  A version is
    valid until the next change of the id, and ``deleted`` marks a version
    closed by a delete.  Two timeline scans per id give the next change and
    the running count of versions.
    """
    base = encounters.select(*ENCOUNTER_COLUMNS).distinct().select(
        "id", F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"), F.lit("export").alias("op"),
        *IMAGE_COLUMNS)
    feed = changes.select("id", "changed_at", "change_id", "op", *IMAGE_COLUMNS) \
        .distinct()
    # The export row sorts before every change; give it the lowest bucket.
    events = base.unionByName(feed).withColumn(
        "bucket", F.coalesce(time_bucket("changed_at", bucket_seconds), F.lit(EXPORT_BUCKET)))
    nxt = F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"),
                   F.col("op").alias("op"))
    with_next = prefix_scan(events, ["id"], ["changed_at", "change_id"], "bucket",
                            [ScanAgg("next", "min", nxt)], descending=True)
    opens = with_next.filter(F.col("op") != "delete")
    numbered = prefix_scan(opens, ["id"], ["changed_at", "change_id"], "bucket",
                           [ScanAgg("version", "sum", F.lit(1).cast("bigint"))],
                           include_current=True, repartition=False)
    return numbered.select(
        "id", "version",
        F.col("changed_at").alias("valid_from"),
        F.col("next.t").alias("valid_to"),
        F.coalesce(F.col("next.op") == "delete", F.lit(False)).alias("deleted"),
        "start", "stop", "patient", "payer", "encounterclass", "description",
        "total_claim_cost", "payer_coverage",
    )


def resolve(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Versioned rows after newer winning changes have replaced older rows."""
    joined = base.alias("s").join(winners.alias("w"), "id", "full_outer")
    newer = F.col("w.change_id").isNotNull() & (
        F.col("s._change_id").isNull()
        | (F.struct("w.changed_at", "w.change_id") > F.struct("s._changed_at", "s._change_id")))
    pairs = [*((c, F.col(f"w.{c}")) for c in IMAGE_COLUMNS), ("_changed_at", F.col("w.changed_at")),
             ("_change_id", F.col("w.change_id")), ("_deleted", F.col("w.op") == "delete")]
    return joined.select("id", *[F.when(newer, change).otherwise(F.col(f"s.{c}")).alias(c) for c, change in pairs])


class EncounterStore:
    """The current encounters kept at ``path``.

    ``path`` holds numbered generations, each a folder with ``base`` and
    ``changes/<batch>``.  A folder counts once its ``_SUCCESS`` file is there,
    and the newest generation with a complete base is the current one.  One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/_SUCCESS")

    def _generations(self) -> list[str]:
        return [f"{self.path}/{n}" for n in child_folders(self.spark, self.path) if n.startswith("generation-")]

    def _current(self) -> str | None:
        return next((g for g in reversed(self._generations()) if self._complete(f"{g}/base")), None)

    def exists(self) -> bool:
        return self._current() is not None

    def _write_generation(self, rows: DataFrame) -> None:
        number = len(self._generations())
        rows.select(*ENCOUNTER_COLUMNS, *VERSION_COLUMNS).write.parquet(f"{self.path}/generation-{number:06d}/base")

    def initialise(self, encounters: DataFrame) -> None:
        """Start from an export (identical copies collapse)."""
        self._write_generation(encounters.select(*ENCOUNTER_COLUMNS).distinct().select(
            "*", F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
            F.lit(None).cast("bigint").alias("_change_id"), F.lit(False).alias("_deleted")))

    def batches(self) -> list[str]:
        """Names of all merged batches, those folded into a newer base included."""
        return [n for g in self._generations() for n in child_folders(self.spark, f"{g}/changes")
                if self._complete(f"{g}/changes/{n}")]

    def _changes(self) -> DataFrame | None:
        """The changes merged since the current base was written."""
        top = f"{self._current()}/changes"
        paths = [f"{top}/{n}" for n in child_folders(self.spark, top) if self._complete(f"{top}/{n}")]
        return self.spark.read.schema(SCHEMAS["encounter_changes"]).parquet(*paths) if paths else None

    def stored(self, ids: DataFrame | None = None) -> DataFrame:
        """The latest version of every id, deleted ones included.

        With ``ids`` (a column ``id``), only of these; all other rows are dropped
        as they are read, before anything is shuffled."""
        own = (lambda rows: rows) if ids is None else lambda rows: rows.join(ids.select("id"), "id", "left_semi")
        base = own(self.spark.read.parquet(f"{self._current()}/base"))
        changes = self._changes()
        return base if changes is None else resolve(base, latest_changes(own(changes)))

    def current(self) -> DataFrame:
        """The live encounters."""
        return self.stored().filter(~F.col("_deleted")).select(*ENCOUNTER_COLUMNS)

    def fresh(self, changes: DataFrame) -> DataFrame:
        """Winning changes of a batch that no merged change has overtaken."""
        winners, merged = latest_changes(changes), self._changes()
        if merged is None:
            return winners
        known = latest_changes(merged.join(changes.select("id"), "id", "left_semi")).select("id", F.struct("changed_at", "change_id").alias("version")).alias("k")
        return winners.alias("w").join(
            known, (F.col("w.id") == F.col("k.id")) & (F.col("k.version") >= F.struct("w.changed_at", "w.change_id")), "left_anti")

    def merge(self, changes: DataFrame, name: str | None = None) -> None:
        """Add a batch of changes; older or redelivered ones have no effect."""
        columns = SCHEMAS["encounter_changes"].fieldNames()
        self.fresh(changes).select(*columns).write.parquet(f"{self._current()}/changes/{name or uuid.uuid4().hex}")

    def fold(self) -> None:
        """Write a new base with all changes in it, which then takes over.

        Call it now and then, when many changes make reading slow."""
        self._write_generation(self.stored())

    def fold_if_due(self, batches: int) -> None:
        """Fold once so many batches were merged since the base was written."""
        changes = f"{self._current()}/changes"
        if len(child_folders(self.spark, changes)) >= batches:
            self.fold()
