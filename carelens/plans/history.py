"""Keeping encounters current from the change feed, with history and roll-ups."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import start_year
from carelens.functions.numeric import money
from carelens.operators.changes import (
    EncounterStore,
    apply_changes,
    encounter_versions,
    latest_changes,
    resolve,
)
from carelens.sources.schemas import ENCOUNTER_COLUMNS, IMAGE_COLUMNS
from carelens.sources.storage import path_exists

_MERGED_CTE = """
base AS (SELECT DISTINCT ON (id) * FROM encounters),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
                                        change_id DESC) AS rn FROM encounter_changes),
w AS (SELECT * FROM ranked WHERE rn = 1),
cur AS (SELECT id, start, stop, patient, payer, encounterclass, code, description,
               total_claim_cost, payer_coverage, reasoncode, reasondescription
        FROM base WHERE id NOT IN (SELECT id FROM w)
        UNION ALL
        SELECT id, start, stop, patient, payer, encounterclass, code, description,
               total_claim_cost, payer_coverage, reasoncode, reasondescription
        FROM w WHERE op <> 'delete')
"""

MERGE_ENCOUNTER_CHANGES_SQL = f"WITH {_MERGED_CTE} SELECT * FROM cur"


def merge_encounter_changes(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Current encounters after applying the feed (pure, nothing written)."""
    return apply_changes(encounters, changes)


def merge_into_store(spark: SparkSession, store_path: str, encounters: DataFrame,
                     changes: DataFrame) -> DataFrame:
    """Merge the feed into the stored encounters table in place and return it.

    The first run writes the export as the starting table.  Later runs, or
    reruns of the same feed, only apply changes newer than what is stored.
    """
    store = EncounterStore(spark, store_path)
    if not store.exists():
        store.initialise(encounters)
    store.merge(changes)
    return store.current()


ENCOUNTER_VERSIONS_SQL = """
WITH base AS (SELECT DISTINCT ON (id) * FROM encounters),
ch AS (SELECT DISTINCT ON (change_id) * FROM encounter_changes),
ev AS (SELECT id, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
              'export' AS op, start, stop, patient, payer, encounterclass, description,
              total_claim_cost, payer_coverage FROM base
       UNION ALL
       SELECT id, changed_at, change_id, op, start, stop, patient, payer, encounterclass,
              description, total_claim_cost, payer_coverage FROM ch),
nx AS (SELECT *, lead(changed_at) OVER o AS valid_to, lead(op) OVER o AS next_op FROM ev
       WINDOW o AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)),
op AS (SELECT * FROM nx WHERE op <> 'delete')
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST,
                                   change_id NULLS FIRST) AS BIGINT) AS version,
       changed_at AS valid_from, valid_to, coalesce(next_op = 'delete', false) AS deleted,
       start, stop, patient, payer, encounterclass, description, total_claim_cost,
       payer_coverage
FROM op
"""


def version_history(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every encounter with its validity interval."""
    return encounter_versions(encounters, changes)


def write_version_history(spark: SparkSession, path: str, encounters: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Write the history table (replacing a previous run) and return it."""
    version_history(encounters, changes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INCREMENTAL_REVENUE_REFRESH_SQL = f"""
WITH {_MERGED_CTE}
SELECT year(start) AS year, encounterclass, CAST(count(*) AS BIGINT) AS num_encounter,
       CAST(sum(total_claim_cost) AS DOUBLE) AS cost, CAST(sum(payer_coverage) AS DOUBLE) AS coverage
FROM cur GROUP BY 1, 2
"""


_SUM = "decimal(28,2)"


def _rollup(rows: DataFrame, sign: int = 1) -> DataFrame:
    s = F.lit(sign)
    return rows.groupBy(start_year("start").alias("year"), "encounterclass").agg(
        F.sum(s).cast("bigint").alias("num_encounter"),
        F.sum(F.col("total_claim_cost") * s).cast(_SUM).alias("cost_sum"),
        F.sum(F.col("payer_coverage") * s).cast(_SUM).alias("coverage_sum"),
        F.sum(F.when(F.col("payer_coverage").isNotNull(), s).otherwise(0))
        .cast("bigint").alias("coverage_rows"),
    )


class RevenueRollup:
    """Yearly revenue by class, maintained incrementally from change batches.

    Layout under ``path``: ``store`` (the encounters, see
    :class:`EncounterStore`), ``sums`` (per year and class when the roll-up
    began) and ``effects/<batch>`` (what each batch added to or took from the
    groups it affects).  The table is the sum of these.

    A batch's effects are written before its changes, and count only once the
    store has the changes.  So a run that stops anywhere in between neither
    loses nor double-counts a change.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.store = EncounterStore(spark, f"{self.path}/store")

    def initialised(self) -> bool:
        return path_exists(self.spark, f"{self.path}/sums/_SUCCESS")

    def initialise(self, encounters: DataFrame) -> None:
        self.store.initialise(encounters)
        _rollup(self.store.current()).write.mode("overwrite").parquet(f"{self.path}/sums")

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch; changes applied before have no effect."""
        name = uuid.uuid4().hex
        fresh = self.store.fresh(changes)
        versioned = self.store.stored(fresh)
        before = versioned.filter(~F.col("_deleted")).select(*ENCOUNTER_COLUMNS)
        after = resolve(versioned, fresh).filter(~F.col("_deleted")).select(*ENCOUNTER_COLUMNS)
        self._sum(_rollup(before, -1).unionByName(_rollup(after))).write.parquet(f"{self.path}/effects/{name}")
        self.store.merge(changes, name)

    @staticmethod
    def _sum(groups: DataFrame) -> DataFrame:
        return groups.groupBy("year", "encounterclass").agg(
            F.sum("num_encounter").cast("bigint").alias("num_encounter"),
            F.sum("cost_sum").cast(_SUM).alias("cost_sum"),
            F.sum("coverage_sum").cast(_SUM).alias("coverage_sum"),
            F.sum("coverage_rows").cast("bigint").alias("coverage_rows"))

    def table(self) -> DataFrame:
        """The maintained report: counts and rounded sums per year and class."""
        effects = [f"{self.path}/effects/{name}" for name in self.store.batches()]
        groups = self._sum(self.spark.read.parquet(f"{self.path}/sums", *effects))
        return groups.filter(F.col("num_encounter") > 0).select(
            F.col("year").cast("bigint"), "encounterclass", "num_encounter",
            money("cost_sum").alias("cost"),
            F.when(F.col("coverage_rows") > 0, money("coverage_sum")).alias("coverage"),
        )


STREAM_ENCOUNTER_CHANGES_SQL = MERGE_ENCOUNTER_CHANGES_SQL


def encounter_change_audit(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Every encounter that the change feed added, removed or altered.

    ``changed_columns`` names the columns whose values differ, text compared
    exactly and NULL equal to NULL.  Encounters that end as they began are
    left out, however often they changed.  Only ids in the feed can differ, so
    all other encounters are dropped as they are read.
    """
    winners = latest_changes(changes)
    touched = encounters.select(*ENCOUNTER_COLUMNS).join(changes.select("id"), "id", "left_semi").distinct()
    both = winners.alias("w").join(touched.withColumn("stored", F.lit(True)).alias("b"), "id", "left")
    before, after = F.coalesce("b.stored", F.lit(False)), F.col("w.op") != "delete"
    differing = F.filter(F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}")), F.lit(c)) for c in IMAGE_COLUMNS]), lambda c: c.isNotNull())
    outcome = F.when(~before & after, "added").when(before & ~after, "removed").when(before & after & (F.size(differing) > 0), "changed")
    amounts = [F.when(there, F.col(f"{side}.{column}")).alias(f"{name}_{when}")
               for name, column in (("cost", "total_claim_cost"), ("coverage", "payer_coverage"))
               for when, side, there in (("before", "b", before), ("after", "w", after))]
    return both.select(
        "id", outcome.alias("outcome"), F.when(before & after, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *amounts).filter(F.col("outcome").isNotNull())


_DIFFERING = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in IMAGE_COLUMNS)

ENCOUNTER_CHANGE_AUDIT_SQL = f"""
WITH {_MERGED_CTE},
j AS (SELECT coalesce(b.id, c.id) AS id,
             CASE WHEN b.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
             CASE WHEN b.id IS NULL OR c.id IS NULL THEN [] ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS changed_columns,
             b.total_claim_cost AS cost_before, c.total_claim_cost AS cost_after,
             b.payer_coverage AS coverage_before, c.payer_coverage AS coverage_after
      FROM base b FULL JOIN cur c ON b.id = c.id)
SELECT * FROM j WHERE outcome <> 'changed' OR len(changed_columns) > 0
"""


def revenue_as_known(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue per start year as it was known at the end of every month with changes.

    The first row of a year shows the export alone, ``cost_change`` what the month's
    changes did to it since.  Each version of an encounter adds its amounts in
    the month that it becomes valid and takes them back in the month that it ends, so
    a year's revenue is a running sum over months.  Only encounters in the feed have
    such versions; all others are summed once.
    """
    month_end = lambda time: F.last_day(F.col(time).cast("date"))
    # One value per calendar month, at most.
    ends = sorted(r.as_of for r in changes.select(month_end("changed_at").alias("as_of")).distinct().collect())
    first = ends[0].replace(day=1) - dt.timedelta(days=1) if ends else None

    def moves(rows: DataFrame, as_of, sign: int) -> DataFrame:
        amounts = [F.coalesce(F.sum(F.col(c) * sign), F.lit(0)).cast(_SUM).alias(name) for c, name in (("total_claim_cost", "cost"), ("payer_coverage", "coverage"))]
        return rows.groupBy(as_of.alias("as_of"), start_year("start").alias("year")).agg(F.sum(F.lit(sign)).cast("bigint").alias("encounters"), *amounts)

    export = encounters.select("id", "start", "total_claim_cost", "payer_coverage").distinct()
    touched = encounters.join(changes.select("id"), "id", "left_semi")
    versions = encounter_versions(touched, changes)
    known = moves(export, F.lit(first).cast("date"), 1) \
        .unionByName(moves(versions.filter("valid_from is not null"), month_end("valid_from"), 1)) \
        .unionByName(moves(versions.filter("valid_to is not null"), month_end("valid_to"), -1)).filter("as_of is not null")
    # A year without changes in a month is known as before.
    still = known.select("year").distinct().select(
        F.explode(F.array(*map(F.lit, [first, *ends])).cast("array<date>")).alias("as_of"), "year", F.lit(0).cast("bigint").alias("encounters"),
        *[F.lit(0).cast(_SUM).alias(c) for c in ("cost", "coverage")])
    amounts = ["encounters", "cost", "coverage"]
    by_month = known.unionByName(still).groupBy("as_of", "year").agg(*[F.sum(c).alias(c) for c in amounts])
    so_far = Window.partitionBy("year").orderBy("as_of")
    running = by_month.select("as_of", "year", *[F.sum(c).over(so_far).alias(c) for c in amounts])
    return running.withColumn("cost_change", F.col("cost") - F.lag("cost").over(so_far)).filter("encounters > 0").select(
        "as_of", "year", "encounters", *[F.col(c).cast(_SUM).alias(c) for c in ("cost", "coverage", "cost_change")])


REVENUE_AS_KNOWN_SQL = """
WITH m AS (SELECT DISTINCT last_day(CAST(changed_at AS DATE)) AS as_of FROM encounter_changes),
a AS (SELECT as_of FROM m UNION SELECT last_day(min(as_of) - INTERVAL 1 MONTH) FROM m HAVING count(*) > 0),
base AS (SELECT DISTINCT ON (id) * FROM encounters),
w AS (SELECT as_of, c.*, row_number() OVER (PARTITION BY as_of, id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM a JOIN encounter_changes c ON c.changed_at < a.as_of + INTERVAL 1 DAY),
known AS (SELECT as_of, start, total_claim_cost, payer_coverage FROM w WHERE rn = 1 AND op <> 'delete'
          UNION ALL
          SELECT as_of, start, total_claim_cost, payer_coverage FROM a CROSS JOIN base
          WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.as_of = a.as_of AND w.id = base.id)),
r AS (SELECT as_of, year(start) AS year, count(*) AS encounters, CAST(sum(total_claim_cost) AS DECIMAL(28, 2)) AS cost,
             CAST(coalesce(sum(payer_coverage), 0) AS DECIMAL(28, 2)) AS coverage FROM known GROUP BY 1, 2),
b AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS before FROM a)
SELECT r.*, CASE WHEN b.before IS NOT NULL THEN r.cost - coalesce(o.cost, 0) END AS cost_change
FROM r JOIN b ON b.as_of = r.as_of LEFT JOIN r o ON o.as_of = b.before AND o.year IS NOT DISTINCT FROM r.year
"""
