"""Rule violations in the raw hospital tables, counted before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENCOUNTER_RULES = [
    "extra_copy", "null_stop", "stop_before_start", "null_patient", "unknown_patient",
    "null_payer", "unknown_payer", "null_description", "null_coverage", "negative_coverage",
    "coverage_above_cost", "after_death",
]
PROCEDURE_RULES = ["extra_copy", "unknown_encounter"]


def _copies(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``_n`` = how many identical rows it stands for.

    Grouping by every column is exact; the map-side combine collapses
    copies before the shuffle, so a large group of copies costs one row
    per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def data_quality_report(encounters: DataFrame, patients: DataFrame, payers: DataFrame,
                        procedures: DataFrame) -> DataFrame:
    """Fourteen (table, rule, bad_rows) rows, every rule present even when 0.

    Identical rows break the same rules, so each table is grouped into
    distinct rows with their copy counts once; every rule is then a count
    weighted by copies, and the surplus copies are ``sum(n - 1)``.  The
    unknown-id checks use left joins to de-duplicated key sets, so no row is
    multiplied.
    """
    people = patients.select(F.col("id").alias("patient"), "deathdate",
                             F.lit(True).alias("_known_patient")).distinct()
    insurers = payers.select(F.col("id").alias("payer"),
                             F.lit(True).alias("_known_payer")).distinct()
    enc_rows = _copies(encounters)
    judged = enc_rows.join(people, "patient", "left").join(insurers, "payer", "left")
    n = F.col("_n")

    def weighted(condition):
        return F.sum(F.when(condition, n).otherwise(0)).cast("bigint")

    counts = judged.agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("extra_copy"),
        weighted(F.col("stop").isNull()).alias("null_stop"),
        weighted(F.col("stop") < F.col("start")).alias("stop_before_start"),
        weighted(F.col("patient").isNull()).alias("null_patient"),
        weighted(F.col("patient").isNotNull() & F.col("_known_patient").isNull())
        .alias("unknown_patient"),
        weighted(F.col("payer").isNull()).alias("null_payer"),
        weighted(F.col("payer").isNotNull() & F.col("_known_payer").isNull())
        .alias("unknown_payer"),
        weighted(F.col("description").isNull()).alias("null_description"),
        weighted(F.col("payer_coverage").isNull()).alias("null_coverage"),
        weighted(F.col("payer_coverage") < 0).alias("negative_coverage"),
        weighted(F.col("payer_coverage") > F.col("total_claim_cost"))
        .alias("coverage_above_cost"),
        weighted(F.col("start").cast("date") > F.col("deathdate")).alias("after_death"),
    )
    known_encounters = enc_rows.select(F.col("id").alias("encounter")).distinct() \
        .withColumn("_known", F.lit(True))
    proc_counts = _copies(procedures).join(known_encounters, "encounter", "left").agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("extra_copy"),
        weighted(F.col("_known").isNull()).alias("unknown_encounter"),
    )

    def stacked(frame: DataFrame, table: str, rules: list[str]) -> DataFrame:
        return frame.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                     F.col(r).alias("bad_rows")) for r in rules])).alias("r")).select("r.*")

    return stacked(counts, "encounters", ENCOUNTER_RULES).unionByName(
        stacked(proc_counts, "procedures", PROCEDURE_RULES))


DATA_QUALITY_REPORT_SQL = """
WITH e AS (SELECT e.*, p.id AS pid, p.deathdate, y.id AS yid FROM encounters e
           LEFT JOIN patients p ON p.id = e.patient LEFT JOIN payers y ON y.id = e.payer),
c AS (SELECT
  (SELECT count(*) FROM encounters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS extra_copy,
  count(*) FILTER (WHERE stop IS NULL) AS null_stop,
  count(*) FILTER (WHERE stop < start) AS stop_before_start,
  count(*) FILTER (WHERE patient IS NULL) AS null_patient,
  count(*) FILTER (WHERE patient IS NOT NULL AND pid IS NULL) AS unknown_patient,
  count(*) FILTER (WHERE payer IS NULL) AS null_payer,
  count(*) FILTER (WHERE payer IS NOT NULL AND yid IS NULL) AS unknown_payer,
  count(*) FILTER (WHERE description IS NULL) AS null_description,
  count(*) FILTER (WHERE payer_coverage IS NULL) AS null_coverage,
  count(*) FILTER (WHERE payer_coverage < 0) AS negative_coverage,
  count(*) FILTER (WHERE payer_coverage > total_claim_cost) AS coverage_above_cost,
  count(*) FILTER (WHERE CAST(start AS DATE) > deathdate) AS after_death
  FROM e),
pc AS (SELECT
  (SELECT count(*) FROM procedures) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)) AS extra_copy,
  (SELECT count(*) FROM procedures p WHERE NOT EXISTS
     (SELECT 1 FROM encounters x WHERE x.id = p.encounter)) AS unknown_encounter)
SELECT 'encounters' AS table_name, rule, CAST(bad_rows AS BIGINT) AS bad_rows
FROM c UNPIVOT (bad_rows FOR rule IN (extra_copy, null_stop, stop_before_start, null_patient,
  unknown_patient, null_payer, unknown_payer, null_description, null_coverage,
  negative_coverage, coverage_above_cost, after_death))
UNION ALL
SELECT 'procedures', rule, CAST(bad_rows AS BIGINT)
FROM pc UNPIVOT (bad_rows FOR rule IN (extra_copy, unknown_encounter))
"""
