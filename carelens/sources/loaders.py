"""Validating loads of the raw export into clean tables.

Each loader reads a raw table with its declared schema (a type mismatch
fails before any row is read), splits structurally invalid rows into a
quarantine table with a reason, and writes the clean table.  Both writes
replace what a previous run wrote, so reruns do not append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import check_schema


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _split(raw: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    flagged = raw.withColumn("reason", reason)
    clean = flagged.filter(F.col("reason").isNull()).drop("reason")
    bad = flagged.filter(F.col("reason").isNotNull())
    return clean, bad


def encounter_problems() -> Column:
    """Why an encounter row cannot be loaded, or NULL when it can."""
    return (F.when(F.col("id").isNull(), F.lit("null id"))
            .when(F.col("start").isNull(), F.lit("null start"))
            .when(F.col("stop") < F.col("start"), F.lit("stop before start")))


def clean_encounters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) encounters: one row per valid id, values unchanged.

    NULL or unknown patient and payer, NULL stop, zero cost and odd coverage
    are kept; only rows without id or start, or ending before they start,
    are quarantined.
    """
    raw = check_schema(raw, "encounters")
    clean, bad = _split(raw, encounter_problems())
    return clean.distinct(), bad


def clean_patients(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) patients: a death before the birth is impossible."""
    raw = check_schema(raw, "patients")
    reason = F.when(F.col("id").isNull(), F.lit("null id")).when(
        F.col("deathdate") < F.col("birthdate"), F.lit("death before birth"))
    return _split(raw, reason)


def clean_payers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) payers: id and name are required; names are not merged."""
    raw = check_schema(raw, "payers")
    reason = F.when(F.col("id").isNull(), F.lit("null id")).when(
        F.col("name").isNull(), F.lit("null name"))
    return _split(raw, reason)


def clean_procedures(raw: DataFrame, encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) procedures: identical copies collapse, orphans quarantine.

    Procedures are shuffled once for each of the two tables: copies name the same
    encounter, so they already lie together after the join and collapse there.  The
    join holds a part of the encounter ids in memory, not of the wider procedures.
    """
    raw = check_schema(raw, "procedures")
    known = encounters.select(F.col("id").alias("encounter")).hint("shuffle_hash")
    clean, bad = (raw.join(known, "encounter", kind).distinct() for kind in ("left_semi", "left_anti"))
    return clean, bad.withColumn("reason", F.lit("unknown encounter"))


def load(spark: SparkSession, clean: DataFrame, bad: DataFrame, out_path: str,
         quarantine_path: str) -> DataFrame:
    """Write the quarantine and the clean table, then return the written table."""
    _write(bad, quarantine_path)
    _write(clean, out_path)
    return spark.read.parquet(out_path)


LOAD_ENCOUNTERS_SQL = """
SELECT DISTINCT ON (id) * FROM encounters
WHERE id IS NOT NULL AND start IS NOT NULL AND (stop IS NULL OR stop >= start)
"""

LOAD_PATIENTS_SQL = """
SELECT * FROM patients
WHERE id IS NOT NULL AND NOT coalesce(deathdate < birthdate, false)
"""

LOAD_PAYERS_SQL = "SELECT * FROM payers WHERE id IS NOT NULL AND name IS NOT NULL"

LOAD_PROCEDURES_SQL = """
SELECT DISTINCT * FROM procedures p
WHERE EXISTS (SELECT 1 FROM encounters e WHERE e.id = p.encounter)
"""

STREAM_LOAD_ENCOUNTERS_SQL = LOAD_ENCOUNTERS_SQL
