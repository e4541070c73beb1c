"""Master patients: one record per person, with all of that person's encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.plans.operations import patient_identity_clusters
from carelens.sources.schemas import ENCOUNTER_COLUMNS


def master_patients(patients: DataFrame, masters: DataFrame) -> DataFrame:
    """One record per ``master_id``, in the columns of the patients table.

    It is the cluster's record with the most values (ties: the greatest id), under
    the master's id.  A date of death that another record has isn't lost.
    """
    columns = patients.columns
    filled = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    best = patients.join(masters.hint("merge"), "id").groupBy("master_id").agg(
        F.max_by(F.struct(*columns), F.struct(filled, F.col("id"))).alias("best"), F.min("deathdate").alias("death"))
    fields = {"id": F.col("master_id"), "deathdate": F.coalesce("best.deathdate", "death")}
    return best.select(*[fields.get(c, F.col(f"best.{c}")).alias(c) for c in columns])


def moved_encounters(encounters: DataFrame, masters: DataFrame) -> DataFrame:
    """The encounters, each under its patient's master; unknown patients stay.

    Only records that aren't masters themselves are joined.  They are few, so the
    encounters needn't be shuffled for it.
    """
    merged = masters.filter("id != master_id").select(F.col("id").alias("patient"), "master_id")
    return encounters.join(merged, "patient", "left").withColumn("patient", F.coalesce("master_id", "patient")).select(*ENCOUNTER_COLUMNS)


def merge_duplicate_patients(spark: SparkSession, root: str, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Write ``patient_masters`` (id to master_id), ``patients`` and ``encounters`` below
    ``root`` in place of those of the run before, and sum up each master patient.

    Patients, masters and their visits all grow with the hospital, so their joins are
    told to merge; a broadcast would gather them in the driver.
    """
    def write(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(table.schema).parquet(f"{root}/{name}")

    clusters = patient_identity_clusters(spark, patients)
    masters = write(clusters.select("id", F.col("cluster_id").alias("master_id")), "patient_masters")
    write(master_patients(patients, masters), "patients")
    moved = write(moved_encounters(encounters, masters), "encounters")

    people = patients.join(masters.hint("merge"), "id").groupBy("master_id").agg(
        F.count("*").alias("records"), F.max("birthdate").alias("birthdate"), F.max(F.col("deathdate").isNotNull()).alias("deceased"))
    visits = moved.select("id", "patient", "start", "total_claim_cost").distinct().groupBy(F.col("patient").alias("master_id")).agg(
        F.count("*").alias("encounters"), F.min("start").alias("first_start"), F.max("start").alias("last_start"), F.sum("total_claim_cost").alias("cost"))
    return people.join(visits.hint("merge"), "master_id", "left").select(
        "master_id", "records", "birthdate", "deceased", F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"),
        "first_start", "last_start", F.coalesce("cost", F.lit(0)).cast("decimal(28,2)").alias("total_cost"))


MERGE_DUPLICATE_PATIENTS_SQL = """
WITH RECURSIVE p AS (SELECT *, lower(regexp_replace(first, '[^a-zA-Z]', '', 'g')) AS f, lower(regexp_replace(last, '[^a-zA-Z]', '', 'g')) AS l FROM patients),
blocks AS (SELECT id, [CAST(birthdate AS VARCHAR), 'name', f, l] AS block FROM p WHERE birthdate IS NOT NULL AND f <> '' AND l <> ''
           UNION ALL SELECT id, [CAST(birthdate AS VARCHAR), 'zip', zip, l] FROM p WHERE birthdate IS NOT NULL AND zip IS NOT NULL AND l <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM blocks a JOIN blocks b ON a.block = b.block),
reached AS (SELECT id AS a, id AS b FROM patients UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
m AS (SELECT a AS id, min(b) AS master_id FROM reached GROUP BY 1),
people AS (SELECT master_id, count(*) AS records, max(birthdate) AS birthdate, bool_or(deathdate IS NOT NULL) AS deceased
           FROM patients JOIN m ON m.id = patients.id GROUP BY 1),
visits AS (SELECT master_id, count(*) AS n, min(start) AS first_start, max(start) AS last_start, sum(total_claim_cost) AS cost
           FROM (SELECT DISTINCT ON (id) * FROM encounters) e JOIN m ON m.id = e.patient GROUP BY 1)
SELECT people.*, coalesce(n, 0) AS encounters, first_start, last_start, CAST(coalesce(cost, 0) AS DECIMAL(28, 2)) AS total_cost
FROM people LEFT JOIN visits ON visits.master_id = people.master_id
"""
