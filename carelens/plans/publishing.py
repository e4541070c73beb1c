"""Publishing: the wide encounter mart and the full hospital report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import is_admission, start_year, stay_hours
from carelens.operators.demographics import patient_attributes
from carelens.plans import coverage, demographics, readmission, revenue, utilization
from carelens.plans import sqltext as q


def encounter_mart(encounters: DataFrame, patients: DataFrame, payers: DataFrame,
                   procedures: DataFrame, as_of=None) -> DataFrame:
    """One wide row per distinct encounter with patient, payer, stay and procedure facts.

    No encounter is dropped: patient, payer and procedure facts come from
    left joins of relations already reduced to one row per key (patients,
    payers, and procedures summed per encounter after collapsing copies).
    """
    distinct = encounters.select(
        "id", "start", "stop", "patient", "payer", "encounterclass", "description",
        "total_claim_cost", "payer_coverage").distinct()
    people = patient_attributes(patients, as_of).select("patient", "age_group", "race", "gender")
    insurers = payers.select(F.col("id").alias("payer"), F.col("name").alias("payer_name"))
    work = procedures.distinct().groupBy(F.col("encounter").alias("id")).agg(
        F.count(F.lit(1)).alias("procedure_rows"),
        F.sum("base_cost").alias("procedure_base_cost"))
    joined = (distinct.join(people, "patient", "left")
              .join(insurers, "payer", "left")
              .join(work, "id", "left"))
    return joined.select(
        "id", start_year("start").alias("year"), "start", "patient", "age_group", "race",
        "gender", "payer_name", "encounterclass", "description",
        is_admission("description").alias("is_admission"),
        stay_hours("start", "stop").alias("stay_hours"),
        "total_claim_cost", "payer_coverage",
        F.coalesce(F.col("procedure_rows"), F.lit(0)).cast("bigint").alias("procedure_rows"),
        F.coalesce(F.col("procedure_base_cost"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)").alias("procedure_base_cost"),
    )


def write_encounter_mart(spark: SparkSession, path: str, mart: DataFrame) -> DataFrame:
    """Write the mart partitioned by start year, replacing any previous run."""
    mart.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("year").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*[c for c in mart.columns]).withColumn(
        "year", F.col("year").cast("bigint"))


ENCOUNTER_MART_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters),
pr AS (SELECT encounter, count(*) AS n, sum(base_cost) AS c
       FROM (SELECT DISTINCT * FROM procedures) GROUP BY 1)
SELECT e.id, year(e.start) AS year, e.start, e.patient,
       CASE WHEN p.id IS NOT NULL THEN {q.band(q.age('p.birthdate', 'p.deathdate'))} END AS age_group,
       p.race, p.gender, y.name AS payer_name, e.encounterclass, e.description,
       {q.is_admission('e.description')} AS is_admission, {q.hours('e.start', 'e.stop')} AS stay_hours,
       e.total_claim_cost, e.payer_coverage, CAST(coalesce(pr.n, 0) AS BIGINT) AS procedure_rows,
       CAST(coalesce(pr.c, 0) AS DECIMAL(28,2)) AS procedure_base_cost
FROM e LEFT JOIN patients p ON p.id = e.patient LEFT JOIN payers y ON y.id = e.payer
LEFT JOIN pr ON pr.encounter = e.id
"""


def hospital_analyses(encounters: DataFrame, patients: DataFrame, payers: DataFrame,
                      procedures: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The twenty-two hospital analyses over one set of inputs and one as_of."""
    e, p, y, r = encounters, patients, payers, procedures
    return {
        "patients_per_year": utilization.patients_per_year(e),
        "distinct_patients": utilization.distinct_patients(e),
        "revenue_by_encounter_class": revenue.revenue_by_encounter_class(e),
        "revenue_totals": revenue.revenue_totals(e),
        "revenue_by_description": revenue.revenue_by_description(e),
        "visit_reasons": utilization.visit_reasons(e),
        "admissions_per_year": readmission.admissions_per_year(e),
        "readmission_rate_30d": readmission.readmission_rate_30d(e),
        "readmission_rate_by_age_group": readmission.readmission_rate_by_age_group(e, p, as_of),
        "length_of_stay": utilization.length_of_stay(e),
        "avg_visit_cost": revenue.avg_visit_cost(e),
        "avg_cost_by_description": revenue.avg_cost_by_description(e),
        "coverage_counts": coverage.coverage_counts(e),
        "coverage_by_procedure": coverage.coverage_by_procedure(e, r),
        "cost_cover_percent": coverage.cost_cover_percent(e),
        "coverage_rate_by_payer": coverage.coverage_rate_by_payer(e, y),
        "covered_encounters_by_payer": coverage.covered_encounters_by_payer(e, y),
        "cost_by_patient": demographics.cost_by_patient(e, p, as_of),
        "cost_by_age_group": demographics.cost_by_age_group(e, p, as_of),
        "age_group_descriptions": demographics.age_group_descriptions(e, p, as_of),
        "cost_by_race": demographics.cost_by_race(e, p),
        "cost_by_gender": demographics.cost_by_gender(e, p),
    }


def publish_hospital_report(spark: SparkSession, root: str, encounters: DataFrame,
                            patients: DataFrame, payers: DataFrame, procedures: DataFrame,
                            as_of=None, parallel: int = 4) -> DataFrame:
    """Write every analysis to ``<root>/<analysis>`` and list the row counts.

    All analyses are planned over the same input DataFrames, whose file
    listings are fixed when they are created, so they read one snapshot;
    each write replaces the previous run's table.  Up to ``parallel``
    analyses are submitted at once from separate threads, so the cluster
    runs their (independent) jobs side by side.  The returned counts are
    read back from the written tables.
    """
    analyses = hospital_analyses(encounters, patients, payers, procedures, as_of)

    def publish(item):
        name, result = item
        path = f"{root.rstrip('/')}/{name}"
        result.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(publish, analyses.items()))
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def publish_catalog_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], schema: str = "hospital") -> DataFrame:
    """Save tables unchanged in a schema of the catalog, and count what it then holds.

    Reports read them with the folder name ``catalog:<schema>``.  Their files lie in
    ``<root>/<table>``, so they can also be replaced when the session's catalog
    has forgotten them.  A rerun replaces the tables.
    """
    quoted = f"`{schema.replace('`', '``')}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted}")
    counts = []
    for name, table in tables.items():
        full = f"{quoted}.`{name}`"
        table.write.mode("overwrite").format("parquet").option("path", f"{root}/{name}").saveAsTable(full)
        stored = spark.table(full)
        counts.append(stored.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), F.lit(len(stored.columns)).cast("bigint").alias("column_count")))
    return reduce(DataFrame.unionAll, counts)


PUBLISH_CATALOG_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM duckdb_columns() WHERE table_name = '{name}') AS column_count"
    for name in ("encounters", "patients", "payers", "procedures"))
