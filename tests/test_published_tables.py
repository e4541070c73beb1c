"""Tables that other jobs and people read: catalog tables and master patients."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans.master import merge_duplicate_patients
from carelens.plans.publishing import hospital_analyses
from carelens.session import table_location
from carelens.sources.tables import read_table
from tests.conftest import rows_of, same_rows


def test_every_analysis_reads_the_catalog_tables(spark, sf0001):
    jobs.publish_catalog_tables(spark, sf0001, schema="ward_7")
    t = {name: read_table(spark, sf0001, name) for name in ("encounters", "patients", "payers", "procedures")}
    for name in hospital_analyses(**t):
        from_files, from_catalog = (rows_of(getattr(jobs, name)(spark, place)) for place in (sf0001, "catalog:ward_7"))
        assert same_rows(from_files, from_catalog), name
    for name, table in t.items():
        assert spark.table(f"ward_7.{name}").schema == table.schema


def test_publishing_again_replaces_the_tables(spark, sf001, sf0001):
    rows = [{r.table_name: r.row_count for r in jobs.publish_catalog_tables(spark, folder).collect()} for folder in (sf001, sf0001, sf0001)]
    assert rows[0] != rows[1] == rows[2] and rows[2]["encounters"] == read_table(spark, "catalog:hospital", "encounters").count()


def test_merged_tables_keep_every_row_and_person(spark, sf001, scratch):
    patients, encounters = read_table(spark, sf001, "patients"), read_table(spark, sf001, "encounters")
    # Second records made up for the test: other ids, no first zip, and some of the encounters.
    again = F.crc32("id") % 4 == 0
    second = patients.filter(again & F.col("birthdate").isNotNull()).withColumn("id", F.concat(F.lit("x"), "id")).withColumn("zip", F.lit(None).cast("string"))
    patients = patients.unionByName(second)
    encounters = encounters.withColumn("patient", F.when((F.crc32("patient") % 4 == 0) & (F.crc32("id") % 2 == 0), F.concat(F.lit("x"), "patient")).otherwise(F.col("patient")))
    for _ in range(2):  # the second run replaces the first one's tables
        summary = {r.master_id: r for r in merge_duplicate_patients(spark, scratch, patients, encounters).collect()}
    masters = dict(spark.read.parquet(f"{scratch}/patient_masters").collect())
    people = {r.id: r for r in spark.read.parquet(f"{scratch}/patients").collect()}
    before = {r.id: r for r in patients.collect()}
    assert masters.keys() == before.keys() and people.keys() == set(masters.values()) == summary.keys()
    assert sum(r.records for r in summary.values()) == len(before) and any(r.records > 1 and r.encounters > 1 for r in summary.values())
    records = defaultdict(list)
    for i, master in masters.items():
        records[master].append(before[i])
    for master, person in people.items():
        assert (person.deathdate is not None) == summary[master].deceased == any(r.deathdate for r in records[master])
        assert (person.first, person.last, person.zip) in {(r.first, r.last, r.zip) for r in records[master]}
        assert (person.zip is None) == all(r.zip is None for r in records[master])
    moved = sorted((r.id, r.patient or "") for r in spark.read.parquet(f"{scratch}/encounters").collect())
    assert moved == sorted((r.id, masters.get(r.patient, r.patient) or "") for r in encounters.collect())
    known = {r.id for r in encounters.collect() if r.patient in before}
    assert sum(r.encounters for r in summary.values()) == len(known)
