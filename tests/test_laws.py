"""Relations that must hold between reports over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens import jobs
from carelens.sources.tables import read_table


def test_race_and_gender_counts_add_up_to_race_counts(spark, sf001):
    by_pair = {}
    for r in jobs.cost_by_race_and_gender(spark, sf001).collect():
        by_pair[r.race] = by_pair.get(r.race, 0) + r.patient_count
    by_race = {r.race: r.patient_count for r in jobs.cost_by_race(spark, sf001).collect()}
    assert by_pair == by_race


def test_payer_mix_adds_up_to_each_years_encounters(spark, sf001):
    mix = {}
    for r in jobs.payer_mix_by_year(spark, sf001).collect():
        mix[r.year] = mix.get(r.year, 0) + r.encounters
    yearly = read_table(spark, sf001, "encounters").groupBy(F.year("start").alias("y")) \
        .agg(F.countDistinct("id").alias("n")).collect()
    assert mix == {r.y: r.n for r in yearly}


def test_pairs_are_ordered_and_bounded_by_single_codes(spark, sf001):
    per_code = {r.code: r.n for r in read_table(spark, sf001, "procedures")
                .groupBy("code").agg(F.countDistinct("encounter").alias("n")).collect()}
    for r in jobs.procedure_pairs(spark, sf001).collect():
        assert r.code_a < r.code_b
        assert r.encounters <= min(per_code[r.code_a], per_code[r.code_b])


def test_patient_readmissions_sum_to_the_rate_totals(spark, sf001):
    rows = jobs.patient_readmissions(spark, sf001).collect()
    total = jobs.readmission_rate_30d(spark, sf001).first()
    assert sum(max(r.readmissions, 1) for r in rows) == total.total_discharged
    assert sum(r.readmissions for r in rows) == total.total_readmitted


def test_visit_numbers_run_without_gaps(spark, sf001):
    seq = jobs.visit_sequence_and_gaps(spark, sf001)
    bad = seq.groupBy("patient").agg(F.count(F.lit(1)).alias("n"),
                                     F.max("visit_number").alias("m"),
                                     F.countDistinct("visit_number").alias("d")) \
        .filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count()
    assert bad == 0


def test_class_totals_add_up_to_hospital_totals(spark, sf001):
    encounters = read_table(spark, sf001, "encounters")
    by_class = encounters.groupBy("encounterclass").agg(
        F.sum("total_claim_cost").alias("c"), F.sum("payer_coverage").alias("v"))
    summed = by_class.agg(F.sum("c").alias("c"), F.sum("v").alias("v")).first()
    totals = jobs.revenue_totals(spark, sf001).first()
    assert float(round(summed.c, 2)) == totals.cost
    assert float(round(summed.v, 2)) == totals.coverage


def test_age_bands_split_into_living_and_deceased(spark, sf001):
    rows = jobs.patients_by_age_group(spark, sf001).collect()
    assert all(r.living + r.deceased == r.patients for r in rows)
    assert sum(r.patients for r in rows) == read_table(spark, sf001, "patients").count()


def test_readmitted_never_exceeds_discharged_per_band(spark, sf001):
    for r in jobs.readmission_rate_by_age_group(spark, sf001).collect():
        assert 0 <= r.total_readmitted <= r.total_discharged
