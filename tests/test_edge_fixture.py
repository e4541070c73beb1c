"""The twenty-two analyses on a hand-made hospital with known answers."""

from __future__ import annotations

import pytest

from carelens.plans import coverage, demographics, readmission, revenue, utilization
from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "e": fx.encounters(spark), "p": fx.patients(spark),
        "y": fx.payers(spark), "r": fx.procedures(spark),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_patients_per_year(tables):
    assert rows(utilization.patients_per_year(tables["e"])) == [(2019, 1), (2020, 2), (2021, 3)]


def test_distinct_patients(tables):
    assert rows(utilization.distinct_patients(tables["e"])) == [(5,)]


def test_revenue_by_encounter_class(tables):
    assert rows(revenue.revenue_by_encounter_class(tables["e"])) == [
        ("inpatient", 4, 2200.0, 950.0, 1250.0, 43.18),
        ("emergency", 2, 300.0, 100.0, 200.0, 33.33),
        ("wellness", 2, 50.0, 25.0, 25.0, 50.0),
        ("ambulatory", 1, 80.0, None, None, None),
    ]


def test_revenue_totals(tables):
    assert rows(revenue.revenue_totals(tables["e"])) == [(2630.0, 1075.0, 1555.0)]


def test_revenue_by_description(tables):
    assert rows(revenue.revenue_by_description(tables["e"])) == [
        ("Hospital Admission", 4, 2200.0, 950.0, 1250.0, 43.18),
        ("Emergency admission", 2, 300.0, 100.0, 200.0, 33.33),
        (None, 1, 80.0, None, None, None),
        ("Check up", 1, 50.0, 25.0, 25.0, 50.0),
    ]


def test_visit_reasons(tables):
    assert rows(utilization.visit_reasons(tables["e"])) == [
        ("Hospital Admission", 4), ("Emergency admission", 2), (None, 1), ("Check up", 1),
        ("Free screening", 1)]


def test_admissions_per_year(tables):
    assert rows(readmission.admissions_per_year(tables["e"])) == [
        (2019, 1, None), (2020, 1, 1), (2021, 1, None)]


def test_readmission_rate_30d(tables):
    assert rows(readmission.readmission_rate_30d(tables["e"])) == [(4, 3, 75.0)]


def test_readmission_rate_by_age_group(tables):
    assert rows(readmission.readmission_rate_by_age_group(tables["e"], tables["p"], fx.AS_OF)) == [
        ("31-40", 1, 1, 100.0), ("61-70", 1, 0, 0.0), ("BELOW 21", 1, 1, 100.0)]


def test_length_of_stay(tables):
    assert rows(utilization.length_of_stay(tables["e"])) == [(7.0, 9.33, 0.0)]


def test_avg_visit_cost(tables):
    assert rows(revenue.avg_visit_cost(tables["e"])) == [(292.22,)]


def test_avg_cost_by_description(tables):
    assert rows(revenue.avg_cost_by_description(tables["e"])) == [
        ("Hospital Admission", 550.0, 237.5), ("Emergency admission", 150.0, 50.0),
        (None, 80.0, None), ("Check up", 50.0, 25.0), ("Free screening", 0.0, 0.0)]


def test_coverage_counts(tables):
    assert rows(coverage.coverage_counts(tables["e"])) == [(4, 4, 0.5)]


def test_coverage_by_procedure(tables):
    assert rows(coverage.coverage_by_procedure(tables["e"], tables["r"])) == [
        ("X-ray", 1, 2, 0.67), ("Dialysis", None, 1, None), ("Suture", 1, None, None)]


def test_cost_cover_percent(tables):
    assert rows(coverage.cost_cover_percent(tables["e"])) == [(41.0,)]


def test_coverage_rate_by_payer(tables):
    assert rows(coverage.coverage_rate_by_payer(tables["e"], tables["y"])) == [
        ("Alpha", 65.15), ("NO_INSURANCE", 0.0)]


def test_covered_encounters_by_payer(tables):
    assert rows(coverage.covered_encounters_by_payer(tables["e"], tables["y"])) == [
        ("Alpha", 6, 4, 66.67), ("NO_INSURANCE", 2, 0, 0.0)]


def test_cost_by_patient(tables):
    got = rows(demographics.cost_by_patient(tables["e"], tables["p"], fx.AS_OF))
    assert got[0] == ("Jos   Diaz ", 70.0, 450.0, 0.0)
    assert got[1][0] == "Ann   O Neil "
    assert got[1][1] == pytest.approx(26.6)
    assert got[1][2:] == (320.0, 210.0)
    assert got[2] == (None, None, 50.0, 25.0)


def test_cost_by_age_group(tables):
    assert rows(demographics.cost_by_age_group(tables["e"], tables["p"], fx.AS_OF)) == [
        ("31-40", 1, 500.0, 316.67, 0.63), ("61-70", 1, 450.0, 0.0, 0.0),
        ("ABOVE 90", 1, 50.0, 25.0, 0.5), ("BELOW 21", 1, 50.0, 50.0, 1.0)]


def test_age_group_descriptions(tables):
    assert rows(demographics.age_group_descriptions(tables["e"], tables["p"], fx.AS_OF)) == [
        ("Hospital Admission", 1, 650.0, 475.0, 0.73), ("Emergency admission", 1, 200.0, 0.0, 0.0)]


def test_cost_by_race(tables):
    assert rows(demographics.cost_by_race(tables["e"], tables["p"])) == [
        ("black", 1, 450.0, 0.0), ("white", 2, 320.0, 210.0), ("asian", 1, 50.0, 25.0)]


def test_cost_by_gender(tables):
    assert rows(demographics.cost_by_gender(tables["e"], tables["p"])) == [
        ("F", 2, 320.0, 210.0), ("M", 2, 316.67, 8.33)]


def test_revenue_classes_add_up_to_totals(tables):
    by_class = revenue.revenue_by_encounter_class(tables["e"]).collect()
    assert sum(r.cost for r in by_class) == pytest.approx(2630.0)


def test_results_do_not_depend_on_partitioning(tables):
    e = tables["e"]
    assert rows(readmission.readmission_rate_30d(e.repartition(7))) == \
        rows(readmission.readmission_rate_30d(e.coalesce(1)))


def test_empty_input_gives_null_ratios(spark, tables):
    empty = tables["e"].limit(0)
    assert rows(revenue.avg_visit_cost(empty)) == [(None,)]
    assert rows(readmission.readmission_rate_30d(empty)) == [(0, 0, None)]
    assert rows(coverage.coverage_counts(empty)) == [(0, 0, None)]
