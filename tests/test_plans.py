"""Physical plans: built-in expressions only, pruned scans, no pairwise joins."""

from __future__ import annotations

import pytest

from carelens import jobs
from carelens.sources.loaders import clean_procedures
from carelens.sources.tables import HospitalTables
from tests.checks import STATEFUL, statements

PURE = sorted(n for n in statements() if n not in STATEFUL and hasattr(jobs, n)) + [
    "approx_patients_per_year", "approx_stay_hours_quantiles",
    "approx_cost_quantiles_by_description", "stratified_encounter_sample",
    "length_of_stay_outliers", "patient_identity_clusters",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_pairwise_joins(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_cost_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.revenue_by_description(spark, sf0001))
    assert "PushedFilters: [IsNotNull(total_claim_cost), GreaterThan(total_claim_cost,0.00)]" in text


def test_scans_read_only_used_columns(spark, sf0001):
    text = plan_text(jobs.patients_per_year(spark, sf0001))
    assert "ReadSchema: struct<start:timestamp_ntz,patient:string>" in text


def test_payer_reports_join_after_aggregating(spark, sf0001):
    """Encounters are summed per payer before the join, so the join sees one row per payer."""
    text = plan_text(jobs.coverage_rate_by_payer(spark, sf0001))
    join_at = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin"))
                  if i >= 0)
    assert "partial_sum" in text[join_at:]


@pytest.mark.parametrize("name", ["readmission_rate_30d", "readmission_rate_by_age_group", "patient_readmissions"])
def test_readmission_windows_see_one_row_per_patient_and_day(spark, sf0001, name):
    """Admissions are summed up per patient and day before a patient's rows meet; one scan feeds both."""
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    below = text[text.index("Window [min(stop"):]
    aggregate = next(line for line in below.splitlines() if "Aggregate(keys=" in line)
    assert "keys=[patient#" in aggregate and "_groupingexpression" in aggregate.split("]")[0]
    assert text.count("FileScan parquet") == (2 if name == "readmission_rate_by_age_group" else 1)


@pytest.mark.parametrize("name", ["cost_by_patient", "cost_by_age_group"])
def test_patient_keyed_reports_use_no_per_patient_window(spark, sf0001, name):
    """These reports aggregate and join on patient; none holds a patient's rows in one window."""
    assert "Window" not in plan_text(getattr(jobs, name)(spark, sf0001))


def test_timeline_windows_partition_by_time_bucket(spark, sf0001):
    text = plan_text(jobs.readmissions_each_stay(spark, sf0001))
    assert "hashpartitioning(patient" in text and "bucket" in text
    window_specs = [line for line in text.splitlines() if "windowspecdefinition(patient" in line]
    assert window_specs
    for line in window_specs:
        spec = line.split("windowspecdefinition(")[1]
        assert spec.split(",")[1].strip().startswith("bucket"), line


@pytest.mark.parametrize("name", ["readmissions_each_stay", "readmission_rate_by_year"])
def test_stay_scans_read_encounters_once(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    final_plan = plan_text(df).split("Initial Plan")[0]
    assert final_plan.count("FileScan parquet") == 1


def test_the_cube_reads_encounters_once_and_sums_per_patient_first(spark, sf0001):
    text = plan_text(jobs.revenue_cube(spark, sf0001))
    assert text.count("encounters.parquet") == text.count("payers.parquet") == 1
    assert "partial_sum" in text[text.index("Expand"):]


def test_the_cube_copies_no_patients_for_its_subsets(spark, sf0001):
    """Rows are multiplied for the subsets only when they are summed over all patients."""
    text = plan_text(jobs.revenue_cube(spark, sf0001))
    assert "patient#" not in text[text.index("Expand"):].splitlines()[0]


def test_procedures_are_shuffled_once_for_each_table(spark, sf0001):
    """The other shuffle is that of the encounter ids, which are too many to broadcast."""
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    t = HospitalTables(spark, sf0001)
    spark.conf.set(broadcast, "-1")
    try:
        plans = [plan_text(table) for table in clean_procedures(t.procedures, t.encounters)]
    finally:
        spark.conf.set(broadcast, before)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2]


def test_the_change_audit_drops_unchanged_encounters_before_the_shuffle(spark, sf0001):
    """Between the scan of encounters and the removal of copies lies the join with the feed's ids."""
    text = plan_text(jobs.encounter_change_audit(spark, sf0001))
    above = text[:text.index("encounters.parquet")]
    assert above.rindex("LeftSemi") > above.rindex("Aggregate(keys=")


@pytest.mark.parametrize("name", ["merge_duplicate_patients", "patient_identity_clusters", "similar_patient_names"])
def test_tables_that_grow_with_the_patients_are_not_broadcast(spark, sf0001, monkeypatch, name):
    """Neither in the result nor in what is checkpointed on the way to it."""
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: plans.append(plan_text(self)) or checkpoint(self))
    plans.append(plan_text(getattr(jobs, name)(spark, sf0001)))
    assert "Join" in plans[-1] and "Broadcast" not in "".join(plans)
