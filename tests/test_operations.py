"""Sampling, approximate summaries, identity clusters and models."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from carelens import jobs
from carelens.functions.columns import stay_hours
from carelens.operators.identity import connected_components
from carelens.operators.similarity import similar_texts
from carelens.plans.operations import patient_identity_clusters, stratified_encounter_sample
from carelens.sources.schemas import PATIENTS
from carelens.sources.tables import read_table


def test_sample_takes_the_quota_of_every_class(spark, sf001):
    encounters = read_table(spark, sf001, "encounters")
    sizes = {r[0]: r[1] for r in encounters.groupBy("encounterclass")
             .agg(F.countDistinct("id")).collect()}
    first = stratified_encounter_sample(encounters, 0.05, seed=1).collect()
    again = stratified_encounter_sample(encounters, 0.05, seed=1).collect()
    other = stratified_encounter_sample(encounters, 0.05, seed=2).collect()
    counts = {}
    for r in first:
        counts[r.encounterclass] = counts.get(r.encounterclass, 0) + 1
    quota = {k: max(1, int(Decimal(n) * Decimal("0.05") + Decimal("0.5"))) for k, n in sizes.items()}
    assert counts == quota
    assert sorted(r.id for r in first) == sorted(r.id for r in again)
    assert sorted(r.id for r in first) != sorted(r.id for r in other)


def test_approx_patients_within_two_percent(spark, sf001):
    exact = {r.year: r.num_patient for r in jobs.patients_per_year(spark, sf001).collect()}
    approx = {r.year: r.approx_patients for r in
              jobs.approx_patients_per_year(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= math.ceil(0.02 * n)


def test_approx_quantiles_respect_rank_bounds(spark, sf001):
    hours = read_table(spark, sf001, "encounters").dropDuplicates(["id"]) \
        .filter(F.col("stop").isNotNull()) \
        .select("encounterclass", stay_hours("start", "stop").alias("h"))
    values = {}
    for r in hours.collect():
        values.setdefault(r.encounterclass, []).append(r.h)
    for r in jobs.approx_stay_hours_quantiles(spark, sf001).collect():
        xs = values[r.encounterclass]
        assert r.n == len(xs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)


def test_identity_clusters_are_transitive(spark):
    # Made-up people: a-b share names, b-c share last name and zip, d is alone.
    rows = [
        ("a", "1980-01-01", "Ann1", "Lee2", "111"),
        ("b", "1980-01-01", "ann", "LEE", "222"),
        ("c", "1980-01-01", "Bob", "Lee", "222"),
        ("d", "1980-01-01", "Dan", "Kim", "222"),
        ("e", None, "Ann", "Lee", "111"),
        ("f", "1990-05-05", "", "", None),
    ]
    data = [(i, dt.date.fromisoformat(b) if b else None, None, None, f, l, None, None, None,
             None, None, None, z) for i, b, f, l, z in rows]
    people = spark.createDataFrame(data, PATIENTS)
    got = {r.id: (r.cluster_id, r.cluster_size)
           for r in patient_identity_clusters(spark, people).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 1), "f": ("f", 1)}


def test_long_chains_settle_in_few_rounds(spark):
    # Record i shares a block with record i + 1; the last record has no block.
    ids = [f"{i:03}" for i in range(65)]
    chain = [(ids[i + j], i) for i in range(63) for j in range(2)]
    labels = connected_components(spark, spark.createDataFrame([(i,) for i in ids], "id string"),
                                  spark.createDataFrame(chain, "id string, block int"), max_rounds=9)
    assert dict(labels.collect()) == {i: "000" if i < "064" else "064" for i in ids}


def test_risk_model_scores_every_admission(spark, sf001):
    scored = jobs.readmission_risk_model(spark, sf001)
    stays = jobs.readmissions_each_stay(spark, sf001)
    assert scored.count() == stays.count()
    bad = scored.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count()
    assert bad == 0
    held = scored.filter("held_out").select("readmitted_30d", "risk_score").collect()
    positives = [r.risk_score for r in held if r.readmitted_30d]
    negatives = [r.risk_score for r in held if not r.readmitted_30d]
    assert positives and negatives
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc > 0.5


def test_segments_cover_all_patients(spark, sf001):
    segments = jobs.patient_utilization_segments(spark, sf001)
    patients = read_table(spark, sf001, "patients")
    assert segments.count() == patients.count()
    per = {r.segment: r.m for r in segments.groupBy("segment")
           .agg(F.avg("visits").alias("m")).collect()}
    assert sorted(per) == list(range(len(per)))
    assert [per[s] for s in sorted(per)] == sorted(per.values())


def test_published_report_counts_match_each_analysis(spark, sf0001):
    published = {r.analysis: r.row_count
                 for r in jobs.publish_hospital_report(spark, sf0001).collect()}
    assert len(published) == 22
    for name, count in published.items():
        assert getattr(jobs, name)(spark, sf0001).count() == count, name


def test_approx_cost_quantiles_are_data_values_within_rank_bounds(spark, sf001):
    costs = {}
    for r in read_table(spark, sf001, "encounters").select("description",
                                                           "total_claim_cost").collect():
        costs.setdefault(r.description, []).append(float(r.total_claim_cost))
    for r in jobs.approx_cost_quantiles_by_description(spark, sf001).collect():
        xs = costs[r.description]
        assert r.n == len(xs)
        for q, v in [(0.5, r.median_cost), (0.95, r.p95_cost)]:
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * len(xs)


def test_stay_outliers_lie_above_a_high_rank_threshold(spark, sf001):
    from carelens.functions.columns import stay_hours as hours_of
    stays = read_table(spark, sf001, "encounters").distinct() \
        .filter(F.col("stop").isNotNull()) \
        .select("id", "encounterclass", hours_of("start", "stop").alias("h")).collect()
    by_class = {}
    for r in stays:
        by_class.setdefault(r.encounterclass, []).append(r.h)
    outliers = jobs.length_of_stay_outliers(spark, sf001).collect()
    assert len({r.id for r in outliers}) == len(outliers)
    thresholds = {}
    for r in outliers:
        assert r.stay_hours > r.threshold_hours
        thresholds[r.encounterclass] = r.threshold_hours
    for cls, t in thresholds.items():
        xs = by_class[cls]
        assert sum(x <= t for x in xs) >= 0.98 * len(xs)
        flagged = sum(1 for r in outliers if r.encounterclass == cls)
        assert flagged == sum(x > t for x in xs)


def test_similar_names_are_those_that_comparing_all_finds(spark):
    rng = random.Random(8)
    names = {"".join(rng.choices("abc ", k=rng.randint(1, 7))) for _ in range(300)} | {"", "a"}
    texts = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "text string, n long")

    def distance(a: str, b: str) -> int:
        before = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
            before = now
        return before[-1]

    for most in (1, 2, 3):
        expected = sorted((a, b, distance(a, b)) for a in names for b in names if a < b and distance(a, b) <= most)
        assert sorted((r.a, r.b, r.edits) for r in similar_texts(texts, most).collect()) == expected
