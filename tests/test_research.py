"""The research extract holds back rare patients and shows nobody's identity."""

import datetime as dt
import hashlib
import hmac
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans.research import deidentified_extract, pseudonym
from carelens.sources.tables import read_table

SECRET = "made up for the test"


def test_pseudonyms_are_keyed_hashes(spark):
    names = spark.createDataFrame([("a",), ("é" * 90,), ("",)], "id string")
    for secret in (b"k", b"long" * 40):
        for name, key in names.select("id", pseudonym("id", secret)).collect():
            assert key == hmac.new(secret, name.encode(), hashlib.sha256).hexdigest()


def expected(spark, folder: str, k: int) -> Counter:
    band = {r.id: r.age_group for r in jobs.patient_age_groups(spark, folder).collect()}
    people = {r.id: (band[r.id], r.race, r.gender) for r in read_table(spark, folder, "patients").collect()}
    visits = {r.id: r for r in read_table(spark, folder, "encounters").collect() if r.patient in people}
    alike = defaultdict(set)
    for r in visits.values():
        alike[people[r.patient]].add(r.patient)
    rows = Counter()
    for r in visits.values():
        if len(alike[people[r.patient]]) >= k:
            hours = None if r.stop is None else int((r.stop - r.start) / dt.timedelta(hours=1))
            key = hmac.new(SECRET.encode(), r.patient.encode(), hashlib.sha256).hexdigest()
            rows[key, *people[r.patient], r.start.year, r.encounterclass, r.code, r.reasoncode, hours, r.total_claim_cost, r.payer_coverage] += 1
    return rows


@pytest.mark.parametrize("k", [1, 5, 10**6])
def test_extract_matches_a_plain_calculation(spark, sf0001, k):
    assert Counter(map(tuple, jobs.deidentified_extract(spark, sf0001, k=k, secret=SECRET).collect())) == expected(spark, sf0001, k)


def test_patients_of_a_rare_group_are_held_back(spark, sf0001):
    t = {name: read_table(spark, sf0001, name) for name in ("encounters", "patients")}
    someone = t["encounters"].filter("patient is not null").join(t["patients"].select(F.col("id").alias("patient")), "patient").first().patient
    marked = t["patients"].withColumn("race", F.when(F.col("id") == someone, "only one").otherwise(F.col("race")))
    assert deidentified_extract(t["encounters"], marked, k=1).filter("race = 'only one'").count() > 0
    assert deidentified_extract(t["encounters"], marked, k=2).filter("race = 'only one'").count() == 0


def test_no_identity_is_written_and_keys_change_without_a_secret(spark, sf0001):
    first, columns = set(), jobs.deidentified_extract(spark, sf0001).columns
    assert not {"id", "patient", "start", "stop", "description", "reasondescription", "first", "last", "birthdate", "zip"} & set(columns)
    for _ in range(2):
        keys = {r[0] for r in jobs.deidentified_extract(spark, sf0001).select("patient_key").distinct().collect()}
        assert keys and not keys & first
        first = keys
