"""Validating loads: declared schema, quarantine with reasons, replace on rerun."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelens.sources import loaders
from carelens.sources.schemas import ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES
from carelens.sources.tables import SchemaMismatch, check_schema

T0 = dt.datetime(2022, 3, 1, 8, 0)


# All rows below are made up for the tests, some of them broken on purpose.


def encounter(i, start=T0, stop=T0 + dt.timedelta(hours=1), patient="p", payer="y",
              cost="10.00", cov="5.00"):
    return (i, start, stop, patient, payer, "ambulatory", 1, "Check up",
            Decimal(cost), None if cov is None else Decimal(cov), None, None)


def test_encounters_quarantine_and_copies(spark, scratch):
    rows = [encounter("a"), encounter("a"), encounter(None), encounter("b", start=None),
            encounter("c", stop=T0 - dt.timedelta(minutes=1)), encounter("d", stop=None),
            encounter("e", patient=None, payer=None, cost="0.00", cov="-1.00")]
    raw = spark.createDataFrame(rows, ENCOUNTERS)
    clean, bad = loaders.clean_encounters(raw)
    out = loaders.load(spark, clean, bad, f"{scratch}/clean", f"{scratch}/bad")
    assert sorted(r.id for r in out.collect()) == ["a", "d", "e"]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{scratch}/bad").collect())
    assert reasons == ["null id", "null start", "stop before start"]
    again = loaders.load(spark, *loaders.clean_encounters(out), f"{scratch}/clean2",
                         f"{scratch}/bad2")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    rerun = loaders.load(spark, clean, bad, f"{scratch}/clean", f"{scratch}/bad")
    assert rerun.count() == 3


def test_patients_with_death_before_birth_are_quarantined(spark):
    # Made-up people.
    rows = [("p1", dt.date(1990, 1, 1), dt.date(1989, 1, 1)),
            ("p2", dt.date(1990, 1, 1), None), ("p3", None, dt.date(2000, 1, 1))]
    data = [(i, b, d, None, "X1", None, None, None, None, None, None, None, None)
            for i, b, d in rows]
    clean, bad = loaders.clean_patients(spark.createDataFrame(data, PATIENTS))
    assert sorted(r.id for r in clean.collect()) == ["p2", "p3"]
    assert [(r.id, r.reason) for r in bad.collect()] == [("p1", "death before birth")]


def test_payers_keep_shared_and_case_variant_names(spark):
    rows = [("y1", "Alpha"), ("y2", "Alpha"), ("y3", "alpha"), ("y4", None), (None, "Beta")]
    clean, bad = loaders.clean_payers(
        spark.createDataFrame([(i, n, None, None, None) for i, n in rows], PAYERS))
    assert sorted(r.name for r in clean.collect()) == ["Alpha", "Alpha", "alpha"]
    assert bad.count() == 2


def test_procedures_collapse_copies_and_quarantine_orphans(spark):
    enc = spark.createDataFrame([encounter("e1"), encounter("e1")], ENCOUNTERS)
    row = ("e1", "p", T0, T0, 5, "X-ray", Decimal("3.00"), None, None)
    later = ("e1", "p", T0 + dt.timedelta(hours=1), T0, 5, "X-ray", Decimal("3.00"), None, None)
    orphan = ("e9", "p", T0, T0, 5, "X-ray", Decimal("3.00"), None, None)
    procs = spark.createDataFrame([row, row, later, orphan], PROCEDURES)
    clean, bad = loaders.clean_procedures(procs, enc)
    assert clean.count() == 2
    assert [(r.encounter, r.reason) for r in bad.collect()] == [("e9", "unknown encounter")]


def test_type_mismatch_fails_before_reading(spark):
    wrong = spark.createDataFrame([("x", "not a time")], "id string, start string")
    with pytest.raises(SchemaMismatch):
        check_schema(wrong.withColumn("stop", F.lit(None)), "encounters")
