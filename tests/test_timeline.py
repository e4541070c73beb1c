"""Timeline scans against brute-force answers on small made-up rows.

One patient owns most rows, several events share a timestamp, stays end
before or exactly when they start, and gaps span bucket boundaries.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelens.operators.readmission import readmission_alerts, readmissions_each_stay
from carelens.operators.timeline import ScanAgg, prefix_scan, time_bucket
from carelens.plans.utilization import care_episodes, visit_sequence_and_gaps
from carelens.sources.schemas import ENCOUNTERS

BASE = dt.datetime(2020, 1, 1)


def made_up_encounters(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        patient = "hot" if rnd.random() < 0.5 else f"p{rnd.randrange(12)}"
        start = BASE + dt.timedelta(hours=rnd.randrange(0, 24 * 120, 6))
        kind = rnd.random()
        if kind < 0.1:
            stop = start
        elif kind < 0.15:
            stop = start - dt.timedelta(hours=3)
        elif kind < 0.2:
            stop = None
        else:
            stop = start + dt.timedelta(hours=rnd.choice([1, 5, 30, 200]))
        desc = rnd.choice(["Hospital admission", "Check up", "Pre-admission screening"])
        rows.append((f"e{i:04d}", start, stop, patient, "y", "inpatient", 1, desc,
                     Decimal("10.00"), Decimal("5.00"), None, None))
    rows += rows[:20]
    return spark.createDataFrame(rows, ENCOUNTERS), rows


def distinct_by_id(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return list(seen.values())


def test_prefix_scan_matches_running_aggregates(spark):
    rnd = random.Random(5)
    rows = [("k" if rnd.random() < 0.6 else "j", BASE + dt.timedelta(minutes=rnd.randrange(5000)),
             f"i{n}", rnd.randrange(100)) for n in range(300)]
    df = spark.createDataFrame(rows, "key string, t timestamp_ntz, id string, v int") \
        .withColumn("bucket", time_bucket("t", 3600))
    got = prefix_scan(df, ["key"], ["t", "id"], "bucket",
                      [ScanAgg("s", "sum", F.col("v").cast("bigint")),
                       ScanAgg("m", "max", F.col("v"))]).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    expected = {}
    for key, items in by_key.items():
        total, best = 0, None
        for r in items:
            expected[r[2]] = (total, best)
            total += r[3]
            best = r[3] if best is None else max(best, r[3])
    assert {r.id: (r.s, r.m) for r in got} == expected


def test_readmissions_each_stay_brute_force(spark):
    df, rows = made_up_encounters(spark)
    got = {r.id: (r.next_start, r.readmitted_30d) for r in readmissions_each_stay(df).collect()}
    adm = [r for r in distinct_by_id(rows) if "admission" in r[7].lower() and r[3]]
    expected = {}
    for a in adm:
        if a[2] is None:
            continue
        later = [b[1] for b in adm if b[3] == a[3] and b[0] != a[0] and b[1] >= a[2]]
        nxt = min(later) if later else None
        expected[a[0]] = (nxt, nxt is not None and nxt <= a[2] + dt.timedelta(days=30))
    assert got == expected


def test_readmission_alerts_brute_force(spark):
    df, rows = made_up_encounters(spark, seed=11)
    got = {r.id: (r.prior_id, r.prior_stop) for r in readmission_alerts(df).collect()}
    adm = [r for r in distinct_by_id(rows) if "admission" in r[7].lower() and r[3]]
    expected = {}
    for a in adm:
        priors = [b for b in adm if b[3] == a[3] and b[0] != a[0] and b[2] is not None
                  and b[2] <= a[1] <= b[2] + dt.timedelta(days=30)]
        if priors:
            best = max(priors, key=lambda b: (b[2], b[0]))
            expected[a[0]] = (best[0], best[2])
    assert got == expected


def test_visit_sequence_brute_force(spark):
    df, rows = made_up_encounters(spark, seed=17)
    got = {r.id: (r.visit_number, r.previous_id, r.hours_since_previous)
           for r in visit_sequence_and_gaps(df).collect()}
    visits = sorted(distinct_by_id(rows), key=lambda r: (r[3], r[1], r[0]))
    expected, last = {}, {}
    for r in visits:
        prev = last.get(r[3])
        n = 1 if prev is None else expected[prev[0]][0] + 1
        hours = None if prev is None else int((r[1] - prev[1]).total_seconds() // 3600)
        expected[r[0]] = (n, None if prev is None else prev[0], hours)
        last[r[3]] = r
    assert got == expected


def test_care_episodes_follow_the_definition(spark):
    df, rows = made_up_encounters(spark, seed=23)
    got = {r.episode_id: (r.patient, r.episode_start, r.episode_end, r.encounters)
           for r in care_episodes(df).collect()}
    visits = sorted([r for r in distinct_by_id(rows)
                     if r[3] and r[2] is not None and r[2] >= r[1]],
                    key=lambda r: (r[3], r[1], r[0]))
    expected, current = {}, None
    for r in visits:
        if current and current[0] == r[3] and r[1] <= current[3] + dt.timedelta(hours=24):
            current = (current[0], current[1], current[2], max(current[3], r[2]), current[4] + 1)
        else:
            if current:
                expected[current[1]] = (current[0], current[2], current[3], current[4])
            current = (r[3], r[0], r[1], r[2], 1)
        expected[current[1]] = (current[0], current[2], current[3], current[4])
    assert got == expected
    by_patient = {}
    for pid, start, end, _ in got.values():
        by_patient.setdefault(pid, []).append((start, end))
    for spans in by_patient.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("width", [60, 86_400, 10_000_000])
def test_bucket_width_does_not_change_answers(spark, width):
    df, _ = made_up_encounters(spark, seed=29)
    base = sorted(map(tuple, readmissions_each_stay(df).collect()))
    other = sorted(map(tuple, readmissions_each_stay(df, bucket_seconds=width).collect()))
    assert base == other
