"""Stored monthly summaries count patients over any range of months."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carelens import jobs
from carelens.operators.monthly_patients import MonthlyPatients
from carelens.sources.tables import read_table


def patients_by_month(encounters) -> dict[dt.date, set]:
    months = defaultdict(set)
    for start, patient in encounters.select("start", "patient").distinct().collect():
        months[dt.date(start.year, start.month, 1)] |= {patient} - {None}
    return months


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= math.ceil(0.02 * exact)


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_every_twelve_months_are_within_two_percent(spark, data_root, table):
    months = patients_by_month(read_table(spark, f"{data_root}/{table}", "encounters"))
    got = dict(map(tuple, jobs.active_patients_12_months(spark, f"{data_root}/{table}").collect()))
    assert got.keys() == months.keys()
    for month, estimate in got.items():
        year = [p for m, p in months.items() if 0 <= (month.year - m.year) * 12 + month.month - m.month < 12]
        assert close(estimate, len(set().union(*year)))


def test_new_encounters_change_their_own_months_only(spark, sf001, scratch):
    encounters = read_table(spark, sf001, "encounters").withColumn("patient", F.when(F.year("start") != 2015, F.col("patient")))
    late = F.month("start").isin(3, 4) & (F.year("start") == 2020)
    store = MonthlyPatients(spark, f"{scratch}/summaries")
    store.rebuild(encounters.filter(~late))
    before = {r.month: bytes(r.patients) for r in store.summaries().collect()}
    files = set(store.summaries().inputFiles())
    for _ in range(2):
        store.add(encounters.filter(late))
        after = {r.month: bytes(r.patients) for r in store.summaries().collect()}
        assert {m for m in after if after[m] != before.get(m)} == {dt.date(2020, 3, 1), dt.date(2020, 4, 1)}
        assert {f for f in files if "2020-03" not in f and "2020-04" not in f} <= set(store.summaries().inputFiles())
    months = patients_by_month(encounters)
    for first, last in [(dt.date(2011, 1, 1), dt.date(2024, 12, 1)), (dt.date(2019, 11, 1), dt.date(2020, 3, 1)), (dt.date(2015, 1, 1), dt.date(2015, 12, 1)), (dt.date(1990, 1, 1),) * 2]:
        assert close(store.between(first, last), len(set().union(*(p for m, p in months.items() if first <= m <= last))))
