"""Forecasts of a held-out year beat repeating the year before."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from carelens.plans.modeling import forecast_monthly_admissions, monthly_admissions
from carelens.sources.schemas import ENCOUNTERS
from carelens.sources.tables import read_table


def errors(encounters, year: int) -> tuple[float, float, float]:
    """Squared errors of the forecast and of last year's numbers, and the share of months within range."""
    actual = {(r.encounterclass, r.month): r.admissions for r in monthly_admissions(encounters)[0].collect()}
    rows = forecast_monthly_admissions(encounters.filter(F.year("start") < year)).collect()
    assert {r.month for r in rows} == {dt.date(year, m, 1) for m in range(1, 13)}
    model = sum((r.expected - actual[r.encounterclass, r.month]) ** 2 for r in rows)
    repeated = sum((actual[r.encounterclass, r.month.replace(year=year - 1)] - actual[r.encounterclass, r.month]) ** 2 for r in rows)
    return model, repeated, sum(r.low <= actual[r.encounterclass, r.month] <= r.high for r in rows) / len(rows)


def test_held_out_years_of_the_tables(spark, data_root):
    encounters = read_table(spark, f"{data_root}/sf0.1", "encounters")
    for year in (2021, 2023):
        model, repeated, within = errors(encounters, year)
        assert model < 0.75 * repeated and within > 0.65


def test_trends_and_seasons_are_carried_on(spark):
    # Made up for the test: one class grows and peaks in winter, one shrinks; a few strays follow the last full month.
    rng = random.Random(3)
    rows = []
    for month in range(96):
        for name, mean in (("up", 30 * 1.1 ** (month / 12) * (1 + 0.5 * math.cos(month * math.pi / 6))), (None, 60 * 0.8 ** (month / 12))):
            for _ in range(round(rng.gauss(mean, mean ** 0.5))):
                rows.append((name, dt.datetime(2015 + month // 12, month % 12 + 1, rng.randint(1, 28))))
    rows += [("up", dt.datetime(2023, 1, 2))] * 2
    fields = [f.name for f in ENCOUNTERS.fields]
    data = [tuple({"id": str(i), "start": s, "encounterclass": c, "description": "Admission"}.get(f) for f in fields) for i, (c, s) in enumerate(rows)]
    encounters = spark.createDataFrame(data, ENCOUNTERS)
    got = {(r.encounterclass, r.month): r.expected for r in forecast_monthly_admissions(encounters).collect()}
    assert min(m for _, m in got) == dt.date(2023, 2, 1) and len(got) == 24
    assert 70 < got["up", dt.date(2023, 12, 1)] < 130 and 20 < got["up", dt.date(2023, 7, 1)] < 50
    assert 4 < got[None, dt.date(2023, 7, 1)] < 16
    assert forecast_monthly_admissions(encounters.limit(0)).count() == 0
