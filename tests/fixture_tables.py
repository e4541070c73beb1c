"""A hand-made hospital with one row per edge case.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES

AS_OF = dt.date(2024, 6, 30)


def _ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def _d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def _m(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def patients(spark: SparkSession) -> DataFrame:
    rows = [
        ("p1", "1993-12-31", None, "Ann12", "O'Neil3", "white", "F"),
        ("p2", "1950-06-15", "2020-03-01", "José7", "Diaz8", "black", "M"),
        ("p3", "2004-01-01", None, "Ann34", "O'Neil5", "white", "F"),
        ("p4", None, None, "Lee", None, "asian", "M"),
        ("p5", "1980-01-01", None, "Max", "Ray", "other", "M"),
    ]
    data = [(i, _d(b), _d(d), None, f, l, None, None, r, None, g, None, None)
            for i, b, d, f, l, r, g in rows]
    return spark.createDataFrame(data, PATIENTS)


def encounters(spark: SparkSession) -> DataFrame:
    rows = [
        ("e1", "2020-01-01 08:00:00", "2020-01-02 10:00:00", "p1", "y1", "inpatient",
         "Hospital Admission", 1000, 800),
        ("e2", "2020-01-10 09:00:00", "2020-01-10 09:59:00", "p1", "y1", "emergency",
         "Emergency admission", 200, 0),
        ("e3", "2020-02-01 10:00:00", "2020-02-01 12:00:00", "p1", "y2", "inpatient",
         "Hospital Admission", 300, 150),
        ("e4", "2019-12-01 00:00:00", "2019-12-02 00:00:00", "p2", "y3", "inpatient",
         "Hospital Admission", 500, 0),
        ("e5", "2020-01-01 00:00:01", "2020-01-01 05:00:00", "p2", "y3", "inpatient",
         "Hospital Admission", 400, 0),
        ("e6", "2021-05-05 12:00:00", "2021-05-05 12:00:00", "p3", "y1", "emergency",
         "Emergency admission", 100, 100),
        ("e7", "2021-07-01 10:50:00", "2021-07-01 11:10:00", "p4", "y2", "wellness",
         "Check up", 50, 25),
        ("e8", "2021-08-01 09:00:00", None, "p9", "y9", "ambulatory", None, 80, None),
        ("e9", "2021-09-01 09:00:00", "2021-09-01 09:15:00", "p3", "y1", "wellness",
         "Free screening", 0, 0),
    ]
    data = [(i, _ts(s), _ts(t), p, y, c, 1, d, _m(cost), _m(cov), None, None)
            for i, s, t, p, y, c, d, cost, cov in rows]
    return spark.createDataFrame(data, ENCOUNTERS)


def payers(spark: SparkSession) -> DataFrame:
    rows = [("y1", "Alpha"), ("y2", "Alpha"), ("y3", "NO_INSURANCE"), ("y4", "Unused")]
    return spark.createDataFrame([(i, n, None, None, None) for i, n in rows], PAYERS)


def procedures(spark: SparkSession) -> DataFrame:
    rows = [("e1", "X-ray", 1, "2020-01-01 09:00:00"), ("e1", "X-ray", 1, "2020-01-01 09:00:00"),
            ("e2", "X-ray", 1, "2020-01-10 09:10:00"), ("e3", "Dialysis", 2, "2020-02-01 10:30:00"),
            ("e4", "Suture", 3, "2019-12-01 01:00:00"), ("e99", "Orphan", 4, "2020-01-01 00:00:00")]
    data = [(e, None, _ts(s), _ts(s), c, d, _m(10), None, None) for e, d, c, s in rows]
    return spark.createDataFrame(data, PROCEDURES)
