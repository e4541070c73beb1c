"""Column functions: calendar ages, bands, names, hours and zone independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelens.functions.columns import (
    age_group,
    as_instant,
    as_wall_clock,
    compact_name,
    is_admission,
    patient_age,
    patient_name,
    stay_hours,
)
from carelens.functions.numeric import mean, ratio


def test_age_bands_at_every_boundary(spark):
    ages = [None, -3, 0, 20, 21, 30, 31, 40, 41, 50, 51, 60, 61, 70, 71, 80, 81, 90, 91]
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["ABOVE 90", "BELOW 21", "BELOW 21", "BELOW 21", "21-30", "21-30", "31-40",
                   "31-40", "41-50", "41-50", "51-60", "51-60", "61-70", "61-70", "71-80",
                   "71-80", "81-90", "81-90", "ABOVE 90"]


def test_calendar_year_age(spark):
    df = spark.createDataFrame([(dt.date(1993, 12, 31), None), (dt.date(1950, 6, 15),
                                dt.date(2020, 3, 1)), (None, None)],
                               "birthdate date, deathdate date")
    got = [r[0] for r in df.select(patient_age(as_of="2024-06-30")).collect()]
    assert got == [31, 70, None]


def test_names_replace_or_drop_other_characters(spark):
    # Made-up names with digits, an accent and an apostrophe.
    df = spark.createDataFrame([("Ann12", "O'Neil3"), ("José7", "Diaz8"), ("Lee", None)],
                               "first string, last string")
    got = [tuple(r) for r in df.select(patient_name(), compact_name()).collect()]
    assert got == [("Ann   O Neil ", "Ann ONeil"), ("Jos   Diaz ", "Jos Diaz"), (None, None)]


def test_admission_flag(spark):
    df = spark.createDataFrame([("Pre-admission screening",), ("ADMISSION",), ("Check up",),
                                (None,)], "description string")
    assert [r[0] for r in df.select(is_admission()).collect()] == [True, True, False, None]


def test_whole_hours_truncate_toward_zero(spark):
    t = dt.datetime(2021, 7, 1, 10, 50)
    df = spark.createDataFrame([(t, t + dt.timedelta(minutes=20)),
                                (t, t + dt.timedelta(minutes=59)),
                                (t, t - dt.timedelta(minutes=90)),
                                (t, None)], "start timestamp_ntz, stop timestamp_ntz")
    assert [r[0] for r in df.select(stay_hours()).collect()] == [0, 0, -1, None]


def test_hours_do_not_depend_on_the_session_zone(spark):
    """A wall-clock time inside a daylight-saving gap still counts as written."""
    df = spark.sql("SELECT timestamp_ntz'2020-03-07 17:32:27' AS start, "
                   "timestamp_ntz'2020-03-08 02:09:09' AS stop")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(stay_hours().alias("h"),
                        as_wall_clock(as_instant("stop")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.h == 8
    assert row.back == dt.datetime(2020, 3, 8, 2, 9, 9)


def test_exact_half_cent_means_round_away_from_zero(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("1.005"), 1), (Decimal("-0.01"), 2)],
                               "total decimal(18,3), n bigint")
    got = [r[0] for r in df.select(mean("total", "n")).collect()]
    assert got == [0.01, 1.01, -0.01]
    zero = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))],
                                 "a decimal(18,2), b decimal(18,2)")
    assert zero.select(ratio("a", "b", scale=100)).first()[0] is None
    assert zero.select(F.lit(1)).count() == 1


def test_rounded_ratios_agree_with_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(13)
    rows = []
    for _ in range(400):
        n = rnd.choice([1, 2, 3, 4, 8, 200, 10_007])
        cents = rnd.randrange(-10**9, 10**9)
        if rnd.random() < 0.3:
            cents = n * rnd.randrange(-10**6, 10**6) + n // 2
        part = rnd.randrange(0, 10**9)
        whole = rnd.randrange(1, 10**9)
        rows.append((Decimal(cents) / 100, n, Decimal(part) / 100, Decimal(whole) / 100))
    df = spark.createDataFrame(rows, "total decimal(28,2), n bigint, part decimal(28,2), "
                                     "whole decimal(28,2)")
    got = df.select(mean("total", "n").alias("m"),
                    ratio("part", "whole", scale=100).alias("p")).collect()
    cent = Decimal("0.01")
    for (total, n, part, whole), r in zip(rows, got):
        assert r.m == float((total / n).quantize(cent, rounding=ROUND_HALF_UP))
        assert r.p == float((part * 100 / whole).quantize(cent, rounding=ROUND_HALF_UP))
