"""Admissions and thirty-day readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import is_admission, start_year
from carelens.functions.numeric import ratio
from carelens.operators.demographics import patient_ages
from carelens.operators.readmission import (
    READMISSION_DAYS,
    patient_readmissions,
    readmissions_each_stay,
)
from carelens.plans import sqltext as q


def admissions_per_year(encounters: DataFrame) -> DataFrame:
    """Per year, patients admitted exactly once and patients admitted more than once.

    Admissions are counted per (patient, start year), a NULL patient being
    one group.  ``admitted_patient`` excludes patients admitted more than
    once; either count is NULL, not 0, when no group qualifies.
    """
    per_patient = (
        encounters.filter(is_admission("description"))
        .groupBy("patient", start_year("start").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_patient.groupBy("year")
        .agg(
            F.sum(F.when(F.col("n") == 1, F.lit(1))).cast("bigint").alias("admitted_patient"),
            F.sum(F.when(F.col("n") > 1, F.lit(1))).cast("bigint").alias("readmitted_patient"),
        )
        .orderBy("year")
    )


ADMISSIONS_PER_YEAR_SQL = f"""
WITH s AS (SELECT patient, year(start) AS year, count(*) AS n FROM encounters
           WHERE {q.is_admission()} GROUP BY 1, 2)
SELECT year, CAST(sum(CASE WHEN n = 1 THEN 1 END) AS BIGINT) AS admitted_patient,
       CAST(sum(CASE WHEN n > 1 THEN 1 END) AS BIGINT) AS readmitted_patient
FROM s GROUP BY 1 ORDER BY 1
"""

_PATIENT_READMISSIONS_CTE = f"""
adm AS (SELECT patient, start, stop FROM encounters
        WHERE {q.is_admission()} AND patient IS NOT NULL),
d AS (SELECT patient, min(stop) AS discharge_date, count(*) AS admissions
      FROM adm GROUP BY 1),
pr AS (SELECT d.patient, d.discharge_date, CAST(d.admissions AS BIGINT) AS admissions,
              CAST(count(CASE WHEN a.start BETWEEN d.discharge_date
                              AND d.discharge_date + INTERVAL 30 DAY THEN 1 END) AS BIGINT)
                AS readmissions
       FROM d JOIN adm a ON a.patient = d.patient
       GROUP BY 1, 2, 3)
"""

PATIENT_READMISSIONS_SQL = f"WITH {_PATIENT_READMISSIONS_CTE} SELECT * FROM pr"


def readmission_rate_30d(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Readmission rate from each patient's earliest discharge, counting matches.

    A patient with n admissions inside the window adds n to the readmitted
    total and max(n, 1) to the discharged total (the left-join row count).
    """
    per_patient = patient_readmissions(encounters, days)
    totals = per_patient.agg(
        F.sum(F.greatest(F.col("readmissions"), F.lit(1))).alias("total_discharged"),
        F.sum("readmissions").alias("total_readmitted"),
    )
    return totals.select(
        F.coalesce(F.col("total_discharged"), F.lit(0)).cast("bigint").alias("total_discharged"),
        F.coalesce(F.col("total_readmitted"), F.lit(0)).cast("bigint").alias("total_readmitted"),
        ratio("total_readmitted", "total_discharged", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    )


READMISSION_RATE_30D_SQL = f"""
WITH {_PATIENT_READMISSIONS_CTE},
t AS (SELECT coalesce(sum(greatest(readmissions, 1)), 0) AS total_discharged,
             coalesce(sum(readmissions), 0) AS total_readmitted FROM pr)
SELECT CAST(total_discharged AS BIGINT) AS total_discharged,
       CAST(total_readmitted AS BIGINT) AS total_readmitted,
       {q.percent_count('total_readmitted', 'total_discharged')} AS readmission_rate
FROM t
"""


def readmission_rate_by_age_group(encounters: DataFrame, patients: DataFrame,
                                  as_of=None, days: int = READMISSION_DAYS) -> DataFrame:
    """Readmission rate per age band, counting distinct patients.

    Only patients present in the patients table count.  The band is worked
    out once per patient and joined to the one-row-per-patient readmission
    summary, so admissions are never multiplied by a patient's visits.
    """
    per_patient = patient_readmissions(encounters, days)
    bands = patient_ages(patients, as_of).select(F.col("id").alias("patient"), "age_group")
    grouped = per_patient.join(bands, "patient").groupBy("age_group").agg(
        F.count(F.lit(1)).alias("total_discharged"),
        F.count_if(F.col("readmissions") > 0).alias("total_readmitted"),
    )
    return grouped.select(
        "age_group", "total_discharged", "total_readmitted",
        ratio("total_readmitted", "total_discharged", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    ).orderBy("age_group")


READMISSION_RATE_BY_AGE_GROUP_SQL = f"""
WITH {_PATIENT_READMISSIONS_CTE},
b AS (SELECT id, {q.band(q.age())} AS age_group FROM patients),
s AS (SELECT b.age_group, count(*) AS total_discharged,
             count(CASE WHEN pr.readmissions > 0 THEN 1 END) AS total_readmitted
      FROM pr JOIN b ON b.id = pr.patient GROUP BY 1)
SELECT age_group, CAST(total_discharged AS BIGINT) AS total_discharged,
       CAST(total_readmitted AS BIGINT) AS total_readmitted,
       {q.percent_count('total_readmitted', 'total_discharged')} AS readmission_rate
FROM s ORDER BY 1
"""

_EACH_STAY_CTE = f"""
adm AS (SELECT DISTINCT ON (id) id, patient, start, stop FROM encounters
        WHERE {q.is_admission()} AND patient IS NOT NULL),
es AS (SELECT a.id, a.patient, a.stop,
              (SELECT min(b.start) FROM adm b
               WHERE b.patient = a.patient AND b.id <> a.id AND b.start >= a.stop) AS next_start
       FROM adm a WHERE a.stop IS NOT NULL),
each_stay AS (SELECT id, patient, stop, next_start,
                     coalesce(next_start <= stop + INTERVAL 30 DAY, false) AS readmitted_30d
              FROM es)
"""

READMISSIONS_EACH_STAY_SQL = f"WITH {_EACH_STAY_CTE} SELECT * FROM each_stay"


def readmission_rate_by_year(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per discharge year: index stays, those readmitted within 30 days, and the rate."""
    stays = readmissions_each_stay(encounters, days)
    grouped = stays.groupBy(start_year("stop").alias("year")).agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count_if("readmitted_30d").alias("readmitted"),
    )
    return grouped.select(
        "year", "index_stays", "readmitted",
        ratio("readmitted", "index_stays", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    ).orderBy("year")


READMISSION_RATE_BY_YEAR_SQL = f"""
WITH {_EACH_STAY_CTE},
s AS (SELECT year(stop) AS year, count(*) AS index_stays,
             count(CASE WHEN readmitted_30d THEN 1 END) AS readmitted FROM each_stay GROUP BY 1)
SELECT year, CAST(index_stays AS BIGINT) AS index_stays, CAST(readmitted AS BIGINT) AS readmitted,
       {q.percent_count('readmitted', 'index_stays')} AS readmission_rate
FROM s ORDER BY 1
"""


def readmission_rate_by_payer(encounters: DataFrame, payers: DataFrame,
                              days: int = READMISSION_DAYS) -> DataFrame:
    """Per insurer name of the index stay: index stays, readmitted, and the rate.

    Stays whose payer is NULL or unknown form the group with name NULL.
    """
    stays = readmissions_each_stay(encounters, days, carry=("payer",))
    names = payers.select(F.col("id").alias("payer"), "name")
    named = stays.join(names, "payer", "left")
    grouped = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count_if("readmitted_30d").alias("readmitted"),
    )
    return grouped.select(
        "name", "index_stays", "readmitted",
        ratio("readmitted", "index_stays", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    ).orderBy(F.desc("readmission_rate"), F.asc("name"))


READMISSION_RATE_BY_PAYER_SQL = f"""
WITH {_EACH_STAY_CTE},
ep AS (SELECT DISTINCT ON (id) id, payer FROM encounters),
s AS (SELECT p.name, count(*) AS index_stays,
             count(CASE WHEN es.readmitted_30d THEN 1 END) AS readmitted
      FROM each_stay es LEFT JOIN ep ON ep.id = es.id LEFT JOIN payers p ON p.id = ep.payer
      GROUP BY 1)
SELECT name, CAST(index_stays AS BIGINT) AS index_stays, CAST(readmitted AS BIGINT) AS readmitted,
       {q.percent_count('readmitted', 'index_stays')} AS readmission_rate
FROM s ORDER BY 4 DESC, 1
"""


STREAM_READMISSION_ALERTS_SQL = f"""
WITH adm AS (SELECT DISTINCT ON (id) id, patient, start, stop FROM encounters
             WHERE {q.is_admission()} AND patient IS NOT NULL),
c AS (SELECT a.id, a.patient, a.start, b.id AS bid, b.stop AS bstop FROM adm a JOIN adm b
      ON b.patient = a.patient AND b.id <> a.id AND b.stop IS NOT NULL
      AND b.stop <= a.start AND a.start <= b.stop + INTERVAL 30 DAY)
SELECT id, patient, start, arg_max(bid, (bstop, bid)) AS prior_id, max(bstop) AS prior_stop
FROM c GROUP BY 1, 2, 3
"""

STREAM_DAILY_ADMISSIONS_SQL = f"""
WITH adm AS (SELECT DISTINCT ON (id) id, patient, CAST(start AS DATE) AS day FROM encounters
             WHERE {q.is_admission()})
SELECT day, CAST(count(*) AS BIGINT) AS admissions, CAST(count(DISTINCT patient) AS BIGINT) AS patients
FROM adm GROUP BY 1
"""


def readmission_rate_by_class(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per encounter class of the index stay: index stays, readmitted, and the rate.

    Built on the per-stay readmission flags; the class is the index
    admission's own, as stored (NULL is a group).
    """
    stays = readmissions_each_stay(encounters, days, carry=("encounterclass",))
    grouped = stays.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count_if("readmitted_30d").alias("readmitted"),
    )
    return grouped.select(
        "encounterclass", "index_stays", "readmitted",
        ratio("readmitted", "index_stays", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    ).orderBy(F.desc("readmission_rate"), F.asc("encounterclass"))


READMISSION_RATE_BY_CLASS_SQL = f"""
WITH {_EACH_STAY_CTE},
ec AS (SELECT DISTINCT ON (id) id, encounterclass FROM encounters),
s AS (SELECT ec.encounterclass, count(*) AS index_stays,
             count(CASE WHEN es.readmitted_30d THEN 1 END) AS readmitted
      FROM each_stay es LEFT JOIN ec ON ec.id = es.id GROUP BY 1)
SELECT encounterclass, CAST(index_stays AS BIGINT) AS index_stays,
       CAST(readmitted AS BIGINT) AS readmitted,
       {q.percent_count('readmitted', 'index_stays')} AS readmission_rate
FROM s ORDER BY 4 DESC, 1
"""


def readmission_rate_by_month_of_discharge(encounters: DataFrame,
                                           days: int = READMISSION_DAYS) -> DataFrame:
    """Per calendar month of discharge: index stays, readmitted within 30 days, rate."""
    stays = readmissions_each_stay(encounters, days)
    grouped = stays.groupBy(F.trunc(F.col("stop").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count_if("readmitted_30d").alias("readmitted"),
    )
    return grouped.select(
        "month", "index_stays", "readmitted",
        ratio("readmitted", "index_stays", scale=100, num="int", den="int")
        .alias("readmission_rate"),
    ).orderBy("month")


READMISSION_RATE_BY_MONTH_OF_DISCHARGE_SQL = f"""
WITH {_EACH_STAY_CTE},
s AS (SELECT CAST(date_trunc('month', stop) AS DATE) AS month, count(*) AS index_stays,
             count(CASE WHEN readmitted_30d THEN 1 END) AS readmitted FROM each_stay GROUP BY 1)
SELECT month, CAST(index_stays AS BIGINT) AS index_stays, CAST(readmitted AS BIGINT) AS readmitted,
       {q.percent_count('readmitted', 'index_stays')} AS readmission_rate
FROM s ORDER BY 1
"""


def mortality_30d_by_diagnosis(encounters: DataFrame, patients: DataFrame, days: int = 30) -> DataFrame:
    """Per diagnosis behind an admission, the percent whose patient died within ``days`` of it."""
    stays = encounters.filter(is_admission("description")).select("id", "patient", "start", "reasoncode").distinct()
    died = F.datediff("deathdate", F.to_date("start")).between(0, days)
    return stays.join(patients.select(F.col("id").alias("patient"), "deathdate"), "patient").groupBy("reasoncode").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(died).alias("deaths"),
    ).withColumn("mortality_rate", ratio("deaths", "admissions", scale=100, num="int", den="int"))


MORTALITY_30D_BY_DIAGNOSIS_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters WHERE lower(description) LIKE '%admission%'),
n AS (SELECT reasoncode, count(*) AS admissions,
             count(*) FILTER (date_diff('day', CAST(start AS DATE), deathdate) BETWEEN 0 AND 30) AS deaths
      FROM e JOIN patients ON patients.id = e.patient GROUP BY 1)
SELECT *, round(deaths * 100.0 / admissions, 2) AS mortality_rate FROM n
"""


def time_to_readmission(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Share of discharged patients not yet readmitted after each day (Kaplan-Meier).

    Each stay is followed until its patient's death or the last start in the
    table.  Until then a patient who hasn't come back counts as at risk, and after
    that no longer, so open follow-ups neither raise nor lower the curve.  There is
    one row per encounter class and day with a readmission.
    """
    last_day = encounters.select(F.max(F.to_date("start"))).scalar()
    stays = readmissions_each_stay(encounters, carry=("encounterclass",))
    deaths = patients.filter("deathdate is not null").groupBy(F.col("id").alias("patient")).agg(F.min("deathdate").alias("death"))
    left = F.to_date("stop")
    followed = stays.join(deaths, "patient", "left").withColumn("until", F.least("death", last_day)).filter(F.col("until") >= left)
    back = F.coalesce(F.to_date("next_start") <= F.col("until"), F.lit(False))
    days = followed.groupBy("encounterclass", F.datediff(F.when(back, F.to_date("next_start")).otherwise(F.col("until")), left).alias("day")).agg(
        F.count("*").alias("n"), F.count_if(back).alias("readmitted"))
    later = Window.partitionBy("encounterclass").orderBy(F.desc("day"))
    until_now = Window.partitionBy("encounterclass").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("n").over(later)).filter("readmitted > 0")
    return at_risk.select(
        "encounterclass", F.col("day").cast("bigint").alias("day"), "at_risk", "readmitted",
        F.product(1 - F.col("readmitted") / F.col("at_risk")).over(until_now).alias("not_readmitted"))


TIME_TO_READMISSION_SQL = f"""
WITH s AS ({READMISSIONS_EACH_STAY_SQL}),
f AS (SELECT e.encounterclass, CAST(s.stop AS DATE) AS d0, CAST(s.next_start AS DATE) AS d1,
             least(p.deathdate, (SELECT CAST(max(start) AS DATE) FROM encounters)) AS until
      FROM s JOIN (SELECT DISTINCT ON (id) * FROM encounters) e ON e.id = s.id
      LEFT JOIN (SELECT id, min(deathdate) AS deathdate FROM patients GROUP BY 1) p ON p.id = s.patient),
g AS (SELECT encounterclass, coalesce(d1 <= until, false) AS back, CASE WHEN d1 <= until THEN d1 ELSE until END - d0 AS day FROM f WHERE until >= d0),
r AS (SELECT encounterclass, day, count(*) AS readmitted FROM g WHERE back GROUP BY 1, 2),
a AS (SELECT r.*, (SELECT count(*) FROM g WHERE g.encounterclass IS NOT DISTINCT FROM r.encounterclass AND g.day >= r.day) AS at_risk FROM r)
SELECT encounterclass, day, at_risk, readmitted, product(1 - readmitted / at_risk) OVER (PARTITION BY encounterclass ORDER BY day) AS not_readmitted
FROM a
"""
