"""Cost and coverage by patient name, age band, race and gender.

Every report here joins encounters to patients.  Encounters are first
summed per patient (visits, cost, coverage), so the join is between two
patient-grain relations and a patient with a very large share of the visits
costs one row.  Encounter-weighted means are then recovered exactly from the
sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import age_group as band_of
from carelens.functions.columns import patient_age
from carelens.functions.numeric import mean
from carelens.operators.demographics import patient_ages, patient_attributes, with_demographics
from carelens.operators.measures import cost_profile, patient_cost_totals
from carelens.plans import sqltext as q

DEFAULT_BAND = "31-40"


def _joined(encounters: DataFrame, patients: DataFrame, as_of=None,
            extra_keys: list[str] | None = None) -> DataFrame:
    return patient_cost_totals(encounters, extra_keys).join(
        patient_attributes(patients, as_of), "patient")


def _profile_sql(key: str, fraction: bool, where: str = "", order: str = "") -> str:
    frac = (f", {q.fraction_money('sum(e.payer_coverage)', 'sum(e.total_claim_cost)')}"
            f" AS coverage_percent") if fraction else ""
    return f"""
WITH p AS (SELECT id, {q.band(q.age())} AS age_group, race, gender FROM patients)
SELECT {key}, CAST(count(DISTINCT e.patient) AS BIGINT) AS patient_count,
       {q.mean_money('sum(e.total_claim_cost)', 'count(*)')} AS avg_cost,
       {q.mean_money('sum(e.payer_coverage)', 'count(e.payer_coverage)')} AS avg_coverage{frac}
FROM encounters e JOIN p ON p.id = e.patient {where}
GROUP BY {key} {order}
"""


def cost_by_patient(encounters: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Per cleaned patient name: mean age over visits, mean cost and mean coverage.

    Namesakes merge, and a NULL name is a group.  ``age`` is the unrounded
    encounter-weighted mean of the patients' ages, ignoring NULL ages.
    """
    joined = _joined(encounters, patients, as_of)
    weighted_age = F.when(F.col("age").isNotNull(), F.col("age") * F.col("visits"))
    aged_visits = F.when(F.col("age").isNotNull(), F.col("visits"))
    grouped = joined.groupBy("patient_name").agg(
        F.sum(weighted_age).alias("age_sum"), F.sum(aged_visits).alias("age_n"),
        F.sum("visits").alias("n"), F.sum("cost_sum").alias("c"),
        F.sum("coverage_sum").alias("v"), F.sum("coverage_rows").alias("vn"),
    )
    # The mean age is reported unrounded: one double division of the exact
    # integer sum by the count, the correctly rounded value of the mean.
    mean_age = F.try_divide(F.col("age_sum").cast("double"), F.col("age_n").cast("double"))
    return grouped.select(
        "patient_name",
        mean_age.alias("age"),
        mean("c", "n").alias("avg_cost"),
        mean("v", "vn").alias("avg_coverage"),
    ).orderBy(F.desc("avg_cost"), F.asc("patient_name"))


_CLEAN = "regexp_replace({c}, '[^a-zA-Z \\t\\n\\r\\f]', ' ', 'g')"

COST_BY_PATIENT_SQL = f"""
WITH p AS (SELECT id, {_CLEAN.format(c='first')} || ' ' || {_CLEAN.format(c='last')} AS patient_name,
                  {q.age()} AS age FROM patients)
SELECT p.patient_name, avg(p.age) AS age,
       {q.mean_money('sum(e.total_claim_cost)', 'count(*)')} AS avg_cost,
       {q.mean_money('sum(e.payer_coverage)', 'count(e.payer_coverage)')} AS avg_coverage
FROM encounters e JOIN p ON p.id = e.patient
GROUP BY 1 ORDER BY 3 DESC, 1
"""


def cost_by_age_group(encounters: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Per age band: distinct patients, mean cost, mean coverage, covered fraction."""
    return cost_profile(_joined(encounters, patients, as_of), ["age_group"]).orderBy("age_group")


COST_BY_AGE_GROUP_SQL = _profile_sql("p.age_group", True, order="ORDER BY 1")


def age_group_descriptions(encounters: DataFrame, patients: DataFrame, as_of=None,
                           age_group: str = DEFAULT_BAND) -> DataFrame:
    """Within one age band, per encounter description: patients, means, fraction.

    The band filter applies to the patient side before the join.
    """
    attrs = patient_attributes(patients, as_of).filter(F.col("age_group") == age_group)
    joined = patient_cost_totals(encounters, ["description"]).join(
        attrs.select("patient"), "patient")
    return cost_profile(joined, ["description"]).orderBy(
        F.desc("avg_cost"), F.asc("description"))


AGE_GROUP_DESCRIPTIONS_SQL = _profile_sql(
    "e.description", True, where="WHERE p.age_group = '31-40'", order="ORDER BY 3 DESC, 1")


def cost_by_race(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per race as stored: distinct patients, mean cost and mean coverage."""
    return cost_profile(_joined(encounters, patients), ["race"], with_fraction=False).orderBy(
        F.desc("avg_cost"), F.asc("race"))


COST_BY_RACE_SQL = _profile_sql("p.race", False, order="ORDER BY 3 DESC, 1")


def cost_by_gender(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per gender as stored: distinct patients, mean cost and mean coverage."""
    return cost_profile(_joined(encounters, patients), ["gender"], with_fraction=False).orderBy(
        F.desc("avg_cost"), F.asc("gender"))


COST_BY_GENDER_SQL = _profile_sql("p.gender", False, order="ORDER BY 3 DESC, 1")


def cost_by_race_and_gender(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per (race, gender) pair: distinct patients, mean cost and mean coverage."""
    return cost_profile(_joined(encounters, patients), ["race", "gender"],
                        with_fraction=False).orderBy("race", "gender")


COST_BY_RACE_AND_GENDER_SQL = _profile_sql("p.race, p.gender", False, order="ORDER BY 1, 2")


def patient_age_groups(patients: DataFrame, as_of=None) -> DataFrame:
    """Every patient's calendar-year age and age band as of a date."""
    return patient_ages(patients, as_of)


PATIENT_AGE_GROUPS_SQL = f"""
SELECT id, CAST({q.age()} AS BIGINT) AS age, {q.band(q.age())} AS age_group FROM patients
"""


def patient_display_names(patients: DataFrame) -> DataFrame:
    """Both cleaned name forms: characters replaced by spaces, and deleted."""
    return patient_attributes(patients).select(
        F.col("patient").alias("id"), "patient_name", "compact_name")


_COMPACT = "regexp_replace({c}, '[^a-zA-Z \\t\\n\\r\\f]', '', 'g')"

PATIENT_DISPLAY_NAMES_SQL = f"""
SELECT id, {_CLEAN.format(c='first')} || ' ' || {_CLEAN.format(c='last')} AS patient_name,
       {_COMPACT.format(c='first')} || ' ' || {_COMPACT.format(c='last')} AS compact_name
FROM patients
"""


def patients_by_age_group(patients: DataFrame, as_of=None) -> DataFrame:
    """Registered patients per age band, split into living and deceased.

    Ages of the deceased stop at death, as in the other age reports.
    """
    banded = patients.select(
        band_of(patient_age("birthdate", "deathdate", as_of)).alias("age_group"),
        F.col("deathdate").isNotNull().alias("dead"),
    )
    grouped = banded.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if("dead").alias("deceased"))
    return grouped.select(
        "age_group", "patients", (F.col("patients") - F.col("deceased")).alias("living"),
        "deceased",
    ).orderBy("age_group")


PATIENTS_BY_AGE_GROUP_SQL = f"""
WITH b AS (SELECT {q.band(q.age())} AS age_group, deathdate IS NOT NULL AS dead FROM patients)
SELECT age_group, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) - count(CASE WHEN dead THEN 1 END) AS BIGINT) AS living,
       CAST(count(CASE WHEN dead THEN 1 END) AS BIGINT) AS deceased
FROM b GROUP BY 1 ORDER BY 1
"""


def encounters_with_demographics(encounters: DataFrame, patients: DataFrame,
                                 as_of=None) -> DataFrame:
    """One row per distinct encounter of a known patient, with age, band, race, gender."""
    distinct = encounters.select(
        "id", "patient", "start", "description", "total_claim_cost", "payer_coverage"
    ).distinct()
    return with_demographics(distinct, patients, as_of).select(
        "id", "patient", "start", "description", "total_claim_cost", "payer_coverage",
        "age", "age_group", "race", "gender")


ENCOUNTERS_WITH_DEMOGRAPHICS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) id, patient, start, description, total_claim_cost,
                  payer_coverage FROM encounters)
SELECT e.id, e.patient, e.start, e.description, e.total_claim_cost, e.payer_coverage,
       CAST({q.age('p.birthdate', 'p.deathdate')} AS BIGINT) AS age,
       {q.band(q.age('p.birthdate', 'p.deathdate'))} AS age_group, p.race, p.gender
FROM e JOIN patients p ON p.id = e.patient
"""
