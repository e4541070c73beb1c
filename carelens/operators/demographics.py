"""Patient attributes the demographic reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import age_group, compact_name, patient_age, patient_name


def patient_ages(patients: DataFrame, as_of=None) -> DataFrame:
    """One row per patient with ``age`` and ``age_group`` as of a date."""
    return patients.select(
        "id",
        patient_age("birthdate", "deathdate", as_of).alias("age"),
    ).withColumn("age_group", age_group("age"))


def patient_attributes(patients: DataFrame, as_of=None) -> DataFrame:
    """Age, band, race, gender and both cleaned name forms per patient id."""
    return patients.select(
        F.col("id").alias("patient"),
        patient_age("birthdate", "deathdate", as_of).alias("age"),
        "race",
        "gender",
        patient_name("first", "last").alias("patient_name"),
        compact_name("first", "last").alias("compact_name"),
    ).withColumn("age_group", age_group("age"))


def with_demographics(encounters: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Encounters with their patient's age, band, race and gender.

    Inner join on ``encounters.patient = patients.id``: encounters of NULL or
    unknown patients drop out.  The patient side is projected to five
    columns before the join so the shuffle carries only what is used.
    """
    attrs = patient_attributes(patients, as_of).select(
        "patient", "age", "age_group", "race", "gender")
    return encounters.filter(F.col("patient").isNotNull()).join(attrs, "patient", "inner")
