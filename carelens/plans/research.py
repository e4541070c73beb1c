"""Extracts for research, without anything that identifies a patient."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import start_year, stay_hours
from carelens.operators.demographics import patient_attributes

#: What an outsider may know of a patient and look for in the extract.
QUASI_IDENTIFIERS = ["age_group", "race", "gender"]


def pseudonym(value: str | Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits.

    Without the secret it can't be worked out from the text, nor can guesses be
    tried.  Query plans hold the key, so event logs of the run are as secret as it is.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(value) if isinstance(value, str) else value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def deidentified_extract(encounters: DataFrame, patients: DataFrame, as_of=None, k: int = 5, secret: str | bytes | None = None) -> DataFrame:
    """One row per encounter of a known patient, unless the patient stands out.

    At least ``k`` patients with encounters must share an age group, race and gender,
    or all their encounters are held back.  ``patient_key`` tells patients apart.
    The same secret gives the same keys again; without one, a new secret is drawn
    and forgotten, so that nobody can link the keys to patients.
    """
    secret = secrets.token_bytes(32) if secret is None else secret.encode() if isinstance(secret, str) else secret
    seen = encounters.select("patient").distinct()
    people = patient_attributes(patients, as_of).select("patient", *QUASI_IDENTIFIERS).join(seen, "patient", "left_semi")
    common = people.groupBy(*QUASI_IDENTIFIERS).agg(F.count_distinct("patient").alias("n")).filter(F.col("n") >= k)
    alike = [people[c].eqNullSafe(common[c]) for c in QUASI_IDENTIFIERS]
    kept = people.join(common, alike, "left_semi")
    visits = encounters.select(
        "id", "start", "stop", "patient", "encounterclass", "code", "reasoncode", "total_claim_cost", "payer_coverage").distinct()
    return visits.join(kept, "patient").select(
        pseudonym("patient", secret).alias("patient_key"), *QUASI_IDENTIFIERS, start_year("start").alias("year"), "encounterclass", "code",
        "reasoncode", stay_hours("start", "stop").alias("stay_hours"), "total_claim_cost", "payer_coverage")


def write_extract(spark: SparkSession, path: str, extract: DataFrame) -> DataFrame:
    """Write the extract in place of the one before, and return it.

    Rows are dealt out by patient key, so their order tells nothing about the source."""
    extract.repartition("patient_key").sortWithinPartitions("patient_key", "year").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
