"""Declared schemas of the hospital export.

Text ids are UUID-style strings, times are zone-less wall-clock timestamps
and money is ``decimal(18,2)``.  Readers use these schemas instead of
inferring them, so a file whose columns have other types fails on load.
"""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _fields(*pairs):
    return T.StructType([T.StructField(name, kind, True) for name, kind in pairs])


ENCOUNTER_IMAGE = [
    ("start", _TS),
    ("stop", _TS),
    ("patient", T.StringType()),
    ("payer", T.StringType()),
    ("encounterclass", T.StringType()),
    ("code", T.LongType()),
    ("description", T.StringType()),
    ("total_claim_cost", _MONEY),
    ("payer_coverage", _MONEY),
    ("reasoncode", T.LongType()),
    ("reasondescription", T.StringType()),
]

ENCOUNTERS = _fields(("id", T.StringType()), *ENCOUNTER_IMAGE)

PATIENTS = _fields(
    ("id", T.StringType()),
    ("birthdate", T.DateType()),
    ("deathdate", T.DateType()),
    ("prefix", T.StringType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("suffix", T.StringType()),
    ("marital", T.StringType()),
    ("race", T.StringType()),
    ("ethnicity", T.StringType()),
    ("gender", T.StringType()),
    ("city", T.StringType()),
    ("zip", T.StringType()),
)

PAYERS = _fields(
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("zip", T.StringType()),
    ("phone", T.StringType()),
)

PROCEDURES = _fields(
    ("encounter", T.StringType()),
    ("patient", T.StringType()),
    ("start", _TS),
    ("stop", _TS),
    ("code", T.LongType()),
    ("description", T.StringType()),
    ("base_cost", _MONEY),
    ("reasoncode", T.LongType()),
    ("reasondescription", T.StringType()),
)

ENCOUNTER_CHANGES = _fields(
    ("change_id", T.LongType()),
    ("changed_at", _TS),
    ("op", T.StringType()),
    ("id", T.StringType()),
    *ENCOUNTER_IMAGE,
)

SCHEMAS = {
    "encounters": ENCOUNTERS,
    "patients": PATIENTS,
    "payers": PAYERS,
    "procedures": PROCEDURES,
    "encounter_changes": ENCOUNTER_CHANGES,
}

ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTERS.fields]
IMAGE_COLUMNS = [name for name, _ in ENCOUNTER_IMAGE]
