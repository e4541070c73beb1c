"""Column expressions shared by the reports."""

from carelens.functions.columns import (
    AGE_BANDS,
    DEFAULT_AS_OF,
    age_group,
    compact_name,
    is_admission,
    patient_age,
    patient_name,
    stay_hours,
    start_year,
)
from carelens.functions.numeric import mean, money, ratio

__all__ = [
    "AGE_BANDS",
    "DEFAULT_AS_OF",
    "age_group",
    "compact_name",
    "is_admission",
    "mean",
    "money",
    "patient_age",
    "patient_name",
    "ratio",
    "stay_hours",
    "start_year",
]
