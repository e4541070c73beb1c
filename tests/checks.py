"""Which reports have an independent DuckDB statement, and where it lives."""

from __future__ import annotations

import importlib

MODULES = [
    "carelens.plans.utilization",
    "carelens.plans.revenue",
    "carelens.plans.coverage",
    "carelens.plans.readmission",
    "carelens.plans.demographics",
    "carelens.plans.procedures_report",
    "carelens.plans.history",
    "carelens.plans.quality",
    "carelens.plans.operations",
    "carelens.plans.publishing",
    "carelens.plans.master",
    "carelens.sources.loaders",
]

# Reports whose rows must also come back in a stated order.
ORDERED = {
    "patients_per_year", "revenue_by_encounter_class", "revenue_by_description", "visit_reasons",
    "admissions_per_year", "readmission_rate_by_age_group", "avg_cost_by_description",
    "coverage_by_procedure", "coverage_rate_by_payer", "covered_encounters_by_payer",
    "cost_by_patient", "cost_by_age_group", "age_group_descriptions", "cost_by_race",
    "cost_by_gender", "top_patients_by_out_of_pocket", "readmission_rate_by_class",
    "episode_cost_by_class", "readmission_rate_by_month_of_discharge",
    "procedure_cost_share_by_class",
}

# Reports that keep stored state between runs; they are checked separately.
STATEFUL = {
    "merge_encounter_changes", "encounter_versions", "incremental_revenue_refresh",
    "load_encounters", "load_patients", "load_payers", "load_procedures", "encounter_mart",
    "merge_duplicate_patients", "publish_catalog_tables",
    "stream_load_encounters", "stream_daily_admissions", "stream_revenue_by_class",
    "stream_readmission_alerts", "stream_encounter_changes", "stream_time_to_first_procedure",
}


def statements() -> dict[str, str]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for key, value in vars(module).items():
            if key.endswith("_SQL") and isinstance(value, str):
                found[key[:-4].lower()] = value
    return found
