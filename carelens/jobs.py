"""Runnable jobs: read the hospital tables from a folder and build one report.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``encounters.parquet``, ``patients.parquet``, ``payers.parquet``,
``procedures.parquet`` and ``encounter_changes.parquet``, and returns the
report as a lazy DataFrame.  Reports that depend on ages also take the date
``as_of`` which they are measured at.  Jobs that maintain stored tables write them
under :func:`carelens.session.table_location`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans import (
    coverage,
    demographics,
    history,
    master,
    modeling,
    operations,
    procedures_report,
    publishing,
    quality,
    readmission,
    research,
    revenue,
    utilization,
)
from carelens.operators import readmission as readmission_ops
from carelens.operators.monthly_patients import MonthlyPatients
from carelens.session import table_location
from carelens.streaming import jobs as streams
from carelens.sources import loaders
from carelens.sources.storage import is_directory
from carelens.sources.tables import HospitalTables


def _t(spark: SparkSession, data_dir: str) -> HospitalTables:
    return HospitalTables(spark, data_dir)


# Utilisation
def patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per calendar year of encounter start, year ascending."""
    return utilization.patients_per_year(_t(spark, data_dir).encounters)


def distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-NULL patient values that ever had an encounter."""
    return utilization.distinct_patients(_t(spark, data_dir).encounters)


def visit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per encounter description."""
    return utilization.visit_reasons(_t(spark, data_dir).encounters)


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole hours of stay for all visits, admissions and other visits."""
    return utilization.length_of_stay(_t(spark, data_dir).encounters)


# Revenue
def revenue_by_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter class: visits, cost, coverage, patient payment, percent covered."""
    return revenue.revenue_by_encounter_class(_t(spark, data_dir).encounters)


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital-wide billed cost, payer coverage and patient payment."""
    return revenue.revenue_totals(_t(spark, data_dir).encounters)


def revenue_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class measures per encounter description, only rows with positive cost."""
    return revenue.revenue_by_description(_t(spark, data_dir).encounters)


def avg_visit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean billed cost over all encounter rows, zero-cost rows and copies included."""
    return revenue.avg_visit_cost(_t(spark, data_dir).encounters)


def avg_cost_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean billed cost and mean (non-NULL) coverage per encounter description."""
    return revenue.avg_cost_by_description(_t(spark, data_dir).encounters)


# Coverage
def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters with zero and with positive coverage, and the covered fraction."""
    return coverage.coverage_counts(_t(spark, data_dir).encounters)


def coverage_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure description: procedures on uncovered and on covered encounters."""
    t = _t(spark, data_dir)
    return coverage.coverage_by_procedure(t.encounters, t.procedures)


def cost_cover_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all billed cost paid by payers, rounded to 2 places *then* times 100."""
    return coverage.cost_cover_percent(_t(spark, data_dir).encounters)


def coverage_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of billed cost covered, per insurer name (a ratio of sums)."""
    t = _t(spark, data_dir)
    return coverage.coverage_rate_by_payer(t.encounters, t.payers)


def covered_encounters_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer name: encounters, encounters with positive coverage, and percent."""
    t = _t(spark, data_dir)
    return coverage.covered_encounters_by_payer(t.encounters, t.payers)


# Readmission
def admissions_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, patients admitted exactly once and patients admitted more than once."""
    return readmission.admissions_per_year(_t(spark, data_dir).encounters)


def readmission_rate_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate from each patient's earliest discharge, counting matches."""
    return readmission.readmission_rate_30d(_t(spark, data_dir).encounters)


def readmission_rate_by_age_group(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Readmission rate per age band, counting distinct patients."""
    t = _t(spark, data_dir)
    return readmission.readmission_rate_by_age_group(t.encounters, t.patients, as_of)


def patient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admitted patient: earliest discharge, admissions, and admissions in the window."""
    return readmission_ops.patient_readmissions(_t(spark, data_dir).encounters)


def readmissions_each_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each admission with a stop: the next other admission and the 30-day flag."""
    return readmission_ops.readmissions_each_stay(_t(spark, data_dir).encounters)


def readmission_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharge year: index stays, those readmitted within 30 days, and the rate."""
    return readmission.readmission_rate_by_year(_t(spark, data_dir).encounters)


def readmission_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer name of the index stay: index stays, readmitted, and the rate."""
    t = _t(spark, data_dir)
    return readmission.readmission_rate_by_payer(t.encounters, t.payers)


# Demographics
def cost_by_patient(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per cleaned patient name: mean age over visits, mean cost and mean coverage."""
    t = _t(spark, data_dir)
    return demographics.cost_by_patient(t.encounters, t.patients, as_of)


def cost_by_age_group(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per age band: distinct patients, mean cost, mean coverage, covered fraction."""
    t = _t(spark, data_dir)
    return demographics.cost_by_age_group(t.encounters, t.patients, as_of)


def age_group_descriptions(spark: SparkSession, data_dir: str, as_of=None, age_group: str = "31-40") -> DataFrame:
    """Within one age band, per encounter description: patients, means, fraction."""
    t = _t(spark, data_dir)
    return demographics.age_group_descriptions(t.encounters, t.patients, as_of, age_group)


def cost_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race as stored: distinct patients, mean cost and mean coverage."""
    t = _t(spark, data_dir)
    return demographics.cost_by_race(t.encounters, t.patients)


def cost_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender as stored: distinct patients, mean cost and mean coverage."""
    t = _t(spark, data_dir)
    return demographics.cost_by_gender(t.encounters, t.patients)


def cost_by_race_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (race, gender) pair: distinct patients, mean cost and mean coverage."""
    t = _t(spark, data_dir)
    return demographics.cost_by_race_and_gender(t.encounters, t.patients)


def patient_age_groups(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every patient's calendar-year age and age band as of a date."""
    return demographics.patient_age_groups(_t(spark, data_dir).patients, as_of)


def patient_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both cleaned name forms: characters replaced by spaces, and deleted."""
    return demographics.patient_display_names(_t(spark, data_dir).patients)


def patients_by_age_group(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Registered patients per age band, split into living and deceased."""
    return demographics.patients_by_age_group(_t(spark, data_dir).patients, as_of)


def encounters_with_demographics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per distinct encounter of a known patient, with age, band, race, gender."""
    t = _t(spark, data_dir)
    return demographics.encounters_with_demographics(t.encounters, t.patients, as_of)


# Visits over time
def encounter_stay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours of stay and the admission flag for every distinct encounter."""
    return utilization.encounter_stay_hours(_t(spark, data_dir).encounters)


def length_of_stay_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter class: visits with a stop, mean and longest whole-hour stay."""
    return utilization.length_of_stay_by_class(_t(spark, data_dir).encounters)


def monthly_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (month of start, encounter class): visits, distinct patients, admissions."""
    return utilization.monthly_encounter_volume(_t(spark, data_dir).encounters)


def hourly_arrivals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency arrivals by ISO weekday (1 = Monday) and hour of start, with mean cost."""
    return utilization.hourly_arrivals_by_weekday(_t(spark, data_dir).encounters)


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted stays present on each calendar day, with that day's admissions and discharges."""
    return utilization.daily_inpatient_census(_t(spark, data_dir).encounters)


def patient_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient value: visits, admissions, first and last visit, money."""
    return utilization.patient_encounter_summary(_t(spark, data_dir).encounters)


def visit_sequence_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits numbered in (start, id) order, with hours since the previous."""
    return utilization.visit_sequence_and_gaps(_t(spark, data_dir).encounters)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each patient's overlapping or closely following visits into episodes."""
    return utilization.care_episodes(_t(spark, data_dir).encounters)


def approx_patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per start year with a HyperLogLog++ sketch."""
    return utilization.approx_patients_per_year(_t(spark, data_dir).encounters)


def approx_stay_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of whole-hour stays per class."""
    return utilization.approx_stay_hours_quantiles(_t(spark, data_dir).encounters)


# Revenue over time
def yoy_revenue_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly billed cost per class with the change against the previous year."""
    return revenue.yoy_revenue_by_class(_t(spark, data_dir).encounters)


def top_patients_by_out_of_pocket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k patients who paid the most themselves, ranked 1..k without gaps."""
    return revenue.top_patients_by_out_of_pocket(_t(spark, data_dir).encounters)


def approx_cost_quantiles_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of billed cost per description."""
    return revenue.approx_cost_quantiles_by_description(_t(spark, data_dir).encounters)


def payer_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, each insurer name's share of the year's distinct encounters."""
    t = _t(spark, data_dir)
    return coverage.payer_mix_by_year(t.encounters, t.payers)


# Procedures
def procedure_cost_by_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter with procedures: procedure rows, distinct codes, list cost, claim cost."""
    t = _t(spark, data_dir)
    return procedures_report.procedure_cost_by_encounter(t.encounters, t.procedures)


def procedure_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year of procedure start, code): rows, distinct encounters and patients, cost."""
    return procedures_report.procedure_volume_by_year(_t(spark, data_dir).procedures)


def procedure_cost_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per procedure description: how often it was done, total and mean list cost."""
    return procedures_report.procedure_cost_by_description(_t(spark, data_dir).procedures)


def procedure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters in which each unordered pair of different procedure codes occurs."""
    return procedures_report.procedure_pairs(_t(spark, data_dir).procedures)


def encounters_without_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct encounters that no procedure row refers to (an anti-join)."""
    t = _t(spark, data_dir)
    return procedures_report.encounters_without_procedures(t.encounters, t.procedures)


# Change feed
def merge_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored encounters table in place and return it."""
    t = _t(spark, data_dir)
    location = table_location(spark, data_dir, "encounters_current")
    return history.merge_into_store(spark, location, t.encounters, t.encounter_changes)


def encounter_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table (replacing a previous run) and return it."""
    t = _t(spark, data_dir)
    location = table_location(spark, data_dir, "encounter_versions")
    return history.write_version_history(spark, location, t.encounters, t.encounter_changes)


def incremental_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue by class, maintained incrementally from change batches."""
    t = _t(spark, data_dir)
    rollup = history.RevenueRollup(spark, table_location(spark, data_dir, "yearly_revenue_rollup"))
    if not rollup.initialised():
        rollup.initialise(t.encounters)
    rollup.apply(t.encounter_changes)
    return rollup.table()


# Loads
def _load(spark: SparkSession, data_dir: str, name: str, clean, bad) -> DataFrame:
    return loaders.load(spark, clean, bad, table_location(spark, data_dir, f"clean/{name}"),
                        table_location(spark, data_dir, f"quarantine/{name}"))


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw encounter export into the clean table, quarantining invalid rows."""
    clean, bad = loaders.clean_encounters(_t(spark, data_dir).encounters)
    return _load(spark, data_dir, "encounters", clean, bad)


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw patient export, quarantining deaths recorded before births."""
    clean, bad = loaders.clean_patients(_t(spark, data_dir).patients)
    return _load(spark, data_dir, "patients", clean, bad)


def load_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payer file, quarantining rows without id or name."""
    clean, bad = loaders.clean_payers(_t(spark, data_dir).payers)
    return _load(spark, data_dir, "payers", clean, bad)


def load_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw procedure export: copies collapse, unknown encounters are quarantined."""
    t = _t(spark, data_dir)
    clean, bad = loaders.clean_procedures(t.procedures, t.encounters)
    return _load(spark, data_dir, "procedures", clean, bad)


# Quality, audit and identity
def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen (table, rule, bad_rows) rows, every rule present even when 0."""
    t = _t(spark, data_dir)
    return quality.data_quality_report(t.encounters, t.patients, t.payers, t.procedures)


def stratified_encounter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly max(1, round(f * N)) distinct encounters from every class."""
    return operations.stratified_encounter_sample(_t(spark, data_dir).encounters)


def cost_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares line of billed cost on patient age, per class."""
    t = _t(spark, data_dir)
    return operations.cost_age_regression(t.encounters, t.patients)


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient records that probably describe the same person."""
    return operations.patient_identity_clusters(spark, _t(spark, data_dir).patients)


# Streams over the export folder (each run picks up files not yet processed)
def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = table_location(spark, data_dir, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def _table_files(spark: SparkSession, data_dir: str, table: str) -> streams.StreamSource:
    """Watch a table stored as one Parquet file, or as a folder of files."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return streams.StreamSource(path)
    return streams.StreamSource(data_dir, f"{table}.parquet")


def _encounter_files(spark: SparkSession, data_dir: str) -> streams.StreamSource:
    return _table_files(spark, data_dir, "encounters")


def stream_load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest encounter files into the clean table, exactly once across restarts."""
    out, ckpt = _stream_paths(spark, data_dir, "load_encounters")
    return streams.load_encounters_stream(spark, _encounter_files(spark, data_dir), f"{out}/clean",
                                          f"{out}/quarantine", ckpt)


def stream_daily_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily admissions and distinct patients, late rows updating their day."""
    out, ckpt = _stream_paths(spark, data_dir, "daily_admissions")
    return streams.daily_admissions_stream(spark, _encounter_files(spark, data_dir), out, ckpt)


def stream_revenue_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per encounter class, the full table rewritten after every batch."""
    out, ckpt = _stream_paths(spark, data_dir, "revenue_by_class")
    return streams.revenue_by_class_stream(spark, _encounter_files(spark, data_dir), out, ckpt)


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for admissions within 30 days after another admission's discharge."""
    out, ckpt = _stream_paths(spark, data_dir, "readmission_alerts")
    return streams.readmission_alerts_stream(spark, _encounter_files(spark, data_dir), out, ckpt)


def stream_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored encounters current from the change feed as a stream."""
    out, ckpt = _stream_paths(spark, data_dir, "encounter_changes")
    source = _table_files(spark, data_dir, "encounter_changes")
    return streams.encounter_changes_stream(spark, source, out, _t(spark, data_dir).encounters,
                                            ckpt)


def stream_emergency_arrivals_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly emergency arrivals, each hour closed once the watermark passes it."""
    out, ckpt = _stream_paths(spark, data_dir, "emergency_arrivals")
    return streams.emergency_arrivals_windowed(spark, _encounter_files(spark, data_dir), out, ckpt)


# Publishing and models
def encounter_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide encounter table, partitioned by start year, and return it."""
    t = _t(spark, data_dir)
    mart = publishing.encounter_mart(t.encounters, t.patients, t.payers, t.procedures)
    return publishing.write_encounter_mart(
        spark, table_location(spark, data_dir, "encounter_mart"), mart)


def publish_hospital_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the twenty-two analyses, write each to its own table and list the row counts."""
    t = _t(spark, data_dir)
    return publishing.publish_hospital_report(
        spark, table_location(spark, data_dir, "hospital_report"),
        t.encounters, t.patients, t.payers, t.procedures, as_of)


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model of 30-day readmission and score every admission."""
    t = _t(spark, data_dir)
    return modeling.readmission_risk_model(t.encounters, t.patients, t.payers)


def patient_utilization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registered patients into k utilisation segments with k-means."""
    t = _t(spark, data_dir)
    return modeling.patient_utilization_segments(t.encounters, t.patients)


def readmission_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter class of the index stay: index stays, readmitted, and the rate."""
    return readmission.readmission_rate_by_class(_t(spark, data_dir).encounters)


def episode_cost_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter class of an episode's opening visit: episodes, visits, cost, length."""
    return utilization.episode_cost_by_class(_t(spark, data_dir).encounters)


def uncovered_cost_share_by_payer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start year and insurer name: the share of billed cost on uncovered visits."""
    t = _t(spark, data_dir)
    return coverage.uncovered_cost_share_by_payer_year(t.encounters, t.payers)


def length_of_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose whole-hour stay exceeds their class's 99th percentile."""
    return utilization.length_of_stay_outliers(_t(spark, data_dir).encounters)


def readmission_rate_by_month_of_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of discharge: index stays, readmitted within 30 days, rate."""
    return readmission.readmission_rate_by_month_of_discharge(_t(spark, data_dir).encounters)


def procedure_cost_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter class: billed cost, procedure list cost, and the list cost's share."""
    t = _t(spark, data_dir)
    return procedures_report.procedure_cost_share_by_class(t.encounters, t.procedures)


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first year's patients who come back in each later year."""
    return utilization.patient_retention(_t(spark, data_dir).encounters)


def high_cost_claimants_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients in the top percent of each year's billed cost."""
    return revenue.high_cost_claimants_by_year(_t(spark, data_dir).encounters)


def payer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each patient's insurer changes between visits."""
    t = _t(spark, data_dir)
    return coverage.payer_switches(t.encounters, t.payers)


def mortality_30d_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths within thirty days of admission, per diagnosis."""
    t = _t(spark, data_dir)
    return readmission.mortality_30d_by_diagnosis(t.encounters, t.patients)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and patients by year, class and insurer, with all subtotals."""
    t = _t(spark, data_dir)
    return revenue.revenue_cube(t.encounters, t.payers)


def encounter_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the change feed did to each encounter, and its cost before and after."""
    t = _t(spark, data_dir)
    return history.encounter_change_audit(t.encounters, t.encounter_changes)


def deidentified_extract(spark: SparkSession, data_dir: str, as_of=None, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write an extract of encounters for research, without identities."""
    t = _t(spark, data_dir)
    return research.write_extract(spark, table_location(spark, data_dir, "deidentified_extract"),
                                  research.deidentified_extract(t.encounters, t.patients, as_of, k, secret))


def merge_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records of one person, move their encounters, and sum each person up."""
    t = _t(spark, data_dir)
    return master.merge_duplicate_patients(spark, table_location(spark, data_dir, "merged_patients"), t.patients, t.encounters)


def publish_catalog_tables(spark: SparkSession, data_dir: str, schema: str = "hospital") -> DataFrame:
    """Save the hospital tables in the catalog, where reports find them as ``catalog:<schema>``."""
    t = _t(spark, data_dir)
    tables = {name: t.table(name) for name in ("encounters", "patients", "payers", "procedures")}
    return publishing.publish_catalog_tables(spark, table_location(spark, data_dir, f"catalog/{schema}"), tables, schema)


def forecast_monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected admissions per class for the twelve months after the data ends."""
    return modeling.forecast_monthly_admissions(_t(spark, data_dir).encounters)


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharged patients not yet readmitted, per class and day."""
    t = _t(spark, data_dir)
    return readmission.time_to_readmission(t.encounters, t.patients)


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue as it was known at the end of every month with changes."""
    t = _t(spark, data_dir)
    return history.revenue_as_known(t.encounters, t.encounter_changes)


def similar_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of patient names that differ by at most two typing steps."""
    return operations.similar_patient_names(_t(spark, data_dir).patients)


def active_patients_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each month's patients, and estimate those of every twelve months."""
    store = MonthlyPatients(spark, table_location(spark, data_dir, "monthly_patients"))
    store.rebuild(_t(spark, data_dir).encounters)
    return store.active()


def stream_time_to_first_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's wait for its first procedure, kept current from two streams."""
    out, ckpt = _stream_paths(spark, data_dir, "time_to_first_procedure")
    return streams.time_to_first_procedure_stream(
        spark, _encounter_files(spark, data_dir), _table_files(spark, data_dir, "procedures"), out, ckpt)
