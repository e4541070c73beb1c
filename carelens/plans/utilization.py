"""Who came, how often, why, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import is_admission, start_year, stay_hours
from carelens.functions.numeric import mean, money, ratio
from carelens.operators.timeline import ScanAgg, prefix_scan, time_bucket
from carelens.plans import sqltext as q


def patients_per_year(encounters: DataFrame) -> DataFrame:
    """Distinct patients per calendar year of encounter start, year ascending.

    A year whose encounters all lack a patient reports 0.
    """
    return (
        encounters.groupBy(start_year("start").alias("year"))
        .agg(F.countDistinct("patient").alias("num_patient"))
        .orderBy("year")
    )


PATIENTS_PER_YEAR_SQL = """
SELECT year(start) AS year, CAST(count(DISTINCT patient) AS BIGINT) AS num_patient
FROM encounters GROUP BY 1 ORDER BY 1
"""


def distinct_patients(encounters: DataFrame) -> DataFrame:
    """Number of distinct non-NULL patient values that ever had an encounter."""
    return encounters.agg(F.countDistinct("patient").alias("num_patient"))


DISTINCT_PATIENTS_SQL = """
SELECT CAST(count(DISTINCT patient) AS BIGINT) AS num_patient FROM encounters
"""


def visit_reasons(encounters: DataFrame) -> DataFrame:
    """Visits per encounter description.

    ``num_patient`` counts visits with a known patient, not distinct
    patients: one patient visiting twice adds 2.  Descriptions are grouped
    exactly as stored.
    """
    return (
        encounters.groupBy("description")
        .agg(F.count("patient").alias("num_patient"))
        .orderBy(F.desc("num_patient"), F.asc("description"))
    )


VISIT_REASONS_SQL = """
SELECT description, CAST(count(patient) AS BIGINT) AS num_patient
FROM encounters GROUP BY 1 ORDER BY 2 DESC, 1
"""


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Mean whole hours of stay for all visits, admissions and other visits.

    A visit without stop is left out of every mean; a visit with NULL
    description counts only in the overall mean.
    """
    h = stay_hours("start", "stop")
    adm = is_admission("description")
    totals = encounters.select(h.alias("h"), adm.alias("adm")).agg(
        F.sum("h").alias("all_sum"), F.count("h").alias("all_n"),
        F.sum(F.when(F.col("adm"), F.col("h"))).alias("adm_sum"),
        F.count(F.when(F.col("adm"), F.col("h"))).alias("adm_n"),
        F.sum(F.when(~F.col("adm"), F.col("h"))).alias("oth_sum"),
        F.count(F.when(~F.col("adm"), F.col("h"))).alias("oth_n"),
    )
    return totals.select(
        mean("all_sum", "all_n", total_kind="int").alias("avg_duration"),
        mean("adm_sum", "adm_n", total_kind="int").alias("avg_admitted_duration"),
        mean("oth_sum", "oth_n", total_kind="int").alias("avg_other_duration"),
    )


LENGTH_OF_STAY_SQL = f"""
WITH h AS (SELECT {q.hours()} AS h, {q.is_admission()} AS adm FROM encounters)
SELECT {q.half_up('CAST(sum(h) AS HUGEINT) * 100', 'count(h)')} AS avg_duration,
       {q.half_up('CAST(sum(CASE WHEN adm THEN h END) AS HUGEINT) * 100',
                  'count(CASE WHEN adm THEN h END)')} AS avg_admitted_duration,
       {q.half_up('CAST(sum(CASE WHEN NOT adm THEN h END) AS HUGEINT) * 100',
                  'count(CASE WHEN NOT adm THEN h END)')} AS avg_other_duration
FROM h
"""


def _distinct_encounters(encounters: DataFrame, *columns: str) -> DataFrame:
    """One row per encounter id: rows sharing an id are identical copies, so a
    hash-based distinct over the projected columns collapses them."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return encounters.select(*cols).distinct()


def encounter_stay_hours(encounters: DataFrame) -> DataFrame:
    """Whole hours of stay and the admission flag for every distinct encounter."""
    return _distinct_encounters(encounters, "start", "stop", "description").select(
        "id",
        stay_hours("start", "stop").alias("stay_hours"),
        is_admission("description").alias("is_admission"),
    )


ENCOUNTER_STAY_HOURS_SQL = f"""
SELECT DISTINCT ON (id) id, {q.hours()} AS stay_hours, {q.is_admission()} AS is_admission
FROM encounters
"""


def length_of_stay_by_class(encounters: DataFrame) -> DataFrame:
    """Per encounter class: visits with a stop, mean and longest whole-hour stay."""
    hours = _distinct_encounters(encounters, "encounterclass", "start", "stop").select(
        "encounterclass", stay_hours("start", "stop").alias("h"))
    grouped = hours.groupBy("encounterclass").agg(
        F.count("h").alias("visits"), F.sum("h").alias("h_sum"), F.max("h").alias("max_hours"))
    return grouped.select(
        "encounterclass", "visits",
        mean("h_sum", "visits", total_kind="int").alias("avg_hours"), "max_hours",
    ).orderBy(F.desc("visits"), F.asc("encounterclass"))


LENGTH_OF_STAY_BY_CLASS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) encounterclass, {q.hours()} AS h FROM encounters)
SELECT encounterclass, CAST(count(h) AS BIGINT) AS visits,
       {q.half_up('CAST(sum(h) AS HUGEINT) * 100', 'count(h)')} AS avg_hours,
       max(h) AS max_hours
FROM e GROUP BY 1 ORDER BY 2 DESC, 1
"""


def monthly_encounter_volume(encounters: DataFrame) -> DataFrame:
    """Per (month of start, encounter class): visits, distinct patients, admissions."""
    distinct = _distinct_encounters(encounters, "start", "encounterclass", "patient",
                                    "description")
    grouped = distinct.groupBy(
        F.trunc(F.col("start").cast("date"), "month").alias("month"), "encounterclass"
    ).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient").alias("patients"),
        F.count_if(is_admission("description")).alias("admissions"),
    )
    return grouped.orderBy("month", "encounterclass")


MONTHLY_ENCOUNTER_VOLUME_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters)
SELECT CAST(date_trunc('month', start) AS DATE) AS month, encounterclass,
       CAST(count(*) AS BIGINT) AS encounters, CAST(count(DISTINCT patient) AS BIGINT) AS patients,
       CAST(count(CASE WHEN {q.is_admission()} THEN 1 END) AS BIGINT) AS admissions
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""


def hourly_arrivals_by_weekday(encounters: DataFrame) -> DataFrame:
    """Emergency arrivals by ISO weekday (1 = Monday) and hour of start, with mean cost.

    The class is compared trimmed and without case, so 'EMERGENCY' counts.
    """
    emergency = F.lower(F.trim(F.col("encounterclass"))) == "emergency"
    arrivals = _distinct_encounters(encounters, "encounterclass", "start", "total_claim_cost") \
        .filter(emergency)
    weekday = ((F.dayofweek("start") + 5) % 7 + 1).cast("int")
    grouped = arrivals.groupBy(weekday.alias("weekday"), F.hour("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("total_claim_cost").alias("c"))
    return grouped.select(
        "weekday", "hour", "arrivals", mean("c", "arrivals").alias("avg_cost")
    ).orderBy("weekday", "hour")


HOURLY_ARRIVALS_BY_WEEKDAY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters
           WHERE lower(trim(encounterclass)) = 'emergency')
SELECT CAST(isodow(start) AS INTEGER) AS weekday, CAST(hour(start) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS arrivals,
       {q.mean_money('sum(total_claim_cost)', 'count(*)')} AS avg_cost
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_inpatient_census(encounters: DataFrame) -> DataFrame:
    """Admitted stays present on each calendar day, with that day's admissions and discharges.

    A stay is present on every date from its start date to its stop date
    inclusive.  Stays are counted per first and last date, and only these
    counts expand to one row per date, so the expanded rows depend on the
    dates covered and not on the number of stays.
    """
    stays = _distinct_encounters(encounters, "start", "stop", "description").filter(
        is_admission("description") & F.col("stop").isNotNull()
        & (F.col("stop") >= F.col("start"))
    ).select(F.col("start").cast("date").alias("d0"), F.col("stop").cast("date").alias("d1"))
    days = stays.groupBy("d0", "d1").agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.sequence("d0", "d1")).alias("day"), "d0", "d1", "n")
    return days.groupBy("day").agg(
        F.sum("n").alias("census"),
        F.sum(F.when(F.col("day") == F.col("d0"), F.col("n")).otherwise(0)).alias("admissions"),
        F.sum(F.when(F.col("day") == F.col("d1"), F.col("n")).otherwise(0)).alias("discharges"),
    ).orderBy("day")


DAILY_INPATIENT_CENSUS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (id) CAST(start AS DATE) AS d0, CAST(stop AS DATE) AS d1
           FROM encounters
           WHERE {q.is_admission()} AND stop IS NOT NULL AND stop >= start),
d AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day, d0, d1 FROM s)
SELECT day, CAST(count(*) AS BIGINT) AS census,
       CAST(count(CASE WHEN day = d0 THEN 1 END) AS BIGINT) AS admissions,
       CAST(count(CASE WHEN day = d1 THEN 1 END) AS BIGINT) AS discharges
FROM d GROUP BY 1 ORDER BY 1
"""


def patient_encounter_summary(encounters: DataFrame) -> DataFrame:
    """One row per patient value: visits, admissions, first and last visit, money."""
    distinct = _distinct_encounters(encounters, "patient", "start", "description",
                                    "total_claim_cost", "payer_coverage") \
        .filter(F.col("patient").isNotNull())
    grouped = distinct.groupBy("patient").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(is_admission("description")).alias("admissions"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.sum("total_claim_cost").alias("c"),
        F.sum(F.coalesce(F.col("payer_coverage"), F.lit(0))).alias("v"),
    )
    return grouped.select(
        "patient", "encounters", "admissions", "first_start", "last_start",
        money("c").alias("total_cost"), money("v").alias("total_coverage"),
        money(F.col("c") - F.col("v")).alias("out_of_pocket"),
    )


PATIENT_ENCOUNTER_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters WHERE patient IS NOT NULL)
SELECT patient, CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(CASE WHEN {q.is_admission()} THEN 1 END) AS BIGINT) AS admissions,
       min(start) AS first_start, max(start) AS last_start,
       CAST(sum(total_claim_cost) AS DOUBLE) AS total_cost,
       CAST(sum(coalesce(payer_coverage, 0)) AS DOUBLE) AS total_coverage,
       CAST(sum(total_claim_cost) - sum(coalesce(payer_coverage, 0)) AS DOUBLE) AS out_of_pocket
FROM e GROUP BY 1
"""


def visit_sequence_and_gaps(encounters: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Each patient's visits numbered in (start, id) order, with hours since the previous.

    Uses the bucketed timeline scan: a running count and a running maximum
    of (start, id) over the earlier visits of the same patient.
    """
    visits = _distinct_encounters(encounters, "patient", "start") \
        .filter(F.col("patient").isNotNull()) \
        .withColumn("bucket", time_bucket("start", bucket_seconds))
    scanned = prefix_scan(
        visits, keys=["patient"], order=["start", "id"], bucket="bucket",
        aggs=[ScanAgg("before", "sum", F.lit(1).cast("bigint")),
              ScanAgg("prev", "max", F.struct(F.col("start").alias("s"), F.col("id").alias("i")))],
    )
    return scanned.select(
        "id", "patient",
        (F.col("before") + 1).cast("bigint").alias("visit_number"),
        F.col("prev.i").alias("previous_id"),
        stay_hours(F.col("prev.s"), F.col("start")).alias("hours_since_previous"),
    )


VISIT_SEQUENCE_AND_GAPS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) id, patient, start FROM encounters WHERE patient IS NOT NULL),
w AS (SELECT id, patient, start,
             row_number() OVER (PARTITION BY patient ORDER BY start, id) AS visit_number,
             lag(id) OVER (PARTITION BY patient ORDER BY start, id) AS previous_id,
             lag(start) OVER (PARTITION BY patient ORDER BY start, id) AS prev_start FROM e)
SELECT id, patient, CAST(visit_number AS BIGINT) AS visit_number, previous_id,
       {q.hours('prev_start', 'start')} AS hours_since_previous
FROM w
"""


def care_episodes(encounters: DataFrame, gap_hours: int = 24,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Chain each patient's overlapping or closely following visits into episodes.

    Visits (distinct ids with a patient and a stop not before start) are
    ordered by (start, id).  A visit opens a new episode when it starts more
    than ``gap_hours`` after the latest stop of all earlier visits; since
    each episode's latest stop exceeds every earlier one, that running
    maximum is the current episode's.  A second scan carries the opening
    visit's id forward as the episode id.
    """
    visits = _distinct_encounters(encounters, "patient", "start", "stop", "total_claim_cost") \
        .filter(F.col("patient").isNotNull() & F.col("stop").isNotNull()
                & (F.col("stop") >= F.col("start"))) \
        .withColumn("bucket", time_bucket("start", bucket_seconds))
    reach = prefix_scan(visits, ["patient"], ["start", "id"], "bucket",
                        [ScanAgg("reach", "max", F.col("stop"))])
    gap = F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    opens = reach.withColumn(
        "opens", F.col("reach").isNull() | (F.col("start") > F.col("reach") + gap))
    opener = F.when(F.col("opens"), F.struct(F.col("start").alias("s"), F.col("id").alias("i")))
    labelled = prefix_scan(opens.drop("reach"), ["patient"], ["start", "id"], "bucket",
                           [ScanAgg("episode", "max", opener)], include_current=True,
                           repartition=False)
    return labelled.groupBy(F.col("episode.i").alias("episode_id"), "patient").agg(
        F.min("start").alias("episode_start"),
        F.max("stop").alias("episode_end"),
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_claim_cost").alias("total_cost"),
    )


def approx_patients_per_year(encounters: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Approximate distinct patients per start year with a HyperLogLog++ sketch.

    Each task builds a fixed-size sketch (2^16 registers, about 48 KB), so
    the shuffle carries that much per year whatever the table size.
    ``relative_error`` is the sketch's standard error: at 0.5% an error
    beyond 2% is a four-sigma event.
    """
    return (
        encounters.groupBy(start_year("start").alias("year"))
        .agg(F.approx_count_distinct("patient", rsd=relative_error).alias("approx_patients"))
        .orderBy("year")
    )


def approx_stay_hours_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of whole-hour stays per class.

    ``percentile_approx`` keeps a bounded-size summary per group in every
    task; ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the rows.
    """
    hours = _distinct_encounters(encounters, "encounterclass", "start", "stop") \
        .filter(F.col("stop").isNotNull()) \
        .select("encounterclass", stay_hours("start", "stop").alias("h"))
    q_ = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    grouped = hours.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("n"), q_.alias("q"))
    return grouped.select(
        "encounterclass", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


_EPISODES_CTE = """
v AS (SELECT DISTINCT ON (id) id, patient, start, stop, total_claim_cost FROM encounters
      WHERE patient IS NOT NULL AND stop IS NOT NULL AND stop >= start),
r AS (SELECT *, max(stop) OVER (PARTITION BY patient ORDER BY start, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
o AS (SELECT *, CASE WHEN reach IS NULL OR start > reach + INTERVAL 24 HOUR THEN 1 ELSE 0 END
                AS opens FROM r),
g AS (SELECT *, sum(opens) OVER (PARTITION BY patient ORDER BY start, id
                                 ROWS UNBOUNDED PRECEDING) AS ep FROM o)
"""

CARE_EPISODES_SQL = f"""
WITH {_EPISODES_CTE}
SELECT arg_min(id, (start, id)) AS episode_id, patient, min(start) AS episode_start,
       max(stop) AS episode_end, CAST(count(*) AS BIGINT) AS encounters,
       CAST(sum(total_claim_cost) AS DECIMAL(28,2)) AS total_cost
FROM g GROUP BY patient, ep
"""


def episode_cost_by_class(encounters: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Per encounter class of an episode's opening visit: episodes, visits, cost, length.

    ``mean_cost`` is the exact mean of the episodes' summed billed cost and
    ``mean_hours`` the mean whole-hour span from episode start to end, both
    rounded half away from zero to 2 places.
    """
    episodes = care_episodes(encounters, gap_hours)
    openers = _distinct_encounters(encounters, "encounterclass").select(
        F.col("id").alias("episode_id"), "encounterclass")
    grouped = episodes.join(openers, "episode_id").groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("encounters").alias("visits"),
        F.sum("total_cost").alias("c"),
        F.sum(stay_hours("episode_start", "episode_end")).alias("h"),
    )
    return grouped.select(
        "encounterclass", "episodes", F.col("visits").cast("bigint"),
        mean("c", "episodes").alias("mean_cost"),
        mean("h", "episodes", total_kind="int").alias("mean_hours"),
    ).orderBy(F.desc("episodes"), F.asc("encounterclass"))


EPISODE_COST_BY_CLASS_SQL = f"""
WITH {_EPISODES_CTE},
ep AS (SELECT arg_min(id, (start, id)) AS episode_id, min(start) AS s, max(stop) AS t,
              count(*) AS n, sum(total_claim_cost) AS c FROM g GROUP BY patient, ep),
cls AS (SELECT DISTINCT ON (id) id, encounterclass FROM encounters)
SELECT cls.encounterclass, CAST(count(*) AS BIGINT) AS episodes, CAST(sum(n) AS BIGINT) AS visits,
       {q.mean_money('sum(c)', 'count(*)')} AS mean_cost,
       {q.half_up('CAST(sum(' + q.hours('s', 't') + ') AS HUGEINT) * 100', 'count(*)')} AS mean_hours
FROM ep JOIN cls ON cls.id = ep.episode_id GROUP BY 1 ORDER BY 2 DESC, 1
"""


def length_of_stay_outliers(encounters: DataFrame, q: float = 0.99,
                            accuracy: int = 10_000) -> DataFrame:
    """Distinct encounters whose whole-hour stay exceeds their class's q-quantile.

    The threshold per class comes from ``percentile_approx`` (a bounded
    summary per class and task, rank error 1/``accuracy``); it is one row
    per class, so joining it back is a small-side join.  Stays without a
    stop are not judged.
    """
    stays = _distinct_encounters(encounters, "encounterclass", "start", "stop", "patient") \
        .filter(F.col("stop").isNotNull()) \
        .withColumn("stay_hours", stay_hours("start", "stop"))
    limits = stays.groupBy(F.col("encounterclass").alias("limit_class")).agg(
        F.percentile_approx("stay_hours", q, accuracy).alias("threshold_hours"))
    return stays.join(limits, F.col("encounterclass").eqNullSafe(F.col("limit_class"))) \
        .filter(F.col("stay_hours") > F.col("threshold_hours")) \
        .select("id", "encounterclass", "patient", "start", "stay_hours", "threshold_hours")


def patient_retention(encounters: DataFrame) -> DataFrame:
    """Of the patients first seen in each year, how many come back in each later year.

    A patient's years are gathered in one small set, which gives the first
    year and every later one in a single pass over the encounters.
    """
    years = encounters.filter(F.col("patient").isNotNull()).groupBy("patient").agg(
        F.collect_set(start_year("start")).alias("years"))
    seen = years.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year")) \
        .groupBy("first_year", (F.col("year") - F.col("first_year")).alias("years_since")) \
        .agg(F.count(F.lit(1)).alias("patients"))
    began = seen.filter(F.col("years_since") == 0).select("first_year", F.col("patients").alias("began"))
    return seen.join(began, "first_year").select(
        F.col("first_year").cast("bigint"), F.col("years_since").cast("bigint"), "patients",
        ratio("patients", "began", scale=100, num="int", den="int").alias("retention_percent"))


PATIENT_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT patient, year(start) AS year FROM encounters WHERE patient IS NOT NULL),
f AS (SELECT *, min(year) OVER (PARTITION BY patient) AS first_year FROM y),
n AS (SELECT first_year, year - first_year AS years_since, count(*) AS patients FROM f GROUP BY 1, 2)
SELECT a.first_year, a.years_since, a.patients, round(a.patients * 100.0 / b.patients, 2) AS retention_percent
FROM n a JOIN n b ON a.first_year = b.first_year AND b.years_since = 0
"""
