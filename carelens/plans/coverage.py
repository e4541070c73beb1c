"""How much of the billed cost insurers paid, and for which visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.columns import start_year
from carelens.functions.numeric import money, ratio
from carelens.operators.measures import coverage_split
from carelens.operators.timeline import ScanAgg, prefix_scan, time_bucket
from carelens.plans import sqltext as q


def coverage_counts(encounters: DataFrame) -> DataFrame:
    """Encounters with zero and with positive coverage, and the covered fraction.

    Rows with NULL or negative coverage are in neither count.  The fraction
    is between 0 and 1 and NULL when both counts are 0.
    """
    return coverage_split(encounters, [], empty_as_null=False)


COVERAGE_COUNTS_SQL = f"""
WITH c AS (
  SELECT CAST(count(CASE WHEN payer_coverage = 0 THEN 1 END) AS BIGINT) AS non_coverage,
         CAST(count(CASE WHEN payer_coverage > 0 THEN 1 END) AS BIGINT) AS coverage
  FROM encounters)
SELECT non_coverage, coverage, {q.fraction_count('coverage', 'coverage + non_coverage')} AS cover_percent
FROM c
"""


def coverage_by_procedure(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per procedure description: procedures on uncovered and on covered encounters.

    Every (procedure row, encounter row) pair with a matching id counts, so
    copies on either side multiply.  Both sides are collapsed before the
    join — procedures to (encounter, description, rows), encounters to
    (id, uncovered copies, covered copies) — and the pair counts are the
    products, which keeps the fact-to-fact join at one row per key.  An
    empty bucket is NULL and then so is the fraction.  Highest fraction
    first, NULL last.
    """
    per_encounter = encounters.groupBy(F.col("id").alias("encounter")).agg(
        F.count_if(F.col("payer_coverage") == 0).alias("zero_rows"),
        F.count_if(F.col("payer_coverage") > 0).alias("covered_rows"),
    )
    per_procedure = procedures.groupBy("encounter", "description").agg(
        F.count(F.lit(1)).alias("rows"))
    pairs = per_procedure.join(per_encounter, "encounter")
    grouped = pairs.groupBy("description").agg(
        F.sum(F.col("rows") * F.col("zero_rows")).alias("z"),
        F.sum(F.col("rows") * F.col("covered_rows")).alias("c"),
    )
    zero = F.when(F.col("z") > 0, F.col("z"))
    covered = F.when(F.col("c") > 0, F.col("c"))
    return grouped.select(
        "description",
        zero.cast("bigint").alias("non_coverage"),
        covered.cast("bigint").alias("coverage"),
        ratio(covered, covered + zero, num="int", den="int").alias("cover_percent"),
    ).orderBy(F.desc_nulls_last("cover_percent"), F.asc("description"))


COVERAGE_BY_PROCEDURE_SQL = f"""
WITH s AS (
  SELECT p.description,
         CAST(sum(CASE WHEN e.payer_coverage = 0 THEN 1 END) AS BIGINT) AS non_coverage,
         CAST(sum(CASE WHEN e.payer_coverage > 0 THEN 1 END) AS BIGINT) AS coverage
  FROM procedures p JOIN encounters e ON e.id = p.encounter
  GROUP BY 1)
SELECT description, non_coverage, coverage,
       {q.fraction_count('coverage', 'coverage + non_coverage')} AS cover_percent
FROM s ORDER BY 4 DESC NULLS LAST, 1
"""


def cost_cover_percent(encounters: DataFrame) -> DataFrame:
    """Share of all billed cost paid by payers, rounded to 2 places *then* times 100.

    The result is therefore a whole number such as 57.0.  NULL when the cost
    sums to 0 or no coverage is recorded.
    """
    totals = encounters.agg(
        F.sum("payer_coverage").alias("v"), F.sum("total_claim_cost").alias("c"))
    share = F.round(F.try_divide(F.col("v").cast(T.DecimalType(22, 2)),
                                 F.col("c").cast(T.DecimalType(22, 2))), 2)
    return totals.select((share * F.lit(100)).cast("double").alias("cost_cover_percent"))


COST_COVER_PERCENT_SQL = f"""
SELECT CAST({q.half_up_int(q.cents('sum(payer_coverage)') + ' * 100', q.cents('sum(total_claim_cost)'))}
            AS DOUBLE) AS cost_cover_percent
FROM encounters
"""


def _per_payer(encounters: DataFrame) -> DataFrame:
    """Encounters pre-aggregated per payer id before meeting the payer names."""
    return encounters.filter(F.col("payer").isNotNull()).groupBy("payer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("payer_coverage") > 0).alias("covered_rows"),
        F.sum("total_claim_cost").alias("cost_sum"),
        F.sum("payer_coverage").alias("coverage_sum"),
    )


def _payer_names(payers: DataFrame) -> DataFrame:
    return payers.select(F.col("id").alias("payer"), "name")


def coverage_rate_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Percent of billed cost covered, per insurer name (a ratio of sums).

    Encounters are summed per payer id first, so the join to payers is one
    row per payer; ids sharing a name then merge.  Unknown and NULL payers
    drop out, payers without encounters are absent.
    """
    joined = _per_payer(encounters).join(_payer_names(payers), "payer")
    grouped = joined.groupBy("name").agg(
        F.sum("coverage_sum").alias("v"), F.sum("cost_sum").alias("c"))
    return grouped.select(
        "name", ratio("v", "c", scale=100).alias("avg_coverage_rate")
    ).orderBy(F.desc("avg_coverage_rate"), F.asc("name"))


COVERAGE_RATE_BY_PAYER_SQL = f"""
SELECT p.name, {q.percent_money('sum(e.payer_coverage)', 'sum(e.total_claim_cost)')} AS avg_coverage_rate
FROM encounters e JOIN payers p ON p.id = e.payer
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def covered_encounters_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per insurer name: encounters, encounters with positive coverage, and percent.

    One conditional aggregate replaces the join of two separate aggregates;
    the percent is 0 when no encounter of the name was covered.
    """
    joined = _per_payer(encounters).join(_payer_names(payers), "payer")
    grouped = joined.groupBy("name").agg(
        F.sum("rows").alias("total_encounter"),
        F.sum("covered_rows").alias("covered_encounter"),
    )
    percent = F.coalesce(
        ratio("covered_encounter", "total_encounter", scale=100, num="int", den="int"),
        F.lit(0.0))
    return grouped.select(
        "name",
        F.col("total_encounter").cast("bigint"),
        F.col("covered_encounter").cast("bigint"),
        percent.alias("percent"),
    ).orderBy(F.desc("percent"), F.asc("name"))


COVERED_ENCOUNTERS_BY_PAYER_SQL = f"""
WITH s AS (
  SELECT p.name, CAST(count(*) AS BIGINT) AS total_encounter,
         CAST(count(CASE WHEN e.payer_coverage > 0 THEN 1 END) AS BIGINT) AS covered_encounter
  FROM encounters e JOIN payers p ON p.id = e.payer GROUP BY 1)
SELECT name, total_encounter, covered_encounter,
       coalesce({q.percent_count('covered_encounter', 'total_encounter')}, 0.0) AS percent
FROM s ORDER BY 4 DESC, 1
"""


def payer_mix_by_year(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per year, each insurer name's share of the year's distinct encounters.

    Encounters are counted per (year, payer id) before the names are joined;
    NULL and unknown payers become the NULL name.  The year totals come from
    the same small aggregate.
    """
    distinct = encounters.select("id", "start", "payer").distinct()
    per_payer = distinct.groupBy(start_year("start").alias("year"), "payer").agg(
        F.count(F.lit(1)).alias("n"))
    named = per_payer.join(_payer_names(payers), "payer", "left")
    by_name = named.groupBy("year", "name").agg(F.sum("n").alias("encounters"))
    totals = per_payer.groupBy("year").agg(F.sum("n").alias("year_total"))
    return by_name.join(totals, "year").select(
        "year", "name", F.col("encounters").cast("bigint"),
        ratio("encounters", "year_total", scale=100, num="int", den="int").alias("share_percent"),
    ).orderBy("year", F.desc("encounters"), F.asc("name"))


PAYER_MIX_BY_YEAR_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) id, year(start) AS year, payer FROM encounters),
n AS (SELECT e.year, p.name, count(*) AS encounters FROM e LEFT JOIN payers p ON p.id = e.payer
      GROUP BY 1, 2),
t AS (SELECT year, count(*) AS total FROM e GROUP BY 1)
SELECT n.year, n.name, CAST(n.encounters AS BIGINT) AS encounters,
       {q.percent_count('n.encounters', 't.total')} AS share_percent
FROM n JOIN t ON t.year = n.year
"""


def uncovered_cost_share_by_payer_year(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per start year and insurer name: the share of billed cost on uncovered visits.

    An uncovered visit has payer coverage equal to 0.  Distinct encounters
    are summed per (year, payer id) first and then per name; NULL and
    unknown payers form the NULL name.  ``uncovered_percent`` is NULL when
    the billed cost sums to 0.
    """
    distinct = encounters.select("id", "start", "payer", "total_claim_cost",
                                 "payer_coverage").distinct()
    per_payer = distinct.groupBy(start_year("start").alias("year"), "payer").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_claim_cost").alias("c"),
        F.sum(F.when(F.col("payer_coverage") == 0, F.col("total_claim_cost"))).alias("u"),
    )
    named = per_payer.join(_payer_names(payers), "payer", "left").groupBy("year", "name").agg(
        F.sum("n").alias("encounters"), F.sum("c").alias("c"), F.sum("u").alias("u"))
    return named.select(
        "year", "name", F.col("encounters").cast("bigint"),
        money("c").alias("billed"),
        money(F.coalesce(F.col("u"), F.lit(0))).alias("uncovered"),
        ratio(F.coalesce(F.col("u"), F.lit(0)), "c", scale=100).alias("uncovered_percent"),
    ).orderBy("year", F.asc("name"))


UNCOVERED_COST_SHARE_BY_PAYER_YEAR_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) id, year(start) AS year, payer, total_claim_cost,
                  payer_coverage FROM encounters),
n AS (SELECT e.year, p.name, count(*) AS encounters, sum(total_claim_cost) AS c,
             coalesce(sum(CASE WHEN payer_coverage = 0 THEN total_claim_cost END), 0) AS u
      FROM e LEFT JOIN payers p ON p.id = e.payer GROUP BY 1, 2)
SELECT year, name, CAST(encounters AS BIGINT) AS encounters, CAST(c AS DOUBLE) AS billed,
       CAST(u AS DOUBLE) AS uncovered, {q.percent_money('u', 'c')} AS uncovered_percent
FROM n ORDER BY 1, 2
"""


def payer_switches(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per patient, how often the insurer's name changes from one visit to the next.

    Visits without a known insurer are passed over.  The share of patients
    who switch at least once stands on every row.
    """
    visits = encounters.select("id", "patient", "start", "payer").filter(F.col("patient").isNotNull()).distinct() \
        .join(payers.select(F.col("id").alias("payer"), "name"), "payer") \
        .withColumn("bucket", time_bucket("start"))
    before = prefix_scan(visits, ["patient"], ["start", "id"], "bucket", [
        ScanAgg("before", "max", F.struct("start", "id", "name"))])
    found = before.groupBy("patient").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("before.name") != F.col("name")).alias("switches"))
    share = found.agg(ratio(F.count_if(F.col("switches") > 0), F.count(F.lit(1)), scale=100, num="int", den="int"))
    return found.withColumn("switcher_percent", share.scalar())


PAYER_SWITCHES_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, patient, start, payer FROM encounters WHERE patient IS NOT NULL),
v AS (SELECT patient, name, lag(name) OVER (PARTITION BY patient ORDER BY start, e.id) AS before
      FROM e JOIN payers ON payers.id = e.payer),
s AS (SELECT patient, count(*) AS visits, count(*) FILTER (name <> before) AS switches FROM v GROUP BY 1)
SELECT *, round((SELECT count(*) FILTER (switches > 0) * 100.0 / count(*) FROM s), 2) AS switcher_percent FROM s
"""
