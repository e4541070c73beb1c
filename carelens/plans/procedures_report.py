"""What was done during visits: procedure volumes, list costs and combinations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import start_year
from carelens.functions.numeric import mean, money, ratio
from carelens.plans import sqltext as q


def _distinct_procedures(procedures: DataFrame) -> DataFrame:
    """Procedure rows with identical copies (equal in all columns) collapsed."""
    return procedures.distinct()


def procedure_cost_by_encounter(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per encounter with procedures: procedure rows, distinct codes, list cost, claim cost.

    Procedures are summed per encounter before the join, so the join is one
    row per encounter on each side; procedures of unknown encounters fall
    out in the inner join.
    """
    per_encounter = _distinct_procedures(procedures).groupBy("encounter").agg(
        F.count(F.lit(1)).alias("procedure_rows"),
        F.countDistinct("code").alias("distinct_codes"),
        F.sum("base_cost").alias("base_cost"),
    )
    claims = encounters.select(F.col("id").alias("encounter"), "total_claim_cost") \
        .distinct()
    return per_encounter.join(claims, "encounter").select(
        F.col("encounter").alias("id"), "procedure_rows", "distinct_codes", "base_cost",
        "total_claim_cost")


PROCEDURE_COST_BY_ENCOUNTER_SQL = """
WITH p AS (SELECT DISTINCT * FROM procedures),
s AS (SELECT encounter, count(*) AS procedure_rows, count(DISTINCT code) AS distinct_codes,
             sum(base_cost) AS base_cost FROM p GROUP BY 1),
e AS (SELECT DISTINCT ON (id) id, total_claim_cost FROM encounters)
SELECT e.id, CAST(s.procedure_rows AS BIGINT) AS procedure_rows,
       CAST(s.distinct_codes AS BIGINT) AS distinct_codes,
       CAST(s.base_cost AS DECIMAL(28,2)) AS base_cost, e.total_claim_cost
FROM s JOIN e ON e.id = s.encounter
"""


def procedure_volume_by_year(procedures: DataFrame) -> DataFrame:
    """Per (year of procedure start, code): rows, distinct encounters and patients, cost."""
    grouped = _distinct_procedures(procedures).groupBy(
        start_year("start").alias("year"), "code"
    ).agg(
        F.count(F.lit(1)).alias("procedures"),
        F.countDistinct("encounter").alias("encounters"),
        F.countDistinct("patient").alias("patients"),
        F.sum("base_cost").alias("base_cost"),
    )
    return grouped.orderBy("year", "code")


PROCEDURE_VOLUME_BY_YEAR_SQL = """
WITH p AS (SELECT DISTINCT * FROM procedures)
SELECT year(start) AS year, code, CAST(count(*) AS BIGINT) AS procedures,
       CAST(count(DISTINCT encounter) AS BIGINT) AS encounters,
       CAST(count(DISTINCT patient) AS BIGINT) AS patients,
       CAST(sum(base_cost) AS DECIMAL(28,2)) AS base_cost
FROM p GROUP BY 1, 2 ORDER BY 1, 2
"""


def procedure_cost_by_description(procedures: DataFrame) -> DataFrame:
    """Per procedure description: how often it was done, total and mean list cost."""
    grouped = procedures.groupBy("description").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.sum("base_cost").alias("c"),
        F.count("base_cost").alias("cn"),
    )
    return grouped.select(
        "description", "procedures",
        money("c").alias("total_base_cost"),
        mean("c", "cn").alias("avg_base_cost"),
    ).orderBy(F.desc("total_base_cost"), F.asc("description"))


PROCEDURE_COST_BY_DESCRIPTION_SQL = f"""
SELECT description, CAST(count(*) AS BIGINT) AS procedures,
       CAST(sum(base_cost) AS DOUBLE) AS total_base_cost,
       {q.mean_money('sum(base_cost)', 'count(base_cost)')} AS avg_base_cost
FROM procedures GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1
"""


def procedure_pairs(procedures: DataFrame) -> DataFrame:
    """Encounters in which each unordered pair of different procedure codes occurs.

    Each encounter's procedures become its sorted set of distinct codes
    (bounded by the code vocabulary, however many rows the encounter has).
    Encounters with the same set are counted together first, so pairs are
    generated once per distinct set, weighted by its encounter count, rather
    than once per encounter.  A set first becomes one row per code and then
    one per later code, so its pairs are never held together.
    """
    sets = procedures.select("encounter", "code").filter(F.col("code").isNotNull()) \
        .distinct() \
        .groupBy("encounter").agg(F.array_sort(F.collect_list("code")).alias("codes")) \
        .filter(F.size("codes") > 1)
    weighted = sets.groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    firsts = weighted.select("n", "codes", F.posexplode("codes").alias("at", "code_a"))
    pairs = firsts.select(
        "n", "code_a",
        F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.sum("n").alias("encounters"))


PROCEDURE_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT encounter, code FROM procedures WHERE code IS NOT NULL)
SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS encounters
FROM c a JOIN c b ON a.encounter = b.encounter AND a.code < b.code
GROUP BY 1, 2
"""


def encounters_without_procedures(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Distinct encounters that no procedure row refers to (an anti-join)."""
    distinct = encounters.select("id", "encounterclass", "start").distinct()
    used = procedures.select(F.col("encounter").alias("id"))
    return distinct.join(used, "id", "left_anti")


ENCOUNTERS_WITHOUT_PROCEDURES_SQL = """
SELECT DISTINCT ON (id) id, encounterclass, start FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM procedures p WHERE p.encounter = e.id)
"""


def procedure_cost_share_by_class(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per encounter class: billed cost, procedure list cost, and the list cost's share.

    Procedures (identical copies collapsed) are summed per encounter first,
    then joined to the distinct encounters, so the join is one row per
    encounter on each side.  Encounters without procedures add billed cost
    and no list cost; procedures of unknown encounters are ignored.
    ``procedure_share_percent`` is NULL when the billed cost sums to 0.
    """
    work = _distinct_procedures(procedures).groupBy(F.col("encounter").alias("id")).agg(
        F.sum("base_cost").alias("list_cost"))
    visits = encounters.select("id", "encounterclass", "total_claim_cost").distinct()
    grouped = visits.join(work, "id", "left").groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("total_claim_cost").alias("billed"),
        F.sum(F.coalesce(F.col("list_cost"), F.lit(0))).alias("listed"),
    )
    return grouped.select(
        "encounterclass", "encounters", money("billed").alias("billed_cost"),
        money("listed").alias("procedure_list_cost"),
        ratio("listed", "billed", scale=100).alias("procedure_share_percent"),
    ).orderBy(F.desc("billed_cost"), F.asc("encounterclass"))


PROCEDURE_COST_SHARE_BY_CLASS_SQL = f"""
WITH w AS (SELECT encounter, sum(base_cost) AS list_cost FROM (SELECT DISTINCT * FROM procedures)
           GROUP BY 1),
v AS (SELECT DISTINCT ON (id) id, encounterclass, total_claim_cost FROM encounters),
g AS (SELECT v.encounterclass, count(*) AS encounters, sum(v.total_claim_cost) AS billed,
             sum(coalesce(w.list_cost, 0)) AS listed
      FROM v LEFT JOIN w ON w.encounter = v.id GROUP BY 1)
SELECT encounterclass, CAST(encounters AS BIGINT) AS encounters, CAST(billed AS DOUBLE) AS billed_cost,
       CAST(listed AS DOUBLE) AS procedure_list_cost,
       {q.percent_money('listed', 'billed')} AS procedure_share_percent
FROM g ORDER BY 3 DESC, 1
"""


STREAM_TIME_TO_FIRST_PROCEDURE_SQL = f"""
WITH a AS (SELECT DISTINCT ON (id) id, start FROM encounters WHERE {q.is_admission()}),
w AS (SELECT a.id, count(*) AS n, min(p.start) AS first FROM a JOIN (SELECT DISTINCT * FROM procedures) p ON p.encounter = a.id AND p.start >= a.start GROUP BY 1)
SELECT a.id, a.start, coalesce(n, 0) AS procedures, first AS first_procedure, (epoch_us(first) - epoch_us(a.start)) // 60000000 AS wait_minutes
FROM a LEFT JOIN w ON w.id = a.id
"""
