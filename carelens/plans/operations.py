"""Audit samples, cost trends by age, and patient identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import patient_age
from carelens.operators.identity import connected_components
from carelens.operators.similarity import similar_texts


def stratified_encounter_sample(encounters: DataFrame, fraction: float = 0.01,
                                seed: int = 42, slices: int = 1 << 16) -> DataFrame:
    """Exactly max(1, round(f * N)) distinct encounters from every class.

    Every encounter gets a seeded pseudo-random key, a hash of its id and
    the seed, so the same seed and input give the same sample; within a
    class the ids with the smallest keys are chosen.  No class is ordered in
    one task: the key range is cut into ``slices`` slices, each (class,
    slice) is counted, a running count over a class's slices tells how many
    of each slice's smallest keys to keep, and only the slices that
    contribute are ranked.  As long as the hash behaves like a random
    function of the id, every subset of the quota's size is equally likely.
    """
    distinct = encounters.select("id", "encounterclass", "start", "total_claim_cost") \
        .distinct()
    keyed = distinct.withColumn("_k", F.xxhash64(F.col("id"), F.lit(seed))).withColumn(
        "_slice", F.floor((F.col("_k").cast("double") + 2.0 ** 63) / 2.0 ** 64 * slices)
        .cast("int"))
    per_slice = keyed.groupBy("encounterclass", "_slice").agg(F.count(F.lit(1)).alias("_m"))
    by_class = Window.partitionBy("encounterclass")
    before = Window.partitionBy("encounterclass").orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    share = F.lit(fraction).cast("decimal(20,10)")
    plan = per_slice.select(
        F.col("encounterclass").alias("_class"), "_slice",
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_before"),
        F.greatest(F.lit(1), F.round(F.sum("_m").over(by_class) * share, 0).cast("bigint"))
        .alias("_quota"),
    ).filter(F.col("_before") < F.col("_quota")) \
        .withColumn("_take", F.col("_quota") - F.col("_before"))
    candidates = keyed.join(
        plan, F.col("encounterclass").eqNullSafe(F.col("_class"))
        & (keyed["_slice"] == plan["_slice"]))
    within = Window.partitionBy(keyed["encounterclass"], keyed["_slice"]) \
        .orderBy(keyed["_k"], keyed["id"])
    ranked = candidates.withColumn("_r", F.row_number().over(within))
    return ranked.filter(F.col("_r") <= F.col("_take")).select(
        "id", "encounterclass", "start", "total_claim_cost")


def cost_age_regression(encounters: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Ordinary least squares line of billed cost on patient age, per class.

    The fit needs only five sums per class (n, Σx, Σy, Σxy, Σx²), all
    partial aggregates; centred sums would be more stable, but ages are
    small integers and the cost sums are exact decimals until the final
    division.  Fewer than two distinct ages gives NULL slope and intercept.
    """
    ages = patients.select(F.col("id").alias("patient"),
                           patient_age("birthdate", "deathdate", as_of).alias("x")) \
        .filter(F.col("x").isNotNull())
    # Age is constant per patient, so per-(patient, class) counts and cost
    # sums carry everything the fit needs: sum x = x*n, sum x^2 = x^2*n and
    # sum xy = x*sum y.  The join then runs at patient grain.
    per_patient = encounters.filter(F.col("patient").isNotNull()) \
        .groupBy("patient", "encounterclass").agg(
            F.count(F.lit(1)).alias("m"), F.sum("total_claim_cost").alias("sy"))
    rows = per_patient.join(ages, "patient")
    sums = rows.groupBy("encounterclass").agg(
        F.sum("m").alias("n"),
        F.sum(F.col("x") * F.col("m")).alias("sx"),
        F.sum(F.col("x") * F.col("x") * F.col("m")).alias("sxx"),
        F.sum("sy").alias("sy"),
        F.sum(F.col("sy") * F.col("x")).alias("sxy"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"),
    )
    n = F.col("n").cast("decimal(20,0)")
    sx = F.col("sx").cast("decimal(20,0)")
    sxx = F.col("sxx").cast("decimal(24,0)")
    den = n * sxx - sx * sx
    num = n * F.col("sxy").cast("decimal(30,2)") - sx * F.col("sy").cast("decimal(30,2)")
    fit = F.col("xmin") < F.col("xmax")
    slope = F.when(fit, num.cast("double") / den.cast("double"))
    return sums.select(
        "encounterclass", F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
        F.when(fit, (F.col("sy").cast("double") - slope * F.col("sx").cast("double"))
               / F.col("n").cast("double")).alias("intercept"),
    )


# DuckDB fits the line with its own floating-point formula, so the check
# agrees with the exact-sum fit to about 1e-12 relative, not bit for bit.
COST_AGE_REGRESSION_SQL = """
WITH a AS (SELECT id, year(coalesce(deathdate, DATE '2024-06-30')) - year(birthdate) AS x
           FROM patients WHERE birthdate IS NOT NULL),
r AS (SELECT e.encounterclass, CAST(a.x AS DOUBLE) AS x, CAST(e.total_claim_cost AS DOUBLE) AS y
      FROM encounters e JOIN a ON a.id = e.patient)
SELECT encounterclass, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY 1
"""


def _clean_part(c: str):
    return F.lower(F.regexp_replace(F.col(c), "[^a-zA-Z]", ""))


def patient_identity_clusters(spark: SparkSession, patients: DataFrame,
                              max_rounds: int | None = None) -> DataFrame:
    """Group patient records that probably describe the same person.

    Two records link when their birthdates are equal and either their
    cleaned (first, last) names are equal, or their cleaned last names and
    zips are equal.  Records sharing such a key form a block; instead of
    linking all pairs inside a block, every record is attached to the block
    (a star), and the connected components of the record-block graph are the
    clusters, labelled by their smallest id.
    """
    people = patients.select(
        "id", "birthdate", "zip", _clean_part("first").alias("cf"), _clean_part("last").alias("cl"))
    by_name = people.filter(F.col("birthdate").isNotNull() & (F.col("cf") != "")
                            & (F.col("cl") != "")) \
        .select("id", F.concat_ws("\u0001", F.lit("n"), F.col("birthdate").cast("string"),
                                  "cf", "cl").alias("block"))
    by_zip = people.filter(F.col("birthdate").isNotNull() & (F.col("cl") != "")
                           & F.col("zip").isNotNull()) \
        .select("id", F.concat_ws("\u0001", F.lit("z"), F.col("birthdate").cast("string"),
                                  "cl", "zip").alias("block"))
    memberships = by_name.unionByName(by_zip)
    labels = connected_components(spark, people.select("id"), memberships, max_rounds)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "cluster_id").select("id", "cluster_id", "cluster_size")


def similar_patient_names(patients: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different patient names that a typing slip may have caused.

    Only the ASCII letters of first and last name count, in any case.  Records
    that lack either are passed over.
    """
    names = patients.select(_clean_part("first").alias("f"), _clean_part("last").alias("l")).filter("f != '' AND l != ''") \
        .groupBy(F.concat_ws(" ", "f", "l").alias("text")).agg(F.count("*").alias("n"))
    return similar_texts(names, max_edits).select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", F.col("n_a").alias("patients_a"), F.col("n_b").alias("patients_b"))


SIMILAR_PATIENT_NAMES_SQL = """
WITH p AS (SELECT lower(regexp_replace(first, '[^a-zA-Z]', '', 'g')) AS f, lower(regexp_replace(last, '[^a-zA-Z]', '', 'g')) AS l FROM patients),
n AS (SELECT f || ' ' || l AS name, count(*) AS n FROM p WHERE f <> '' AND l <> '' GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name) AS edits, a.n AS patients_a, b.n AS patients_b
FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
"""
