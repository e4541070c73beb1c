"""Grouped money measures shared by the revenue, coverage and cost reports.

All of them aggregate with built-in sums and counts, which Spark computes as
partial aggregates before the shuffle, so a hot key costs one row per task
on the wire rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.numeric import mean, money, ratio


def revenue_summary(encounters: DataFrame, by: list[str | Column]) -> DataFrame:
    """Visits, billed cost, payer coverage, patient payment and percent covered.

    ``cost`` and ``coverage`` are the rounded sums (coverage ignoring NULL,
    NULL when every coverage is NULL); ``patient_payment`` is their rounded
    difference and ``cover_percent`` is coverage over cost times 100, NULL
    when the cost sums to zero.
    """
    totals = encounters.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_encounter"),
        F.sum("total_claim_cost").alias("_cost"),
        F.sum("payer_coverage").alias("_coverage"),
    )
    return totals.select(
        *[c for c in totals.columns if not c.startswith("_") and c != "num_encounter"],
        "num_encounter", *revenue_columns("_cost", "_coverage"))


def revenue_columns(cost: str, coverage: str) -> list[Column]:
    """The reported amounts of a group, from its summed cost and coverage."""
    return [
        money(cost).alias("cost"),
        money(coverage).alias("coverage"),
        money(F.col(cost) - F.col(coverage)).alias("patient_payment"),
        ratio(coverage, cost, scale=100).alias("cover_percent"),
    ]


def patient_cost_totals(encounters: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Pre-aggregate encounters per patient (and optional keys) before a join.

    Produces ``visits``, ``cost_sum``, ``coverage_sum`` and ``coverage_rows``
    (non-NULL coverage count).  Reports that join encounters to patients
    join these per-patient rows instead of every encounter, which shrinks the
    join to patient grain and removes the skew of a patient with many visits.
    Rows with NULL patient cannot match a patient and are dropped first.
    """
    keys = ["patient", *(extra_keys or [])]
    return (
        encounters.filter(F.col("patient").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("total_claim_cost").alias("cost_sum"),
            F.sum("payer_coverage").alias("coverage_sum"),
            F.count("payer_coverage").alias("coverage_rows"),
        )
    )


def cost_profile(per_patient: DataFrame, by: list[str | Column],
                 with_fraction: bool = True) -> DataFrame:
    """Distinct patients, mean cost, mean coverage and covered fraction per key.

    ``per_patient`` holds one row per patient (and key) as produced by
    :func:`patient_cost_totals` joined to patient attributes, so counting
    rows counts distinct patients.  Means are encounter-weighted: total cost
    over total visits, total coverage over visits with coverage.
    """
    grouped = per_patient.groupBy(*by).agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.sum("visits").alias("_visits"),
        F.sum("cost_sum").alias("_cost"),
        F.sum("coverage_sum").alias("_coverage"),
        F.sum("coverage_rows").alias("_coverage_rows"),
    )
    keys = [c for c in grouped.columns if not c.startswith("_") and c != "patient_count"]
    columns = [
        *keys,
        "patient_count",
        mean("_cost", "_visits").alias("avg_cost"),
        mean("_coverage", "_coverage_rows").alias("avg_coverage"),
    ]
    if with_fraction:
        columns.append(ratio("_coverage", "_cost").alias("coverage_percent"))
    return grouped.select(*columns)


def coverage_split(frame: DataFrame, by: list[str | Column], empty_as_null: bool,
                   weight: str | None = None) -> DataFrame:
    """Counts of uncovered (coverage = 0) and covered (coverage > 0) rows.

    ``cover_percent`` is covered / (covered + uncovered) as a fraction rounded
    to 2 places.  With ``empty_as_null`` an empty bucket is NULL instead of 0
    and makes the fraction NULL.  ``weight`` names a column of row
    multiplicities for pre-aggregated input.  NULL or negative coverage is in
    neither bucket.
    """
    w = F.col(weight) if weight else F.lit(1)
    zero = F.sum(F.when(F.col("payer_coverage") == 0, w).otherwise(0))
    covered = F.sum(F.when(F.col("payer_coverage") > 0, w).otherwise(0))
    grouped = frame.groupBy(*by).agg(zero.alias("_zero"), covered.alias("_covered"))
    zero_c, covered_c = F.col("_zero"), F.col("_covered")
    if empty_as_null:
        zero_c = F.when(zero_c > 0, zero_c)
        covered_c = F.when(covered_c > 0, covered_c)
    else:
        zero_c = F.coalesce(zero_c, F.lit(0))
        covered_c = F.coalesce(covered_c, F.lit(0))
    keys = [c for c in grouped.columns if not c.startswith("_")]
    return grouped.select(
        *keys,
        zero_c.cast("bigint").alias("non_coverage"),
        covered_c.cast("bigint").alias("coverage"),
        ratio(covered_c, covered_c + zero_c, num="int", den="int").alias("cover_percent"),
    )
