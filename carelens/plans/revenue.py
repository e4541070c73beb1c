"""Billed cost, payer coverage and what patients paid themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import start_year
from carelens.functions.numeric import mean, money, ratio
from carelens.operators.measures import revenue_columns, revenue_summary
from carelens.operators.timeline import ScanAgg, prefix_scan
from carelens.plans import sqltext as q


def _revenue_sql(where: str = "", by: str = "") -> str:
    select_key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {select_key}CAST(count(*) AS BIGINT) AS num_encounter,
       {q.money('sum(total_claim_cost)')} AS cost,
       {q.money('sum(payer_coverage)')} AS coverage,
       {q.money('sum(total_claim_cost) - sum(payer_coverage)')} AS patient_payment,
       {q.percent_money('sum(payer_coverage)', 'sum(total_claim_cost)')} AS cover_percent
FROM encounters {where} {group}
"""


def revenue_by_encounter_class(encounters: DataFrame) -> DataFrame:
    """Per encounter class: visits, cost, coverage, patient payment, percent covered.

    Classes are grouped as stored (case matters, NULL is a group); every row
    counts, identical copies included.  Most visits first.
    """
    return revenue_summary(encounters, ["encounterclass"]).orderBy(
        F.desc("num_encounter"), F.asc("encounterclass"))


REVENUE_BY_ENCOUNTER_CLASS_SQL = _revenue_sql(by="encounterclass") + " ORDER BY 2 DESC, 1"


def revenue_totals(encounters: DataFrame) -> DataFrame:
    """Hospital-wide billed cost, payer coverage and patient payment."""
    totals = encounters.agg(
        F.sum("total_claim_cost").alias("c"), F.sum("payer_coverage").alias("v"))
    return totals.select(
        money("c").alias("cost"),
        money("v").alias("coverage"),
        money(F.col("c") - F.col("v")).alias("patient_payment"),
    )


REVENUE_TOTALS_SQL = f"""
SELECT {q.money('sum(total_claim_cost)')} AS cost,
       {q.money('sum(payer_coverage)')} AS coverage,
       {q.money('sum(total_claim_cost) - sum(payer_coverage)')} AS patient_payment
FROM encounters
"""


def revenue_by_description(encounters: DataFrame) -> DataFrame:
    """The class measures per encounter description, only rows with positive cost.

    The filter on cost reaches the Parquet scan.  Highest cost first.
    """
    billed = encounters.filter(F.col("total_claim_cost") > 0)
    return revenue_summary(billed, ["description"]).orderBy(
        F.desc("cost"), F.asc("description"))


REVENUE_BY_DESCRIPTION_SQL = (
    _revenue_sql(where="WHERE total_claim_cost > 0", by="description") + " ORDER BY 3 DESC, 1")


def avg_visit_cost(encounters: DataFrame) -> DataFrame:
    """Mean billed cost over all encounter rows, zero-cost rows and copies included."""
    return encounters.agg(
        F.sum("total_claim_cost").alias("c"), F.count(F.lit(1)).alias("n")
    ).select(mean("c", "n").alias("avg_cost"))


AVG_VISIT_COST_SQL = f"""
SELECT {q.mean_money('sum(total_claim_cost)', 'count(*)')} AS avg_cost FROM encounters
"""


def avg_cost_by_description(encounters: DataFrame) -> DataFrame:
    """Mean billed cost and mean (non-NULL) coverage per encounter description."""
    grouped = encounters.groupBy("description").agg(
        F.sum("total_claim_cost").alias("c"), F.count(F.lit(1)).alias("n"),
        F.sum("payer_coverage").alias("v"), F.count("payer_coverage").alias("vn"),
    )
    return grouped.select(
        "description",
        mean("c", "n").alias("avg_cost"),
        mean("v", "vn").alias("avg_coverage"),
    ).orderBy(F.desc("avg_cost"), F.asc("description"))


AVG_COST_BY_DESCRIPTION_SQL = f"""
SELECT description,
       {q.mean_money('sum(total_claim_cost)', 'count(*)')} AS avg_cost,
       {q.mean_money('sum(payer_coverage)', 'count(payer_coverage)')} AS avg_coverage
FROM encounters GROUP BY 1 ORDER BY 2 DESC, 1
"""


def yoy_revenue_by_class(encounters: DataFrame) -> DataFrame:
    """Yearly billed cost per class with the change against the previous year.

    The yearly totals are small (years x classes), so the previous year is
    found with a self-join on (class, year - 1) of the aggregate rather than
    a window over a single partition.
    """
    yearly = encounters.groupBy(start_year("start").alias("year"), "encounterclass").agg(
        F.sum("total_claim_cost").alias("c"))
    prev = yearly.select(
        (F.col("year") + 1).alias("prev_year"), F.col("encounterclass").alias("prev_class"),
        F.col("c").alias("p"))
    joined = yearly.join(prev, (F.col("year") == F.col("prev_year"))
                         & F.col("encounterclass").eqNullSafe(F.col("prev_class")), "left")
    return joined.select(
        "year", "encounterclass",
        money("c").alias("cost"),
        money("p").alias("prev_cost"),
        ratio(F.col("c") - F.col("p"), "p", scale=100).alias("growth_percent"),
    ).orderBy("encounterclass", "year")


YOY_REVENUE_BY_CLASS_SQL = f"""
WITH y AS (SELECT year(start) AS year, encounterclass, sum(total_claim_cost) AS c
           FROM encounters GROUP BY 1, 2)
SELECT a.year, a.encounterclass, CAST(a.c AS DOUBLE) AS cost, CAST(b.c AS DOUBLE) AS prev_cost,
       {q.percent_money('a.c - b.c', 'b.c')} AS growth_percent
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.encounterclass IS NOT DISTINCT FROM a.encounterclass
"""


def top_patients_by_out_of_pocket(encounters: DataFrame, k: int = 100) -> DataFrame:
    """The k patients who paid the most themselves, ranked 1..k without gaps.

    Per-patient totals are a partial aggregate; the global top k is taken
    with a limit over a sort, which Spark runs as a per-partition top-k
    followed by a merge of k rows per partition, never a full sort.
    """
    distinct = encounters.select("id", "patient", "total_claim_cost", "payer_coverage") \
        .filter(F.col("patient").isNotNull()).distinct()
    totals = distinct.groupBy("patient").agg(
        F.sum(F.col("total_claim_cost") - F.coalesce(F.col("payer_coverage"), F.lit(0)))
        .alias("oop"),
        F.count(F.lit(1)).alias("encounters"),
    )
    top = totals.orderBy(F.desc("oop"), F.asc("patient")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("oop"), F.asc("patient"))))
    return ranked.select(
        F.col("rank").cast("bigint"), "patient", money("oop").alias("out_of_pocket"),
        "encounters").orderBy("rank")


TOP_PATIENTS_BY_OUT_OF_POCKET_SQL = """
WITH e AS (SELECT DISTINCT ON (id) * FROM encounters WHERE patient IS NOT NULL),
t AS (SELECT patient, sum(total_claim_cost - coalesce(payer_coverage, 0)) AS oop,
             count(*) AS encounters FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY oop DESC, patient) AS BIGINT) AS rank, patient,
       CAST(oop AS DOUBLE) AS out_of_pocket, CAST(encounters AS BIGINT) AS encounters
FROM t ORDER BY oop DESC, patient LIMIT 100
"""


def approx_cost_quantiles_by_description(encounters: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of billed cost per description.

    The answers are amounts that occur in the group, within a rank error of
    1/``accuracy`` of the group's rows.
    """
    q_ = F.percentile_approx("total_claim_cost", [0.5, 0.95], accuracy)
    grouped = encounters.groupBy("description").agg(
        F.count(F.lit(1)).alias("n"), q_.alias("q"))
    return grouped.select(
        "description", "n",
        F.col("q")[0].cast("double").alias("median_cost"),
        F.col("q")[1].cast("double").alias("p95_cost"),
    )


STREAM_REVENUE_BY_CLASS_SQL = REVENUE_BY_ENCOUNTER_CLASS_SQL


def high_cost_claimants_by_year(encounters: DataFrame, percent: int = 1) -> DataFrame:
    """Per year, the patients in the top ``percent`` of billed cost, with their share of it.

    A patient belongs to them when fewer than that share of the year's
    patients cost more.  Equal costs are counted together and scanned in
    ranges of cost, so no task sorts all patients of a year.
    """
    own = encounters.select("id", "patient", "start", "total_claim_cost").distinct() \
        .groupBy(start_year("start").alias("year"), "patient") \
        .agg(F.count(F.lit(1)).alias("encounters"), F.sum("total_claim_cost").cast("decimal(28,2)").alias("cost"))
    totals = own.groupBy("year").agg(F.count("patient").alias("n"), F.sum("cost").alias("total"))
    people = own.filter(F.col("patient").isNotNull())
    costs = people.groupBy("year", "cost").agg(F.count(F.lit(1)).alias("same")) \
        .withColumn("bucket", F.floor(F.col("cost") / 1000).cast("bigint"))
    above = prefix_scan(costs, ["year"], ["cost"], "bucket", [ScanAgg("above", "sum", F.col("same"))], descending=True)
    top = above.join(totals, "year").filter(F.col("above") * 100 < F.col("n") * percent).select("year", "cost", "total")
    return people.join(top, ["year", "cost"]).select(
        F.col("year").cast("bigint"), "patient", "encounters", "cost",
        F.try_divide(F.col("cost").cast("double") * 100, F.col("total").cast("double")).alias("cost_share_percent"))


HIGH_COST_CLAIMANTS_BY_YEAR_SQL = """
WITH e AS (SELECT DISTINCT ON (id) id, patient, year(start) AS year, total_claim_cost AS c FROM encounters),
t AS (SELECT year, sum(c) AS total FROM e GROUP BY 1),
p AS (SELECT year, patient, count(*) AS encounters, sum(c) AS cost FROM e WHERE patient IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY cost DESC) - 1 AS above, count(*) OVER (PARTITION BY year) AS n FROM p)
SELECT r.year, patient, encounters, cost, CASE WHEN total <> 0 THEN CAST(cost AS DOUBLE) * 100 / CAST(total AS DOUBLE) END
FROM r JOIN t ON r.year = t.year WHERE above * 100 < n
"""


CUBE = ["year", "encounterclass", "payer_name"]


def revenue_cube(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Revenue and distinct patients by year, class and insurer, with all subtotals.

    ``by_year``, ``by_class`` and ``by_payer`` say which dimensions split a row;
    a dimension that doesn't is NULL, and so is a NULL value of one that does.
    Subtotals of patients can't be added up from finer rows, because a patient
    may be in several of them.  So encounters are first summed per patient and
    combination, which reads them once.  Of a patient's few rows, one is then marked
    for each subset and each combination of its values; in any sum of rows, the marks of
    its subset count every patient once.  The rows can thus be summed over all patients
    before they are summed for each subset.
    """
    per_patient = encounters.groupBy(start_year("start").alias("year"), "encounterclass", "payer", "patient").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("c"), F.sum("payer_coverage").alias("v"))
    # Dealt out by number, as Spark would otherwise join parts until each takes much memory to sort.
    marked = per_patient.join(payers.select(F.col("id").alias("payer"), F.col("name").alias("payer_name")), "payer", "left") \
        .repartition(int(encounters.sparkSession.conf.get("spark.sql.shuffle.partitions")), "patient")
    subsets = [[d for i, d in enumerate(CUBE) if mask >> i & 1] for mask in range(8)]
    marks = {}
    for turn in range(3):  # three sort orders have every subset at their start
        order = [*CUBE[turn:], *CUBE[:turn]]
        before = Window.partitionBy("patient").orderBy(*order)
        for size in range(4):
            subset = tuple(d for d in CUBE if d in order[:size])
            if subset not in marks:
                values = F.struct(F.lit(0), *order[:size])
                marks[subset] = f"first_{len(marks)}"
                marked = marked.withColumn(marks[subset], (F.col("patient").isNotNull() & ~F.lag(values).over(before).eqNullSafe(values)).cast("int"))
    sums = marked.groupBy(*CUBE).agg(*[F.sum(x).alias(x) for x in ("n", "c", "v", *marks.values())])
    split = [F.grouping(d) == 0 for d in CUBE]
    groups = sums.groupingSets(subsets, *CUBE).agg(
        *[s.alias(name) for s, name in zip(split, ["by_year", "by_class", "by_payer"], strict=True)],
        F.sum("n").alias("num_encounter"), F.sum("c").alias("_cost"), F.sum("v").alias("_coverage"),
        *[F.sum(x).alias(x) for x in marks.values()])
    patients = F.coalesce(*[F.when(F.array(*[F.col(f"by_{k}") for k in ("year", "class", "payer")]) == F.array(*[F.lit(d in subset) for d in CUBE]), F.col(x))
                            for subset, x in marks.items()])
    return groups.select("by_year", "by_class", "by_payer", *CUBE, "num_encounter", patients.alias("patients"), *revenue_columns("_cost", "_coverage"))


REVENUE_CUBE_SQL = f"""
WITH e AS (SELECT e.*, year(e.start) AS year, y.name AS payer_name FROM encounters e LEFT JOIN payers y ON y.id = e.payer)
SELECT grouping(year) = 0 AS by_year, grouping(encounterclass) = 0 AS by_class, grouping(payer_name) = 0 AS by_payer,
       year, encounterclass, payer_name, CAST(count(*) AS BIGINT) AS num_encounter,
       CAST(count(DISTINCT patient) AS BIGINT) AS patients,
       {q.money('sum(total_claim_cost)')} AS cost, {q.money('sum(payer_coverage)')} AS coverage,
       {q.money('sum(total_claim_cost) - sum(payer_coverage)')} AS patient_payment,
       {q.percent_money('sum(payer_coverage)', 'sum(total_claim_cost)')} AS cover_percent
FROM e GROUP BY CUBE (year, encounterclass, payer_name)
"""
