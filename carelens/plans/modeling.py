"""Models over the hospital tables: readmission risk and utilisation segments.

Both are Spark ML pipelines, so features are assembled and models are
fitted by distributed jobs; nothing is pulled to the driver beyond the
fitted coefficients or centres.  The features are checkpointed first, because
every fitted stage reads them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, RFormula, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import is_admission, patient_age, stay_hours
from carelens.operators.readmission import readmissions_each_stay
from carelens.session import checkpoint_dir

HOLDOUT_BUCKETS = 5


def _holdout(id_col: str = "id"):
    """Deterministic one-in-five hold-out by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_BUCKETS)) == 0


def admission_features(encounters: DataFrame, patients: DataFrame, payers: DataFrame,
                       as_of=None) -> DataFrame:
    """Per index admission: label (readmitted within 30 days) and raw features."""
    stays = readmissions_each_stay(
        encounters, carry=("encounterclass", "payer", "total_claim_cost"))
    ages = patients.select(F.col("id").alias("patient"),
                           patient_age("birthdate", "deathdate", as_of).alias("age"))
    names = payers.select(F.col("id").alias("payer"), F.col("name").alias("payer_name"))
    return (stays.join(ages, "patient", "left").join(names, "payer", "left")
            .select("id", "patient",
                    F.col("readmitted_30d").cast("double").alias("label"),
                    F.coalesce(F.col("age"), F.lit(-1)).cast("double").alias("age"),
                    F.coalesce(F.col("encounterclass"), F.lit("unknown")).alias("encounterclass"),
                    F.coalesce(F.col("payer_name"), F.lit("unknown")).alias("payer_name"),
                    F.col("total_claim_cost").cast("double").alias("cost")))


def readmission_risk_model(encounters: DataFrame, patients: DataFrame, payers: DataFrame,
                           as_of=None) -> DataFrame:
    """Fit a logistic model of 30-day readmission and score every admission.

    Four of five admissions (by id hash) train the model; every admission is
    scored and flagged with whether it was held out, so held-out quality can
    be measured on the output.
    """
    checkpoint_dir(encounters.sparkSession)
    data = admission_features(encounters, patients, payers, as_of) \
        .withColumn("held_out", _holdout()).checkpoint()
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["encounterclass", "payer_name"],
                      outputCols=["class_ix", "payer_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["class_ix", "payer_ix"], outputCols=["class_v", "payer_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["age", "cost", "class_v", "payer_v"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "id", "patient", (F.col("label") > 0).alias("readmitted_30d"),
        vector_to_array("probability")[1].alias("risk_score"), "held_out")


def utilization_features(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per registered patient: visits, admissions, stay hours and out-of-pocket."""
    visits = encounters.select("id", "patient", "start", "stop", "description",
                               "total_claim_cost", "payer_coverage").distinct() \
        .filter(F.col("patient").isNotNull())
    per_patient = visits.groupBy("patient").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_admission("description")).alias("admissions"),
        F.coalesce(F.sum(F.greatest(stay_hours("start", "stop"), F.lit(0))), F.lit(0))
        .alias("stay_hours"),
        F.sum(F.col("total_claim_cost") - F.coalesce(F.col("payer_coverage"), F.lit(0)))
        .alias("out_of_pocket"),
    )
    known = patients.select(F.col("id").alias("patient"))
    return known.join(per_patient, "patient", "left").select(
        "patient",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ["visits", "admissions", "stay_hours", "out_of_pocket"]])


def patient_utilization_segments(encounters: DataFrame, patients: DataFrame, k: int = 4,
                                 seed: int = 7) -> DataFrame:
    """Cluster registered patients into k utilisation segments with k-means.

    Features are standardised so that money does not dominate counts.
    Segments are renumbered by ascending mean visits, so segment 0 is the
    lightest users and the numbering is stable across runs.
    """
    checkpoint_dir(encounters.sparkSession)
    data = utilization_features(encounters, patients).checkpoint()
    cols = ["visits", "admissions", "stay_hours", "out_of_pocket"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    assigned = pipeline.fit(data).transform(data)
    order = assigned.groupBy("cluster").agg(F.avg("visits").alias("m"))
    ranked = order.withColumn("segment", (F.row_number().over(
        Window.orderBy("m", "cluster")) - 1).cast("int"))
    return assigned.join(ranked.select("cluster", "segment"), "cluster").select(
        "patient", "segment", *cols)


def monthly_admissions(encounters: DataFrame, ahead: int = 0) -> tuple[DataFrame, dt.date, dt.date]:
    """Admissions per class and month, the last month that is complete, and the last with data.

    Every class has a row for every month since the first, months without
    admissions included, and for ``ahead`` months after the last one.  An export often
    ends in a few stray encounters, so months at its end with less than half of a usual
    month's encounters don't count as complete.
    """
    month = F.trunc("start", "month")
    per_month = encounters.groupBy(month.alias("month")).agg(F.count("*").alias("n"))
    usual = per_month.select(F.median("n")).scalar()
    first, complete, last = per_month.agg(
        F.min("month"), F.max(F.when(F.col("n") * 2 >= usual, F.col("month"))), F.max("month")).first()
    counts = encounters.filter(is_admission("description")).groupBy("encounterclass", month.alias("month")).agg(
        F.count_distinct("id").alias("admissions"))
    months = F.explode(F.sequence(F.lit(first), F.add_months(F.lit(last), ahead), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = counts.select("encounterclass").distinct().select(F.col("encounterclass").alias("class"), months)
    same = F.col("class").eqNullSafe(F.col("encounterclass")) & (grid.month == counts.month)
    return grid.join(counts, same, "left").select(
        F.col("class").alias("encounterclass"), grid.month, F.coalesce("admissions", F.lit(0)).alias("admissions")), complete, last


def forecast_monthly_admissions(encounters: DataFrame, months: int = 12, half_life_years: float = 3.0) -> DataFrame:
    """Expected admissions per class in each of the months after the data ends.

    A Poisson regression gives each class a level, a trend and a factor per calendar
    month, for the admissions of a day; recent years weigh more.  ``low`` and
    ``high`` enclose four of five months.  It is fitted on one row per class and
    month, however many encounters there are.
    """
    schema = "encounterclass string, month date, expected double, low double, high double"
    if encounters.filter(is_admission("description")).isEmpty():
        return encounters.sparkSession.createDataFrame([], schema)
    series, complete, last = monthly_admissions(encounters, months)
    checkpoint_dir(encounters.sparkSession)
    years = F.months_between("month", F.lit(complete)) / 12
    rows = series.select(
        "encounterclass", "month", F.col("admissions").cast("double"), years.alias("years"),
        F.concat(F.lit("class "), F.coalesce("encounterclass", F.lit(""))).alias("class"), F.date_format("month", "MM").alias("season"),
        F.log(F.day(F.last_day("month"))).alias("days"), F.pow(F.lit(0.5), -F.least(years, F.lit(0)) / half_life_years).alias("weight")).checkpoint()
    terms = RFormula(formula="admissions ~ class + class:years + class:season").fit(rows)
    model = GeneralizedLinearRegression(
        family="poisson", link="log", offsetCol="days", weightCol="weight", regParam=1e-5, maxIter=50, predictionCol="expected")
    fitted = model.fit(terms.transform(rows.filter(F.col("month") <= F.lit(complete))))
    spread = 1.2816 * F.sqrt("expected")
    return fitted.transform(terms.transform(rows.filter(F.col("month") > F.lit(last)))).select(
        "encounterclass", "month", "expected", F.greatest(F.col("expected") - spread, F.lit(0.0)).alias("low"), (F.col("expected") + spread).alias("high"))
