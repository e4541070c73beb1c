"""Readmission windows over admissions.

Two definitions are in use:

* From each patient's earliest discharge (``patient_readmissions``): the
  window ``[d, d + 30 days]`` opens at the earliest stop among the
  patient's admissions, both ends inclusive, and counts the admissions that
  start inside it, the index stay included when its start is not before d.
* Per stay (``readmissions_each_stay``): every admission with a discharge is
  an index stay, and the next admission of the same patient starting at or
  after that discharge decides whether it was followed within 30 days.

The first is built from one summary per patient and day, the second from the
bucketed timeline scan, so a patient with very many admissions never lands
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import is_admission
from carelens.operators.timeline import ScanAgg, prefix_scan, time_bucket

READMISSION_DAYS = 30


def days_after(ts: str | Column, days: int) -> Column:
    """Timestamp plus whole days at full time precision (not date arithmetic)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(F.lit(days))


def admissions(encounters: DataFrame) -> DataFrame:
    """Admission rows of known (non-NULL) patients."""
    return encounters.filter(is_admission("description") & F.col("patient").isNotNull())


def patient_readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per admitted patient: earliest discharge, admissions, and admissions in the window.

    Every stored admission row counts.  ``readmissions`` is 0 when all of the
    patient's admissions lack a stop.
    """
    # One row per patient and day of admission: the window over a patient sees
    # days, not admissions, however many of them one patient has.
    days_of = admissions(encounters).groupBy("patient", F.to_date("start").alias("day")).agg(
        F.min("stop").alias("stop"), F.collect_list("start").alias("starts"), F.count(F.lit(1)).alias("admissions"))
    discharge = F.min("stop").over(Window.partitionBy("patient"))
    inside = F.size(F.filter("starts", lambda s: s.between(F.col("discharge_date"), days_after("discharge_date", days))))
    return days_of.withColumn("discharge_date", discharge).groupBy("patient", "discharge_date").agg(
        F.sum("admissions").alias("admissions"), F.sum(inside.cast("bigint")).alias("readmissions"))


def readmissions_each_stay(encounters: DataFrame, days: int = READMISSION_DAYS,
                           bucket_seconds: int = 86_400,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """For each admission with a stop: the next other admission and the 30-day flag.

    Identical copies collapse to one admission per id.  The next admission
    is found with a backward timeline scan: discharge events and admission
    starts are merged per patient and ordered by time, a discharge sorting
    before a start at the same instant so that an admission starting exactly
    at the discharge counts.  When the earliest later start is the stay's
    own (a stay that ends no later than it starts), the admission after it
    is taken instead.  ``carry`` names further encounter columns to keep on
    each index stay (for grouping the result) without joining back.
    """
    extra = [c for c in carry if c not in ("id", "patient", "start", "stop")]
    adm = (admissions(encounters).select("id", "patient", "start", "stop", *extra)
           .distinct())
    types = dict(adm.dtypes)
    cand_type = "struct<s:timestamp_ntz,i:string>"
    start_event = F.struct(
        F.col("patient").alias("patient"), F.col("start").alias("t"), F.lit(1).alias("kind"),
        F.col("id").alias("tie"), F.col("id").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("stop"),
        F.struct(F.col("start").alias("s"), F.col("id").alias("i")).alias("cand"),
        *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    stop_event = F.struct(
        F.col("patient").alias("patient"), F.col("stop").alias("t"), F.lit(0).alias("kind"),
        F.col("id").alias("tie"), F.col("id").alias("id"), F.col("stop").alias("stop"),
        F.lit(None).cast(cand_type).alias("cand"), *[F.col(c).alias(c) for c in extra])
    # Both events of an admission come from one pass over the de-duplicated
    # admissions; a stay without a discharge has no discharge event.
    events = adm.select(F.explode(F.array(start_event, stop_event)).alias("e")) \
        .select("e.*").filter(F.col("t").isNotNull())
    events = events.withColumn("bucket", time_bucket("t", bucket_seconds))
    scanned = prefix_scan(
        events, keys=["patient"], order=["t", "kind", "tie"], bucket="bucket",
        aggs=[ScanAgg("later", "min", F.col("cand"))], descending=True,
    )
    queries = scanned.filter(F.col("kind") == 0).select("id", "patient", "stop", "later", *extra)
    after_self = scanned.filter(F.col("kind") == 1).select(
        F.col("id").alias("self_id"), F.col("later").alias("after_self"))
    # Only stays that end no later than they start can find themselves; they
    # are few, so they alone are joined to their own start's successor (an
    # inner join: every admission has a start event), which lets adaptive
    # execution broadcast them instead of shuffling every stay by id.
    own = F.coalesce(F.col("later.i") == F.col("id"), F.lit(False))
    plain = queries.filter(~own).select(
        "id", "patient", "stop", F.col("later.s").alias("next_start"), *extra)
    rare = queries.filter(own).join(after_self, F.col("id") == F.col("self_id")).select(
        "id", "patient", "stop", F.col("after_self.s").alias("next_start"), *extra)
    fixed = plain.unionByName(rare)
    return fixed.select(
        "id", "patient", "stop", "next_start",
        (F.col("next_start").isNotNull()
         & (F.col("next_start") <= days_after("stop", days))).alias("readmitted_30d"),
        *extra,
    )


def readmission_alerts(encounters: DataFrame, days: int = READMISSION_DAYS,
                       bucket_seconds: int = 86_400) -> DataFrame:
    """Admissions that start within ``days`` after another admission's discharge.

    For admission A the prior stay is the other admission B of the same
    patient with the latest stop such that B.stop <= A.start (ties to the
    greater id); A is an alert when A.start <= B.stop + ``days``.  A forward
    timeline scan merges discharges and starts per patient, a discharge
    sorting before a start at the same instant.  When the latest discharge
    is A's own (a stay that ends no later than it starts), the discharge
    before it is taken instead.
    """
    adm = (admissions(encounters).select("id", "patient", "start", "stop")
           .distinct())
    done_type = "struct<s:timestamp_ntz,i:string>"
    discharge = F.struct(
        F.col("patient").alias("patient"), F.col("stop").alias("t"), F.lit(0).alias("kind"),
        F.col("id").alias("id"), F.lit(None).cast("timestamp_ntz").alias("start"),
        F.struct(F.col("stop").alias("s"), F.col("id").alias("i")).alias("done"))
    arrival = F.struct(
        F.col("patient").alias("patient"), F.col("start").alias("t"), F.lit(1).alias("kind"),
        F.col("id").alias("id"), F.col("start").alias("start"),
        F.lit(None).cast(done_type).alias("done"))
    events = adm.select(F.explode(F.array(discharge, arrival)).alias("e")).select("e.*") \
        .filter(F.col("t").isNotNull()) \
        .withColumn("bucket", time_bucket("t", bucket_seconds))
    scanned = prefix_scan(events, ["patient"], ["t", "kind", "id"], "bucket",
                          [ScanAgg("prior", "max", F.col("done"))])
    starts = scanned.filter(F.col("kind") == 1).select("id", "patient", "start", "prior")
    before_self = scanned.filter(F.col("kind") == 0).select(
        F.col("id").alias("self_id"), F.col("prior").alias("before_self"))
    # As in readmissions_each_stay, only the few admissions whose own
    # discharge is the latest one are joined (inner: such an admission has a
    # discharge event) to the discharge before it.
    own = F.coalesce(F.col("prior.i") == F.col("id"), F.lit(False))
    plain = starts.filter(~own).select("id", "patient", "start", F.col("prior").alias("b"))
    rare = starts.filter(own).join(before_self, F.col("id") == F.col("self_id")).select(
        "id", "patient", "start", F.col("before_self").alias("b"))
    resolved = plain.unionByName(rare)
    return resolved.filter(
        F.col("b").isNotNull() & (F.col("start") <= days_after(F.col("b.s"), days))
    ).select("id", "patient", "start", F.col("b.i").alias("prior_id"),
             F.col("b.s").alias("prior_stop"))
