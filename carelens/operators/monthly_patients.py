"""Distinct patients over any range of months, from one small summary per month.

A month's summary is a HyperLogLog sketch of its patients.  Sketches of several
months merge into that of all their patients, each counted once, so a range needs no
look at the encounters.  With 2^16 registers the standard error is 0.4 percent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir

LOG_REGISTERS = 16
SCHEMA = "patients binary, month date"


def month_sketches(encounters: DataFrame) -> DataFrame:
    """One sketch per month with encounters; copies and repeat visits change nothing."""
    return encounters.groupBy(F.trunc("start", "month").alias("month")).agg(F.hll_sketch_agg("patient", LOG_REGISTERS).alias("patients"))


class MonthlyPatients:
    """The summaries stored at ``path``, one partition per month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _write(self, sketches: DataFrame, partitions: str) -> None:
        sketches.select("patients", "month").write.mode("overwrite").option("partitionOverwriteMode", partitions).partitionBy("month").parquet(self.path)

    def summaries(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def rebuild(self, encounters: DataFrame) -> None:
        """Start anew from all encounters."""
        self._write(month_sketches(encounters), "static")

    def add(self, encounters: DataFrame) -> None:
        """Take in new encounters; only the summaries of their months are written.

        Adding the same encounters again changes nothing."""
        checkpoint_dir(self.spark)
        new = month_sketches(encounters).checkpoint()
        old = self.summaries().join(new.select("month"), "month", "left_semi")
        merged = old.unionByName(new).groupBy("month").agg(F.hll_union_agg("patients").alias("patients"))
        self._write(merged.checkpoint(), "dynamic")  # what is read can't be overwritten at the same time

    def between(self, first: dt.date, last: dt.date) -> int:
        """Estimated patients of all months from the first to the last."""
        months = self.summaries().filter(F.col("month").between(first, last))
        return months.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).alias("n")).first().n

    def active(self, months: int = 12) -> DataFrame:
        """Per month, the estimated patients of it and the months before it, ``months`` in all."""
        stored = self.summaries()
        counted_in = F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))
        spans = stored.select("patients", F.explode(counted_in).alias("month"))
        return spans.join(stored.select("month"), "month", "left_semi").groupBy("month").agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("active_patients"))
