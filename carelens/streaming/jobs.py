"""The streaming jobs: ingest, rolling aggregates, alerts and change merges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.functions.columns import as_instant, as_wall_clock, is_admission, micros_between
from carelens.functions.numeric import money, ratio
from carelens.operators.changes import EncounterStore
from carelens.operators.readmission import READMISSION_DAYS, readmission_alerts
from carelens.sources.loaders import encounter_problems
from carelens.sources.schemas import ENCOUNTER_COLUMNS, SCHEMAS
from carelens.sources.storage import path_exists


ALERTS_SCHEMA = ("id string, patient string, start timestamp_ntz, prior_id string, "
                 "prior_stop timestamp_ntz, month date, batch_id bigint")
CLEAN_SCHEMA = StructType([*SCHEMAS["encounters"].fields]).add("month", "date").add("batch_id", "long")
HOURLY_SCHEMA = ("hour_start timestamp_ntz, hour_end timestamp_ntz, arrivals bigint, "
                 "total_claim_cost decimal(28,2)")
WAITS_SCHEMA = ("id string, start timestamp_ntz, procedures bigint, first_procedure timestamp_ntz, "
                "wait_minutes bigint, batch_id bigint")


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files arriving over time, filtered by a file-name glob."""

    folder: str
    glob: str = "*.parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", self.glob)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_batch))
        return reader.parquet(self.folder)


def _run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what is there, then stop."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_write(df: DataFrame, path: str, batch_id: int, partition: list[str] | None = None):
    """Write one micro-batch so that a replay of the same batch replaces it.

    Rows are first gathered by partition, large ones being split, so that a
    batch writes few files."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    gathered = out.hint("rebalance", *partition) if partition else out
    writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*(partition or []), "batch_id").parquet(path)
    return out.schema


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by :func:`_batch_write` (possibly with no rows yet)."""
    return spark.read.schema(schema).parquet(path)


def _month(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def load_encounters_stream(spark: SparkSession, source: StreamSource, table_path: str,
                           quarantine_path: str, checkpoint: str,
                           available_now: bool = True) -> DataFrame:
    """Ingest encounter files into the clean table, exactly once across restarts.

    Each micro-batch appends the valid rows whose id is not stored yet to the
    clean table and the invalid ones, with their reason, to the quarantine.
    Copies of a row start in the same month, so only the stored ids of the
    batch's months are read; no id is kept in memory, and rows may come as late
    as they like.  A replayed batch replaces what it wrote before.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("reason", encounter_problems())
        _batch_write(rows.filter("reason is not null"), quarantine_path, batch_id)
        fresh = rows.filter("reason is null").drop("reason").dropDuplicates(["id"]) \
            .withColumn("month", _month("start"))
        if path_exists(spark, table_path):
            months = [r.month for r in fresh.select("month").distinct().collect()]
            seen = _read_batches(spark, table_path, CLEAN_SCHEMA) \
                .filter(F.col("month").isin(months) & (F.col("batch_id") != batch_id))
            fresh = fresh.join(seen.select("id"), "id", "left_anti").select(*fresh.columns)
        _batch_write(fresh, table_path, batch_id, ["month"])

    query = _run(source.read(spark, "encounters").writeStream.foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    return _read_batches(spark, table_path, CLEAN_SCHEMA).select(*ENCOUNTER_COLUMNS)


def daily_admissions_stream(spark: SparkSession, source: StreamSource, path: str,
                            checkpoint: str, available_now: bool = True) -> DataFrame:
    """Running daily admissions and distinct patients, late rows updating their day.

    Each micro-batch keeps the admissions it has not seen before (by id),
    appends them to a facts table partitioned by month and batch, and recounts
    only the touched months of the daily table with a dynamic partition
    overwrite.  Its months are few and are put into the plan as values, so
    that only their partitions of the facts are read.
    """
    facts_path, daily_path = f"{path}/facts", f"{path}/daily"
    stream = source.read(spark, "encounters").filter(is_admission("description")) \
        .select("id", "patient", F.col("start").cast("date").alias("day"))

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.distinct().withColumn("month", F.trunc("day", "month"))
        months = F.col("month").isin([r.month for r in fresh.select("month").distinct().collect()])
        schema = fresh.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        if path_exists(spark, facts_path):
            seen = _read_batches(spark, facts_path, schema) \
                .filter(months & (F.col("batch_id") != batch_id))
            fresh = fresh.join(seen.select("id"), "id", "left_anti")
        _batch_write(fresh, facts_path, batch_id, ["month"])
        facts = _read_batches(spark, facts_path, schema).filter(months)
        daily = facts.groupBy("month", "day").agg(
            F.countDistinct("id").alias("admissions"),
            F.countDistinct("patient").alias("patients"))
        daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("month").parquet(daily_path)

    query = _run(stream.writeStream.foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    return spark.read.schema("day date, admissions bigint, patients bigint, month date") \
        .parquet(daily_path).select("day", "admissions", "patients")


def revenue_by_class_stream(spark: SparkSession, source: StreamSource, path: str,
                            checkpoint: str, available_now: bool = True) -> DataFrame:
    """Revenue per encounter class, the full table rewritten after every batch.

    A streaming aggregation keeps the per-class sums in the state store
    (one row per class), restored from the checkpoint on restart, so rows
    are never counted twice; every stored row counts, copies included.
    """
    stream = source.read(spark, "encounters")
    sums = stream.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("num_encounter"),
        F.sum("total_claim_cost").alias("c"),
        F.sum("payer_coverage").alias("v"),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.select(
            "encounterclass", "num_encounter",
            money("c").alias("cost"), money("v").alias("coverage"),
            money(F.col("c") - F.col("v")).alias("patient_payment"),
            ratio("v", "c", scale=100).alias("cover_percent"),
        ).write.mode("overwrite").parquet(path)

    query = _run(sums.writeStream.outputMode("complete").foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    return spark.read.parquet(path)


def readmission_alerts_stream(spark: SparkSession, source: StreamSource, path: str,
                              checkpoint: str, available_now: bool = True) -> DataFrame:
    """Alerts for admissions within 30 days after another admission's discharge.

    Admissions seen so far are stored under the months in which they start and
    end.  A new one can change alerts of its own month and of those up to 30
    days after its discharge.  The batch works these out again for its patients,
    from the stays of these months and the 30 days before, so an alert appears
    even when the earlier stay arrives last.

    Tables are only appended to: the latest batch tells an alert's prior stay,
    and the log takes each alert once, when it is first raised.  A replayed
    batch replaces what it wrote before.
    """
    stays_path, alerts_path, log_path = f"{path}/admissions", f"{path}/alerts", f"{path}/log"
    columns = ["id", "patient", "start", "stop", "description"]
    stream = source.read(spark, "encounters").filter(
        is_admission("description") & F.col("patient").isNotNull()).select(*columns)
    own_months = F.array_distinct(F.array_compact(F.array(_month("start"), _month("stop"))))
    last_month = F.trunc(F.date_add(F.col("stop").cast("date"), READMISSION_DAYS), "month")
    months_after = F.coalesce(F.sequence(_month("stop"), last_month, F.expr("interval 1 month")),
                              F.array().cast("array<date>"))

    def batch(df: DataFrame, batch_id: int) -> None:
        stays = df.distinct().withColumn("month", F.explode(own_months))
        schema = _batch_write(stays, stays_path, batch_id, ["month"])
        changed = {r.month for r in df.select(
            F.explode(F.concat(own_months, months_after)).alias("month")).distinct().collect()}
        needed = changed | {(month - timedelta(days=days)).replace(day=1)
                            for month in changed for days in (1, READMISSION_DAYS)}
        in_changed = F.col("month").isin(list(changed))
        known = _read_batches(spark, stays_path, schema).filter(F.col("month").isin(list(needed))) \
            .join(df.select("patient").distinct(), "patient", "left_semi").select(*columns)
        alerts = readmission_alerts(known).withColumn("month", _month("start")).filter(in_changed)
        _batch_write(alerts, alerts_path, batch_id, ["month"])
        stored = _read_batches(spark, alerts_path, ALERTS_SCHEMA).filter(in_changed)
        raised = stored.filter(F.col("batch_id") < batch_id).select("id")
        first = stored.filter(F.col("batch_id") == batch_id).drop("batch_id") \
            .join(raised, "id", "left_anti")
        _batch_write(first, log_path, batch_id, ["month"])

    query = _run(stream.writeStream.foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    latest = F.max_by(F.struct("patient", "start", "prior_id", "prior_stop"), "batch_id")
    return _read_batches(spark, alerts_path, ALERTS_SCHEMA).groupBy("id") \
        .agg(latest.alias("alert")).select("id", "alert.*")


def encounter_changes_stream(spark: SparkSession, source: StreamSource, store_path: str,
                             encounters: DataFrame, checkpoint: str,
                             available_now: bool = True, fold_after: int = 100) -> DataFrame:
    """Keep the stored encounters current from the change feed as a stream.

    The store keeps each id's applied (changed_at, change_id), so a change
    arriving after a later one of the same id loses and a redelivered
    change has no effect; a replayed batch is therefore harmless.  After every
    ``fold_after`` batches the changes are folded into a new base table, so that
    later ones don't read them all again.
    """
    store = EncounterStore(spark, store_path)
    if not store.exists():
        store.initialise(encounters)
    stream = source.read(spark, "encounter_changes")

    def batch(df: DataFrame, batch_id: int) -> None:
        store.merge(df)
        store.fold_if_due(fold_after)

    query = _run(stream.writeStream.foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    return store.current().select(*ENCOUNTER_COLUMNS)


def emergency_arrivals_windowed(spark: SparkSession, source: StreamSource, path: str,
                                checkpoint: str, lateness: str = "2 hours",
                                available_now: bool = True) -> DataFrame:
    """Hourly emergency arrivals, each hour closed once the watermark passes it.

    The watermark trails the latest start seen by ``lateness``; an hour is
    emitted (append mode) when the watermark passes its end, and rows that
    arrive for an hour already closed are dropped by the engine.
    """
    emergency = F.lower(F.trim(F.col("encounterclass"))) == "emergency"
    stream = source.read(spark, "encounters").filter(emergency) \
        .withColumn("arrived", as_instant("start")).withWatermark("arrived", lateness)
    hourly = stream.groupBy(F.window("arrived", "1 hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("total_claim_cost").alias("c"))
    out = hourly.select(
        as_wall_clock("window.start").alias("hour_start"),
        as_wall_clock("window.end").alias("hour_end"),
        "arrivals", F.col("c").alias("total_claim_cost"))
    query = _run(out.writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", checkpoint).outputMode("append"), available_now)
    if not available_now:
        return query
    return spark.read.schema(HOURLY_SCHEMA).parquet(path)


def time_to_first_procedure_stream(spark: SparkSession, encounters: StreamSource, procedures: StreamSource,
                                   path: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Each admission's wait for its first procedure, from two separate streams.

    A join of the streams would need a limit on lateness, and drop what comes
    after it.  Instead both go into one aggregation by encounter: its state holds the
    admission's start, if it has come, and the starts of the encounter's different
    procedures so far.  So either may come first, however late, and a batch costs
    what it brings.  For very many encounters, keep the state in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).

    Each batch adds the rows of the admissions that it touched, and the latest row
    of an admission counts.  A replayed batch replaces what it wrote before.
    """
    work = procedures.read(spark, "procedures")
    done = F.struct("start", F.xxhash64(*work.columns).alias("row"))
    admitted = encounters.read(spark, "encounters").filter(is_admission("description")).select(
        "id", F.col("start").alias("admitted"), F.lit(None).cast("struct<start:timestamp_ntz,row:bigint>").alias("procedure"))
    events = admitted.unionByName(work.select(
        F.col("encounter").alias("id"), F.lit(None).cast("timestamp_ntz").alias("admitted"), done.alias("procedure")))
    known = events.groupBy("id").agg(F.max("admitted").alias("start"), F.collect_set("procedure").alias("seen"))

    def batch(df: DataFrame, batch_id: int) -> None:
        counted = df.filter("start is not null").withColumn("seen", F.filter("seen", lambda p: p["start"] >= F.col("start")))
        first = counted.select("id", "start", F.size("seen").cast("bigint").alias("procedures"), F.array_min("seen")["start"].alias("first_procedure"))
        _batch_write(first.withColumn("wait_minutes", F.floor(micros_between("start", "first_procedure") / 60_000_000).cast("bigint")), path, batch_id)

    query = _run(known.writeStream.outputMode("update").foreachBatch(batch)
                 .option("checkpointLocation", checkpoint), available_now)
    if not available_now:
        return query
    latest = F.max_by(F.struct("start", "procedures", "first_procedure", "wait_minutes"), "batch_id")
    return _read_batches(spark, path, WAITS_SCHEMA).groupBy("id").agg(latest.alias("wait")).select("id", "wait.*")
