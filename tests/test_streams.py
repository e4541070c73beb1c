"""Streaming jobs stopped and restarted give the same final tables as batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens.operators.readmission import readmission_alerts
from carelens.plans.history import merge_encounter_changes
from carelens.plans.revenue import revenue_by_encounter_class
from carelens.sources.loaders import clean_encounters
from carelens.sources.tables import read_table
from carelens.streaming import jobs as streams
from tests.conftest import rows_of, same_rows
from tests.test_against_sql import expected_rows


def split_into_files(df, folder, parts):
    """Write ``parts`` files, each a slice of the rows, as separate arrivals."""
    sliced = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        sliced.filter(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def land(files, inbox, first, last):
    """Move slices into the watched folder, as a landing process would."""
    import shutil
    for i in range(first, last):
        for name in os.listdir(files[i]):
            if name.endswith(".parquet"):
                shutil.copy(f"{files[i]}/{name}", f"{inbox}/slice{i}-{name}")


def test_ingest_survives_restart(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "encounters")
    files = split_into_files(raw, f"{scratch}/parts", 4)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    source = streams.StreamSource(inbox, files_per_batch=1)
    land(files, inbox, 0, 2)
    streams.load_encounters_stream(spark, source, f"{scratch}/clean", f"{scratch}/bad",
                                   f"{scratch}/ckpt")
    land(files, inbox, 2, 4)
    land(files, inbox, 0, 1)
    got = streams.load_encounters_stream(spark, source, f"{scratch}/clean", f"{scratch}/bad",
                                         f"{scratch}/ckpt")
    clean, bad = clean_encounters(raw)
    assert same_rows(rows_of(got), rows_of(clean))
    assert got.count() == got.select("id").distinct().count()


def test_revenue_and_alert_streams_match_batch(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "encounters")
    files = split_into_files(raw, f"{scratch}/parts", 3)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    source = streams.StreamSource(inbox, files_per_batch=1)
    land(files, inbox, 0, 1)
    streams.revenue_by_class_stream(spark, source, f"{scratch}/rev", f"{scratch}/c1")
    streams.readmission_alerts_stream(spark, source, f"{scratch}/alerts", f"{scratch}/c2")
    land(files, inbox, 1, 3)
    rev = streams.revenue_by_class_stream(spark, source, f"{scratch}/rev", f"{scratch}/c1")
    alerts = streams.readmission_alerts_stream(spark, source, f"{scratch}/alerts",
                                               f"{scratch}/c2")
    assert same_rows(rows_of(rev), rows_of(revenue_by_encounter_class(raw)))
    assert same_rows(rows_of(alerts), rows_of(readmission_alerts(raw)))
    log = spark.read.parquet(f"{scratch}/alerts/log")
    assert log.count() == log.select("id").distinct().count()


def test_alert_names_the_latest_earlier_stay_whatever_comes_last(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from carelens.sources.schemas import ENCOUNTERS

    # Made-up admissions of one patient; the stay right before the last one arrives at the end.
    def stay(i, start, stop):
        return (i, dt.datetime.fromisoformat(start), stop and dt.datetime.fromisoformat(stop), "p", "y",
                "inpatient", 1, "Hospital admission", Decimal("1.00"), Decimal("1.00"), None, None)

    arrivals = [[stay("c", "2023-03-01", None)], [stay("a", "2022-11-05", "2023-01-30")],
                [stay("b", "2023-02-02", "2023-02-03"), stay("d", "2023-06-01", "2023-06-02")]]
    prior = []
    for n, rows in enumerate(arrivals):
        spark.createDataFrame(rows, ENCOUNTERS).coalesce(1).write.parquet(f"{scratch}/inbox/{n}")
        alerts = streams.readmission_alerts_stream(
            spark, streams.StreamSource(f"{scratch}/inbox/*"), f"{scratch}/out", f"{scratch}/ckpt")
        prior.append({r.id: r.prior_id for r in alerts.collect()})
    assert prior == [{}, {"c": "a"}, {"c": "b", "b": "a"}]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out/log").collect()) == ["b", "c"]


def test_change_stream_lets_late_changes_lose(spark, sf0001, scratch):
    encounters = read_table(spark, sf0001, "encounters")
    changes = read_table(spark, sf0001, "encounter_changes")
    newest_first = changes.withColumn("_late", F.col("changed_at") < F.lit("2024-04-01"))
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    newest_first.filter(~F.col("_late")).drop("_late").write.parquet(f"{scratch}/a")
    newest_first.filter(F.col("_late")).drop("_late").write.parquet(f"{scratch}/b")
    source = streams.StreamSource(inbox)
    land([f"{scratch}/a"], inbox, 0, 1)
    streams.encounter_changes_stream(spark, source, f"{scratch}/store", encounters,
                                     f"{scratch}/ckpt")
    land([f"{scratch}/a", f"{scratch}/b"], inbox, 1, 2)
    got = streams.encounter_changes_stream(spark, source, f"{scratch}/store", encounters,
                                           f"{scratch}/ckpt")
    assert same_rows(rows_of(got), rows_of(merge_encounter_changes(encounters, changes)))


def test_windowed_arrivals_drop_rows_after_the_hour_closed(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from carelens.sources.schemas import ENCOUNTERS

    # Made-up emergency visits at chosen times.
    def visit(i, when):
        return (i, when, when, "p", "y", "emergency", 1, "Emergency room", Decimal("1.00"),
                Decimal("1.00"), None, None)

    base = dt.datetime(2023, 5, 1, 8, 0)
    early = [visit("a", base), visit("b", base + dt.timedelta(minutes=30)),
             visit("c", base + dt.timedelta(hours=5))]
    late = [visit("d", base + dt.timedelta(minutes=10)),
            visit("e", base + dt.timedelta(hours=4, minutes=5))]
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(early, ENCOUNTERS).coalesce(1).write.parquet(f"{inbox}/one")
    source = streams.StreamSource(f"{inbox}/*", files_per_batch=1)
    streams.emergency_arrivals_windowed(spark, source, f"{scratch}/out", f"{scratch}/ckpt",
                                        lateness="2 hours")
    spark.createDataFrame(late, ENCOUNTERS).coalesce(1).write.parquet(f"{inbox}/two")
    spark.createDataFrame([visit("f", base + dt.timedelta(hours=9))], ENCOUNTERS) \
        .coalesce(1).write.parquet(f"{inbox}/three")
    out = streams.emergency_arrivals_windowed(spark, source, f"{scratch}/out",
                                              f"{scratch}/ckpt", lateness="2 hours")
    hours = {r.hour_start.hour: r.arrivals for r in out.collect()}
    assert hours[8] == 2
    assert hours[12] == 1


def test_waits_for_procedures_whichever_stream_comes_first(spark, sf0001, scratch):
    tables = {}
    for name in ("encounters", "procedures"):
        raw = read_table(spark, sf0001, name)
        tables[name] = split_into_files(raw, f"{scratch}/{name}", 3), f"{scratch}/inbox-{name}"
        os.makedirs(tables[name][1])
    sources = [streams.StreamSource(inbox, files_per_batch=2) for _, inbox in tables.values()]

    def run():
        return streams.time_to_first_procedure_stream(spark, *sources, f"{scratch}/waits", f"{scratch}/waits-ckpt")

    # Procedures of admissions that come later, then the other way round; some rows come twice.
    for name, first, last in [("procedures", 0, 2), ("encounters", 0, 2), ("procedures", 1, 3), ("encounters", 1, 3)]:
        land(*tables[name], first, last)
        got = run()
    assert same_rows(rows_of(got), expected_rows(sf0001, "stream_time_to_first_procedure"))
    assert same_rows(rows_of(run()), rows_of(got))
