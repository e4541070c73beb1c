"""Change-feed jobs applied in several batches, out of order and replayed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelens.operators.changes import EncounterStore, apply_changes, encounter_versions
from carelens.plans.history import RevenueRollup
from carelens.plans.revenue import revenue_by_encounter_class
from carelens.sources.tables import read_table
from tests.conftest import rows_of, same_rows


def batches(changes):
    """Three batches by change time, delivered newest first."""
    marks = ["2024-03-01", "2024-05-01"]
    early = changes.filter(F.col("changed_at") < F.lit(marks[0]))
    middle = changes.filter((F.col("changed_at") >= F.lit(marks[0]))
                            & (F.col("changed_at") < F.lit(marks[1])))
    late = changes.filter(F.col("changed_at") >= F.lit(marks[1]))
    return [late, middle, early]


def test_store_merges_batches_in_any_order(spark, sf001, scratch):
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    store = EncounterStore(spark, f"{scratch}/store")
    store.initialise(encounters)
    parts = batches(changes)
    for part in parts + [parts[1]]:
        store.merge(part)
    assert same_rows(rows_of(store.current()), rows_of(apply_changes(encounters, changes)))


def test_rollup_follows_batches_and_ignores_replays(spark, sf001, scratch):
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    rollup = RevenueRollup(spark, f"{scratch}/rollup")
    rollup.initialise(encounters)
    parts = batches(changes)
    for part in parts + [parts[0]]:
        rollup.apply(part)
    current = apply_changes(encounters, changes)
    expected = current.groupBy(F.year("start").cast("bigint").alias("year"), "encounterclass") \
        .agg(F.count(F.lit(1)).alias("num_encounter"),
             F.round(F.sum("total_claim_cost"), 2).cast("double").alias("cost"),
             F.round(F.sum("payer_coverage"), 2).cast("double").alias("coverage"))
    assert same_rows(rows_of(rollup.table()), rows_of(expected))


def test_current_versions_equal_the_merge(spark, sf001):
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    versions = encounter_versions(encounters, changes)
    live = versions.filter(F.col("valid_to").isNull() & ~F.col("deleted")).select(
        "id", "start", "stop", "patient", "payer", "encounterclass", "description",
        "total_claim_cost", "payer_coverage")
    merged = apply_changes(encounters, changes).select(*live.columns)
    assert same_rows(rows_of(live), rows_of(merged))
    gaps = versions.groupBy("id").agg(F.max("version").alias("m"), F.count("*").alias("n")) \
        .filter(F.col("m") != F.col("n")).count()
    assert gaps == 0


def test_revenue_after_merge_matches_a_fresh_computation(spark, sf001, scratch):
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    store = EncounterStore(spark, f"{scratch}/store")
    store.initialise(encounters)
    store.merge(changes)
    assert same_rows(rows_of(revenue_by_encounter_class(store.current())),
                     rows_of(revenue_by_encounter_class(apply_changes(encounters, changes))))


def expected_revenue(encounters, changes):
    return apply_changes(encounters, changes).groupBy(F.year("start").cast("bigint").alias("year"), "encounterclass").agg(
        F.count(F.lit(1)).alias("num_encounter"),
        F.round(F.sum("total_claim_cost"), 2).cast("double").alias("cost"),
        F.round(F.sum("payer_coverage"), 2).cast("double").alias("coverage"))


def test_interrupted_batch_counts_once(spark, sf001, scratch, monkeypatch):
    """A run that stops before its changes are merged leaves the table as it was."""
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    parts = batches(changes)
    rollup = RevenueRollup(spark, f"{scratch}/rollup")
    rollup.initialise(encounters)
    rollup.apply(parts[0])
    before = rows_of(rollup.table())
    with monkeypatch.context() as stopped:
        stopped.setattr(EncounterStore, "merge", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            rollup.apply(parts[1])
    again = RevenueRollup(spark, f"{scratch}/rollup")
    assert same_rows(rows_of(again.table()), before)
    again.apply(parts[1])
    again.apply(parts[2])
    assert same_rows(rows_of(again.table()), rows_of(expected_revenue(encounters, changes)))


def test_odd_changes_in_four_batches(spark, data_root, scratch):
    """Groups without a start year survive changes that arrive in several runs."""
    encounters = read_table(spark, f"{data_root}/odd", "encounters")
    changes = read_table(spark, f"{data_root}/odd", "encounter_changes")
    rollup = RevenueRollup(spark, f"{scratch}/rollup")
    rollup.initialise(encounters)
    for part in range(4):
        rollup.apply(changes.filter(F.col("change_id") % 4 == part))
    assert same_rows(rows_of(rollup.table()), rows_of(expected_revenue(encounters, changes)))
    assert same_rows(rows_of(rollup.store.current()), rows_of(apply_changes(encounters, changes)))


def test_merges_add_files_and_keep_old_ones(spark, sf001, scratch):
    encounters = read_table(spark, sf001, "encounters")
    changes = read_table(spark, sf001, "encounter_changes")
    store = EncounterStore(spark, f"{scratch}/store")
    store.initialise(encounters)
    files = lambda: {p: (p.stat().st_size, p.stat().st_mtime_ns) for p in Path(scratch).rglob("*.parquet")}
    before = files()
    one = changes.orderBy("change_id").limit(1)
    store.merge(one)
    after = files()
    assert before.items() <= after.items()
    assert sum(size for p, (size, _) in after.items() if p not in before) < 30_000
    # A merge that stopped halfway has no _SUCCESS file and is not seen.
    halfway = Path(scratch, "store/generation-000000/changes/halfway")
    changes.write.parquet(str(halfway))
    (halfway / "_SUCCESS").unlink()
    assert same_rows(rows_of(store.current()), rows_of(apply_changes(encounters, one)))
    store.merge(changes)
    store.fold()
    store.merge(changes)
    assert same_rows(rows_of(store.current()), rows_of(apply_changes(encounters, changes)))


def test_a_small_batch_leaves_other_rows_out_of_every_shuffle(spark, sf001, scratch):
    encounters, changes = read_table(spark, sf001, "encounters"), read_table(spark, sf001, "encounter_changes")
    store = EncounterStore(spark, f"{scratch}/store")
    store.initialise(encounters)
    store.merge(changes.filter("change_id % 2 = 0"))
    few = changes.filter("change_id % 97 = 1").select("id")
    rows = store.stored(few)
    wanted = {r.id for r in few.collect()}
    assert same_rows(rows_of(rows), [r for r in rows_of(store.stored()) if r[0] in wanted])
    lines = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    for place in ("/base", "/changes"):
        scan = next(i for i, line in enumerate(lines) if "FileScan" in line and f"store/generation-000000{place}" in line)
        above = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "LeftSemi" in line)
        assert "LeftSemi" in above


def test_folding_when_due_changes_no_row(spark, sf001, scratch):
    encounters, changes = read_table(spark, sf001, "encounters"), read_table(spark, sf001, "encounter_changes")
    store = EncounterStore(spark, f"{scratch}/store")
    store.initialise(encounters)
    bases = set()
    for part in batches(changes) * 2:
        store.merge(part)
        store.fold_if_due(2)
        bases.add(store._current())
    assert len(bases) == 4  # the first one, and one after every second of six merges
    assert same_rows(rows_of(store.current()), rows_of(apply_changes(encounters, changes)))
