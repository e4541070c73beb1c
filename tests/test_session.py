"""Where jobs keep their tables."""

from __future__ import annotations

from carelens import jobs
from carelens.session import checkpoint_dir, output_root, table_location
from carelens.sources.tables import read_table
from tests.conftest import rows_of


def test_table_locations_are_stable_per_input_folder(spark, sf0001, sf001):
    first = table_location(spark, sf0001, "encounters_current")
    assert first == table_location(spark, sf0001 + "/", "encounters_current")
    assert first != table_location(spark, sf001, "encounters_current")
    assert first.startswith(output_root(spark))


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir()


def test_uris_give_one_location_from_any_folder(spark, scratch, monkeypatch):
    before = table_location(spark, "s3a://bucket/hospital", "encounters_current")
    monkeypatch.chdir(scratch)
    assert before == table_location(spark, "s3a://bucket/hospital/", "encounters_current")


def test_checkpoint_folder_outlives_the_application(spark):
    """Spark adds a random subfolder for each application; tables lie above it."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        assert spark.sparkContext.getCheckpointDir().startswith(f"{checkpoint_dir(spark)}/")


def test_reports_read_catalog_tables(spark, sf0001, scratch):
    read_table(spark, sf0001, "encounters").write.parquet(f"{scratch}/encounters")
    spark.sql(f"CREATE DATABASE ward LOCATION '{scratch}/ward'")
    spark.sql(f"CREATE TABLE ward.encounters USING parquet LOCATION '{scratch}/encounters'")
    assert rows_of(jobs.revenue_totals(spark, "catalog:ward")) == rows_of(jobs.revenue_totals(spark, sf0001))
