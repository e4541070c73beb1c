"""Reading the hospital tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.schemas import SCHEMAS


#: Marks the name of a catalog schema where a folder is expected.
CATALOG = "catalog:"


class SchemaMismatch(ValueError):
    """A stored file does not have the declared column types."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail when a column of the declared schema is missing or has another type."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check it against the declared schema.

    A ``data_dir`` of the form ``catalog:<schema>`` names a schema of the
    session's catalog instead, and the table ``<schema>.<name>`` is read.

    The stored types are compared with the declared ones before any
    row is read, so a type mismatch fails fast; column selection and filters
    applied later still reach the Parquet scan.
    """
    if data_dir.startswith(CATALOG):
        return check_schema(spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}"), name)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return check_schema(spark.read.parquet(path), name)


@dataclass(frozen=True)
class HospitalTables:
    """The four analysis tables plus the change feed, read lazily from a folder or catalog schema."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def payers(self) -> DataFrame:
        return self.table("payers")

    @property
    def procedures(self) -> DataFrame:
        return self.table("procedures")

    @property
    def encounter_changes(self) -> DataFrame:
        return self.table("encounter_changes")
