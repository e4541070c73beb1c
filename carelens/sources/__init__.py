"""Declared schemas, table readers and validating loaders."""

from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import HospitalTables, read_table

__all__ = ["SCHEMAS", "HospitalTables", "read_table"]
