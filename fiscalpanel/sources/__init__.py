"""Inputs and outputs: declared schemas, readers, writers and the SQL batch."""

from fiscalpanel.sources.schemas import SCHEMAS
from fiscalpanel.sources.tables import Inputs, read_table

__all__ = ["SCHEMAS", "Inputs", "read_table"]
