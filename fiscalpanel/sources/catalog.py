"""Catalog names for tables whose files lie in a folder of their own.

A name points at one complete folder. Publishing again points it at the next
one, so a reader by name sees one run's rows, before or after the switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Description of tables made here; tables with another one are never replaced.
DESCRIPTION = "published by fiscalpanel"


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType) for f in schema]


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the table ``name`` of the current database show the Parquet files in ``path``.

    The name switches in one step unless the columns change; then the old entry, but none of its files, goes first.
    """
    full = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).description != DESCRIPTION:
            raise ValueError(f"table {full} exists and was not published by this library")
        if _columns(spark.table(full).schema) == _columns(schema):
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full)
            return
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source="parquet", schema=schema, description=DESCRIPTION)


def named_table(spark: SparkSession, name: str) -> DataFrame:
    """The table ``name`` of the current database, even where a temporary view has the same name."""
    return spark.table(f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}")
