"""Publishing output tables so that readers only ever see complete versions.

Every write goes to a fresh folder ``<root>/<table>/_versions/<id>``; Spark's
commit protocol moves the task files in and drops a ``_SUCCESS`` marker when
the job is done. A table's current content is its newest version that has
the marker. A run that stops part-way therefore leaves at most an
incomplete, invisible folder, and a rerun simply publishes newer versions:
outputs are replaced, never appended to, and no reader can pick up a
half-written table. Old versions are left for the retention policy of the
storage; nothing here deletes data it did not write in the same call.

A store with ``named=True`` also points the catalog table of the same name at
each new version. That is the way to read a table from outside: Spark skips
folders like ``_versions``, so a plain read of ``<root>/<table>`` fails instead
of returning the rows of several runs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalpanel.sources import fs
from fiscalpanel.sources.catalog import point_table

SUCCESS_MARKER = "_SUCCESS"
VERSIONS = "_versions"


def new_version_id() -> str:
    """Sortable, unique version id: UTC time of the write plus a random tag."""
    now = dt.datetime.now(dt.UTC)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, named: bool = False):
        self.spark = spark
        self.named = named
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return it, read back.

        ``sort_by`` writes the rows range-partitioned and sorted, so the files
        of the version are in that order.
        """
        path = self.new_path(name)
        out = df.orderBy(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        return self.adopt(name, path, df.schema)

    def new_path(self, name: str) -> str:
        """Folder for a next version of table ``name``, to be written there and adopted."""
        return f"{self.table_dir(name)}/{VERSIONS}/{new_version_id()}"

    def adopt(self, name: str, path: str, schema: StructType | None = None) -> DataFrame:
        """Read back a complete version in ``path`` and point the table's name at it."""
        written = self.spark.read.schema(schema).parquet(path) if schema else self.spark.read.parquet(path)
        if self.named:
            point_table(self.spark, name, path, written.schema)
        return written

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        folder = f"{self.table_dir(name)}/{VERSIONS}"
        found = [f"{folder}/{d}" for d in sorted(fs.list_dirs(self.spark, folder))]
        return [path for path in found if fs.exists(self.spark, f"{path}/{SUCCESS_MARKER}")]

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
        """Drop-and-recreate semantics: the new version is exactly ``df``."""
        return self.publish(df, name, sort_by=sort_by)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """A new version holding the current rows plus ``df`` (by column name)."""
        path = self.current_path(name)
        if path is None:
            return self.publish(df, name)
        current = self.spark.read.parquet(path)
        return self.publish(current.unionByName(df.select(*current.columns)), name)

    def delete_where(self, name: str, condition) -> DataFrame:
        """A new version without the rows where ``condition`` is true.

        Rows where the condition is null are kept, as SQL ``DELETE`` keeps them.
        """
        current = self.read(name)
        return self.publish(current.filter(~F.coalesce(condition, F.lit(False))), name)
