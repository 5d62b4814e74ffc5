"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalpanel.sources.catalog import named_table, point_table
from fiscalpanel.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema, or the catalog table ``name`` without a folder.

    Reading with a schema skips inference; Catalyst still prunes columns and
    pushes filters into the Parquet scan.
    """
    if data_dir is None:
        return named_table(spark, name).select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The input tables of one run, as lazy scans."""

    spark: SparkSession
    data_dir: str | None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def schedule(self) -> DataFrame:
        return self.table("schedule_time_period")

    @property
    def options(self) -> DataFrame:
        return self.table("excel_options")

    @property
    def sales(self) -> DataFrame:
        return self.table("machine_data_daily")

    @property
    def denom(self) -> DataFrame:
        return self.table("daily_denom")

    @property
    def covered(self) -> DataFrame:
        return self.table("backtest_options")

    @property
    def reported(self) -> DataFrame:
        return self.table("quarter_reported")

    @property
    def scripts(self) -> DataFrame:
        return self.table("sql_scripts")

    @property
    def results(self) -> DataFrame:
        return self.table("reported_results")

    @property
    def coverage(self) -> DataFrame:
        return self.table("coverage_lists")

    def register_tables(self) -> None:
        """Give the tables of the data folder their catalog names."""
        for name, schema in SCHEMAS.items():
            point_table(self.spark, name, table_path(self.data_dir, name), schema)

    def register_views(self, names: list[str] | None = None) -> None:
        """Expose the inputs to SQL under their own names."""
        for name in names or [n for n in SCHEMAS if n != "sql_scripts"]:
            self.table(name).createOrReplaceTempView(name)
