"""Mapped daily sales, stored by the month of their date.

New deliveries are added by writing the months they touch once more; the files
of all other months stay as they are. A small published table lists the
current folder of every month and the load time up to which deliveries are in
it. It is replaced last and in one step, so a load that stops part-way changes
nothing, and repeating a load adds nothing. Readers open only the folders of
the months they need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fiscalpanel.functions.money import AMOUNT_SUM_TYPE
from fiscalpanel.operators.refresh import loaded_up_to
from fiscalpanel.operators.sales import map_sales
from fiscalpanel.sources import fs
from fiscalpanel.sources.schemas import MACHINE_DATA_DAILY
from fiscalpanel.sources.store import TableStore

TABLE = "monthly_sales"
#: One row per month: ``month``, its ``folder`` and ``loaded_to``.
FOLDERS = "monthly_sales_folders"
STORED = StructType([*MACHINE_DATA_DAILY, StructField("parent_merchant", StringType()), StructField("merchant", StringType())])


def _folders(store: TableStore) -> dict[dt.date, str]:
    if store.current_path(FOLDERS) is None:
        return {}
    return {r["month"]: r["folder"] for r in store.read(FOLDERS).select("month", "folder").collect()}


def _stored(store: TableStore, folders: list[str]) -> DataFrame:
    if not folders:
        return store.spark.createDataFrame([], STORED)
    return store.spark.read.schema(STORED).parquet(*folders)


def loaded_to(store: TableStore) -> dt.datetime | None:
    """Load time up to which deliveries are in the table; null before the first load."""
    return None if store.current_path(FOLDERS) is None else loaded_up_to(store.read(FOLDERS))


def add_deliveries(store: TableStore, sales: DataFrame, options: DataFrame, upto: dt.datetime, anew: bool = False) -> None:
    """Add the deliveries loaded since the last load and up to ``upto``; ``anew`` starts with an empty table.

    Rows keep their columns and repeats; those of unmapped tabs are left out.
    """
    folders = {} if anew else _folders(store)
    after = None if anew else loaded_to(store)
    fresh = F.col("loaded_at") <= F.lit(upto)
    if after is not None:
        fresh &= F.col("loaded_at") > F.lit(after)
    month = F.trunc("date", "month").alias("month")
    new = map_sales(sales.filter(fresh), options).select(*STORED.names)
    touched = {r["month"] for r in new.select(month).distinct().collect()} if folders else set()
    rows = new.unionByName(_stored(store, [folders[m] for m in sorted(touched & folders.keys())]))
    path = store.new_path(TABLE)
    # Rebalancing splits a large month over several files and gathers small ones.
    by_month = rows.select("*", month).hint("rebalance", "month").sortWithinPartitions("month", "date", "tab")
    by_month.write.partitionBy("month").parquet(path)
    written = {dt.date.fromisoformat(d.removeprefix("month=")): f"{path}/{d}" for d in fs.list_dirs(store.spark, path) if d.startswith("month=")}
    listed = [(m, folder, max(upto, after or upto)) for m, folder in sorted((folders | written).items())]
    table = store.spark.createDataFrame(listed, "month date, folder string, loaded_to timestamp")
    store.publish(table.coalesce(1), FOLDERS)


def sales_between(store: TableStore, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Stored sales from ``first`` to ``last``, both included, read from the months of that range only."""
    needed = [
        folder
        for month, folder in sorted(_folders(store).items())
        if (first is None or month >= first.replace(day=1)) and (last is None or month <= last)
    ]
    rows = _stored(store, needed)
    if first is not None:
        rows = rows.filter(F.col("date") >= F.lit(first))
    return rows if last is None else rows.filter(F.col("date") <= F.lit(last))


def sales_of_months(store: TableStore, months: list[dt.date]) -> DataFrame:
    """Stored sales of the given months (their first days), which needn't follow each other."""
    folders = _folders(store)
    return _stored(store, [folders[m] for m in sorted(folders.keys() & set(months))])


def month_totals(stored: DataFrame, before: dt.datetime | None) -> DataFrame:
    """Rows and sales of every month, and the number of rows loaded after ``before``."""
    is_new = F.lit(True) if before is None else F.col("loaded_at") > F.lit(before)
    return stored.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(is_new).alias("new_rows"),
        F.sum("cs_amount_all").cast(AMOUNT_SUM_TYPE).alias("cs_amount"),
        F.sum("index_blended_amount_all").cast(AMOUNT_SUM_TYPE).alias("index_amount"),
    )
