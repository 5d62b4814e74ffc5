"""Helpers shared by the text operators: scratch tables, bindings and ids."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, so further columns cannot clash; null texts are empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``.

    Only a session that names none, such as one in a test, gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Values that cut ``column`` into at most ``ranges`` ranges of about equal size; few enough for the driver."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(column, shares, 20 * ranges)).first()[0]
    return sorted(set(found or []))


def range_of(column: Column, bounds: list) -> Column:
    """Number of the range of ``range_bounds`` that a value lies in; nulls are in the first."""
    if not bounds:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= column)
    return F.coalesce(F.size(below), F.lit(0))


def totals_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows before a row in the order of ``order``.

    Rows are summed by range first, so no single task sees them all.
    """
    bounds = range_bounds(df, order, shuffle_tasks(df.sparkSession))
    placed = df.withColumn("_range", range_of(F.col(order), bounds))
    sums = {r["_range"]: r["n"] for r in placed.groupBy("_range").agg(F.sum(value).alias("n")).collect()}
    before, earlier = 0, [F.lit(0)]
    for k in range(len(bounds) + 1):
        earlier.append(F.lit(k))
        earlier.append(F.lit(before))
        before += sums.get(k, 0) or 0
    rows = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum(value).over(rows), F.lit(0))
    base = F.create_map(*earlier[1:])[F.col("_range")]
    return placed.withColumn(name, (running + base).cast("long")).drop("_range")


def _plain_letters() -> bytes:
    """Byte table: A-Z become a-z, other ASCII characters but letters and digits become blanks."""
    kept = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
    return bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in kept else 0x20 for b in range(256))


PLAIN_LETTERS = _plain_letters()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters as UTF-8; only A-Z are lower-cased. Null has none."""
    return text.encode().translate(PLAIN_LETTERS).split() if text else []
