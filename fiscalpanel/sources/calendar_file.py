"""The published weekly calendar file and the delivered schedule file.

Both are pipe-separated text with a header and dates as M/D/YYYY without zero
padding. The published file is named by the run date,
``parent_merchant_time_period_YYYYMMDD.csv``, and writes a null series as an
empty field. The delivered file quotes text that holds a pipe, a quote or a line
break, doubles quotes inside, and writes empty text as ``""``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fiscalpanel.operators.calendar_roll import calendar_sort_columns
from fiscalpanel.sources import fs
from fiscalpanel.sources.schemas import CALENDAR_COLUMNS, SCHEDULE

FILE_DATE_FORMAT = "M/d/yyyy"
# Fields stand as they are: no quotes around them, and outer spaces are kept.
FILE_OPTIONS = {
    "sep": "|",
    "header": "true",
    "dateFormat": FILE_DATE_FORMAT,
    "quote": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


DELIVERY_OPTIONS = {
    "sep": "|",
    "header": "true",
    "enforceSchema": "false",
    "dateFormat": FILE_DATE_FORMAT,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    # An empty field is null but a quoted one is not, so no text may stand for null.
    "nullValue": "\x00",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def calendar_file_name(as_of: dt.date) -> str:
    return f"parent_merchant_time_period_{as_of:%Y%m%d}.csv"


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read a published calendar file, or a schedule written the same way."""
    return spark.read.schema(SCHEDULE).options(**FILE_OPTIONS).csv(path)


def read_delivered_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered schedule file with the declared schema.

    A file whose header or values don't fit the schema fails the read, so a broken delivery replaces nothing.
    """
    return spark.read.schema(SCHEDULE).options(**DELIVERY_OPTIONS).csv(path)


def write_calendar(calendar: DataFrame, out_dir: str, as_of: dt.date) -> str:
    """Write the calendar as exactly one file named by ``as_of``; return its path.

    Rows are in file order (company, report end, end, label descending).
    Spark writes the single sorted partition to a staging folder of this
    call, and the part file is then renamed to its final name in one rename
    that replaces the file of an earlier run for the same date. The calendar has one row per
    company and period, so one writer task is bounded by the company count,
    not by sales volume.
    """
    spark = calendar.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    texts = [f.name for f in calendar.select(*CALENDAR_COLUMNS).schema if isinstance(f.dataType, StringType)]
    whole = {
        c: F.when(F.col(c).rlike(r"[|\r\n]"), F.raise_error(F.concat(F.lit("can't stand in a field: "), c))).otherwise(F.col(c))
        for c in texts
    }
    (
        calendar.select(*CALENDAR_COLUMNS)
        .withColumns(whole)
        .repartition(1)
        .sortWithinPartitions(*calendar_sort_columns())
        .write.options(**FILE_OPTIONS)
        .option("emptyValue", "")
        .csv(staging)
    )
    parts = [p for p in fs.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    final = f"{out_dir}/{calendar_file_name(as_of)}"
    fs.rename_replacing(spark, parts[0], final)
    fs.delete_own(spark, staging)
    # Checksumming local file systems keep a hidden ".<name>.crc" beside the
    # file; the published folder holds the calendar file alone.
    crc = f"{out_dir}/.{calendar_file_name(as_of)}.crc"
    if fs.exists(spark, crc):
        fs.delete_own(spark, crc, recursive=False)
    return final


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file with their 0-based position in the file.

    Text partitions follow file offsets, so ``zipWithIndex`` numbers lines in
    file order without moving them to one task.
    """
    rdd = spark.read.text(path).rdd.zipWithIndex().map(lambda r: (int(r[1]), r[0][0]))
    schema = StructType([StructField("line_number", IntegerType(), False), StructField("line", StringType(), True)])
    return spark.createDataFrame(rdd, schema)
