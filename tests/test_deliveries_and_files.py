"""Late and folder-shaped deliveries, large script results and faithful calendar files."""

import datetime as dt
import decimal
import os
import tempfile
import time

from pyspark.sql import functions as F

from fiscalpanel.sources.calendar_file import read_schedule, write_calendar
from fiscalpanel.sources.schemas import SCHEDULE
from fiscalpanel.sources.sql_batch import execute_script
from fiscalpanel.streaming.sales_ingest import current_totals, start_ingest, table_stream
from tests.builders import sales


def test_old_files_and_folder_tables_are_ingested(spark):
    base = tempfile.mkdtemp(prefix="fiscalpanel-late-")
    folder = os.path.join(base, "machine_data_daily.parquet")
    row = ("a", dt.date(2024, 1, 1), decimal.Decimal(1), decimal.Decimal(1), dt.datetime(2024, 1, 2, tzinfo=dt.UTC))
    for turn, age_days in enumerate((0, 30, 0), start=1):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        sales(spark, [row]).coalesce(1).write.mode("append").parquet(folder)
        then = time.time() - 86400 * age_days
        for name in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, name), (then, then))
        query = start_ingest(table_stream(spark, base, "machine_data_daily"), f"{base}/table", f"{base}/checkpoint")
        query.awaitTermination()
        assert current_totals(spark, f"{base}/table").first()["deliveries"] == turn


def test_script_statements_run_without_gathering_results(spark):
    execute_script(
        spark,
        "CREATE OR REPLACE TEMPORARY VIEW wide AS SELECT id, 'a;b' AS t FROM range(10); -- one; two\nSELECT * FROM wide;\n"
        "SELECT count(*) FROM wide",
    )
    assert spark.table("wide").filter(F.col("t") == "a;b").count() == 10
    execute_script(spark, "BEGIN DECLARE n INT DEFAULT 1; IF n = 1 THEN SELECT n; END IF; END")


def test_calendar_file_keeps_spaces_quotes_and_order(spark):
    day = dt.date(2024, 1, 1)
    names = [" acme ", 'b "c"', "zed", "delta"]
    rows = [(n, "1Q2024", day, day, "1Q", 1, day, day, 1) for n in names]
    order = ["parent_merchant", "label", "begin_date", "end_date", "series", "days", "report_start_date", "report_end_date", "report_days"]
    table = spark.createDataFrame(rows, order).select(*[F.col(f.name).cast(f.dataType) for f in SCHEDULE]).repartition(4)
    path = write_calendar(table, tempfile.mkdtemp(prefix="fiscalpanel-calendar-"), day)
    assert [r["parent_merchant"] for r in read_schedule(spark, path).collect()] == sorted(names)
