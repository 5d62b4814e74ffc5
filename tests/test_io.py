import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fiscalpanel.operators.calendar_roll import roll_calendar
from fiscalpanel.sources.calendar_file import calendar_file_name, read_lines, read_schedule, write_calendar
from fiscalpanel.sources.sql_batch import run_order, run_sql_batch, scripts_from_folder
from fiscalpanel.sources.store import TableStore
from tests.builders import D, quarter_row, quarters, schedule


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="fiscalpanel-io-")


def test_calendar_file_round_trip_and_replace(spark):
    rows = quarters("b", "1Q2016", D(2016, 1, 3), [91] * 8) + quarters("a", "1Q2016", D(2016, 2, 7), [91] * 8)
    rows.append(quarter_row("a", "1Q2018", D(2018, 2, 4), 91, series=None))
    cal = roll_calendar(schedule(spark, rows), D(2017, 11, 3))
    out = fresh_dir()
    path = write_calendar(cal, out, D(2017, 11, 3))
    assert path.endswith("/parent_merchant_time_period_20171103.csv")
    assert calendar_file_name(D(2025, 1, 10)) == "parent_merchant_time_period_20250110.csv"
    lines = [r["line"] for r in read_lines(spark, path).orderBy("line_number").collect()]
    assert lines[0] == "parent_merchant|label|begin_date|end_date|series|days|report_start_date|report_end_date|report_days"
    assert lines[1].startswith("a|") and "|2/7/2016|" in lines[1]
    back = read_schedule(spark, path)
    key = ["parent_merchant", "label"]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cal.collect())
    # file order: company, report end, end, label descending
    order = [tuple(r) for r in cal.orderBy("parent_merchant", "report_end_date", "end_date", F.col("label").desc()).select(*key).collect()]
    assert [tuple(line.split("|")[:2]) for line in lines[1:]] == order
    # a rerun replaces the file with identical content, leaving exactly one file
    first = open(path.removeprefix("file:")).read()
    write_calendar(cal, out, D(2017, 11, 3))
    assert open(path.removeprefix("file:")).read() == first
    assert sorted(os.listdir(out)) == ["parent_merchant_time_period_20171103.csv"]


def test_store_only_shows_complete_versions(spark):
    root = fresh_dir()
    store = TableStore(spark, root)
    store.publish(spark.range(3).toDF("x"), "t")
    # a stopped write leaves a version folder without its success marker
    os.makedirs(os.path.join(root, "t", "_versions", "99999999T999999999999-dead"))
    assert store.read("t").count() == 3
    store.publish(spark.range(5).toDF("x"), "t")
    assert store.read("t").count() == 5
    assert len(store.versions("t")) == 2
    with pytest.raises(FileNotFoundError):
        store.read("missing")


def _scripts(spark, rows):
    return spark.createDataFrame(rows, "script_name string, sql_text string")


def test_sql_batch_order_exclusions_stop_and_resume(spark):
    spark.range(5).toDF("n").createOrReplaceTempView("numbers")
    rows = [
        ("b/02.sql", "SELECT count(*) FROM numbers"),
        ("a/01.sql", "-- creates a view; later scripts see it\nCREATE OR REPLACE TEMPORARY VIEW evens AS SELECT n FROM numbers WHERE n % 2 = 0;"),
        ("b/03.sql", "/* a; b; */ SELECT count(*) AS c FROM evens; SELECT 1"),
        ("b/04.sql", "SELECT missing_column FROM numbers"),
        ("b/05.sql", "SELECT 5"),
        ("z/skip.sql", "SELECT 1"),
    ]
    result = run_sql_batch(spark, _scripts(spark, rows), exclusions=["z/skip.sql"])
    done = [(r["position"], r["script_name"]) for r in result.completed.orderBy("position").collect()]
    assert done == [(1, "a/01.sql"), (2, "b/02.sql"), (3, "b/03.sql")]
    assert result.failed_script == "b/04.sql" and "missing_column" in result.error
    assert all(r["seconds"] >= 0 for r in result.completed.collect())
    resumed = run_sql_batch(spark, _scripts(spark, rows), exclusions=["z/skip.sql"], resume_from="b/05.sql")
    assert [(r["position"], r["script_name"]) for r in resumed.completed.collect()] == [(5, "b/05.sql")]
    assert run_order(["b", "B", "a"], ["a"]) == [(1, "B"), (2, "b")]


def test_scripts_from_folder(spark):
    folder = fresh_dir()
    os.makedirs(os.path.join(folder, "qc"))
    with open(os.path.join(folder, "qc", "01.sql"), "w") as f:
        f.write("SELECT 1;\nSELECT 2")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a script")
    got = {r["script_name"]: r["sql_text"] for r in scripts_from_folder(spark, folder).collect()}
    assert got == {"qc/01.sql": "SELECT 1;\nSELECT 2"}


def test_store_replace_append_delete(spark):
    store = TableStore(spark, fresh_dir())
    store.replace(spark.createDataFrame([(1, "a"), (2, None)], "k int, v string"), "t")
    store.append(spark.createDataFrame([("c", 3)], "v string, k int"), "t")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, None), (3, "c")]
    store.delete_where("t", F.col("v") == "a")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(2, None), (3, "c")]
    assert len(store.versions("t")) == 3


def test_weekly_sql_batch_on_the_delivered_scripts(spark):
    from fiscalpanel.plans import jobs
    from tests.conftest import data_dir

    done = [(r["position"], r["script_name"]) for r in jobs.run_sql_batch_job(spark, data_dir("sf0.01")).orderBy("position").collect()]
    names = [n for _, n in done]
    assert [p for p, _ in done] == list(range(1, len(done) + 1))
    assert names == sorted(names) and "adhoc/11_scratch.sql" not in names
    # the script after the last completed one refers to a missing column and stops the batch
    assert done[-1][1] < "qc/07_broken_reference.sql" and len(done) == 6
    resumed = [(r["position"], r["script_name"]) for r in jobs.resume_sql_batch(spark, data_dir("sf0.01")).orderBy("position").collect()]
    assert resumed[0] == (8, "qc/08_covered_parents.sql") and [p for p, _ in resumed] == [8, 9, 10, 11]
