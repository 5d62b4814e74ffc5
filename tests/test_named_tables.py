"""Tables that readers find by name, and results of SQL scripts that are kept as such."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from fiscalpanel.sources.sql_batch import execute_script, run_sql_batch
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs
from tests.conftest import data_dir


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="fiscalpanel-named-"), named=True)


def test_a_name_shows_the_newest_version_alone(spark):
    store = _store(spark)
    before = store.publish(spark.range(3), "numbers_by_name")
    store.publish(spark.range(5), "numbers_by_name")
    assert spark.table("numbers_by_name").count() == 5
    assert before.count() == 3
    store.publish(spark.range(2).selectExpr("id", "'x' AS letter"), "numbers_by_name")
    assert spark.table("numbers_by_name").columns == ["id", "letter"]
    _store(spark).publish(spark.range(7), "numbers_by_name")
    assert spark.table("numbers_by_name").count() == 7
    with pytest.raises(AnalysisException):
        spark.read.parquet(store.table_dir("numbers_by_name")).count()


def test_tables_of_others_are_never_replaced(spark):
    spark.sql(f"CREATE TABLE somebody_elses (id INT) USING parquet LOCATION '{tempfile.mkdtemp()}'")
    with pytest.raises(ValueError, match="was not published"):
        _store(spark).publish(spark.range(3), "somebody_elses")
    assert spark.table("somebody_elses").count() == 0


def test_inputs_are_read_by_name(spark):
    Inputs(spark, data_dir("sf0.001")).register_tables()
    by_name, by_path = Inputs(spark, None), Inputs(spark, data_dir("sf0.001"))
    assert by_name.sales.schema == by_path.sales.schema
    assert by_name.sales.count() == by_path.sales.count() > 0
    assert by_name.options.exceptAll(by_path.options).isEmpty()


SCRIPTS = [
    ("a.sql", "SELECT 1 AS x; SELECT id AS x, id + 1 AS x, NULL AS y FROM range(100000)"),
    ("b.sql", "SELECT 1; CREATE OR REPLACE TEMPORARY VIEW none AS SELECT 1"),
    ("c/d-e.sql", "DECLARE n INT DEFAULT 2; SELECT 'first'; IF n = 2 THEN SELECT id, n FROM range(200000); ELSE SELECT 1; END IF"),
    ("f.sql", "DECLARE n INT DEFAULT 2; IF n = 1 THEN SELECT 'skipped'; END IF"),
    ("g.sql", "SELECT 1 AS one WHERE false"),
]


def test_results_of_scripts_are_kept_whole(spark):
    scripts = spark.createDataFrame(SCRIPTS, "script_name string, sql_text string")
    result = run_sql_batch(spark, scripts, results=_store(spark))
    assert result.error is None
    assert [r["result_rows"] for r in result.completed.orderBy("position").collect()] == [100000, None, 200000, None, 0]
    assert spark.table("sql_a").columns == ["x", "x_1", "y"]
    assert spark.table("sql_c_d_e").filter("n = 2").count() == 200000
    clash = spark.createDataFrame([("a-b.sql", "SELECT 1"), ("a_b.sql", "SELECT 1")], scripts.schema)
    with pytest.raises(ValueError, match="same result table"):
        run_sql_batch(spark, clash, results=_store(spark))


def test_blocks_gather_no_rows(spark):
    assert execute_script(spark, "DECLARE n INT DEFAULT 1; WHILE n < 3 DO SELECT id FROM range(10); SET n = n + 1; END WHILE")
