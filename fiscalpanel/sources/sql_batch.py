"""Running a folder of SQL scripts as one batch.

Scripts run one at a time in ascending name order (byte order), minus
exclusions; each script may hold several statements and comments. Spark's own
parser splits a script, and its statements run in order in the session;
temporary views a script creates stay visible to later scripts. The batch stops
at the first failing script; earlier scripts keep their effects.

No result reaches the driver. With a table store, what a script's last
statement returns is kept as a table named after the script; without one, every
query is executed in full to a no-op sink. A script with control flow (IF,
loops, variables) runs as one compound block, in which each bare query writes
its rows to a folder, and the last one to run gives the script's result.
"""

from __future__ import annotations

import dataclasses
import logging
import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from fiscalpanel.params import shared_dir
from fiscalpanel.sources import fs
from fiscalpanel.sources.store import TableStore

log = logging.getLogger(__name__)

RESULT_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("script_name", StringType(), False),
        StructField("seconds", DoubleType(), False),
        StructField("result_rows", LongType(), True),
    ]
)


@dataclasses.dataclass
class BatchResult:
    completed: DataFrame
    failed_script: str | None = None
    error: str | None = None


def scripts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(script_name, sql_text)`` for every ``*.sql`` file under ``folder``,
    named by path relative to it."""
    root = fs.qualified(spark, folder)
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.sql").load(folder)
    name = F.substring("path", F.lit(len(root) + 2), F.length("path"))
    return files.select(name.alias("script_name"), F.decode("content", "UTF-8").alias("sql_text"))


def run_order(names: Sequence[str], exclusions: Sequence[str] = ()) -> list[tuple[int, str]]:
    """``(position, name)`` of the scripts that run, 1-based, in byte order."""
    excluded = set(exclusions)
    ordered = sorted((n for n in names if n not in excluded), key=lambda n: n.encode("utf-8"))
    return list(enumerate(ordered, start=1))


def result_table(script_name: str) -> str:
    """Table that keeps a script's result: ``qc/01_row_counts.sql`` gives ``sql_qc_01_row_counts``."""
    return "sql_" + re.sub(r"[^0-9a-z]+", "_", script_name.lower().removesuffix(".sql"))


def _items(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _bare_queries(spark: SparkSession, body) -> list[tuple[int, int]]:
    """Where the queries of a parsed block start and end whose rows nobody takes."""
    found = []
    is_a = spark._jvm.py4j.reflection.TypeUtil.isInstanceOf
    plans = "org.apache.spark.sql.catalyst.plans.logical"
    for statement in _items(body.collection()):
        kind = statement.getClass().getSimpleName()
        if kind == "SingleStatement":
            plan = statement.parsedPlan()
            if not is_a(f"{plans}.Command", plan) and not is_a(f"{plans}.ParsedStatement", plan):
                origin = statement.origin()
                found.append((origin.startIndex().get(), origin.stopIndex().get() + 1))
        elif kind == "CompoundBody":
            found += _bare_queries(spark, statement)
        else:
            bodies = [c for c in _items(statement.children()) if c.getClass().getSimpleName() == "CompoundBody"]
            found += [place for inner in bodies for place in _bare_queries(spark, inner)]
    return found


def _write(result: DataFrame, path: str) -> None:
    """Write a query's rows; repeated column names get a number, columns without a type become text."""
    names = [f"{c}_{k}" if c in result.columns[:k] else c for k, c in enumerate(result.columns)]
    result = result.toDF(*names)
    untyped = {f.name: F.col(f"`{f.name}`").cast("string") for f in result.schema if f.dataType.typeName() == "void"}
    result.withColumns(untyped).write.parquet(path)


def execute_script(spark: SparkSession, text: str, path: str | None = None) -> bool:
    """Run every statement of a script in order, each query to its last row.

    With ``path``, the rows of the last statement are written there. Tells whether there were any to write.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    block = f"BEGIN\n{text}\n;\nEND"
    try:
        parsed = parser.parsePlan(block)
    except Exception as first:
        if "PARSE_SYNTAX_ERROR" not in str(first):
            raise
        # The script already ends with its own statement terminator.
        block = f"BEGIN\n{text}\nEND"
        parsed = parser.parsePlan(block)
    parts = _items(parsed.collection())
    if all(part.getClass().getSimpleName() == "SingleStatement" for part in parts):
        result = None
        for number, part in enumerate(parts, start=1):
            result = spark.sql(part.getText())
            if path and result.columns and number == len(parts):
                _write(result, path)
            else:
                result.write.format("noop").mode("overwrite").save()
        return bool(result and result.columns)

    folder = path or f"{shared_dir(spark)}/sql-results/{uuid.uuid4().hex}"
    target = folder.replace("\\", "\\\\").replace("'", "\\'")
    for start, end in sorted(_bare_queries(spark, parsed), reverse=True):
        block = f"{block[:start]}INSERT OVERWRITE DIRECTORY '{target}' USING parquet {block[start:end]}{block[end:]}"
    spark.sql(block)
    written = fs.exists(spark, folder)
    if written and not path:
        fs.delete_own(spark, folder)
    return written


def run_sql_batch(
    spark: SparkSession,
    scripts: DataFrame,
    exclusions: Sequence[str] = (),
    resume_from: str | None = None,
    results: TableStore | None = None,
) -> BatchResult:
    """Run the batch; ``resume_from`` skips scripts named before it without
    running them, keeping the positions of the full run order. ``results``
    keeps what each script returns, and ``result_rows`` counts it."""
    texts = {r["script_name"]: r["sql_text"] for r in scripts.select("script_name", "sql_text").collect()}
    done: list[tuple[int, str, float, int | None]] = []
    order = run_order(list(texts), exclusions)
    if results and len({result_table(name) for _, name in order}) < len(order):
        raise ValueError("two scripts have names that give the same result table")
    for position, name in order:
        if resume_from is not None and name.encode("utf-8") < resume_from.encode("utf-8"):
            continue
        log.info("script %d %s: start", position, name)
        start = time.perf_counter()
        try:
            path = results.new_path(result_table(name)) if results else None
            returned = execute_script(spark, texts[name], path)
            rows = results.adopt(result_table(name), path).count() if results and returned else None
        except Exception as exc:
            log.error("script %d %s failed: %s", position, name, exc)
            return BatchResult(spark.createDataFrame(done, RESULT_SCHEMA), name, str(exc))
        seconds = max(time.perf_counter() - start, 0.0)
        log.info("script %d %s: done in %.3f s", position, name, seconds)
        done.append((position, name, seconds, rows))
    return BatchResult(spark.createDataFrame(done, RESULT_SCHEMA))
