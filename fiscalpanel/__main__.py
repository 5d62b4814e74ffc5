"""Run one job from the command line.

    spark-submit --py-files fiscalpanel.zip --conf spark.fiscalpanel.as_of=2025-01-17 \\
        fiscalpanel/__main__.py adjusted_panel_sales_run hdfs:///data/panel

or ``python -m fiscalpanel JOB DATA_DIR`` with PySpark installed. ``--set name=value`` sets a run
parameter (``spark.fiscalpanel.<name>``), and ``as_of`` must be set in one of these ways; ``--publish`` writes the job's
result as a versioned table named after the job; otherwise its row count is
printed.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from fiscalpanel.params import CONF_PREFIX, RunParams, output_root
from fiscalpanel.plans import jobs
from fiscalpanel.sources.store import TableStore


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fiscalpanel", description="Run one fiscalpanel job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="run parameter")
    parser.add_argument("--publish", action="store_true", help="write the result as a versioned table")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = SparkSession.builder.appName(f"fiscalpanel-{args.job}").getOrCreate()
    for item in args.set:
        name, _, value = item.partition("=")
        spark.conf.set(CONF_PREFIX + name.strip(), value.strip())
    if spark.conf.get(CONF_PREFIX + "as_of", None) is None:
        parser.error("set the run's date, for example --set as_of=2025-01-17")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.publish:
        params = RunParams.from_conf(spark)
        store = TableStore(spark, f"{output_root(spark, params)}/results")
        written = store.publish(result, args.job)
        print(f"{args.job}: {written.count()} rows published to {store.current_path(args.job)}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
