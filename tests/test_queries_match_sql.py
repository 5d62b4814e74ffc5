"""Every job with a DuckDB statement returns exactly its rows."""

from __future__ import annotations

import pytest

from fiscalpanel.plans import jobs
from fiscalpanel.plans.expected_sql import EXPECTED_SQL, expected_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import data_dir

JOB_OF = {"run_sql_batch": jobs.run_sql_batch_job}
# Outputs that can be legitimately empty at some scale are checked in their own tests.
MAY_BE_EMPTY = {"unmatched_keys"}


_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(data_dir(scale))
    return _CONNECTIONS[scale]


# sf0.01 is a regular scale; "odd" has nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, name, scale):
    job = JOB_OF.get(name) or getattr(jobs, name)
    df = job(spark, data_dir(scale))
    con = _con(scale)
    if name in MAY_BE_EMPTY:
        assert spark_rows(df, df.columns) == duck_rows(con, expected_sql(name), df.columns)
    else:
        assert_same_rows(df, con, expected_sql(name), name)
