"""A week with no covered company gives empty outputs, not errors."""

import tempfile

from fiscalpanel.operators import windows as wn
from fiscalpanel.params import RunParams
from fiscalpanel.plans.panel_sales import RUN_OUTPUTS, AdjustedPanelSales
from fiscalpanel.sources.schemas import SCHEMAS
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs, read_table
from tests.conftest import data_dir


def test_run_without_coverage_publishes_empty_outputs(spark):
    folder = tempfile.mkdtemp(prefix="fiscalpanel-empty-")
    for name in SCHEMAS:
        df = read_table(spark, data_dir("sf0.001"), name)
        if name == "backtest_options":
            df = df.limit(0)
        df.write.parquet(f"{folder}/{name}.parquet")
    run = AdjustedPanelSales(Inputs(spark, folder), RunParams())
    counts = {r["output"]: r["row_count"] for r in run.publish(TableStore(spark, tempfile.mkdtemp())).collect()}
    assert set(counts) == set(RUN_OUTPUTS) and all(n == 0 for n in counts.values())
    assert wn.all_windows(run.calendar, run.flags, []).count() == 0
