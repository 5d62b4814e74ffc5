import tempfile

import pytest

from fiscalpanel.params import RunParams
from fiscalpanel.plans.panel_sales import RUN_OUTPUTS, AdjustedPanelSales
from fiscalpanel.sources.store import TableStore
from fiscalpanel.sources.tables import Inputs
from tests.conftest import data_dir


def _rows(store, name):
    return sorted(tuple(map(str, r)) for r in store.read(name).collect())


def test_rerun_after_stop_equals_clean_run(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    stopped = TableStore(spark, tempfile.mkdtemp(prefix="fiscalpanel-run-"))
    with pytest.raises(RuntimeError):
        AdjustedPanelSales(inputs, RunParams()).publish(stopped, fail_after=6)
    assert stopped.current_path(RUN_OUTPUTS[6]) is None
    counts = {r["output"]: r["row_count"] for r in AdjustedPanelSales(inputs, RunParams()).publish(stopped).collect()}
    clean = TableStore(spark, tempfile.mkdtemp(prefix="fiscalpanel-run-"))
    clean_counts = {r["output"]: r["row_count"] for r in AdjustedPanelSales(inputs, RunParams()).publish(clean).collect()}
    assert counts == clean_counts and set(counts) == set(RUN_OUTPUTS)
    for name in RUN_OUTPUTS:
        assert _rows(stopped, name) == _rows(clean, name), name
