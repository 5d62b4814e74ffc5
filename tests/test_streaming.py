import datetime as dt
import decimal
import os
import tempfile

from fiscalpanel.streaming.sales_ingest import compact, current_totals, delivery_stream, start_ingest
from tests.builders import sales


def _rows():
    n, d = decimal.Decimal, dt.date

    def t(day, h):
        return dt.datetime(2024, 1, day, h, tzinfo=dt.UTC)

    return [
        ("a", d(2024, 1, 1), n("1.5"), n(2), t(2, 1)),
        ("a", d(2024, 1, 1), n("1.5"), n(2), t(2, 1)),  # repeated delivery counts again
        ("a", d(2024, 1, 1), None, None, t(3, 1)),
        ("b", d(2024, 1, 1), n(-4), None, t(2, 5)),
        ("a", d(2024, 1, 2), n(7), n(1), t(3, 1)),
        ("a", d(2024, 1, 1), n(10), n(1), t(30, 1)),  # very late
        ("c", d(2024, 1, 5), None, None, t(6, 1)),
    ]


def test_stream_restart_equals_one_run(spark):
    base = tempfile.mkdtemp(prefix="fiscalpanel-stream-")
    src = os.path.join(base, "src")
    rows = _rows()
    chunks = [rows[:2], rows[2:5], rows[5:]]
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")

    def deliver(i):
        sales(spark, chunks[i]).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))

    def ingest():
        q = start_ingest(delivery_stream(spark, os.path.join(src, "*"), max_files=1), table, ckpt)
        q.awaitTermination()

    # two delivery files arrive, the stream runs and stops
    deliver(0)
    deliver(1)
    ingest()
    first = {(r["tab"], r["date"]): tuple(r)[2:] for r in current_totals(spark, table).collect()}
    assert first[("a", dt.date(2024, 1, 1))][2] == 3
    assert compact(spark, table) is not None
    assert {(r["tab"], r["date"]): tuple(r)[2:] for r in current_totals(spark, table).collect()} == first
    # a later, very late delivery arrives; the restarted stream resumes from its checkpoint
    deliver(2)
    ingest()
    ingest()  # a rerun with nothing new changes nothing
    got = {(r["tab"], r["date"]): tuple(r)[2:] for r in current_totals(spark, table).collect()}
    n = decimal.Decimal
    assert got[("a", dt.date(2024, 1, 1))][:3] == (n(13), n(5), 4)
    assert got[("a", dt.date(2024, 1, 1))][3] == dt.datetime(2024, 1, 30, 1)
    assert got[("b", dt.date(2024, 1, 1))][:3] == (n(-4), None, 1)
    assert got[("c", dt.date(2024, 1, 5))][:3] == (None, None, 1)
    assert got[("a", dt.date(2024, 1, 2))][:3] == (n(7), n(1), 1)
    assert len(got) == 4
    # the same totals as one batch aggregation over all deliveries
    batch = sales(spark, rows).groupBy("tab", "date").count().collect()
    assert {(r["tab"], r["date"]): r["count"] for r in batch} == {k: v[2] for k, v in got.items()}
    compact(spark, table)
    assert {(r["tab"], r["date"]): tuple(r)[2:] for r in current_totals(spark, table).collect()} == got
