"""Streaming ingest of daily sales deliveries into per-tab, per-day totals.

Deliveries are read as a file stream. A stateful aggregation keyed by tab
and day keeps the running totals in the checkpointed state store; there is
no watermark, so a delivery of any lateness still updates its day. Each
micro-batch emits the keys it changed (update mode) with their full new
totals, and the sink upserts them: it writes the batch's rows under
``changes/batch_id=<n>/attempt=<id>``, and the current table is, per key, the
row of the highest batch id.

A compaction writes the current totals as a snapshot; readers take the
newest complete snapshot plus the batches after it, so reading stays cheap
however long the stream runs.

Restarts: the checkpoint records which files each batch read and the state
after it, so a stopped stream resumes from the last committed batch and a
re-executed batch recomputes the same totals. Because the sink stores totals
(not increments), a repeated or partly written attempt of a batch holds the
same values as the final one, and nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fiscalpanel.functions.money import AMOUNT_SUM_TYPE
from fiscalpanel.sources import fs
from fiscalpanel.sources.schemas import MACHINE_DATA_DAILY

TOTAL_COLUMNS = ["tab", "date", "cs_amount", "index_amount", "deliveries", "last_loaded_at"]


#: Deliveries count however late they come. Spark's own limit would skip files a week older than the newest.
MAX_FILE_AGE = "36500d"
#: A backlog is worked off in steps of so many files.
FILES_PER_BATCH = 1000


def delivery_stream(
    spark: SparkSession, folder: str, file_filter: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Deliveries under ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(MACHINE_DATA_DAILY).option("maxFileAge", MAX_FILE_AGE)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.option("maxFilesPerTrigger", str(max_files)).parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The deliveries of table ``<data_dir>/<name>.parquet``, which is a folder of part files or a single file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return delivery_stream(spark, path)
    return delivery_stream(spark, data_dir, file_filter=f"{name}.parquet")


def running_totals(deliveries: DataFrame) -> DataFrame:
    """Per tab and day: both measures summed, row count, latest load time."""
    return deliveries.groupBy("tab", "date").agg(
        F.sum("cs_amount_all").cast(AMOUNT_SUM_TYPE).alias("cs_amount"),
        F.sum("index_blended_amount_all").cast(AMOUNT_SUM_TYPE).alias("index_amount"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _upsert_sink(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_dir}/changes/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.select(*TOTAL_COLUMNS).write.mode("errorifexists").parquet(path)

    return write


def start_ingest(
    deliveries: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest of a delivery stream into the totals table."""
    writer = (
        running_totals(deliveries)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_sink(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    best = None
    for d in fs.list_dirs(spark, f"{table_dir}/snapshots"):
        if d.startswith("upto=") and fs.exists(spark, f"{table_dir}/snapshots/{d}/_SUCCESS"):
            upto = int(d.split("=", 1)[1].split("-", 1)[0])
            if best is None or upto > best[0]:
                best = (upto, f"{table_dir}/snapshots/{d}")
    return best


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted totals: per tab and day, the row of the latest batch.

    Reads the newest complete snapshot and only the change batches after it;
    ``batch_id`` is a partition column, so older batches are pruned.
    """
    changes = spark.read.parquet(f"{table_dir}/changes").select(*TOTAL_COLUMNS, "batch_id")
    snap = _latest_snapshot(spark, table_dir)
    if snap is not None:
        upto, path = snap
        base = spark.read.parquet(path).select(*TOTAL_COLUMNS).withColumn("batch_id", F.lit(upto))
        changes = base.unionByName(changes.filter(F.col("batch_id") > upto))
    latest = changes.groupBy("tab", "date").agg(
        F.max_by(F.struct(*TOTAL_COLUMNS[2:]), F.col("batch_id")).alias("_t")
    )
    return latest.select("tab", "date", *[F.col(f"_t.{c}").alias(c) for c in TOTAL_COLUMNS[2:]])


def compact(spark: SparkSession, table_dir: str) -> str | None:
    """Write the current totals as a snapshot covering every batch so far.

    Later reads start from the snapshot, so their cost stays bounded however
    many micro-batches have run. Change files are left in place; a snapshot
    only becomes visible once complete.
    """
    batches = spark.read.parquet(f"{table_dir}/changes").agg(F.max("batch_id").alias("m")).first()["m"]
    if batches is None:
        return None
    snap = _latest_snapshot(spark, table_dir)
    if snap is not None and snap[0] >= batches:
        return snap[1]
    path = f"{table_dir}/snapshots/upto={batches}-{uuid.uuid4().hex[:8]}"
    current_totals(spark, table_dir).write.mode("errorifexists").parquet(path)
    return path
