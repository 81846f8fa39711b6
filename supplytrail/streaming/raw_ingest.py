"""Streaming ingest of a source table's change rows into the raw history, exactly once.

Each micro-batch becomes one load: a batch id derived from the checkpoint and the epoch, so a
re-run epoch after a restart carries the same id; its raw rows land in the batch's own partition,
which the write replaces, and its log row is written only if that batch id was never logged. The
filtering watermark is pinned when the stream first starts and stored next to its checkpoint, so
a restart neither skips nor repeats rows even though log rows advance the watermark.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from supplytrail import specs
from supplytrail.operators.ingest import changed_since
from supplytrail.operators.quality import valid_rows
from supplytrail.plans.loads import (
    archive_batch,
    commit_batches,
    quarantine_invalid,
    to_raw_shape,
    watermark_of,
)
from supplytrail.sources.tables import read_parquet
from supplytrail.sources.warehouse import Warehouse, from_micros, utc_micros
from supplytrail.specs import TableSpec

_PIN_SCHEMA = T.StructType([T.StructField("w", T.LongType())])


def pinned_watermark(
    spark: SparkSession, warehouse: Warehouse, spec: TableSpec, name: str
) -> datetime:
    """The watermark the stream filters by: taken from the load log at its first start only."""
    path = warehouse.path("streams", name, "start_watermark")
    if warehouse.holds(path):
        stored = read_parquet(spark, path, _PIN_SCHEMA, missing_ok=True).first()
        if stored is not None:
            return from_micros(stored["w"])
    wm = watermark_of(spark, warehouse, spec.name)
    spark.createDataFrame([(utc_micros(wm),)], _PIN_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).parquet(path)
    warehouse.mark_written(path)
    return wm


def epoch_time(spark: SparkSession, warehouse: Warehouse, name: str, epoch: int) -> datetime:
    """The load time of an epoch, fixed when it first runs.

    The time names the folders of the epoch's rows, so a replay after midnight or in another month
    must find the same one.
    """
    path = warehouse.path("streams", name, "epoch_times", str(epoch))
    stored = read_parquet(spark, path, _PIN_SCHEMA, missing_ok=True).first()
    if stored is not None:
        return from_micros(stored["w"])
    at = datetime.now(timezone.utc)
    spark.createDataFrame([(utc_micros(at),)], _PIN_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)
    return at


def ingest_micro_batch(
    spark: SparkSession,
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    batch_id: str,
    at: datetime,
    start_watermark: datetime,
) -> int:
    """Load one micro-batch of source rows; safe to repeat with the same batch id."""
    above = changed_since(start_watermark)
    rows = rows.persist()
    try:
        reported = rows.where(above | F.col(specs.CURSOR).isNull())
        quarantine_invalid(warehouse, spec, reported, batch_id, at)
        batch = to_raw_shape(valid_rows(rows.where(above)), spec, batch_id, at)
        if batch.isEmpty():
            return 0
        archived = archive_batch(warehouse, spec, batch, batch_id, at, replace=True)
        logged = not (
            warehouse.ingest_state(spark).where(F.col("last_batch_id") == batch_id).isEmpty()
        )
        previous = watermark_of(spark, warehouse, spec.name)
        commit_batches(spark, warehouse, spec, [archived], None if logged else previous)
        return archived.rows
    finally:
        rows.unpersist()


def start_raw_ingest(
    spark: SparkSession,
    warehouse: Warehouse,
    stream: DataFrame,
    spec: TableSpec,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it drains what exists and stops."""
    checkpoint = warehouse.path("streams", name, "checkpoint")
    start_wm = pinned_watermark(spark, warehouse, spec, name)

    def each(batch: DataFrame, epoch: int) -> None:
        batch_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}#{epoch}").hex
        at = epoch_time(spark, warehouse, name, epoch)
        ingest_micro_batch(spark, warehouse, spec, batch, batch_id, at, start_wm)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName(name).start()


def appended_rows(spark: SparkSession, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Rows this warehouse appended to a raw history (attached history excluded)."""
    return warehouse.appended_raw(spark, spec)
