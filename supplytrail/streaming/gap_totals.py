"""Streaming maintenance of the item-month gap figures from streams of raw versions.

Each micro-batch is folded into a gap store (current versions and item-month totals), which
withdraws a replaced version's contribution and commits once per epoch, so a restart from the
checkpoint never counts a version twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplytrail.plans.gap_store import GapStore, gap_from_totals, stage_versions
from supplytrail.sources.warehouse import Warehouse

__all__ = ["GapStore", "gap_from_totals", "stage_versions", "start_gap_totals"]


def start_gap_totals(
    spark: SparkSession, warehouse: Warehouse, versions: DataFrame, name: str
) -> StreamingQuery:
    """Start maintaining the gap totals from a stream of raw versions (drains what exists)."""
    store = GapStore(spark, warehouse, name).create()
    checkpoint = warehouse.path("streams", name, "checkpoint")
    return (
        versions.writeStream.foreachBatch(lambda df, epoch: store.apply(df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
